"""The friendship graph between known users, and reports over it.

Vertices are reviewer user ids. An edge runs from a user to each listed
friend that is another known user; the placeholder ``None``, unknown ids and
self-loops are ignored and repeated edges count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.functions.text import split_literal
from skyrate.operators.graph import connected_components, pagerank, triangle_counts
from skyrate.plans.staging import LIST_SEPARATOR
from skyrate.session import shared_dir
from skyrate.sources.inputs import Inputs


def user_vertices(reviewer: DataFrame) -> DataFrame:
    return reviewer.select(F.col("user_id").alias("id")).distinct()


def friend_edges(reviewer: DataFrame) -> DataFrame:
    """Directed, distinct edges ``(src, dst)`` between different known users."""
    friends = F.array_distinct(split_literal(F.col("friends"), LIST_SEPARATOR))
    listed = reviewer.select(F.col("user_id").alias("src"), F.explode(friends).alias("dst")).where(F.col("src") != F.col("dst"))
    known = user_vertices(reviewer).withColumnRenamed("id", "dst")
    return listed.join(known, "dst", "left_semi").select("src", "dst").distinct()  # who lists friends is known


def friend_degrees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per known user: friends listed, users listing them, mutual friendships."""
    reviewer = Inputs(spark, input_dir).reviewer
    e = friend_edges(reviewer)
    out_deg = e.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = e.join(back, ["src", "dst"], "left_semi").groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("mutual_degree")
    )
    users = user_vertices(reviewer).withColumnRenamed("id", "user_id")
    joined = users.join(out_deg, "user_id", "left").join(in_deg, "user_id", "left").join(mutual, "user_id", "left")
    zero = F.lit(0)
    return joined.select(
        "user_id",
        F.coalesce("out_degree", zero).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", zero).cast("bigint").alias("in_degree"),
        F.coalesce("mutual_degree", zero).cast("bigint").alias("mutual_degree"),
    )


def mutual_friend_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unordered pairs of known users who each list the other."""
    e = friend_edges(Inputs(spark, input_dir).reviewer)
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = e.join(back, ["src", "dst"], "left_semi").where(F.col("src") < F.col("dst"))
    return both.select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"))


def friend_graph_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Connected communities with friendship taken as mutual; id is the smallest member."""
    shared_dir(spark)
    reviewer = Inputs(spark, input_dir).reviewer
    cc = connected_components(user_vertices(reviewer), friend_edges(reviewer))
    return cc.select(F.col("id").alias("user_id"), F.col("component").alias("component_id"))


def reviewer_influence_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of users in the directed friendship graph."""
    shared_dir(spark)
    reviewer = Inputs(spark, input_dir).reviewer
    pr = pagerank(user_vertices(reviewer), friend_edges(reviewer))
    return pr.select(F.col("id").alias("user_id"), F.col("rank").alias("rank_score"))


def friend_triangle_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Friendship triangles each known user belongs to (undirected graph)."""
    shared_dir(spark)
    reviewer = Inputs(spark, input_dir).reviewer
    tc = triangle_counts(user_vertices(reviewer), friend_edges(reviewer))
    return tc.select(F.col("id").alias("user_id"), "triangle_count")


# Reference SQL (DuckDB, over views named after the raw tables).
_EDGES = """
e AS (SELECT DISTINCT f.src, f.dst FROM (SELECT user_id AS src, unnest(string_split(friends, ', ')) AS dst FROM reviewer) f
      WHERE f.src <> f.dst AND f.dst IN (SELECT user_id FROM reviewer))"""
FRIEND_DEGREES_SQL = f"""
WITH {_EDGES}
SELECT u.user_id,
       (SELECT count(*) FROM e WHERE e.src = u.user_id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.dst = u.user_id) AS in_degree,
       (SELECT count(*) FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src = u.user_id) AS mutual_degree
FROM (SELECT DISTINCT user_id FROM reviewer) u"""
MUTUAL_FRIEND_PAIRS_SQL = f"""
WITH {_EDGES}
SELECT a.src AS user_a, a.dst AS user_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""
FRIEND_TRIANGLE_COUNTS_SQL = f"""
WITH {_EDGES},
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
t AS (SELECT x.a AS v FROM u x JOIN u y ON x.b = y.a JOIN u z ON y.b = z.a AND z.b = x.a WHERE x.b < y.b)
SELECT r.user_id, CAST(count(t.v) AS BIGINT) AS triangle_count
FROM (SELECT DISTINCT user_id FROM reviewer) r LEFT JOIN t ON t.v = r.user_id GROUP BY 1"""
FRIEND_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES.strip()},
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(id, label) AS (
  SELECT user_id, user_id FROM reviewer
  UNION
  SELECT u.b, r.label FROM reach r JOIN u ON u.a = r.id)
SELECT id AS user_id, min(label) AS component_id FROM reach GROUP BY 1"""
# Power iteration for 200 steps (error below 0.85^200 of the start).
REVIEWER_INFLUENCE_RANK_SQL = f"""
WITH RECURSIVE {_EDGES.strip()},
u AS (SELECT DISTINCT user_id AS id FROM reviewer),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY 1),
pr(it, id, r) AS (
  SELECT 0, id, 1.0 / (SELECT count(*) FROM u) FROM u
  UNION ALL
  SELECT it + 1, id, y + (1 - sum(y) OVER ()) / (SELECT count(*) FROM u) FROM (
    SELECT p.it, u.id, 0.85 * coalesce(c.c, 0) AS y
    FROM u LEFT JOIN (SELECT e.dst, sum(pr.r / deg.d) AS c FROM pr JOIN e ON e.src = pr.id JOIN deg ON deg.src = pr.id GROUP BY 1) c
         ON c.dst = u.id,
         (SELECT max(it) AS it FROM pr) p)
  WHERE it < 200)
SELECT id AS user_id, r AS rank_score FROM pr WHERE it = 200"""

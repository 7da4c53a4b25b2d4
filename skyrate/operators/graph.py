"""Graph algorithms on edge DataFrames.

Every step is a join or an aggregate over edge lists, so work spreads over
the cluster by vertex id; no adjacency list larger than a provable bound is
ever gathered, and long iterative lineages are cut with ``checkpoint`` into
the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrate.operators.relational import numbered


def symmetric(edges: DataFrame) -> DataFrame:
    """Both directions of every edge ``(src, dst)``, self-loops removed, distinct."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected connected components; ``component`` is the smallest vertex id.

    Alternates the large-star and small-star rewrites of Kiveris et al.
    (2014), which converge in O(log^2 n) rounds whatever the diameter. Each
    rewrite is a min-aggregate per vertex (combined map-side, so hub vertices
    are cheap) joined back to the edge list. Rounds are checkpointed.
    """
    e = symmetric(edges).where(F.col("src") > F.col("dst")).select("src", "dst")
    while True:
        before = e.checkpoint(eager=True)
        e = _small_star(_large_star(before)).checkpoint(eager=True)
        if _same_edges(before, e):
            break
    star = e.groupBy("src").agg(F.min("dst").alias("root"))
    out = vertices.select(F.col("id")).distinct().join(star, F.col("id") == F.col("src"), "left")
    return out.select("id", F.least(F.col("id"), F.coalesce(F.col("root"), F.col("id"))).alias("component"))


def _large_star(e: DataFrame) -> DataFrame:
    sym = symmetric(e)
    m = sym.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
    moved = sym.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.where(F.col("src") != F.col("dst")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    sym = symmetric(e)
    lower = sym.where(F.col("dst") < F.col("src"))
    m = lower.groupBy("src").agg(F.min("dst").alias("m"))
    pairs = lower.join(m, "src").select(F.col("dst").alias("v"), "m", "src")
    moved = pairs.select(F.col("v").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select("src", F.col("m").alias("dst"))
    )
    ordered = moved.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    return ordered.where(F.col("src") != F.col("dst")).distinct()


def numbered_edges(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """The distinct edges between different vertices, as the numbers ``v`` that ``ids`` gives their ends."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    e = e.join(ids.toDF("dst", "_to"), "dst").select("src", "_to")
    return e.join(ids.toDF("src", "_from"), "src").select(F.col("_from").alias("src"), F.col("_to").alias("dst"))


def pagerank(
    vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 300,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Stationary PageRank with uniform teleport; dangling vertices spread uniformly.

    Vertices are numbered, and the edges lie in memory by their source, so a
    step only moves the scores and one sum per target vertex. The teleport
    and dangling share is folded into a single scalar per step, ``(1 - sum of
    propagated score) / N``, which keeps the scores summing to one. Every few
    steps the scores are checkpointed to keep the plan short.

    Stops when no score can be off by more than the share ``tol`` of itself: if
    no score changed by more than c, none is further than c * N / (1 - damping)
    times itself from its limit. That takes no more steps in a larger graph.
    """
    ids = numbered(vertices, "id", "v", nulls=True)
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(None).cast("double").alias("rank"))
    parts = int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = numbered_edges(ids, edges).repartition(parts, "src").persist()
    out_deg = e.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("deg"))
    scores = ids.select("v").join(out_deg, "v", "left").select("v", "deg", F.lit(0.0).alias("y")).checkpoint(eager=True)
    rest = 1.0 / n  # what every vertex has besides its propagated score
    for i in range(max_iter):
        shares = scores.where("deg is not null").select(F.col("v").alias("src"), ((F.col("y") + rest) / F.col("deg")).alias("share"))
        sums = e.join(shares, "src").groupBy(F.col("dst").alias("v")).agg(F.sum("share").alias("c"))
        moved = scores.join(sums, "v", "left").select("v", "deg", (damping * F.coalesce("c", F.lit(0.0))).alias("y"), F.col("y").alias("y_old"))
        moved = moved.checkpoint(eager=True) if (i + 1) % checkpoint_every == 0 else moved.persist()
        total, change = moved.agg(F.sum("y"), F.max(F.abs(F.col("y") - F.col("y_old")))).first()
        rest = (1.0 - total) / n
        scores.unpersist()  # the new scores are there, so the last ones aren't needed any more
        scores = moved
        if 2 * change * n <= tol * (1 - damping):  # the change of ``rest`` is at most that of the propagated scores
            break
    else:
        raise RuntimeError(f"the scores did not settle within {max_iter} steps")
    out = ids.join(scores, "v").select("id", (F.col("y") + rest).alias("rank")).checkpoint(eager=True)
    scores.unpersist()
    e.unpersist()
    return out


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles per vertex of an undirected simple graph.

    Edges are oriented from the lower to the higher (degree, number) vertex, so
    every vertex has at most sqrt(2m) out-neighbours and those lists are
    safe to gather. A triangle a<b<c is found exactly once: a sends b those
    of its out-neighbours that come after b, and c is among them and among b's
    own; each of a, b and c is then credited once.
    """
    ids = numbered(vertices, "id", "v", nulls=True)
    e = numbered_edges(ids, edges).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    degree = e.select(F.explode(F.array("a", "b")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    place = degree.select("v", F.shiftleft("d", 32).bitwiseOR(F.col("v").cast("long")).alias("place"))  # orders by degree, then number
    ranked = e.join(place.toDF("a", "_a"), "a").select("b", "_a").join(place.toDF("b", "_b"), "b")
    ranked = ranked.select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high"))

    def number(c: Column) -> Column:
        return c.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")

    lists = ranked.groupBy("low").agg(F.sort_array(F.collect_list("high")).alias("out"))
    lists = lists.select(number(F.col("low")).alias("a"), F.transform("out", number).alias("out"))
    sent = lists.select("a", "out", F.posexplode("out").alias("i", "b")).where(F.col("i") + 1 < F.size("out"))
    sent = sent.select("a", "b", F.slice("out", F.col("i") + 2, F.size("out")).alias("after"))
    found = sent.join(lists.toDF("b", "out"), "b").select("a", "b", F.array_intersect("after", "out").alias("c")).where(F.size("c") > 0)
    n = F.size("c").cast("long")
    ends = F.array(F.struct(F.col("a").alias("v"), n.alias("n")), F.struct(F.col("b").alias("v"), n.alias("n")))
    thirds = F.transform("c", lambda v: F.struct(v.alias("v"), F.lit(1).cast("long").alias("n")))
    counts = found.select(F.inline(F.concat(ends, thirds))).groupBy("v").agg(F.sum("n").alias("triangle_count"))
    return ids.join(counts, "v", "left").select("id", F.coalesce("triangle_count", F.lit(0)).cast("bigint").alias("triangle_count"))

"""Queries without a SQL statement, checked by brute force or held-out quality."""

import hashlib
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from compare import duckdb_rows
from pyspark.sql import functions as F

from skyrate.operators.graph import numbered_edges, pagerank, triangle_counts
from skyrate.plans import friends, reviews
from skyrate.plans.reference_sql import CURRENT_REVIEWS


def _current(input_dir):
    _, rows = duckdb_rows(input_dir, "WITH " + CURRENT_REVIEWS + " SELECT review_id, stars, text FROM current_reviews")
    return rows


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _shingle_set(text):
    w = [x for x in re.split(r"[^\w]+|_", text.lower()) if x]
    return len(w), {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}


def _edges(input_dir):
    _, rows = duckdb_rows(input_dir, "SELECT user_id, friends FROM reviewer")
    users = {r[0] for r in rows}
    edges = set()
    for u, f in rows:
        if f is None:
            continue
        for v in f.split(", "):
            if v != u and v in users:
                edges.add((u, v))
    return users, edges


def test_components_match_union_find(spark, odd):
    users, edges = _edges(odd)
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for u in users:
        members[find(u)].append(u)
    want = {u: min(m) for m in members.values() for u in m}
    got = {r.user_id: r.component_id for r in friends.friend_graph_components(spark, odd).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf0001):
    users, edges = _edges(sf0001)
    ids = sorted(users)
    index = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    out = defaultdict(list)
    for a, b in edges:
        out[index[a]].append(index[b])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        dangling = 0.0
        for i in range(n):
            if out[i]:
                for j in out[i]:
                    nxt[j] += r[i] / len(out[i])
            else:
                dangling += r[i]
        nxt = 0.15 / n + 0.85 * (nxt + dangling / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.user_id: row.rank_score for row in friends.reviewer_influence_rank(spark, sf0001).collect()}
    for u, i in index.items():
        assert abs(got[u] - r[i]) <= 1e-4 * r[i]


def test_pagerank_takes_no_more_steps_in_a_larger_graph(spark):
    n, d = 3000, 0.3
    base = spark.range(n // 3).select((F.col("id") * 3).alias("i"))  # parts in which a and b name each other and c names a
    edges = base.selectExpr("stack(3, i, i + 1, i + 1, i, i + 2, i) as (src, dst)").selectExpr("string(src)", "string(dst)")
    got = {int(r.id): r["rank"] for r in pagerank(spark.range(n).select(F.col("id").cast("string")), edges, damping=d, max_iter=15).collect()}
    c = (1 - d) / n
    a = (c + d * c + d * c) / (1 - d * d)
    want = [a, c + d * a, c]
    assert len(got) == n and all(abs(r - want[i % 3]) <= 1e-6 * r for i, r in got.items())


def test_triangles_are_counted_on_numbered_vertices(spark):
    names = ["ann", "bob", "cid", "dan", "eve", None]
    vertices = spark.createDataFrame([(v,) for v in names * 2], "id string")
    pairs = [("ann", "bob"), ("bob", "ann"), ("bob", "cid"), ("cid", "ann"), ("dan", "ann"), ("bob", "dan"), ("eve", "eve"), ("eve", "ann"), ("ann", "bob")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    numbers = spark.createDataFrame(list(zip(names, range(6))), "id string, v int")
    moved = numbered_edges(numbers, edges)
    assert [t for _, t in moved.dtypes] == ["int", "int"]
    assert sorted(map(tuple, moved.collect())) == sorted({(names.index(a), names.index(b)) for a, b in pairs if a != b})
    assert {r.id: r.triangle_count for r in triangle_counts(vertices, edges).collect()} == {"ann": 2, "bob": 2, "cid": 1, "dan": 1, "eve": 0, None: 0}


def test_approx_distinct_reviewers_within_five_percent(spark, sf001):
    got = {r.city: r.reviewer_estimate for r in reviews.approx_distinct_reviewers_per_city(spark, sf001).collect()}
    _, rows = duckdb_rows(
        sf001,
        "SELECT b.city, count(DISTINCT r.user_id) FROM review r JOIN business b ON r.business_id = b.business_id "
        "WHERE b.city IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {r[0] for r in rows}
    for city, exact in rows:
        assert abs(got[city] - exact) <= 0.05 * exact


@pytest.mark.parametrize("q,col", [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")])
def test_length_quantiles_rank_error(spark, sf001, q, col):
    got = {r.stars: r[col] for r in reviews.approx_review_length_quantiles(spark, sf001).collect()}
    per = defaultdict(list)
    for _, stars, text in _current(sf001):
        if stars is not None and text is not None:
            per[stars].append(len(text))
    assert set(got) == set(per)
    for stars, lengths in per.items():
        lengths.sort()
        n = len(lengths)
        value = got[stars]
        assert value in lengths
        lo = lengths.index(value)
        hi = n - 1 - lengths[::-1].index(value)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n

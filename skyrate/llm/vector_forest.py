"""Near-duplicate vectors by a forest of random projection trees.

Each tree splits the vectors again and again at the median of a random
projection. Vectors near a split go to both sides, so close pairs seldom
part, and several trees make a miss unlikely. The trees are fitted on a bounded
sample. Where a leaf of the sample still stands for too many vectors, it is
split further at its centre. All vectors of a leaf are compared by their cosine in
double precision; a leaf returns how many links each vector has and what
connects them, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.llm.staging import staged
from skyrate.operators.graph import connected_components

COSINE = 0.95
TREES = 4
SAMPLE_ROWS = 50_000  # vectors that the trees are fitted on
SAMPLE_LEAF = 512  # of them in a leaf
LEAF_ROWS = 2048  # vectors that a leaf should hold
TASK_ROWS = 8192  # vectors that one task compares; larger leaves are dealt out in parts
SPILL = 0.03  # distance from a split, for vectors of length 1, within which a vector goes to both sides
BLOCK = 1024  # rows of the cosine matrix that are computed at a time


def grow(vectors: np.ndarray, times: float, rng: np.random.Generator) -> tuple[list, np.ndarray]:
    """A tree fitted on a sample that stands for ``times`` as many vectors.

    Its nodes are (direction, median, left, right), the root first. A leaf is
    (centre, levels), with the number of levels to split below it; these have
    the directions that come with the nodes.
    """
    nodes: list = []

    def unit(count: int) -> np.ndarray:
        directions = rng.standard_normal((count, vectors.shape[1]))
        return directions / np.linalg.norm(directions, axis=1)[:, None]

    def add(rows: np.ndarray) -> int:
        at = len(nodes)
        direction = unit(1)[0]
        height = vectors[rows] @ direction
        middle = float(np.median(height))
        below = height <= middle
        parts = 0 < below.sum() < len(rows) and (np.abs(height - middle) > SPILL).mean() > 0.5  # or most would go to both sides
        levels = int(np.ceil(np.log2(max(1.0, len(rows) * times / LEAF_ROWS)))) if parts else 0
        nodes.append((vectors[rows].mean(axis=0), levels))
        if parts and len(rows) > SAMPLE_LEAF:
            nodes[at] = (direction, middle, add(rows[below]), add(rows[~below]))
        return at

    add(np.arange(len(vectors)))
    return nodes, unit(max(node[1] for node in nodes if len(node) == 2))


def leaves(tree: tuple[list, np.ndarray], vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf that vectors reach, with their row numbers."""
    nodes, directions = tree
    reached = [(0, 0, 0, np.arange(len(vectors)))]
    while reached:
        at, level, cell, rows = reached.pop()
        if not len(rows):
            continue
        if len(nodes[at]) == 4:
            direction, middle, *sides = nodes[at]
            left, right = [(side, 0, 0) for side in sides]
        elif level < nodes[at][1]:
            direction = directions[level]
            middle = nodes[at][0] @ direction
            left, right = (at, level + 1, 2 * cell), (at, level + 1, 2 * cell + 1)
        else:
            yield (at << 40) + cell, rows
            continue
        height = vectors[rows] @ direction
        reached += [(*left, rows[height <= middle + SPILL]), (*right, rows[height > middle - SPILL])]


def unit_rows(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def new_links(units: np.ndarray, memberships: list[np.ndarray], leaf: int) -> np.ndarray:
    """Which vectors of a leaf are close, without pairs that share a leaf of a smaller number, where they count."""
    near = np.empty((len(units), len(units)), bool)
    for i in range(0, len(units), BLOCK):
        near[i : i + BLOCK] = units[i : i + BLOCK] @ units.T >= COSINE
    near = np.triu(near, 1)
    linked = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
    if len(linked):
        row = np.repeat(linked, [len(memberships[i]) for i in linked])
        other = np.concatenate([memberships[i] for i in linked])
        row, other = row[other < leaf], other[other < leaf]
        order = np.argsort(other, kind="stable")
        for rows in np.split(row[order], np.flatnonzero(np.diff(other[order])) + 1):
            if len(rows) > 1:
                near[np.ix_(rows, rows)] = False
    return near | near.T


def first_reached(near: np.ndarray) -> np.ndarray:
    """For each row the first one that it is connected with, or -1 for a row without links."""
    first = np.full(len(near), -1)
    for start in np.flatnonzero(near.any(axis=1)):
        front = np.array([start]) if first[start] < 0 else np.zeros(0, np.int64)
        while len(front):
            first[front] = start
            front = np.flatnonzero(near[front].any(axis=0) & (first < 0))
    return first


def vector_links(vectors: DataFrame, seed: int = 11) -> DataFrame:
    """How the rows ``(id, copies, embedding)`` with distinct, usable embeddings are linked.

    For each leaf and each vector with links that count there: ``id``, the
    ``copies`` of all vectors linked with it, ``others``, and ``root``, a
    vector that it is connected with.
    """
    sample = vectors.orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).select("embedding").toPandas()
    times = vectors.count() / max(1, len(sample))
    rng, forest = np.random.default_rng(seed), {}
    for size, part in sample.groupby(sample["embedding"].map(len)):
        forest[size] = [grow(unit_rows(part["embedding"]), times, rng) for _ in range(TREES)]
    shipped = vectors.sparkSession.sparkContext.broadcast(forest)  # bounded by the sample
    rare = [([(None, 0)], None)]  # one leaf for vectors of a length that the sample lacks

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["embedding"].map(len)):
                units = unit_rows(part["embedding"])
                found = [((tree << 60) + leaf, rows) for tree, nodes in enumerate(shipped.value.get(size, rare)) for leaf, rows in leaves(nodes, units)]
                row = np.concatenate([rows for _, rows in found])
                leaf = np.repeat([leaf for leaf, _ in found], [len(rows) for _, rows in found])
                ends = np.cumsum(np.bincount(row, minlength=len(part)))[:-1]
                yield part.assign(size=size, leaves=np.split(leaf[np.argsort(row, kind="stable")], ends))

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, leaf, low, high = key
        near = new_links(unit_rows(frame["embedding"]), frame["leaves"].tolist(), leaf)
        if low != high:  # pairs within one part are compared elsewhere
            part = frame["part"].to_numpy()
            near &= part[:, None] != part
        first, ids, copies = first_reached(near), frame["id"].to_numpy(), frame["copies"].to_numpy()
        linked = np.flatnonzero(first >= 0)
        others = [int(copies[near[i]].sum()) for i in linked]
        return pd.DataFrame({"id": ids[linked], "others": others, "root": ids[first[linked]]})

    kind = vectors.schema["embedding"].dataType.simpleString()
    columns = f"id long, copies long, embedding {kind}, size int, leaves array<long>"
    placed = staged(vectors.select("id", "copies", "embedding").mapInPandas(spread, columns), "vector_leaves")
    sizes = placed.select("size", F.explode("leaves").alias("leaf")).groupBy("size", "leaf").agg(F.count(F.lit(1)).alias("n"))
    parts = F.ceil(F.col("n") / (TASK_ROWS // 2)).cast("int").alias("parts")
    large = staged(sizes.where(F.col("n") > TASK_ROWS).select("size", "leaf", parts), "large_leaves")  # stored, so that its size decides how it is joined
    rows = placed.select("*", F.explode("leaves").alias("leaf")).join(large, ["size", "leaf"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("id", "copies", "embedding", "leaves", "part", "size", "leaf", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return rows.groupBy("size", "leaf", "low", "high").applyInPandas(compare, "id long, others long, root long")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Per row of ``(vec_id, embedding)``: vec_id, n_links, component_id and kept.

    Equal vectors count as one in the search and are linked with each other.
    Vectors that are null, zero, or hold nulls or non-finite numbers link with
    nothing, nor do vectors of different lengths. Null ids are never the
    smallest of a component. Other columns are ignored.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = staged(vectors.select("vec_id", "embedding", F.coalesce(good, F.lit(False)).alias("good")), "vectors")
    classes = rows.where("good").groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = staged(classes.withColumn("id", F.monotonically_increasing_id()), "distinct_vectors")
    links = staged(vector_links(classes), "vector_links")
    others = links.groupBy("id").agg(F.sum("others").alias("others"))
    edges = links.where("id <> root").select(F.col("root").alias("src"), F.col("id").alias("dst")).distinct()
    roots = connected_components(others.select("id"), edges)
    linked = classes.join(others, "id", "left").join(roots, "id", "left").withColumn("root", F.coalesce("component", "id"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    found = linked.join(smallest, "root").select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    result = rows.where("good").join(found, "embedding").select("vec_id", "n_links", "component_id")
    result = result.unionByName(rows.where("not good").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every vector of the table with its number of links and its component."""
    return near_duplicate_vectors(spark.read.parquet(f"{input_dir}/embeddings.parquet"))

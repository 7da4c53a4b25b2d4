"""Pack documents into fixed-length training sequences by fitted length patterns.

Only the histogram of piece lengths decides a packing, and it has at most
``capacity`` bins however many documents there are. Patterns of up to three
lengths that fill a sequence exactly are enumerated, their repeat counts are
fitted to the histogram by non-negative least squares and rounded down to
what is there, and what remains is packed best-fit on the histogram. The
plan is a short list of runs; every piece then finds its place from its rank
among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyrate.llm.staging import staged
from skyrate.llm.tokens import read_spec, token_batches

NUMBERS = [StructField("_part", LongType()), StructField("_within", LongType())]


def cut_pieces(batches: Iterator[pa.RecordBatch], capacity: int = 1024) -> Iterator[pa.RecordBatch]:
    """Cut ``(doc_id, ids)`` into pieces of at most ``capacity`` ids.

    A document that fits stays whole. Of a longer one the first piece takes
    the remainder, so that all others are full. A document without ids has
    no piece. Yields doc_id, piece, start (ids of the document before it),
    length and the piece's ids.
    """
    for batch in batches:
        rows: dict[str, list] = {"row": [], "piece": [], "start": [], "length": [], "ids": []}
        for row, ids in enumerate(batch.column("ids").to_pylist()):
            n = len(ids or b"") // 4
            ends = range((n - 1) % capacity + 1, n + 1, capacity) if n else ()
            for piece, end in enumerate(ends):
                start = 0 if piece == 0 else end - capacity
                for k, v in zip(rows, (row, piece, start, end - start, ids[4 * start : 4 * end])):
                    rows[k].append(v)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(rows["row"], pa.int64())),
                pa.array(rows["piece"], pa.int32()), pa.array(rows["start"], pa.int64()),
                pa.array(rows["length"], pa.int64()), pa.array(rows["ids"], pa.binary()),
            ],
            ["doc_id", "piece", "start", "length", "ids"],
        )


def number_pieces(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Add the task (``_part``) and each piece's number among the task's pieces of its length (``_within``)."""
    from pyspark import TaskContext

    seen = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy(zero_copy_only=False)
        if len(length) and not (np.nanmin(length) >= 1 and np.nanmax(length) <= capacity and np.isfinite(length.astype(float)).all()):
            raise ValueError(f"a length is not between 1 and {capacity}")
        length = length.astype(np.int64)
        order = np.argsort(length, kind="stable")
        first = np.searchsorted(length[order], length[order])
        within = np.empty(len(length), np.int64)
        within[order] = np.arange(len(length)) - first + seen[length[order]]
        seen += np.bincount(length, minlength=capacity + 1)
        part = np.full(len(length), TaskContext.get().partitionId(), np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part), pa.array(within)], [*batch.schema.names, "_part", "_within"])


def exact_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of one to three present lengths that sum to ``capacity``, largest first, padded with 0."""
    there = np.zeros(capacity + 1, bool)
    there[present] = True
    there[0] = True
    a, b = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    c = capacity - a - b
    good = (a >= b) & (b >= c) & (c >= 0)
    good &= there[np.where(good, c, 0)]
    return np.stack([a[good], b[good], c[good]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 600) -> np.ndarray:
    """Repeat counts x >= 0 that minimise the squared error between the patterns' lengths and the histogram.

    Accelerated projected gradient steps; the pattern matrix has at most
    three entries a column, so it is applied by counting.
    """
    size = len(histogram)
    used = np.bincount(patterns.ravel(), minlength=size)
    used[0] = 1
    weight = 1.0 / np.sqrt(np.maximum(used, 1))  # evens out how many patterns share a length
    weight[0] = 0.0
    bound = 9.0 * max(1.0, float((weight**2 * used).max()))
    x = np.zeros(len(patterns))
    y, pace = x, 1.0
    for _ in range(steps):
        made = sum(np.bincount(patterns[:, k], y, size) for k in range(3))
        error = weight**2 * (made - histogram)
        after = np.maximum(0.0, y - error[patterns].sum(axis=1) / bound)
        quicker = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        y, x, pace = after + (pace - 1) / quicker * (after - x), after, quicker
    return x


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit decreasing over counts: (how many sequences, their lengths)."""
    spaces: dict[int, list[list]] = {}
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            space = next((s for s in range(length, capacity) if spaces.get(s)), None)
            if space is None:
                each = min(n, capacity // length)
                new = n // each
                spaces.setdefault(capacity - each * length, []).append([new, (length,) * each])
                n -= new * each
                continue
            count, lengths = spaces[space].pop()
            each = min(n, space // length)
            taken = min(count, n // each)
            if count > taken:
                spaces[space].append([count - taken, lengths])
            spaces.setdefault(space - each * length, []).append([taken, lengths + (length,) * each])
            n -= taken * each
    return [(count, lengths) for rows in spaces.values() for count, lengths in rows if count]


def packing_plan(histogram: np.ndarray, capacity: int) -> pd.DataFrame:
    """Runs of places: ``n`` pieces of ``length``, from rank ``rank`` on, go to sequences ``sequence``, ... at ``offset``."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    chosen: list[tuple[int, tuple[int, ...]]] = []
    if len(patterns):
        repeats = fit_repeats(patterns, left.astype(float))
        for i in np.argsort(-repeats, kind="stable"):
            n = int(repeats[i])
            if n < 1:
                break
            lengths = tuple(int(v) for v in patterns[i] if v)
            n = min(n, *(int(left[v]) // lengths.count(v) for v in lengths))
            if n > 0:
                chosen.append((n, lengths))
                for v in lengths:
                    left[v] -= n
    chosen += best_fit(left, capacity)
    rank, runs, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for n, lengths in chosen:
        offset = 0
        for v in lengths:
            runs.append((v, int(rank[v]), n, sequence, offset))
            rank[v] += n
            offset += v
        sequence += n
    return pd.DataFrame(runs, columns=["length", "rank", "n", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    Columns of these two names are replaced; all others stay.
    """
    rows = pieces.drop("sequence_id", "offset")
    numbered = StructType([*rows.schema.fields, *NUMBERS])
    return place_pieces(rows.mapInArrow(lambda batches: number_pieces(batches, capacity), numbered), capacity)


def place_pieces(numbered: DataFrame, capacity: int) -> DataFrame:
    """Give numbered pieces their places. They are stored once, so that numbers hold when a task is repeated, and never shuffled.

    A piece's rank among all of its length is its number in its task plus the
    pieces of the tasks before. These sums are one short row per task; Spark
    broadcasts them up to its limit and else joins them by task.
    """
    rows = staged(numbered, "packing")
    counts = rows.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("_part", "length", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    shifts = staged(shifts.groupBy("_part").agg(F.map_from_entries(F.collect_list(F.struct("length", "_shift"))).alias("_shifts"), F.map_from_entries(F.collect_list(F.struct("length", "_n"))).alias("_counts")), "packing_ranks")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in shifts.select(F.explode("_counts").alias("length", "n")).groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        histogram[row.length] = row.n
    plan = packing_plan(histogram, capacity)
    runs = rows.sparkSession.sparkContext.broadcast({k: plan[k].to_numpy(np.int64) for k in plan.columns})

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        r = runs.value
        width = int(r["rank"].max()) + 1 + int(r["n"].max())
        at = np.searchsorted(r["length"] * width + r["rank"], length.to_numpy() * width + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": r["sequence"][at] + rank.to_numpy() - r["rank"][at], "offset": r["offset"][at]})

    ranked = rows.join(shifts.select("_part", "_shifts"), "_part")
    rank = F.col("_within") + F.element_at("_shifts", F.col("length"))
    placed = ranked.withColumn("_place", place(F.col("length").cast("long"), rank))
    return placed.select(*[c for c in numbered.columns if c not in ("_part", "_within")], "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Encode whole documents, close each with ``end_id``, cut and pack them; each piece keeps its ``ids``."""
    spec = spark.sparkContext.broadcast(read_spec(spark, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return number_pieces(cut_pieces(token_batches(batches, spec.value, "spaces", end_id), capacity), capacity)

    source = docs.select("doc_id", "text")
    types = StructType([source.schema["doc_id"], *StructType.fromDDL("piece int, start long, length long, ids binary").fields, *NUMBERS])
    return place_pieces(source.mapInArrow(pieces, types), capacity)


def pack_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document of the table, packed into sequences of at most 1024 tokens, which are shown as a checksum."""
    packed = packed_documents(spark, spark.read.parquet(f"{input_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

"""Benchmark decontamination: find and remove passages of test items in training text.

The windows of ten words of all items are hashed and broadcast; every document
is scanned for them in one pass, without a shuffle, and each hit is verified
word by word. A benchmark too large for one broadcast is cut into parts that
are searched one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrate.llm.staging import staged
from skyrate.llm.tokens import small_batches

WINDOW = 10  # words
MAX_WORDS = 2_000_000  # of the benchmark, broadcast at once
PIECE_WORDS = 10_000  # longer items are cut into overlapping pieces
MAX_HIT_SHARE = 0.5  # of a document's words; with more the document goes
SPACE = ord(" ")
# Letters and digits of ASCII in lower case and all other characters make words; everything else separates them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else SPACE for b in range(256)).lower()
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, from the golden ratio
FILTER_BITS = 22

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hits", T.ArrayType(T.LongType())),  # first word and end of each run of hit words, one run after another
    T.StructField("items", T.ArrayType(T.StringType())),
])


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each window of ``width`` word codes."""
    out = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for k in range(width if len(out) else 0):
        out = (out ^ (out >> np.uint64(29))) * MULTIPLIER + codes[k : k + len(out)]
    return out


class WindowSet:
    """The windows of some item pieces, sorted by hash for each width, with the words to verify them."""

    def __init__(self, pieces: list[tuple[str, bytes]], window: int):
        self.items = sorted({item for item, _ in pieces})
        number = {item: i for i, item in enumerate(self.items)}
        self.vocabulary: dict[bytes, int] = {}
        codes, found, position = [], {}, 0
        for item, text in pieces:
            words = text.split()
            codes += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]  # 0 stands for any other word
            width = min(window, len(words))
            found.setdefault(width, []).append((position, len(words) - width + 1, number[item]))
            position += len(words)
        self.codes = np.array(codes, np.uint64)
        self.widths = {}
        for width, runs in found.items():
            first, count, item = (np.array(x, np.int64) for x in zip(*runs))
            start = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
            hashes = window_hashes(self.codes, width)[start]
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
            self.widths[width] = seen, hashes[order], start[order], np.repeat(item, count)[order]

    def search(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Width, places and item numbers of all verified windows in a sequence of word codes."""
        for width, (seen, hashes, start, item) in self.widths.items():
            here = window_hashes(codes, width)
            place = np.flatnonzero(seen[(here >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(hashes, here[place], side) for side in ("left", "right"))
            count = high - low
            place = np.repeat(place, count)
            which = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(len(place))
            same = np.ones(len(place), bool)
            for k in range(width):
                same &= codes[place + k] == self.codes[start[which] + k]
            yield width, place[same], item[which[same]]


def item_pieces(benchmark: DataFrame, window: int) -> DataFrame:
    """``item`` (the item_id as text) and the normalised ``words`` of each piece, with their number ``n``.

    Pieces of one item overlap by a word less than a window, so that each window lies whole in one piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                words = (text or "").encode().translate(WORD_BYTES).split()
                for first in range(0, max(min(len(words), 1), len(words) - window + 1), PIECE_WORDS):
                    piece = words[first : first + PIECE_WORDS + window - 1]
                    rows.append((item, b" ".join(piece), len(piece)))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int64()))], ["item", "words", "n"])

    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return rows.mapInArrow(cut, "item string, words binary, n long")


def mark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_words: int = MAX_WORDS) -> DataFrame:
    """``docs`` with a column ``overlap``: words, hit words, runs of hit words, and the items they come from.

    A word is hit if it lies in any occurrence of ``window`` consecutive words
    of an item, or of a whole item with fewer. ``docs`` needs ``text`` and
    ``benchmark`` ``item_id`` and ``text``; all columns of ``docs`` but one
    named ``overlap`` stay. Null texts have no words, null item ids count as
    empty text, rows that share an id count as one item.
    """
    pieces = item_pieces(benchmark, window)
    total = pieces.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = -(-total // max_words) or 1
    rows = docs.drop("overlap").withColumn("overlap", F.lit(None).cast(OVERLAP))
    for part in range(parts):
        share = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part) if parts > 1 else pieces
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet([(r.item, bytes(r.words)) for r in share.select("item", "words").collect()], window))
        rows = rows.mapInArrow(overlap_scan(windows, rows.columns), rows.schema)
        if part + 1 < parts:
            rows = staged(rows, "overlaps")  # one broadcast in a task at a time
    return rows


def overlap_scan(windows, names: list[str]):
    """A function that adds the hits of one broadcast set of windows to those that ``overlap`` holds."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = windows.value
        for batch in small_batches(batches, "text"):
            words, sizes = [], []
            for text in batch.column("text").to_pylist():
                found = (text or "").encode().translate(WORD_BYTES).split()
                sizes.append(len(found))
                words += found
                words.append(b"")  # no window reaches into the next text
            codes = np.fromiter(map(index.vocabulary.get, words, repeat(0)), np.uint64, len(words))
            first = np.cumsum(np.array(sizes, np.int64) + 1) - np.array(sizes, np.int64) - 1
            change = np.zeros(len(codes) + 1, np.int64)
            items: dict[int, set] = {}
            for row, old in enumerate(batch.column("overlap").to_pylist()):
                if old and old["hits"]:
                    np.add.at(change, first[row] + np.array(old["hits"]), np.tile([1, -1], len(old["hits"]) // 2))
                    items[row] = set(old["items"])
            for width, place, item in index.search(codes):
                np.add.at(change, place, 1)
                np.add.at(change, place + width, -1)
                row = np.searchsorted(first, place, "right") - 1
                for r, i in np.unique(np.stack([row, item], axis=1), axis=0).tolist():
                    items.setdefault(r, set()).add(index.items[i])
            edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
            owner = np.searchsorted(first, edges, "right") - 1
            hits: dict[int, list] = {}
            for r, e in zip(owner.tolist(), edges.tolist()):
                hits.setdefault(r, []).append(e - int(first[r]))
            marks = [
                {"n_words": n, "n_hit": sum(hits.get(r, [])[1::2]) - sum(hits.get(r, [])[::2]), "hits": hits.get(r, []), "items": sorted(items.get(r, []))}
                for r, n in enumerate(sizes)
            ]
            columns = [batch.column(i) for i in range(len(names) - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(marks, ARROW_OVERLAP)], names=names)

    return scan


ARROW_OVERLAP = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


def without_hits(text: str, hits: list[int]) -> str:
    """The text without its runs of hit words; what stands around them stays."""
    raw = text.encode()
    inside = np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != SPACE
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    kept, at = [], 0
    for a, b in zip(hits[::2], hits[1::2]):
        kept.append(raw[at : start[a]])
        at = end[b - 1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, max_share: float = MAX_HIT_SHARE, window: int = WINDOW) -> DataFrame:
    """``docs`` without passages of the benchmark; a document with a larger share of hit words than ``max_share`` goes."""
    marked = mark_overlaps(docs, benchmark, window).where(F.col("overlap.n_hit") <= max_share * F.col("overlap.n_words"))
    names, at = docs.drop("overlap").columns, docs.drop("overlap").columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [o["hits"] for o in batch.column("overlap").to_pylist()]
            texts = [without_hits(t, h) if h else t for t, h in zip(batch.column("text").to_pylist(), hits)]
            columns = [batch.column(i) for i in range(len(names))]
            columns[at] = pa.array(texts, batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return marked.mapInArrow(clean, docs.drop("overlap").schema)


def overlap_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document of the table with how much of it stands in the benchmark."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_overlaps(docs, spark.read.parquet(f"{input_dir}/benchmark.parquet")).select("doc_id", "overlap.*")
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )

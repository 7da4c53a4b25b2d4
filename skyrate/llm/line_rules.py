"""Quality rules: text statistics, and lines that many documents of a host share.

Lines are normalised and hashed, and for each host the distinct documents
that hold a line are counted. A line above the limits is boilerplate and is
removed; a document that loses most of its words that way is rejected.
Copies of one document must not make its lines look like boilerplate. Equal
texts count once, and the others are told apart by a sample of their passages
that few texts of the host hold: a few near-copies have the smallest of these
in common, and texts of a large group of near-copies have hardly any.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.llm.staging import staged
from skyrate.llm.tokens import small_batches

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words of a repeated passage
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_DOCUMENTS = 8  # a line of fewer documents of a host is never boilerplate
SAMPLE = 32  # passages of a text, those with the smallest hashes
MIN_OWN_SHARE = 1 / 3  # of a text's sampled passages; with fewer of its own it is a near-copy
MAX_REMOVED_SHARE = 0.8  # of a document's words in removed lines
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, from the golden ratio


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    code = dict(zip(words, range(len(words))))
    ids = np.fromiter(map(code.__getitem__, words), np.uint64, len(words))
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = (window ^ (window >> np.uint64(29))) * MULTIPLIER + ids[k : k + n] + np.uint64(1)
    order = np.argsort(window, kind="stable")
    same = window[order][1:] == window[order][:-1]
    if not same.any():
        return 0
    cover = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    np.add.at(cover, np.flatnonzero(twice), 1)
    np.add.at(cover, np.flatnonzero(twice) + WINDOW, -1)
    return int((np.cumsum(cover) > 0).sum())


def sampled_passages(words: list[bytes]) -> list[int]:
    """The ``SAMPLE`` smallest hashes of the text's five-word passages; a shorter text is one passage."""
    from xxhash import xxh64_intdigest

    if not words:
        return []
    ids = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(WINDOW, len(words))
    passage = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        passage = (passage ^ (passage >> np.uint64(29))) * MULTIPLIER + ids[k : k + len(passage)]
    passage = (passage ^ (passage >> np.uint64(32))) * MULTIPLIER
    return np.unique(passage)[:SAMPLE].view(np.int64).tolist()


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, list[int], list[int], list[int], list[int]]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; per line with a word: its number, hash and words; sampled passages."""
    from xxhash import xxh64_intdigest

    text = text or ""
    raw = text.encode()
    words = raw.split()
    spaces = sum(map(text.count, " \t\n\x0b\x0c\r"))
    places, hashes, sizes = [], [], []
    lines: Counter = Counter()
    for place, line in enumerate(raw.split(b"\n")):
        inside = line.split()
        if inside:
            lines[line] += 1
            places.append(place)
            hashes.append(xxh64_intdigest(b" ".join(inside).lower()) - (1 << 63))
            sizes.append(len(inside))
    repeated = sum(lines.values()) - len(lines)
    return len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), repeated, repeated_words(words), places, hashes, sizes, sampled_passages(raw.lower().split())


def judge_documents(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, the statistics, removed_lines, base_failed and kept.

    ``removed_lines`` numbers the boilerplate lines of the text from 0. Needs
    doc_id and text and the host's column; others are ignored. A null text
    has no words and fails; null hosts form one host; repeated rows each get
    the same result.
    """
    source = docs.select("doc_id", F.col(f"`{host_col}`").cast("string").alias("host"), F.xxhash64("text").alias("text_hash"), "text")
    id_type = source.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = list(zip(*map(text_statistics, batch.column("text").to_pylist())))
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
            columns = [batch.column(k) for k in ("doc_id", "host", "text_hash")] + [pa.array(x, t) for x, t in zip(found, kinds)]
            yield pa.RecordBatch.from_arrays(columns, schema.split("|"))

    schema = "doc_id|host|text_hash|n_words|word_chars|n_symbols|n_dup_lines|n_repeat_words|places|hashes|sizes|passages"
    types = f"doc_id {id_type}, host string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, places array<int>, hashes array<long>, sizes array<int>, passages array<long>"
    texts = staged(source.mapInArrow(read, types).withColumn("row", F.monotonically_increasing_id()), "text_statistics")

    distinct = texts.join(texts.groupBy("host", "text_hash").agg(F.min("row").alias("row")).select("row"), "row", "left_semi")
    passages = distinct.select("row", F.size("passages").alias("sampled"), F.explode("passages").alias("passage"), "host")
    passages = passages.select("row", "sampled", F.xxhash64("host", "passage").alias("passage"))
    rare = passages.groupBy("passage").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < MIN_DOCUMENTS).select("passage")
    own = passages.join(rare, "passage").groupBy("row", "sampled").agg(F.count(F.lit(1)).alias("n"), F.min("passage").alias("mark"))
    own = own.where(F.col("n") >= MIN_OWN_SHARE * F.col("sampled")).select("row", "mark")
    held = distinct.select("row", "host", F.explode(F.array_distinct("hashes")).alias("hash")).join(own, "row", "left")
    held = held.groupBy("host", "hash", F.coalesce("mark", F.lit(0)).alias("mark")).agg(F.count(F.lit(1)))  # all near-copies of large groups count as one
    common = held.groupBy(F.col("host").alias("of"), "hash").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= MIN_DOCUMENTS)
    lines = texts.select("row", "host", F.explode(F.arrays_zip("places", "hashes", "sizes")).alias("line")).select("row", "host", "line.*")
    hit = lines.join(common, F.col("host").eqNullSafe(F.col("of")) & (F.col("hashes") == F.col("hash")))
    removed = hit.groupBy("row").agg(F.sort_array(F.collect_list("places")).alias("removed_lines"), F.sum("sizes").alias("removed_words"))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.coalesce("removed_words", F.lit(0)) > MAX_REMOVED_SHARE * F.col("n_words")
    return texts.join(removed, "row", "left").select(
        "doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
    )


def apply_rules(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that are kept, their boilerplate lines removed and ``n_chars``, if there, counted anew."""
    verdicts = judge_documents(docs, host_col).where("kept").groupBy("doc_id", "text_hash").agg(F.first("removed_lines").alias("_removed"))
    verdicts = verdicts.withColumnsRenamed({"doc_id": "_id", "text_hash": "_text"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    left = F.filter(F.split("text", "\n", -1), lambda line, place: ~F.array_contains("_removed", place))
    text = F.when(F.size("_removed") > 0, F.array_join(left, "\n")).otherwise(F.col("text"))
    cleaned = docs.join(verdicts, same).withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def judge_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with its statistics and whether it is kept."""
    return judge_documents(spark.read.parquet(f"{input_dir}/documents.parquet")).drop("text_hash")

"""Token archive compressed by a Re-Pair grammar.

Documents are stored in ascending order of their id, in blocks of about
half a million tokens. In each block the most frequent neighbouring pairs are
replaced by new symbols, again and again while that pays. A block holds its
rules, the number of tokens each rule stands for, and the symbols that are
left; no pair crosses the end of a document, so the lengths alone tell where
a document starts and it can be decoded without those before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrate.llm.tokens import binary_rows, gather, read_spec, token_batches
from skyrate.session import run_folder

BLOCK_TOKENS = 500_000
FIRST_RULE = 1 << 20  # symbols from here on are rules; token ids are smaller
RULES_A_ROUND = 4096
SLOT_BITS = 20  # pairs are counted in so many bits' worth of hash slots
MIX = 0x1E3779B97F5  # odd, so that pairs stay distinct when multiplied
MIN_COUNT = 12  # a rarer pair saves less than its rule costs
MIN_GAIN = 0.03  # of the symbols; a round that saves less is the last


def repair(ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs; ``last`` marks the symbol that ends a document.

    Returns the rules (left and right symbol of each), the symbols left over
    and their ``last``. Every round counts all pairs, by hash slot, and gives
    the most frequent ones a rule each. Of pairs that share a slot one can get
    a rule; the others wait for the next round.
    """
    symbols, rules = ids.astype(np.int32), np.zeros((0, 2), np.int64)
    while len(symbols) > 1 and len(rules) <= FIRST_RULE - RULES_A_ROUND:
        # Symbols have up to 21 bits. Multiplied, a pair is still told by its slot and the bits below it.
        mixed = (symbols[:-1].astype(np.int64) << 21 | symbols[1:]) * MIX & (1 << 42) - 1
        slot, tag = mixed >> 42 - SLOT_BITS, (mixed & (1 << 42 - SLOT_BITS) - 1).astype(np.int32)
        slot[last[:-1]] = 1 << SLOT_BITS  # a place of their own, never chosen
        owner = np.zeros((1 << SLOT_BITS) + 1, np.int32)
        owner[slot] = tag
        slot[owner[slot] != tag] = 1 << SLOT_BITS
        counts = np.bincount(slot, minlength=len(owner))[:-1]
        top = np.flatnonzero(counts >= MIN_COUNT)
        if len(top) > RULES_A_ROUND:
            top = top[np.argpartition(-counts[top], RULES_A_ROUND)[:RULES_A_ROUND]]
        if not len(top):
            break
        rule_of = np.full(len(owner), -1, np.int16)
        rule_of[top] = np.arange(len(top))
        rule = rule_of[slot]
        at = np.flatnonzero(rule >= 0)
        fresh = np.concatenate([[True], np.diff(at) > 1])  # of overlapping pairs every other one is taken
        run = at[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        at = at[(at - run) & 1 == 0]
        symbols[at] = FIRST_RULE + len(rules) + rule[at].astype(np.int32)
        last[at] = last[at + 1]
        pairs = (top << 42 - SLOT_BITS | owner[top]) * pow(MIX, -1, 1 << 42) & (1 << 42) - 1
        rules = np.concatenate([rules, np.stack([pairs >> 21, pairs & (1 << 21) - 1], axis=1)])
        gain = len(at) / len(symbols)
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last = symbols[stay], last[stay]
        if gain < MIN_GAIN:
            break
    return rules, symbols, last


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    """How many tokens each rule stands for; rules only refer to earlier ones."""
    lengths = np.ones(len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[i] = (lengths[a - FIRST_RULE] if a >= FIRST_RULE else 1) + (lengths[b - FIRST_RULE] if b >= FIRST_RULE else 1)
    return lengths


def expand(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The tokens that the symbols stand for."""
    start = np.cumsum(lengths) - lengths
    text = FIRST_RULE + np.arange(len(rules))
    while (left := text >= FIRST_RULE).any():  # every pass replaces each rule by its pair
        at = (np.cumsum(1 + left) - 2)[left]
        pairs = rules[text[left] - FIRST_RULE]
        text = np.repeat(text, 1 + left)
        text[at], text[at + 1] = pairs[:, 0], pairs[:, 1]
    plain = symbols < FIRST_RULE
    known = int(symbols[plain].max(initial=-1)) + 1  # tokens stand for themselves
    code = np.where(plain, symbols, known + symbols - FIRST_RULE)
    ones = np.ones(known, np.int64)
    return gather(np.concatenate([np.arange(known, dtype=np.uint32), text.astype(np.uint32)]), np.concatenate([np.arange(known), known + start]), np.concatenate([ones, lengths]), code)[0]


def write_archive(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Encode ``(doc_id, text)``, close each document with ``end_id`` and write the blocks to ``path``.

    Null ids come first; rows that share an id are ordered by the hash of
    their text, which also spreads them over partitions. A null text is empty.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(docs.sparkSession, tokenizer_path))
    id_type = ordered.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            texts = table["ids"].to_pylist()
            sizes = np.array([len(t) // 4 for t in texts])
            last = np.zeros(int(sizes.sum()), bool)
            last[np.cumsum(sizes) - 1] = True
            rules, symbols, last = repair(np.frombuffer(b"".join(texts), "<u4"), last)
            kept = np.diff(np.concatenate([[0], np.flatnonzero(last) + 1]))
            arrays = [kept, rules.ravel(), rule_lengths(rules), symbols]
            ids = pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table["doc_id"].combine_chunks())
            place = [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()), pa.array([int(sizes.sum())], pa.int64()), ids]
            return pa.RecordBatch.from_arrays(place + [pa.array([a.astype("<u4").tobytes()]) for a in arrays], names)

        held, size, number = [], 0, 0
        for batch in token_batches(batches, spec.value, "words", end_id):
            held.append(batch)
            size += batch.column("ids").nbytes // 4
            if size >= BLOCK_TOKENS:
                yield block(held)
                held, size, number = [], 0, number + 1
        if sum(b.num_rows for b in held):
            yield block(held)

    names = ["part", "block", "n_tokens", "doc_ids", "doc_symbols", "rules", "rule_lengths", "symbols"]
    types = f"part int, block int, n_tokens long, doc_ids array<{id_type}>, doc_symbols binary, rules binary, rule_lengths binary, symbols binary"
    ordered.mapInArrow(pack, types).write.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Per document its doc_id, ``start`` (tokens of all documents before it) and ``ids`` (binary, little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = blocks.select("part", "block", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    above = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition of the archive
    parts = parts.select("part", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("shift"))
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("inside")).join(parts, "part")
    starts = starts.select("part", "block", (F.col("inside") + F.col("shift")).alias("first"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                kept, rules, lengths, symbols = (np.frombuffer(batch.column(k)[i].as_py(), "<u4").astype(np.int64) for k in ("doc_symbols", "rules", "rule_lengths", "symbols"))
                each = np.ones(len(symbols), np.int64)
                each[symbols >= FIRST_RULE] = lengths[symbols[symbols >= FIRST_RULE] - FIRST_RULE]
                sizes = np.add.reduceat(each, np.cumsum(kept) - kept)
                ids = binary_rows(expand(rules.reshape(-1, 2), lengths, symbols), sizes)
                start = np.cumsum(sizes) - sizes + batch.column("first")[i].as_py()
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[i].values, pa.array(start), ids], ["doc_id", "start", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(unpack, f"doc_id {id_type}, start long, ids binary")


def used_rules(rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Which rules the symbols need, directly or through other rules."""
    used = np.zeros(len(rules), bool)
    used[symbols[symbols >= FIRST_RULE] - FIRST_RULE] = True
    for i in range(len(rules) - 1, -1, -1):
        if used[i]:
            for s in rules[i].tolist():
                if s >= FIRST_RULE:
                    used[s - FIRST_RULE] = True
    return used


def read_documents(spark: SparkSession, path: str, doc_ids: list) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents asked for; of their blocks only the symbols of these documents are expanded."""
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    wanted = set(doc_ids)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                kept, rules, lengths, symbols = (np.frombuffer(batch.column(k)[i].as_py(), "<u4").astype(np.int64) for k in ("doc_symbols", "rules", "rule_lengths", "symbols"))
                held, rules = batch.column("doc_ids")[i].as_py(), rules.reshape(-1, 2)
                at = [k for k, doc_id in enumerate(held) if doc_id in wanted]
                end = np.cumsum(kept)
                mine = np.concatenate([np.arange(end[k] - kept[k], end[k]) for k in at] or [np.zeros(0, np.int64)])
                need = used_rules(rules, symbols[mine])
                number = np.cumsum(need) - 1 + FIRST_RULE  # the rules left are numbered anew
                few = np.where(rules[need] >= FIRST_RULE, number[np.maximum(rules[need] - FIRST_RULE, 0)], rules[need]) if need.any() else rules[:0]
                own = symbols[mine]
                own = np.where(own >= FIRST_RULE, number[np.maximum(own - FIRST_RULE, 0)], own) if need.any() else own
                each = np.ones(len(own), np.int64)
                each[own >= FIRST_RULE] = lengths[need][own[own >= FIRST_RULE] - FIRST_RULE]
                sizes = np.add.reduceat(each, np.cumsum(kept[at]) - kept[at]) if at else each
                yield pa.RecordBatch.from_arrays([pa.array([held[k] for k in at], batch.schema.field("doc_ids").type.value_type), binary_rows(expand(few, lengths[need], own), sizes)], ["doc_id", "ids"])

    asked = F.array(*[F.lit(d) for d in doc_ids]).cast(f"array<{id_type}>")
    return blocks.where(F.arrays_overlap("doc_ids", asked)).mapInArrow(fetch, f"doc_id {id_type}, ids binary")


def archive_table(spark: SparkSession, input_dir: str, tokenizer_path: str | None = None, path: str | None = None) -> DataFrame:
    """Archive every document of the table and report what the files hold."""
    path = path or run_folder(spark, "token_archive")
    write_archive(spark.read.parquet(f"{input_dir}/documents.parquet"), tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_archive(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

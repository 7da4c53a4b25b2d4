"""Near-duplicate documents by SimHash fingerprints and fuzzy Golay keys.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most three. The bits fall into three segments. The binary Golay code maps a
segment to the index of the codeword near it, and a segment with one changed
bit maps to one of at most six codewords that can be listed beforehand. By
the pigeonhole principle, three changed bits leave either

* at most one change in every segment, or
* one segment unchanged and another with at most one change,

so every linked pair shares a key made of codeword indices, or of one exact
segment and a codeword index. Rows with a common key meet in one run and are
checked bit by bit. A run reports links that connect what belongs together,
never all pairs of a dense group, so its output grows with its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.llm.staging import staged
from skyrate.llm.tokens import small_batches
from skyrate.operators.graph import connected_components

MAX_BITS = 3
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
GOLAY_POLYNOMIAL = 0b101011100011  # generator of the binary (23, 12) code
PAIRS_UP_TO = 12  # longer runs are searched cluster by cluster


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the words of a text, A-Z lower-cased; 0 without words.

    Words are split at ASCII white space. Shingles count as often as they
    occur; a text of fewer words has one, the whole sequence. A bit is set if
    more than half of the shingles' XXH64 values (seed 42) have it.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(g), 42) for g in grams), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per row its ``doc_id``, ``text_hash`` and ``fingerprint`` (its 64 bits as a signed long)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            bits = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(bits.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(compute, f"doc_id {id_type}, text_hash long, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndrome: remainder of 23-bit words modulo the generator polynomial."""
    left = words.astype(np.int64)
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GOLAY_POLYNOMIAL << (bit - 11)), left)
    return left


@lru_cache
def golay_offsets(width: int) -> np.ndarray:
    """Per syndrome up to six patterns; a word XOR a pattern is a codeword near it.

    The first is that of the word's own codeword, the others are those of the
    words with one of ``width`` bits changed; repeats are -1.
    """
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    leader = np.zeros(2048, np.int64)
    leader[_remainder(errors)] = errors  # the code is perfect: one error of up to three bits per syndrome
    flips = 1 << np.arange(width)
    every = np.arange(2048)
    near = np.stack([leader, *(leader[every ^ _remainder(np.array([f]))[0]] ^ f for f in flips)], axis=1)
    table = np.full((2048, 6), -1)
    for s, row in enumerate(near):
        found = list(dict.fromkeys(row.tolist()))
        table[s, : len(found)] = found
    return table


def fuzzy_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys, such that fingerprints within three bits share a key."""
    exact, near = [], []
    for first, width in SEGMENTS:
        word = (bits >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        patterns = golay_offsets(width)[_remainder(word)]
        exact.append(word)
        near.append(np.where(patterns < 0, -1, (word[:, None] ^ patterns) >> 11))
    rows, keys = [], []

    def add(tag: int, *parts: tuple[np.ndarray, int]) -> None:
        """Every combination of the parts' values; a part has some values per row, -1 for none, and a width."""
        key, good = np.full((len(bits), 1), tag, np.int64), np.ones((len(bits), 1), bool)
        for values, width in parts:
            key = ((key[:, :, None] << width) | np.maximum(values, 0)[:, None, :]).reshape(len(bits), -1)
            good = (good[:, :, None] & (values >= 0)[:, None, :]).reshape(len(bits), -1)
        rows.append(np.nonzero(good)[0])
        keys.append(key[good])

    center = [n[:, :1] for n in near]
    add(1, (near[0], 12), (center[1], 12), (near[2], 12))
    add(1, (center[0], 12), (near[1][:, 1:], 12), (center[2], 12))
    for tag, (i, j) in enumerate(permutations(range(3), 2), start=2):
        add(tag, (exact[i][:, None], 22), (near[j], 12))
    return np.concatenate(rows), np.concatenate(keys)


def _cluster_links(bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect everything within reach, at most one per fingerprint."""
    found, rest = [], np.unique(bits)
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            hit = np.bitwise_count(rest ^ at) <= MAX_BITS
            if hit.any():
                found.append((np.full(hit.sum(), at), rest[hit]))
                frontier.extend(rest[hit])
                rest = rest[~hit]
    return found


def run_links(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by key, found within each key's run."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(keys)))
    found = [x for s, n in zip(starts[sizes > PAIRS_UP_TO], sizes[sizes > PAIRS_UP_TO]) for x in _cluster_links(bits[s : s + n])]
    left = np.repeat(sizes, sizes)
    at = np.flatnonzero((left > 1) & (left <= PAIRS_UP_TO))
    for step in range(1, PAIRS_UP_TO):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        hit = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= MAX_BITS]
        found.append((bits[hit], bits[hit + step]))
    pairs = np.stack([np.concatenate([f[k] for f in found]) for k in (0, 1)], axis=1) if found else np.zeros((0, 2), np.uint64)
    pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    return pairs[:, 0], pairs[:, 1]


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within reach of each other; takes distinct ``fingerprint`` values."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 20_000):
                bits = np.asarray(batch.column("fingerprint").slice(i, 20_000)).view(np.uint64)
                rows, keys = fuzzy_keys(bits)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[rows].view(np.int64))], ["key", "fingerprint"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            a, b = run_links(*(np.concatenate(x) for x in zip(*parts)))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows whose last run may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, bits = np.asarray(batch.column("key")), np.asarray(batch.column("fingerprint")).view(np.uint64)
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held[-1][0][-1] != keys[0]):
                yield links([*held, (keys[:cut], bits[:cut])])
                held = []
            held.append((keys[cut:], bits[cut:]))
        if held:
            yield links(held)

    keyed = prints.select("fingerprint").mapInArrow(spread, "key long, fingerprint long")
    runs = keyed.repartition("key").sortWithinPartitions("key")
    return runs.mapInArrow(meet, "src long, dst long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, fingerprint (signed long), root and component_id.

    Rows reachable by links share ``root``, one of their fingerprints, and
    ``component_id``, their smallest doc_id.

    Needs columns doc_id and text; others are ignored. Equal fingerprints
    count once in the search, so exact copies cost nothing there. Null and
    empty texts have fingerprint 0 and link like any other. Null ids lose
    against any other; a component of null ids only has a null component_id.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    links = staged(fingerprint_links(distinct), "fingerprint_links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id"))
    roots = connected_components(ends, links).withColumnsRenamed({"id": "fingerprint", "component": "root"})
    linked = staged(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint_roots")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "root").select("fingerprint", "root", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest doc_id stays.

    Rows with the same id are told apart by their text; of rows equal in
    both, one stays. A null id stays only where its group has no other.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    chosen = near_duplicate_groups(docs, shingle).groupBy("root").agg(F.min(row).alias("row")).select("row._id", "row._text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    kept = docs.join(chosen, same, "left_semi").withColumn("_text", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def near_duplicate_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    groups = near_duplicate_groups(spark.read.parquet(f"{input_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""BPE encoding and decoding through a table of distinct words.

Documents are split into words in blocks. A block lists its distinct words
once and writes its texts as places in that list. The lists meet by word, so
that each distinct word of the corpus is encoded in one place only; the ids go
back to the blocks and are joined to the texts by position. Decoding joins
every id with its piece of the vocabulary.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.llm.tokens import binary_rows, gather, read_spec, small_batches, worker_encoder

BLOCK_WORDS = 3_000_000


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers below 2^35 in as few bytes as each needs, seven bits a byte, and how many bytes that is."""
    width = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    start = np.cumsum(width) - width
    out = np.zeros(int(width.sum()), np.uint8)
    for k in range(5):
        at = width > k
        out[start[at] + k] = values[at] >> 7 * k & 127 | np.where(width[at] > k + 1, 128, 0)
    return out, width


def unpack_numbers(packed: np.ndarray) -> np.ndarray:
    end = np.flatnonzero(packed < 128)
    start = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
    values = np.zeros(len(end), np.int64)
    for k in range(5):
        at = start + k <= end
        values[at] |= (packed[start[at] + k].astype(np.int64) & 127) << 7 * k
    return values


def word_blocks(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[tuple]:
    """Blocks of whole texts: number, doc ids, words of each text, each word's code, and the words by shard.

    A shard lists its words from the most frequent on. A word's code is its
    place in that list times the number of shards, plus the shard, so that
    frequent words have small codes.
    """
    from pyspark import TaskContext

    def block() -> tuple:
        distinct = list(code)
        shard = np.fromiter((crc32(w) % shards for w in distinct), np.int64, len(distinct))
        text = np.concatenate(codes)
        order = np.lexsort((-np.bincount(text, minlength=len(distinct)), shard))
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        place = np.empty(len(order), np.int64)
        place[order] = (np.arange(len(order)) - cuts[shard[order]]) * shards + shard[order]
        lists = {s: [distinct[i] for i in order[a:b]] for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a}
        return (TaskContext.get().partitionId() << 32) + number, ids, sizes, place[text], lists

    number, code, ids, sizes, codes, total = 0, {}, [], [], [np.zeros(0, np.int64)], 0
    for batch in small_batches(batches, "text"):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words = (text or "").encode().split()
            for w in words:
                if w not in code:
                    code[w] = len(code)
            codes.append(np.fromiter(map(code.__getitem__, words), np.int64, len(words)))
            ids.append(doc_id)
            sizes.append(len(words))
            total += len(words)
        if total >= BLOCK_WORDS:
            yield block()
            number, code, ids, sizes, codes, total = number + 1, {}, [], [], [np.zeros(0, np.int64)], 0
    if ids:
        yield block()


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row of ``docs``: doc_id, ``ids`` (binary, little-endian unsigned 32-bit) and the ``decoded`` text.

    For tokenizers that drop white space and have no decoder of their own, so
    that decoding joins the pieces with spaces. A null text is empty; null and
    repeated ids stay. ``docs`` is read twice and must give the same rows in
    the same partitions both times, as stored tables do; if it doesn't, the
    job fails rather than return wrong ids.
    """
    spark = docs.sparkSession
    text = read_spec(spark, tokenizer_path)
    parsed = json.loads(text)
    if parsed.get("decoder") is not None:
        raise ValueError("this tokenizer has a decoder of its own")
    pieces = {**parsed["model"]["vocab"], **{t["content"]: t["id"] for t in parsed["added_tokens"]}}
    vocabulary = np.full(max(pieces.values()) + 1, "", object)
    vocabulary[list(pieces.values())] = list(pieces)
    spec, piece_of = spark.sparkContext.broadcast(text), spark.sparkContext.broadcast(vocabulary)  # as large as the vocabulary
    narrow = "<u2" if len(vocabulary) <= 1 << 16 else "<u4"
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _, _, lists in word_blocks(batches, shards):
            columns = [pa.array([block] * len(lists), pa.int64()), pa.array(list(lists), pa.int32()), pa.array([b"\n".join(w) for w in lists.values()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "shard", "words"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(spec.value, "words")
        for batch in batches:
            for i in range(batch.num_rows):
                words = batch.column("words")[i].as_py()
                ids, sizes = encoder.encode(words.decode().split("\n"))
                columns = [batch.column("block").slice(i, 1), batch.column("shard").slice(i, 1), pa.array([crc32(words)], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([pack_numbers(sizes)[0].tobytes()]), pa.array([ids.astype(narrow).tobytes()])], ["block", "shard", "check", "sizes", "ids"])

    def place_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, sizes, codes, lists in word_blocks(batches, shards):
            check = sum(crc32(b"\n".join(w)) for w in lists.values())
            packed, width = pack_numbers(codes)
            ends = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]
            texts = pa.array([packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            columns = [pa.array([block] * len(ids), pa.int64()), pa.array([check] * len(ids), pa.int64()), pa.array(ids, arrow_id), texts]
            yield pa.RecordBatch.from_arrays(columns, ["block", "check", "doc_id", "codes"])

    def join_back(texts: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("shard")
        if len(texts) and sum(words["check"].to_pylist()) != texts["check"][0].as_py():
            raise ValueError("the documents changed between two reads; store them first")
        lists = [unpack_numbers(np.frombuffer(w, np.uint8)) for w in words["sizes"].to_pylist()]
        size = np.concatenate([np.zeros(0, np.int64), *lists])
        known = np.frombuffer(b"".join(words["ids"].to_pylist()), narrow).astype(np.uint32)
        first = np.zeros(shards, np.int64)
        first[words["shard"].to_pylist()] = np.cumsum([0, *map(len, lists)])[:-1]
        packed = np.frombuffer(b"".join(texts["codes"].to_pylist()), np.uint8)
        ends = np.cumsum([0, *map(len, texts["codes"].to_pylist())])
        counts = np.diff(np.concatenate([[0], np.cumsum(packed < 128)])[ends])
        codes = unpack_numbers(packed)
        ids, each = gather(known, np.cumsum(size) - size, size, first[codes % shards] + codes // shards)
        ends = np.concatenate([[0], np.cumsum(each)])[np.concatenate([[0], np.cumsum(counts)])]
        decoded = pa.array([" ".join(piece_of.value[ids[a:b]]) for a, b in zip(ends[:-1], ends[1:])], pa.string())
        return pa.table({"doc_id": texts["doc_id"], "ids": binary_rows(ids, np.diff(ends)), "decoded": decoded})

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_id = to_arrow_type(id_type)
    words = source.mapInArrow(list_words, "block long, shard int, words binary").repartition(shards, "shard")
    encoded = words.mapInArrow(encode_words, "block long, shard int, check long, sizes binary, ids binary")
    texts = source.mapInArrow(place_words, f"block long, check long, doc_id {id_type.simpleString()}, codes binary")
    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(join_back, f"doc_id {id_type.simpleString()}, ids binary, decoded string")


def encode_table(spark: SparkSession, input_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document of the table; ids and texts are kept as their digests."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    coded = encode_and_decode(docs, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

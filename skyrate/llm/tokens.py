"""Token ids of whole texts, equal to those of the ``tokenizers`` library.

Byte-pair encoders never merge across the boundary of a pre-token, so a text
can be cut at white space and each distinct chunk encoded once per worker.
Two kinds of cut keep every pre-token whole:

* ``"words"``: for encoders that drop white space, any run of ASCII white space;
* ``"spaces"``: for byte-level encoders that glue one space to the next word,
  in front of every space. A text where such a space stands between other
  white space goes to the library whole, since a run of white space is one
  pre-token there.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
SPLIT_RUN = re.compile(r"(?<=\s) (?=\s|\Z)")
# Split patterns of the two kinds of tokenizer.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BREAK = "\ue000"  # stands between byte-level chunks that are encoded in one call


def read_spec(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON definition, read through Spark so that any storage works."""
    return spark.read.text(path, wholetext=True).first()[0]


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for; bytes that cannot be printed are written from U+0100 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printed)))}


class JoinedEncoder:
    """Encodes many chunks in one call of ``tiktoken``, with the same ids as the ``tokenizers`` library.

    Takes the two kinds of tokenizer that ``joined_encoder`` knows. It is
    kept to Latin text, which all Unicode versions class alike.
    """

    def __init__(self, parsed: dict, words: bool):
        import regex
        import tiktoken

        self.words = words
        self.added = [t["content"] for t in parsed["added_tokens"]]
        value, ranks = byte_values(), {}
        for piece, i in parsed["model"]["vocab"].items():
            if piece not in self.added:
                body = piece.removesuffix("</w>") if words else piece
                ranks[bytes(value[c] for c in body) + b"\n" * (body != piece)] = i  # a line feed marks the end of a word
        if words:
            # The same split for the characters that ``plain`` lets through, as classes that ``re`` matches quickly.
            few = "".join(map(chr, range(0x130)))
            letters, numbers = ("".join(regex.findall(kind, few)) for kind in (r"\p{L}", r"\p{N}"))
            self.pieces = re.compile(WORD_SPLIT.replace(r"\p{L}", letters).replace(r"\p{N}", numbers) + "|\r").findall
            self.plain = re.compile("[!-~\u00a1-\u00ac\u00ae-\u012f]*").fullmatch
            self.between, split = "\r", r"[^\n\r]+\n|\r"
            self.mark = ranks[b"\r"]
        else:
            self.plain = re.compile("[\t\n\r -~\u00a1-\u024f]*").fullmatch
            self.between, self.mark = BREAK, max(ranks.values()) + len(self.added) + 1
            ranks[BREAK.encode()] = self.mark
            split = BREAK + "|" + BYTE_LEVEL_SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[^\s\p{{L}}\p{{N}}{BREAK}]").replace(r"(?!\S)", rf"(?![^\s{BREAK}])")
        self.encoding = tiktoken.Encoding("joined", pat_str=split, mergeable_ranks=ranks, special_tokens={})

    def takes(self, texts: list[str]) -> list[bool]:
        """Whether each text is one that this encoder gets right."""
        joined = BREAK.join(texts)
        added = [a for a in self.added if a in joined]
        plain = [m is not None for m in map(self.plain, texts)]
        return [p and not any(a in t for a in added) for p, t in zip(plain, texts)] if added else plain

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's number of ids."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        joined = self.between.join(texts)
        if self.words:
            joined = "\n".join([*self.pieces(joined.lower()), ""])  # the pattern skips the line feed after a mark
        ids = self.encoding.encode_to_numpy(joined)
        marks = ids == self.mark
        ends = np.concatenate([[-1], np.flatnonzero(marks), [len(ids)]])
        return ids[~marks].astype(np.uint32), np.diff(ends) - 1


def joined_encoder(spec: str) -> JoinedEncoder | None:
    """The quick encoder of a plain byte-level tokenizer, or of one with lower-cased words and word ends; None for any other."""
    parsed = json.loads(spec)
    split, model = parsed.get("pre_tokenizer") or {}, parsed["model"]
    if any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges")):
        return None
    if split.get("type") == "ByteLevel":
        plain = not parsed.get("normalizer") and not split.get("add_prefix_space") and split.get("use_regex", True)
        return JoinedEncoder(parsed, False) if plain and not model.get("end_of_word_suffix") else None
    steps = [n["type"] for n in (parsed.get("normalizer") or {}).get("normalizers", [])]
    kinds = split.get("pretokenizers") or [{}]
    words = kinds[0].get("pattern") == {"Regex": WORD_SPLIT} and [k["type"] for k in kinds[1:]] == ["ByteLevel"]
    return JoinedEncoder(parsed, True) if words and steps == ["NFC", "Replace", "Lowercase"] and model.get("end_of_word_suffix") == "</w>" else None


class ChunkEncoder:
    """Encodes texts and remembers the ids of up to ``keep`` distinct chunks, the frequent ones longest."""

    def __init__(self, spec: str, cut: str, keep: int = 250_000):
        from tokenizers import Tokenizer

        if cut not in ("words", "spaces"):
            raise ValueError(f"unknown cut: {cut}")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.quick = joined_encoder(spec)
        self.cut, self.keep = cut, keep
        self.code: dict = {}
        self.start, self.length, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Keep the third of the chunks that was used most."""
        stay = np.sort(np.argsort(-self.uses, kind="stable")[: self.keep // 3])
        chunks = list(self.code)
        self.code = {chunks[c]: i for i, c in enumerate(stay.tolist())}
        self.ids, self.length = gather(self.ids, self.start, self.length, stay)
        self.start, self.uses = np.cumsum(self.length) - self.length, self.uses[stay] // 2

    def _chunks(self, text: str) -> list:
        """Chunks of a text cut at "spaces". A tuple holds text to encode as it stands; others lack their leading space."""
        if LOOSE_SPACE.search(text) and SPLIT_RUN.search(text):
            return [(text,)]
        chunks: list = text.split(" ")
        chunks[0] = (chunks[0],)
        return chunks

    def _text(self, chunk) -> str:
        if self.cut == "words":
            return chunk
        return chunk[0] if isinstance(chunk, tuple) else " " + chunk

    def _learn(self, chunks: list) -> None:
        slow = chunks
        if self.quick:
            texts = chunks if self.cut == "words" else [self._text(c) for c in chunks]
            plain = self.quick.takes(texts)
            self._add(list(compress(chunks, plain)), *self.quick.encode(list(compress(texts, plain))))
            slow = [c for c, p in zip(chunks, plain) if not p]
        lists = [e.ids for e in self.tokenizer.encode_batch_fast([self._text(c) for c in slow], add_special_tokens=False)]
        self._add(slow, np.fromiter((i for x in lists for i in x), np.uint32), np.fromiter(map(len, lists), np.int64, len(lists)))

    def _add(self, chunks: list, ids: np.ndarray, length: np.ndarray) -> None:
        self.code.update(zip(chunks, range(len(self.code), len(self.code) + len(chunks))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.uses = np.concatenate([self.uses, np.zeros_like(length)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and each text's number of ids. A null counts as empty."""
        texts = [t or "" for t in texts]
        if self.cut == "words" or not self.quick:
            return self._encode_chunks(texts)
        # Whole byte-level texts are encoded as quickly as their chunks are looked up.
        plain = np.array(self.quick.takes(texts), bool)
        first, second = np.flatnonzero(plain), np.flatnonzero(~plain)
        parts = [self.quick.encode([texts[i] for i in first]), self._encode_chunks([texts[i] for i in second])]
        ids, length = (np.concatenate(p) for p in zip(*parts))
        return gather(ids, np.cumsum(length) - length, length, np.argsort(np.concatenate([first, second])))

    def _encode_chunks(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.code) > self.keep:
            self._forget()
        if self.cut == "words":
            whole = pa.array(texts, pa.large_string())
            if self.quick and not any(a in t for a in self.quick.added for t in texts):
                # No pre-token goes on from a letter to a mark or digit, so words are the same with and without punctuation.
                whole = pa.compute.replace_substring_regex(whole, r"([A-Za-z])([!-@\[-`{-~])", r"\1 \2")
            lists = pa.compute.ascii_split_whitespace(whole)
            ends, found = lists.offsets.to_numpy(), lists.values.dictionary_encode()
            chunks, place = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        else:
            lists = [self._chunks(text) for text in texts]
            ends = np.cumsum([0, *map(len, lists)])
            chunks = [chunk for one in lists for chunk in one]
            place = np.arange(len(chunks))
        codes = np.fromiter(map(self.code.get, chunks, repeat(-1)), np.int64, len(chunks))
        missing = np.flatnonzero(codes < 0)
        if len(missing):
            unknown = [chunks[i] for i in missing.tolist()]
            self._learn(list(dict.fromkeys(unknown)))
            codes[missing] = np.fromiter(map(self.code.__getitem__, unknown), np.int64, len(missing))
        codes = codes[place]
        self.uses += np.bincount(codes, minlength=len(self.uses))
        ids, length = gather(self.ids, self.start, self.length, codes)
        total = np.concatenate([[0], np.cumsum(length)])[ends]
        return ids, np.diff(total)


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices ``values[start[c] : start[c] + length[c]]`` for each code ``c``."""
    n = length[codes]
    ends = np.cumsum(n)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(start[codes] - (ends - n), n) + np.arange(total)], n


def binary_rows(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value per row, holding its ids as little-endian unsigned 32-bit integers."""
    ends = np.concatenate([[0], np.cumsum(lengths)]) * 4
    if ends[-1] < 2**31:
        return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(ids.astype("<u4"))])
    return pa.array([ids[a // 4 : b // 4].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the texts of each hold about ``max_bytes``; a longer text stays alone and whole."""
    for batch in batches:
        size = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), np.int64))
        first = 0
        while first < batch.num_rows:
            before = size[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(size, before + max_bytes, "right")))
            yield batch.slice(first, end - first)
            first = end


_encoders: dict = {}


def worker_encoder(spec: str, cut: str) -> ChunkEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    key = hash((spec, cut))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(spec, cut)
    return _encoders[key]


def token_batches(batches: Iterator[pa.RecordBatch], spec: str, cut: str, end_id: int | None = None) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id`` and ``ids`` for batches of ``doc_id`` and ``text``, for use inside a task.

    Whole texts are encoded whatever their length. A null text counts as empty.
    """
    encoder = worker_encoder(spec, cut)
    for batch in small_batches(batches, "text"):
        ids, lengths = encoder.encode(batch.column("text").to_pylist())
        if end_id is not None:
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), binary_rows(ids, lengths)], ["doc_id", "ids"])

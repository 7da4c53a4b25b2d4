"""Encoding, packing, archiving and sharding against the tokenizers library and plain Python."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyrate.llm import grammar, packing, word_table
from skyrate.llm.tokens import ChunkEncoder

# Made up for the test: characters that are hard for splitting at white space.
PARTS = [" ", " ", "  ", "\n", "\t", " ", "\x1c", "a", "Bc", "é", "é", "'s", "1", "!", "<|endoftext|>", "ß", "Σ", "中", " ", "😀"]
WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
SCHEMA = "doc_id long, text string, shard string, ids string"  # the last two clash with names the jobs use


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(n, longest=14):
    rnd = random.Random(5)
    return ["".join(rnd.choice(PARTS) for _ in range(rnd.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "same text", "same text", "long word " * 3000, *odd_texts(60)]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(7, "second of its id", "x", None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected(docs, name, end):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + end) for r in docs.collect()], tokenizer


def key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


@pytest.mark.parametrize(("name", "cut"), [(WORDS, "words"), (BYTES, "spaces")])
def test_chunks_give_the_library_ids(name, cut):
    path = tokenizer_path(name)
    texts = odd_texts(5000)
    encoder, tokenizer = ChunkEncoder(open(path, encoding="utf-8").read(), cut, keep=500), Tokenizer.from_file(path)
    for i in range(0, len(texts), 1000):
        ids, sizes = encoder.encode(texts[i : i + 1000])
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        assert [p.tolist() for p in parts] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts[i : i + 1000]]


def test_word_table_encodes_and_decodes_as_the_library(docs):
    want, tokenizer = expected(docs, WORDS, [])
    got = [(r.doc_id, bytes(r.ids), r.decoded) for r in word_table.encode_and_decode(docs, tokenizer_path(WORDS)).collect()]
    want = [(i, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in want]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_archive_returns_every_token_in_order(spark, docs, tmp_path):
    want, _ = expected(docs, WORDS, [1])
    grammar.write_archive(docs, tokenizer_path(WORDS), f"{tmp_path}/archive")
    got = sorted(grammar.read_archive(spark, f"{tmp_path}/archive").collect(), key=lambda r: r.start)
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=key) == sorted(((i, np.array(x, "<u4").tobytes()) for i, x in want), key=key)
    ids = [r.doc_id for r in got]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert [r.start for r in got] == np.cumsum([0] + [len(r.ids) // 4 for r in got])[:-1].tolist()


def test_single_documents_come_back_without_their_block(spark, tmp_path, monkeypatch):
    texts = ["the same words again and again " * 40, "other text", "", "the same words " * 90]
    rows = spark.createDataFrame([(i, texts[i % 4]) for i in range(60)], "doc_id long, text string")
    grammar.write_archive(rows, tokenizer_path(WORDS), f"{tmp_path}/archive")
    every = {r.doc_id: bytes(r.ids) for r in grammar.read_archive(spark, f"{tmp_path}/archive").collect()}
    for asked in ([3, 17, 41, 999], [2], [999]):
        got = {r.doc_id: bytes(r.ids) for r in grammar.read_documents(spark, f"{tmp_path}/archive", asked).collect()}
        assert got == {i: every[i] for i in asked if i in every}


def test_words_are_learnt_once_whatever_follows_them():
    spec = open(tokenizer_path(WORDS), encoding="utf-8").read()
    encoder, tokenizer = ChunkEncoder(spec, "words"), Tokenizer.from_str(spec)
    words, marks = ["Tree", "river", "stone", "don", "we"], [",", ".", "!?", "'t", "'lls", "-", "_", "5", "&&"]
    texts = [f"{w}{m}" for w in words for m in marks]
    assert encoder.encode(texts)[0].tolist() == [i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids]
    assert len(encoder.code) == len(words) + len(marks)
    texts = [f"{m}{w}{m}{w}\u00e9{m} {w}<|endoftext|>{w}{m}" for w in words for m in marks]  # made up for the test
    assert encoder.encode(texts)[0].tolist() == [i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids]
    texts = [t.replace("<|endoftext|>", "<") for t in texts]
    assert encoder.encode(texts)[0].tolist() == [i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids]


def test_every_rule_of_a_large_grammar_is_told_apart():
    rnd = np.random.default_rng(3)
    phrases = rnd.integers(0, grammar.FIRST_RULE, (6000, 6))
    ids = np.append(phrases[rnd.integers(0, 6000, 90_000)].ravel(), 1).astype(np.uint32)
    rules, symbols, _ = grammar.repair(ids, ids == 1)
    assert len(rules) > 2 * grammar.RULES_A_ROUND and len(symbols) < len(ids) / 2
    assert np.array_equal(grammar.expand(rules, grammar.rule_lengths(rules), symbols), ids)


def test_grammar_shrinks_repeats_and_keeps_documents_apart():
    ids = np.array(([5, 6, 7, 8] * 50 + [1]) * 40 + [9, 9, 9, 9, 9, 1], np.uint32)
    last = ids == 1
    rules, symbols, ends = grammar.repair(ids, last.copy())
    lengths = grammar.rule_lengths(rules)
    assert len(symbols) < len(ids) / 8 and ends.sum() == last.sum()
    assert grammar.expand(rules, lengths, symbols).tolist() == ids.tolist()


def test_packed_pieces_rebuild_every_document(docs):
    want, _ = expected(docs, BYTES, [2])
    got = packing.packed_documents(docs.sparkSession, docs, tokenizer_path(BYTES), capacity=128).collect()
    pieces = []
    for i, ids in want:
        first = (len(ids) - 1) % 128 + 1
        for piece, end in enumerate(range(first, len(ids) + 1, 128)):
            start = 0 if piece == 0 else end - 128
            pieces.append((i, piece, start, end - start, np.array(ids[start:end], "<u4").tobytes()))
    assert sorted(((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in got), key=key) == sorted(pieces, key=key)
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for rows in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(rows)])
        assert [o for o, _ in sorted(rows)] == ends[:-1].tolist() and ends[-1] <= 128


def test_packing_comes_close_to_the_lower_bound():
    lengths = np.minimum(np.random.default_rng(1).lognormal(5.5, 0.9, 50_000).astype(int) + 1, 1024)
    histogram = np.bincount(lengths, minlength=1025)
    plan = packing.packing_plan(histogram, 1024)
    assert np.array_equal(plan.groupby("length")["n"].sum().reindex(range(1025), fill_value=0), histogram)
    assert (plan["sequence"] + plan["n"]).max() <= 1.002 * lengths.sum() / 1024 + 1

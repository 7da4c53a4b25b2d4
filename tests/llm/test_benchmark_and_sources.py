"""Benchmark passages and source divergence, against plain versions on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

from skyrate.llm import decontamination, source_divergence

WORDS = "alpha Beta gamma delta Éta zeta eta2 theta iota kappa lambda mu".split()


def text(rnd, n, words=WORDS):
    return "".join(rnd.choice(words) + rnd.choice([" ", "\n", ", ", "-"]) for _ in range(n))


def plain_overlap(doc, items, window=10):
    """Hit words and items by comparing every window with every other."""

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))

    words, hit, found = split(doc), set(), set()
    for item, t in items:
        other = split(t)
        width = min(window, len(other))
        windows = {tuple(other[i : i + width]) for i in range(len(other) - width + 1)} if other else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def overlap_rows(rnd):
    items = [(i, text(rnd, rnd.choice([0, 1, 3, 9, 10, 11, 40]), WORDS[2:] + ["odd%d" % i])) for i in range(12)]
    items += [(3, items[5][1]), (None, text(rnd, 15, ["only", "here", "stands"])), (77, None), (78, items[11][1])]
    docs = [(i, text(rnd, rnd.randint(0, 60)) + (rnd.choice(items)[1] or "") + text(rnd, 5), "x") for i in range(150)]
    return items, docs + [(150, None, None), (None, "", "x"), (7, docs[7][1], "x"), (151, "word " * 5000 + (items[6][1] or ""), "x")]


def test_overlaps_equal_a_plain_comparison(spark):
    items, docs = overlap_rows(random.Random(5))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string, overlap string").repartition(3)
    named = [("" if i is None else i, t) for i, t in items]
    want = sorted((str(d), *plain_overlap(t, named)) for d, t, _ in docs)
    for limit in (decontamination.MAX_WORDS, 60):  # the second needs several broadcasts
        rows = decontamination.mark_overlaps(frame, benchmark, max_words=limit).collect()
        assert sorted((str(r.doc_id), r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in rows) == want
    assert any(n for _, _, n, _ in want) and not all(n for _, _, n, _ in want)


def test_long_items_are_cut_without_losing_a_window(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 4)
    item = " ".join(f"w{i}" for i in range(40))
    pieces = decontamination.item_pieces(spark.createDataFrame([(1, item)], "item_id long, text string"), 10).collect()
    windows = {tuple(bytes(p.words).split()[i : i + 10]) for p in pieces for i in range(p.n - 9)}
    assert windows == {tuple(item.encode().split()[i : i + 10]) for i in range(31)}


def test_passages_are_removed_and_the_rest_stays(spark):
    passage = " ".join(f"q{i}" for i in range(12))
    docs = [(1, f"Before this, {passage.upper()}! After it, more words stand here; they are fine and stay as they are."), (2, passage), (3, "clean é"), (4, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = {r.doc_id: r.text for r in decontamination.remove_overlaps(frame, benchmark).collect()}
    assert left == {1: docs[0][1].replace(passage.upper(), ""), 3: "clean é", 4: None}
    assert decontamination.remove_overlaps(frame, benchmark.limit(0)).count() == 4
    assert decontamination.remove_overlaps(frame.limit(0), benchmark).count() == 0


def test_overlap_table(spark, tmp_path):
    spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(10, "B"), (9, "c!")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: tuple(r)[1:] for r in decontamination.overlap_table(spark, str(tmp_path)).collect()}
    assert rows == {1: (3, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True), 2: (1, 0, 0, hashlib.sha256(b"").hexdigest(), False)}


def plain_audit(docs, least, top):
    """The audit with ordinary dictionaries and exact whole numbers."""
    docs = [tuple(v or "" for v in d) for d in docs]
    out = set()
    for lang in {d[0] for d in docs}:
        terms = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t))) for g, s, t in docs if g == lang]
        held = Counter(t for _, ts in terms for t in set(ts))
        kept = sorted(t for t, n in held.items() if n >= least)
        counts = {s: Counter() for s, _ in terms}
        for s, ts in terms:
            counts[s].update(t for t in ts if held[t] >= least)
        all_terms = sum(counts.values(), Counter())

        def prices(c):
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}

        p = {s: prices(c) for s, c in counts.items()}
        q = prices(all_terms)
        for s in counts:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in counts if o != s]
            ranked = [("pair", sorted(pairs, key=lambda x: (-x[0], x[1].encode())))]
            own = [((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]), t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            ranked.append(("term", sorted(own, key=lambda x: (-x[0], x[1].encode()))[:top]))
            out |= {(lang, s, part, item, value, i) for part, rows in ranked for i, (value, item) in enumerate(rows, 1)}
    return out


def test_audit_equals_plain_arithmetic(spark, monkeypatch):
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choice("abéñ") for _ in range(rnd.randint(1, 4))) for _ in range(300)]
    docs = [(rnd.choice(["en", "en", "fr", None]), f"s{rnd.randint(0, 8)}", text(rnd, rnd.randint(0, 60), rnd.sample(vocabulary, 40))) for _ in range(400)]
    docs += [("en", None, None), ("de", "alone", "no term is common"), ("de", "other", ""), ("en", "s1", "Xy " * 3000)]
    frame = spark.createDataFrame(docs, "lang string, source string, text string").withColumn("term", source_divergence.F.lit(1)).repartition(4)
    want = plain_audit(docs, 10, 10)
    assert {tuple(r) for r in source_divergence.audit_sources(frame).collect()} == want
    for name, size in (("ROW_BLOCK", 3), ("COLUMN_BLOCK", 50), ("SLICE", 8)):  # many blocks instead of one
        monkeypatch.setattr(source_divergence, name, size)
    assert {tuple(r) for r in source_divergence.audit_sources(frame).collect()} == want
    assert source_divergence.audit_sources(frame.limit(0)).count() == 0

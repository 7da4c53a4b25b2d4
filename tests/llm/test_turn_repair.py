"""Repair of conversations, against a search through all edits of small made-up ones."""

import hashlib
import heapq
import random
import re

from skyrate.llm import turn_repair

COST = {"D": 3, "I": 2, "K": 0, "R": 2}
GOOD = re.compile(r"(s?(ua)+)?\Z")


def faults(rows):
    """The first fault of each (role, text)."""
    seen, out = set(), []
    for role, text in rows:
        left = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def plain_repair(rows):
    """Cheapest cost, first letters and repaired rows, by trying edits in order of cost and letters."""
    bad = faults(rows)
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, i, done = heapq.heappop(heap)
        if i == len(rows) and GOOD.match("".join(r[:1] for r, _ in done)):
            return cost, audit, done
        if len(done) <= len(rows) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 2, audit + "I", i, (*done, (role, ""))))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, done))
            if bad[i] not in ("blank", "duplicate"):
                extra = bad[i] == "truncated"
                if rows[i][0][:1] in ("s", "u", "a"):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, (*done, rows[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, (*done, (role, rows[i][1]))))


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    rows = [t[1:] for t in turns]
    bad = faults(rows)
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, done = plain_repair(rows)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest()
    return gaps, bad.count("blank"), bad.count("duplicate"), bad.count("truncated"), illegal, cost, audit, digest


def made_up(rnd, n):
    texts = ["Yes.", "No!", "cut", " \n", "", "é?", "So. ", "well"]
    return [(rnd.choice([None, *range(7)]), rnd.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), rnd.choice(texts)) for _ in range(n)]


def test_repair_equals_a_search_through_all_edits(spark, monkeypatch):
    rnd = random.Random(4)
    talks = {i: made_up(rnd, rnd.randint(1, 6)) for i in range(150)} | {None: made_up(rnd, 4)}
    rows = [(c, *t, "x") for c, turns in talks.items() for t in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(3)
    want = {c: plain_report(turns) for c, turns in talks.items()}
    for size in (turn_repair.SEGMENT, 2):  # the second cuts most conversations
        monkeypatch.setattr(turn_repair, "SEGMENT", size)
        got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(frame).collect()}
        assert got == want


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", None), (1, 1, None, "No role."), (2, None, "user", "Hi."), (3, 5, "user", "Same.")] + [(3, 5, "user", "Same.")] * 3000
    rows += [(4, i, ("user", "assistant")[i % 2], f"Turn {i}. " + "long " * 2000 + ".") for i in range(40)]
    report, repaired = turn_repair.repair_conversations(spark.createDataFrame(rows, schema))
    found = {r.conv_id: r for r in report.collect()}
    assert found[1].audit == "DD" and found[2].audit == "KI" and found[3].audit == "K" + "D" * 3000 + "I" and found[4].cost == 0
    kept = {(r.conv_id, r.place): (r.role, r.text) for r in repaired.collect()}
    assert kept[2, 1] == ("assistant", "") and kept[4, 39] == rows[-1][2:] and len(kept) == 44
    assert turn_repair.repair_report(spark.createDataFrame([], schema)).count() == 0

"""Conversation structure repair: the cheapest edits after which roles follow each other properly.

A repaired conversation has an optional system turn and then pairs of a user's
and an assistant's turn. Each row is kept, given another role or deleted, and
empty turns are inserted. The choice is a shortest path: a node is a row and
the role that stands last, and the weight of a path is one whole number. Its
high digits are the cost, its low digits the letters of the edits in order,
with zeros after the last one, so that the smallest number is the cheapest
path, and the first in alphabetical order among equals.

Long conversations are cut into segments. Each task finds the smallest number
for every way into and out of a segment, and these are then joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyrate.llm.staging import staged

DELETE, INSERT, KEEP, REROLE = "1234"  # digits in the order of the letters; 0 stands after the last edit
LETTERS = str.maketrans("1234", "DIKR")
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1  # of a row that stays although its text breaks off
DIGIT = 3  # bits
SPACES = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # roles that may come after the last one
STATES = list(FOLLOWS)
SEGMENT = 1000  # rows

PATH = "array<struct<cost: long, edits: string>>"
SEGMENTS = f"segment long, keys array<string>, copies array<long>, roles array<string>, paths {PATH}, " \
    "blank long, duplicate long, truncated long, illegal long, low long, high long, turns long"
PLANS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, " \
    "parts array<struct<segment: long, edits: string, place: long, state: string>>"


def row_key() -> Column:
    """Equal for rows that are equal in conversation, turn, role and text."""
    return F.sha2(F.to_json(F.struct("conv_id", "turn", "role", "digest")), 256)


def turn_facts(rows: DataFrame) -> DataFrame:
    """What the choice of edits needs to know of each row: no text, but its digest, its start and how it ends."""
    end = F.rtrim("text", F.lit(SPACES))
    mark = F.when(end == "", "blank").when(F.substring(end, -1, 1).isin(".", "!", "?"), "whole").otherwise("truncated")
    return rows.select("conv_id", "turn", "role", F.sha2("text", 256).alias("digest"), F.substring("text", 1, 32).alias("start"), mark.alias("mark"))


def insertions(paths: dict[str, tuple[int, int]], width: int) -> dict[str, tuple[int, int]]:
    """The best paths after up to two inserted turns; more never pay."""
    for _ in range(2):
        paths = edited(paths, width, lambda last: [(role, INSERT, COSTS[INSERT]) for role in FOLLOWS[last] if role != "s"], paths)
    return paths


def edited(paths: dict, width: int, edits: Callable[[str], list], others: dict | None = None) -> dict[str, tuple[int, int]]:
    """The smallest weight for each last role after one more edit, or without it among ``others``.

    A path is its weight and its number of edits; ``edits`` lists role, digit and cost.
    """
    best = dict(others or {})
    for last, (weight, n) in paths.items():
        for role, digit, cost in edits(last):
            new = weight + (cost << DIGIT * width) + (int(digit) << DIGIT * (width - 1 - n))
            if role not in best or new < best[role][0]:
                best[role] = new, n + 1
    return best


def segment_paths(rows: list[tuple[str, bool, bool, int]]) -> list[dict | None]:
    """Cost and edits of the best path from each last role before the rows to each after them; None if there is none.

    A row is its role's initial, whether it must go, whether its text breaks
    off, and how many equal rows stand there, of which only the first can stay.
    """
    width = sum(2 + copies for *_, copies in rows)
    out: list[dict | None] = []
    for entry in STATES:
        paths = {entry: (0, 0)}
        for initial, must_go, truncated, copies in rows:
            extra = TRUNCATED_COST if truncated else 0

            def edits(last: str) -> list[tuple[str, str, int]]:
                found = [(last, DELETE, COSTS[DELETE])]
                if not must_go:
                    found += [(role, REROLE, COSTS[REROLE] + extra) for role in FOLLOWS[last] if role != "s"]
                    if initial and initial in FOLLOWS[last]:
                        found.append((initial, KEEP, COSTS[KEEP] + extra))
                return found

            paths = edited(insertions(paths, width), width, edits)
            if copies > 1:
                more = copies - 1
                run = ((1 << DIGIT * more) - 1) // ((1 << DIGIT) - 1) * int(DELETE)
                paths = {r: (w + (more * COSTS[DELETE] << DIGIT * width) + (run << DIGIT * (width - n - more)), n + more) for r, (w, n) in paths.items()}
        out += [read_weight(*paths[state], width) if state in paths else None for state in STATES]
    return out


def read_weight(weight: int, n: int, width: int) -> dict:
    """Cost and edits that a weight holds."""
    cost = weight >> DIGIT * width
    return {"cost": cost, "edits": format(weight - (cost << DIGIT * width), "o").zfill(width)[:n] if n else ""}


def join_paths(first: list[dict | None], second: list[dict | None]) -> list[dict | None]:
    """The best paths through two neighbouring segments."""
    width = sum(max(len(p["edits"]) for p in paths if p) for paths in (first, second))
    out: list[dict | None] = []
    size = len(STATES)
    for entry in range(size):
        for last in range(size):
            best = None
            for middle in range(size):
                a, b = first[entry * size + middle], second[middle * size + last]
                if a and b:
                    edits = a["edits"] + b["edits"]
                    weight = (a["cost"] + b["cost"] << DIGIT * width) + (int(edits.ljust(width, "0") or "0", 8))
                    if best is None or weight < best[0]:
                        best = weight, len(edits)
            out.append(best and read_weight(*best, width))
    return out


def end_paths() -> list[dict | None]:
    """Paths after the last row: turns can still be inserted."""
    ways = [insertions({entry: (0, 0)}, 2) for entry in STATES]
    return [read_weight(*paths[state], 2) if state in paths else None for paths in ways for state in STATES]


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """The rows of each conversation in sorted batches, one at a time."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, 500) for row in batch.slice(part, 500).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def batches_of(rows: Iterator[dict], schema: pa.Schema, size: int = 500, max_chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text") or "")
        if len(held) == size or chars > max_chars:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def arrow_schema(df: DataFrame, types: str) -> tuple[str, pa.Schema]:
    """``types`` after the type of ``conv_id``, for Spark and for Arrow."""
    from pyspark.sql.pandas.types import to_arrow_schema

    ddl = f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {types}"
    return ddl, to_arrow_schema(StructType.fromDDL(ddl))


def cut_segments(rows: DataFrame) -> DataFrame:
    """Sorted rows in segments of at most ``SEGMENT`` different ones, with their faults and best paths."""
    facts = turn_facts(rows).groupBy("conv_id", "turn", "role", "start", "digest", "mark").agg(F.count(F.lit(1)).alias("copies"))
    first = facts.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("_at"))
    first = first.select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"), F.col("_at.turn").alias("_turn"), F.lit(True).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest")) & F.col("turn").eqNullSafe(F.col("_turn"))
    marked = facts.join(first, same, "left").select("conv_id", "turn", "role", "start", "digest", "mark", "copies", "first", row_key().alias("key"))
    order = ["conv_id", "turn", "role", "start", "digest"]
    ddl, schema = arrow_schema(rows, SEGMENTS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        def segment(conv_id, held: list[dict]) -> dict:
            nonlocal number
            number += 1
            count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
            path, last = [], None
            for row in held:
                initial, n = row["role"][:1], row["copies"]
                blank, seen = row["mark"] == "blank", not row["first"]
                broken = not blank and not seen and row["mark"] == "truncated"
                count["blank"] += n if blank else 0
                count["duplicate"] += 0 if blank else n - (not seen)
                count["truncated"] += broken
                count["illegal"] += n - 1 + (last is not None and not follows(last, initial))
                last = initial
                path.append((initial, blank or seen, broken, n))
            turns = [r["turn"] for r in held if r["turn"] is not None]
            return {
                "conv_id": conv_id, "segment": number, "keys": [r["key"] for r in held], "copies": [r["copies"] for r in held], "roles": [r["role"][:1] for r in held],
                "paths": segment_paths(path), **count, "low": min(turns, default=None), "high": max(turns, default=None), "turns": len(set(turns)),
            }

        def found() -> Iterator[dict]:
            for conv_id, turns in runs(batches):
                held: list[dict] = []
                for row in turns:
                    held.append(row)
                    if len(held) == SEGMENT:
                        yield segment(conv_id, held)
                        held = []
                if held:
                    yield segment(conv_id, held)

        number = TaskContext.get().partitionId() << 33
        yield from batches_of(found(), schema)

    return staged(marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, ddl), "conversation_segments")


def follows(last: str, initial: str) -> bool:
    """Whether two neighbouring roles may stand so."""
    return last in ROLES and initial != "" and initial in FOLLOWS[last]


def plan_edits(segments: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and letters of the best edits, and the edits of each segment."""
    ddl, schema = arrow_schema(segments, PLANS)

    def plan(conv_id, parts: list[dict]) -> dict:
        paths = [p["paths"] for p in parts] + [end_paths()]
        while len(paths) > 1:
            paths = [join_paths(*paths[i : i + 2]) if i + 1 < len(paths) else paths[i] for i in range(0, len(paths), 2)]
        width = max(len(p["edits"]) for p in paths[0] if p)
        ends = [p for state, p in zip(STATES, paths[0]) if state in ("", "a") and p]  # a conversation starts with no role before it
        best = min(ends, key=lambda p: (p["cost"] << DIGIT * width) + int(p["edits"].ljust(width, "0") or "0", 8))
        out, at, place, last = [], 0, 0, ""
        for part in parts:
            begin, before, state = at, place, last
            left = [r for r, n in zip(part["roles"], part["copies"]) for _ in range(n)][::-1]
            while left or (part is parts[-1] and at < len(best["edits"])):
                edit = best["edits"][at]
                role = None if edit == INSERT else left.pop()
                if edit != DELETE:
                    last = role if edit == KEEP else next(r for r in FOLLOWS[last] if r != "s")
                    place += 1
                at += 1
            out.append({"segment": part["segment"], "edits": best["edits"][begin:at], "place": before, "state": state})
        pairs = list(zip(parts, parts[1:]))
        seen = [p for p in parts if p["low"] is not None]
        joints = sum(a["high"] == b["low"] for a, b in zip(seen, seen[1:]))
        gaps = seen[-1]["high"] - seen[0]["low"] + 1 - sum(p["turns"] for p in seen) + joints if seen else 0
        total = {k: sum(p[k] for p in parts) for k in ("blank", "duplicate", "truncated", "illegal")}
        total["illegal"] += sum(not follows(a["roles"][-1], b["roles"][0]) for a, b in pairs)
        return {"conv_id": conv_id, "gaps": gaps, **total, "cost": best["cost"], "audit": best["edits"].translate(LETTERS), "parts": out}

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of((plan(conv_id, list(parts)) for conv_id, parts in runs(batches)), schema)

    together = segments.drop("keys").repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return staged(together.mapInArrow(plans, ddl), "conversation_plans")


def edited_rows(rows: DataFrame, segments: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, ``place`` from 0, role, text and the letter of the ``edit``."""
    steps = plans.select(F.explode("parts").alias("part")).select("part.*").join(segments.select("conv_id", "segment", "keys", "copies", "roles"), "segment")
    ddl, schema = arrow_schema(rows, "place long, role string, edit string, key string")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[dict]:
            for batch in batches:
                for part in batch.to_pylist():
                    left = [(k, r) for k, r, n in zip(part["keys"], part["roles"], part["copies"]) for _ in range(n)][::-1]
                    place, last = part["place"], part["state"]
                    for edit in part["edits"]:
                        key, role = (None, None) if edit == INSERT else left.pop()
                        if edit != DELETE:
                            last = role if edit == KEEP else next(r for r in FOLLOWS[last] if r != "s")
                            yield {"conv_id": part["conv_id"], "place": place, "role": None if edit == KEEP else ROLES[last], "edit": edit.translate(LETTERS), "key": key}
                            place += 1

        yield from batches_of(turns(), schema, 10_000)

    edits = steps.mapInArrow(apply, ddl)
    # The text goes through one shuffle: rows are grouped by the key that they are joined on.
    texts = rows.withColumn("digest", F.sha2("text", 256)).select(row_key().alias("key"), "role", "text")
    texts = texts.groupBy("key").agg(F.any_value("role").alias("_role"), F.any_value("text").alias("text"))
    kept = edits.where("key is not null").join(texts, "key").select("conv_id", "place", F.coalesce("role", "_role").alias("role"), "text", "edit")
    return kept.unionByName(edits.where("key is null").select("conv_id", "place", "role", F.lit("").alias("text"), "edit"))


def read_turns(rows: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report on each conversation, and its repaired rows.

    ``rows`` needs conv_id, turn, role and text; other columns are ignored.
    Rows go by turn (nulls first), then by role and text. A null role or text
    is empty; a null conv_id is a conversation of its own. Roles are told by
    their initials; one that is not a system's, user's or assistant's can't stay.

    The report has conv_id, ``gaps`` (turn numbers that are missing), rows
    whose first fault is to be ``blank``, ``duplicate`` or ``truncated``,
    ``illegal`` neighbours, the ``cost`` of the edits and their letters in
    order, ``audit``: Delete, Insert, Keep, Rerole.
    """
    rows = read_turns(rows)
    segments = cut_segments(rows)
    plans = plan_edits(segments)
    return plans.drop("parts"), edited_rows(rows, segments, plans)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines; rows stream by in order, none is held."""
    ddl, schema = arrow_schema(repaired, "repaired_sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            for conv_id, turns in runs(batches):
                total, between = hashlib.sha256(), ""
                for turn in turns:
                    total.update(f"{between}{turn['role']}:{turn['text']}".encode())
                    between = "\n"
                yield {"conv_id": conv_id, "repaired_sha256": total.hexdigest()}

        yield from batches_of(found(), schema)

    return repaired.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, ddl)


def repair_report(rows: DataFrame) -> DataFrame:
    """The report on each conversation with a digest of what it is after the repair."""
    report, repaired = repair_conversations(rows)
    digests = conversation_digests(repaired).withColumnRenamed("conv_id", "_conv")
    return report.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv").fillna({"repaired_sha256": hashlib.sha256().hexdigest()})

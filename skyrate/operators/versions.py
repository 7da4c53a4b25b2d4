"""Current-version selection for keyed feeds that carry copies and edits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str | Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Implemented as ``max`` over a struct of (order..., remaining columns), an
    ordinary aggregate: each task keeps only its best row per key before the
    shuffle, so even a key that holds a third of all rows costs one row per
    partition in the exchange, and no group is ever collected into memory.
    NULLs sort lowest inside the struct, so a NULL order value always loses.
    Order entries given as column names are carried once (not again in the
    payload), and ``columns`` limits the payload to what the caller needs;
    the trailing payload columns break any remaining tie deterministically.
    """
    wanted = list(columns) if columns is not None else df.columns
    ordering, named = [], {}
    for i, o in enumerate(order):
        alias = f"_o{i}"
        if isinstance(o, str):
            named[o] = alias
            ordering.append(F.col(f"`{o}`").alias(alias))
        else:
            ordering.append(o.alias(alias))
    payload = [F.col(f"`{c}`").alias(c) for c in wanted if c not in named and c != key]
    best = df.groupBy(key).agg(F.max(F.struct(*ordering, *payload)).alias("_best"))
    out = []
    for c in wanted:
        if c == key:
            out.append(F.col(key))
        elif c in named:
            out.append(F.col("_best").getField(named[c]).alias(c))
        else:
            out.append(F.col("_best").getField(c).alias(c))
    return best.select(*out)


def latest_or_tied(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Per key the ``columns`` of a row with the greatest ``order``, and whether such rows differ in them (``tied``).

    Only what is named here is read and shuffled, so a long column that merely
    breaks ties can be fetched later, for the tied keys alone.
    """
    content = F.xxhash64(*[F.col(f"`{c}`") for c in columns], *[F.col(f"`{c}`").isNull() for c in columns])
    first = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    row = F.struct(*[F.col(f"`{c}`").alias(c) for c in columns])
    best = df.groupBy(F.col(f"`{key}`").alias("_key")).agg(
        F.max(F.struct(first.alias("order"), content.alias("content"), row.alias("row"))).alias("high"),
        F.max(F.struct(first.alias("order"), F.bitwise_not(content).alias("content"))).alias("low"),
    )
    return best.select("_key", "high.row.*", (F.col("high.content") != F.bitwise_not("low.content")).alias("tied"))

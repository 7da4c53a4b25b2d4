"""Small relational building blocks used by the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], counted: str, out_col: str) -> DataFrame:
    """Count non-NULL values per key (duplicates included); map-side combined."""
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias(out_col))


def join_child_counts(parent: DataFrame, child: DataFrame, key: str, counted: str, out_col: str) -> DataFrame:
    """Inner-join a parent to the per-key count of its children.

    The children are aggregated before the join, so only one row per key
    crosses the shuffle. Parents with a NULL key or no counted child vanish.
    """
    counts = group_count(child.where(F.col(counted).isNotNull()), [key], counted, out_col)
    return parent.join(counts, key, "inner")


def join_left_expand(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """One-to-many left join: the parent repeats per child or appears once with NULLs."""
    return parent.join(child, key, "left")


def join_left_lookup(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Many-to-one left join adding dimension columns; orphan facts keep NULLs.

    The planner broadcasts the dimension when its size estimate is under
    ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks it at run
    time); otherwise a sort-merge join with AQE skew splitting is used, so a
    hot key does not land in one task.
    """
    return fact.join(dim.select(key, *columns), key, "left")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove repeated rows; NULLs compare equal."""
    return df.distinct()


def sort_nulls_last(df: DataFrame, col: str | Column) -> DataFrame:
    """Global ascending range-partitioned sort with NULLs last."""
    c = F.col(col) if isinstance(col, str) else col
    return df.orderBy(c.asc_nulls_last())


def project_rename(df: DataFrame, columns: Sequence[tuple[str, str]] | dict[str, str]) -> DataFrame:
    """Select, order and rename columns in one projection: ``[(old, new), ...]``."""
    pairs = list(columns.items()) if isinstance(columns, dict) else list(columns)
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in pairs])


def case_recode(col: Column, mapping: dict, default: Column | None = None) -> Column:
    """Searched CASE over equality tests, first match wins; ``None`` maps to NULL.

    Values not in ``mapping`` take ``default`` (the column itself when omitted).
    """
    out = None
    for match, result in mapping.items():
        value = F.lit(result)
        out = F.when(col == match, value) if out is None else out.when(col == match, value)
    fallback = col if default is None else default
    return fallback if out is None else out.otherwise(fallback)


def numbered(rows: DataFrame, key: str, number: str, nulls: bool = False) -> DataFrame:
    """The distinct values of ``key`` (null only with ``nulls``), each with a whole number from 0 without gaps.

    Values are numbered within each partition; only the partitions' sizes pass
    through one place.
    """
    keys = (rows if nulls else rows.where(F.col(key).isNotNull())).select(key).distinct().withColumn("_at", F.monotonically_increasing_id())
    keys = keys.withColumn("_part", F.shiftright("_at", 33)).checkpoint(eager=True)  # a recomputation could number them otherwise
    sizes = keys.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_before"))
    place = F.col("_at") - F.shiftleft("_part", 33) + F.col("_before")
    return keys.join(F.broadcast(starts), "_part").select(key, place.cast("int").alias(number))  # one row per partition

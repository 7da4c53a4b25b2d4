"""Input checks: rule counts per raw table and a quarantine for bad reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.functions.casts import try_double, try_timestamp_ntz
from skyrate.functions.text import split_literal, station_has_city
from skyrate.session import run_folder
from skyrate.sources.inputs import Inputs
from skyrate.sources.tables import read_table, write_table


def _rule_rows(table: str, one_row: DataFrame) -> DataFrame:
    rules = one_row.columns
    long = one_row.unpivot([], rules, "rule", "bad_rows")
    return long.select(F.lit(table).alias("table_name"), "rule", F.col("bad_rows").cast("bigint"))


def _orphans(df: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``parent``, counted after a per-key pre-aggregate."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(parent.select(F.col(parent_key).alias(key)).distinct(), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("c"))


def _scalar(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("c").cast("bigint").alias(name))


def validate_raw_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per input table and rule, the rows that break the expectations of the load.

    Every rule is listed, with 0 when nothing breaks it. Each table is
    scanned once for its row-level rules; orphan checks aggregate per key
    before the anti-join.
    """
    inputs = Inputs(spark, input_dir)
    review, tip, business, reviewer = inputs.review, inputs.tip, inputs.business, inputs.reviewer
    checkin, weather = inputs.checkin, inputs.weather

    def cnt(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    review_rows = review.agg(
        cnt(F.col("date").isNull()).alias("null_date"),
        cnt(F.col("date").isNotNull() & try_timestamp_ntz("date").isNull()).alias("bad_date"),
        cnt(F.col("stars").isNull()).alias("null_stars"),
        cnt(F.col("stars").isNotNull() & ~F.col("stars").between(1.0, 5.0)).alias("bad_stars"),
        (F.count(F.lit(1)) - F.count_distinct("review_id")).alias("repeated_id"),
    )
    review_part = review_rows.join(_scalar(_orphans(review, "business_id", business, "business_id"), "orphan_business")).join(
        _scalar(_orphans(review, "user_id", reviewer, "user_id"), "orphan_user")
    ).select("null_date", "bad_date", "null_stars", "bad_stars", "orphan_business", "orphan_user", "repeated_id")

    distinct_tips = tip.distinct().agg(F.count(F.lit(1)).alias("d"))
    tip_part = (
        _scalar(_orphans(tip, "business_id", business, "business_id"), "orphan_business")
        .join(_scalar(_orphans(tip, "user_id", reviewer, "user_id"), "orphan_user"))
        .join(tip.agg(F.count(F.lit(1)).alias("n")))
        .join(distinct_tips)
        .select("orphan_business", "orphan_user", (F.col("n") - F.col("d")).alias("repeated_row"))
    )
    checkin_part = _scalar(_orphans(checkin, "business_id", business, "business_id"), "orphan_business")

    tokens = reviewer.select(F.explode(split_literal(F.col("friends"), ", ")).alias("friend")).where(
        F.col("friend") != "None"
    )
    friend_part = _scalar(_orphans(tokens, "friend", reviewer, "user_id"), "dangling_friend")

    def not_number(c: str) -> Column:
        return F.col(c).isNotNull() & try_double(c).isNull()

    weather_part = weather.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct("STATION", "DATE"))).alias("repeated_station_day"),
        cnt(not_number("TMAX") | not_number("TMIN") | not_number("TAVG")).alias("bad_temperature"),
        cnt(~station_has_city("NAME")).alias("no_city"),
    )
    parts = [
        _rule_rows("review", review_part),
        _rule_rows("tip", tip_part),
        _rule_rows("checkin", checkin_part),
        _rule_rows("reviewer", friend_part),
        _rule_rows("weather", weather_part),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def review_problem(review: DataFrame) -> Column:
    """The first rule a review row breaks, or NULL for a loadable row."""
    ids_missing = F.col("review_id").isNull() | F.col("user_id").isNull() | F.col("business_id").isNull()
    return (
        F.when(ids_missing, "missing_id")
        .when(F.col("date").isNull(), "null_date")
        .when(try_timestamp_ntz("date").isNull(), "bad_date")
        .when(F.col("stars").isNull(), "null_stars")
        .when(~F.col("stars").between(1.0, 5.0), "bad_stars")
    )


def split_reviews(review: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows unchanged, bad rows with a ``reason``); every row lands in exactly one."""
    checked = review.withColumn("reason", review_problem(review))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad


def quarantine_bad_reviews(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Write loadable reviews and a quarantine with reasons; return the quarantine."""
    root = root or run_folder(spark, "quarantine")
    good, bad = split_reviews(Inputs(spark, input_dir).review)
    write_table(good, root, "staging", "review_loadable")
    write_table(bad, root, "staging", "review_quarantine")
    return read_table(spark, root, "staging", "review_quarantine")


# Reference SQL (DuckDB, over views named after the raw tables).
_VALID_TIME = "(regexp_matches(date, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') AND try_cast(date AS TIMESTAMP) IS NOT NULL)"
QUARANTINE_BAD_REVIEWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN review_id IS NULL OR user_id IS NULL OR business_id IS NULL THEN 'missing_id'
                 WHEN date IS NULL THEN 'null_date' WHEN NOT {_VALID_TIME} THEN 'bad_date'
                 WHEN stars IS NULL THEN 'null_stars' WHEN stars < 1 OR stars > 5 THEN 'bad_stars' END AS reason
  FROM review) WHERE reason IS NOT NULL"""
VALIDATE_RAW_INPUTS_SQL = f"""
SELECT 'review' AS table_name, 'null_date' AS rule, (SELECT count(*) FROM review WHERE date IS NULL) AS bad_rows
UNION ALL SELECT 'review', 'bad_date', (SELECT count(*) FROM review WHERE date IS NOT NULL AND NOT {_VALID_TIME})
UNION ALL SELECT 'review', 'null_stars', (SELECT count(*) FROM review WHERE stars IS NULL)
UNION ALL SELECT 'review', 'bad_stars', (SELECT count(*) FROM review WHERE stars < 1 OR stars > 5)
UNION ALL SELECT 'review', 'orphan_business', (SELECT count(*) FROM review WHERE business_id NOT IN (SELECT business_id FROM business))
UNION ALL SELECT 'review', 'orphan_user', (SELECT count(*) FROM review WHERE user_id NOT IN (SELECT user_id FROM reviewer))
UNION ALL SELECT 'review', 'repeated_id', (SELECT count(*) - count(DISTINCT review_id) FROM review)
UNION ALL SELECT 'tip', 'orphan_business', (SELECT count(*) FROM tip WHERE business_id NOT IN (SELECT business_id FROM business))
UNION ALL SELECT 'tip', 'orphan_user', (SELECT count(*) FROM tip WHERE user_id NOT IN (SELECT user_id FROM reviewer))
UNION ALL SELECT 'tip', 'repeated_row', (SELECT count(*) FROM tip) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tip))
UNION ALL SELECT 'checkin', 'orphan_business', (SELECT count(*) FROM checkin WHERE business_id NOT IN (SELECT business_id FROM business))
UNION ALL SELECT 'reviewer', 'dangling_friend', (SELECT count(*) FROM (SELECT unnest(string_split(friends, ', ')) AS f FROM reviewer)
                                                  WHERE f <> 'None' AND f NOT IN (SELECT user_id FROM reviewer))
UNION ALL SELECT 'weather', 'repeated_station_day', (SELECT count(*) - count(DISTINCT (STATION, DATE)) FROM weather)
UNION ALL SELECT 'weather', 'bad_temperature', (SELECT count(*) FROM weather WHERE (TMAX IS NOT NULL AND try_cast(TMAX AS DOUBLE) IS NULL)
                                                  OR (TMIN IS NOT NULL AND try_cast(TMIN AS DOUBLE) IS NULL) OR (TAVG IS NOT NULL AND try_cast(TAVG AS DOUBLE) IS NULL))
UNION ALL SELECT 'weather', 'no_city', (SELECT count(*) FROM weather WHERE NOT coalesce(regexp_matches(NAME, '(?s)^(.+)INTERNATIONAL'), false))"""

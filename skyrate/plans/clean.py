"""Clean layer: typed, renamed and repaired versions of the staging tables.

Each builder takes staging DataFrames, so the same code serves a one-shot
query over raw inputs and the layered build over stored staging tables.
Casts are strict: a value that does not cast fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.functions.casts import repair_year, strict_date, strict_double, strict_timestamp_ntz
from skyrate.functions.keys import surrogate_key
from skyrate.functions.text import clean_quoted_literal, number_to_text
from skyrate.operators.relational import join_child_counts, project_rename, sort_nulls_last
from skyrate.plans import staging
from skyrate.plans.reference_sql import quoted_literal
from skyrate.sources.inputs import WEATHER_TYPES, Inputs


def build_clean_business(stg_business: DataFrame) -> DataFrame:
    return stg_business.select(
        "business_id",
        "name",
        "address",
        "city",
        "state",
        "postal_code",
        number_to_text("latitude").alias("latitude"),
        number_to_text("longitude").alias("longitude"),
        "stars",
        "review_count",
        "is_open",
    )


def build_clean_business_attributes(stg_attributes: DataFrame) -> DataFrame:
    return stg_attributes.select(
        "business_id",
        F.col("name").alias("attribute_name"),
        clean_quoted_literal("value").alias("attribute_value"),
    )


def build_clean_business_hours(stg_hours: DataFrame) -> DataFrame:
    return project_rename(stg_hours, [("business_id", "business_id"), ("name", "day"), ("value", "hours")])


def build_clean_business_category(stg_category: DataFrame) -> DataFrame:
    return project_rename(stg_category, [("business_id", "business_id"), ("value", "category_name")])


def build_clean_checkin(stg_checkin: DataFrame, stg_details: DataFrame) -> DataFrame:
    """Check-in records joined to the number of listed times they hold.

    The details are counted per id first (map-side combined), so the join
    sees one row per record however long its list is.
    """
    parent = stg_checkin.where(F.col("checkin_id").isNotNull()).select("checkin_id", "business_id")
    joined = join_child_counts(parent, stg_details, "checkin_id", "value", "checkin_count")
    return joined.select("checkin_id", "business_id", "checkin_count")


def build_clean_checkin_details(stg_details: DataFrame) -> DataFrame:
    return stg_details.select(
        surrogate_key("checkin_id", "value").alias("checkin_detail_id"),
        "checkin_id",
        strict_timestamp_ntz("value").alias("checkin_timestamp"),
    )


def build_clean_review(stg_review: DataFrame) -> DataFrame:
    return stg_review.select(
        "review_id",
        "user_id",
        "business_id",
        strict_timestamp_ntz("date").alias("review_date"),
        "stars",
        "text",
        "useful",
        "funny",
        "cool",
    )


def build_clean_tip(stg_tip: DataFrame) -> DataFrame:
    return stg_tip.select(
        "user_id",
        "business_id",
        strict_timestamp_ntz("date").alias("review_date"),
        "compliment_count",
        "text",
    )


def build_clean_user(stg_user: DataFrame) -> DataFrame:
    return stg_user.select(
        "user_id",
        strict_timestamp_ntz("member_since").alias("member_since"),
        "name",
        "average_stars",
        "review_count",
        "useful",
        "funny",
        "cool",
        "fans",
    )


def build_clean_user_friends(stg_friends: DataFrame) -> DataFrame:
    return project_rename(stg_friends, [("user_id", "user_id"), ("value", "friend_id")])


def build_clean_user_elite_years(stg_elite: DataFrame) -> DataFrame:
    """Distinct (user, year) after repairing '' and the split '20,20'."""
    return stg_elite.select("user_id", repair_year("value").alias("year")).distinct()


def weather_typed(stg_weather: DataFrame) -> DataFrame:
    """Weather rows renamed and typed, in input order (no sort)."""
    return stg_weather.select(
        F.col("STATION").alias("station_id"),
        F.col("NAME").alias("station_name"),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        F.col("ELEVATION").alias("elevation"),
        strict_date("DATE").alias("date_observed"),
        strict_double("TMAX").alias("temp_max"),
        strict_double("TMIN").alias("temp_min"),
        strict_double("TAVG").alias("temp_avg"),
        *[F.col(code).alias(name) for code, name in WEATHER_TYPES],
    )


def build_clean_weather(stg_weather: DataFrame) -> DataFrame:
    """Typed weather, ordered by observation day (NULL days last)."""
    return sort_nulls_last(weather_typed(stg_weather), "date_observed")


def clean_tables(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The twelve clean tables from the staging tables, in build order."""
    return {
        "clean_business": build_clean_business(stg["stg_business"]),
        "clean_business_attributes": build_clean_business_attributes(stg["stg_business_attributes"]),
        "clean_business_hours": build_clean_business_hours(stg["stg_business_hours"]),
        "clean_business_category": build_clean_business_category(stg["stg_business_category"]),
        "clean_checkin": build_clean_checkin(stg["stg_checkin"], stg["stg_checkin_details"]),
        "clean_checkin_details": build_clean_checkin_details(stg["stg_checkin_details"]),
        "clean_review": build_clean_review(stg["stg_review"]),
        "clean_tip": build_clean_tip(stg["stg_tip"]),
        "clean_user": build_clean_user(stg["stg_user"]),
        "clean_user_friends": build_clean_user_friends(stg["stg_user_friends"]),
        "clean_user_elite_years": build_clean_user_elite_years(stg["stg_user_elite_years"]),
        "clean_weather": build_clean_weather(stg["stg_weather"]),
    }


def clean_business(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed business table; coordinates rendered as shortest plain text."""
    return build_clean_business(staging.business_flat(Inputs(spark, input_dir).business))


def clean_business_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute rows with leaked quoted literals normalised."""
    return build_clean_business_attributes(staging.business_attributes(Inputs(spark, input_dir).business))


def clean_business_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per business and weekday with the raw hours text."""
    return build_clean_business_hours(staging.business_hours(Inputs(spark, input_dir).business))


def clean_business_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per business and listed category."""
    return build_clean_business_category(staging.business_category(Inputs(spark, input_dir).business))


def clean_checkin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check-in records with the number of times each lists."""
    checkin = Inputs(spark, input_dir).checkin
    return build_clean_checkin(staging.checkin_records(checkin), staging.checkin_details(checkin))


def clean_checkin_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Individual check-in times as zone-less timestamps with a surrogate key."""
    return build_clean_checkin_details(staging.checkin_details(Inputs(spark, input_dir).checkin))


def clean_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed reviews; the review time is a zone-less timestamp."""
    return build_clean_review(Inputs(spark, input_dir).review)


def clean_tip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed tips; the tip time is a zone-less timestamp."""
    return build_clean_tip(Inputs(spark, input_dir).tip)


def clean_user(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed users without the friend and elite lists."""
    return build_clean_user(Inputs(spark, input_dir).reviewer)


def clean_user_friends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Directed user -> friend edges as listed."""
    return build_clean_user_friends(staging.user_friends(Inputs(spark, input_dir).reviewer))


def clean_user_elite_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct repaired elite years per user."""
    return build_clean_user_elite_years(staging.user_elite_years(Inputs(spark, input_dir).reviewer))


def clean_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed daily weather ordered by observation day."""
    return build_clean_weather(Inputs(spark, input_dir).weather)


# Reference SQL (DuckDB, over views named after the raw tables).
_TS = "CAST({0} AS TIMESTAMP)"

CLEAN_BUSINESS_SQL = """
SELECT business_id, name, address, city, state, postal_code,
       regexp_replace(CAST(latitude AS VARCHAR), '\\.0$', '') AS latitude,
       regexp_replace(CAST(longitude AS VARCHAR), '\\.0$', '') AS longitude,
       stars, review_count, is_open
FROM business"""
CLEAN_BUSINESS_ATTRIBUTES_SQL = (
    f"SELECT business_id, name AS attribute_name, {quoted_literal('value')} AS attribute_value "
    f"FROM ({staging.STG_BUSINESS_ATTRIBUTES_SQL})"
)
CLEAN_BUSINESS_HOURS_SQL = f"SELECT business_id, name AS day, value AS hours FROM ({staging.STG_BUSINESS_HOURS_SQL})"
CLEAN_BUSINESS_CATEGORY_SQL = f"SELECT business_id, value AS category_name FROM ({staging.STG_BUSINESS_CATEGORY_SQL})"
CLEAN_CHECKIN_SQL = f"""
WITH c AS ({staging.STG_CHECKIN_SQL}), d AS ({staging.STG_CHECKIN_DETAILS_SQL}),
counts AS (SELECT checkin_id, count(value) AS checkin_count FROM d GROUP BY 1)
SELECT c.checkin_id, c.business_id, counts.checkin_count FROM c JOIN counts ON c.checkin_id = counts.checkin_id"""
CLEAN_CHECKIN_DETAILS_SQL = f"""
SELECT md5(checkin_id || '-' || value) AS checkin_detail_id, checkin_id, {_TS.format('value')} AS checkin_timestamp
FROM ({staging.STG_CHECKIN_DETAILS_SQL})"""
CLEAN_REVIEW_SQL = f"SELECT review_id, user_id, business_id, {_TS.format('date')} AS review_date, stars, text, useful, funny, cool FROM review"
CLEAN_TIP_SQL = f"SELECT user_id, business_id, {_TS.format('date')} AS review_date, compliment_count, text FROM tip"
CLEAN_USER_SQL = f"SELECT user_id, {_TS.format('member_since')} AS member_since, name, average_stars, review_count, useful, funny, cool, fans FROM reviewer"
CLEAN_USER_FRIENDS_SQL = f"SELECT user_id, value AS friend_id FROM ({staging.STG_USER_FRIENDS_SQL})"
CLEAN_USER_ELITE_YEARS_SQL = f"""
SELECT DISTINCT user_id, CASE WHEN value = '' THEN NULL WHEN value = '20' THEN 2020 ELSE CAST(value AS INTEGER) END AS year
FROM ({staging.STG_USER_ELITE_YEARS_SQL})"""
CLEAN_WEATHER_SQL = "SELECT STATION AS station_id, NAME AS station_name, LATITUDE AS latitude, LONGITUDE AS longitude, ELEVATION AS elevation, CAST(DATE AS DATE) AS date_observed, CAST(TMAX AS DOUBLE) AS temp_max, CAST(TMIN AS DOUBLE) AS temp_min, CAST(TAVG AS DOUBLE) AS temp_avg, " + ", ".join(
    f"{code} AS {name}" for code, name in WEATHER_TYPES
) + " FROM weather ORDER BY date_observed NULLS LAST"

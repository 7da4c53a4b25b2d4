"""Staging layer: the raw feeds un-nested into twelve tables, values untouched.

Every table here is a narrow projection of one input (no shuffle), so each
scales with a single scan and can be written in parallel by every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.functions.keys import concat_hash_key
from skyrate.operators.reshape import delimited_to_rows, flatten_structs, struct_to_rows
from skyrate.plans.reference_sql import ATTRIBUTE_ROWS, HOURS_ROWS
from skyrate.sources.inputs import ATTRIBUTE_FIELDS, HOURS_FIELDS, Inputs

LIST_SEPARATOR = ", "
ELITE_SEPARATOR = ","


def business_flat(business: DataFrame) -> DataFrame:
    """Business rows with ``attributes_*`` and ``hours_*`` lifted to columns."""
    return flatten_structs(business)


def business_attributes(business: DataFrame) -> DataFrame:
    return struct_to_rows(business, "business_id", "attributes")


def business_hours(business: DataFrame) -> DataFrame:
    return struct_to_rows(business, "business_id", "hours")


def business_category(business: DataFrame) -> DataFrame:
    return delimited_to_rows(business, "business_id", "categories", LIST_SEPARATOR)


def checkin_records(checkin: DataFrame) -> DataFrame:
    """Check-in records keyed by the MD5 of business id and the raw time list."""
    return checkin.select(
        concat_hash_key("business_id", "date").alias("checkin_id"),
        F.col("business_id"),
        F.col("date").alias("dates"),
    )


def checkin_details(checkin: DataFrame) -> DataFrame:
    return delimited_to_rows(checkin_records(checkin), "checkin_id", "dates", LIST_SEPARATOR)


def user_friends(reviewer: DataFrame) -> DataFrame:
    return delimited_to_rows(reviewer, "user_id", "friends", LIST_SEPARATOR)


def user_elite_years(reviewer: DataFrame) -> DataFrame:
    return delimited_to_rows(reviewer, "user_id", "elite", ELITE_SEPARATOR)


def staging_tables(inputs: Inputs, shared: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """All twelve staging tables, keyed by table name, in load order.

    ``shared`` may hold already persisted business, checkin and reviewer
    frames, which feed several tables each.
    """
    shared = shared or {}
    business = shared.get("business", inputs.business)
    checkin = shared.get("checkin", inputs.checkin)
    reviewer = shared.get("reviewer", inputs.reviewer)
    return {
        "stg_business": business_flat(business),
        "stg_business_attributes": business_attributes(business),
        "stg_business_hours": business_hours(business),
        "stg_business_category": business_category(business),
        "stg_checkin": checkin_records(checkin),
        "stg_checkin_details": checkin_details(checkin),
        "stg_review": inputs.review,
        "stg_tip": inputs.tip,
        "stg_user": reviewer,
        "stg_user_friends": user_friends(reviewer),
        "stg_user_elite_years": user_elite_years(reviewer),
        "stg_weather": inputs.weather,
    }


def stg_business(spark: SparkSession, input_dir: str) -> DataFrame:
    """Business rows flattened: every attribute and weekday becomes a column."""
    return business_flat(Inputs(spark, input_dir).business)


def stg_business_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """One (business_id, name, value) row per business and attribute field."""
    return business_attributes(Inputs(spark, input_dir).business)


def stg_business_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """One (business_id, name, value) row per business and weekday."""
    return business_hours(Inputs(spark, input_dir).business)


def stg_business_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """One (business_id, value) row per listed category."""
    return business_category(Inputs(spark, input_dir).business)


def stg_checkin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check-in records with a hashed id and the raw list of times."""
    return checkin_records(Inputs(spark, input_dir).checkin)


def stg_checkin_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """One (checkin_id, value) row per listed check-in time."""
    return checkin_details(Inputs(spark, input_dir).checkin)


def stg_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """The review feed as read."""
    return Inputs(spark, input_dir).review


def stg_tip(spark: SparkSession, input_dir: str) -> DataFrame:
    """The tip feed as read."""
    return Inputs(spark, input_dir).tip


def stg_user(spark: SparkSession, input_dir: str) -> DataFrame:
    """The user feed as read, friend and elite lists included."""
    return Inputs(spark, input_dir).reviewer


def stg_user_friends(spark: SparkSession, input_dir: str) -> DataFrame:
    """One (user_id, value) row per listed friend id, placeholders included."""
    return user_friends(Inputs(spark, input_dir).reviewer)


def stg_user_elite_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """One (user_id, value) row per comma-separated elite-year piece."""
    return user_elite_years(Inputs(spark, input_dir).reviewer)


def stg_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weather export as read, all text."""
    return Inputs(spark, input_dir).weather


# Reference SQL (DuckDB, over views named after the raw tables).

STG_BUSINESS_SQL = (
    "SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open, categories, "
    + ", ".join([f"attributes.{f} AS attributes_{f}" for f in ATTRIBUTE_FIELDS] + [f"hours.{f} AS hours_{f}" for f in HOURS_FIELDS])
    + " FROM business"
)
STG_BUSINESS_ATTRIBUTES_SQL = f"SELECT business_id, x.name AS name, x.value AS value FROM (SELECT business_id, unnest([{ATTRIBUTE_ROWS}]) AS x FROM business)"
STG_BUSINESS_HOURS_SQL = f"SELECT business_id, x.name AS name, x.value AS value FROM (SELECT business_id, unnest([{HOURS_ROWS}]) AS x FROM business)"
STG_BUSINESS_CATEGORY_SQL = "SELECT business_id, unnest(string_split(categories, ', ')) AS value FROM business"
STG_CHECKIN_SQL = "SELECT md5(business_id || date) AS checkin_id, business_id, date AS dates FROM checkin"
STG_CHECKIN_DETAILS_SQL = "SELECT md5(business_id || date) AS checkin_id, unnest(string_split(date, ', ')) AS value FROM checkin"
STG_REVIEW_SQL = "SELECT * FROM review"
STG_TIP_SQL = "SELECT * FROM tip"
STG_USER_SQL = "SELECT * FROM reviewer"
STG_USER_FRIENDS_SQL = "SELECT user_id, unnest(string_split(friends, ', ')) AS value FROM reviewer"
STG_USER_ELITE_YEARS_SQL = "SELECT user_id, unnest(string_split(elite, ',')) AS value FROM reviewer"
STG_WEATHER_SQL = "SELECT * FROM weather"

"""Star schema: business, user and weather dimensions and the review fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.functions.casts import flag_to_boolean
from skyrate.functions.text import city_from_station, station_has_city
from skyrate.operators.relational import join_left_expand, join_left_lookup
from skyrate.operators.reshape import unpivot_columns
from skyrate.plans import clean, staging
from skyrate.plans.reference_sql import station_city
from skyrate.sources.inputs import WEATHER_TYPES, Inputs


def build_dim_business(clean_business: DataFrame, clean_category: DataFrame) -> DataFrame:
    """Business x listed category (a business repeats once per category)."""
    joined = join_left_expand(clean_business, clean_category, "business_id")
    return joined.select(
        "business_id",
        "name",
        F.col("category_name").alias("business_category"),
        "address",
        "city",
        "state",
        "postal_code",
        "stars",
        "review_count",
        "is_open",
    )


def build_dim_users(clean_user: DataFrame) -> DataFrame:
    return clean_user.select("user_id", "member_since", "name", "average_stars", "review_count")


def build_dim_weather(typed_weather: DataFrame) -> DataFrame:
    """Ten rows per kept station-day, one per weather type, flag as a boolean.

    The city is derived and unmatched stations dropped *before* the tenfold
    unpivot, so the filter runs once per input row and the unpivot is a
    single ``Expand`` over one scan.
    """
    kept = typed_weather.where(station_has_city("station_name")).select(
        "station_id",
        "station_name",
        city_from_station("station_name").alias("city"),
        "date_observed",
        *[name for _, name in WEATHER_TYPES],
    )
    return unpivot_columns(
        kept,
        exclude=["station_id", "station_name", "city", "date_observed"],
        name_col="weather_type",
        value_col="weather_value",
        value_expr=flag_to_boolean,
    )


def build_fact_reviews(clean_review: DataFrame, clean_business: DataFrame) -> DataFrame:
    """One row per review with the business city and the review day."""
    joined = join_left_lookup(clean_review, clean_business, "business_id", ["city"])
    return joined.select(
        "review_id",
        "business_id",
        "user_id",
        "city",
        F.col("stars").alias("review_star"),
        F.col("text").alias("review_text"),
        F.to_date("review_date").alias("review_date"),
        F.col("review_date").alias("review_timestamp"),
    )


def star_tables(cl: dict[str, DataFrame], typed_weather: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four star-schema tables from the clean tables."""
    weather = typed_weather if typed_weather is not None else cl["clean_weather"]
    return {
        "dim_business": build_dim_business(cl["clean_business"], cl["clean_business_category"]),
        "dim_users": build_dim_users(cl["clean_user"]),
        "dim_weather": build_dim_weather(weather),
        "fact_reviews": build_fact_reviews(cl["clean_review"], cl["clean_business"]),
    }


def fact_reviews_from(inputs: Inputs) -> DataFrame:
    return build_fact_reviews(clean.build_clean_review(inputs.review), inputs.business.select("business_id", "city"))


def dim_business(spark: SparkSession, input_dir: str) -> DataFrame:
    """Business dimension at business x category grain."""
    business = Inputs(spark, input_dir).business
    return build_dim_business(
        clean.build_clean_business(staging.business_flat(business)),
        clean.build_clean_business_category(staging.business_category(business)),
    )


def dim_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """User dimension: sign-up time and rating profile."""
    return build_dim_users(clean.build_clean_user(Inputs(spark, input_dir).reviewer))


def dim_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weather dimension: station-day x weather type with the station's city."""
    return build_dim_weather(clean.weather_typed(Inputs(spark, input_dir).weather))


def fact_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Review fact with the business city and review day."""
    return fact_reviews_from(Inputs(spark, input_dir))


# Reference SQL (DuckDB, over views named after the raw tables).
DIM_BUSINESS_SQL = f"""
WITH b AS ({clean.CLEAN_BUSINESS_SQL}), c AS ({clean.CLEAN_BUSINESS_CATEGORY_SQL})
SELECT b.business_id, b.name, c.category_name AS business_category, b.address, b.city, b.state, b.postal_code,
       b.stars, b.review_count, b.is_open
FROM b LEFT JOIN c ON b.business_id = c.business_id"""
DIM_USERS_SQL = f"SELECT user_id, member_since, name, average_stars, review_count FROM ({clean.CLEAN_USER_SQL})"
DIM_WEATHER_SQL = " UNION ALL ".join(
    f"SELECT STATION AS station_id, NAME AS station_name, {station_city('NAME')} AS city, CAST(DATE AS DATE) AS date_observed, "
    f"'{name}' AS weather_type, coalesce(CAST(trim({code}) AS BOOLEAN), false) AS weather_value "
    f"FROM weather WHERE regexp_matches(NAME, '(?s)^(.+)INTERNATIONAL')"
    for code, name in WEATHER_TYPES
)
FACT_REVIEWS_SQL = """
SELECT r.review_id, r.business_id, r.user_id, b.city, r.stars AS review_star, r.text AS review_text,
       CAST(CAST(r.date AS TIMESTAMP) AS DATE) AS review_date, CAST(r.date AS TIMESTAMP) AS review_timestamp
FROM review r LEFT JOIN business b ON r.business_id = b.business_id"""

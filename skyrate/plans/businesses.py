"""Business, category, attribute, opening-hours, check-in and tip reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.functions.casts import strict_timestamp_ntz
from skyrate.functions.hours import MINUTES_PER_DAY, WEEKDAYS, interval_struct
from skyrate.functions.text import clean_quoted_literal, split_literal
from skyrate.functions.text import normalise_city as normalise_city_col
from skyrate.plans import clean, staging
from skyrate.plans.reference_sql import normalised_city, quoted_literal
from skyrate.sources.inputs import ATTRIBUTE_FIELDS, Inputs


def business_city_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw city spellings grouped by normalised city: variants and businesses per city."""
    business = Inputs(spark, input_dir).business
    return business.groupBy(normalise_city_col("city").alias("city")).agg(
        F.count_distinct("city").alias("variant_count"), F.count(F.lit(1)).alias("business_count")
    )


def business_first_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per business: first review, first tip and first check-in time."""
    inputs = Inputs(spark, input_dir)
    first_review = inputs.review.groupBy("business_id").agg(F.min(strict_timestamp_ntz("date")).alias("first_review"))
    first_tip = inputs.tip.groupBy("business_id").agg(F.min(strict_timestamp_ntz("date")).alias("first_tip"))
    tokens = inputs.checkin.select("business_id", F.explode(split_literal(F.col("date"), ", ")).alias("t"))
    first_checkin = tokens.groupBy("business_id").agg(F.min(strict_timestamp_ntz("t")).alias("first_checkin"))
    return (
        inputs.business.select("business_id")
        .join(first_review, "business_id", "left")
        .join(first_tip, "business_id", "left")
        .join(first_checkin, "business_id", "left")
    )


def business_categories(business: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs; tokens split on ', ', untrimmed."""
    return staging.business_category(business).select("business_id", F.col("value").alias("category")).distinct()


def category_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per category: businesses listing it, how many are open, their mean listed stars."""
    business = Inputs(spark, input_dir).business
    listed = business_categories(business).join(business.select("business_id", "is_open", "stars"), "business_id")
    return listed.groupBy("category").agg(
        F.count_distinct("business_id").alias("business_count"),
        F.count_distinct(F.when(F.col("is_open") == 1, F.col("business_id"))).alias("open_count"),
        F.avg("stars").alias("avg_business_stars"),
    )


def category_review_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average review stars per category, each review counted once per category of its business.

    Reviews are reduced to one row per business before the join, so the
    fan-out to categories multiplies per-business totals, not review rows.
    """
    inputs = Inputs(spark, input_dir)
    per_business = inputs.review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("stars_sum")
    )
    joined = business_categories(inputs.business).join(per_business, "business_id", "inner")
    totals = joined.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("review_count"), F.sum("rated").alias("rated"), F.sum("stars_sum").alias("s")
    )
    return totals.select("category", "review_count", F.try_divide(F.col("s"), F.col("rated").cast("double")).alias("avg_stars"))


def business_attributes_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per business with every attribute normalised in its own column."""
    business = Inputs(spark, input_dir).business
    return business.select(
        "business_id", *[clean_quoted_literal(F.col("attributes").getField(f)).alias(f) for f in ATTRIBUTE_FIELDS]
    )


def attribute_value_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct raw attribute value with its normalised form and business count."""
    rows = staging.business_attributes(Inputs(spark, input_dir).business).where(F.col("value").isNotNull())
    counted = rows.groupBy(F.col("name").alias("attribute_name"), F.col("value").alias("raw_value")).agg(
        F.count_distinct("business_id").alias("business_count")
    )
    return counted.select("attribute_name", "raw_value", clean_quoted_literal("raw_value").alias("clean_value"), "business_count")


# Parking text looks like "{'garage': False, 'street': True, 'lot': None}".
PARKING_SHAPE = r"^\{'[^']*': (True|False|None)(, '[^']*': (True|False|None))*\}$"
PARKING_ENTRY = r"'([^']*)': (True|False|None)"


def business_parking_options(spark: SparkSession, input_dir: str) -> DataFrame:
    """The dictionary-shaped parking attribute as one row per business and option."""
    business = Inputs(spark, input_dir).business
    parking = F.col("attributes").getField("BusinessParking")
    shaped = business.select("business_id", parking.alias("p")).where(F.col("p").rlike(PARKING_SHAPE))
    entries = shaped.select("business_id", F.explode(F.regexp_extract_all("p", F.lit(PARKING_ENTRY), 0)).alias("e"))
    value = F.regexp_extract("e", PARKING_ENTRY, 2)
    return entries.select(
        "business_id",
        F.regexp_extract("e", PARKING_ENTRY, 1).alias("option"),
        F.when(value == "True", True).when(value == "False", False).alias("available"),
    )


def weekly_intervals(business: DataFrame) -> DataFrame:
    """Business rows with one parsed interval (or NULL) per weekday."""
    return business.select(
        "business_id",
        "name",
        "city",
        F.col("hours").isNotNull().alias("has_hours"),
        *[interval_struct(F.col("hours").getField(d)).alias(d) for d in WEEKDAYS],
    )


def business_weekly_open_minutes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days open per week and total open minutes, from the hours text."""
    days = weekly_intervals(Inputs(spark, input_dir).business).where("has_hours")
    open_days = sum((F.col(d).isNotNull().cast("int") for d in WEEKDAYS), F.lit(0))
    minutes = sum((F.coalesce(F.col(d).getField("minutes"), F.lit(0)).cast("bigint") for d in WEEKDAYS), F.lit(0).cast("bigint"))
    return days.select("business_id", open_days.cast("int").alias("open_days"), minutes.alias("weekly_minutes"))


def open_at(intervals: DataFrame, weekday: str, minute_of_day: int) -> DataFrame:
    """Rows open at ``minute_of_day`` on ``weekday``, counting the previous day's overnight interval."""
    today = F.col(weekday)
    yesterday = F.col(WEEKDAYS[(WEEKDAYS.index(weekday) - 1) % 7])
    t = F.lit(minute_of_day)
    same_day = (today.start <= t) & ((today.end > today.start) & (t < today.end) | (today.end <= today.start))
    overnight = (yesterday.end <= yesterday.start) & (t < yesterday.end)
    return intervals.where(F.coalesce(same_day, F.lit(False)) | F.coalesce(overnight, F.lit(False)))


def businesses_open_at(spark: SparkSession, input_dir: str, weekday: str = "Friday", time: str = "23:30") -> DataFrame:
    """Businesses open at a weekday and time (default Friday 23:30)."""
    h, m = (int(x) for x in time.split(":"))
    minute = h * 60 + m
    if weekday not in WEEKDAYS or not 0 <= minute < MINUTES_PER_DAY:
        raise ValueError("weekday must be an English day name and time HH:MM within the day")
    rows = open_at(weekly_intervals(Inputs(spark, input_dir).business), weekday, minute)
    return rows.select("business_id", "name", "city")


def checkin_times(checkin: DataFrame) -> DataFrame:
    """One row per check-in time token with the zone-less time."""
    tokens = checkin.select("business_id", F.explode(split_literal(F.col("date"), ", ")).alias("t"))
    return tokens.select("business_id", strict_timestamp_ntz("t").alias("t"))


def checkin_hour_of_week_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check-ins per weekday and hour of day across all businesses."""
    times = checkin_times(Inputs(spark, input_dir).checkin).where(F.col("t").isNotNull())
    return times.groupBy(F.date_format("t", "EEEE").alias("weekday"), F.hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("checkin_count")
    )


def tip_activity_by_business(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per business id in tips: rows, distinct rows, compliments, first and last tip.

    Exact repeats are collapsed first with a count per whole row, so the
    distinct count needs no second pass over the tips.
    """
    tip = Inputs(spark, input_dir).tip
    rows = tip.groupBy(*tip.columns).agg(F.count(F.lit(1)).alias("copies"))
    t = strict_timestamp_ntz("date")
    return rows.groupBy("business_id").agg(
        F.sum("copies").cast("bigint").alias("tip_count"),
        F.count(F.lit(1)).alias("distinct_tip_count"),
        F.sum(F.col("compliment_count") * F.col("copies")).cast("bigint").alias("compliment_total"),
        F.min(t).alias("first_tip"),
        F.max(t).alias("last_tip"),
    )


def elite_year_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Users holding elite status per year (a split 2020 counts once)."""
    years = clean.build_clean_user_elite_years(staging.user_elite_years(Inputs(spark, input_dir).reviewer))
    return years.where(F.col("year").isNotNull()).groupBy("year").agg(F.count_distinct("user_id").alias("user_count"))


# Reference SQL (DuckDB, over views named after the raw tables).
_CATS = "cats AS (SELECT DISTINCT business_id, unnest(string_split(categories, ', ')) AS category FROM business)"
BUSINESS_CITY_VARIANTS_SQL = f"SELECT {normalised_city('city')} AS city, count(DISTINCT city) AS variant_count, count(*) AS business_count FROM business GROUP BY 1"
BUSINESS_FIRST_ACTIVITY_SQL = """
WITH r AS (SELECT business_id, min(CAST(date AS TIMESTAMP)) AS t FROM review GROUP BY 1),
t AS (SELECT business_id, min(CAST(date AS TIMESTAMP)) AS t FROM tip GROUP BY 1),
c AS (SELECT business_id, min(CAST(x AS TIMESTAMP)) AS t FROM (SELECT business_id, unnest(string_split(date, ', ')) AS x FROM checkin) GROUP BY 1)
SELECT b.business_id, r.t AS first_review, t.t AS first_tip, c.t AS first_checkin
FROM business b LEFT JOIN r ON r.business_id = b.business_id LEFT JOIN t ON t.business_id = b.business_id LEFT JOIN c ON c.business_id = b.business_id"""
CATEGORY_SUMMARY_SQL = f"""
WITH {_CATS}
SELECT category, count(DISTINCT c.business_id) AS business_count, count(DISTINCT c.business_id) FILTER (WHERE b.is_open = 1) AS open_count,
       avg(b.stars) AS avg_business_stars
FROM cats c JOIN business b ON b.business_id = c.business_id GROUP BY 1"""
CATEGORY_REVIEW_RATINGS_SQL = f"""
WITH {_CATS}
SELECT category, count(*) AS review_count, avg(r.stars) AS avg_stars
FROM review r JOIN cats c ON c.business_id = r.business_id GROUP BY 1"""
BUSINESS_ATTRIBUTES_WIDE_SQL = "SELECT business_id, " + ", ".join(
    f"{quoted_literal('attributes.' + f)} AS {f}" for f in ATTRIBUTE_FIELDS
) + " FROM business"
ATTRIBUTE_VALUE_CATALOG_SQL = f"""
SELECT name AS attribute_name, value AS raw_value, {quoted_literal('value')} AS clean_value, count(DISTINCT business_id) AS business_count
FROM ({staging.STG_BUSINESS_ATTRIBUTES_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2"""
_HOURS_SQL = (
    "SELECT business_id, name, city, hours IS NOT NULL AS has_hours, "
    + ", ".join(
        f"CASE WHEN regexp_matches(hours.{d}, '^(\\d{{1,2}}):(\\d{{1,2}})-(\\d{{1,2}}):(\\d{{1,2}})$') THEN "
        f"CAST(regexp_extract(hours.{d}, '^(\\d+):(\\d+)-', 1) AS INT) * 60 + CAST(regexp_extract(hours.{d}, '^(\\d+):(\\d+)-', 2) AS INT) END AS {d[:3]}_s, "
        f"CASE WHEN regexp_matches(hours.{d}, '^(\\d{{1,2}}):(\\d{{1,2}})-(\\d{{1,2}}):(\\d{{1,2}})$') THEN "
        f"CAST(regexp_extract(hours.{d}, '-(\\d+):(\\d+)$', 1) AS INT) * 60 + CAST(regexp_extract(hours.{d}, '-(\\d+):(\\d+)$', 2) AS INT) END AS {d[:3]}_e"
        for d in WEEKDAYS
    )
    + " FROM business"
)
BUSINESS_WEEKLY_OPEN_MINUTES_SQL = f"""
WITH h AS ({_HOURS_SQL})
SELECT business_id, CAST({' + '.join(f'CAST({d[:3]}_s IS NOT NULL AS INT)' for d in WEEKDAYS)} AS INT) AS open_days,
       CAST({' + '.join(f"coalesce(CASE WHEN {d[:3]}_e > {d[:3]}_s THEN {d[:3]}_e - {d[:3]}_s ELSE {d[:3]}_e - {d[:3]}_s + 1440 END, 0)" for d in WEEKDAYS)} AS BIGINT) AS weekly_minutes
FROM h WHERE has_hours"""
BUSINESSES_OPEN_AT_SQL = f"""
WITH h AS ({_HOURS_SQL})
SELECT business_id, name, city FROM h
WHERE coalesce((Fri_s <= 1410 AND ((Fri_e > Fri_s AND 1410 < Fri_e) OR Fri_e <= Fri_s)), false)
   OR coalesce((Thu_e <= Thu_s AND 1410 < Thu_e), false)"""
CHECKIN_HOUR_OF_WEEK_PROFILE_SQL = """
WITH t AS (SELECT CAST(unnest(string_split(date, ', ')) AS TIMESTAMP) AS t FROM checkin)
SELECT dayname(t) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS checkin_count FROM t GROUP BY 1, 2"""
TIP_ACTIVITY_BY_BUSINESS_SQL = """
WITH d AS (SELECT business_id, count(*) AS n FROM (SELECT DISTINCT * FROM tip) GROUP BY 1)
SELECT t.business_id, count(*) AS tip_count, any_value(d.n) AS distinct_tip_count, CAST(sum(compliment_count) AS BIGINT) AS compliment_total,
       min(CAST(date AS TIMESTAMP)) AS first_tip, max(CAST(date AS TIMESTAMP)) AS last_tip
FROM tip t JOIN d ON d.business_id = t.business_id GROUP BY 1"""
ELITE_YEAR_COUNTS_SQL = f"SELECT year, count(DISTINCT user_id) AS user_count FROM ({clean.CLEAN_USER_ELITE_YEARS_SQL}) WHERE year IS NOT NULL GROUP BY 1"
_PS = PARKING_SHAPE.replace("'", "''")
_PE = PARKING_ENTRY.replace("'", "''")
BUSINESS_PARKING_OPTIONS_SQL = f"""
WITH p AS (SELECT business_id, attributes.BusinessParking AS p FROM business WHERE regexp_matches(attributes.BusinessParking, '{_PS}')),
e AS (SELECT business_id, unnest(regexp_extract_all(p, '{_PE}')) AS e FROM p)
SELECT business_id, regexp_extract(e, '{_PE}', 1) AS option,
       CASE regexp_extract(e, '{_PE}', 2) WHEN 'True' THEN true WHEN 'False' THEN false END AS available FROM e"""

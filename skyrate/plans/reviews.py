"""Review analytics over current review versions.

The review feed carries exact copies and edited versions of the same id.
``current_reviews`` keeps one winning row per id; most reports start there.
Per-group work is always pre-aggregated before a shuffle or split into
bounded pieces (per day), so a business or user holding a third of all
reviews never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrate.functions.casts import strict_timestamp_ntz, try_timestamp_ntz, wall_clock_seconds
from skyrate.functions.text import words
from skyrate.operators.versions import latest_or_tied, latest_per_key
from skyrate.plans.reference_sql import CURRENT_REVIEWS
from skyrate.sources.inputs import Inputs
from skyrate.sources.tables import stored


def review_order() -> list:
    """Winner rule for versions of one review id, most important first.

    Latest time (NULL or unparseable loses), then larger useful, larger
    stars, larger text in binary order; NULLs lowest throughout. Remaining
    ties (rows equal in all four) are broken by the other columns.
    """
    return [try_timestamp_ntz("date"), "useful", "stars", "text", "user_id", "business_id", "date", "funny", "cool"]


def current_reviews(review: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current row per review_id: copies collapse, superseded edits drop.

    ``columns`` names the columns the caller needs (default: all). The
    winner is always chosen on the full rule. Text makes up most of the feed
    but only decides between versions equal in time, votes and stars, so
    where it isn't asked for, it is read for such ids alone.
    """
    if columns is None or "text" in columns:
        return latest_per_key(review, "review_id", review_order(), columns)
    best = stored(latest_or_tied(review, "review_id", [try_timestamp_ntz("date"), F.col("useful"), F.col("stars")], columns), "current_reviews")
    tied = best.where("tied").select("_key")
    settled = best.where("not tied").select(*columns)
    if tied.isEmpty():
        return settled
    versions = review.join(tied, F.col("review_id").eqNullSafe(F.col("_key")), "left_semi")
    return settled.unionByName(latest_per_key(versions, "review_id", review_order(), columns))


def _avg(sum_col: str, n_col: str) -> Column:
    return F.try_divide(F.col(sum_col), F.col(n_col).cast("double"))


def dedupe_reviews_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """The review feed reduced to one current version per review_id."""
    return current_reviews(Inputs(spark, input_dir).review)


def exact_duplicate_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Review rows exported more than once with identical content, and their copy count."""
    review = Inputs(spark, input_dir).review
    return review.groupBy(*review.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def business_review_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per business id in current reviews: volume, average stars, first and last review."""
    reviews = current_reviews(Inputs(spark, input_dir).review, ["business_id", "stars", "date"]).withColumn("t", strict_timestamp_ntz("date"))
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("stars").alias("rated_count"),
        F.avg("stars").alias("avg_stars"),
        F.min("t").alias("first_review"),
        F.max("t").alias("last_review"),
    )


def business_star_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per business id: current reviews per star value 1..5 and unrated."""
    reviews = current_reviews(Inputs(spark, input_dir).review, ["business_id", "stars"])
    counts = [F.count(F.when(F.col("stars") == float(s), 1)).alias(f"stars_{s}") for s in range(1, 6)]
    return reviews.groupBy("business_id").agg(*counts, F.count(F.when(F.col("stars").isNull(), 1)).alias("unrated"))


def business_rolling_30_day_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trailing 30-day review count and average stars per business on each reviewed day.

    Reviews are first reduced to one row per (business, day), so the window
    partition of even the busiest business holds at most one row per day.
    """
    reviews = current_reviews(Inputs(spark, input_dir).review, ["business_id", "stars", "date"])
    daily = (
        reviews.select("business_id", F.to_date(strict_timestamp_ntz("date")).alias("day"), "stars")
        .where(F.col("day").isNotNull())
        .groupBy("business_id", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("stars_sum"))
        .withColumn("epoch_day", F.unix_date("day"))
    )
    w = Window.partitionBy("business_id").orderBy("epoch_day").rangeBetween(-29, 0)
    rolled = daily.select(
        "business_id",
        "day",
        F.sum("n").over(w).alias("review_count"),
        F.sum("rated").over(w).alias("rated_count"),
        F.sum("stars_sum").over(w).alias("stars_total"),
    )
    return rolled.select("business_id", "day", "review_count", _avg("stars_total", "rated_count").alias("avg_stars"))


def previous_in_sequence(events: DataFrame, key: str, time_col: str, tie_col: str) -> DataFrame:
    """Add ``previous_time``: the time of the previous event of the same key.

    Events are ordered by (time, tie). To keep a key with a huge history out
    of a single window partition, each key's timeline is cut into hours: the
    previous event inside the same hour comes from a window over (key, hour),
    and the first event of an hour takes the last time of the key's previous
    active hour, found with a window over one summary row per (key, hour),
    at most 8,760 rows per key and year.
    """
    chunked = events.withColumn("_chunk", F.date_trunc("hour", F.col(time_col)))
    in_day = Window.partitionBy(key, "_chunk").orderBy(F.col(time_col), F.col(tie_col))
    with_prev = chunked.withColumn("_prev_in_day", F.lag(time_col).over(in_day))
    chunk_last = chunked.groupBy(key, "_chunk").agg(F.max(time_col).alias("_last"))
    across = Window.partitionBy(key).orderBy("_chunk")
    chunk_prev = chunk_last.select(key, "_chunk", F.lag("_last").over(across).alias("_prev_day_last"))
    joined = with_prev.join(chunk_prev, [key, "_chunk"], "inner")
    return joined.withColumn("previous_time", F.coalesce("_prev_in_day", "_prev_day_last")).drop(
        "_chunk", "_prev_in_day", "_prev_day_last"
    )


def user_review_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each current review, the time since the same user's previous review."""
    reviews = current_reviews(Inputs(spark, input_dir).review, ["user_id", "review_id", "date"]).select(
        "user_id", "review_id", strict_timestamp_ntz("date").alias("review_time")
    ).where(F.col("review_time").isNotNull())
    seq = previous_in_sequence(reviews, "user_id", "review_time", "review_id")
    gap = (wall_clock_seconds("review_time") - wall_clock_seconds("previous_time")) / 86400.0
    return seq.select("user_id", "review_id", "review_time", "previous_time", gap.alias("gap_days"))


def review_word_counts_by_stars(spark: SparkSession, input_dir: str, top: int = 25) -> DataFrame:
    """The most used words per star level (a word counts once per review), top 25 each.

    ``rank <= top`` over ``row_number`` is planned as a window group limit, so
    each task keeps only its local top rows per star level before the shuffle.
    """
    reviews = current_reviews(Inputs(spark, input_dir).review).where(
        F.col("stars").isNotNull() & F.col("text").isNotNull()
    )
    tokens = reviews.select("stars", F.explode(F.array_distinct(words("text"))).alias("word"))
    counts = tokens.groupBy("stars", "word").agg(F.count(F.lit(1)).alias("review_count"))
    w = Window.partitionBy("stars").orderBy(F.col("review_count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("stars", "rank", "word", "review_count")


def approx_review_length_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of review length (code points) per star value."""
    reviews = current_reviews(Inputs(spark, input_dir).review).where(
        F.col("stars").isNotNull() & F.col("text").isNotNull()
    )
    q = F.percentile_approx(F.char_length("text"), [0.5, 0.9, 0.99], 10000)
    per_star = reviews.groupBy("stars").agg(q.alias("q"))
    return per_star.select(
        "stars", *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def business_cities(business: DataFrame) -> DataFrame:
    return business.select("business_id", "city")


def city_monthly_rating_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly review volume and average stars per business city (all review rows)."""
    inputs = Inputs(spark, input_dir)
    month = F.trunc(F.to_date(strict_timestamp_ntz("date")), "month")
    per_business = (
        inputs.review.select("business_id", month.alias("month"), "stars")
        .where(F.col("month").isNotNull())
        .groupBy("business_id", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("stars_sum"))
    )
    joined = per_business.join(business_cities(inputs.business), "business_id", "inner").where(
        F.col("city").isNotNull()
    )
    totals = joined.groupBy("city", "month").agg(
        F.sum("n").alias("review_count"), F.sum("rated").alias("rated"), F.sum("stars_sum").alias("stars_sum")
    )
    return totals.select("city", "month", "review_count", _avg("stars_sum", "rated").alias("avg_stars"))


def top_businesses_per_city(spark: SparkSession, input_dir: str, top: int = 10) -> DataFrame:
    """The ten most-reviewed businesses (current reviews) in each city."""
    inputs = Inputs(spark, input_dir)
    counts = current_reviews(inputs.review, ["business_id"]).groupBy("business_id").agg(F.count(F.lit(1)).alias("review_count"))
    known = counts.join(inputs.business.select("business_id", "name", "city"), "business_id", "inner").where(
        F.col("city").isNotNull()
    )
    w = Window.partitionBy("city").orderBy(F.col("review_count").desc(), F.col("business_id").asc())
    ranked = known.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("city", "rank", "business_id", "name", "review_count")


def business_stars_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listed stars and review count of each business against its current reviews."""
    inputs = Inputs(spark, input_dir)
    actual = current_reviews(inputs.review, ["business_id", "stars"]).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("actual_review_count"), F.avg("stars").alias("mean_stars")
    )
    joined = inputs.business.select("business_id", "stars", "review_count").join(actual, "business_id", "left")
    computed = F.floor(F.col("mean_stars") * 2 + 0.5) / 2
    return joined.select(
        "business_id",
        F.col("stars").alias("listed_stars"),
        computed.cast("double").alias("computed_stars"),
        F.col("review_count").alias("listed_review_count"),
        F.coalesce("actual_review_count", F.lit(0)).cast("bigint").alias("actual_review_count"),
        (F.col("stars") == computed).alias("stars_match"),
    )


def user_review_count_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listed review count and average of each user against their current reviews."""
    inputs = Inputs(spark, input_dir)
    actual = current_reviews(inputs.review, ["user_id", "stars"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actual_review_count"), F.avg("stars").alias("actual_average_stars")
    )
    joined = inputs.reviewer.select("user_id", "review_count", "average_stars").join(actual, "user_id", "left")
    return joined.select(
        "user_id",
        F.col("review_count").alias("listed_review_count"),
        F.coalesce("actual_review_count", F.lit(0)).cast("bigint").alias("actual_review_count"),
        F.col("average_stars").alias("listed_average_stars"),
        "actual_average_stars",
    )


def reviewer_activity_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per user id in current reviews or tips: reviews, tips, review star mean, known user."""
    inputs = Inputs(spark, input_dir)
    reviews = current_reviews(inputs.review, ["user_id", "stars"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_review_stars")
    )
    tips = inputs.tip.groupBy("user_id").agg(F.count(F.lit(1)).alias("tip_count"))
    users = inputs.reviewer.select("user_id", F.lit(True).alias("_known")).distinct()
    both = reviews.join(tips, "user_id", "full_outer").join(users, "user_id", "left")
    return both.select(
        "user_id",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        F.coalesce("tip_count", F.lit(0)).cast("bigint").alias("tip_count"),
        "avg_review_stars",
        F.coalesce("_known", F.lit(False)).alias("known_user"),
    )


def user_cohort_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Active users and reviews per sign-up year and review year."""
    inputs = Inputs(spark, input_dir)
    per_user_year = (
        current_reviews(inputs.review, ["user_id", "date"])
        .select("user_id", F.year(strict_timestamp_ntz("date")).alias("activity_year"))
        .where(F.col("activity_year").isNotNull())
        .groupBy("user_id", "activity_year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cohorts = inputs.reviewer.select("user_id", F.year(strict_timestamp_ntz("member_since")).alias("cohort_year"))
    joined = per_user_year.join(cohorts.where(F.col("cohort_year").isNotNull()), "user_id", "inner")
    # One row per (user, activity year) after the pre-aggregate, and user ids
    # are unique among users, so counting rows counts distinct active users.
    return joined.groupBy("cohort_year", "activity_year").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").cast("bigint").alias("review_count")
    )


def approx_distinct_reviewers_per_city(spark: SparkSession, input_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per business city.

    Reviews are first folded into one HyperLogLog sketch per business (a
    mergeable aggregate, combined inside each task), the sketches are joined
    to the business city, then unioned per city. The large table never
    crosses a shuffle row by row. With ``lg_config_k = 14`` the relative
    standard error is about 0.8 %.
    """
    inputs = Inputs(spark, input_dir)
    sketches = inputs.review.groupBy("business_id").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sk"))
    joined = sketches.join(business_cities(inputs.business), "business_id", "inner").where(F.col("city").isNotNull())
    merged = joined.groupBy("city").agg(F.hll_union_agg("sk", True).alias("sk"))
    return merged.select("city", F.hll_sketch_estimate("sk").alias("reviewer_estimate"))


# Reference SQL (DuckDB, over views named after the raw tables).
_CR = "WITH " + CURRENT_REVIEWS
DEDUPE_REVIEWS_LATEST_SQL = _CR + " SELECT * FROM current_reviews"
EXACT_DUPLICATE_REVIEWS_SQL = "SELECT *, count(*) AS copies FROM review GROUP BY ALL HAVING count(*) > 1"
BUSINESS_REVIEW_SUMMARY_SQL = _CR + """
SELECT business_id, count(*) AS review_count, count(stars) AS rated_count, avg(stars) AS avg_stars,
       min(CAST(date AS TIMESTAMP)) AS first_review, max(CAST(date AS TIMESTAMP)) AS last_review
FROM current_reviews GROUP BY 1"""
BUSINESS_STAR_HISTOGRAM_SQL = _CR + """
SELECT business_id, """ + ", ".join(f"count(*) FILTER (WHERE stars = {s}) AS stars_{s}" for s in range(1, 6)) + """,
       count(*) FILTER (WHERE stars IS NULL) AS unrated
FROM current_reviews GROUP BY 1"""
BUSINESS_ROLLING_30_DAY_RATING_SQL = _CR + """,
d AS (SELECT business_id, CAST(CAST(date AS TIMESTAMP) AS DATE) AS day, stars FROM current_reviews WHERE date IS NOT NULL),
days AS (SELECT DISTINCT business_id, day FROM d)
SELECT days.business_id, days.day, count(*) AS review_count, avg(d.stars) AS avg_stars
FROM days JOIN d ON d.business_id = days.business_id AND d.day BETWEEN days.day - INTERVAL 29 DAY AND days.day
GROUP BY 1, 2"""
USER_REVIEW_GAPS_SQL = _CR + """,
t AS (SELECT user_id, review_id, CAST(date AS TIMESTAMP) AS review_time FROM current_reviews WHERE date IS NOT NULL),
p AS (SELECT *, lag(review_time) OVER (PARTITION BY user_id ORDER BY review_time, review_id) AS previous_time FROM t)
SELECT user_id, review_id, review_time, previous_time, epoch(review_time - previous_time) / 86400.0 AS gap_days FROM p"""
REVIEW_WORD_COUNTS_BY_STARS_SQL = _CR + """,
w AS (SELECT DISTINCT review_id, stars, unnest(regexp_split_to_array(lower(text), '[^\\p{L}\\p{Nd}]+')) AS word
      FROM current_reviews WHERE stars IS NOT NULL AND text IS NOT NULL),
c AS (SELECT stars, word, count(*) AS review_count FROM w WHERE word <> '' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY stars ORDER BY review_count DESC, word) AS INTEGER) AS rank FROM c)
SELECT stars, rank, word, review_count FROM r WHERE rank <= 25"""
CITY_MONTHLY_RATING_TREND_SQL = """
SELECT b.city, CAST(date_trunc('month', CAST(r.date AS TIMESTAMP)) AS DATE) AS month, count(*) AS review_count, avg(r.stars) AS avg_stars
FROM review r JOIN business b ON r.business_id = b.business_id
WHERE b.city IS NOT NULL AND r.date IS NOT NULL GROUP BY 1, 2"""
TOP_BUSINESSES_PER_CITY_SQL = _CR + """,
c AS (SELECT business_id, count(*) AS review_count FROM current_reviews GROUP BY 1),
k AS (SELECT b.city, c.business_id, b.name, c.review_count FROM c JOIN business b ON b.business_id = c.business_id WHERE b.city IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY review_count DESC, business_id) AS INTEGER) AS rank FROM k)
SELECT city, rank, business_id, name, review_count FROM r WHERE rank <= 10"""
BUSINESS_STARS_RECONCILIATION_SQL = _CR + """,
a AS (SELECT business_id, count(*) AS n, avg(stars) AS m FROM current_reviews GROUP BY 1)
SELECT b.business_id, b.stars AS listed_stars, floor(a.m * 2 + 0.5) / 2 AS computed_stars, b.review_count AS listed_review_count,
       CAST(coalesce(a.n, 0) AS BIGINT) AS actual_review_count, b.stars = floor(a.m * 2 + 0.5) / 2 AS stars_match
FROM business b LEFT JOIN a ON a.business_id = b.business_id"""
USER_REVIEW_COUNT_RECONCILIATION_SQL = _CR + """,
a AS (SELECT user_id, count(*) AS n, avg(stars) AS m FROM current_reviews GROUP BY 1)
SELECT u.user_id, u.review_count AS listed_review_count, CAST(coalesce(a.n, 0) AS BIGINT) AS actual_review_count,
       u.average_stars AS listed_average_stars, a.m AS actual_average_stars
FROM reviewer u LEFT JOIN a ON a.user_id = u.user_id"""
REVIEWER_ACTIVITY_SUMMARY_SQL = _CR + """,
r AS (SELECT user_id, count(*) AS n, avg(stars) AS m FROM current_reviews GROUP BY 1),
t AS (SELECT user_id, count(*) AS n FROM tip GROUP BY 1),
ids AS (SELECT user_id FROM r UNION SELECT user_id FROM t)
SELECT ids.user_id, CAST(coalesce(r.n, 0) AS BIGINT) AS review_count, CAST(coalesce(t.n, 0) AS BIGINT) AS tip_count,
       r.m AS avg_review_stars, ids.user_id IN (SELECT user_id FROM reviewer) AS known_user
FROM ids LEFT JOIN r ON r.user_id = ids.user_id LEFT JOIN t ON t.user_id = ids.user_id"""
USER_COHORT_ACTIVITY_SQL = _CR + """
SELECT CAST(year(CAST(u.member_since AS TIMESTAMP)) AS INTEGER) AS cohort_year, CAST(year(CAST(c.date AS TIMESTAMP)) AS INTEGER) AS activity_year,
       count(DISTINCT c.user_id) AS active_users, count(*) AS review_count
FROM current_reviews c JOIN reviewer u ON u.user_id = c.user_id
WHERE c.date IS NOT NULL AND u.member_since IS NOT NULL GROUP BY 1, 2"""

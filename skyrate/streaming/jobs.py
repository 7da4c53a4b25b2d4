"""Structured Streaming versions of the incremental jobs.

Every job reads a feed with ``readStream`` (declared schema, file source),
keeps its state and progress in a checkpoint folder under the shared
``spark.checkpoint.dir``, and runs with ``trigger(availableNow=True)`` so a
call consumes everything that has arrived and stops. Restarting with the
same checkpoint resumes after the last committed micro-batch:

* aggregates keep their running state in the state store and write only the
  keys that a micro-batch changed, into a folder of that batch, so a replayed
  batch replaces its own rows; readers take the latest row of each key;
* the fact stream appends through the file sink, whose commit log makes
  each batch land exactly once;
* the upsert merges each batch with the winner rule, which is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.functions.casts import strict_timestamp_ntz, wall_clock_seconds
from skyrate.functions.text import split_literal
from skyrate.plans import clean, staging, star
from skyrate.plans.upsert import KeyedReviewTable
from skyrate.plans.weather import city_day_flags, summarise_effect
from skyrate.session import run_folder
from skyrate.sources.inputs import SCHEMAS, Inputs

FILES_PER_BATCH = 1000


def read_feed_stream(
    spark: SparkSession, input_dir: str, name: str, source: str | None = None, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the parquet files of one feed, a backlog in batches of ``files_per_trigger`` files.

    ``source`` is a folder (or glob) that receives new files of the feed;
    without it the feed's table ``<input_dir>/<name>.parquet`` is streamed.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(source or f"{input_dir.rstrip('/')}/{name}.parquet*")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _keep_counts(counts: DataFrame, work: str) -> DataFrame:
    """Run a streaming aggregate and return the latest row of each of its keys.

    The first two columns of ``counts`` are the key.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{work}/changes/batch={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(write), f"{work}/checkpoint")
    key, values = counts.columns[:2], counts.columns[2:]
    changes = counts.sparkSession.read.parquet(f"{work}/changes")
    latest = changes.groupBy(*key).agg(F.max(F.struct("batch", *values)).alias("latest"))
    return latest.select(*key, *[f"latest.{v}" for v in values])


def _work(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    return (work_dir or run_folder(spark, purpose)).rstrip("/")


def _event_time(ntz: Column) -> Column:
    """A zone-less wall-clock time as a TIMESTAMP instant at that wall-clock in UTC.

    Watermarks need TIMESTAMP; building the instant from the date and the
    seconds of day keeps day windows on wall-clock days in every session zone.
    """
    return F.timestamp_seconds(wall_clock_seconds(ntz))


def review_city_day_stream(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Streaming counts per (city, day) over reviews of known businesses."""
    cities = business.select("business_id", "city")
    rows = (
        reviews.select("business_id", "stars", F.to_date(strict_timestamp_ntz("date")).alias("day"))
        .join(cities, "business_id", "inner")
        .where(F.col("city").isNotNull() & F.col("day").isNotNull())
    )
    return rows.groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("stars").alias("stars_sum"),
        F.count("stars").alias("rated_count"),
    )


def stream_review_city_daily_counts(spark: SparkSession, input_dir: str, source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Live review count, star sum and rated count per business city and day."""
    work = _work(spark, work_dir, "stream_city_daily")
    agg = review_city_day_stream(read_feed_stream(spark, input_dir, "review", source), Inputs(spark, input_dir).business)
    return _keep_counts(agg, work)


def stream_weather_effect(spark: SparkSession, input_dir: str, source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Weather-versus-rating summary kept current as reviews stream in.

    The stream keeps the review totals of each city and day, which are then
    joined to the weather flags of these days.
    """
    work = _work(spark, work_dir, "stream_weather_effect")
    inputs = Inputs(spark, input_dir)
    flags = city_day_flags(inputs.weather)
    agg = review_city_day_stream(read_feed_stream(spark, input_dir, "review", source), inputs.business)
    return summarise_effect(_keep_counts(agg, work), flags)


def stream_fact_reviews(spark: SparkSession, input_dir: str, source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Append each incoming review to the fact table with its business city and day."""
    work = _work(spark, work_dir, "stream_fact_reviews")
    business = clean.build_clean_business(staging.business_flat(Inputs(spark, input_dir).business))
    reviews = read_feed_stream(spark, input_dir, "review", source)
    facts = star.build_fact_reviews(clean.build_clean_review(reviews), business)
    _run(facts.writeStream.outputMode("append").format("parquet").option("path", f"{work}/facts"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/facts")


def stream_review_upsert(spark: SparkSession, input_dir: str, source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Keyed table of current review versions, merged per micro-batch."""
    work = _work(spark, work_dir, "stream_review_upsert")
    table = KeyedReviewTable(spark, f"{work}/table")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    _run(read_feed_stream(spark, input_dir, "review", source).writeStream.foreachBatch(merge), f"{work}/checkpoint")
    return table.current()


def stream_checkin_daily_counts(spark: SparkSession, input_dir: str, source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Check-ins per business and day from a stream of check-in records."""
    work = _work(spark, work_dir, "stream_checkin_daily")
    records = read_feed_stream(spark, input_dir, "checkin", source)
    times = records.select("business_id", F.explode(split_literal(F.col("date"), ", ")).alias("t"))
    agg = times.groupBy("business_id", F.to_date(strict_timestamp_ntz("t")).alias("day")).agg(
        F.count(F.lit(1)).alias("checkin_count")
    )
    return _keep_counts(agg, work)


def stream_tip_dedupe_counts(spark: SparkSession, input_dir: str, source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Tips per business and day with exact repeat rows dropped however late they come.

    The de-duplication keeps every distinct row seen in the state store,
    which is what "however late" requires; use the RocksDB state store
    provider on a cluster so that state lives off-heap and checkpoints
    incrementally.
    """
    work = _work(spark, work_dir, "stream_tip_dedupe")
    tips = read_feed_stream(spark, input_dir, "tip", source).dropDuplicates()
    agg = tips.groupBy("business_id", F.to_date(strict_timestamp_ntz("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("tip_count"), F.sum("compliment_count").alias("compliment_total")
    )
    return _keep_counts(agg, work)


def stream_review_window_watermark(
    spark: SparkSession, input_dir: str, source: str | None = None, work_dir: str | None = None, delay: str = "30 days"
) -> DataFrame:
    """Daily review counts per city in event-time windows with a watermark.

    A window is emitted once the watermark (latest event time minus
    ``delay``) passes its end; reviews arriving later than that are dropped,
    which bounds the state to the open windows. Windows that are still open at
    the end of a run are not in the result; a later run with more reviews
    emits them.
    """
    work = _work(spark, work_dir, "stream_window_watermark")
    cities = Inputs(spark, input_dir).business.select("business_id", "city")
    reviews = read_feed_stream(spark, input_dir, "review", source)
    rows = (
        reviews.select("business_id", _event_time(strict_timestamp_ntz("date")).alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .join(cities, "business_id", "inner")
        .where(F.col("city").isNotNull())
    )
    agg = rows.groupBy("city", F.window("event_time", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("review_count"))
    out = agg.select("city", F.col("w.start").alias("window_start"), "review_count")
    _run(out.writeStream.outputMode("append").format("parquet").option("path", f"{work}/result"), f"{work}/checkpoint")
    result = spark.read.parquet(f"{work}/result")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window_start")) / 86400).cast("int"))
    return result.select("city", day.alias("day"), "review_count")


# Reference SQL (DuckDB, over views named after the raw tables): the final
# result of each stream equals the batch answer over the whole feed.
STREAM_REVIEW_CITY_DAILY_COUNTS_SQL = """
SELECT b.city, CAST(CAST(r.date AS TIMESTAMP) AS DATE) AS day, count(*) AS review_count, sum(r.stars) AS stars_sum, count(r.stars) AS rated_count
FROM review r JOIN business b ON r.business_id = b.business_id
WHERE b.city IS NOT NULL AND r.date IS NOT NULL GROUP BY 1, 2"""
STREAM_CHECKIN_DAILY_COUNTS_SQL = """
SELECT business_id, CAST(CAST(t AS TIMESTAMP) AS DATE) AS day, count(*) AS checkin_count
FROM (SELECT business_id, unnest(string_split(date, ', ')) AS t FROM checkin) GROUP BY 1, 2"""
STREAM_TIP_DEDUPE_COUNTS_SQL = """
SELECT business_id, CAST(CAST(date AS TIMESTAMP) AS DATE) AS day, count(*) AS tip_count, CAST(sum(compliment_count) AS BIGINT) AS compliment_total
FROM (SELECT DISTINCT * FROM tip) GROUP BY 1, 2"""

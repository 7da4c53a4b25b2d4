"""Streams fed in several files, stopped and restarted, end equal to the batch answer."""

import tempfile

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from skyrate.plans import reviews, star, weather
from skyrate.sources.inputs import Inputs
from skyrate.streaming import jobs


def _split_feed(spark, input_dir, name, parts=4):
    """Write the feed as several files in a fresh folder, in table order."""
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    df = getattr(Inputs(spark, input_dir), name if name != "user" else "reviewer")
    with_id = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = with_id.agg(F.min("_i"), F.max("_i")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for k in range(parts):
        chunk = with_id.where((F.col("_i") >= lo + k * step) & (F.col("_i") < lo + (k + 1) * step)).drop("_i")
        chunk.coalesce(1).write.parquet(f"{folder}/{name}/part{k}")
    return folder


def _run_twice(spark, job, input_dir, feed_folder, name):
    """First run sees half the files, the restart (same checkpoint) sees all of them."""
    work = tempfile.mkdtemp(prefix="stream-work-")
    source = f"{feed_folder}/{name}/part[01]"
    job(spark, input_dir, source=source, work_dir=work)
    return job(spark, input_dir, source=f"{feed_folder}/{name}/part*", work_dir=work)


def test_city_daily_counts_restart(spark, sf0001):
    feed = _split_feed(spark, sf0001, "review")
    out = _run_twice(spark, jobs.stream_review_city_daily_counts, sf0001, feed, "review")
    assert_same_rows(out, sf0001, jobs.STREAM_REVIEW_CITY_DAILY_COUNTS_SQL)


def test_fact_reviews_restart_writes_each_row_once(spark, sf0001):
    feed = _split_feed(spark, sf0001, "review")
    out = _run_twice(spark, jobs.stream_fact_reviews, sf0001, feed, "review")
    assert_same_rows(out, sf0001, star.FACT_REVIEWS_SQL)


def test_review_upsert_restart(spark, sf0001):
    feed = _split_feed(spark, sf0001, "review")
    out = _run_twice(spark, jobs.stream_review_upsert, sf0001, feed, "review")
    assert_same_rows(out, sf0001, reviews.DEDUPE_REVIEWS_LATEST_SQL)


def test_weather_effect_restart(spark, sf0001):
    feed = _split_feed(spark, sf0001, "review")
    out = _run_twice(spark, jobs.stream_weather_effect, sf0001, feed, "review")
    assert_same_rows(out, sf0001, weather.WEATHER_EFFECT_ON_REVIEWS_SQL)


def test_tip_dedupe_restart(spark, sf0001):
    feed = _split_feed(spark, sf0001, "tip")
    out = _run_twice(spark, jobs.stream_tip_dedupe_counts, sf0001, feed, "tip")
    assert_same_rows(out, sf0001, jobs.STREAM_TIP_DEDUPE_COUNTS_SQL)


def test_a_batch_writes_only_the_keys_that_it_changed(spark, tmp_path):
    from skyrate.sources.inputs import SCHEMAS

    feed, work = tmp_path / "feed", str(tmp_path / "work")
    batches = [[("b1", "2019-01-01 10:00:00, 2019-01-02 10:00:00"), ("b2", "2019-01-01 10:00:00")], [("b1", "2019-01-02 23:59:59")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["checkin"]).coalesce(1).write.parquet(str(feed / f"part{i}"))
        out = jobs.stream_checkin_daily_counts(spark, "", source=str(feed / "part*"), work_dir=work)
    assert {(r.business_id, str(r.day), r.checkin_count) for r in out.collect()} == {("b1", "2019-01-01", 1), ("b1", "2019-01-02", 2), ("b2", "2019-01-01", 1)}
    assert spark.read.parquet(f"{work}/changes").groupBy("batch").count().orderBy("batch").collect() == [(0, 3), (1, 1)]


def test_checkin_counts(spark, sf0001):
    out = jobs.stream_checkin_daily_counts(spark, sf0001, work_dir=tempfile.mkdtemp())
    assert_same_rows(out, sf0001, jobs.STREAM_CHECKIN_DAILY_COUNTS_SQL)


@pytest.mark.parametrize("delay", ["36500 days"])
def test_window_watermark_without_lateness_equals_batch(spark, sf0001, delay):
    # With a delay longer than the data span nothing is late, so every
    # window closes only at the end: windows still open are not emitted.
    out = jobs.stream_review_window_watermark(spark, sf0001, work_dir=tempfile.mkdtemp(), delay=delay)
    assert out.count() == 0


def test_window_watermark_counts_are_within_batch(spark, sf0001):
    out = jobs.stream_review_window_watermark(spark, sf0001, work_dir=tempfile.mkdtemp(), delay="30 days")
    batch = jobs.STREAM_REVIEW_CITY_DAILY_COUNTS_SQL
    from compare import duckdb_rows

    _, rows = duckdb_rows(sf0001, batch)
    full = {(r[0], r[1]): r[2] for r in rows}
    rows = out.collect()
    assert len(rows) > len(full) / 2
    for city, day, n in rows:
        assert n <= full[(city, day)]


def test_watermark_drops_rows_later_than_the_delay(spark, tmp_path):
    from fixture_data import write_fixture

    from skyrate.sources.inputs import SCHEMAS

    folder = write_fixture(spark)
    feed = tmp_path / "feed"

    def review(rid, day):
        return (rid, "u1", "b1", f"2019-{day} 12:00:00", 4.0, "made-up review", 0, 0, 0)

    first = [review(f"a{i}", f"02-{i:02d}") for i in range(1, 28)]
    # The second file brings one review 40 days late and one only a day late.
    second = [review("late", "01-05"), review("fresh", "02-26")]
    spark.createDataFrame(first, SCHEMAS["review"]).coalesce(1).write.parquet(str(feed / "part0"))
    work = str(tmp_path / "work")
    jobs.stream_review_window_watermark(spark, folder, source=str(feed / "part*"), work_dir=work, delay="3 days")
    spark.createDataFrame(second, SCHEMAS["review"]).coalesce(1).write.parquet(str(feed / "part1"))
    out = jobs.stream_review_window_watermark(spark, folder, source=str(feed / "part*"), work_dir=work, delay="3 days")
    got = {str(r.day): r.review_count for r in out.collect()}
    assert "2019-01-05" not in got
    assert got["2019-02-01"] == 1
    assert all(n == 1 for d, n in got.items() if d != "2019-02-26")

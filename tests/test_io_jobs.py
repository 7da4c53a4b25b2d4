"""Sources and sinks: CSV export round trip, JDBC replace, layered loads."""

import os
import tempfile

from compare import assert_same_rows, duckdb_rows
from fixture_data import write_fixture

from pyspark.sql import functions as F

from skyrate.plans import reviews, staging, warehouse
from skyrate.sources.csv_export import read_csv_export
from skyrate.sources.inputs import Inputs


def test_csv_export_round_trips_and_keeps_existing(spark, odd):
    out = tempfile.mkdtemp(prefix="export-")
    counts = {r.dataset: r.row_count for r in warehouse.export_feeds_csv(spark, odd, out).collect()}
    frames = warehouse.export_frames(Inputs(spark, odd))
    for name, df in frames.items():
        back = read_csv_export(spark, os.path.join(out, name), df.schema)
        assert counts[name] == df.count()
        assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty(), name
    stamp = {n: sorted(os.listdir(os.path.join(out, n))) for n in frames}
    again = {r.dataset: r.row_count for r in warehouse.export_feeds_csv(spark, odd, out).collect()}
    assert again == counts
    assert stamp == {n: sorted(os.listdir(os.path.join(out, n))) for n in frames}


def test_csv_export_keeps_awkward_text(spark, tmp_path):
    # Text with separators, quotes, CRLF, tabs and edge spaces, made up for the test.
    rows = [("x1", "u1", "b1", "2019-01-01 00:00:00", 1.0, ' a;b "c"\r\nd\te ', 0, 0, 0),
            ("x2", "u1", "b1", "2019-01-01 00:00:00", 1.0, "", 0, 0, 0),
            ("x3", "u1", "b1", "2019-01-01 00:00:00", 1.0, None, 0, 0, 0)]
    folder = write_fixture(spark, {"review": rows})
    out = str(tmp_path / "exp")
    warehouse.export_feeds_csv(spark, folder, out).collect()
    back = {r.review_id: r.text for r in read_csv_export(spark, f"{out}/review", Inputs(spark, folder).review.schema).collect()}
    assert back == {"x1": ' a;b "c"\r\nd\te ', "x2": "", "x3": None}


def test_jdbc_replaces_table(spark, odd):
    url = "jdbc:derby:memory:skyrate_test;create=true"
    props = {"driver": warehouse.LOCAL_JDBC_DRIVER}
    warehouse.write_staging_jdbc(spark, odd, url, "review_copy", props).count()
    back = warehouse.write_staging_jdbc(spark, odd, url, "review_copy", props)
    assert_same_rows(back, odd, staging.STG_REVIEW_SQL)


def test_load_and_build_counts(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    loaded = {r.table_name: r.row_count for r in warehouse.load_staging(spark, sf0001, root).collect()}
    built = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, sf0001, root).collect()}
    assert list(loaded) == warehouse.STAGING_TABLES
    assert list(built) == warehouse.CLEAN_TABLES + warehouse.STAR_TABLES
    _, n_business = duckdb_rows(sf0001, "SELECT count(*) FROM business")
    assert loaded["stg_business_attributes"] == 10 * n_business[0][0]
    assert loaded["stg_business_hours"] == 7 * n_business[0][0]
    _, n_review = duckdb_rows(sf0001, "SELECT count(*) FROM review")
    assert built["fact_reviews"] == n_review[0][0]
    assert spark.table("dwh.fact_reviews").count() == n_review[0][0]
    again = {r.table_name: r.row_count for r in warehouse.rerun_warehouse(spark, sf0001, root).collect()}
    assert again == {**loaded, **built}


def test_json_feeds_load_and_export(spark, tmp_path):
    from fixture_data import write_fixture

    from skyrate.sources.inputs import SCHEMAS

    parquet_dir = write_fixture(spark)
    json_dir = tmp_path / "json"
    for name in SCHEMAS:
        spark.read.parquet(f"{parquet_dir}/{name}.parquet").write.json(str(json_dir / f"{name}.json"))
    root = str(tmp_path / "wh")
    counts = {r[0]: r[1] for r in warehouse.load_staging_into(spark, str(json_dir), root, fmt="json")}
    assert counts["stg_business_attributes"] == 3 * 4 and counts["stg_review"] == 6  # four attributes occur in the file
    exported = {r.dataset: r.row_count for r in warehouse.export_feeds_csv(spark, str(json_dir), str(tmp_path / "csv"), fmt="json").collect()}
    assert exported == {"business": 3, "checkin": 2, "review": 6, "tip": 2, "user": 3}


def test_keyed_upsert_merges_only_changes_and_is_idempotent(spark, odd, tmp_path):
    from skyrate.plans.upsert import KeyedReviewTable, review_batches

    table = KeyedReviewTable(spark, str(tmp_path / "t"), compact_every=2)
    first, second = review_batches(Inputs(spark, odd).review)
    v1 = table.merge(first)
    v2 = table.merge(second)
    assert table.merge(second) == v2 and table.merge(first) == v2
    assert v2 > v1
    assert_same_rows(table.current(), odd, reviews.DEDUPE_REVIEWS_LATEST_SQL)
    table.merge(Inputs(spark, odd).review.limit(50).withColumn("useful", F.col("useful") + 1000))
    table.merge(Inputs(spark, odd).review.limit(5).withColumn("useful", F.col("useful") + 2000))
    snapshots = spark.read.parquet(str(tmp_path / "t" / "log")).where("snapshot").select("version").distinct().count()
    assert snapshots >= 2
    assert table.current().count() == table.current().select("review_id").distinct().count()

"""Interrupted writes, foreign catalog tables and bad input never damage or falsify stored data."""

import os

import pytest
from pyspark.sql import functions as F

from skyrate.functions.casts import strict_double, try_double
from skyrate.functions.text import number_to_text
from skyrate.plans import warehouse
from skyrate.plans.reviews import current_reviews
from skyrate.plans.upsert import COLUMNS, KeyedReviewTable, review_batches
from skyrate.sources.csv_export import NULL_MARK, read_csv_export, write_csv_gzip
from skyrate.sources.inputs import SCHEMAS, Inputs
from skyrate.sources.tables import read_table, table_path, write_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_unpublished_batches_and_snapshots_are_never_read(spark, sf0001, tmp_path):
    review = Inputs(spark, sf0001).review
    table = KeyedReviewTable(spark, f"{tmp_path}/t", compact_every=2)
    first, second = review_batches(review)
    table.merge(first)
    first.limit(5).write.parquet(f"{tmp_path}/t/data/cut-short")  # a write that stopped before its log row
    table.merge(second)
    assert [r.snapshot for r in table._log()] == [False, False, True]
    second.limit(3).write.parquet(f"{tmp_path}/t/data/snapshot-cut-short")
    want = rows(current_reviews(review).select(*COLUMNS))
    assert rows(table.current().select(*COLUMNS)) == want
    table.merge(second)
    assert rows(table.current().select(*COLUMNS)) == want


def test_a_merge_does_not_read_the_stored_reviews(spark, sf0001, tmp_path, monkeypatch):
    table = KeyedReviewTable(spark, f"{tmp_path}/t")
    monkeypatch.setattr(table, "_live_rows", lambda log: pytest.fail("read the table"))
    for batch in review_batches(Inputs(spark, sf0001).review):
        table.merge(batch)


def test_external_tables_of_others_keep_their_place(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS others_layer")
    spark.range(3).write.mode("overwrite").option("path", str(tmp_path / "theirs")).saveAsTable("others_layer.elsewhere")
    with pytest.raises(ValueError, match="somebody else"):
        write_table(spark.range(1), str(tmp_path), "others_layer", "elsewhere")
    assert spark.table("others_layer.elsewhere").count() == 3


def test_managed_tables_of_others_stay(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS others_layer")
    spark.range(3).write.mode("overwrite").saveAsTable("others_layer.kept")
    with pytest.raises(ValueError, match="managed table"):
        write_table(spark.range(1), str(tmp_path), "others_layer", "kept")
    assert spark.table("others_layer.kept").count() == 3
    spark.sql("DROP TABLE others_layer.kept")


def test_unfinished_staging_is_loaded_again(spark, sf0001, tmp_path):
    root = str(tmp_path)
    warehouse.load_staging_into(spark, sf0001, root)
    assert warehouse._staging_present(spark, root)
    full = read_table(spark, root, warehouse.STAGING, "stg_review").count()
    warehouse._mark_staging(spark, root, False)  # as a load leaves it that stops half-way
    spark.range(1).write.mode("overwrite").parquet(table_path(root, warehouse.STAGING, "stg_review"))
    assert dict(warehouse.build_warehouse_from(spark, sf0001, root))["clean_review"] == full


def test_a_missing_column_stops_the_load(spark, sf0001, tmp_path):
    for name in SCHEMAS:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (df.drop("stars") if name == "review" else df).write.parquet(f"{tmp_path}/in/{name}.parquet")
    with pytest.raises(ValueError, match="review has no column stars"):
        warehouse.load_staging_into(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not os.path.exists(f"{tmp_path}/out")


def test_json_feeds_with_a_csv_weather_export_load_like_parquet(spark, sf0001, tmp_path):
    formats = {name: "csv" if name == "weather" else "json" for name in SCHEMAS}
    for name, kind in formats.items():
        writer = spark.read.parquet(f"{sf0001}/{name}.parquet").write.option("header", True).option("ignoreNullFields", False).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.format(kind).save(f"{tmp_path}/in/{name}.{kind}")
    loaded = warehouse.load_staging_into(spark, f"{tmp_path}/in", f"{tmp_path}/a", formats)
    assert loaded == warehouse.load_staging_into(spark, sf0001, f"{tmp_path}/b")
    for name in ("stg_weather", "stg_business_attributes", "stg_review"):
        assert rows(read_table(spark, f"{tmp_path}/a", warehouse.STAGING, name)) == rows(read_table(spark, f"{tmp_path}/b", warehouse.STAGING, name))


def test_only_decimal_numbers_count_as_numbers(spark):
    texts = ["72", " -3.5 ", "1e3", ".5", "72F", "72D", "0x1p3", "NaN", "Infinity", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(try_double("t")).collect()] == [72.0, -3.5, 1000.0, 0.5] + [None] * 7
    with pytest.raises(Exception, match="cannot cast to double: 72F"):
        df.where("t = '72F'").select(strict_double("t")).collect()


def test_csv_keeps_text_that_looks_like_a_null_mark(spark, tmp_path):
    df = spark.createDataFrame([("\\N", 1), ("", 2), (None, 3), ("NULL", None)], "t string, n int")
    write_csv_gzip(df, f"{tmp_path}/a")
    assert rows(read_csv_export(spark, f"{tmp_path}/a", df.schema)) == rows(df)
    with pytest.raises(Exception, match="mark for NULL"):
        write_csv_gzip(df.select(F.lit(NULL_MARK).alias("t")), f"{tmp_path}/b")


def test_numbers_of_any_size_have_no_exponent(spark):
    values = [1.25e20, -3e18, 1.7976931348623157e308, 1.5e-25, -4e-30, 0.1, 36.0, 123456789012345680000.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(number_to_text("x")).collect()]
    assert all("E" not in t and float(t) == v for t, v in zip(got, values)) and got[:2] == ["125000000000000000000", "-3000000000000000000"]

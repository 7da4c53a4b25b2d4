"""Tables stored in groups of businesses join without moving rows."""

import re

from pyspark.sql import functions as F

from skyrate.plans import clean, warehouse
from skyrate.plans.staging import staging_tables
from skyrate.sources.inputs import Inputs


def exchanges(df) -> int:
    return len(re.findall(r"\bExchange\b", df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))))


def test_grouped_tables_hold_all_rows_and_join_without_an_exchange(spark, odd, tmp_path):
    rows = warehouse.store_tables_by_business(spark, odd, str(tmp_path), groups=8).collect()
    again = warehouse.store_tables_by_business(spark, odd, str(tmp_path), groups=8).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    group = {}
    for r in rows:
        assert group.setdefault(r.business_id, r.business_group) == r.business_group
    want = clean.clean_tables(staging_tables(Inputs(spark, odd)))
    for name in ("clean_business", "clean_review", "clean_tip", "clean_checkin"):
        stored = spark.table(f"by_business.{name}")
        assert stored.exceptAll(want[name]).isEmpty() and want[name].exceptAll(stored).isEmpty()
        files = stored.select("business_id", F.regexp_extract(F.input_file_name(), r"_(\d{5})\.c", 1).cast("int").alias("n")).distinct()
        assert all(group[r.business_id] == r.n for r in files.collect())
    assert len(set(group.values())) == 8
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        reviews, business = spark.table("by_business.clean_review"), spark.table("by_business.clean_business")
        joined = reviews.join(business.select("business_id", "city"), "business_id").groupBy("business_id", "city").agg(F.avg("stars"))
        assert exchanges(joined) == 0 and exchanges(want["clean_review"].join(business, "business_id")) > 0
        assert joined.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

"""Releases and refreshes of the warehouse equal a full build, whatever is repeated or interrupted."""

from types import SimpleNamespace

import pytest
from fixture_data import write_fixture

from pyspark.sql import functions as F

from skyrate.plans import clean, refresh, star
from skyrate.plans.staging import staging_tables
from skyrate.sources.inputs import SCHEMAS, Inputs
from skyrate.sources.releases import ReleasedTables


def full_build(inputs):
    tables = clean.clean_tables(staging_tables(inputs))
    return tables | star.star_tables(tables)


def assert_equals_build(store, inputs):
    found, want = store.tables(), full_build(inputs)
    assert found.keys() == want.keys()
    for name, df in want.items():
        got = found[name].select(*df.columns)
        assert got.exceptAll(df).isEmpty() and df.exceptAll(got).isEmpty(), name


def split(inputs, late):
    frames = {name: getattr(inputs, name) for name in SCHEMAS}
    for name, day in (("review", "date"), ("tip", "date"), ("weather", "DATE")):
        frames[name] = frames[name].where(F.coalesce(F.col(day) >= "2019-01-01", F.lit(False)) == late)
    return SimpleNamespace(**frames)


def test_two_deliveries_equal_one_build(spark, odd, tmp_path):
    store, whole = ReleasedTables(spark, str(tmp_path)), Inputs(spark, odd)
    assert store.latest() is None and store.tables() == {}
    refresh.refresh_release(store, split(whole, False))
    first = dict(store.latest().tables)
    version = refresh.refresh_release(store, split(whole, True))
    assert set(first["clean_review"]) < set(store.latest().tables["clean_review"])  # what was loaded stays as it is
    assert first["dim_users"] == store.latest().tables["dim_users"]
    assert_equals_build(store, whole)
    assert refresh.refresh_release(store, split(whole, True)) == version == refresh.refresh_release(store, split(whole, False))


def test_earlier_reviews_follow_a_business_that_moves(spark, tmp_path):
    store, inputs = ReleasedTables(spark, str(tmp_path)), Inputs(spark, write_fixture(spark))
    refresh.refresh_release(store, inputs)
    later = SimpleNamespace(**{name: getattr(inputs, name) for name in SCHEMAS})
    moved = inputs.business.withColumn("city", F.when(F.col("business_id") == "b1", "Reno").otherwise(F.col("city"))).where("business_id <> 'b3'")
    later.business = moved.unionByName(inputs.business.where("business_id = 'b2'").withColumn("business_id", F.lit("b9")))
    for name in ("review", "tip", "weather"):
        setattr(later, name, getattr(inputs, name).limit(0))
    refresh.refresh_release(store, later)
    after = SimpleNamespace(**{name: getattr(inputs, name) for name in SCHEMAS})
    after.business = later.business
    assert_equals_build(store, after)


def test_a_stopped_build_leaves_the_release_and_can_run_again(spark, tmp_path):
    store, inputs = ReleasedTables(spark, str(tmp_path)), Inputs(spark, write_fixture(spark))
    refresh.refresh_release(store, inputs)
    version, before = store.latest().version, refresh.table_counts(store)
    more = SimpleNamespace(**{name: getattr(inputs, name) for name in SCHEMAS})
    more.review = inputs.review.withColumn("review_id", F.concat("review_id", F.lit("x")))
    more.tip = inputs.tip.withColumn("date", F.lit("not a time"))
    with pytest.raises(Exception, match="not a time"):
        refresh.refresh_release(store, more)
    assert store.latest().version == version and refresh.table_counts(store) == before
    more.tip = inputs.tip
    refresh.refresh_release(store, more)
    assert refresh.table_counts(store)["clean_review"] == 2 * before["clean_review"]
    assert store.attach() == version + 1 and spark.table("fact_reviews").count() == 2 * before["fact_reviews"]

"""The warehouse and the weather effect on a small hand-made data set."""

import hashlib

import pytest
from fixture_data import write_fixture

from skyrate.plans import businesses, clean, star, warehouse, weather


@pytest.fixture(scope="module")
def fixture_dir(spark):
    return write_fixture(spark)


def test_weather_effect_golden(spark, fixture_dir):
    rows = {(r.weather_type, r.weather_value): (r.review_count, r.avg_stars) for r in weather.weather_effect_on_reviews(spark, fixture_dir).collect()}
    assert rows[("fog", True)] == (2, 2.5)
    assert rows[("fog", False)] == (2, 4.5)
    assert rows[("thunder", True)] == (3, 3.0)
    assert rows[("thunder", False)] == (1, 5.0)
    others = [k for k in rows if k[0] not in ("fog", "thunder")]
    assert len(others) == 8 and all(rows[k] == (4, 3.5) and k[1] is False for k in others)


def test_reviews_without_weather_reasons(spark, fixture_dir):
    got = {r.reason: r.review_count for r in weather.reviews_without_weather(spark, fixture_dir).collect()}
    assert got == {"matched": 4, "no_station_city": 1, "unknown_business": 1}


def test_dim_weather_cities_and_flags(spark, fixture_dir):
    dim = star.dim_weather(spark, fixture_dir).collect()
    assert len(dim) == 50
    assert {r.city for r in dim} == {"Las Vegas", "Winston-Salem", "Reno Tahoe"}
    assert sum(r.weather_value for r in dim) == 4


def test_clean_business_coordinates_and_literals(spark, fixture_dir):
    b = {r.business_id: r for r in clean.clean_business(spark, fixture_dir).collect()}
    assert (b["b1"].latitude, b["b1"].longitude) == ("36", "-115.17")
    assert b["b2"].latitude == "36.0999"
    attrs = {(r.business_id, r.attribute_name): r.attribute_value for r in clean.clean_business_attributes(spark, fixture_dir).collect()}
    assert attrs[("b1", "AgesAllowed")] == "21+"
    assert attrs[("b1", "Alcohol")] == "Beer_And_Wine"
    assert attrs[("b1", "WiFi")] == "Free"
    assert attrs[("b3", "Alcohol")] == "None"
    assert attrs[("b3", "WiFi")] == "None"
    assert attrs[("b2", "WiFi")] is None
    assert len(attrs) == 30


def test_checkin_ids_and_counts(spark, fixture_dir):
    raw = "2019-01-01 10:00:00, 2019-01-01 10:00:00, 2019-01-02 09:30:00"
    cid = hashlib.md5(("b1" + raw).encode()).hexdigest()
    counts = {r.business_id: (r.checkin_id, r.checkin_count) for r in clean.clean_checkin(spark, fixture_dir).collect()}
    assert counts["b1"] == (cid, 3)
    details = [r.checkin_detail_id for r in clean.clean_checkin_details(spark, fixture_dir).collect()]
    repeated = hashlib.md5(f"{cid}-2019-01-01 10:00:00".encode()).hexdigest()
    assert details.count(repeated) == 2


def test_elite_years_and_friends(spark, fixture_dir):
    years = sorted((r.user_id, r.year) for r in clean.clean_user_elite_years(spark, fixture_dir).collect() if r.user_id == "u1")
    assert years == [("u1", 2019), ("u1", 2020), ("u1", 2021)]
    u2 = [r.year for r in clean.clean_user_elite_years(spark, fixture_dir).collect() if r.user_id == "u2"]
    assert u2 == [None]
    friends = {(r.user_id, r.friend_id) for r in clean.clean_user_friends(spark, fixture_dir).collect()}
    assert ("u2", "None") in friends


def test_review_time_is_wall_clock_in_any_zone(spark, fixture_dir):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r6 = [r for r in star.fact_reviews(spark, fixture_dir).collect() if r.review_id == "r6"][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(r6.review_timestamp) == "2019-03-10 02:30:00"
    assert r6.city is None


def test_hours_reports(spark, fixture_dir):
    minutes = {r.business_id: (r.open_days, r.weekly_minutes) for r in businesses.business_weekly_open_minutes(spark, fixture_dir).collect()}
    assert minutes == {"b1": (2, 540 + 480), "b3": (2, 1440 + 300)}
    friday_late = {r.business_id for r in businesses.businesses_open_at(spark, fixture_dir).collect()}
    assert friday_late == {"b1"}
    early_friday = {r.business_id for r in businesses.businesses_open_at(spark, fixture_dir, "Friday", "00:30").collect()}
    assert early_friday == {"b3"}


def test_parking_options(spark, fixture_dir):
    got = sorted(tuple(r) for r in businesses.business_parking_options(spark, fixture_dir).collect())
    assert got == [("b1", "lot", True), ("b1", "street", False), ("b1", "valet", None)]


def test_bad_cast_fails_and_keeps_previous_build(spark, tmp_path):
    good = write_fixture(spark)
    root = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, good, root).collect()
    before = spark.read.parquet(f"{root}/clean/clean_review").count()
    # A review time that does not parse, made up for the test.
    bad_rows = [("r9", "u1", "b1", "2019-02-30 10:00:00", 3.0, "bad", 0, 0, 0)]
    bad = write_fixture(spark, {"review": bad_rows})
    warehouse.load_staging(spark, bad, root).collect()
    with pytest.raises(Exception):
        warehouse.build_warehouse(spark, bad, root).collect()
    assert spark.read.parquet(f"{root}/clean/clean_review").count() == before


def test_review_gaps_ignore_session_zone(spark, tmp_path):
    from fixture_data import write_fixture

    from skyrate.plans import reviews

    # Two made-up reviews on either side of a daylight-saving change.
    rows = [("g1", "u1", "b1", "2019-03-10 01:00:00", 3.0, "x", 0, 0, 0), ("g2", "u1", "b1", "2019-03-10 05:00:00", 3.0, "y", 0, 0, 0)]
    folder = write_fixture(spark, {"review": rows})
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        gaps = {r.review_id: r.gap_days for r in reviews.user_review_gaps(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert gaps == {"g1": None, "g2": 4 / 24}

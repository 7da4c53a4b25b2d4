"""Plan checks: every query stays on the JVM, scans prune columns, unpivots scan once."""

import pytest

from skyrate.plans import businesses, clean, friends, quality, reviews, staging, star, weather

MODULES = [staging, clean, star, weather, reviews, businesses, quality, friends]
SKIP = {"friend_graph_components", "reviewer_influence_rank", "quarantine_bad_reviews", "nearest_station_per_business"}


def _jobs():
    out = []
    for m in MODULES:
        for name in dir(m):
            fn = getattr(m, name)
            if callable(fn) and getattr(fn, "__module__", "") == m.__name__ and name in m.__dict__:
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "input_dir") and name not in SKIP:
                    out.append((name, fn))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_no_python_evaluation(spark, sf0001, name, fn):
    plan = _plan(fn(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dim_weather_reads_weather_once_with_pruned_columns(spark, sf0001):
    plan = _plan(star.dim_weather(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan and "Exchange" not in plan
    read = plan.split("ReadSchema")[1]
    assert "NAME" in read and "ELEVATION" not in read and "TMAX" not in read


def test_weather_effect_prunes_review_text(spark, sf0001):
    plan = _plan(weather.weather_effect_on_reviews(spark, sf0001))
    review_scan = [line for line in plan.splitlines() if "review.parquet" in line][0]
    assert "text" not in review_scan.split("ReadSchema")[1]


def _aggregated_before_join(plan: str, table: str) -> bool:
    """True when the scan of ``table`` meets an aggregate before its first join."""
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and f"{table}.parquet" in line)
    joins = [i for i in range(scan) if "Join" in lines[i]]
    assert joins, "expected a join above the scan"
    return any("Aggregate" in lines[i] for i in range(joins[-1] + 1, scan))


@pytest.mark.parametrize(
    "job",
    [
        weather.weather_effect_on_reviews,
        weather.temperature_band_ratings,
        weather.reviews_without_weather,
        reviews.approx_distinct_reviewers_per_city,
        reviews.city_monthly_rating_trend,
        businesses.category_review_ratings,
    ],
    ids=lambda f: f.__name__,
)
def test_reviews_are_reduced_before_the_business_join(spark, sf0001, job):
    assert _aggregated_before_join(_plan(job(spark, sf0001)), "review")


@pytest.mark.parametrize(
    "fn",
    [reviews.business_review_summary, reviews.business_star_histogram, reviews.business_rolling_30_day_rating, reviews.user_review_gaps,
     reviews.top_businesses_per_city, reviews.business_stars_reconciliation, reviews.user_review_count_reconciliation,
     reviews.reviewer_activity_summary, reviews.user_cohort_activity, weather.weather_effect_current_reviews],
)
def test_reports_on_current_reviews_do_not_read_text(spark, sf0001, fn):
    assert "text:string" not in fn(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString() and "text#" not in _plan(fn(spark, sf0001))


def test_text_still_decides_between_versions_equal_otherwise(spark):
    day = "2019-05-01 10:00:00"
    rows = [("r1", "u1", "b1", day, 4.0, "early", 1), ("r1", "u2", "b2", day, 4.0, "late", 1), ("r2", "u3", "b3", day, 2.0, "x", 0),
            (None, "u4", "b4", day, 1.0, None, 0), (None, "u5", "b5", day, 1.0, "some", 0)]
    table = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, date string, stars double, text string, useful long")
    table = table.selectExpr("*", "0L as funny", "0L as cool")
    found = reviews.current_reviews(table, ["review_id", "user_id", "business_id"]).collect()
    assert {tuple(r) for r in found} == {("r1", "u2", "b2"), ("r2", "u3", "b3"), (None, "u5", "b5")}
    assert len(found) == 3

"""Adjusted effects, intervals and sentiment against dense algebra and plain resampling on made-up reviews."""

import math
import random

import numpy as np
import pytest
from fixture_data import write_fixture

from skyrate.plans import weather_models
from skyrate.plans.weather import TYPE_NAMES


def made_up_reviews(rnd, n, days=60, businesses=8, effect=1.0, flags=(0, 1, 2)):
    """Invented reviews of one city, whose stars fall on days with the first flag."""
    weather, sets = [], {}
    for d in range(days):
        day = f"2019-{1 + d // 28:02d}-{1 + d % 28:02d}"
        on = {f for f in flags if rnd.random() < 0.4}
        on |= {3} if 0 in on else set()  # always together with the first, so neither is settled where both occur
        sets[day] = on
        weather.append(("S", "RENO INTERNATIONAL AIRPORT, NV US", "39", "-119", "1", day, "60", "40", None, *["1" if i in on else None for i in range(10)]))
    base = {f"b{b}": rnd.choice([2, 3, 4]) for b in range(businesses)}
    business = [(b, b, "", "Reno", "NV", "", 1.0, 1.0, 3.0, 1, 1, None, None, None) for b in base]
    reviews = []
    for i in range(n):
        day, b = rnd.choice(list(sets)), rnd.choice(list(base))
        stars = float(min(5, max(1, base[b] - effect * (1 in sets[day]) + rnd.choice([-1, 0, 0, 1]))))
        reviews.append((f"r{i}", "u1", b, f"{day} 10:00:00", stars, rnd.choice(["nice", "bad"]), 0, 0, 0))
    return {"weather": weather, "business": business, "review": reviews}, sets


def dense_effects(rows, sets):
    """Effects and errors by ordinary least squares on the whole design; None where the data don't settle them."""
    names = sorted({r[2] for r in rows})
    x = np.array([[i in sets[r[3][:10]] for i in range(10)] + [r[2] == b for b in names] for r in rows], float)
    y = np.array([r[4] for r in rows])
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    _, s, vt = np.linalg.svd(x)
    null = vt[rank:]
    variance = ((y - x @ beta) ** 2).sum() / (len(y) - rank) if len(y) > rank else None
    spread = np.linalg.pinv(x.T @ x)
    out = []
    for i in range(10):
        settled = np.abs(null[:, i]).max(initial=0) < 1e-9
        out.append((beta[i] if settled else None, math.sqrt(variance * spread[i, i]) if settled and variance is not None else None))
    return out


@pytest.mark.parametrize("n,flags", [(400, (0, 1, 2)), (300, (1, 2, 4, 5)), (6, (1, 2)), (1, (1,))])
def test_adjusted_effects_equal_a_dense_solution(spark, n, flags):
    tables, sets = made_up_reviews(random.Random(n), n, flags=flags)
    tables["review"] += tables["review"][:3]  # copies change nothing
    got = {r.weather_type: r for r in weather_models.weather_effect_adjusted(spark, write_fixture(spark, tables)).collect()}
    unique = list(dict.fromkeys(tables["review"]))
    for i, (effect, error) in enumerate(dense_effects(unique, sets)):
        row = got[TYPE_NAMES[i]]
        assert row.flagged_count == sum(i in sets[r[3][:10]] for r in unique)
        for have, want in ((row.effect, effect), (row.standard_error, error)):
            assert (have is None) == (want is None) and (want is None or math.isclose(have, want, rel_tol=1e-6, abs_tol=1e-6))


def test_no_reviews_settle_nothing(spark):
    folder = write_fixture(spark, {"review": []})
    assert [(r.flagged_count, r.effect, r.standard_error) for r in weather_models.weather_effect_adjusted(spark, folder).collect()] == [(0, None, None)] * 10
    assert [tuple(r)[1:] for r in weather_models.weather_effect_confidence(spark, folder).collect()] == [(0, None, None, None)] * 10


def test_interval_equals_plain_resampling_of_city_days(spark):
    tables, sets = made_up_reviews(random.Random(9), 500)
    got = {r.weather_type: r for r in weather_models.weather_effect_confidence(spark, write_fixture(spark, tables)).collect()}
    by_day = {}
    for r in tables["review"]:
        by_day.setdefault(r[3][:10], []).append(r[4])
    days = list(by_day)
    total = np.array([[len(by_day[d]), sum(by_day[d])] for d in days], float)
    draws = np.random.default_rng(1).multinomial(len(days), np.full(len(days), 1 / len(days)), 20_000)
    for i in (0, 1, 2):
        on = np.array([i in sets[d] for d in days])
        with_flag, without = draws @ (total * on[:, None]), draws @ (total * ~on[:, None])
        low, high = np.percentile(with_flag[:, 1] / with_flag[:, 0] - without[:, 1] / without[:, 0], [2.5, 97.5])
        row = got[TYPE_NAMES[i]]
        assert row.flagged_days == on.sum()
        assert abs(row.effect_low - low) < 0.12 * (high - low) and abs(row.effect_high - high) < 0.12 * (high - low)
        assert row.effect_low < row.effect < row.effect_high
    assert got["hail"].effect_low is None and got["hail"].flagged_days == 0


def test_sentiment_tells_happy_from_unhappy_text(spark, sf01):
    rows = weather_models.review_sentiment_by_weather(spark, sf01).collect()
    totals = {}
    for r in rows:
        totals[r.weather_type] = totals.get(r.weather_type, 0) + r.review_count
        assert 0 <= r.avg_sentiment <= 1
        if r.review_count >= 400:
            assert r.avg_if_high - r.avg_if_low >= 0.1
    assert len(totals) == 10 and len(set(totals.values())) == 1

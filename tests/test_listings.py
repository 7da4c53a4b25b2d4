"""Versions of listings against a plain replay, and duplicates against a comparison of all pairs."""

import math
import random
import re

from skyrate.plans.listings import apply_delivery, duplicate_listings, listing_versions
from skyrate.sources.releases import ReleasedTables

DAYS = ["2019-01-01", "2019-02-01", "2019-05-01", "2020-01-01"]


def test_history_equals_a_plain_replay(spark, tmp_path):
    rnd = random.Random(3)
    deliveries = [{f"b{i}": (rnd.choice([None, "x", "X "]), rnd.choice([1.0, None])) for i in range(30) if rnd.random() < 0.7} for _ in DAYS]
    store = ReleasedTables(spark, str(tmp_path))
    want, open_now = set(), {}
    for day, rows in zip(DAYS, deliveries):
        frame = spark.createDataFrame([(b, *v) for b, v in rows.items()] * 2, "business_id string, name string, stars double")
        apply_delivery(store, frame, day)
        for b in {*rows, *open_now}:
            if b in open_now and open_now[b][0] != rows.get(b):
                values, start = open_now.pop(b)
                want.add((b, *values, start, day))
            if b in rows and b not in open_now:
                open_now[b] = rows[b], day
    want |= {(b, *values, start, None) for b, (values, start) in open_now.items()}

    def versions():
        rows = [tuple(r) for r in listing_versions(store).collect()]
        assert len(rows) == len(set(rows))
        return {(*r[:3], str(r[3]), r[4] and str(r[4])) for r in rows}

    assert versions() == want
    apply_delivery(store, frame, DAYS[-1])
    assert versions() == want


def test_duplicates_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(6)
    names = ["Joe's Diner", "JOES DINER, Inc.", "Joe s diner", "Café É", "CAFÉ É LTD", "Other", None, " "]
    rows = [(f"b{i}", rnd.choice(names), rnd.choice([0.0, 60.0, -60.0]) + rnd.uniform(-0.004, 0.004), rnd.uniform(-0.004, 0.004) if i % 9 else None) for i in range(300)]

    def key(name):
        return re.sub(r"( (INC|LTD))+$", "", re.sub(r"[\W_]+", " ", (name or "").upper()).strip()).replace(" ", "")

    def metres(a, b):
        (p, q), (r, s) = map(lambda x: map(math.radians, x[2:]), (a, b))
        return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    placed = [r for r in rows if r[3] is not None and key(r[1])]
    want = {(a[0], b[0]) for a in placed for b in placed if a[0] < b[0] and key(a[1]) == key(b[1]) and metres(a, b) <= 150}
    got = [tuple(r) for r in duplicate_listings(spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double")).collect()]
    assert set(got) == want and len(got) == len(want) > 50

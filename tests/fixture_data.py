"""A small hand-made data set (all rows are invented for the tests).

It exercises hyphenated and unmatched cities, a station without a city,
a review of an unknown business, a daylight-saving-gap time, repeated
check-in times, the split 2020 elite year and leaked attribute literals.
"""

from __future__ import annotations

import os
import tempfile

from skyrate.sources.inputs import ATTRIBUTE_FIELDS, HOURS_FIELDS, SCHEMAS


def _attrs(**kw):
    return tuple(kw.get(f) for f in ATTRIBUTE_FIELDS)


def _hours(**kw):
    return tuple(kw.get(f) for f in HOURS_FIELDS)


BUSINESS = [
    ("b1", "Cafe One", "1 Main St", "Las Vegas", "NV", "89101", 36.0, -115.17, 4.5, 3, 1, "Coffee & Tea, Bakeries",
     _attrs(AgesAllowed="u'21plus'", Alcohol="u'beer_and_wine'", BusinessParking="{'lot': True, 'street': False, 'valet': None}", WiFi="'free'"),
     _hours(Monday="8:0-17:0", Friday="18:0-2:0")),
    ("b2", "Two's", "", "Winston-Salem", "NC", "", 36.0999, -80.2442, 3.0, 1, 0, None, None, None),
    ("b3", "Bar Three", "3 Side St", "Reno", "NV", "89501", 39.5296, -119.8138, 2.0, 1, 1, "Bars, Bars",
     _attrs(Alcohol="u'none'", WiFi="None"), _hours(Monday="0:0-0:0", Thursday="20:0-1:0")),
]
CHECKIN = [
    ("b1", "2019-01-01 10:00:00, 2019-01-01 10:00:00, 2019-01-02 09:30:00"),
    ("b3", "2019-01-04 23:00:00"),
]
REVIEWER = [
    ("u1", "2015-06-01 00:00:00", "Ann", 4.0, 3, 0, 0, 0, 1, "u2, u3", "2019,20,20,2021"),
    ("u2", "2016-01-01 12:00:00", "Bo", 2.0, 2, 0, 0, 0, 0, "None", ""),
    ("u3", "2017-07-07 07:07:07", "Cy", 4.0, 1, 0, 0, 0, 0, "u1", None),
]
REVIEW = [
    ("r1", "u1", "b1", "2019-01-01 12:00:00", 2.0, ' Semi;colon "quoted"\nnew line ', 1, 0, 0),
    ("r2", "u2", "b1", "2019-01-01 23:59:59", 3.0, "end of day", 0, 0, 0),
    ("r3", "u1", "b1", "2019-01-02 00:00:00", 5.0, "start of day", 0, 0, 0),
    ("r4", "u3", "b2", "2019-01-01 08:00:00", 4.0, "hyphenated city", 0, 0, 0),
    ("r5", "u2", "b3", "2019-01-01 09:00:00", 1.0, "city without a station", 0, 0, 0),
    ("r6", "u1", "b9", "2019-03-10 02:30:00", 5.0, "unknown business", 0, 0, 0),
]
TIP = [
    ("u1", "b1", "2019-01-01 12:00:00", 0, "try the pie"),
    ("u1", "b1", "2019-01-01 12:00:00", 0, "try the pie"),
]
_FLAGS = ["WT01", "WT02", "WT03", "WT04", "WT05", "WT06", "WT07", "WT08", "WT09", "WT10"]


def _weather(station, name, day, *flags):
    return (station, name, "36.1", "-115.1", "600", day, "60", "40", None) + tuple(" 1" if f in flags else None for f in _FLAGS)


WEATHER = [
    _weather("s1", "LAS VEGAS INTERNATIONAL AIRPORT, NV US", "2019-01-02"),
    _weather("s1", "LAS VEGAS INTERNATIONAL AIRPORT, NV US", "2019-01-01", "WT01"),
    _weather("s2", "LAS VEGAS INTERNATIONAL ANNEX, NV US", "2019-01-01", "WT03"),
    _weather("s3", "WINSTON-SALEM INTERNATIONAL AIRPORT, NC US", "2019-01-01", "WT03"),
    _weather("s4", "RENO TAHOE INTERNATIONAL AIRPORT, NV US", "2019-01-01", "WT01"),
    _weather("s5", "BOISE AIR TERMINAL, ID US", "2019-01-01", "WT01"),
]

TABLES = {"business": BUSINESS, "checkin": CHECKIN, "reviewer": REVIEWER, "review": REVIEW, "tip": TIP, "weather": WEATHER}


def write_fixture(spark, tables=None) -> str:
    """Write the fixture (or replacement rows per table) as parquet in a new folder."""
    folder = tempfile.mkdtemp(prefix="skyrate-fixture-")
    for name, rows in {**TABLES, **(tables or {})}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

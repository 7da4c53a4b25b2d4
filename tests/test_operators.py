"""Column functions and reshaping operators on small rows built here, odd ones included."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrate.functions.casts import flag_to_boolean, repair_year, strict_timestamp_ntz
from skyrate.functions.keys import SURROGATE_NULL, concat_hash_key, surrogate_key
from skyrate.functions.text import city_from_station, clean_quoted_literal, normalise_city, number_to_text, title_case
from skyrate.operators.reshape import delimited_to_rows, flatten_structs, struct_to_rows, unpivot_columns
from skyrate.operators.versions import latest_per_key


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_words_start_after_any_separator(spark):
    got = _one(spark, title_case, ["winston-salem", "beer_and_wine", "ÉCOLE du  x", "", None, "o'neil's 2nd"])
    assert got == ["Winston-Salem", "Beer_And_Wine", "École Du  X", "", None, "O'Neil'S 2nd"]


def test_clean_quoted_literal_rules(spark):
    cases = {
        "u'21plus'": "21+",
        "'21plus'": "21plus",
        "u'beer_and_wine'": "Beer_And_Wine",
        "'free'": "Free",
        "u'none'": "None",
        "None": "None",
        "u'joe's'": "Joe'S",
        "'joe's'": "Joes",
        "u'open": "u'open",
        "{'lot': True}": "{'lot': True}",
        "u''": "",
        "'": "'",
        "u'": "u'",
    }
    got = _one(spark, clean_quoted_literal, list(cases) + [None])
    assert got == list(cases.values()) + [None]


def test_number_to_text_shortest_plain(spark):
    got = _one(spark, number_to_text, [36.0, -115.17, 0.5, 0.0, 1e-4, 36.116557, None, -0.0, 123456789.125], "double")
    assert got == ["36", "-115.17", "0.5", "0", "0.0001", "36.116557", None, "0", "123456789.125"]


def test_station_city_and_normalised_city(spark):
    names = ["RENO TAHOE INTERNATIONAL AIRPORT, NV US", "BOISE AIR TERMINAL, ID US", "X INTERNATIONAL INTERNATIONAL Y", "INTERNATIONAL"]
    assert _one(spark, city_from_station, names) == ["Reno Tahoe", None, "X International", None]
    assert _one(spark, normalise_city, ["  silver   mesa ", "Silver Mesa", None]) == ["Silver Mesa", "Silver Mesa", None]


def test_strict_casts_fail_on_bad_values(spark):
    assert _one(spark, strict_timestamp_ntz, ["2019-03-10 02:30:00", None])[0].isoformat() == "2019-03-10T02:30:00"
    with pytest.raises(Exception):
        _one(spark, strict_timestamp_ntz, ["2019-02-30 10:00:00"])
    assert _one(spark, repair_year, ["", "20", "2019", "19", None]) == [None, 2020, 2019, 19, None]
    with pytest.raises(Exception):
        _one(spark, repair_year, ["20x"])
    assert _one(spark, flag_to_boolean, [" 1", "1 ", "0", None]) == [True, True, False, False]
    with pytest.raises(Exception):
        _one(spark, flag_to_boolean, ["yes"])


def test_keys(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    rows = df.select(concat_hash_key("x", "y").alias("h"), surrogate_key("x", "y").alias("s")).collect()
    import hashlib

    assert rows[0].h == hashlib.md5(b"ab").hexdigest() and rows[1].h is None
    assert rows[0].s == hashlib.md5(b"a-b").hexdigest()
    assert rows[1].s == hashlib.md5(f"a-{SURROGATE_NULL}".encode()).hexdigest()


def test_flatten_nested_and_collision(spark):
    schema = "id string, s struct<a: string, t: struct<b: int>>, arr array<int>"
    df = spark.createDataFrame([("1", ("x", (2,)), [1]), ("2", None, None)], schema)
    flat = flatten_structs(df)
    assert flat.columns == ["id", "s_a", "s_t_b", "arr"]
    assert [tuple(r) for r in flat.orderBy("id").collect()] == [("1", "x", 2, [1]), ("2", None, None, None)]
    clash = spark.createDataFrame([("1", ("x",))], "s_a string, s struct<a: string>")
    with pytest.raises(ValueError):
        flatten_structs(clash)


def test_struct_to_rows_keeps_nulls_and_accepts_maps(spark):
    df = spark.createDataFrame([("1", ("x", None)), ("2", None)], "id string, s struct<a: string, b: string>")
    rows = sorted(tuple(r) for r in struct_to_rows(df, "id", "s").collect())
    assert rows == [("1", "a", "x"), ("1", "b", None), ("2", "a", None), ("2", "b", None)]
    m = spark.createDataFrame([("1", {"k": "v"}), ("2", None)], "id string, m map<string,string>")
    assert [tuple(r) for r in struct_to_rows(m, "id", "m").collect()] == [("1", "k", "v")]


def test_delimited_to_rows_literal_separator(spark):
    df = spark.createDataFrame([("1", "a, b, a"), ("2", ""), ("3", None), ("4", "x.y, z")], "id string, l string")
    rows = [tuple(r) for r in delimited_to_rows(df, "id", "l", ", ").collect()]
    assert rows == [("1", "a"), ("1", "b"), ("1", "a"), ("2", ""), ("4", "x.y"), ("4", "z")]
    dots = [r.value for r in delimited_to_rows(df.where("id = '4'"), "id", "l", ".").collect()]
    assert dots == ["x", "y, z"]


def test_unpivot_columns_casts_before_melt(spark):
    df = spark.createDataFrame([("s", " 1", None)], "k string, f1 string, f2 string")
    rows = [tuple(r) for r in unpivot_columns(df, ["k"], "t", "v", flag_to_boolean).collect()]
    assert rows == [("s", "f1", True), ("s", "f2", False)]


def test_latest_per_key_handles_nulls_and_hot_keys(spark):
    rows = [("k", None, 1), ("k", "2019-01-01 00:00:00", 0), ("k", "2018-01-01 00:00:00", 9), ("j", None, 1), ("j", None, 2)]
    rows += [("k", "2017-01-01 00:00:00", i) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, d string, u int")
    got = {r.id: (r.d, r.u) for r in latest_per_key(df, "id", [strict_timestamp_ntz("d"), F.col("u")]).collect()}
    assert got == {"k": ("2019-01-01 00:00:00", 0), "j": (None, 2)}


def test_reshaping_plans_have_no_shuffle_or_python(spark):
    df = spark.createDataFrame([("1", ("x", "y"), "a, b")], "id string, s struct<a: string, b: string>, l string")
    for out in [flatten_structs(df), struct_to_rows(df, "id", "s"), delimited_to_rows(df, "id", "l", ", ")]:
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan


def test_json_and_csv_inputs_read_with_declared_schema(spark, odd, tmp_path):
    from skyrate.sources.inputs import read_input

    review = read_input(spark, odd, "review")
    review.write.json(str(tmp_path / "review.json"))
    back = read_input(spark, str(tmp_path), "review", fmt="json")
    assert back.schema == review.schema
    assert back.exceptAll(review).isEmpty() and review.exceptAll(back).isEmpty()
    assert isinstance(back.schema["stars"].dataType, T.DoubleType)


def test_regex_match_rows_drops_rows_without_a_match(spark):
    from skyrate.operators.reshape import regex_match_rows

    rows = spark.createDataFrame([("RENO INTERNATIONAL, NV",), ("ELKO, NV",), (None,), ("\nA INTERNATIONAL",)], "name string")
    got = regex_match_rows(rows, "name", r"(?s)^(.+)INTERNATIONAL", 1, "city").collect()
    assert {(r.name, r.city) for r in got} == {("RENO INTERNATIONAL, NV", "RENO "), ("\nA INTERNATIONAL", "\nA ")}


def test_distinct_rows_and_sort_by_day(spark):
    from skyrate.operators.relational import distinct_rows, sort_nulls_last

    rows = spark.createDataFrame([(2, None), (1, "2019-01-02"), (3, "2019-01-01"), (1, "2019-01-02"), (4, None)], "id long, day string").repartition(3)
    assert distinct_rows(rows).count() == 4
    days = [r.day for r in sort_nulls_last(rows, "day").collect()]
    assert days == ["2019-01-01", "2019-01-02", "2019-01-02", None, None]

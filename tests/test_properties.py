"""Property tests: Spark expressions against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyrate.functions.text import title_case
from skyrate.operators.reshape import delimited_to_rows, struct_to_rows

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
ALPHABET = st.sampled_from(list("abcXYZ09 -_'éÉß,.\t"))


def python_title(s):
    if s is None:
        return None
    out = []
    for m in re.finditer(r"[^\W_]+|[\W_]+", s):
        piece = m.group(0)
        out.append(piece[:1].upper() + piece[1:].lower())
    return "".join(out)


@SETTINGS
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=8))
def test_title_case_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(title_case(F.col("v"))).collect()]
    assert got == [python_title(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=15)), min_size=1, max_size=8), st.sampled_from([", ", ",", "."]))
def test_delimited_rows_match_str_split(spark, values, sep):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, l string")
    got = [tuple(r) for r in delimited_to_rows(df, "id", "l", sep).orderBy(F.col("id").cast("int")).collect()]
    want = [(str(i), tok) for i, v in enumerate(values) if v is not None for tok in v.split(sep)]
    assert sorted(got) == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=4)), st.one_of(st.none(), st.text(max_size=4))), min_size=1, max_size=6), st.booleans())
def test_struct_rows_are_rows_times_fields(spark, pairs, null_struct):
    rows = [(str(i), None if (null_struct and i == 0) else p) for i, p in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id string, s struct<a: string, b: string>")
    assert struct_to_rows(df, "id", "s").count() == 2 * len(rows)


def _plain_shortest(x: float) -> str:
    """Python's shortest round-trip digits, written without an exponent or trailing zeros."""
    from decimal import Decimal

    text = format(Decimal(repr(x)), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "0" if text in ("-0", "") else text


# Plain text is promised down to magnitudes of about 1e-20; smaller values
# (down to subnormals) fall back to Spark's own text form.
@SETTINGS
@given(st.lists(st.one_of(
    st.floats(min_value=-180, max_value=180, allow_nan=False).filter(lambda v: v == 0 or abs(v) >= 1e-20),
    st.integers(min_value=-180_000_000, max_value=180_000_000).map(lambda i: i / 1e6),
), min_size=1, max_size=10))
def test_number_to_text_is_shortest_plain_text(spark, values):
    from skyrate.functions.text import number_to_text

    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r[0] for r in df.select(number_to_text(F.col("v"))).collect()]
    for x, text in zip(values, got):
        assert "E" not in text and float(text) == x
        assert text == _plain_shortest(x), (x, text)

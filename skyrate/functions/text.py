"""Text functions built from native Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and decimal digits; everything
# else is a separator run that is kept as it is.
WORD_OR_SEPARATOR = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Upper-case the first character of every word, lower-case the rest.

    Unlike ``initcap`` a word starts after any non-alphanumeric character, so
    ``winston-salem`` gives ``Winston-Salem`` and ``beer_and_wine`` gives
    ``Beer_And_Wine``. NULL stays NULL and '' stays ''.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(WORD_OR_SEPARATOR), 0)
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(cased, "")


def clean_quoted_literal(c) -> Column:
    """Normalise attribute values that leaked as quoted Python literals.

    First matching rule wins (tests are case-sensitive):

    1. ``u'...'`` (3+ characters): keep the inner text, turn every ``plus``
       into ``+``, title-case it. ``u'21plus'`` gives ``21+``.
    2. ``'...'`` (2+ characters): drop every apostrophe, title-case it.
       ``'joe's'`` gives ``Joes``.
    3. Anything else, NULL included, is returned unchanged.
    """
    v = _col(c)
    # Whole-string, case-sensitive LIKE tests; "u'%'" needs 3+ characters.
    unicode_literal = v.like("u'%'")
    plain_literal = v.like("'%'")
    inner = F.regexp_replace(v, r"(?s)^u'(.*)'$", "$1")
    return (
        F.when(unicode_literal, title_case(F.replace(inner, F.lit("plus"), F.lit("+"))))
        .when(plain_literal, title_case(F.replace(v, F.lit("'"), F.lit(""))))
        .otherwise(v)
    )


def normalise_city(c) -> Column:
    """Trim edge white space, collapse inner runs to one space, title-case."""
    v = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    v = F.regexp_replace(v, r"\s+", " ")
    return title_case(v)


# The weather export names most stations "<CITY> INTERNATIONAL AIRPORT, ST US";
# the city is the text before the last upper-case INTERNATIONAL.
STATION_CITY_PATTERN = r"(?s)^(.+)INTERNATIONAL"


def station_has_city(name, pattern: str = STATION_CITY_PATTERN) -> Column:
    """True when the station name carries a city prefix (the row is kept)."""
    return F.coalesce(_col(name).rlike(pattern), F.lit(False))


def city_from_station(name, pattern: str = STATION_CITY_PATTERN) -> Column:
    """City derived from a station name: the prefix, title-cased, edge spaces trimmed.

    NULL when the name has no prefix, so callers can drop those stations.
    """
    prefix = F.regexp_extract(_col(name), pattern, 1)
    return F.when(station_has_city(name, pattern), F.trim(title_case(prefix)))


def number_to_text(c, max_scale: int = 20) -> Column:
    """Render a double as the shortest plain decimal text that reads back equal.

    ``36.0`` gives ``36``, ``-115.1700`` gives ``-115.17``. No exponent is
    used. The scale is the smallest number of fraction digits whose rounding
    casts back to the same double; all candidates are native expressions.
    Values below one get a second set of candidates with up to 37 fraction
    digits, so magnitudes down to about 1e-20 stay plain. For values that fit
    neither the exponent of Spark's text form is written out in zeros.
    """
    x = _col(c)
    wide = x.try_cast("decimal(38,20)")
    fine = x.try_cast("decimal(38,37)")

    def candidate(exact: Column, s: int) -> Column:
        return F.when(F.round(exact, s).cast("double") == x, F.round(exact, s).cast("string"))

    candidates = [candidate(wide, s) for s in range(0, max_scale + 1)]
    candidates += [candidate(fine, s) for s in range(max_scale + 1, 38)]
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(*candidates, _without_exponent(x.cast("string"))))


def _without_exponent(text: Column) -> Column:
    """``-1.25E20`` as ``-125000000000000000000``; text without an exponent stays."""
    form = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, lead, rest, power = (F.regexp_extract(text, form, i) for i in range(1, 5))
    power = power.try_cast("int")
    digits = F.concat(lead, F.when(rest == "0", "").otherwise(rest))
    large = F.concat(F.rpad(digits, power + 1, "0"), F.when(F.length(digits) > power + 1, F.concat(F.lit("."), F.substring(digits, power + 2, F.length(digits)))).otherwise(""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power >= 0, large).otherwise(small)))


def words(c) -> Column:
    """Lower-cased words of a text: runs of letters and digits, empty pieces dropped."""
    return F.filter(F.split(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


def split_literal(c, delimiter: str) -> Column:
    """Split a text on a literal delimiter; trailing empty pieces are kept."""
    return F.split(_col(c), r"\Q" + delimiter + r"\E", -1)

"""Strict casts: bad input fails the job whatever the session's ANSI setting.

Each helper parses with a ``try_`` form and raises through ``raise_error``
when a non-NULL input does not parse, so results never depend on
``spark.sql.ansi.enabled`` and everything stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyrate.operators.relational import case_recode

# Text shapes the feeds use: times 'yyyy-MM-dd HH:mm:ss', days 'yyyy-MM-dd'.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
NUMBER_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail_unless(raw: Column, parsed: Column, what: str) -> Column:
    message = F.concat(F.lit(f"cannot cast to {what}: "), raw.cast("string"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def try_timestamp_ntz(c) -> Column:
    """Wall-clock 'yyyy-MM-dd HH:mm:ss' text as timestamp_ntz, NULL when invalid.

    A zone-less type is used on purpose: 02:30 on a daylight-saving day stays
    02:30 in every session time zone.
    """
    v = _col(c)
    return F.when(v.rlike(TIMESTAMP_SHAPE), v.try_cast("timestamp_ntz"))


def strict_timestamp_ntz(c) -> Column:
    """As ``try_timestamp_ntz`` but an invalid non-NULL time fails the job."""
    return _fail_unless(_col(c), try_timestamp_ntz(c), "timestamp_ntz")


def try_date(c) -> Column:
    v = _col(c)
    return F.when(v.rlike(DATE_SHAPE), v.try_cast("date"))


def strict_date(c) -> Column:
    """'yyyy-MM-dd' text as a date; an invalid non-NULL day fails the job."""
    return _fail_unless(_col(c), try_date(c), "date")


def try_double(c) -> Column:
    """Decimal numbers as double, NULL for other text, also for ``NaN``, ``72F`` and hexadecimal, which a cast takes."""
    v = _col(c)
    return F.when(v.cast("string").rlike(NUMBER_SHAPE), v.try_cast("double"))


def strict_double(c) -> Column:
    """Numeric text as double; non-numeric text fails the job."""
    return _fail_unless(_col(c), try_double(c), "double")


def strict_int(c) -> Column:
    v = _col(c)
    return _fail_unless(v, v.try_cast("int"), "int")


def flag_to_boolean(c) -> Column:
    """Weather flag text to a non-NULL boolean.

    Trimmed '1' is true, '0' false, NULL false; any other text fails the job.
    """
    v = F.trim(_col(c))
    parsed = F.when(v == "1", F.lit(True)).when(v == "0", F.lit(False))
    return F.coalesce(_fail_unless(_col(c), parsed, "boolean"), F.lit(False))


def flag_seen(c) -> Column:
    """True when a weather flag text is '1' after trimming (NULL and others false)."""
    return F.coalesce(F.trim(_col(c)) == "1", F.lit(False))


def repair_year(c) -> Column:
    """Elite-year token to an integer year.

    '' is NULL (an empty list), '20' is 2020 (the export splits 2020 into
    '20,20'), anything else must be an integer ('19' stays 19).
    """
    v = _col(c)
    return case_recode(v, {"": None, "20": 2020}, strict_int(v)).cast("int")


def wall_clock_seconds(ntz) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less wall-clock time.

    Computed from the date and the time of day, so differences between two
    wall-clock times never depend on the session time zone (no hour is lost
    or gained across a daylight-saving change).
    """
    t = _col(ntz)
    return F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

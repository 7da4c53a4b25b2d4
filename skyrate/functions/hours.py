"""Opening hours: 'H:M-H:M' text to minute intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
HOURS_SHAPE = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$"
MINUTES_PER_DAY = 1440


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_struct(c) -> Column:
    """Parse hours text into ``struct<start int, end int, minutes int>``.

    NULL or text not of that shape gives NULL,
    meaning closed that day. An interval whose end is not after its start
    runs past midnight, so '18:0-2:0' lasts 480 minutes and '0:0-0:0' 1440.
    """
    v = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(v, HOURS_SHAPE, i).cast("int")

    start = part(1) * 60 + part(2)
    end = part(3) * 60 + part(4)
    valid = F.coalesce(v.rlike(HOURS_SHAPE), F.lit(False))
    minutes = F.when(end > start, end - start).otherwise(end - start + MINUTES_PER_DAY)
    return F.when(valid, F.struct(start.alias("start"), end.alias("end"), minutes.alias("minutes")))

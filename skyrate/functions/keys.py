"""Hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder text that stands in for NULL inside a surrogate key, so the key
# is never NULL; it is the placeholder common SQL surrogate-key macros use,
# which keeps keys comparable with tables built by such tooling.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_hash_key(*cols) -> Column:
    """Lower-case hex MD5 of the columns joined with no separator; NULL if any is NULL."""
    return F.md5(F.concat(*[_col(c).cast("string") for c in cols]))


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the columns as text joined by '-', NULLs replaced; never NULL."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def md5_bucket_below(c, hex_digits: str) -> Column:
    """True when the lower-case hex MD5 of a text starts with one of ``hex_digits``.

    Used for a deterministic, data-independent train/test split.
    """
    return F.substring(F.md5(_col(c)), 1, 1).isin(list(hex_digits))

"""Missing-value rules.

Landed measures may carry NaN; wattcast treats NaN as missing (SQL NULL) at
ingest, because a single NaN would otherwise poison every mean and sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def zero_to_null(c: Column | str) -> Column:
    """The value, or NULL when it is 0 (or already NULL)."""
    return F.nullif(_col(c), F.lit(0.0))


def known_or_zero(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL or den is 0."""
    return F.try_divide(num, F.nullif(den, F.lit(0.0)))


def plain(c: Column) -> Column:
    """Turn -0.0 into 0.0 so results compare equal across engines."""
    return c + F.lit(0.0)

"""Cyclical calendar encodings of the UTC hour, month and day of year."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu


def cyclical(value: Column, period: Column | float, name: str) -> list[Column]:
    """``{name}_sin`` and ``{name}_cos`` of 2*pi*value/period; the period may vary per row."""
    period_col = period if isinstance(period, Column) else F.lit(float(period))
    angle = F.lit(2 * math.pi) * value.cast("double") / period_col
    return [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]


def days_in_year(year: Column) -> Column:
    """366 in leap years, otherwise 365."""
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))


def hour_encoding(ts: Column | str) -> list[Column]:
    return cyclical(tu.utc_hour(ts), 24, "hour")


def calendar_encoding(ts: Column | str) -> list[Column]:
    """Month (period 12), day of year (period 365/366) and hour (period 24), UTC."""
    day = tu.utc_date(ts)
    return [*cyclical(F.month(day), 12, "months"),
            *cyclical(F.dayofyear(day), days_in_year(F.year(day)), "day_of_year"),
            *hour_encoding(ts)]


def positional_encoding(length: int, width: int, base: float = 10000.0):
    """The sinusoidal position table as an ``array<array<double>>`` literal expression.

    Row k, column 2i holds sin(k / base^(2i/width)) and column 2i+1 holds cos of the same
    angle; when ``width`` is odd the last column stays 0.
    """
    def cell(k, j):
        pair = j - F.pmod(j, F.lit(2))
        angle = k.cast("double") / F.pow(F.lit(base), pair.cast("double") / F.lit(float(width)))
        return (F.when(j >= F.lit(width - width % 2), F.lit(0.0))
                 .when(F.pmod(j, F.lit(2)) == 0, F.sin(angle)).otherwise(F.cos(angle)))

    return F.transform(F.sequence(F.lit(0), F.lit(length - 1)),
                       lambda k: F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda j: cell(k, j)))

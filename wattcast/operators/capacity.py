"""Installed capacity: snapshot years, null rules and capacity-factor targets.

A capacity snapshot belongs to the calendar year of its ``time_stamp`` in
Central European time, so a snapshot stamped 31 December 23:00 UTC (1 January
00:00 CET) counts for the next year. Each feature row takes its zone's
snapshot for the row's UTC year; no year is carried forward or back. The
capacity table has one row per zone and year, so the adaptive planner
broadcasts it and the feature rows keep their partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu
from wattcast.functions.nulls import safe_ratio, zero_to_null

CAPACITY = {"solar_generation": "solar_generation_capacity",
            "wind_generation_off": "wind_generation_off_capacity",
            "wind_generation_on": "wind_generation_on_capacity"}


class DuplicateSnapshotError(ValueError):
    """A zone has more than one distinct capacity snapshot in one year."""


def snapshot_years(capacity: DataFrame, zone: str = tu.CET) -> DataFrame:
    """Capacity snapshots with ``year``, the snapshot's calendar year in ``zone``."""
    return capacity.select("country_code", "time_stamp",
                           tu.local_year("time_stamp", zone).alias("year"),
                           *CAPACITY.values())


def duplicate_snapshots(capacity_years: DataFrame) -> DataFrame:
    """(country_code, year, n) for zone-years with more than one distinct snapshot."""
    return (capacity_years.groupBy("country_code", "year")
                          .agg(F.countDistinct("time_stamp").alias("n"))
                          .where(F.col("n") > 1))


def assert_unique_snapshots(capacity_years: DataFrame) -> None:
    """Raise if any zone-year has two or more distinct snapshots."""
    found = duplicate_snapshots(capacity_years).orderBy("country_code", "year").take(5)
    if found:
        listed = ", ".join(f"{r['country_code']} {r['year']} ({r['n']} snapshots)" for r in found)
        raise DuplicateSnapshotError(f"more than one capacity snapshot per zone and year: {listed}")


def capacity_by_year(rows: DataFrame, capacity_years: DataFrame, check: bool = True) -> DataFrame:
    """Attach each row's zone capacity for the UTC year of ``hourly`` (left join)."""
    if check:
        assert_unique_snapshots(capacity_years)
    cap = capacity_years.select("country_code", "year", *CAPACITY.values())
    keyed = rows.withColumn("year", tu.utc_year("hourly"))
    return keyed.join(cap, ["country_code", "year"], "left")


def capacity_factor(gen: str) -> Column:
    """Generation / capacity; NULL when capacity is 0 or NULL or the reading is NULL."""
    return safe_ratio(F.col(gen), F.col(CAPACITY[gen]))


def combined_capacity_factor() -> Column:
    """Fleet factor leaving technologies of unknown or zero capacity out of both sums."""
    num, den = F.lit(0.0), F.lit(0.0)
    for gen, cap in CAPACITY.items():
        known = zero_to_null(cap).isNotNull()
        num = num + F.when(known, F.col(gen)).otherwise(F.lit(0.0))
        den = den + F.when(known, F.col(cap)).otherwise(F.lit(0.0))
    return safe_ratio(num, den)


def target_columns() -> list[Column]:
    """The four targets, in model order, under their target names."""
    return [capacity_factor("solar_generation").alias("solar_generation"),
            capacity_factor("wind_generation_on").alias("wind_generation_on"),
            capacity_factor("wind_generation_off").alias("wind_generation_off"),
            combined_capacity_factor().alias("renewable_total_capacity_factor")]


def null_rules(capacity: DataFrame) -> DataFrame:
    """Known capacities (0, NULL and NaN are unknown), their total and count."""
    known = {"solar_known": "solar_generation_capacity",
             "wind_off_known": "wind_generation_off_capacity",
             "wind_on_known": "wind_generation_on_capacity"}
    cols = {name: zero_to_null(F.when(~F.isnan(F.col(src)), F.col(src))) for name, src in known.items()}
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols.values()), F.lit(0.0))
    count = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols.values()), F.lit(0))
    return capacity.select("country_code", "time_stamp",
                           *[c.alias(n) for n, c in cols.items()],
                           zero_to_null(total).alias("total_known_capacity"),
                           count.cast("int").alias("n_known"))

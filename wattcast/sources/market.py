"""Normalising landed electricity-market readings.

Each function turns one landed table into the stored table of the same
subject: one row per reading key, latest delivery kept, NaN read as missing.
All of them are narrow scans plus one aggregate keyed by the reading key, so
each costs one shuffle, with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast import schemas
from wattcast.functions import timeutil as tu
from wattcast.functions.nulls import nan_to_null
from wattcast.operators.latest import latest_by_key

GENERATION_MEASURE = "Actual Aggregated"
TimeRange = tuple[dt.datetime, dt.datetime]


def _restrict(df: DataFrame, time_range: TimeRange | None, zone_col: str,
              zones: Sequence[str] | None) -> DataFrame:
    if time_range is not None:
        df = df.where(tu.in_range("time_stamp", *time_range))
    if zones is not None:
        df = df.where(F.col(zone_col).isin(list(zones)))
    return df


def load_normalize(grid_load: DataFrame, time_range: TimeRange | None = None,
                   zones: Sequence[str] | None = None) -> DataFrame:
    """One load value per (country_code, time_stamp), latest delivery kept."""
    rows = _restrict(grid_load, time_range, "country_code", zones)
    rows = rows.select("country_code", "time_stamp", "fetched_at",
                       nan_to_null("total_load").alias("total_load"))
    return latest_by_key(rows, ["country_code", "time_stamp"], ["fetched_at", "total_load"]) \
        .select("country_code", "time_stamp", "total_load", "fetched_at")


def _pivot_latest(rows: DataFrame, keys: list[str], names: dict[str, str], condition=None):
    aggs = []
    for technology, column in names.items():
        match = F.col("technology") == technology
        if condition is not None:
            match = match & condition
        aggs.append(F.max(F.when(match, F.struct("fetched_at", "value"))).alias(f"_{column}"))
    return rows.groupBy(*keys).agg(*aggs)


def generation_normalize(generation_mix: DataFrame, time_range: TimeRange | None = None,
                         zones: Sequence[str] | None = None,
                         reported_from: DataFrame | None = None) -> DataFrame:
    """Solar, offshore and onshore generation per (country_code, time_stamp).

    Only the 'Actual Aggregated' measure counts. A technology a zone never
    reports at all gives 0.0 (an inland zone has no offshore wind); one it
    reports elsewhere but not at this time gives NULL. ``reported_from`` (same
    columns) is where "reports at all" is looked up when ``generation_mix``
    holds only part of the readings.
    """
    measured = F.col("measure") == GENERATION_MEASURE
    rows = generation_mix.select("country_code", "time_stamp", "technology", "measure",
                                 "fetched_at", nan_to_null("value").alias("value"))
    names = schemas.TECHNOLOGY_COLUMNS
    per_time = _pivot_latest(_restrict(rows, time_range, "country_code", zones),
                             ["country_code", "time_stamp"], names, measured)
    # One row per zone: which technologies it reports anywhere. Adaptive execution
    # broadcasts it once its measured size is under the threshold, so the per-time
    # rows keep their partitioning; a larger table falls back to a sort-merge join
    # with skewed-partition splitting.
    source = rows if reported_from is None else reported_from.select(
        "country_code", "technology", "measure")
    reported = _restrict(source, None, "country_code", zones).groupBy("country_code").agg(
        *[F.max((F.col("technology") == t) & measured).alias(f"_has_{c}") for t, c in names.items()])
    joined = per_time.join(reported, "country_code", "left")
    return joined.select(
        "country_code", "time_stamp",
        *[F.when(F.col(f"_has_{c}"), F.col(f"_{c}.value")).otherwise(F.lit(0.0)).alias(c)
          for c in schemas.GENERATION])


def capacity_normalize(capacity_mix: DataFrame, time_range: TimeRange | None = None,
                       zones: Sequence[str] | None = None) -> DataFrame:
    """Installed solar, offshore and onshore capacity per (country_code, snapshot)."""
    rows = _restrict(capacity_mix, time_range, "country_code", zones).select(
        "country_code", "time_stamp", "technology", "fetched_at",
        nan_to_null("value").alias("value"))
    names = {t: f"{c}_capacity" for t, c in schemas.TECHNOLOGY_COLUMNS.items()}
    per_snapshot = _pivot_latest(rows, ["country_code", "time_stamp"], names)
    return per_snapshot.select("country_code", "time_stamp",
                               *[F.col(f"_{c}.value").alias(c) for c in
                                 ["solar_generation_capacity", "wind_generation_off_capacity",
                                  "wind_generation_on_capacity"]])


def listed_flows(border_flows: DataFrame, zone_borders: DataFrame) -> DataFrame:
    """Flow rows on listed (from_zone, to_zone) borders; NULL to_zone never matches."""
    return border_flows.join(zone_borders.select("from_zone", "to_zone"),
                             ["from_zone", "to_zone"], "left_semi")


def union_borders(border_flows: DataFrame, zone_borders: DataFrame) -> DataFrame:
    """Every flow row of a listed border, repeats kept, NaN read as NULL."""
    return listed_flows(border_flows, zone_borders).select(
        "time_stamp", "from_zone", "to_zone", nan_to_null("flow_mw").alias("flow_mw"),
        "fetched_at")


def flows_normalize(border_flows: DataFrame, zone_borders: DataFrame,
                    time_range: TimeRange | None = None,
                    zones: Sequence[str] | None = None) -> DataFrame:
    """One outbound flow per listed border and reading time, latest delivery kept."""
    rows = union_borders(_restrict(border_flows, time_range, "from_zone", zones), zone_borders)
    return latest_by_key(rows, ["from_zone", "to_zone", "time_stamp"], ["fetched_at", "flow_mw"]) \
        .select("time_stamp", "from_zone", "to_zone", "flow_mw")


def flows_sorted(flows: DataFrame) -> DataFrame:
    """Flows in ascending (time_stamp, from_zone, to_zone) order (a range-partitioned sort)."""
    return flows.orderBy("time_stamp", "from_zone", "to_zone")


def market_tables(landed, time_range: TimeRange | None = None,
                  zones: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The four normalised market tables of a landed folder, keyed by table name.

    ``landed`` is a ``sources.landed.Landed``; the range and zone list are pushed
    to each scan.
    """
    return {
        "load": load_normalize(landed.grid_load, time_range, zones),
        "generation": generation_normalize(landed.generation_mix, time_range, zones),
        "capacity": capacity_normalize(landed.capacity_mix, time_range, zones),
        "flows": flows_normalize(landed.border_flows, landed.zone_borders, time_range, zones),
    }

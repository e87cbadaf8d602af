"""Jobs over the hourly views and their inputs, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of landed tables (``<table>.parquet`` each). Every
job reads the whole tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattcast.functions import timeutil as tu
from wattcast.operators import capacity as cap
from wattcast.operators import energy
from wattcast.operators import features as feat
from wattcast.operators import point_in_time as pit
from wattcast.plans.chain import Chain
from wattcast.sources import market, weather
from wattcast.sources.landed import Landed


# ---- normalised sources --------------------------------------------------
def load_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).load


def generation_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).generation


def capacity_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).capacity


def flows_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).flows


def union_borders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Landed(spark, tables_dir)
    return market.union_borders(t.border_flows, t.zone_borders)


def flows_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.flows_sorted(Chain(spark, tables_dir).flows)


def weather_shred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_shred(Landed(spark, tables_dir).weather_payloads)


def union_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Landed(spark, tables_dir)
    stacked = weather.union_sites(weather.weather_shred(t.weather_payloads), t.weather_sites)
    return stacked.drop("country_code")


# ---- hourly views --------------------------------------------------------
def hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).hourly_load


def hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).hourly_weather


def flow_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).flow_total


def net_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).net_load


def renewable_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).renewable_share


def grid_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).grid_balance


def weather_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Chain(spark, tables_dir).weather_generation


def forecast_features(spark: SparkSession, tables_dir: str, weather_root: str | None = None,
                      resample: str = "sample") -> DataFrame:
    """The model input view; with ``weather_root`` from the stored weather table instead of the landed responses."""
    return Chain(spark, tables_dir, weather_root=weather_root, resample=resample).forecast_features


def daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy in MWh per zone, series and Central European day."""
    chain = Chain(spark, tables_dir)
    return energy.daily_energy(energy.power_readings(chain.load, chain.landed.generation_mix, chain.flows))


# ---- time functions --------------------------------------------------------
def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = Landed(spark, tables_dir).grid_load
    return load.select("country_code", "time_stamp", tu.hour_bucket("time_stamp").alias("hourly"),
                       tu.utc_year("time_stamp").alias("year"))


def timezone_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = Landed(spark, tables_dir).grid_load.select("country_code", "time_stamp").distinct()
    local_day = tu.local_date("time_stamp")
    return keys.select("country_code", "time_stamp", tu.local_time("time_stamp").alias("local_time"),
                       local_day.alias("local_date"),
                       tu.local_day_hours(local_day).alias("day_hours"))


def cyclical_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.cyclical_hour(Chain(spark, tables_dir).forecast_features)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.calendar_features(Chain(spark, tables_dir).forecast_features)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.feature_matrix(Chain(spark, tables_dir).forecast_features)


def time_window(spark: SparkSession, tables_dir: str,
                start: dt.datetime | str = "2024-11-30T18:00:00",
                end: dt.datetime | str = "2024-12-31T18:00:00") -> DataFrame:
    rng = (tu.utc_instant(start), tu.utc_instant(end))
    chain = Chain(spark, tables_dir, time_range=tu.whole_hours(*rng) if rng[0] < rng[1] else None)
    rows = feat.time_window(chain.forecast_features, *rng)
    return rows.select("hourly", "country_code", "net_balance", "renewable_share_percent")


def year_split(spark: SparkSession, tables_dir: str, splits=None) -> DataFrame:
    splits = splits or feat.DEFAULT_SPLITS
    ranges = feat.check_splits(splits)
    first = min(r[0] for r in ranges.values())
    last = max(r[1] for r in ranges.values())
    chain = Chain(spark, tables_dir, time_range=tu.year_bounds_utc(first, last))
    return feat.year_split(chain.forecast_features, splits)


def scan_years(spark: SparkSession, tables_dir: str, years=(2024,)) -> DataFrame:
    first, last = feat.year_range(years)
    chain = Chain(spark, tables_dir, time_range=tu.year_bounds_utc(first, last))
    return chain.forecast_features.select("hourly", "country_code", "net_balance",
                                          "solar_generation", "wind_generation_off",
                                          "wind_generation_on")


# ---- capacity ----------------------------------------------------------------
def scan_capacity(spark: SparkSession, tables_dir: str, years=(2020, 2024)) -> DataFrame:
    first, last = feat.year_range(years)
    landed = Landed(spark, tables_dir).capacity_mix
    snapshots = market.capacity_normalize(landed, tu.local_year_bounds_utc(first, last))
    return cap.snapshot_years(snapshots)


def null_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.null_rules(Chain(spark, tables_dir).capacity)


def capacity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    chain = Chain(spark, tables_dir)
    rows = chain.forecast_features.select("country_code", "hourly")
    return cap.capacity_by_year(rows, chain.capacity_years).select(
        "country_code", "hourly", "year", *cap.CAPACITY.values())


def _with_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    chain = Chain(spark, tables_dir)
    return cap.capacity_by_year(chain.forecast_features, chain.capacity_years)


def capacity_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _with_capacity(spark, tables_dir)
    return rows.select("country_code", "hourly",
                       *[cap.capacity_factor(g).alias(g) for g in
                         ["solar_generation", "wind_generation_on", "wind_generation_off"]])


def combined_capacity_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _with_capacity(spark, tables_dir)
    return rows.select("country_code", "hourly",
                       cap.combined_capacity_factor().alias("renewable_total_capacity_factor"))


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-ahead features that use only what had landed when the forecast was issued."""
    chain = Chain(spark, tables_dir)
    return pit.point_in_time_features(chain.hourly_load, chain.landed.grid_load, chain.landed.generation_mix)

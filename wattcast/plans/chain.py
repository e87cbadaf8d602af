"""Lazy composition of the normalised tables and hourly views of one folder.

``Chain`` is the one place that wires sources to views. Each attribute is a
DataFrame built on first use; nothing is computed until an action runs, so a
job that needs only the load view scans only ``grid_load``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattcast.functions import timeutil as tu
from wattcast.operators import capacity as cap
from wattcast.operators import features as feat
from wattcast.operators import views
from wattcast.sources import market, weather, weather_store
from wattcast.schemas import GENERATION
from wattcast.sources.landed import Landed


class Chain:
    """Normalised tables and views of the landed tables in ``tables_dir``.

    ``time_range`` (a half-open pair of UTC instants on hour boundaries)
    restricts every hourly input at the scan, where Parquet can skip data.
    ``weather_root`` names a stored weather table to read instead of the landed
    responses, which then aren't parsed again. ``resample`` says what quarter-hourly
    generation and flows give an hour: ``sample`` takes the reading on the hour,
    ``mean`` the average of the hour's readings.
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 time_range: tuple[dt.datetime, dt.datetime] | None = None, weather_root: str | None = None,
                 resample: str = "sample"):
        if resample not in ("sample", "mean"):
            raise ValueError(f"unknown resampling {resample!r}; expected 'sample' or 'mean'")
        self.spark = spark
        self.tables_dir = tables_dir
        self.landed = Landed(spark, tables_dir)
        self.time_range = time_range
        self.weather_root = weather_root
        self.resample = resample

    # ---- normalised source tables ----------------------------------------
    @cached_property
    def load(self) -> DataFrame:
        return market.load_normalize(self.landed.grid_load, self.time_range)

    @cached_property
    def generation(self) -> DataFrame:
        readings = market.generation_normalize(self.landed.generation_mix, self.time_range)
        return views.hourly_mean(readings, GENERATION) if self.resample == "mean" else readings

    @cached_property
    def capacity(self) -> DataFrame:
        return market.capacity_normalize(self.landed.capacity_mix)

    @cached_property
    def capacity_years(self) -> DataFrame:
        return cap.snapshot_years(self.capacity)

    @cached_property
    def flows(self) -> DataFrame:
        return market.flows_normalize(self.landed.border_flows, self.landed.zone_borders,
                                      self.time_range)

    @cached_property
    def weather(self) -> DataFrame:
        if self.weather_root is not None:
            if self.time_range is None:
                return weather_store.readings(self.spark, self.weather_root)
            return weather_store.readings_between(self.spark, self.weather_root, *self.time_range)
        readings = weather.weather_readings(self.landed.weather_payloads, self.landed.weather_sites)
        if self.time_range is not None:
            readings = readings.where(tu.in_range("time_stamp", *self.time_range))
        return readings

    # ---- hourly views ----------------------------------------------------
    @cached_property
    def hourly_load(self) -> DataFrame:
        return views.hourly_load(self.load)

    @cached_property
    def hourly_weather(self) -> DataFrame:
        return views.hourly_weather(self.weather)

    @cached_property
    def flow_total(self) -> DataFrame:
        total = views.flow_total(self.flows)
        return views.hourly_mean(total, ["flow_total_mw"]) if self.resample == "mean" else total

    @cached_property
    def net_load(self) -> DataFrame:
        return views.net_load(self.hourly_load, self.generation)

    @cached_property
    def renewable_share(self) -> DataFrame:
        return views.renewable_share(self.net_load)

    @cached_property
    def grid_balance(self) -> DataFrame:
        return views.grid_balance(self.net_load, self.flow_total)

    @cached_property
    def weather_generation(self) -> DataFrame:
        return views.weather_generation(self.hourly_weather, self.generation)

    @cached_property
    def forecast_features(self) -> DataFrame:
        return views.forecast_features(self.weather_generation, self.grid_balance)

    # ---- model rows ------------------------------------------------------
    def dataset(self, splits=None, check: bool = True) -> DataFrame:
        return feat.dataset(self.forecast_features, self.capacity_years, splits, check)

    def actuals_wide(self, year: int = 2024, check: bool = True) -> DataFrame:
        """The year's feature rows with their four capacity-factor targets."""
        rows = self.dataset({"test": [year]}, check=check)
        return rows.select("country_code", "hourly", *feat.TARGETS)

    def actuals(self, year: int = 2024, check: bool = True) -> DataFrame:
        """Long actuals: one row per (country_code, hourly, target)."""
        return feat.targets_long(self.actuals_wide(year, check))

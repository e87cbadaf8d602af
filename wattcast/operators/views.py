"""The hourly views: load, weather, flows, net load, grid balance, features.

Every view is keyed by ``(country_code, hourly)`` and every join includes the
zone, so zones never mix. Load and weather are averaged per UTC hour before any
join; generation and flows join on their reading time equal to the hour (the
on-the-hour reading). Flows are summed per zone and time *before* the join, so
each flow counts once however many rows the other side holds.

All aggregates group by the same two keys in the same order, so the joins
between them reuse the aggregates' hash partitioning and add no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu
from wattcast.functions.nulls import safe_ratio
from wattcast.schemas import GENERATION, WEATHER_AVERAGES

KEY = ["country_code", "hourly"]


def _renewables(prefix: str = "") -> F.Column:
    s, off, on = (F.col(prefix + c) for c in GENERATION)
    return s + off + on


def hourly_load(load: DataFrame) -> DataFrame:
    """Mean of the non-NULL loads per zone and UTC hour (NULL if all are NULL)."""
    return (load.groupBy("country_code", tu.hour_bucket("time_stamp").alias("hourly"))
                .agg(F.avg("total_load").alias("avg_load_mw"))
                .select("hourly", "country_code", "avg_load_mw"))


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Unweighted mean of six variables across a zone's sites per UTC hour."""
    names = [a[len("avg_"):] for a in WEATHER_AVERAGES]
    return (weather.groupBy("country_code", tu.hour_bucket("time_stamp").alias("hourly"))
                   .agg(*[F.avg(n).alias(f"avg_{n}") for n in names])
                   .select("hourly", "country_code", *WEATHER_AVERAGES))


def flow_total(flows: DataFrame) -> DataFrame:
    """Sum of outbound flows per zone and reading time, with the rows summed over."""
    return (flows.groupBy(F.col("from_zone").alias("country_code"), "time_stamp")
                 .agg(F.sum("flow_mw").alias("flow_total_mw"),
                      F.count(F.lit(1)).alias("n_neighbours")))


def hourly_mean(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Readings averaged per zone and hour, stamped on the hour, for views that shouldn't take the reading at :00 alone."""
    return readings.groupBy("country_code", tu.hour_bucket("time_stamp").alias("time_stamp")).agg(*[F.avg(c).alias(c) for c in columns])


def _on_the_hour(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("time_stamp", "hourly")


def net_load(load_hourly: DataFrame, generation: DataFrame) -> DataFrame:
    """Hourly mean load minus the on-the-hour solar and wind generation."""
    joined = load_hourly.join(_on_the_hour(generation), KEY, "inner")
    return joined.select("hourly", "country_code", "avg_load_mw", *GENERATION,
                         (F.col("avg_load_mw") - _renewables()).alias("net_load_mw"))


def renewable_share(net: DataFrame) -> DataFrame:
    """Renewable total in MW and its share of load as a fraction (not a percentage)."""
    total = _renewables()
    return net.select("hourly", "country_code", "avg_load_mw", "solar_generation",
                      total.alias("renewable_total_mw"),
                      safe_ratio(total, F.col("avg_load_mw")).alias("renewable_share_percent"))


def grid_balance(net: DataFrame, flows_total: DataFrame) -> DataFrame:
    """Net load minus the zone's outbound flows stamped on that hour."""
    joined = net.join(_on_the_hour(flows_total), KEY, "inner")
    return joined.select("hourly", "country_code", "avg_load_mw",
                         (F.col("net_load_mw") - F.col("flow_total_mw")).alias("net_balance"))


def weather_generation(weather_hourly: DataFrame, generation: DataFrame) -> DataFrame:
    """Site-averaged weather next to on-the-hour generation."""
    joined = weather_hourly.join(_on_the_hour(generation), KEY, "inner")
    return joined.select("hourly", "country_code", *WEATHER_AVERAGES, *GENERATION)


def forecast_features(weather_gen: DataFrame, balance: DataFrame) -> DataFrame:
    """The hourly model input view."""
    joined = weather_gen.join(balance, KEY, "inner")
    return joined.select("hourly", "country_code", "net_balance", *WEATHER_AVERAGES, *GENERATION,
                         safe_ratio(_renewables(), F.col("avg_load_mw"))
                         .alias("renewable_share_percent"))


def ledger_with_actuals(ledger: DataFrame, features: DataFrame) -> DataFrame:
    """Ledger forecasts (MW) next to the actual generation, with errors."""
    feats = features.select("country_code", "hourly", "net_balance", *GENERATION)
    joined = _on_the_hour(ledger).join(feats, KEY, "inner")
    errors = [(F.col(c) - F.col(f"{c}_pred")).alias(f"{c}_error") for c in GENERATION]
    return joined.select("hourly", "model", "country_code", "net_balance",
                         *[F.col(c).alias(f"{c}_actual") for c in GENERATION],
                         *[f"{c}_pred" for c in GENERATION], *errors,
                         "quantile_10", "quantile_50", "quantile_90")

"""Daily energy account per zone from power readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu
from wattcast.functions.nulls import nan_to_null
from wattcast.operators.latest import latest_by_key

MEASURES = {"Actual Aggregated": "generation", "Actual Consumption": "consumption"}
SERIES = ["country_code", "kind", "series"]


def power_readings(load: DataFrame, generation_mix: DataFrame, flows: DataFrame) -> DataFrame:
    """All series in MW as (country_code, kind, series, time_stamp, mw), one row per reading time."""
    def part(rows: DataFrame, zone: str, kind: Column, series: Column, mw: str) -> DataFrame:
        return rows.select(F.col(zone).alias("country_code"), kind.alias("kind"), series.alias("series"),
                           "time_stamp", F.col(mw).alias("mw"))

    measured = generation_mix.where(F.col("measure").isin(list(MEASURES))).select(
        "country_code", "time_stamp", "technology", "measure", "fetched_at", nan_to_null("value").alias("value"))
    latest = latest_by_key(measured, ["country_code", "technology", "measure", "time_stamp"], ["fetched_at", "value"])
    kind = F.when(F.col("measure") == "Actual Aggregated", MEASURES["Actual Aggregated"]).otherwise(
        MEASURES["Actual Consumption"])
    return (part(load, "country_code", F.lit("load"), F.lit("all"), "total_load")
            .unionByName(part(latest, "country_code", kind, F.col("technology"), "value"))
            .unionByName(part(flows, "from_zone", F.lit("export"), F.col("to_zone"), "flow_mw"))
            .unionByName(part(flows, "to_zone", F.lit("import"), F.col("from_zone"), "flow_mw")))


def daily_energy(readings: DataFrame) -> DataFrame:
    """MWh per series and Central European day.

    An hour's energy is its mean power, so quarter-hourly and hourly readings
    weigh alike. A day is complete when each of its 23, 24 or 25 hours has a value.
    """
    hours = readings.groupBy(*SERIES, tu.hour_bucket("time_stamp").alias("hourly")).agg(F.avg("mw").alias("mwh"))
    days = hours.groupBy(*SERIES, tu.local_date("hourly").alias("local_date")).agg(
        F.sum("mwh").alias("energy_mwh"), F.count("mwh").alias("n_hours"))
    day_hours = tu.local_day_hours(F.col("local_date"))
    return days.select("country_code", "local_date", "kind", "series", "energy_mwh", "n_hours",
                       day_hours.alias("day_hours"), (F.col("n_hours") == day_hours).alias("complete"))

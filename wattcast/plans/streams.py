"""Streaming jobs over a folder of landed tables, each taking ``(spark, tables_dir)``.

A landed table is read as a stream through the pattern ``<table>*.parquet``,
so the first delivery ``<table>.parquet`` and later ones landed beside it
(``<table>-<n>.parquet``) form one stream; stored tables and the stream
checkpoint live in a fresh run folder. Each job processes everything landed, then returns the
stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcast.session import run_location
from wattcast.sources.landed import Landed
from wattcast.streaming import jobs


def landing(tables_dir: str, name: str) -> str:
    """The stream pattern of a landed table: its first file and later deliveries."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def _root(spark: SparkSession, name: str, location: str | None) -> str:
    return (location or run_location(spark, name)).rstrip("/")


def market_stream_ingest(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Upsert landed load, generation and flow readings; returns the stored load readings."""
    root = _root(spark, "market_stream", location)
    jobs.generation_upsert_stream(spark, landing(tables_dir, "generation_mix"), f"{root}/store",
                                  f"{root}/_checkpoints/generation")
    jobs.flows_upsert_stream(spark, landing(tables_dir, "border_flows"), f"{root}/store", f"{root}/_checkpoints/flows")
    return jobs.load_upsert_stream(spark, landing(tables_dir, "grid_load"), f"{root}/store",
                                   f"{root}/_checkpoints/load")


def hourly_load_stream(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    root = _root(spark, "hourly_load_stream", location)
    return jobs.hourly_load_stream(spark, landing(tables_dir, "grid_load"), f"{root}/store",
                                   f"{root}/_checkpoints/hourly_load")


def hourly_weather_stream(spark: SparkSession, tables_dir: str,
                          location: str | None = None) -> DataFrame:
    root = _root(spark, "hourly_weather_stream", location)
    sites = Landed(spark, tables_dir).weather_sites
    return jobs.hourly_weather_stream(spark, landing(tables_dir, "weather_payloads"), sites,
                                      f"{root}/store", f"{root}/_checkpoints/hourly_weather")


def grid_balance_stream(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    root = _root(spark, "grid_balance_stream", location)
    landings = {name: landing(tables_dir, name) for name in ("grid_load", "generation_mix", "border_flows")}
    borders = Landed(spark, tables_dir).zone_borders
    return jobs.grid_balance_stream(spark, landings, borders, f"{root}/store", f"{root}/_checkpoints")

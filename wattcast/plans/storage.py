"""Jobs that write stored tables and read them back, each taking ``(spark, tables_dir)``.

Each job writes into a fresh run folder under the session's store root
(``wattcast.session.run_location``) unless a ``location`` is given, and
returns the stored rows read back from disk.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from wattcast import schemas
from wattcast.functions import timeutil as tu
from wattcast.operators import views
from wattcast.sources import ledger as led
from wattcast.sources import market, store, weather_store
from wattcast.sources.catalog import Catalog
from wattcast.sources.landed import Landed
from wattcast.session import run_location


def _where(spark: SparkSession, name: str, location: str | None) -> str:
    return (location or run_location(spark, name)).rstrip("/")


def table_append(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Append the landed load rows twice (the second time with reordered columns)."""
    path = _where(spark, "table_append", location) + "/load_readings"
    load = Landed(spark, tables_dir).grid_load
    store.empty_table(spark, path, schemas.GRID_LOAD)
    store.append_by_name(load, path, schemas.GRID_LOAD)
    store.append_by_name(load.select("fetched_at", "total_load", "country_code", "time_stamp"),
                         path, schemas.GRID_LOAD)
    return store.read_table(spark, path, schemas.GRID_LOAD)


def store_load(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Ingest every year of normalised load into ``path`` (partitioned by UTC year)."""
    rows = market.load_normalize(Landed(spark, tables_dir).grid_load)
    store.overwrite_table(store.with_utc_year(store.by_name(rows, schemas.ENTSO_E_LOAD)), path, ["year"])


def reload_year(spark: SparkSession, tables_dir: str, path: str, year: int) -> None:
    """Replace partition ``year`` of the stored load table; other years are untouched."""
    rows = market.load_normalize(Landed(spark, tables_dir).grid_load, tu.year_bounds_utc(year, year))
    # The partition's folder is written by name, so a year that the source no longer has becomes empty.
    store.overwrite_table(store.by_name(rows, schemas.ENTSO_E_LOAD), f"{path}/year={year}")


def year_reload(spark: SparkSession, tables_dir: str, year: int = 2024,
                location: str | None = None) -> DataFrame:
    path = _where(spark, "year_reload", location) + "/entso_e_load"
    store_load(spark, tables_dir, path)
    reload_year(spark, tables_dir, path, year)
    stored = store.read_table(spark, path, schemas.ENTSO_E_LOAD)
    return stored.where(F.col("year") == year).select(*schemas.ENTSO_E_LOAD.fieldNames())


def predictions_roundtrip(spark: SparkSession, tables_dir: str,
                          location: str | None = None) -> DataFrame:
    path = _where(spark, "predictions", location) + "/predictions"
    store.save_predictions(Landed(spark, tables_dir).model_predictions, path)
    return store.load_predictions(spark, path)


def predictions_catalog(spark: SparkSession, tables_dir: str, models: Sequence[str] | None = None,
                        location: str | None = None) -> DataFrame:
    path = _where(spark, "predictions", location) + "/predictions"
    store.save_predictions(Landed(spark, tables_dir).model_predictions, path)
    return store.load_predictions(spark, path, models)


def market_ingest(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                  end_date: str | None = None, zones: Sequence[str] | None = None,
                  location: str | None = None) -> DataFrame:
    """Normalise and append the four market tables for a local (CET) date range.

    A missing date leaves that side of the range open. Returns the rows written per (table, zone).
    """
    start, end = dt.date.fromisoformat(str(start_date or "1900-01-01")), dt.date.fromisoformat(str(end_date or "9999-01-01"))
    if start >= end:
        raise ValueError(f"empty or reversed date range: {start_date} .. {end_date}")
    rng = (tu.local_midnight_utc(start), tu.local_midnight_utc(end))
    root = _where(spark, "market_ingest", location)
    t = Landed(spark, tables_dir)
    frames = market.market_tables(t, rng, zones)
    tables = {
        "load": (frames["load"], schemas.ENTSO_E_LOAD, "country_code"),
        "generation": (frames["generation"], schemas.ENTSO_E_GENERATION, "country_code"),
        "capacity": (frames["capacity"], schemas.ENTSO_E_CAPACITY, "country_code"),
        "flows": (frames["flows"], schemas.ENTSO_E_FLOWS, "from_zone"),
    }
    counts, cached = [], []
    for name, (df, schema, zone_col) in tables.items():
        rows = store.by_name(df, schema).persist(StorageLevel.MEMORY_AND_DISK)
        store.append_by_name(rows, f"{root}/{name}", schema)
        cached.append(rows)
        counts.append(rows.groupBy(F.col(zone_col).alias("country_code")).agg(
            F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"),
                                                       "country_code", "n_rows"))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    report.write.mode("overwrite").parquet(f"{root}/_report")
    for rows in cached:
        rows.unpersist()
    return spark.read.parquet(f"{root}/_report")


def weather_ingest(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Validate, shred and de-duplicate responses; record bad ones; store by UTC year.

    With a ``location`` that was used before, only responses that landed since are parsed.
    """
    root = _where(spark, "weather_ingest", location)
    t = Landed(spark, tables_dir)
    weather_store.ingest(spark, t.weather_payloads, t.weather_sites, root)
    return weather_store.readings(spark, root)


def forecast_features_build(spark: SparkSession, tables_dir: str,
                            location: str | None = None) -> DataFrame:
    """Materialise the feature table from the raw landed tables, end to end."""
    root = _where(spark, "forecast_features_build", location)
    catalog = Catalog(spark, root)
    t = Landed(spark, tables_dir)
    weather_store.ingest(spark, t.weather_payloads, t.weather_sites, root)
    sources = {
        "entso_e_load": market.load_normalize(t.grid_load),
        "entso_e_generation": market.generation_normalize(t.generation_mix),
        "entso_e_flows": market.flows_normalize(t.border_flows, t.zone_borders),
    }
    for name, df in sources.items():
        schema = getattr(schemas, name.upper())
        store.overwrite_table(store.with_utc_year(store.by_name(df, schema)), catalog.path(name), ["year"])
    gen = catalog.table("entso_e_generation")
    net = views.net_load(views.hourly_load(catalog.table("entso_e_load")), gen)
    balance = views.grid_balance(net, views.flow_total(catalog.table("entso_e_flows")))
    weather_gen = views.weather_generation(views.hourly_weather(catalog.table("meteo")), gen)
    features = views.forecast_features(weather_gen, balance)
    store.overwrite_table(store.with_utc_year(features, "hourly"), f"{root}/forecast_features", ["year"])
    return spark.read.parquet(f"{root}/forecast_features").select(*features.columns, "year")


def catalog_views(spark: SparkSession, tables_dir: str, location: str | None = None,
                  reset: bool = True) -> DataFrame:
    catalog = Catalog(spark, _where(spark, "catalog", location))
    catalog.create(reset=reset)
    catalog.load(tables_dir)
    return catalog.register()


def ledger_append(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Validate the incoming daily batches and append the clean ones to an empty ledger."""
    root = _where(spark, "ledger_append", location)
    store.empty_table(spark, f"{root}/ledger", schemas.LEDGER)
    rows = Landed(spark, tables_dir).forecast_ledger
    return led.append_batches(spark, rows, f"{root}/ledger", f"{root}/_reports/first")

"""Streaming ingest of landed readings and the hourly views kept up to date.

Each function reads a landing path (a folder or glob of Parquet files) as a
stream, merges every micro-batch into stored tables under ``store_dir``, and
keeps its progress in ``checkpoint``. Calling it again after more files land
resumes where it stopped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wattcast import schemas
from wattcast.functions.nulls import nan_to_null
from wattcast.operators import views
from wattcast.sources import market, weather
from wattcast.streaming.upsert import live_versions, merge_batch, month_of, read_stored, replace_months, run_stream

HOURLY_LOAD = schemas.struct(("hourly", schemas.TS), ("country_code", schemas.S),
                             ("avg_load_mw", schemas.D))
HOURLY_WEATHER = schemas.struct(("hourly", schemas.TS), ("country_code", schemas.S),
                                *[(c, schemas.D) for c in schemas.WEATHER_AVERAGES])
WEATHER_READINGS = schemas.struct(("time_stamp", schemas.TS), ("loc", schemas.S),
                                  ("fetched_at", schemas.TS), ("response_id", schemas.L),
                                  ("country_code", schemas.S),
                                  *[(v, schemas.D) for v in schemas.WEATHER_VARIABLES],
                                  ("wind_speed_10m_off", schemas.D))
GRID_BALANCE = schemas.struct(("hourly", schemas.TS), ("country_code", schemas.S),
                              ("avg_load_mw", schemas.D), ("net_balance", schemas.D))
QUARANTINE = schemas.struct(("response_id", schemas.L), ("loc", schemas.S),
                            ("fetched_at", schemas.TS), ("reason", schemas.S))


def _landed(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _load_readings(batch: DataFrame) -> DataFrame:
    return batch.select("country_code", "time_stamp", nan_to_null("total_load").alias("total_load"),
                        "fetched_at")


def load_upsert_stream(spark: SparkSession, landing: str, store_dir: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Upsert landed load readings into ``<store_dir>/load``; returns the stored readings."""
    path = f"{store_dir}/load"

    def handle(batch: DataFrame, _: int) -> None:
        merge_batch(spark, _load_readings(batch), path, schemas.ENTSO_E_LOAD,
                    ["country_code", "time_stamp"], ["fetched_at", "total_load"])

    run_stream(_landed(spark, landing, schemas.GRID_LOAD, max_files), handle, checkpoint)
    return read_stored(spark, path, schemas.ENTSO_E_LOAD).select(*schemas.ENTSO_E_LOAD.fieldNames())


def generation_upsert_stream(spark: SparkSession, landing: str, store_dir: str, checkpoint: str,
                             max_files: int | None = None) -> DataFrame:
    """Upsert landed generation-mix readings by (zone, time, technology, measure)."""
    path = f"{store_dir}/generation_mix"
    schema = schemas.struct(("country_code", schemas.S), ("time_stamp", schemas.TS),
                            ("technology", schemas.S), ("measure", schemas.S),
                            ("fetched_at", schemas.TS), ("value", schemas.D))

    def handle(batch: DataFrame, _: int) -> None:
        rows = batch.withColumn("value", nan_to_null("value"))
        merge_batch(spark, rows, path, schema, ["country_code", "time_stamp", "technology", "measure"],
                    ["fetched_at", "value"])

    run_stream(_landed(spark, landing, schemas.GENERATION_MIX, max_files), handle, checkpoint)
    return read_stored(spark, path, schema).select(*schema.fieldNames())


def flows_upsert_stream(spark: SparkSession, landing: str, store_dir: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Upsert landed border flows by (from_zone, to_zone, time)."""
    path = f"{store_dir}/border_flows"
    schema = schemas.struct(("from_zone", schemas.S), ("to_zone", schemas.S),
                            ("time_stamp", schemas.TS), ("fetched_at", schemas.TS),
                            ("flow_mw", schemas.D))

    def handle(batch: DataFrame, _: int) -> None:
        rows = batch.withColumn("flow_mw", nan_to_null("flow_mw"))
        merge_batch(spark, rows, path, schema, ["from_zone", "to_zone", "time_stamp"],
                    ["fetched_at", "flow_mw"])

    run_stream(_landed(spark, landing, schemas.BORDER_FLOWS, max_files), handle, checkpoint)
    return read_stored(spark, path, schema).select(*schema.fieldNames())


def hourly_load_stream(spark: SparkSession, landing: str, store_dir: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Keep ``<store_dir>/hourly_load`` equal to the hourly means of the latest readings."""
    readings_path, hourly_path = f"{store_dir}/load", f"{store_dir}/hourly_load"

    def handle(batch: DataFrame, _: int) -> None:
        merged = merge_batch(spark, _load_readings(batch), readings_path, schemas.ENTSO_E_LOAD,
                             ["country_code", "time_stamp"], ["fetched_at", "total_load"])
        replace_months(spark, views.hourly_load(merged), hourly_path, "hourly")

    run_stream(_landed(spark, landing, schemas.GRID_LOAD, max_files), handle, checkpoint)
    return read_stored(spark, hourly_path, HOURLY_LOAD).select(*HOURLY_LOAD.fieldNames())


def hourly_weather_stream(spark: SparkSession, landing: str, sites: DataFrame, store_dir: str,
                          checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Validate and shred landed responses, keep site readings and hourly weather current."""
    readings_path = f"{store_dir}/weather_readings"
    hourly_path = f"{store_dir}/hourly_weather"
    quarantine_path = f"{store_dir}/weather_quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Few files hold many large bodies: they are spread over the tasks and parsed once.
        rows = weather.shred_all(batch.repartition("response_id")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = weather.set_aside(rows.where("coalesce(place, 0) = 0"), sites).withColumn("batch_id", F.lit(batch_id))
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            stacked = weather.union_sites(rows.where("place IS NOT NULL").drop("reason", "place"), sites)
            merged = merge_batch(spark, stacked, readings_path, WEATHER_READINGS,
                                 ["loc", "time_stamp"], ["fetched_at", "response_id"])
        finally:
            rows.unpersist()
        replace_months(spark, views.hourly_weather(merged), hourly_path, "hourly")

    run_stream(_landed(spark, landing, schemas.WEATHER_PAYLOADS, max_files), handle, checkpoint)
    return read_stored(spark, hourly_path, HOURLY_WEATHER).select(*HOURLY_WEATHER.fieldNames())


def _changed_months(spark: SparkSession, paths: dict[str, str], reported: int, record: str) -> tuple[list, list]:
    """Months whose stored readings differ from those in ``record``, and the rows of the next record.

    A zone's technology that is reported for the first time changes its earlier months too, from
    zero to missing generation; then all months count as changed.
    """
    now = {(name, month, version) for name, path in paths.items()
           for month, version in live_versions(spark, path).items()}
    state = {*now, ("reported", None, str(reported))}
    try:
        done = set(map(tuple, spark.read.parquet(record).collect()))
    except AnalysisException:
        done = set()
    changed = now if ("reported", None, str(reported)) not in done else now - done
    return sorted({month for _, month, _ in changed}), list(state)


def grid_balance_stream(spark: SparkSession, landings: dict[str, str], borders: DataFrame,
                        store_dir: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Keep ``<store_dir>/grid_balance`` current from load, generation and flow streams.

    ``landings`` maps ``grid_load``, ``generation_mix`` and ``border_flows`` to their landing
    paths. Each stream upserts its readings; the views are then recomputed for the months whose
    readings changed since the last recomputation.
    """
    streams = {"grid_load": (load_upsert_stream, "load"), "generation_mix": (generation_upsert_stream, "generation"),
               "border_flows": (flows_upsert_stream, "flows")}
    # The streams store separate tables, so they run side by side.
    with ThreadPoolExecutor(len(streams)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(upsert), spark, landings[name], store_dir,
                               f"{checkpoint}/{folder}", max_files) for name, (upsert, folder) in streams.items()]
        load, generation, flows = (s.result() for s in started)
    paths = {name: f"{store_dir}/{name}" for name in ("load", "generation_mix", "border_flows")}
    out_path, record = f"{store_dir}/grid_balance", f"{store_dir}/grid_balance_sources"
    reported = generation.where(F.col("measure") == market.GENERATION_MEASURE) \
        .select("country_code", "technology").distinct().count()
    months, state = _changed_months(spark, paths, reported, record)
    if months:
        in_months = month_of("time_stamp").isin(months)
        gen = market.generation_normalize(generation.where(in_months), reported_from=generation)
        flow_rows = market.flows_normalize(flows.where(in_months), borders)
        net = views.net_load(views.hourly_load(load.where(in_months)), gen)
        replace_months(spark, views.grid_balance(net, views.flow_total(flow_rows)), out_path, "hourly")
        spark.createDataFrame(state, "source string, month date, version string").coalesce(1) \
            .write.mode("overwrite").parquet(record)
    return read_stored(spark, out_path, GRID_BALANCE).select(*GRID_BALANCE.fieldNames())

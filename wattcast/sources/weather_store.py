"""The stored weather table, kept up to date from landed responses.

A record of all responses parsed so far lies beside the table, with the reason
for those that were set aside. A run parses only what the record lacks, merges
its hours into the years they fall in, and then extends the record. A run that
ends early is simply repeated, since merging the same response again changes
nothing. A response of an unknown site is parsed again once the site is listed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast import schemas
from wattcast.functions import timeutil as tu
from wattcast.operators.latest import latest_by_key
from wattcast.session import checkpoint_dir
from wattcast.sources import store, weather

RECORD = "response_id long, loc string, fetched_at timestamp, reason string"
ORDER = ["fetched_at", "response_id"]
STORED = schemas.struct(*[(f.name, f.dataType) for f in schemas.METEO], ("fetched_at", schemas.TS), ("response_id", schemas.L))


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def set_aside(spark: SparkSession, root: str) -> DataFrame:
    """Responses that gave no rows, with the reason."""
    # A site's responses may have been set aside before the site was known.
    latest = spark.read.schema(RECORD).parquet(f"{root}/weather_responses").groupBy("response_id", "loc", "fetched_at")
    return latest.agg(F.min(F.coalesce("reason", F.lit(""))).alias("reason")).where("reason <> ''")


def unparsed(spark: SparkSession, payloads: DataFrame, sites: DataFrame, root: str) -> DataFrame:
    """Responses that the record lacks, or that wait for a site which is now listed."""
    record = _existing(spark, f"{root}/weather_responses", RECORD)
    if record is None:
        return payloads
    used = record.where("reason IS NULL OR reason <> 'unknown_site'").select("response_id")
    waiting = record.where("reason = 'unknown_site'").join(sites.select("loc"), "loc", "left_anti").select("response_id")
    return payloads.join(used.unionAll(waiting), "response_id", "left_anti")


def ingest(spark: SparkSession, payloads: DataFrame, sites: DataFrame, root: str) -> int:
    """Parse new responses into the table under ``root``; returns how many there were."""
    checkpoint_dir(spark)
    checked = weather.checked_responses(unparsed(spark, payloads, sites, root)).persist(StorageLevel.MEMORY_AND_DISK)
    rows = weather.union_sites(weather.shred_checked(checked, ("response_id", "loc", "fetched_at")), sites)
    incoming = store.with_utc_year(rows.select(*STORED.fieldNames()))
    years = [r["year"] for r in incoming.select("year").distinct().collect()]
    path = f"{root}/meteo"
    if years:
        stored = _existing(spark, path, schemas.struct(*[(f.name, f.dataType) for f in STORED], ("year", schemas.I)))
        both = incoming if stored is None else stored.where(F.col("year").isin(years)).unionByName(incoming)
        values = [c for c in STORED.fieldNames() if c not in (*ORDER, "loc", "time_stamp")]
        # Cut off from the files that it replaces.
        merged = latest_by_key(both, ["loc", "time_stamp", "year"], ORDER, values).checkpoint()
        store.overwrite_partitions(merged, path, ["year"])
    elif _existing(spark, path, STORED) is None:
        store.empty_table(spark, path, STORED)
    # Counted before the record grows, as that would count again without them.
    count = checked.count()
    reasons = weather.set_aside(checked, sites).select("response_id", "reason")
    record = checked.select("response_id", "loc", "fetched_at").join(reasons, "response_id", "left")
    record.write.mode("append").parquet(f"{root}/weather_responses")
    checked.unpersist()
    return count


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The stored table: one row per site and hour."""
    return store.read_table(spark, f"{root}/meteo", schemas.METEO).select(*schemas.METEO.fieldNames())


def readings_between(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Stored rows of a time range; only the years it touches are read."""
    rows = store.read_table(spark, f"{root}/meteo", schemas.METEO)
    years = F.col("year").between(start.year, end.year)
    return rows.where(years & tu.in_range("time_stamp", start, end)).select(*schemas.METEO.fieldNames())

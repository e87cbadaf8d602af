"""Keyed upserts from Structured Streaming micro-batches into Parquet tables.

Landed files are read as a stream; every micro-batch is merged into a stored
table by its reading key with the latest-delivery rule. A stored table is
partitioned by UTC month, and a batch rewrites only the months it touches, so
late readings of any age are applied without rewriting the table.

A new version of a month is written beside the old one, under a name of its
own. One small file then names the months' current versions; until it is in
place, readers see the old ones. So a crash at any moment loses no stored
reading, and a half-written version is never read. The stream's checkpoint
records which files were committed, and replaying a batch merges the same rows
again, so none is lost or counted twice. One writer per table.

A replaced version stays for ``READERS_GRACE`` seconds, for readers that began
before the switch, and then goes, if this process wrote it. So a stream of many
batches keeps little more than its live rows. What an earlier process left
behind is never touched.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from wattcast.functions import timeutil as tu
from wattcast.operators.latest import latest_by_key

PARTITION = "month"
# Seconds for which a replaced version can still be read.
READERS_GRACE = 900.0
# Folders of versions that this process wrote, and when they were replaced.
_written: dict[str, float | None] = {}


def month_of(ts: str) -> F.Column:
    """First day of the UTC month of ``ts`` (the stored tables' partition)."""
    return F.trunc(tu.utc_date(ts), "month")


def _folder(path: str, month: dt.date, version: str) -> str:
    return f"{path}/rows/{PARTITION}={month}/version={version}"


def remove_replaced(spark: SparkSession) -> None:
    """Remove the versions that this process wrote and that were replaced longer ago than the readers' grace."""
    over = [f for f, replaced in list(_written.items()) if replaced is not None and time.monotonic() - replaced >= READERS_GRACE]
    for folder in over:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        _written.pop(folder, None)


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("month date, version string, number long").parquet(f"{path}/versions")
    except AnalysisException:
        return None


def live_versions(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """The current version of every stored month."""
    named = _versions(spark, path)
    if named is None:
        return {}
    return {r["month"]: r["version"] for r in
            named.groupBy("month").agg(F.max_by("version", "number").alias("version")).collect()}


def _read(spark: SparkSession, path: str, schema: T.StructType, live: dict[dt.date, str]) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(PARTITION, T.DateType()), T.StructField("version", T.StringType())])
    chosen = [f"{month}/{version}" for month, version in live.items()]
    rows = spark.read.schema(full).parquet(f"{path}/rows")
    return rows.where(F.concat_ws("/", PARTITION, "version").isin(chosen)).drop("version")


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored table's current rows with their month; None before the first write."""
    live = live_versions(spark, path)
    return _read(spark, path, schema, live) if live else None


def _switch(spark: SparkSession, path: str, live: dict[dt.date, str]) -> None:
    """Make the given versions the current ones: a single file, so all of them or none."""
    named = _versions(spark, path)
    number = 1 + ((named.agg(F.max("number")).first()[0] or 0) if named is not None else 0)
    rows = [(month, version, number) for month, version in live.items()]
    spark.createDataFrame(rows, "month date, version string, number long").coalesce(1) \
        .write.mode("append").parquet(f"{path}/versions")


def replace_months(spark: SparkSession, rows: DataFrame, path: str, time_col: str) -> DataFrame:
    """Replace the months present in ``rows``; returns their stored rows."""
    version = uuid.uuid4().hex
    schema = rows.drop(PARTITION).schema
    # A month's rows are brought together first; otherwise each task would write a small file for every month.
    (rows.withColumn(PARTITION, month_of(time_col)).hint("rebalance", PARTITION).withColumn("version", F.lit(version))
         .write.mode("append").partitionBy(PARTITION, "version").parquet(f"{path}/rows"))
    written = spark.read.schema("month date, version string").parquet(f"{path}/rows").where(F.col("version") == version)
    live = {r[PARTITION]: version for r in written.select(PARTITION).distinct().collect()}
    if live:
        before = live_versions(spark, path)
        _switch(spark, path, live)
        for month in live:
            _written[_folder(path, month, version)] = None
            if month in before and (old := _folder(path, month, before[month])) in _written:
                _written[old] = time.monotonic()
        remove_replaced(spark)
    return _read(spark, path, schema, live)


def merge_batch(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType,
                keys: Sequence[str], order: Sequence[str], time_col: str = "time_stamp") -> DataFrame:
    """Merge ``batch`` into the stored table at ``path``; returns the rewritten months' rows."""
    values = [c for c in schema.fieldNames() if c not in keys and c not in order]
    incoming = batch.select(*schema.fieldNames()).withColumn(PARTITION, month_of(time_col))
    months = [r[0] for r in incoming.select(PARTITION).distinct().collect()]
    if not months:
        return incoming
    stored = read_stored(spark, path, schema)
    both = incoming
    if stored is not None:
        both = stored.where(F.col(PARTITION).isin(months)).unionByName(incoming)
    merged = latest_by_key(both, [*keys, PARTITION], list(order), values)
    return replace_months(spark, merged.select(*schema.fieldNames()), path, time_col)


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")

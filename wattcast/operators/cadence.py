"""Cadence, gap and coverage audit of time series.

Consecutive differences are computed without putting a whole series in one
task: timestamps are cut into fixed time blocks, differences inside a block
come from a window partitioned by (series, block) -- bounded by the block's
width -- and the difference across a block boundary comes from the small
per-block (first, last) table. The differences then reduce to a histogram per
series, from which the modal step, gaps and missing steps follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu

BLOCK_MICROS = 30 * 24 * tu.MICROS_PER_HOUR


def consecutive_differences(stamps: DataFrame, series: str = "country_code",
                            ts: str = "time_stamp") -> DataFrame:
    """(series, minutes) for every pair of consecutive distinct timestamps."""
    rows = stamps.select(series, ts).distinct().withColumn(
        "_block", F.floor(tu.micros(ts) / BLOCK_MICROS))
    within = Window.partitionBy(series, "_block").orderBy(ts)
    inner = rows.select(series, (tu.micros(ts) - tu.micros(F.lag(ts).over(within))).alias("_d"))
    inner = inner.where(F.col("_d").isNotNull())
    bounds = rows.groupBy(series, "_block").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    across_w = Window.partitionBy(series).orderBy("_block")
    across = bounds.select(series, (tu.micros("_first")
                                    - tu.micros(F.lag("_last").over(across_w))).alias("_d"))
    across = across.where(F.col("_d").isNotNull())
    diffs = inner.unionByName(across)
    return diffs.select(series, (F.col("_d") / 60_000_000).cast("long").alias("minutes"))


def cadence_audit(readings: DataFrame, value: str = "total_load",
                  series: str = "country_code", ts: str = "time_stamp") -> DataFrame:
    """Per series: count, bounds, modal step (ties to the smaller), gaps and NULL values."""
    summary = readings.groupBy(series).agg(
        F.countDistinct(ts).alias("n_timestamps"), F.min(ts).alias("first_time_stamp"),
        F.max(ts).alias("last_time_stamp"),
        F.count(F.when(F.col(value).isNull(), 1)).alias("n_null_loads"))
    hist = consecutive_differences(readings, series, ts).groupBy(series, "minutes").agg(
        F.count(F.lit(1)).alias("cnt"))
    mode = hist.groupBy(series).agg(
        F.min_by("minutes", F.struct(-F.col("cnt"), F.col("minutes"))).alias("step_minutes"))
    gaps = hist.join(mode, series).where(F.col("minutes") > F.col("step_minutes")).groupBy(series).agg(
        F.sum("cnt").alias("n_gaps"),
        F.sum(F.col("cnt") * (F.floor(F.col("minutes") / F.col("step_minutes")) - 1)).alias("missing_steps"))
    out = summary.join(mode, series, "left").join(gaps, series, "left")
    return out.select(
        series, F.col("n_timestamps").cast("long"), "first_time_stamp", "last_time_stamp",
        F.col("step_minutes").cast("long"),
        F.coalesce("n_gaps", F.lit(0)).cast("long").alias("n_gaps"),
        F.coalesce("missing_steps", F.lit(0)).cast("long").alias("missing_steps"),
        F.col("n_null_loads").cast("long"))

"""Sliding windows of the previous ``w`` rows, built without one task per series.

Samples count rows, not hours: within each (zone, split), ordered by hour,
row ``i > w`` is paired with the features of rows ``i-w .. i-1``. A window
partitioned by (zone, split) alone would send a zone's whole history to one
task, so rows are numbered in two bounded steps instead:

1. per (group, time block) counts and their running offsets -- a tiny table --
   give each block its first position; a window over (group, block) numbers
   the rows inside the block;
2. positions are cut into chunks of ``chunk_rows``; the last ``w`` rows of a
   chunk are also copied into the next chunk as its halo, and the sliding
   ``collect_list`` runs over (group, chunk), which holds at most
   ``chunk_rows + w`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu

BLOCK_HOURS = 1024
CHUNK_ROWS = 4096


def number_rows(rows: DataFrame, group: Sequence[str] = ("country_code", "split"),
                order: str = "hourly", block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Adds ``position``: the 1-based rank of ``order`` within ``group``."""
    group = list(group)
    blocked = rows.withColumn("_blk", F.floor(tu.micros(order) / (block_hours * tu.MICROS_PER_HOUR)))
    counts = blocked.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_blk", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*group, "_blk").orderBy(order)
    numbered = blocked.join(offsets, [*group, "_blk"], "inner")
    return numbered.withColumn("position", F.col("_off") + F.row_number().over(inside)) \
        .drop("_blk", "_off")


def sequences(rows: DataFrame, w: int = 24, group: Sequence[str] = ("country_code", "split"),
              order: str = "hourly", features: str = "features",
              chunk_rows: int = CHUNK_ROWS, contiguous: bool = False) -> DataFrame:
    """One row per row numbered above ``w``: its key, ``inputs`` (w arrays, oldest first) and the rest.

    ``contiguous`` keeps only rows whose inputs are the ``w`` hours right before them, without a gap.
    """
    if w < 1:
        raise ValueError("window must be at least one row")
    chunk_rows = max(chunk_rows, w)
    group = list(group)
    numbered = number_rows(rows, group, order)
    chunk = F.floor((F.col("position") - 1) / chunk_rows)
    halo = F.pmod(F.col("position") - 1, F.lit(chunk_rows)) >= chunk_rows - w
    parts = F.when(halo, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    spread = numbered.select("*", chunk.alias("_home"), F.explode(parts).alias("_part"))
    frame = Window.partitionBy(*group, "_part").orderBy("position").rowsBetween(-w, -1)
    windowed = spread.withColumn("inputs", F.collect_list(features).over(frame))
    if contiguous:
        windowed = windowed.withColumn("_first", F.min(order).over(frame))
    kept = windowed.where((F.col("_part") == F.col("_home")) & (F.col("position") > w))
    if contiguous:
        kept = kept.where(tu.micros(order) - tu.micros("_first") == w * tu.MICROS_PER_HOUR).drop("_first")
    return kept.drop("_part", "_home")

"""How late readings land and how long they are revised.

One aggregate gathers the deliveries of each reading; a second sums readings by
the hours they took to land, so the share that had landed after any number of
hours is a running sum over a short table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu
from wattcast.functions.nulls import nan_to_null
from wattcast.operators.energy import MEASURES, SERIES

LANDED_PERCENT = 99


def deliveries(grid_load: DataFrame, generation_mix: DataFrame, border_flows: DataFrame, zone_borders: DataFrame) -> DataFrame:
    """All deliveries as (country_code, kind, series, time_stamp, fetched_at, mw); flows to listed neighbours only."""
    def part(rows: DataFrame, zone: str, kind: Column, series: Column, mw: str) -> DataFrame:
        return rows.select(F.col(zone).alias("country_code"), kind.alias("kind"), series.alias("series"),
                           "time_stamp", "fetched_at", nan_to_null(mw).alias("mw"))

    measured = generation_mix.where(F.col("measure").isin(list(MEASURES)))
    kind = F.when(F.col("measure") == "Actual Aggregated", "generation").otherwise("consumption")
    flows = border_flows.join(zone_borders, ["from_zone", "to_zone"], "left_semi")
    return (part(grid_load, "country_code", F.lit("load"), F.lit("all"), "total_load")
            .unionByName(part(measured, "country_code", kind, F.col("technology"), "value"))
            .unionByName(part(flows, "from_zone", F.lit("export"), F.col("to_zone"), "flow_mw")))


def hours_after(start: Column | str, at: Column) -> Column:
    """Whole hours after ``start`` by which ``at`` has come, 0 at least."""
    late = tu.micros(at) - tu.micros(start)
    return F.greatest(F.lit(0), F.floor((late + F.pmod(-late, F.lit(tu.MICROS_PER_HOUR))) / tu.MICROS_PER_HOUR)).cast("long")


def reading_histories(rows: DataFrame) -> DataFrame:
    """Per reading: first and final value, whether it changed, and the hours until it landed and settled."""
    history = rows.groupBy(*SERIES, "time_stamp").agg(F.sort_array(F.collect_set(F.struct("fetched_at", "mw"))).alias("all"))
    # Of values that landed together the largest counts.
    counted = F.filter("all", lambda v, i: ~F.coalesce(F.get("all", i + 1)["fetched_at"] == v["fetched_at"], F.lit(False)))
    history = history.select(*SERIES, "time_stamp", counted.alias("all"))
    final = F.get("all", F.size("all") - 1)["mw"]
    other = F.array_max(F.transform("all", lambda v, i: F.when(~v["mw"].eqNullSafe(final), i + 1)))
    settled = F.get("all", F.coalesce(other, F.lit(0)))["fetched_at"]
    return history.select(*SERIES, F.get("all", F.lit(0))["mw"].alias("first"), final.alias("final"), other.isNotNull().alias("revised"),
                          hours_after("time_stamp", F.get("all", F.lit(0))["fetched_at"]).alias("landed_h"),
                          hours_after("time_stamp", settled).alias("settled_h"))


def revision_audit(rows: DataFrame) -> DataFrame:
    """One row per series: revised readings, their mean change, and how long to wait for readings."""
    change = F.when(F.col("revised"), F.abs(F.col("final") - F.col("first")))
    by_hour = reading_histories(rows).groupBy(*SERIES, "landed_h").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("revised").alias("revised"), F.sum(change).alias("change"),
        F.count(change).alias("changes"), F.max("settled_h").alias("settled_h"))
    series = Window.partitionBy(*SERIES)
    by_hour = by_hour.withColumn("landed", F.sum("n").over(series.orderBy("landed_h"))).withColumn("every", F.sum("n").over(series))
    return by_hour.groupBy(*SERIES).agg(
        F.sum("n").alias("n_readings"), F.sum("revised").alias("n_revised"),
        F.try_divide(F.sum("change"), F.sum("changes")).alias("mean_change_mw"),
        F.min(F.when(100 * F.col("landed") >= LANDED_PERCENT * F.col("every"), F.col("landed_h"))).alias("landed_99_h"),
        F.max("settled_h").alias("settled_all_h"))

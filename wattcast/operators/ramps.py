"""Hour-to-hour ramps of renewable output per zone.

A ramp is the change of the renewable total between an hour and the hour
before it in the same zone. Pairs come from an equi-join on the hour shifted by
one (no window over a whole zone), so the work partitions by (zone, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ramps(rows: DataFrame, value: str = "renewable_total_mw") -> DataFrame:
    """(country_code, hourly, ramp_mw) for hours whose previous hour is present, both values known."""
    previous = rows.select("country_code",
                           (F.col("hourly") + F.expr("INTERVAL 1 HOURS")).alias("hourly"),
                           F.col(value).alias("_previous"))
    pairs = rows.select("country_code", "hourly", value).join(previous, ["country_code", "hourly"], "inner")
    pairs = pairs.where(F.col(value).isNotNull() & F.col("_previous").isNotNull())
    return pairs.select("country_code", "hourly", (F.col(value) - F.col("_previous")).alias("ramp_mw"))


def ramp_summary(rows: DataFrame, value: str = "renewable_total_mw") -> DataFrame:
    """Per zone: number of hour pairs, steepest rise and fall, and mean absolute ramp (MW/h)."""
    r = ramps(rows, value)
    return r.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.max("ramp_mw").alias("max_up_mw"),
        F.min("ramp_mw").alias("max_down_mw"), F.avg(F.abs("ramp_mw")).alias("mean_abs_ramp_mw"))

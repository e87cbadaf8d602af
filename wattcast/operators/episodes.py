"""Runs of hours in which all forecasting models miss alike.

When every model errs the same way by more than it usually does, the cause is
more likely an outage, a curtailment or a bad reading than any one model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu
from wattcast.schemas import GENERATION

PLACE = ["country_code", "target"]


def shared_misses(with_actuals: DataFrame) -> DataFrame:
    """Hours in which two models or more have an error, all of one sign and above each model's root mean square."""
    errors = with_actuals.select("country_code", "hourly", "model", F.inline(F.array(*[
        F.struct(F.lit(g).alias("target"), F.col(f"{g}_error").alias("error")) for g in GENERATION])))
    errors = errors.where("error IS NOT NULL")
    usual = errors.groupBy("model", *PLACE).agg(F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("usual"))
    hours = errors.join(usual, ["model", *PLACE]).groupBy(*PLACE, "hourly").agg(
        F.count(F.lit(1)).alias("n"), F.sum("error").alias("total"), F.min("error").alias("low"),
        F.max("error").alias("high"), F.every(F.abs("error") > F.col("usual")).alias("large"))
    return hours.where("n >= 2 AND large AND (low > 0 OR high < 0)").select(
        *PLACE, "hourly", "n", "total", F.when(F.col("high") < 0, "over").otherwise("under").alias("direction"))


def miss_episodes(misses: DataFrame) -> DataFrame:
    """Longest runs of consecutive hours of one direction, with the mean error of all models."""
    order = Window.partitionBy(*PLACE, "direction").orderBy("hourly")
    hour = F.floor(tu.micros("hourly") / tu.MICROS_PER_HOUR)
    runs = misses.withColumn("run", hour - F.row_number().over(order)).groupBy(*PLACE, "direction", "run").agg(
        F.min("hourly").alias("start_hour"), F.max("hourly").alias("end_hour"), F.count(F.lit(1)).alias("n_hours"),
        (F.sum("total") / F.sum("n")).alias("mean_error_mw"))
    return runs.select(*PLACE, "start_hour", "end_hour", "n_hours", "direction", "mean_error_mw")

"""Calibrating forecast bands on earlier hours (split conformal prediction).

The band of each model and target is widened or narrowed by one margin, chosen
so that it would have held four in five of the calibrating pairs; later hours
then show whether it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["model", "target"]
# Scores are first counted in bins of this many to the unit, so that no task sorts a whole group.
BINS = 4096


def margins(scores: DataFrame) -> DataFrame:
    """Per group the k-th smallest ``score``, k = 4(n + 1)/5 rounded up; no row where k exceeds n."""
    counted = scores.groupBy(*GROUP, "score").agg(F.count(F.lit(1)).alias("n")).withColumn("bin", F.floor(F.col("score") * BINS))
    group = Window.partitionBy(*GROUP)
    bins = counted.groupBy(*GROUP, "bin").agg(F.sum("n").alias("n")).select(
        *GROUP, "bin", "n", F.sum("n").over(group.orderBy("bin")).alias("up_to"), F.sum("n").over(group).alias("all"))
    rank = F.floor((4 * (F.col("all") + 1) + 4) / 5)
    chosen = bins.where((F.col("up_to") >= rank) & (F.col("up_to") - F.col("n") < rank)).select(
        *GROUP, "bin", (rank - F.col("up_to") + F.col("n")).alias("rank"))
    inside = counted.join(chosen, [*GROUP, "bin"]).withColumn("up_to", F.sum("n").over(group.orderBy("score")))
    return inside.where("up_to >= rank").groupBy(*GROUP).agg(F.min("score").alias("margin"))


def calibrate(pairs: DataFrame) -> DataFrame:
    """Adjusted bands of the later half of each group's hours.

    ``pairs`` has model, target, country_code, hourly, actual, q_low and q_high.
    """
    hours = pairs.select(*GROUP, "hourly").distinct()
    group = Window.partitionBy(*GROUP)
    places = hours.select(*GROUP, F.col("hourly").alias("first_tested"), F.row_number().over(group.orderBy("hourly")).alias("place"),
                          F.count(F.lit(1)).over(group).alias("hours"))
    split = places.where(F.col("place") == F.floor(F.col("hours") / 2) + 1).select(*GROUP, "first_tested")
    marked = pairs.join(split, GROUP)
    score = F.greatest(F.col("q_low") - F.col("actual"), F.col("actual") - F.col("q_high"))
    found = margins(marked.where("hourly < first_tested").select(*GROUP, score.alias("score")))
    tested = marked.where("hourly >= first_tested").join(found, GROUP, "left")
    lower, upper = F.col("q_low") - F.col("margin"), F.col("q_high") + F.col("margin")
    return tested.select("model", "country_code", "hourly", "target", "actual", "q_low", "q_high", "margin",
                         lower.alias("lower"), upper.alias("upper"),
                         ((lower <= F.col("actual")) & (F.col("actual") <= upper)).alias("covered"))


def coverage_report(calibrated: DataFrame) -> DataFrame:
    """Share of tested actuals inside the band before and after calibration."""
    before = (F.col("q_low") <= F.col("actual")) & (F.col("actual") <= F.col("q_high"))
    return calibrated.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.first("margin").alias("margin"), F.avg(before.cast("double")).alias("coverage_before"),
        F.avg(F.col("covered").cast("double")).alias("coverage_after"))

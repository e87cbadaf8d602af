"""Whether two models' errors differ by more than chance.

Errors of neighbouring hours are alike, so hours don't count as independent.
The variance of the mean difference includes the covariances of hours up to a
day apart, with weights that fall to zero (Newey and West, 1987), as in the test
of Diebold and Mariano (1995).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu

PAIR = ["target", "model_a", "model_b"]
LAGS = 24
CRITICAL = 1.96


def hourly_differences(residuals: DataFrame) -> DataFrame:
    """(target, model_a, model_b, hour, d): mean over zones of the difference in squared error."""
    errors = residuals.where("residual IS NOT NULL").groupBy("country_code", "hourly", "target").agg(
        F.sort_array(F.collect_list(F.struct("model", (F.col("residual") * F.col("residual")).alias("squared")))).alias("models"))
    pairs = F.flatten(F.transform("models", lambda a, i: F.transform(
        F.slice("models", i + 2, F.size("models")), lambda b: F.struct(
            a["model"].alias("model_a"), b["model"].alias("model_b"), (a["squared"] - b["squared"]).alias("difference")))))
    hour = F.floor(tu.micros("hourly") / tu.MICROS_PER_HOUR).alias("hour")
    return errors.select("target", hour, F.inline(pairs)).groupBy(*PAIR, "hour").agg(F.avg("difference").alias("d"))


def difference_test(residuals: DataFrame) -> DataFrame:
    """One row per target and pair of models; ``better`` names the model whose errors are reliably smaller."""
    hours = hourly_differences(residuals)
    means = hours.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_hours"), F.avg("d").alias("mean_diff"),
                                     (F.min("d") == F.max("d")).alias("constant"))
    off = hours.join(means, PAIR).select(*PAIR, "hour", (F.col("d") - F.col("mean_diff")).alias("off"))
    earlier = off.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(LAGS - 1))))
    earlier = earlier.select(*PAIR, "lag", (F.col("hour") + F.col("lag")).alias("hour"), F.col("off").alias("before"))
    weight = F.when(F.col("lag") == 0, 1.0).otherwise(2 * (1 - F.col("lag") / LAGS))
    spread = off.join(earlier, [*PAIR, "hour"]).groupBy(*PAIR).agg(F.sum(weight * F.col("off") * F.col("before")).alias("total"))
    variance = F.col("total") / F.col("n_hours")
    z = F.when(~F.col("constant") & (variance > 0), F.col("mean_diff") / F.sqrt(variance / F.col("n_hours")))
    tested = means.join(spread, PAIR).withColumn("z", z)
    better = F.when(F.col("z") < -CRITICAL, F.col("model_a")).when(F.col("z") > CRITICAL, F.col("model_b"))
    return tested.select(*PAIR, "n_hours", "mean_diff", "z", better.alias("better"))

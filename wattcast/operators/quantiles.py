"""Quantile forecasts: crossing diagnostics and monotone rearrangement.

A group is one (model, zone, hour, target); it holds one prediction per
quantile level, so collecting a group into an array is bounded by the number
of levels. Rearrangement sorts the predictions and hands the k-th smallest
to the k-th smallest level (Chernozhukov, Fernandez-Val and Galichon, 2010);
``array_sort`` puts NULLs last, so missing values go to the highest levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["model", "country_code", "hourly", "target"]


def _grouped(quantiles: DataFrame) -> DataFrame:
    return (quantiles.groupBy(*GROUP)
                     .agg(F.array_sort(F.collect_list(F.struct("alpha", "prediction"))).alias("q")))


def rearrange(quantiles: DataFrame, raw: str = "prediction") -> DataFrame:
    """Sorted predictions re-assigned to ascending levels; ``prediction_raw`` keeps the input."""
    rows = quantiles.select(*GROUP, "alpha", F.col(raw).alias("prediction"))
    grouped = _grouped(rows)
    ordered = F.array_sort(F.transform("q", lambda x: x["prediction"]))
    paired = F.zip_with("q", ordered, lambda x, p: F.struct(
        x["alpha"].alias("alpha"), x["prediction"].alias("prediction_raw"), p.alias("prediction")))
    return grouped.select(*GROUP, F.inline(paired))


def crossing(quantiles: DataFrame) -> DataFrame:
    """Per model: groups, crossing groups (out of order, NULL/NaN or a missing level).

    Groups are first counted by model, levels present and order; only these few counts are
    brought together by model, where the levels that the model uses anywhere are known.
    """
    q = F.col("q")
    n = F.size(q)
    out_of_order = F.when(n > 1, F.exists(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.get(q, i)["prediction"] > F.get(q, i + 1)["prediction"]))
    missing_value = F.exists(q, lambda x: x["prediction"].isNull() | F.isnan(x["prediction"]))
    kinds = _grouped(quantiles.select(*GROUP, "alpha", "prediction")).groupBy(
        "model", F.array_distinct(F.transform("q", lambda x: x["alpha"])).alias("levels"),
        (F.coalesce(out_of_order, F.lit(False)) | missing_value).alias("bad")).agg(F.count(F.lit(1)).alias("n"))
    per_model = kinds.groupBy("model").agg(
        F.sum("n").alias("n_groups"), F.collect_list(F.struct("levels", "bad", "n")).alias("kinds"))
    used = F.size(F.array_distinct(F.flatten(F.transform("kinds", lambda k: k["levels"]))))
    crossed = F.aggregate(F.filter("kinds", lambda k: k["bad"] | (F.size(k["levels"]) < used)),
                          F.lit(0).cast("long"), lambda total, k: total + k["n"])
    return per_model.select("model", "n_groups", crossed.alias("n_crossing"),
                            (crossed > 0).alias("crossing_detected"))


def approx_quantiles(values: DataFrame, alphas=(0.1, 0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``actual`` per target (rank error about 1/accuracy)."""
    valid = values.where(F.col("actual").isNotNull())
    agg = valid.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("actual", list(alphas), accuracy).alias("v"))
    return agg.select("target", F.inline(F.arrays_zip(
        F.array(*[F.lit(float(a)) for a in alphas]).alias("alpha"), F.col("v").alias("value"))),
        "n").select("target", "alpha", "n", "value")

"""A weighted mean of point forecasts, with weights learnt on earlier hours.

The weights add up to 1, so the mean's error is the weighted mean of the models'
errors, and its mean squared error follows from the mean products of their
errors. These few numbers per target are all that leaves the cluster.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NAME = "ensemble"
CASE = ["country_code", "hourly", "target"]


def common_cases(pairs: DataFrame) -> DataFrame:
    """Cases that every model of the target predicts: actual, predictions by model, and whether they fit the weights."""
    known = pairs.where((F.col("model") != NAME) & F.col("actual").isNotNull())
    models = known.groupBy("target").agg(F.count_distinct("model").alias("n_models"))
    cases = known.groupBy(*CASE).agg(F.first("actual").alias("actual"), F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("model", "prediction")))).alias("predictions"))
    cases = cases.join(F.broadcast(models), "target").where(F.size("predictions") == F.col("n_models")).drop("n_models")
    # One row per target and hour.
    hours = cases.select("target", "hourly").distinct()
    place = F.row_number().over(Window.partitionBy("target").orderBy("hourly"))
    half = F.floor(F.count(F.lit(1)).over(Window.partitionBy("target")) / 2)
    return cases.join(hours.select("target", "hourly", (place <= half).alias("fits")), ["target", "hourly"])


def best_weights(products: np.ndarray) -> np.ndarray:
    """Non-negative weights with sum 1 and the least mean squared error; the most even ones if several do.

    The best weights are those of an unconstrained fit over the models that have any, so trying
    every choice of models finds them; there are few models.
    """
    count, best = len(products), None
    scale = max(float(np.abs(products).max()), 1e-300)
    for size in range(1, count + 1):
        for chosen in combinations(range(count), size):
            part = products[np.ix_(chosen, chosen)] / scale
            # Directions that keep the sum.
            across = np.linalg.svd(np.ones((1, size)))[2][1:].T
            even = np.full(size, 1 / size)
            steepness, ways = np.linalg.eigh(across.T @ part @ across)
            # Along level ways the even weights stay.
            steps = np.where(steepness > 1e-10, 1 / np.where(steepness > 1e-10, steepness, 1), 0)
            own = even - across @ (ways @ (steps * (ways.T @ (across.T @ part @ even))))
            if (own < -1e-12).any():
                continue
            weights = np.zeros(count)
            weights[list(chosen)] = np.maximum(own, 0)
            rank = (round(float(own @ part @ own), 12), float(own @ own))
            if best is None or rank < best[0]:
                best = rank, weights / weights.sum()
    return best[1]


def fit_weights(cases: DataFrame) -> DataFrame:
    """(target, model, weight) from the fitting cases; equal weights for a target without any."""
    errors = F.transform(F.map_entries("predictions"), lambda e: F.struct(e["key"].alias("model"), (e["value"] - F.col("actual")).alias("error")))
    products = F.flatten(F.transform("errors", lambda a: F.transform("errors", lambda b: F.struct(
        a["model"].alias("a"), b["model"].alias("b"), (a["error"] * b["error"]).alias("product")))))
    rows = cases.select("target", "fits", errors.alias("errors")).select("target", "fits", F.inline(products))
    sums = rows.groupBy("target", "a", "b").agg(F.coalesce(F.avg(F.when(F.col("fits"), F.col("product"))), F.lit(0.0)).alias("mean")).collect()
    out = []
    for target in sorted({r["target"] for r in sums}):
        found = {(r["a"], r["b"]): r["mean"] for r in sums if r["target"] == target}
        models = sorted({a for a, _ in found})
        weights = best_weights(np.array([[found[a, b] for b in models] for a in models]))
        out += [(target, model, float(w)) for model, w in zip(models, weights, strict=True)]
    return cases.sparkSession.createDataFrame(out, "target string, model string, weight double")


def combine(cases: DataFrame, weights: DataFrame) -> DataFrame:
    """The tested cases' weighted means, as forecasts of a model of their own."""
    by_target = weights.groupBy("target").agg(F.map_from_entries(F.collect_list(F.struct("model", "weight"))).alias("weights"))
    mean = F.aggregate(F.map_entries("predictions"), F.lit(0.0), lambda total, e: total + e["value"] * F.col("weights")[e["key"]])
    return cases.where(~F.col("fits")).join(F.broadcast(by_target), "target").select(
        F.lit(NAME).alias("model"), *CASE, "actual", mean.alias("prediction"))

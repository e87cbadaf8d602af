"""Ordinary least squares with an intercept, one fit per target, on Spark.

The data pass is one grouped aggregate: per target it sums the row count,
the features, the target, every feature product (the upper triangle of
X'X) and the feature-target products. Partial sums are combined map-side,
so the pass scales with the rows while its result stays 4 x 104 numbers.
The driver then solves the centred normal equations with a pseudo-inverse,
which gives the minimum-norm coefficients when the design is rank-deficient
(the intercept is not penalised). Predictions are a built-in dot-product
expression with literal coefficients.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.models.base import KEY, N_FEATURES, long_predictions, usable
from wattcast.operators.scaling import Scaler
from wattcast.schemas import FEATURES, TARGETS


def moments(rows: DataFrame, *by: str) -> DataFrame:
    """Counts and sums of products that a fit needs, per ``by`` and target number ``t``."""
    rows = usable(rows).select("features", *by, F.posexplode("targets").alias("t", "y"))
    rows = rows.where(F.col("y").isNotNull() & ~F.isnan("y"))
    x = [F.get("features", i) for i in range(N_FEATURES)]
    y = F.col("y")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(N_FEATURES)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(N_FEATURES)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}")
             for i in range(N_FEATURES) for j in range(i, N_FEATURES)]
    return rows.groupBy(*by, "t").agg(*aggs)


def solve(s: dict, rcond: float = 1e-12, standardise: bool = False) -> tuple[float, np.ndarray]:
    """Intercept and coefficients; ``standardise`` solves for features scaled by their own spread and scales back."""
    n = s["n"]
    sx = np.array([s[f"sx{i}"] for i in range(N_FEATURES)])
    sxy = np.array([s[f"sxy{i}"] for i in range(N_FEATURES)])
    sxx = np.zeros((N_FEATURES, N_FEATURES))
    for i in range(N_FEATURES):
        for j in range(i, N_FEATURES):
            sxx[i, j] = sxx[j, i] = s[f"sxx{i}_{j}"]
    mx, my = sx / n, s["sy"] / n
    gram = sxx - n * np.outer(mx, mx)
    cross = sxy - n * mx * my
    scale = np.ones(N_FEATURES)
    if standardise:
        spread = np.sqrt(np.maximum(np.diag(gram), 0) / n)
        scale = np.where(spread > 1e-7 * np.abs(mx), spread, 1.0)
        scale[scale == 0] = 1.0
    beta = np.linalg.pinv(gram / np.outer(scale, scale), rcond=rcond, hermitian=True) @ (cross / scale) / scale
    return float(my - mx @ beta), beta


@dataclass
class LinearModel:
    """Per-target intercepts and coefficients on scaled features, plus the scaler."""

    intercept: list[float | None]
    coef: list[list[float] | None]
    scaler: Scaler
    name: str = "linear"

    def scaled_prediction(self, t: int):
        if self.coef[t] is None:
            return F.lit(None).cast("double")
        expr = F.lit(float(self.intercept[t]))
        for i, b in enumerate(self.coef[t]):
            expr = expr + F.lit(float(b)) * F.get("features", i)
        return expr

    def predict(self, rows: DataFrame, keep=()) -> DataFrame:
        """Long predictions (capacity factors) for rows with all features present."""
        ready = usable(rows)
        wide = ready.select(*KEY, *keep, *[
            self.scaler.inverse_value(t, self.scaled_prediction(i)).alias(t)
            for i, t in enumerate(TARGETS)])
        return long_predictions(wide, self.name, keep=keep)

    def save(self, spark: SparkSession, path: str) -> None:
        body = {"intercept": self.intercept, "coef": self.coef, "name": self.name,
                "scaler": self.scaler.to_dict()}
        spark.createDataFrame([(json.dumps(body),)], "model string").coalesce(1) \
            .write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        body = json.loads(spark.read.parquet(path).first()["model"])
        return cls(body["intercept"], body["coef"], Scaler.from_dict(body["scaler"]), body["name"])


def fit(prepared: DataFrame, scaler: Scaler) -> LinearModel:
    sums = {r["t"]: r.asDict() for r in moments(prepared.where("split = 'train'")).collect()}
    intercept, coef = [], []
    for t in range(len(TARGETS)):
        if t in sums and sums[t]["n"] > 0:
            b0, b = solve(sums[t])
            intercept.append(b0)
            coef.append([float(v) for v in b])
        else:
            intercept.append(None)
            coef.append(None)
    return LinearModel(intercept, coef, scaler.subset([*FEATURES, *TARGETS]))

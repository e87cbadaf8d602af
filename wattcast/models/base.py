"""Shared pieces of the forecasters: row selection, long outputs, unscaling.

Models read the prepared table (scaled ``features`` and ``targets`` arrays).
A target is fitted on the training rows where it and all twelve features are
present; predictions are made for every test row with all features present,
for all four targets, and mapped back to capacity factors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.operators.scaling import Scaler
from wattcast.schemas import FEATURES, TARGETS

N_FEATURES = len(FEATURES)
N_TARGETS = len(TARGETS)
KEY = ["country_code", "hourly"]


def features_present() -> Column:
    return F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x)) & (
        F.size("features") == N_FEATURES)


def usable(rows: DataFrame, split: str | Sequence[str] | None = None) -> DataFrame:
    """Rows of the given split(s) whose twelve features are all present."""
    if split is not None:
        names = [split] if isinstance(split, str) else list(split)
        rows = rows.where(F.col("split").isin(names))
    return rows.where(features_present())


def target_rows(rows: DataFrame, index: int) -> DataFrame:
    """Training rows for one target: features present and that target present."""
    y = F.get("targets", index)
    return usable(rows, "train").where(y.isNotNull() & ~F.isnan(y)).withColumn("label", y)


def unscale_targets(scaler: Scaler, scaled: Column, target: str) -> Column:
    return scaler.inverse_value(target, scaled)


def long_predictions(wide: DataFrame, model: str, columns: Sequence[str] = TARGETS,
                     keep: Sequence[str] = ()) -> DataFrame:
    """(model, country_code, hourly, [keep...], target, prediction) from one column per target."""
    stacked = wide.unpivot([*KEY, *keep], list(columns), "target", "prediction")
    return stacked.select(F.lit(model).alias("model"), *KEY, *keep, "target", "prediction")


def with_null_alpha(predictions: DataFrame) -> DataFrame:
    return predictions.select("model", *KEY, "target", F.lit(None).cast("double").alias("alpha"),
                              "prediction")


MODEL_TYPES = ("linear", "random_forest", "gradient_boosting")


def check_model_type(model_type: str, quantiles: bool = False) -> None:
    allowed = ("gradient_boosting",) if quantiles else MODEL_TYPES
    if model_type not in allowed:
        kind = "quantile models" if quantiles else "models"
        raise ValueError(f"unknown model type {model_type!r} for {kind}; expected one of {allowed}")

"""Training and scoring jobs, each taking ``(spark, tables_dir)``.

Each job prepares the data once (``plans.dataset.prepare``), fits on the
training split only, saves the fitted model with its scaling statistics,
writes the test predictions to the prediction store (partitioned by model)
and returns them read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.models import linear, quantile_boost, trees
from wattcast.models.base import check_model_type, with_null_alpha
from wattcast.plans import networks
from wattcast.plans.dataset import prepare
from wattcast.operators import quantiles as qt
from wattcast.operators.scaling import Scaler
from wattcast.schemas import TARGETS
from wattcast.session import run_location
from wattcast.sources import store

PREDICTION_COLUMNS = ["model", "country_code", "hourly", "target", "prediction"]


def fit_model(spark: SparkSession, rows: DataFrame, scaler: Scaler, model_type: str, settings: dict | None = None,
              targets: Sequence[int] = tuple(range(len(TARGETS)))):
    """Fits the given target numbers on the rows of split 'train', which ``scaler`` has scaled."""
    check_model_type(model_type)
    if model_type == "linear":
        if settings:
            raise ValueError("the linear model takes no settings")
        return linear.fit(rows, scaler)
    return trees.fit(spark, rows, scaler, model_type, settings, targets)


def load_model(spark: SparkSession, model_type: str, path: str):
    """A saved model with the scaling statistics it was fitted with."""
    return (linear.LinearModel if model_type == "linear" else trees.TreeModel).load(spark, path)


def forecast(spark: SparkSession, tables_dir: str, model_type: str, settings: dict | None = None,
             location: str | None = None) -> DataFrame:
    """Fit ``model_type`` on the training years and store its test-year predictions."""
    check_model_type(model_type)
    root = (location or run_location(spark, model_type)).rstrip("/")
    prepared = prepare(spark, tables_dir, f"{root}/prepared")
    model = fit_model(spark, prepared.rows, prepared.scaler, model_type, settings)
    model.save(spark, f"{root}/model")
    preds = model.predict(prepared.split("test"))
    store.save_predictions(with_null_alpha(preds), f"{root}/predictions")
    return store.load_predictions(spark, f"{root}/predictions", [model.name]).select(*PREDICTION_COLUMNS)


def linear_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast(spark, tables_dir, "linear")


def forest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast(spark, tables_dir, "random_forest")


def boosted_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast(spark, tables_dir, "gradient_boosting")


def train_predict(spark: SparkSession, tables_dir: str, model_type: str = "linear",
                  **settings) -> DataFrame:
    """Pick a model by name (rejected before any data is read), fit, predict, store."""
    check_model_type(model_type)
    return forecast(spark, tables_dir, model_type, settings or None)


def batch_score(spark: SparkSession, tables_dir: str, model_type: str = "linear",
                model_path: str | None = None) -> DataFrame:
    """Apply a fitted model to every usable prepared row, without refitting a saved one.

    ``model_type`` is linear, random_forest or gradient_boosting, or mlp or transformer with the
    ``model_path`` of a saved network. Features are scaled by the statistics saved with the model.
    """
    root = run_location(spark, "batch_score")
    if model_path is not None and model_type in networks.POINT_NETWORKS:
        return networks.score_saved(prepare(spark, tables_dir, f"{root}/prepared"), model_type, model_path)
    check_model_type(model_type)
    prepared = prepare(spark, tables_dir, f"{root}/prepared")
    rows = prepared.rows
    if model_path is not None:
        model = load_model(spark, model_type, model_path)
        rows = prepared.scaled_by(model.scaler)
    else:
        model = fit_model(spark, prepared.rows, prepared.scaler, model_type)
    scored = model.predict(rows, keep=("split",))
    return scored.select("model", "country_code", "hourly", "split", "target", "prediction")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save with statistics, reload in a new session and score the test rows again."""
    root = run_location(spark, "model_roundtrip")
    prepared = prepare(spark, tables_dir, f"{root}/prepared")
    model = linear.fit(prepared.rows, prepared.scaler)
    model.save(spark, f"{root}/model")
    before = model.predict(prepared.split("test")).withColumnRenamed("prediction", "prediction_before")
    fresh = spark.newSession()
    reloaded = linear.LinearModel.load(fresh, f"{root}/model")
    test_rows = fresh.read.parquet(f"{root}/prepared/prepared").where(F.col("split") == "test")
    after = reloaded.predict(test_rows).withColumnRenamed("prediction", "prediction_after")
    key = ["model", "country_code", "hourly", "target"]
    return before.join(after, key, "inner").select(*key, "prediction_before", "prediction_after")


def quantile_boosted_forecast(spark: SparkSession, tables_dir: str, model_type: str = "gradient_boosting",
                              alphas=(0.1, 0.5, 0.9), **settings) -> DataFrame:
    """Independent quantile-loss boosted models per (alpha, target), rearranged per row."""
    check_model_type(model_type, quantiles=True)
    name = "gradient_boosting_quantile"
    root = run_location(spark, name)
    prepared = prepare(spark, tables_dir, f"{root}/prepared")
    model = quantile_boost.fit(spark, prepared.rows, alphas, **settings)
    quantile_boost.save(spark, model, prepared, f"{root}/model")
    scaled = quantile_boost.predict(spark, model, prepared.split("test"))
    target = F.element_at(F.array(*[F.lit(t) for t in TARGETS]), F.col("t") + 1)
    raw = scaled.select(F.lit(name).alias("model"), "country_code", "hourly", target.alias("target"),
                        "alpha", "scaled")
    cases = None
    for t in TARGETS:
        expr = prepared.scaler.inverse_value(t, F.col("scaled"))
        cases = F.when(F.col("target") == t, expr) if cases is None else cases.when(F.col("target") == t, expr)
    raw = raw.withColumn("prediction", cases).drop("scaled")
    arranged = qt.rearrange(raw)
    store.save_predictions(arranged.select("model", "country_code", "hourly", "target", "alpha",
                                           "prediction"), f"{root}/predictions")
    return arranged.select("model", "country_code", "hourly", "target", "alpha", "prediction_raw",
                           "prediction")

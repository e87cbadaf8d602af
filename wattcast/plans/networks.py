"""Neural forecasting jobs, each taking ``(spark, tables_dir)``.

The networks train on scaled features and targets of the training years with
early stopping on the validation year, predict the test year, unscale, save
their weights with the scaling statistics, write predictions to the store and
record the per-epoch loss history.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.models.base import KEY, long_predictions, usable
from wattcast.models.trainer import NetSpec, TrainSettings, predict, train
from wattcast.operators import quantiles as qt
from wattcast.operators.scaling import Scaler
from wattcast.operators.sequences import sequences as build_sequences
from wattcast.plans.dataset import Prepared, prepare
from wattcast.schemas import FEATURES, TARGETS
from wattcast.session import run_location
from wattcast.sources import store

ALPHAS = (0.1, 0.5, 0.9)
# Each point network, and whether it reads sequences.
QUANTILE_NETWORK = NetSpec("mlp", 4 * len(ALPHAS), ALPHAS)
POINT_NETWORKS = {"mlp": (NetSpec("mlp", 4), False), "transformer": (NetSpec("encoder", 4), True)}


def _any_target() -> F.Column:
    return F.exists("targets", lambda y: y.isNotNull() & ~F.isnan(y))


def _flat_rows(prepared: Prepared, split: str) -> DataFrame:
    rows = usable(prepared.rows, split)
    if split != "test":
        rows = rows.where(_any_target())
    return rows.select(*KEY, F.col("features").alias("x"), F.col("targets").alias("y"))


def _sequence_inputs(rows: DataFrame, w: int = 24) -> DataFrame:
    """Sequence samples without a missing input, with the flat inputs ``x``."""
    samples = build_sequences(rows, w)
    ok = F.forall("inputs", lambda a: F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x)))
    return samples.where(ok).withColumn("x", F.flatten("inputs"))


def _sequence_rows(prepared: Prepared, split: str) -> DataFrame:
    samples = _sequence_inputs(prepared.rows.where(F.col("split") == split))
    if split != "test":
        samples = samples.where(F.forall("targets", lambda y: y.isNotNull() & ~F.isnan(y)))
    return samples.select(*KEY, "x", F.col("targets").alias("y"))


def save_network(spark: SparkSession, path: str, name: str, params: dict, prepared: Prepared,
                 history: list[dict]) -> None:
    """Weights (one row per array), scaling statistics and loss history under ``path``."""
    rows = [(k, list(v.shape), v.ravel().tolist()) for k, v in params.items()]
    spark.createDataFrame(rows, "name string, shape array<int>, values array<double>") \
        .write.mode("overwrite").parquet(f"{path}/weights")
    prepared.stats.write.mode("overwrite").parquet(f"{path}/scaler")
    history_rows(spark, name, history).write.mode("overwrite").parquet(f"{path}/history")


def load_weights(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return {r["name"]: np.array(r["values"]).reshape(r["shape"])
            for r in spark.read.parquet(f"{path}/weights").collect()}


def score_saved(prepared: Prepared, name: str, path: str) -> DataFrame:
    """Unscaled forecasts of a saved point network for every usable row (or sequence) of all splits."""
    spark = prepared.spark
    scaler = Scaler.from_stats(spark.read.parquet(f"{path}/scaler"), [*FEATURES, *TARGETS])
    spec, sequential = POINT_NETWORKS[name]
    rows = prepared.scaled_by(scaler)
    inputs = _sequence_inputs(rows) if sequential else usable(rows).withColumn("x", F.col("features"))
    key = [*KEY, "split"]
    outputs = predict(spark, inputs.select(*key, "x"), spec, load_weights(spark, path), key, spec.n_out)
    wide = outputs.select(*key, *[scaler.inverse_value(t, F.col(f"o{i}")).alias(t) for i, t in enumerate(TARGETS)])
    return long_predictions(wide, name, keep=["split"]).select("model", *key, "target", "prediction")


def history_rows(spark: SparkSession, name: str, history: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(name, h["epoch"], h["train_loss"], h["valid_loss"], h["improved"], h["best_epoch"])
         for h in history],
        "model string, epoch int, train_loss double, valid_loss double, improved boolean, "
        "best_epoch int")


def _unscaled(prepared: Prepared, outputs: DataFrame, n_groups: int) -> DataFrame:
    """Long rows (key, group, target, prediction) from scaled outputs o0..o{4g-1}, which are read once."""
    scaler = prepared.scaler
    cells = [F.struct(F.lit(g).alias("group"), F.lit(t).alias("target"),
                      scaler.inverse_value(t, F.col(f"o{g * len(TARGETS) + i}")).alias("prediction"))
             for g in range(n_groups) for i, t in enumerate(TARGETS)]
    return outputs.select(*KEY, F.inline(F.array(*cells)))


def _fit(spark: SparkSession, prepared: Prepared, root: str, name: str, spec: NetSpec, sequential: bool,
         settings: TrainSettings | None):
    """Train a network on prepared data and save it with its loss history."""
    rows = _sequence_rows if sequential else _flat_rows
    result = train(spark, rows(prepared, "train"), rows(prepared, "valid"), spec, KEY, settings)
    save_network(spark, f"{root}/model", name, result.params, prepared, result.history)
    return result


def _run(spark: SparkSession, tables_dir: str, name: str, spec: NetSpec, sequential: bool,
         settings: TrainSettings | None, location: str | None):
    root = (location or run_location(spark, name)).rstrip("/")
    prepared = prepare(spark, tables_dir, f"{root}/prepared")
    rows = _sequence_rows if sequential else _flat_rows
    result = _fit(spark, prepared, root, name, spec, sequential, settings)
    outputs = predict(spark, rows(prepared, "test"), spec, result.params, KEY, spec.n_out)
    return root, prepared, result, _unscaled(prepared, outputs, spec.n_out // 4)


def _point_job(spark, tables_dir, name, spec, sequential, settings, location):
    root, _, _, long = _run(spark, tables_dir, name, spec, sequential, settings, location)
    preds = long.select(F.lit(name).alias("model"), *KEY, "target",
                        F.lit(None).cast("double").alias("alpha"), "prediction")
    store.save_predictions(preds, f"{root}/predictions")
    return store.load_predictions(spark, f"{root}/predictions", [name]).drop("alpha")


def mlp_forecast(spark: SparkSession, tables_dir: str, settings: TrainSettings | None = None,
                 location: str | None = None) -> DataFrame:
    return _point_job(spark, tables_dir, "mlp", *POINT_NETWORKS["mlp"], settings, location)


def transformer_forecast(spark: SparkSession, tables_dir: str, settings: TrainSettings | None = None,
                         location: str | None = None) -> DataFrame:
    return _point_job(spark, tables_dir, "transformer", *POINT_NETWORKS["transformer"], settings, location)


def mlp_quantile_forecast(spark: SparkSession, tables_dir: str,
                          settings: TrainSettings | None = None,
                          location: str | None = None) -> DataFrame:
    name = "mlp_quantile"
    root, _, _, long = _run(spark, tables_dir, name, QUANTILE_NETWORK, False, settings, location)
    alpha = F.element_at(F.array(*[F.lit(a) for a in ALPHAS]), F.col("group") + 1)
    raw = long.select(F.lit(name).alias("model"), *KEY, "target", alpha.alias("alpha"), "prediction")
    # Stored, as the network would score the rows once more for each use.
    qt.rearrange(raw).write.mode("overwrite").parquet(f"{root}/arranged")
    arranged = spark.read.parquet(f"{root}/arranged")
    store.save_predictions(arranged.select("model", *KEY, "target", "alpha", "prediction"),
                           f"{root}/predictions")
    return arranged.select("model", *KEY, "target", "alpha", "prediction_raw", "prediction")


def training_history(spark: SparkSession, tables_dir: str, settings: TrainSettings | None = None,
                     location: str | None = None) -> DataFrame:
    """Per-epoch losses and stopping decisions of the three networks."""
    root = (location or run_location(spark, "training_history")).rstrip("/")
    prepared = prepare(spark, tables_dir, f"{root}/prepared")
    networks = {**POINT_NETWORKS, "mlp_quantile": (QUANTILE_NETWORK, False)}
    for name, (spec, sequential) in networks.items():
        _fit(spark, prepared, f"{root}/{name}", name, spec, sequential, settings)
    return spark.read.parquet(*[f"{root}/{name}/model/history" for name in networks])

"""Random forests (``models.forest``) and gradient-boosted trees from Spark MLlib, one model per target.

MLlib's boosting is single-target, so each target gets its own fit on
the rows where that target is present. The four fits are independent Spark
jobs and are submitted from a small thread pool, so they share the cluster
instead of queueing. MLlib bins continuous features (``maxBins``) and
grows trees level by level from distributed histograms. Its forests aren't used:
they shuffle a histogram of every node from every partition, which for deep trees
takes many times the space of the rows.

MLlib samples rows by partition, so the rows are laid out by their key in
partitions whose number follows from the row count: the same rows and seed give
the same trees on any number of cores. Every level of every tree runs a task for
each partition, and each task reports to the driver, so the number of partitions
grows with the square root of large row counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.models import forest
from wattcast.models.base import KEY, long_predictions, target_rows, usable
from wattcast.operators.scaling import Scaler
from wattcast.schemas import FEATURES, TARGETS
from wattcast.session import checkpoint_dir

BOOSTING_DEFAULTS = {"maxIter": 100, "stepSize": 0.05, "maxDepth": 5, "minInstancesPerNode": 10,
                     "seed": 42, "lossType": "squared"}
# Execution settings only (they do not change the fitted model's definition).
EXECUTION = {"cacheNodeIds": True, "maxMemoryInMB": 1024}
ROWS_PER_PARTITION = 16_384
# Up to this many partitions hold ROWS_PER_PARTITION rows; beyond, they grow in number and size alike.
FULL_PARTITIONS = 16


@dataclass
class TreeModel:
    """One fitted model per target index; a target without training rows has none and is predicted NULL."""

    kind: str
    models: dict[int, object]
    scaler: Scaler
    settings: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.kind

    def predict(self, rows: DataFrame, keep=()) -> DataFrame:
        if self.kind == "random_forest":
            ready = forest.predict(rows.sparkSession, self.models, usable(rows), keep)
        else:
            ready = usable(rows).select(*KEY, *keep, array_to_vector("features").alias("vec"))
        for t in range(len(TARGETS)):
            if t in self.models and self.kind == "random_forest":
                continue
            if t in self.models:
                ready = self.models[t].setFeaturesCol("vec").setPredictionCol(f"_p{t}").transform(ready)
            else:
                ready = ready.withColumn(f"_p{t}", F.lit(None).cast("double"))
        wide = ready.select(*KEY, *keep, *[
            self.scaler.inverse_value(target, F.col(f"_p{t}")).alias(target) for t, target in enumerate(TARGETS)])
        return long_predictions(wide, self.kind, keep=keep)

    def save(self, spark: SparkSession, path: str) -> None:
        """The trees of each target, and the scaling statistics they were fitted with."""
        for t, model in self.models.items():
            if self.kind == "random_forest":
                forest.save(spark, model, f"{path}/target={t}")
            else:
                model.write().overwrite().save(f"{path}/target={t}")
        body = {"kind": self.kind, "targets": sorted(self.models), "settings": self.settings,
                "scaler": self.scaler.to_dict()}
        spark.createDataFrame([(json.dumps(body),)], "model string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/about")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        body = json.loads(spark.read.parquet(f"{path}/about").first()["model"])

        def load(place):
            return forest.load(spark, place) if body["kind"] == "random_forest" else GBTRegressionModel.load(place)

        models = {t: load(f"{path}/target={t}") for t in body["targets"]}
        return cls(body["kind"], models, Scaler.from_dict(body["scaler"]), body["settings"])


def partitions(n_rows: int) -> int:
    """Number of partitions that a fit's rows are laid out in."""
    parts = math.ceil(n_rows / ROWS_PER_PARTITION)
    return min(parts, math.ceil(math.sqrt(parts * FULL_PARTITIONS)))


def fit(spark: SparkSession, prepared: DataFrame, scaler: Scaler, kind: str,
        settings: dict | None = None, targets: Sequence[int] = tuple(range(len(TARGETS)))) -> TreeModel:
    """Fits the given target numbers on the rows of split 'train'."""
    scaler = scaler.subset([*FEATURES, *TARGETS])
    if kind == "random_forest":
        return TreeModel(kind, forest.fit(spark, prepared, targets, settings), scaler, {**forest.DEFAULTS, **(settings or {})})
    params = {"checkpointInterval": 10, **BOOSTING_DEFAULTS, **(settings or {})}
    checkpoint_dir(spark)

    def one(t: int):
        rows = target_rows(prepared, t).select(*KEY, array_to_vector("features").alias("vec"), "label")
        n_rows = rows.count()
        if not n_rows:
            return t, None
        data = rows.repartition(partitions(n_rows), *KEY).sortWithinPartitions(*KEY).drop(*KEY)
        est = GBTRegressor(featuresCol="vec", labelCol="label", **EXECUTION, **params)
        return t, est.fit(data)

    with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
        models = {t: m for t, m in pool.map(one, targets) if m is not None}
    return TreeModel(kind, models, scaler, params)

"""Forecasters beat the training-mean forecast on the test year (targets with 100+ actuals)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattcast.plans import models, networks
from wattcast.plans.chain import Chain
from wattcast.plans.dataset import prepare
from wattcast.schemas import TARGETS

JOBS = {"linear": models.linear_forecast, "random_forest": models.forest_forecast,
        "gradient_boosting": models.boosted_forecast, "mlp": networks.mlp_forecast,
        "transformer": networks.transformer_forecast}


@pytest.fixture(scope="module")
def baseline(spark, mid_dir):
    prepared = prepare(spark, mid_dir)
    wide = prepared.wide.where(F.col("split") == "train")
    means = wide.agg(*[F.avg(t).alias(t) for t in TARGETS]).first().asDict()
    actuals = Chain(spark, mid_dir).actuals(2024).where(F.col("actual").isNotNull())
    return means, actuals


@pytest.mark.parametrize("name", sorted(JOBS))
def test_beats_training_mean(spark, mid_dir, baseline, name):
    means, actuals = baseline
    preds = JOBS[name](spark, mid_dir)
    pairs = preds.join(actuals, ["country_code", "hourly", "target"])
    mean_col = F.create_map(*[x for t in TARGETS for x in (F.lit(t), F.lit(means[t]))])
    scored = pairs.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("actual") - F.col("prediction")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("actual") - mean_col[F.col("target")]) ** 2)).alias("mean"))
    checked = 0
    for row in scored.collect():
        if row["n"] >= 100:
            checked += 1
            assert row["model"] < row["mean"], (name, row.asDict())
    assert checked > 0

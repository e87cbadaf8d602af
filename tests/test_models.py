"""Forecasters: least squares against NumPy, persistence, networks and quantile boosting."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import frame, ts
from wattcast.models import forest, linear, nn, quantile_boost, trainer, trees
from wattcast.operators.scaling import Scaler
from wattcast.plans import networks
from wattcast.plans.dataset import Prepared
from wattcast.schemas import FEATURES, TARGETS

PREPARED = ("country_code string, hourly timestamp, split string, features array<double>, "
            "targets array<double>")
IDENTITY = Scaler(tuple(FEATURES + TARGETS), tuple([0.0] * 16), tuple([1.0] * 16))


def prepared_rows(spark, x, y, split="train"):
    start = ts("2021-01-01 00:00")
    rows = [("Z1", start + dt.timedelta(hours=i), split, [float(v) for v in x[i]],
             [None if np.isnan(v) else float(v) for v in y[i]]) for i in range(len(x))]
    return frame(spark, rows, PREPARED)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(42)
    x = rng.normal(size=(100, 12))
    y = x @ rng.normal(size=(12, 4)) + rng.normal(size=4) + 0.1 * rng.normal(size=(100, 4))
    y[3, 2] = np.nan
    model = linear.fit(prepared_rows(spark, x, y), IDENTITY)
    for t in range(4):
        keep = ~np.isnan(y[:, t])
        design = np.column_stack([np.ones(keep.sum()), x[keep]])
        coef, *_ = np.linalg.lstsq(design, y[keep, t], rcond=None)
        assert math.isclose(model.intercept[t], coef[0], rel_tol=1e-7, abs_tol=1e-9)
        assert np.allclose(model.coef[t], coef[1:], rtol=1e-7, atol=1e-9)


def test_rank_deficient_design_gives_minimum_norm_fit(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 12))
    x[:, 0] = 0.5                      # a constant feature
    x[:, 1] = 2 * x[:, 2]              # a duplicated direction
    y = np.column_stack([x[:, 2] + 1, x[:, 3], x[:, 4], x[:, 5]])
    model = linear.fit(prepared_rows(spark, x, y), IDENTITY)
    xc = x - x.mean(0)
    expected = np.linalg.pinv(xc) @ (y[:, 0] - y[:, 0].mean())
    assert np.allclose(model.coef[0], expected, atol=1e-8)
    pred = model.predict(prepared_rows(spark, x[:5], y[:5], "test")).where("target = 'solar_generation'")
    got = sorted(r["prediction"] for r in pred.collect())
    assert np.allclose(got, sorted(y[:5, 0]), atol=1e-8)


def test_linear_model_round_trip(spark, tmp_path):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(100, 12)), rng.normal(size=(100, 4))
    model = linear.fit(prepared_rows(spark, x, y), IDENTITY)
    model.save(spark, str(tmp_path / "m"))
    again = linear.LinearModel.load(spark.newSession(), str(tmp_path / "m"))
    test = prepared_rows(spark, x[:10], y[:10], "test")
    a = {(r["hourly"], r["target"]): r["prediction"] for r in model.predict(test).collect()}
    b = {(r["hourly"], r["target"]): r["prediction"] for r in again.predict(test).collect()}
    assert a == b and len(a) == 40


def test_early_stopping_rule():
    out = trainer.early_stopping([1.0, 0.5, 0.49995, 0.6], patience=2, min_delta=1e-4)
    assert len(out) == 4 and out[-1]["best_epoch"] == 2
    assert [r["improved"] for r in out] == [True, True, False, False]


@pytest.mark.parametrize("net,width", [(nn.MLP(n_out=4), 12), (nn.Encoder(n_out=4, seq_len=4), 48)])
def test_gradients_match_finite_differences(net, width):
    rng = np.random.default_rng(0)
    params = net.init(rng)
    x, y = rng.normal(size=(5, width)), rng.normal(size=(5, 4))
    mask = np.ones_like(y, dtype=bool)

    def loss(p):
        out, cache = net.forward(p, x, np.random.default_rng(9))
        value, dout = nn.masked_mse(out, y, mask)
        return value, cache, dout

    _, cache, dout = loss(params)
    grads = net.backward(params, cache, dout)
    for name in params:
        for idx in list(np.ndindex(params[name].shape))[:4]:
            plus = {k: v.copy() for k, v in params.items()}
            minus = {k: v.copy() for k, v in params.items()}
            plus[name][idx] += 1e-6
            minus[name][idx] -= 1e-6
            numeric = (loss(plus)[0] - loss(minus)[0]) / 2e-6
            assert math.isclose(numeric, grads[name][idx], rel_tol=1e-4, abs_tol=1e-7)


def test_parameter_counts():
    assert nn.flatten(nn.MLP(n_out=4).init(np.random.default_rng(0))).size == 17668
    assert nn.flatten(nn.Encoder(n_out=4).init(np.random.default_rng(0))).size == 51076


def test_network_learns_and_repeats(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 12))
    y = np.column_stack([x[:, 0], x[:, 1] * 0.5, -x[:, 2], x[:, 3] + x[:, 4]])
    key = ["country_code", "hourly"]
    rows = prepared_rows(spark, x, y).select(*key, F.col("features").alias("x"), F.col("targets").alias("y"))
    cut = F.lit(ts("2021-01-01 00:00") + dt.timedelta(hours=500))
    train_rows, valid_rows = rows.where(F.col("hourly") < cut), rows.where(F.col("hourly") >= cut)
    settings = trainer.TrainSettings(epochs=8, patience=3, rows_per_partition=200)
    spec = trainer.NetSpec("mlp", 4)
    first = trainer.train(spark, train_rows, valid_rows, spec, key, settings)
    second = trainer.train(spark, train_rows, valid_rows, spec, key, settings)
    assert first.history[-1]["valid_loss"] < first.history[0]["valid_loss"]
    assert [h["valid_loss"] for h in first.history] == [h["valid_loss"] for h in second.history]


def test_a_task_goes_on_from_one_shard_to_the_next(spark, monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(800, 12))
    rows = prepared_rows(spark, x, x[:, :4]).select("country_code", "hourly", F.col("features").alias("x"), F.col("targets").alias("y"))
    settings, losses = trainer.TrainSettings(epochs=2, batch_size=10, rows_per_partition=50), []
    for tasks in (100, 1):
        monkeypatch.setattr(trainer, "LEARNERS", tasks)
        fit = trainer.train(spark, rows, rows, trainer.NetSpec("mlp", 4), ["country_code", "hourly"], settings)
        losses.append(fit.history[-1]["valid_loss"])
    assert losses[1] < 0.5 * losses[0]


@pytest.mark.parametrize("net,width", [(nn.MLP(), 12), (nn.Encoder(seq_len=4), 48)])
def test_networks_keep_single_precision(net, width):
    params = {k: v.astype(np.float32) for k, v in net.init(np.random.default_rng(0)).items()}
    out, cache = net.forward(params, np.ones((5, width), np.float32), np.random.default_rng(1))
    _, dout = nn.masked_mse(out, np.zeros_like(out), np.ones_like(out, dtype=bool))
    assert {a.dtype for a in (out, dout, *net.backward(params, cache, dout).values())} == {np.dtype(np.float32)}


def test_quantile_boosting_is_calibrated_on_its_training_rows(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(800, 12))
    y = np.column_stack([x[:, 0] + rng.normal(size=800)] * 4)
    rows = prepared_rows(spark, x, y)
    model = quantile_boost.fit(spark, rows, (0.1, 0.5, 0.9), n_trees=15, learning_rate=0.3)
    pred = quantile_boost.predict(spark, model, rows).where("t = 0")
    truth = rows.select("country_code", "hourly", F.get("targets", 0).alias("y"))
    joined = pred.join(truth, ["country_code", "hourly"])
    cover = {r["alpha"]: r["f"] for r in joined.groupBy("alpha").agg(
        F.avg((F.col("y") <= F.col("scaled")).cast("double")).alias("f")).collect()}
    for a in (0.1, 0.5, 0.9):
        assert abs(cover[a] - a) < 0.1


def test_positional_expression_matches_the_table(spark):
    from wattcast.functions.calendar import positional_encoding
    for width in (6, 5):
        got = np.array(spark.range(1).select(positional_encoding(4, width).alias("p")).first()["p"])
        assert np.allclose(got, nn.positional_table(4, width), atol=1e-12)


def test_partitions_of_tree_fits_grow_slower_than_the_rows():
    size = trees.ROWS_PER_PARTITION
    assert [trees.partitions(n) for n in (1, size + 1, 16 * size, 64 * size, 400 * size)] == [1, 2, 16, 32, 80]


def test_encoder_holds_no_array_of_each_positions_width():
    net = nn.Encoder()
    _, cache = net.forward(net.init(np.random.default_rng(0)), np.ones((8, net.seq_len * net.n_in)), np.random.default_rng(1))
    arrays = [a for a in cache.values() if isinstance(a, np.ndarray)]
    assert max(a.size for a in arrays) == 8 * net.seq_len * net.n_in


def test_shards_hold_the_same_rows_in_any_number_of_tasks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = prepared_rows(spark, rng.normal(size=(500, 12)), rng.normal(size=(500, 4)))
    rows = rows.select("country_code", "hourly", F.col("features").alias("x"), F.col("targets").alias("y"))
    found = []
    for tasks in (100, 2):
        monkeypatch.setattr(trainer, "TASKS", tasks)
        shards, parts = trainer.layout(rows, ["country_code", "hourly"], trainer.TrainSettings(rows_per_partition=50))
        found.append((parts, sorted(tuple(r) for r in shards.collect())))
        shards.unpersist()
    assert [parts for parts, _ in found] == [10, 2] and found[0][1] == found[1][1]
    assert sum(r[2] for r in found[0][1]) == 500


def test_forest_is_the_same_for_any_partitions_and_after_reloading(spark, tmp_path):
    rng = np.random.default_rng(13)
    x, y = rng.normal(size=(400, 12)), rng.normal(size=(400, 4))
    y[:, 2] = np.nan                   # a target without training rows
    rows, settings = prepared_rows(spark, x, y), {"numTrees": 5, "maxDepth": 4}
    one = trees.fit(spark, rows.coalesce(1), IDENTITY, "random_forest", settings)
    many = trees.fit(spark, rows.repartition(7), IDENTITY, "random_forest", settings)
    one.save(spark, str(tmp_path / "forest"))
    again = trees.TreeModel.load(spark, str(tmp_path / "forest"))
    a, b, c = ({(r["hourly"], r["target"]): r["prediction"] for r in m.predict(rows).collect()} for m in (one, many, again))
    assert len(a) == 1600 and a == c
    for key, value in a.items():
        assert (value is None) == (key[1] == TARGETS[2])
        assert value == b[key] or math.isclose(value, b[key], abs_tol=1e-9)


def test_features_take_the_statistics_of_a_saved_model(spark):
    here, there = Scaler(("a", "b"), (1.0, 2.0), (2.0, 4.0)), Scaler(("a", "b"), (0.0, 10.0), (1.0, 5.0))
    scaled = spark.range(1).select(here.rescale(F.array(F.lit(1.5), F.lit(-1.0)), there).alias("x")).first()["x"]
    assert np.allclose(scaled, [4.0, -2.4])


def test_forest_is_the_same_whether_or_not_a_node_fits_one_task(spark):
    rng = np.random.default_rng(21)
    x = rng.normal(size=(900, 12))
    y = np.column_stack([x[:, 0] + x[:, 1] ** 2, np.sign(x[:, 2]), np.full(900, 0.3), x[:, 3] * x[:, 4]])
    rows, settings = prepared_rows(spark, x, y), {"numTrees": 12, "maxDepth": 7}
    whole, parts = (forest.fit(spark, rows, range(4), settings, local_rows=n) for n in (10_000, 150))
    bins = forest.binned(x, whole[0].edges)
    for t in range(4):
        a, b = (np.mean([tree.predict(bins) for tree in found[t].trees], 0) for found in (whole, parts))
        assert len(parts[t].trees) == 12 and np.allclose(a, b, atol=1e-6)
        assert np.mean((a - y[:, t]) ** 2) < 0.35 * np.var(y[:, t]) + 1e-12
    assert all(len(tree.feature) == 1 for tree in whole[2].trees)  # equal labels give a single leaf


def test_tree_keeps_to_its_depth_and_leaf_size():
    rng = np.random.default_rng(22)
    bins, y = rng.integers(0, 32, (12, 3000)).astype(np.uint8), rng.normal(size=3000)
    tree = forest.grow(bins, y, np.ones(3000, np.uint8), 4, 32, forest.DEFAULTS | {"minInstancesPerNode": 40}, rng)
    means, sizes = np.unique(tree.predict(bins), return_counts=True)
    assert 8 < len(means) <= 16 and sizes.min() >= 40 and math.isclose(means @ sizes / 3000, y.mean(), abs_tol=1e-6)


def test_rows_shuffled_for_a_forest_do_not_grow_with_its_nodes(spark, monkeypatch):
    rng = np.random.default_rng(23)
    rows, sent = prepared_rows(spark, rng.normal(size=(600, 12)), rng.normal(size=(600, 4))), []
    grow_below = forest._grow_below
    monkeypatch.setattr(forest, "_grow_below", lambda shards, fit, ready: sent.append(len(ready)) or grow_below(shards, fit, ready))
    nodes = [sum(len(t.feature) for t in forest.fit(spark, rows, [0], {"numTrees": 3, "maxDepth": d})[0].trees) for d in (1, 8)]
    assert nodes[1] > 10 * nodes[0] and sent == [3, 3]


def test_quantile_boosting_sends_one_histogram_from_each_task(spark, monkeypatch):
    rng = np.random.default_rng(24)
    x, y = rng.normal(size=(700, 12)), rng.normal(size=(700, 4))
    y[::3, 1] = np.nan
    rows, sent, found = prepared_rows(spark, x, y), [], []
    total = quantile_boost._total
    monkeypatch.setattr(quantile_boost, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(quantile_boost, "_total", lambda h, parts, size: sent.append((h.count(), parts)) or total(h, parts, size))
    for fan_in in (32, 2):             # added up by the driver alone, or by tasks first
        monkeypatch.setattr(quantile_boost, "FAN_IN", fan_in)
        found.append(quantile_boost.fit(spark, rows, (0.5,), n_trees=1, max_depth=2).trees[0])
    assert sent == [(7, 7)] * 4
    assert (found[0].feature == found[1].feature).all() and (found[0].feature[:, 1] >= 0).all()


def test_tree_fits_without_training_rows(spark):
    rows = prepared_rows(spark, np.ones((3, 12)), np.ones((3, 4)), "test")
    assert forest.fit(spark, rows, range(4)) == {}
    model = quantile_boost.fit(spark, rows, (0.5,), n_trees=1)
    assert {r["scaled"] for r in quantile_boost.predict(spark, model, rows).collect()} == {0.0}


def test_a_network_scores_its_rows_once(spark):
    def passes(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")

    rng = np.random.default_rng(25)
    rows = prepared_rows(spark, rng.normal(size=(6, 12)), rng.normal(size=(6, 4)))
    spec = networks.QUANTILE_NETWORK
    outputs = trainer.predict(spark, rows.withColumn("x", F.col("features")), spec, spec.network().init(rng), networks.KEY, spec.n_out)
    long = networks._unscaled(Prepared(spark, "", IDENTITY), outputs, 3)
    assert passes(long) == 1
    wide = {r["hourly"]: r for r in outputs.collect()}
    cells = long.collect()
    assert len(cells) == 72
    assert all(r["prediction"] == wide[r["hourly"]][f"o{4 * r['group'] + TARGETS.index(r['target'])}"] for r in cells)


def test_quantile_forecasts_are_stored_before_they_are_used_twice(spark, tmp_path, small_dir):
    settings = trainer.TrainSettings(epochs=1)
    forecasts = networks.mlp_quantile_forecast(spark, small_dir, settings, str(tmp_path / "run"))
    assert "MapInArrow" not in forecasts._jdf.queryExecution().optimizedPlan().toString()
    assert forecasts.count() == spark.read.parquet(str(tmp_path / "run" / "predictions")).count() > 0

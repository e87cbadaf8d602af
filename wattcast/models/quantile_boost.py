"""Gradient-boosted quantile regression on Spark (Friedman, 2001).

MLlib's boosting has no quantile loss, so this is a histogram tree learner
written with the DataFrame API. One independent model is grown per
(target, alpha); all of them advance together, one round at a time:

1. start every model at the alpha-quantile of its target;
2. each round, the negative gradient of the pinball loss is alpha where the
   actual exceeds the current forecast and alpha - 1 elsewhere; a depth-limited
   squared-error tree is fitted to it level by level: every task builds one
   (model, node, feature, bin) histogram of gradient sums and counts with NumPy
   (``mapInArrow``), tasks add up those of others where there are many, and the
   driver picks each node's best split (at least ``min_rows_per_leaf`` rows on
   each side);
3. each leaf's value is the alpha-quantile of the residuals in that leaf
   (``percentile_approx``), and the forecast moves by the learning rate times
   the leaf value.

Features are binned once at training-set quantiles, and the rows of a shard are kept
packed in one row, so a round converts no single rows. Only histograms, split
tables and leaf values reach the driver. The per-row state is re-derived each
round and checkpointed every few rounds in the shared checkpoint folder, so
lineage stays short and lost partitions recompute cheaply; trees fitted since the
last write are applied on the fly inside each task.
"""

from __future__ import annotations

import logging
import math
import time
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.models.base import KEY, N_FEATURES, usable
from wattcast.models.trainer import FAN_IN, TrainSettings, layout, ship_package
from wattcast.schemas import TARGETS
from wattcast.session import checkpoint_dir

DEFAULTS = {"n_trees": 100, "learning_rate": 0.05, "max_depth": 5, "min_rows_per_leaf": 10,
            "max_bins": 32, "seed": 42}
STATE = "shard int, n int, x binary, y binary, f binary"
HISTOGRAM = "part int, sums binary"
MATERIALIZE_EVERY = 5
ROWS_PER_SHARD = 8192
log = logging.getLogger(__name__)


@dataclass
class Tree:
    """Split table indexed by node id (root 1, children 2k and 2k+1) and leaf values per model."""

    feature: np.ndarray   # (models, nodes) feature index or -1 for a leaf
    threshold: np.ndarray  # (models, nodes) bin: left when bin <= threshold
    value: np.ndarray      # (models, nodes) leaf values


@dataclass
class QuantileBoostModel:
    alphas: tuple[float, ...]
    edges: list[np.ndarray]
    base: np.ndarray                   # (models,)
    learning_rate: float
    max_depth: int
    trees: list[Tree] = field(default_factory=list)

    @property
    def n_models(self) -> int:
        return len(TARGETS) * len(self.alphas)


def _bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(edges[j], x[:, j], side="left") for j in range(x.shape[1])], 1)


def _leaves(tree_feature, tree_threshold, pair_bins, models, max_depth):
    """Leaf node id of each (row, model) pair; ``pair_bins`` holds each pair's feature bins."""
    node = np.ones(len(models), dtype=np.int64)
    for _ in range(max_depth):
        f = tree_feature[models, node]
        go = np.nonzero(f >= 0)[0]
        if go.size == 0:
            break
        b = pair_bins[go, f[go]]
        node[go] = 2 * node[go] + (b > tree_threshold[models[go], node[go]])
    return node


def list_array(matrix: np.ndarray) -> pa.ListArray:
    """An Arrow list column (Spark ``array<double>``) from the rows of a matrix."""
    n, k = matrix.shape
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(matrix, dtype=float).ravel()))


def _packed(shard: int, bins: np.ndarray, y: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "n": pa.array([len(y)], pa.int32()),
                                       "x": [bins.astype(np.int16).tobytes()], "y": [y.tobytes()], "f": [f.tobytes()]})


def _read(batches, trees, lr, depth):
    """Each shard's number, bins (features by rows), targets, and forecasts of every model after ``trees``."""
    for batch in batches:
        for shard, n, x, y, f in zip(*batch.columns, strict=True):
            bins = np.frombuffer(x.as_buffer(), np.int16).reshape(-1, n.as_py())
            y, f = (np.frombuffer(a.as_buffer()).reshape(n.as_py(), -1) for a in (y, f))
            if trees:
                f = f.copy()
                for tree in trees:
                    for m in range(f.shape[1]):
                        f[:, m] += lr * tree.value[m, _reached(tree.feature[m], tree.threshold[m], bins, depth)]
            yield shard.as_py(), bins, y, f


def _reached(feature: np.ndarray, threshold: np.ndarray, bins: np.ndarray, depth: int) -> np.ndarray:
    """Node of one model's tree that each row has reached."""
    rows = np.arange(bins.shape[1])
    node = np.ones(len(rows), dtype=np.int64)
    for _ in range(depth):
        f = feature[node]
        node = np.where(f >= 0, 2 * node + (bins[f, rows] > threshold[node]), node)
    return node


def _add_histograms(batches):
    """One histogram from those of a partition, added in the order of their parts."""
    part, total = None, None
    for batch in batches:
        for p, sums in zip(*batch.columns, strict=True):
            found = np.frombuffer(sums.as_buffer())
            part, total = (p.as_py(), found) if total is None else (part, total + found)
    if total is not None:
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "sums": [total.tobytes()]})


def _total(histograms: DataFrame, parts: int, size: int) -> np.ndarray:
    """The sum over all tasks' histograms; at most ``FAN_IN`` of them reach the driver."""
    while parts > FAN_IN:
        parts = math.ceil(parts / FAN_IN)
        histograms = histograms.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_add_histograms, HISTOGRAM)
    found = histograms.toArrow().sort_by("part")
    return sum((np.frombuffer(v.as_buffer()) for v in found.column("sums")), np.zeros(size))


def fit(spark: SparkSession, prepared: DataFrame, alphas=(0.1, 0.5, 0.9), **settings) -> QuantileBoostModel:
    """Fit one quantile model per (target, alpha) on the training rows of ``prepared``."""
    opts = {**DEFAULTS, **settings}
    ship_package(spark)
    checkpoint_dir(spark)
    alphas = tuple(float(a) for a in alphas)
    n_alpha, n_models = len(alphas), len(TARGETS) * len(alphas)
    depth, lr, min_leaf = opts["max_depth"], opts["learning_rate"], opts["min_rows_per_leaf"]
    n_nodes = 2 ** (depth + 1)
    train = usable(prepared, "train").select(F.posexplode("targets").alias("t", "y"), F.col("features").alias("x"))
    train = train.where(F.col("y").isNotNull() & ~F.isnan("y"))

    probs = [i / opts["max_bins"] for i in range(1, opts["max_bins"])]
    qs = train.select(*[F.get("x", j).alias(f"x{j}") for j in range(N_FEATURES)]).agg(
        *[F.percentile_approx(f"x{j}", probs, 10000).alias(f"q{j}") for j in range(N_FEATURES)]).first()
    edges = [np.unique(np.array(qs[f"q{j}"] or [], dtype=float)) for j in range(N_FEATURES)]
    base_rows = train.groupBy("t").agg(F.percentile_approx("y", list(alphas), 10000).alias("q")).collect()
    base = np.zeros(n_models)
    for r in base_rows:
        base[r["t"] * n_alpha:(r["t"] + 1) * n_alpha] = r["q"]
    model = QuantileBoostModel(alphas, edges, base, lr, depth)

    edges_bc = spark.sparkContext.broadcast(edges)
    rows = usable(prepared, "train").select(*KEY, F.col("features").alias("x"), F.col("targets").alias("y"))
    shards, parts = layout(rows, KEY, TrainSettings(rows_per_partition=ROWS_PER_SHARD))

    def start(batches):
        for batch in batches:
            for shard, _, n, x, y in zip(*batch.columns, strict=True):
                x, y = (np.frombuffer(a.as_buffer()).reshape(n.as_py(), -1) for a in (x, y))
                yield _packed(shard.as_py(), _bins(x, edges_bc.value).T, y, np.tile(base, (len(y), 1)))

    state = shards.mapInArrow(start, STATE).persist(StorageLevel.MEMORY_AND_DISK)
    state.count()
    shards.unpersist()
    alpha_arr = np.array(alphas)
    n_bins = max(len(e) for e in edges) + 1
    pending: list[Tree] = []

    for round_no in range(1, opts["n_trees"] + 1):
        started = time.time()
        feature = -np.ones((n_models, n_nodes), dtype=np.int64)
        threshold = np.zeros((n_models, n_nodes), dtype=np.int64)
        pending_bc = spark.sparkContext.broadcast(list(pending))
        for level in range(depth):
            split_bc = spark.sparkContext.broadcast((feature, threshold))

            def hist(batches, split_bc=split_bc, level=level, pending_bc=pending_bc):
                feat, thr = split_bc.value
                width = 2 ** level
                part, sums = None, np.zeros((2, n_models, width, N_FEATURES, n_bins))
                for shard, bins, y, f in _read(batches, pending_bc.value, lr, depth):
                    part = shard if part is None else part
                    for m in range(n_models):
                        actual, node = y[:, m // n_alpha], _reached(feat[m], thr[m], bins, level)
                        live = np.flatnonzero(~np.isnan(actual) & (node >= width))
                        a = alpha_arr[m % n_alpha]
                        g = np.where(actual[live] > f[live, m], a, a - 1.0)
                        local = (node[live] - width) * n_bins
                        for j in range(N_FEATURES):
                            at = local + bins[j, live]
                            sums[0, m, :, j] += np.bincount(at, g, width * n_bins).reshape(width, n_bins)
                            sums[1, m, :, j] += np.bincount(at, minlength=width * n_bins).reshape(width, n_bins)
                if part is not None:
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "sums": [sums.tobytes()]})

            size = 2 * n_models * 2 ** level * N_FEATURES * n_bins
            gsum, cnt = _total(state.mapInArrow(hist, HISTOGRAM), parts, size).reshape(2, -1)
            split_bc.unpersist()
            _choose_splits(gsum, cnt, feature, threshold, n_models, 2 ** level, n_bins, min_leaf)
            if (feature[:, 2 ** level:] < 0).all():
                break
        split_bc = spark.sparkContext.broadcast((feature, threshold))

        def residuals(batches, split_bc=split_bc, pending_bc=pending_bc):
            feat, thr = split_bc.value
            for _, bins, y, f in _read(batches, pending_bc.value, lr, depth):
                for m in range(n_models):
                    known = np.flatnonzero(~np.isnan(y[:, m // n_alpha]))
                    node = _reached(feat[m], thr[m], bins, depth)[known]
                    yield pa.RecordBatch.from_pydict({
                        "model": np.full(len(known), m, np.int32), "leaf": node.astype(np.int32),
                        "r": y[known, m // n_alpha] - f[known, m]})

        leaf_tbl = (state.mapInArrow(residuals, "model int, leaf int, r double")
                         .groupBy("model", "leaf")
                         .agg(F.percentile_approx("r", list(alphas), 10000).alias("q")).toArrow())
        split_bc.unpersist()
        pending_bc.unpersist()
        value = np.zeros((n_models, n_nodes))
        leaf_model = leaf_tbl.column("model").to_numpy()
        leaf_id = leaf_tbl.column("leaf").to_numpy()
        leaf_q = np.array(leaf_tbl.column("q").combine_chunks().flatten().to_numpy()).reshape(-1, n_alpha)
        value[leaf_model, leaf_id] = leaf_q[np.arange(len(leaf_model)), leaf_model % n_alpha]
        tree = Tree(feature, threshold, value)
        model.trees.append(tree)
        pending.append(tree)
        if len(pending) >= MATERIALIZE_EVERY or round_no == opts["n_trees"]:
            state = _materialize(spark, state, pending, depth, lr)
            pending = []
        log.info("quantile boosting round %d took %.2fs", round_no, time.time() - started)
    state.unpersist()
    return model


def _choose_splits(gsum, cnt, feature, threshold, n_models, width, n_bins, min_leaf):
    """Best squared-error split per (model, node) of one level, written into the split table."""
    gsum = gsum.reshape(n_models, width, N_FEATURES, n_bins)
    cnt = cnt.reshape(n_models, width, N_FEATURES, n_bins)
    left_g, left_n = np.cumsum(gsum, -1), np.cumsum(cnt, -1)
    tot_g, tot_n = left_g[..., -1:], left_n[..., -1:]
    right_g, right_n = tot_g - left_g, tot_n - left_n
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left_g ** 2 / left_n + right_g ** 2 / right_n - tot_g ** 2 / tot_n)
    gain = np.where((left_n >= min_leaf) & (right_n >= min_leaf), gain, -np.inf)
    flat = gain.reshape(n_models, width, -1)
    best = flat.argmax(-1)
    best_gain = np.take_along_axis(flat, best[..., None], -1)[..., 0]
    split = np.isfinite(best_gain) & (best_gain > 1e-12)
    m_idx, k_idx = np.nonzero(split)
    feature[m_idx, width + k_idx] = best[m_idx, k_idx] // n_bins
    threshold[m_idx, width + k_idx] = best[m_idx, k_idx] % n_bins


def _materialize(spark, state, trees, depth, lr):
    """Write the forecasts after ``trees`` into a new, checkpointed state."""
    step_bc = spark.sparkContext.broadcast(list(trees))

    def update(batches):
        for shard, bins, y, f in _read(batches, step_bc.value, lr, depth):
            yield _packed(shard, bins, y, f)

    new_state = state.mapInArrow(update, STATE).checkpoint(eager=True)
    new_state = new_state.persist(StorageLevel.MEMORY_AND_DISK)
    new_state.count()
    state.unpersist()
    step_bc.unpersist()
    return new_state


def predict(spark: SparkSession, model: QuantileBoostModel, rows: DataFrame) -> DataFrame:
    """Raw (un-rearranged) scaled predictions: one row per (key, target index, alpha)."""
    ship_package(spark)
    n_alpha = len(model.alphas)
    packed = spark.sparkContext.broadcast(model)
    ready = usable(rows).select(*KEY, "features")

    def run(batches):
        m = packed.value
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = np.array(rb.column("features").flatten().to_numpy(zero_copy_only=False)).reshape(-1, N_FEATURES)
            bins = _bins(x, m.edges)
            n = len(x)
            out = np.tile(m.base, (n, 1))
            rows = np.repeat(np.arange(n), m.n_models)
            models = np.tile(np.arange(m.n_models), n)
            for tree in m.trees:
                node = _leaves(tree.feature, tree.threshold, bins[rows], models, m.max_depth)
                out[rows, models] += m.learning_rate * tree.value[models, node]
            yield pa.RecordBatch.from_pydict({
                **{k: rb.column(k) for k in KEY},
                "out": list_array(out)})

    key_types = {f.name: f.dataType.simpleString() for f in ready.schema.fields}
    schema = ", ".join([f"{k} {key_types[k]}" for k in KEY] + ["out array<double>"])
    scored = ready.mapInArrow(run, schema)
    alphas = F.array(*[F.lit(a) for a in model.alphas])
    return scored.select(*KEY, F.posexplode("out").alias("m", "scaled")).select(
        *KEY, (F.col("m") / n_alpha).cast("int").alias("t"),
        F.element_at(alphas, F.pmod("m", F.lit(n_alpha)) + 1).alias("alpha"), "scaled")


def save(spark: SparkSession, model: QuantileBoostModel, prepared, path: str) -> None:
    """Edges, base values and every round's split table and leaf values, plus the scaler."""
    meta = [(list(model.alphas), [e.tolist() for e in model.edges], model.base.tolist(),
             model.learning_rate, model.max_depth)]
    spark.createDataFrame(meta, "alphas array<double>, edges array<array<double>>, base array<double>, "
                                "learning_rate double, max_depth int") \
        .write.mode("overwrite").parquet(f"{path}/meta")
    trees = [(i, t.feature.ravel().tolist(), t.threshold.ravel().tolist(), t.value.ravel().tolist())
             for i, t in enumerate(model.trees)]
    spark.createDataFrame(trees, "round int, feature array<long>, threshold array<long>, "
                                 "value array<double>").write.mode("overwrite").parquet(f"{path}/trees")
    prepared.stats.write.mode("overwrite").parquet(f"{path}/scaler")


def load(spark: SparkSession, path: str) -> QuantileBoostModel:
    meta = spark.read.parquet(f"{path}/meta").first()
    model = QuantileBoostModel(tuple(meta["alphas"]), [np.array(e) for e in meta["edges"]],
                               np.array(meta["base"]), meta["learning_rate"], meta["max_depth"])
    n_nodes = 2 ** (model.max_depth + 1)
    for r in sorted(spark.read.parquet(f"{path}/trees").collect(), key=lambda r: r["round"]):
        shape = (model.n_models, n_nodes)
        model.trees.append(Tree(np.array(r["feature"]).reshape(shape), np.array(r["threshold"]).reshape(shape),
                                np.array(r["value"]).reshape(shape)))
    return model

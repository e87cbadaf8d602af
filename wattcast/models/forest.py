"""Random forest regression on Spark (Breiman, 2001), one forest per target.

Every tree is grown on its own bootstrap sample, level by level, from histograms
of binned features. The work is dealt out in two steps:

1. a node with more than ``LOCAL_ROWS`` sampled rows is split from histograms
   that all tasks add up;
2. below such nodes, the rows of a node are brought together and one task grows
   the rest of the tree there. Trees are dealt in groups: a group's task gets each row
   once, with the number of times that every tree of the group has drawn it.

So what is shuffled follows from the rows and the number of groups, not from the
number of nodes, which in deep trees is as large as that of the rows. Samples are
drawn by shards that follow from the row keys: the same rows and seed give the
same forest on any number of cores. The fitted trees reach the driver; their
size is limited by the depth.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.models.base import KEY, N_FEATURES, usable
from wattcast.models.trainer import TrainSettings, layout, ship_package

DEFAULTS = {"numTrees": 100, "maxDepth": 15, "minInstancesPerNode": 10, "seed": 42, "featureSubsetStrategy": "all",
            "maxBins": 32, "minInfoGain": 0.0, "subsamplingRate": 1.0}
# Sampled rows of a node up to which one task grows the tree below it.
LOCAL_ROWS = 1_000_000
# Trees whose rows one task receives together.
GROUP = 10
ROWS_PER_SHARD = 16_384
# Features tried at a split, by the name of the strategy.
SUBSETS = {"all": N_FEATURES, "auto": math.ceil(N_FEATURES / 3), "onethird": math.ceil(N_FEATURES / 3),
           "sqrt": math.ceil(math.sqrt(N_FEATURES)), "log2": math.ceil(math.log2(N_FEATURES))}
NODES = (("feature", np.int8), ("cut", np.uint8), ("left", np.int32), ("value", np.float32))
TREES = "target int, tree int, place int, " + ", ".join(f"{name} binary" for name, _ in NODES)


@dataclass
class Tree:
    """Nodes from the root on: feature (-1: leaf), last bin of the left side, left child (the right one follows), mean."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Mean of the leaf of each column of ``bins`` (features by rows)."""
        at = np.zeros(bins.shape[1], np.int64)
        rows = np.arange(len(at))
        while len(rows := rows[self.feature[at[rows]] >= 0]):
            node = at[rows]
            at[rows] = self.left[node] + (bins[self.feature[node], rows] > self.cut[node])
        return self.value[at]


@dataclass
class Forest:
    edges: list[np.ndarray]
    trees: list[Tree]


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin of each value, features by rows."""
    return np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)]).astype(np.uint8)


def tried(strategy: str) -> int:
    """Number of features tried at each split: a named strategy, a number or a share of them."""
    if strategy in SUBSETS:
        return SUBSETS[strategy]
    value = float(strategy)
    return min(N_FEATURES, int(value) if value >= 1 and "." not in str(strategy) else math.ceil(value * N_FEATURES))


def _splits(histogram, nodes: int, opts: dict, rng) -> tuple[np.ndarray, ...]:
    """Best split of each node: feature (-1: none), last bin on the left, sampled rows left and right.

    ``histogram(j)`` gives the sampled rows and label sums by node and bin of feature ``j``.
    """
    feature, cut, best = np.full(nodes, -1), np.zeros(nodes, np.int64), np.zeros(nodes)
    sides, each, k = np.zeros((2, nodes)), np.arange(nodes), tried(opts["featureSubsetStrategy"])
    chosen = rng.random((nodes, N_FEATURES)).argsort(1) < k if k < N_FEATURES else None
    for j in range(N_FEATURES):
        n, s = (np.cumsum(h, 1) for h in histogram(j))
        total_n, total_s = n[:, -1:], s[:, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = s ** 2 / n + (total_s - s) ** 2 / (total_n - n) - total_s ** 2 / total_n
        gain[(n < opts["minInstancesPerNode"]) | (total_n - n < opts["minInstancesPerNode"])] = -np.inf
        at = gain.argmax(1)
        found = gain[each, at]
        # Rounding alone must not split a node of equal labels.
        least = np.maximum(1e-10 * (1 + (total_s ** 2 / total_n)[:, 0]), opts["minInfoGain"] * total_n[:, 0])
        better = (found > best) & (found > least)
        if chosen is not None:
            better &= chosen[:, j]
        feature[better], cut[better], best[better] = j, at[better], found[better]
        left = n[each, at]
        sides[:, better] = np.stack([left, total_n[:, 0] - left])[:, better]
    return feature, cut, *sides


def grow(bins: np.ndarray, y: np.ndarray, w: np.ndarray, levels: int, n_bins: int, opts: dict, rng) -> Tree:
    """The tree of the rows in ``bins`` (features by rows), each drawn ``w`` times."""
    parts, first, live = [], 0, 1
    at, w, wy = np.zeros(len(y), np.int64), w.astype(float), w * y
    for level in range(levels + 1):
        value = np.bincount(at, wy, live) / np.bincount(at, w, live)

        def histogram(j):
            place = at * n_bins + bins[j]
            return (np.bincount(place, v, live * n_bins).reshape(live, n_bins) for v in (w, wy))

        feature, cut = _splits(histogram, live, opts, rng)[:2] if level < levels else (np.full(live, -1), np.zeros(live))
        split = feature >= 0
        child = 2 * (np.cumsum(split) - 1)
        first += live
        parts.append((feature, cut, np.where(split, first + child, 0), value))
        if not split.any():
            break
        keep = np.flatnonzero(split[at])
        if len(keep) < len(at):
            bins, at, w, wy = bins[:, keep], at[keep], w[keep], wy[keep]
        at = child[at] + (bins[feature[at], np.arange(len(at))] > cut[at])
        live = 2 * int(split.sum())
    return Tree(*[np.concatenate(p).astype(kind) for p, (_, kind) in zip(zip(*parts, strict=True), NODES, strict=True)])


def _joined(top: dict[int, tuple[int, int]], below: dict[int, Tree]) -> Tree:
    """One tree from the splits ``top`` (by place: root 1, children 2k and 2k+1) and the trees grown below them."""
    places = sorted([*top, *below])
    index, size = {p: i for i, p in enumerate(places)}, len(places)
    heads, tails = [], []
    for p in places:
        if p in top:
            heads.append((*top[p], index[2 * p], 0.0))
            continue
        # The root takes its place among the top nodes; the others follow all of these.
        t = below[p]
        left = np.where(t.feature >= 0, t.left + size - 1, 0)
        heads.append((t.feature[0], t.cut[0], left[0], t.value[0]))
        tails.append((t.feature[1:], t.cut[1:], left[1:], t.value[1:]))
        size += len(left) - 1
    return Tree(*[np.concatenate([np.array(h), *t]).astype(kind) for h, t, (_, kind) in zip(
        zip(*heads, strict=True), zip(*tails, strict=True), NODES, strict=True)])


class _Fit:
    """What the tasks of one fit share: settings, bins and the splits made so far."""

    def __init__(self, edges, targets: Sequence[int], opts: dict):
        self.edges, self.targets, self.opts = edges, list(targets), opts
        self.n_bins = max(len(e) for e in edges) + 1
        # Splits by target, tree and place, and the places whose rows are still to be split.
        self.top: dict[tuple[int, int], dict[int, tuple[int, int]]] = {
            (t, k): {} for t in self.targets for k in range(opts["numTrees"])}

    def shards(self, batches):
        """(shard, target, bins, labels) of the rows that have the target."""
        for batch in batches:
            for shard, _, n, x, y in zip(*batch.columns, strict=True):
                x, y = (np.frombuffer(a.as_buffer()).reshape(n.as_py(), -1) for a in (x, y))
                bins = binned(x, self.edges)
                for t in self.targets:
                    known = np.flatnonzero(~np.isnan(y[:, t]))
                    if len(known):
                        yield shard.as_py(), t, bins[:, known], y[known, t]

    def drawn(self, shard: int, t: int, k: int, n: int) -> np.ndarray:
        """How often tree ``k`` draws each of the shard's rows; a single tree takes every row once."""
        rate = self.opts["subsamplingRate"]
        if self.opts["numTrees"] == 1 and rate == 1:
            return np.ones(n, np.uint8)
        return np.random.default_rng([self.opts["seed"], shard, t, k]).poisson(rate, n).astype(np.uint8)

    def places(self, t: int, k: int, bins: np.ndarray) -> np.ndarray:
        """The place that each row has reached in a tree."""
        at = np.ones(bins.shape[1], np.int64)
        for place, (feature, cut) in sorted(self.top[t, k].items()):
            here = at == place
            at[here] = 2 * place + (bins[feature, here] > cut)
        return at


def _split_large(shards: DataFrame, fit: _Fit, large: list[tuple[int, int, int]]) -> list:
    """Splits the nodes (target, tree, place) in ``large`` from histograms over all rows."""
    number = {key: i for i, key in enumerate(large)}
    shape = (N_FEATURES, 2, fit.n_bins)

    def histograms(batches):
        sums, part = {}, None
        for shard, t, bins, y in fit.shards(batches):
            part = shard if part is None else part
            for k in range(fit.opts["numTrees"]):
                w, at = fit.drawn(shard, t, k, len(y)).astype(float), fit.places(t, k, bins)
                for place in np.unique(at):
                    if (i := number.get((t, k, int(place)))) is not None:
                        here = at == place
                        found = np.stack([[np.bincount(b[here], v[here], fit.n_bins) for v in (w, w * y)] for b in bins])
                        sums[i] = sums[i] + found if i in sums else found
        for i, found in sums.items():
            yield pa.RecordBatch.from_pydict({"node": pa.array([i], pa.int32()), "part": pa.array([part], pa.int32()), "sums": [found.tobytes()]})

    def choose(batches):
        def best(i, total):
            rng = np.random.default_rng([fit.opts["seed"], *large[i]])
            found = [float(v[0]) for v in _splits(lambda j: total[j][:, None], 1, fit.opts, rng)]
            return pa.RecordBatch.from_pydict({k: [v] for k, v in zip(("node", "feature", "cut", "left", "right"), (float(i), *found), strict=True)})

        current, total = None, None
        for batch in batches:
            for i, sums in zip(batch.column("node").to_pylist(), batch.column("sums"), strict=True):
                found = np.frombuffer(sums.as_buffer()).reshape(shape)
                if i != current and current is not None:
                    yield best(current, total)
                current, total = i, found if i != current else total + found
        if current is not None:
            yield best(current, total)

    tasks = min(len(large), 64)
    sums = shards.mapInArrow(histograms, "node int, part int, sums binary")
    sums = sums.repartition(tasks, "node").sortWithinPartitions("node", "part")
    return sums.mapInArrow(choose, "node double, feature double, cut double, left double, right double").collect()


def fit(spark: SparkSession, prepared: DataFrame, targets: Sequence[int], settings: dict | None = None,
        local_rows: int = LOCAL_ROWS) -> dict[int, Forest]:
    """A forest for each given target number that has training rows."""
    if unknown := set(settings or {}) - set(DEFAULTS):
        raise ValueError(f"unknown settings for a random forest: {sorted(unknown)}")
    opts = {**DEFAULTS, **(settings or {})}
    if not 2 <= opts["maxBins"] <= 256:
        raise ValueError(f"maxBins must be from 2 to 256, not {opts['maxBins']}")
    ship_package(spark)
    rows = usable(prepared, "train").select(*KEY, F.col("features").alias("x"), F.col("targets").alias("y"))
    probs = [i / opts["maxBins"] for i in range(1, opts["maxBins"])]
    y = {t: F.get("y", t) for t in targets}
    found = rows.agg(*[F.percentile_approx(F.get("x", j), probs, 10000).alias(f"q{j}") for j in range(N_FEATURES)],
                     *[F.count_if(c.isNotNull() & ~F.isnan(c)).alias(f"n{t}") for t, c in y.items()]).first()
    sizes = {t: found[f"n{t}"] for t in targets if found[f"n{t}"]}
    if not sizes:
        return {}
    edges = [np.unique(np.array(found[f"q{j}"], dtype=float)) for j in range(N_FEATURES)]
    work = _Fit(edges, sizes, opts)
    shards, _ = layout(rows, KEY, TrainSettings(rows_per_partition=ROWS_PER_SHARD))
    try:
        # Places where a single task goes on, and those that are still too large for one.
        ready, large = [], [(t, k, 1) for t, k in work.top]
        size = {key: sizes[key[0]] * opts["subsamplingRate"] for key in large}
        while large:
            fits = {key for key in large if size[key] <= local_rows or key[2] >= 2 ** opts["maxDepth"]}
            ready += [key for key in large if key in fits]
            large = [key for key in large if key not in fits]
            after = []
            for r in _split_large(shards, work, large) if large else []:
                t, k, place = large[int(r["node"])]
                if r["feature"] < 0:
                    ready.append((t, k, place))
                    continue
                work.top[t, k][place] = int(r["feature"]), int(r["cut"])
                for side, n in ((2 * place, r["left"]), (2 * place + 1, r["right"])):
                    size[t, k, side] = n
                    after.append((t, k, side))
            large = sorted(after)
        grown = _grow_below(shards, work, ready)
    finally:
        shards.unpersist()
    return {t: Forest(edges, [_joined(work.top[t, k], grown[t, k]) for k in range(opts["numTrees"])]) for t in sizes}


def _grow_below(shards: DataFrame, fit: _Fit, ready: list[tuple[int, int, int]]) -> dict[tuple[int, int], dict[int, Tree]]:
    """Brings the rows of the places in ``ready`` together, by groups of trees, and grows the trees there."""
    opts = fit.opts
    units = sorted({(t, k // GROUP, place) for t, k, place in ready})
    number, wanted = {u: i for i, u in enumerate(units)}, set(ready)

    def deal(batches):
        for shard, t, bins, y in fit.shards(batches):
            for first in range(0, opts["numTrees"], GROUP):
                trees = range(first, min(first + GROUP, opts["numTrees"]))
                drawn = np.stack([fit.drawn(shard, t, k, len(y)) for k in trees])
                at = np.stack([fit.places(t, k, bins) for k in trees])
                for place in np.unique(at):
                    w = np.where(at == place, drawn, 0).astype(np.uint8)
                    rows = np.flatnonzero((at == place).any(0))
                    yield pa.RecordBatch.from_pydict({
                        "unit": pa.array([number[t, first // GROUP, int(place)]], pa.int32()), "shard": pa.array([shard], pa.int32()),
                        "n": pa.array([len(rows)], pa.int32()), "x": [bins[:, rows].tobytes()], "y": [y[rows].tobytes()], "w": [w[:, rows].tobytes()]})

    def grown(batches):
        unit, parts = None, []
        for batch in batches:
            for i, _, n, x, y, w in zip(*batch.columns, strict=True):
                unit, n = i.as_py(), n.as_py()
                parts.append((np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, n), np.frombuffer(y.as_buffer()),
                              np.frombuffer(w.as_buffer(), np.uint8).reshape(-1, n)))
        if unit is None:
            return
        t, group, place = units[unit]
        bins, y, w = (np.concatenate(p, axis=-1) for p in zip(*parts, strict=True))
        parts.clear()
        for k, times in enumerate(w, group * GROUP):
            if (t, k, place) in wanted:
                if not times.any():  # so few rows that the tree has drawn none
                    times = np.ones_like(times)
                rows = np.flatnonzero(times)
                levels = opts["maxDepth"] + 1 - place.bit_length()
                rng = np.random.default_rng([opts["seed"], t, k, place])
                tree = grow(bins[:, rows], y[rows], times[rows], levels, fit.n_bins, opts, rng)
                yield pa.RecordBatch.from_pydict({
                    **{c: pa.array([v], pa.int32()) for c, v in (("target", t), ("tree", k), ("place", place))},
                    **{c: [getattr(tree, c).tobytes()] for c, _ in NODES}})

    dealt = shards.mapInArrow(deal, "unit int, shard int, n int, x binary, y binary, w binary")
    # One unit to a task.
    dealt = dealt.repartitionById(len(units), F.col("unit")).sortWithinPartitions("shard")
    out: dict[tuple[int, int], dict[int, Tree]] = {(t, k): {} for t, k, _ in ready}
    for target, tree, place, *nodes in zip(*dealt.mapInArrow(grown, TREES).toArrow().columns, strict=True):
        out[target.as_py(), tree.as_py()][place.as_py()] = _tree(nodes)
    return out


def _tree(nodes) -> Tree:
    return Tree(*[np.frombuffer(v.as_buffer(), kind) for v, (_, kind) in zip(nodes, NODES, strict=True)])


def predict(spark: SparkSession, forests: dict[int, Forest], rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``rows`` (key, ``keep`` and features) with the scaled forecast of target ``t`` in column ``_p<t>``."""
    ship_package(spark)
    shared = {t: spark.sparkContext.broadcast(f) for t, f in forests.items()}
    ready = rows.select(*KEY, *keep, "features")

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                out = {}
                for t, forest in shared.items():
                    bins = binned(x, forest.value.edges)
                    out[f"_p{t}"] = sum(tree.predict(bins).astype(float) for tree in forest.value.trees) / len(forest.value.trees)
                yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in (*KEY, *keep)}, **out})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in ready.schema.fields if f.name != "features"]
    return ready.mapInArrow(run, ", ".join([*fields, *[f"_p{t} double" for t in shared]]))


def save(spark: SparkSession, forest: Forest, path: str) -> None:
    """Bin edges, and one row per tree."""
    spark.createDataFrame([([e.tolist() for e in forest.edges],)], "edges array<array<double>>").coalesce(1) \
        .write.mode("overwrite").parquet(f"{path}/edges")
    table = pa.table({"tree": pa.array(range(len(forest.trees)), pa.int32()),
                      **{c: pa.array([getattr(t, c).tobytes() for t in forest.trees], pa.binary()) for c, _ in NODES}})
    spark.createDataFrame(table).write.mode("overwrite").parquet(f"{path}/trees")


def load(spark: SparkSession, path: str) -> Forest:
    edges = [np.array(e) for e in spark.read.parquet(f"{path}/edges").first()["edges"]]
    table = spark.read.parquet(f"{path}/trees").toArrow().sort_by("tree")
    return Forest(edges, [_tree(nodes) for _, *nodes in zip(*table.select(["tree", *[c for c, _ in NODES]]).columns, strict=True)])

"""Data-parallel training of the NumPy networks on Spark.

Each epoch is one Spark job over the training rows: the current weights and
Adam moments are broadcast, every task does its own run of seeded, shuffled
mini-batch Adam on its share of the rows, and the tasks' weights, moments and
losses are averaged, weighted by row counts (federated averaging, McMahan et al.
2017). The averages are built on the executors, a bounded number of results to a
task, so one row of state reaches the driver however many shards there are.

A shard holds about ``rows_per_partition`` rows at any data size and is kept as
one packed row in single precision, which bounds a task's memory and saves
converting the rows again in each epoch. When there are many shards, a task
trains on several, each time going on from the weights that it has reached. So an
epoch over more rows takes more steps, and fewer epochs are needed. The layout
follows from the row count and the row keys alone: the same rows give the same
model on any number of cores.

Validation rides along: in each epoch's job the validation shards score
the incoming weights (dropout off), which are the previous epoch's result, so
an epoch costs one job. Early stopping:
an epoch improves when its validation loss is below the best so far minus
``min_delta``; training stops after ``patience`` epochs in a row without
improvement, and the weights of the last improving epoch are kept.
"""

from __future__ import annotations

import math
import os
import tempfile
import zipfile
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.models import nn

_SHIPPED: set[str] = set()
STATE_SCHEMA = ("part long, n long, loss_sum double, steps long, valid_n long, valid_loss double, "
                "theta binary, m binary, v binary")
# Weights and moments, summed over rows in a state row; empty where no row was trained on.
VECTORS = ("theta", "m", "v")
# Task results that one task adds up.
FAN_IN = 32
# Shards are spread over this many tasks, or up to twice as many.
TASKS = 128
# The same for networks, where a task's steps follow one another: fewer tasks learn more in an epoch.
LEARNERS = 32
SHARD_SCHEMA = "shard int, valid boolean, n int, x binary, y binary"


def ship_package(spark: SparkSession) -> None:
    """Make the ``wattcast`` package importable on executors (once per application)."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # The archive is the driver's own copy; Spark ships it to every executor.
    target = os.path.join(tempfile.mkdtemp(prefix="wattcast-pkg-"), "wattcast.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


@dataclass
class NetSpec:
    kind: str                      # "mlp" or "encoder"
    n_out: int = 4
    alphas: tuple[float, ...] = ()  # quantile levels; empty for a point network
    dropout: float = 0.2

    def network(self):
        return nn.make_network(self.kind, self.n_out, self.dropout)

    def loss(self, out, y, mask):
        if self.alphas:
            return nn.masked_pinball(out, y, mask, self.alphas)
        return nn.masked_mse(out, y, mask)


@dataclass
class TrainSettings:
    epochs: int = 100
    batch_size: int = 256
    lr: float = 1e-3
    patience: int = 10
    min_delta: float = 1e-4
    seed: int = 0
    rows_per_partition: int = 4096


@dataclass
class TrainResult:
    params: dict[str, np.ndarray]
    history: list[dict] = field(default_factory=list)


def _matrix(column: pa.Array, n: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(n, -1)


def _pack(valid: bool, kind: type):
    """Turns rows sorted by shard into one row per shard."""
    def packed(shard: int, parts: list) -> pa.RecordBatch:
        x, y = (np.vstack(p) for p in zip(*parts, strict=True))
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "valid": [valid], "n": pa.array([len(x)], pa.int32()),
            "x": [x.tobytes()], "y": [y.tobytes()]})

    def run(batches):
        current, parts = None, []
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            starts = np.flatnonzero(np.diff(shards, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(shards)], strict=True):
                if shards[start] != current and parts:
                    yield packed(current, parts)
                    parts = []
                current, rows = int(shards[start]), batch.slice(start, end - start)
                parts.append(tuple(_matrix(rows.column(c), end - start, kind) for c in "xy"))
        if parts:
            yield packed(current, parts)
    return run


def _state_row(row: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {k: [v.tobytes() if isinstance(v, np.ndarray) else v] for k, v in row.items()})


def _added(total: dict | None, row: dict) -> dict:
    """The sums of two states; weights and moments are None where no row was trained on."""
    if total is None:
        return row
    return {k: total[k] if k == "part" or row[k] is None else row[k] if total[k] is None else total[k] + row[k]
            for k in total}


def _epoch_task(spec: NetSpec, shapes, state_bc, epoch: int, settings: TrainSettings):
    """Training shards run an epoch of Adam, one going on from another; validation shards score the incoming weights."""
    def score(theta, net, x, y) -> float:
        params, total = nn.unflatten(theta, shapes), 0.0
        for start in range(0, len(x), 4096):
            out, _ = net.forward(params, x[start:start + 4096], None)
            yb = y[start:start + 4096]
            loss, _ = spec.loss(out, yb, ~np.isnan(yb))
            total += float(loss * len(yb))
        return total

    def adam(theta, m, v, t, net, shard, x, y):
        rng = np.random.default_rng([settings.seed, epoch, shard])
        order = rng.permutation(len(x))
        loss_sum = 0.0
        for start in range(0, len(x), settings.batch_size):
            idx = order[start:start + settings.batch_size]
            xb, yb = x[idx], y[idx]
            params = nn.unflatten(theta, shapes)
            out, cache = net.forward(params, xb, rng)
            loss, dout = spec.loss(out, yb, ~np.isnan(yb))
            grad = nn.flatten(net.backward(params, cache, dout))
            t += 1
            theta, m, v = nn.adam_step(theta, grad, m, v, t, settings.lr)
            loss_sum += float(loss * len(idx))
        return (theta, m, v, t), loss_sum

    def run(batches):
        state, net = state_bc.value, spec.network()
        incoming = [state[k].astype(np.float32) for k in VECTORS]
        reached = (*incoming, state["t"])
        row = {"part": None, "n": 0, "loss_sum": 0.0, "steps": 0, "valid_n": 0, "valid_loss": 0.0}
        for batch in batches:
            for shard, valid, n, x, y in zip(*batch.columns, strict=True):
                n, shard = n.as_py(), shard.as_py()
                x, y = (np.frombuffer(a.as_buffer(), np.float32).reshape(n, -1) for a in (x, y))
                if row["part"] is None:
                    row["part"] = shard
                if not valid.as_py():
                    reached, loss_sum = adam(*reached, net, shard, x, y)
                    row["n"] += n
                    row["loss_sum"] += loss_sum
                elif state["evaluate"]:
                    row["valid_n"] += n
                    row["valid_loss"] += score(incoming[0], net, x, y)
        if row["part"] is not None:
            n, (*vectors, t) = row["n"], reached
            row["steps"] = n * (t - state["t"])
            yield _state_row(row | {k: n * a.astype(float) if n else b"" for k, a in zip(VECTORS, vectors, strict=True)})
    return run


def _sum_states(batches):
    """The sums of a partition's state rows, added in the order of their parts."""
    total = None
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            total = _added(total, row | {k: np.frombuffer(row[k]) if row[k] else None for k in VECTORS})
    if total is not None:
        yield _state_row({k: b"" if v is None else v for k, v in total.items()})


def combined(states: DataFrame, parts: int) -> dict:
    """One row with the sums over the states of all ``parts`` tasks."""
    while parts > 1:
        parts = math.ceil(parts / FAN_IN)
        states = states.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_sum_states, STATE_SCHEMA)
    return states.collect()[0].asDict()


def layout(rows: DataFrame, key: list[str], settings: TrainSettings, valid: bool = False, kind: type = float,
           spread: int | None = None) -> tuple[DataFrame, int]:
    """Fixed, repeatable shards (hash of the key, sorted within), kept in memory and disk, and the number of tasks."""
    shards = max(1, math.ceil(rows.count() / settings.rows_per_partition))
    each = max(1, shards // (spread or TASKS))
    tasks = math.ceil(shards / each)
    dealt = rows.select(*key, "x", "y", F.pmod(F.hash(*key), F.lit(shards)).alias("shard"))
    dealt = dealt.repartitionById(tasks, F.floor(F.col("shard") / each).cast("int")).sortWithinPartitions("shard", *key)
    return dealt.select("shard", "x", "y").mapInArrow(_pack(valid, kind), SHARD_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK), tasks


def train(spark: SparkSession, train_rows: DataFrame, valid_rows: DataFrame, spec: NetSpec,
          key: list[str], settings: TrainSettings | None = None) -> TrainResult:
    """Train with early stopping; ``*_rows`` carry ``x`` (flat inputs) and ``y`` (targets)."""
    settings = settings or TrainSettings()
    ship_package(spark)
    if train_rows.isEmpty():
        raise ValueError("no training rows")
    train_p, n_train = layout(train_rows, key, settings, kind=np.float32, spread=LEARNERS)
    valid_p, n_valid = layout(valid_rows, key, settings, valid=True, kind=np.float32, spread=LEARNERS)
    both = train_p.unionByName(valid_p)
    net = spec.network()
    shapes = net.init(np.random.default_rng(settings.seed))
    theta = nn.flatten(shapes)
    m, v, t = np.zeros_like(theta), np.zeros_like(theta), 0
    stopper, best_theta = EarlyStopping(settings.patience, settings.min_delta), theta.copy()
    history: list[dict] = []
    pending = None  # (epoch, train loss, weights) waiting for their validation loss

    def settle(valid_loss):
        nonlocal best_theta
        epoch_no, train_loss, weights = pending
        improved = stopper.update(valid_loss if valid_loss is not None else train_loss)
        if improved:
            best_theta = weights
        history.append({"epoch": epoch_no, "train_loss": float(train_loss),
                        "valid_loss": None if valid_loss is None else float(valid_loss),
                        "improved": bool(improved), "best_epoch": stopper.best_epoch})

    def run(epoch: int) -> dict:
        bc = spark.sparkContext.broadcast({"theta": theta, "m": m, "v": v, "t": t, "evaluate": pending is not None})
        try:
            return combined(both.mapInArrow(_epoch_task(spec, shapes, bc, epoch, settings), STATE_SCHEMA),
                            n_train + n_valid)
        finally:
            bc.unpersist()

    try:
        # One job more than epochs: the last one only scores the last epoch's weights.
        for epoch in range(1, settings.epochs + 2):
            sums = run(epoch)
            if pending is not None:
                settle(sums["valid_loss"] / sums["valid_n"] if sums["valid_n"] else None)
                pending = None
            if stopper.should_stop or epoch > settings.epochs:
                break
            theta, m, v = (np.frombuffer(sums[k]) / sums["n"] for k in VECTORS)
            t += round(sums["steps"] / sums["n"])
            pending = (epoch, sums["loss_sum"] / sums["n"], theta.copy())
    finally:
        train_p.unpersist()
        valid_p.unpersist()
    return TrainResult(nn.unflatten(best_theta, shapes), history)


class EarlyStopping:
    """An epoch improves when its loss is below the best so far minus ``min_delta``;
    stop after ``patience`` epochs in a row without improvement."""

    def __init__(self, patience: int, min_delta: float):
        self.patience, self.min_delta = patience, min_delta
        self.best, self.best_epoch, self.epoch, self.waited = math.inf, 0, 0, 0

    def update(self, loss: float) -> bool:
        self.epoch += 1
        improved = loss < self.best - self.min_delta
        if improved:
            self.best, self.best_epoch, self.waited = loss, self.epoch, 0
        else:
            self.waited += 1
        return improved

    @property
    def should_stop(self) -> bool:
        return self.waited >= self.patience


def early_stopping(valid_losses, patience: int, min_delta: float) -> list[dict]:
    """The stopping decisions for a given sequence of validation losses."""
    stopper, out = EarlyStopping(patience, min_delta), []
    for loss in valid_losses:
        improved = stopper.update(loss)
        out.append({"epoch": stopper.epoch, "valid_loss": loss, "improved": improved,
                    "best_epoch": stopper.best_epoch})
        if stopper.should_stop:
            break
    return out


def predict(spark: SparkSession, rows: DataFrame, spec: NetSpec, params, key: list[str],
            n_out: int) -> DataFrame:
    """Scaled network outputs for ``rows`` (columns ``key`` and ``x``), dropout off."""
    ship_package(spark)
    theta = nn.flatten(params)
    shapes = {k: v for k, v in params.items()}
    bc = spark.sparkContext.broadcast(theta)
    key_fields = [f for f in rows.schema.fields if f.name in key]
    out_schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in key_fields]
                           + ["out array<double>"])

    def run(batches):
        net = spec.network()
        p = nn.unflatten(bc.value, shapes)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = rb.column("x").flatten().to_numpy(zero_copy_only=False).reshape(rb.num_rows, -1)
            out, _ = net.forward(p, x.astype(float), None)
            cols = {k: rb.column(k) for k in key}
            cols["out"] = pa.array(list(out), type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict(cols)

    return rows.select(*key, "x").mapInArrow(run, out_schema).select(
        *key, *[F.get("out", i).alias(f"o{i}") for i in range(n_out)])

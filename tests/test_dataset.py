"""Scaling statistics, scaling round trips and sliding-window sequences."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import frame, ts
from wattcast.operators import scaling
from wattcast.operators.sequences import number_rows, sequences


def test_population_deviation_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = {r["column"]: r for r in scaling.fit(df, ["a", "b"]).collect()}
    assert stats["a"]["mean"] == 2.0 and math.isclose(stats["a"]["scale"], math.sqrt(2 / 3))
    assert stats["b"]["mean"] == 5.0 and stats["b"]["scale"] == 1.0


def test_scaling_uses_training_rows_only_and_round_trips(spark):
    rng = random.Random(42)
    train = [(i, "train", [rng.uniform(0, 100) for _ in range(3)]) for i in range(100)]
    test = [(100 + i, "test", [rng.uniform(50, 150) for _ in range(3)]) for i in range(20)]
    df = spark.createDataFrame(train + test, "id int, split string, v array<double>")
    wide = df.select("id", "split", *[F.get("v", i).alias(f"c{i}") for i in range(3)])
    scaler = scaling.Scaler.from_stats(scaling.fit(wide.where("split = 'train'"), ["c0", "c1", "c2"]),
                                       ["c0", "c1", "c2"])
    scaled = df.select("id", "split", "v", scaler.transform(F.col("v")).alias("z"))
    back = scaled.select("v", scaler.inverse(F.col("z")).alias("back")).collect()
    assert all(math.isclose(a, b, rel_tol=1e-12) for r in back for a, b in zip(r["v"], r["back"]))
    z = scaled.where("split = 'train'").select(F.get("z", 0).alias("z0"))
    agg = z.agg(F.avg("z0").alias("m"), F.stddev_pop("z0").alias("s")).first()
    assert abs(agg["m"]) < 1e-9 and math.isclose(agg["s"], 1.0, rel_tol=1e-9)
    test_mean = scaled.where("split = 'test'").select(F.avg(F.get("z", 0))).first()[0]
    assert test_mean > 0.5


def _rows(spark, groups):
    rows = []
    for zone, hours in groups.items():
        for i, h in enumerate(hours):
            rows.append((zone, "train", h, [float(i + 1), None], [float(i + 1)]))
    return frame(spark, rows, "country_code string, split string, hourly timestamp, "
                              "features array<double>, targets array<double>")


def test_window_of_previous_rows(spark):
    hours = [ts("2024-01-01 00:00") + dt.timedelta(hours=i) for i in range(5)]
    out = sequences(_rows(spark, {"Z1": hours}), w=2).orderBy("hourly").collect()
    assert [[x[0] for x in r["inputs"]] for r in out] == [[1.0, 2.0], [2.0, 3.0], [3.0, 4.0]]
    assert [r["targets"][0] for r in out] == [3.0, 4.0, 5.0]
    assert out[0]["inputs"][0][1] is None


@pytest.mark.parametrize("chunk", [3, 5, 64])
def test_chunked_windows_equal_a_plain_window(spark, chunk):
    rng = random.Random(7)
    groups = {}
    for zone in ("A", "B", "C"):
        start = ts("2020-01-01 00:00") + dt.timedelta(hours=rng.randrange(100))
        hours, t = [], start
        for _ in range(rng.randrange(5, 60)):
            t += dt.timedelta(hours=rng.choice([1, 1, 1, 5, 2000]))  # gaps, including long ones
            hours.append(t)
        groups[zone] = hours
    rows = _rows(spark, groups)
    got = {(r["country_code"], r["hourly"]): [x[0] for x in r["inputs"]]
           for r in sequences(rows, w=3, chunk_rows=chunk).collect()}
    expected = {}
    for zone, hours in groups.items():
        for i in range(3, len(hours)):
            expected[(zone, hours[i].replace(tzinfo=None))] = [float(i - 2), float(i - 1), float(i)]
    assert got == expected


def test_positions_count_rows_not_hours(spark):
    hours = [ts("2024-01-01 00:00"), ts("2024-03-01 00:00"), ts("2024-03-01 01:00")]
    out = number_rows(_rows(spark, {"Z1": hours}), block_hours=24).orderBy("hourly").collect()
    assert [r["position"] for r in out] == [1, 2, 3]


def test_contiguous_sequences_leave_out_gaps(spark):
    hours = [0, 1, 2, 3, 7, 8, 9, 10]
    rows = spark.createDataFrame([("Z1", "train", ts("2024-01-01 00:00") + dt.timedelta(hours=h), [float(h)]) for h in hours],
                                 "country_code string, split string, hourly timestamp, features array<double>")
    found = sequences(rows, 2, chunk_rows=3, contiguous=True).collect()
    assert sorted((r.hourly.hour, [x[0] for x in r.inputs]) for r in found) == [
        (2, [0.0, 1.0]), (3, [1.0, 2.0]), (9, [7.0, 8.0]), (10, [8.0, 9.0])]

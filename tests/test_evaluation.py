"""Scores, losses, quantile diagnostics and the ledger rules on hand-computed cases."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.helpers import frame, ts
from wattcast import schemas
from wattcast.operators import constraints as cons
from wattcast.operators import metrics as met
from wattcast.operators import quantiles as qt
from wattcast.sources import ledger as led

PAIRS = "model string, country_code string, hourly timestamp, target string, actual double, prediction double"


def pairs(spark, values, model="m", target="solar_generation"):
    return frame(spark, [(model, "Z1", ts(f"2024-01-01 {i:02d}:00"), target, a, p)
                         for i, (a, p) in enumerate(values)], PAIRS)


def test_perfect_forecast_scores(spark):
    rows = pairs(spark, [(v, v) for v in (1.0, 2.0, 3.0, 4.0)])
    r = met.scores(rows).first()
    assert (r["rmse"], r["mae"], r["r2"], r["n"]) == (0.0, 0.0, 1.0, 4)
    assert [x["residual"] for x in met.residuals(rows).collect()] == [0.0] * 4


def test_offset_forecast_scores(spark):
    rows = pairs(spark, [(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)])
    r = met.scores(rows).first()
    assert math.isclose(r["rmse"], 10) and math.isclose(r["mae"], 10) and math.isclose(r["r2"], -149)
    assert {x["residual"] for x in met.residuals(rows).collect()} == {-10.0}


def test_r2_constant_actual_and_single_pair(spark):
    assert met.scores(pairs(spark, [(5.0, 5.0), (5.0, 5.0)])).first()["r2"] == 1.0
    assert met.scores(pairs(spark, [(5.0, 4.0), (5.0, 5.0)])).first()["r2"] == 0.0
    assert met.scores(pairs(spark, [(5.0, 4.0)])).first()["r2"] is None


def test_null_actuals_are_left_out(spark):
    r = met.scores(pairs(spark, [(1.0, 1.0), (None, 7.0)])).first()
    assert r["n"] == 1 and r["rmse"] == 0.0


def test_pinball_loss(spark):
    rows = frame(spark, [("q", "Z1", ts("2024-01-01 00:00"), "t", 0.9, 10.0, 8.0)],
                 "model string, country_code string, hourly timestamp, target string, alpha double, "
                 "actual double, prediction double")
    assert math.isclose(met.pinball_loss(rows).first()["pinball"], 1.8)
    over = rows.withColumn("prediction", F.lit(12.0))
    assert math.isclose(met.pinball_loss(over).first()["pinball"], 0.2)


def quantile_rows(spark, values, alphas=(0.1, 0.5, 0.9)):
    return frame(spark, [("q", "Z1", ts("2024-01-01 00:00"), "t", a, v) for a, v in zip(alphas, values)],
                 schemas.MODEL_PREDICTIONS)


def test_crossing_and_rearrangement(spark):
    rows = quantile_rows(spark, [5.0, 3.0, 4.0])
    assert qt.crossing(rows).first()["crossing_detected"]
    out = qt.rearrange(rows).orderBy("alpha").collect()
    assert [r["prediction"] for r in out] == [3.0, 4.0, 5.0]
    assert [r["prediction_raw"] for r in out] == [5.0, 3.0, 4.0]
    again = qt.rearrange(qt.rearrange(rows).drop("prediction_raw")).orderBy("alpha").collect()
    assert [r["prediction"] for r in again] == [3.0, 4.0, 5.0]


def test_ordered_quantiles_do_not_cross_but_nulls_and_gaps_do(spark):
    assert not qt.crossing(quantile_rows(spark, [1.0, 2.0, 3.0])).first()["crossing_detected"]
    assert qt.crossing(quantile_rows(spark, [1.0, None, 3.0])).first()["crossing_detected"]
    full = quantile_rows(spark, [1.0, 2.0, 3.0])
    gap = frame(spark, [("q", "Z1", ts("2024-01-01 01:00"), "t", 0.1, 1.0)], schemas.MODEL_PREDICTIONS)
    r = qt.crossing(full.unionByName(gap)).first()
    assert (r["n_groups"], r["n_crossing"]) == (2, 1)
    nulls_last = qt.rearrange(quantile_rows(spark, [None, 2.0, 1.0])).orderBy("alpha").collect()
    assert [r["prediction"] for r in nulls_last] == [1.0, 2.0, None]


def ledger_rows(spark, rows):
    """rows of (time, zone, model, solar, off, on, q10, q50, q90, situation)."""
    return frame(spark, [(ts(t), z, m, *rest) for t, z, m, *rest in rows], schemas.FORECAST_LEDGER)


def test_constraint_rules(spark):
    rows = ledger_rows(spark, [
        ("2024-01-01 00:00", "Z1", "m", 1.0, 1.0, 1.0, 5.0, None, 1.0, None),   # NULL check passes
        ("2024-01-01 01:00", "Z1", "m", 1.0, 1.0, 1.0, 5.0, 1.0, None, None),   # 5 <= 1 fails
        ("2024-01-01 02:30", "Z1", "m", None, 1.0, 1.0, None, None, None, None),
    ])
    got = sorted((r["time_stamp"].hour, r["rule"]) for r in cons.constraint_violations(rows).collect())
    assert got == [(1, "quantile_order"), (2, "on_the_hour"), (2, "solar_not_null")]


def test_ledger_batches_all_or_nothing(spark, tmp_path):
    # Forecast rows and run descriptions made up for the test.
    rows = ledger_rows(spark, [
        ("2024-01-01 00:00", "Z1", "m", 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, '{"run": 1}'),
        ("2024-01-01 01:00", "Z1", "m", 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, None),
        ("2024-01-02 00:00", "Z1", "m", 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, "{broken"),
        ("2024-01-03 00:00", "Z1", "m", 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, None),
        ("2024-01-03 00:00", "Z1", "m", 2.0, 1.0, 1.0, 1.0, 2.0, 3.0, None),
    ])
    ledger = str(tmp_path / "ledger")
    first = {str(r["day"]): r for r in led.append_batches(spark, rows, ledger, str(tmp_path / "r1")).collect()}
    assert first["2024-01-01"]["accepted"] and first["2024-01-01"]["n_rows"] == 2
    assert not first["2024-01-02"]["accepted"] and first["2024-01-02"]["n_violations"] == 1
    assert not first["2024-01-03"]["accepted"] and first["2024-01-03"]["n_violations"] == 2
    assert led.read_ledger(spark, ledger).count() == 2
    second = led.append_batches(spark, rows, ledger, str(tmp_path / "r2")).collect()
    assert not any(r["accepted"] for r in second)
    assert led.read_ledger(spark, ledger).count() == 2


def test_duplicate_ledger_keys(spark):
    rows = ledger_rows(spark, [("2024-01-01 00:00", "Z1", "m", 1.0, 1.0, 1.0, None, None, None, None)] * 3)
    caps = frame(spark, [("Z1", ts("2023-01-01 00:00"), 2023, 1.0, 0.0, 1.0)],
                 "country_code string, time_stamp timestamp, year int, solar_generation_capacity double, "
                 "wind_generation_off_capacity double, wind_generation_on_capacity double")
    out = cons.duplicate_keys(rows, caps).collect()
    assert [(r["source"], r["n"]) for r in out] == [("ledger", 3)]


def test_predictions_become_mw_ledger_rows(spark):
    preds = frame(spark, [
        ("m", "Z1", ts("2024-01-01 00:00"), "solar_generation", None, 0.5),
        ("m", "Z1", ts("2024-01-01 00:00"), "wind_generation_on", None, 0.25),
        ("m", "Z1", ts("2024-01-01 00:00"), "wind_generation_off", None, 0.0),
        ("m_quantile", "Z1", ts("2024-01-01 00:00"), "renewable_total_capacity_factor", 0.1, 0.1),
        ("m_quantile", "Z1", ts("2024-01-01 00:00"), "renewable_total_capacity_factor", 0.9, 0.3),
    ], schemas.MODEL_PREDICTIONS)
    caps = frame(spark, [("Z1", ts("2023-12-31 23:00"), 2024, 1000.0, 0.0, 400.0)],
                 "country_code string, time_stamp timestamp, year int, solar_generation_capacity double, "
                 "wind_generation_off_capacity double, wind_generation_on_capacity double")
    row = led.predictions_to_ledger(preds, caps).first()
    assert (row["solar_generation_pred"], row["wind_generation_on_pred"], row["wind_generation_off_pred"]) == (500.0, 100.0, 0.0)
    assert math.isclose(row["quantile_10"], 140.0) and math.isclose(row["quantile_90"], 420.0)
    assert row["quantile_50"] is None and row["model"] == "m"


def test_persistence_skill(spark):
    acts = frame(spark, [("Z1", ts("2024-01-01 00:00"), "t", 1.0), ("Z1", ts("2024-01-02 00:00"), "t", 3.0)],
                 "country_code string, hourly timestamp, target string, actual double")
    preds = frame(spark, [("m", "Z1", ts("2024-01-02 00:00"), "t", None, 2.0)], schemas.MODEL_PREDICTIONS)
    row = met.persistence_skill(met.pair(preds, acts), acts).first()
    assert (row["n"], row["rmse"], row["rmse_persistence"], row["skill"]) == (1, 1.0, 2.0, 0.5)


def test_ramps_need_the_previous_hour(spark):
    from wattcast.operators.ramps import ramp_summary
    rows = frame(spark, [("Z1", ts("2024-01-01 00:00"), 100.0), ("Z1", ts("2024-01-01 01:00"), 130.0),
                         ("Z1", ts("2024-01-01 02:00"), 90.0), ("Z1", ts("2024-01-01 05:00"), 10.0),
                         ("Z1", ts("2024-01-01 06:00"), None)],
                 "country_code string, hourly timestamp, renewable_total_mw double")
    r = ramp_summary(rows).first()
    assert (r["n_pairs"], r["max_up_mw"], r["max_down_mw"], r["mean_abs_ramp_mw"]) == (2, 30.0, -40.0, 35.0)

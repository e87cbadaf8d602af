"""Combined forecasts and the audit of revisions, by hand and by brute force."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from tests.helpers import ts
from wattcast.operators import ensemble, revisions

PAIRS = "model string, country_code string, hourly timestamp, target string, actual double, prediction double"


def test_weights_reach_the_least_error_on_the_simplex():
    rng = np.random.default_rng(3)
    grid = [w for w in itertools.product(np.linspace(0, 1, 41), repeat=3) if abs(sum(w) - 1) < 1e-9]
    for _ in range(20):
        errors = rng.normal(size=(50, 3)) @ rng.normal(size=(3, 3)) + rng.normal(size=3)
        products = errors.T @ errors / 50
        weights = ensemble.best_weights(products)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert weights @ products @ weights <= min(np.array(w) @ products @ np.array(w) for w in grid) + 1e-9


def test_equal_models_share_their_weight():
    one = np.array([1.0, -1.0, 2.0, 0.5])
    errors = np.column_stack([one, one, 3 * one])
    assert ensemble.best_weights(errors.T @ errors) == pytest.approx([0.5, 0.5, 0.0])
    assert ensemble.best_weights(np.zeros((4, 4))) == pytest.approx([0.25] * 4)


def test_tested_actuals_do_not_change_the_weights(spark):
    def run(late):
        rng, rows = np.random.default_rng(1), []
        for h in range(21):
            actual = float(rng.normal()) if h < 10 else late
            hour = ts("2024-01-01 00:00") + dt.timedelta(hours=h)
            rows += [(m, "Z1", hour, "solar", actual, float(rng.normal())) for m in ("a", "b", "ensemble") if (m, h) != ("b", 20)]
        cases = ensemble.common_cases(spark.createDataFrame(rows, PAIRS))
        weights = ensemble.fit_weights(cases)
        return weights.collect(), ensemble.combine(cases, weights).collect()

    (first, mixed), (second, _) = run(1.0), run(99.0)
    assert first == second and sum(r.weight for r in first) == pytest.approx(1)
    assert len(mixed) == 10 and {r.model for r in mixed} == {"ensemble"}


def test_a_repeated_final_value_changes_no_audit(spark):
    start = ts("2024-01-01 00:00")

    def audit(*late):
        rows = [("Z1", "load", "all", start, start + dt.timedelta(minutes=m), mw) for m, mw in ((30, 5.0), (90, None), (150, 7.0), *late)]
        rows.append(("Z1", "load", "all", start + dt.timedelta(hours=1), start, 1.0))
        return revisions.revision_audit(spark.createDataFrame(
            rows, "country_code string, kind string, series string, time_stamp timestamp, fetched_at timestamp, mw double")).collect()

    assert tuple(audit()[0]) == ("Z1", "load", "all", 2, 1, 2.0, 1, 3)
    assert audit((900, 7.0)) == audit()

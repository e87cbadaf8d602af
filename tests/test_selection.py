"""Refits year by year against separate fits, and the choice among candidates."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.helpers import frame, ts
from wattcast.plans import selection
from wattcast.plans.dataset import prepare_rows
from wattcast.schemas import FEATURES, TARGETS


def made_up_years(seed, years, rows=60):
    """Year, twelve features of unlike sizes and four targets that depend on them; some are missing."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rows * len(years), 12)) * np.logspace(-2, 3, 12) + np.logspace(-1, 3, 12)
    y = (x / np.logspace(-2, 3, 12)) @ rng.normal(size=(12, 4)) + rng.normal(size=(len(x), 4))
    x[5, 3] = y[7, 1] = y[rows + 1, 1] = np.nan
    return np.repeat(years, rows), x, y


def test_refits_match_separate_least_squares(spark):
    year, x, y = made_up_years(1, [2020, 2021, 2022, 2024])
    y[year < 2024, 3] = np.nan
    rows = [(int(a), b.tolist(), [None if np.isnan(v) else float(v) for v in c]) for a, b, c in zip(year, x, y, strict=True)]
    found = selection.backtest(frame(spark, rows, "year int, features array<double>, targets array<double>")).collect()
    assert {(r.test_year, r.target) for r in found} == {(a, t) for a in (2022, 2024) for t in TARGETS[:3]}
    for r in found:
        t = TARGETS.index(r.target)
        good = ~np.isnan(x).any(1) & ~np.isnan(y[:, t])
        train, test = good & (year < r.test_year), good & (year == r.test_year)
        mean, spread = x[train].mean(0), x[train].std(0)
        design = [np.column_stack([np.ones(part.sum()), (x[part] - mean) / spread]) for part in (train, test)]
        beta = np.linalg.lstsq(design[0], y[train, t], rcond=None)[0]
        error, actual = y[test, t] - design[1] @ beta, y[test, t]
        assert (r.n_train, r.n_test) == (train.sum(), test.sum())
        assert r.rmse == pytest.approx(np.sqrt((error ** 2).mean())) and r.mae == pytest.approx(np.abs(error).mean())
        assert r.r2 == pytest.approx(1 - (error ** 2).sum() / ((actual - actual.mean()) ** 2).sum())
        assert r.baseline_rmse == pytest.approx(np.sqrt(((actual - y[train, t].mean()) ** 2).mean()))


def test_ties_go_to_the_first_candidate_by_name():
    scores = {"b": {"x": (9, 0.5), "y": (9, 0.1)}, "a": {"x": (9, 0.5), "y": (9, 0.2)}}
    assert selection.choose(scores) == {"x": "a", "y": "b"}


def select(spark, folder, change):
    year, x, y = made_up_years(2, [2022, 2023, 2024], 150)
    y[:, 1] = np.where(x[:, 0] > x[:, 0].mean(), 5.0, -5.0)  # only trees can follow a step
    y[year == 2023, 2] = np.nan
    x[year == 2024] *= change
    splits = {2022: "train", 2023: "valid", 2024: "test"}
    start = ts("2022-01-01 00:00")
    rows = [("Z1", start + i * dt.timedelta(hours=1), splits[int(year[i])], *[None if np.isnan(v) else float(v) for v in (*x[i], *y[i])])
            for i in range(len(x))]
    columns = ", ".join(f"{c} double" for c in (*FEATURES, *TARGETS))
    prepared = prepare_rows(frame(spark, rows, f"country_code string, hourly timestamp, split string, {columns}"), f"{folder}/prepared")
    candidates = {"linear": ("linear", {}), "small forest": ("random_forest", {"numTrees": 3, "maxDepth": 3}),
                  "steps": ("gradient_boosting", {"maxIter": 3, "stepSize": 1.0, "maxDepth": 2})}
    return {(r.target, r.candidate): r for r in selection.select_models(prepared, str(folder), candidates).collect()}


def test_choice_ignores_test_rows(spark, tmp_path):
    first, changed = (select(spark, tmp_path / str(change), change) for change in (1.0, 3.0))
    assert {t for t, _ in first} == {t for i, t in enumerate(TARGETS) if i != 2} and len(first) == 9
    for key, row in first.items():
        assert (row.n_valid, row.valid_rmse, row.chosen) == (changed[key].n_valid, changed[key].valid_rmse, changed[key].chosen)
        assert (row.test_rmse is not None) == row.chosen
    assert first[TARGETS[0], "linear"].chosen and not first[TARGETS[1], "linear"].chosen
    assert first[TARGETS[0], "linear"].test_rmse != changed[TARGETS[0], "linear"].test_rmse
    saved = [spark.read.parquet(f"{tmp_path}/{change}/models/{TARGETS[0]}").first()["model"] for change in (1.0, 3.0)]
    assert saved[0] == saved[1]

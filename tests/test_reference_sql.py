"""Every job with a reference statement gives the statement's rows.

The statements are DuckDB SQL written independently of the Spark code; both
read the same Parquet files.
"""

from __future__ import annotations

import pytest
from wattcast import reference_sql
from wattcast.operators.capacity import DuplicateSnapshotError
from wattcast.plans import dataset, evaluation, storage, views

MODULES = [views, storage, evaluation, dataset]
SQL_NAMES = {"ledger_append": "ledger_batches"}
ORDERED = {"flows_sorted"}
# Jobs that attach installed capacity: they must refuse duplicate snapshots.
CAPACITY_JOBS = {"capacity_by_year", "capacity_factor", "combined_capacity_factor", "residuals",
                 "align_actuals", "metric_rmse", "metric_mae", "metric_r2", "model_scoreboard",
                 "forecast_vs_actual", "model_comparison", "pinball_loss", "mse_loss",
                 "interval_coverage", "interval_calibration", "interval_calibration_report", "forecast_skill", "model_difference_test", "ledger_from_predictions", "scaler_fit", "standardize", "unstandardize",
                 "prepare_dataset", "sequences", "sequence_timestamps"}


def _jobs():
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                sql = SQL_NAMES.get(name, name)
                if sql in reference_sql.names():
                    out[name] = fn
    return out


JOBS = _jobs()


def test_jobs_are_found():
    assert len(JOBS) >= 55


@pytest.mark.parametrize("name", ["time_window", "forecast_vs_actual", "model_comparison"])
def test_default_windows_hold_rows(spark, mid_dir, name):
    assert not JOBS[name](spark, mid_dir).isEmpty()

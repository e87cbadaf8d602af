"""Jobs that score forecasts against actuals and audit quantiles and the ledger.

Actuals are the capacity-factor targets of the 2024 feature rows; predictions
are the saved long prediction table. Each job is one keyed join and one
grouped aggregate over all models and targets at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast import session
from wattcast.functions import timeutil as tu
from wattcast.operators import calibration
from wattcast.operators import constraints as cons
from wattcast.operators import ensemble
from wattcast.operators import episodes
from wattcast.operators import features as feat
from wattcast.operators import metrics as met
from wattcast.operators import quantiles as qt
from wattcast.operators import revisions, significance
from wattcast.operators.cadence import cadence_audit
from wattcast.operators.capacity import assert_unique_snapshots
from wattcast.operators.ramps import ramp_summary
from wattcast.operators.views import ledger_with_actuals as join_ledger
from wattcast.plans.chain import Chain
from wattcast.models.base import with_null_alpha
from wattcast.sources import ledger as led
from wattcast.sources import store
from wattcast.sources.landed import Landed

EVAL_YEAR = 2024
POINT_MODELS = ["linear", "random_forest", "gradient_boosting", "mlp", "transformer"]


def _eval_chain(spark: SparkSession, tables_dir: str) -> Chain:
    return Chain(spark, tables_dir, time_range=tu.year_bounds_utc(EVAL_YEAR, EVAL_YEAR))


def _point_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = met.point_predictions(Landed(spark, tables_dir).model_predictions)
    return met.pair(preds, _eval_chain(spark, tables_dir).actuals(EVAL_YEAR))


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.residuals(_point_pairs(spark, tables_dir))


def align_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = Landed(spark, tables_dir).model_predictions
    return met.align_actuals(preds, _eval_chain(spark, tables_dir).actuals_wide(EVAL_YEAR))


def metric_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.scores(_point_pairs(spark, tables_dir), ["rmse"])


def metric_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.scores(_point_pairs(spark, tables_dir), ["mae"])


def metric_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.scores(_point_pairs(spark, tables_dir), ["r2"])


def model_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.scores(_point_pairs(spark, tables_dir), ["rmse", "mae", "r2"])


def mse_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.mse_loss(_point_pairs(spark, tables_dir))


def pinball_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = met.quantile_predictions(Landed(spark, tables_dir).model_predictions)
    return met.pinball_loss(met.pair(preds, _eval_chain(spark, tables_dir).actuals(EVAL_YEAR)))


def _window(df: DataFrame, start, end) -> DataFrame:
    return df.where(tu.in_range("hourly", tu.utc_instant(start), tu.utc_instant(end)))


def forecast_vs_actual(spark: SparkSession, tables_dir: str, model: str = "linear",
                       start="2024-11-30T18:00:00", end="2024-12-31T18:00:00") -> DataFrame:
    rng = (tu.utc_instant(start), tu.utc_instant(end))
    preds = met.point_predictions(Landed(spark, tables_dir).model_predictions)
    preds = _window(preds.where(F.col("model") == model), *rng)
    actuals = _window(_eval_chain(spark, tables_dir).actuals(EVAL_YEAR), *rng)
    return met.forecast_vs_actual(preds, actuals)


def model_comparison(spark: SparkSession, tables_dir: str, start="2024-11-30T18:00:00",
                     end="2024-12-31T18:00:00", models=tuple(POINT_MODELS)) -> DataFrame:
    rng = (tu.utc_instant(start), tu.utc_instant(end))
    preds = _window(met.point_predictions(Landed(spark, tables_dir).model_predictions), *rng)
    actuals = _window(_eval_chain(spark, tables_dir).actuals(EVAL_YEAR), *rng)
    return met.model_comparison(preds, actuals, list(models))


# ---- quantiles -----------------------------------------------------------------
def quantile_crossing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.crossing(met.quantile_predictions(Landed(spark, tables_dir).model_predictions))


def quantile_rearrange(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.rearrange(met.quantile_predictions(Landed(spark, tables_dir).model_predictions))


def interval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    rearranged = quantile_rearrange(spark, tables_dir)
    return met.interval_coverage(rearranged, _eval_chain(spark, tables_dir).actuals(EVAL_YEAR))


def _calibrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.checkpoint_dir(spark)
    pairs = met.band_pairs(quantile_rearrange(spark, tables_dir), _eval_chain(spark, tables_dir).actuals(EVAL_YEAR))
    # Read three times: for the hours, the scores and the tested pairs.
    return calibration.calibrate(pairs.checkpoint())


def interval_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later hours' 80% bands, adjusted by the margin that earlier hours needed."""
    return _calibrated(spark, tables_dir).drop("q_low", "q_high")


def interval_calibration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of the later hours before and after calibration, per model and target."""
    return calibration.coverage_report(_calibrated(spark, tables_dir))


def target_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    chain = Chain(spark, tables_dir, time_range=tu.year_bounds_utc(2020, 2022))
    wide = chain.dataset({"train": [2020, 2022]}).select("country_code", "hourly", *feat.TARGETS)
    return qt.approx_quantiles(feat.targets_long(wide))


# ---- ledger --------------------------------------------------------------------
def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cons.constraint_violations(Landed(spark, tables_dir).forecast_ledger)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    chain = Chain(spark, tables_dir)
    return cons.duplicate_keys(chain.landed.forecast_ledger, chain.capacity_years)


def accepted_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming ledger rows of the batches an empty ledger would accept."""
    rows = Landed(spark, tables_dir).forecast_ledger
    return led.accepted_rows(rows, led.batch_report(rows))


def ledger_with_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    chain = Chain(spark, tables_dir)
    return join_ledger(accepted_ledger(spark, tables_dir), chain.forecast_features)


def ledger_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.ledger_scoreboard(ledger_with_actuals(spark, tables_dir))


def ledger_interval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.ledger_interval_coverage(ledger_with_actuals(spark, tables_dir))


def shared_miss_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of hours in which all ledger models miss the actual generation alike."""
    return episodes.miss_episodes(episodes.shared_misses(ledger_with_actuals(spark, tables_dir)))


# ---- audits --------------------------------------------------------------------
def series_cadence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cadence_audit(Chain(spark, tables_dir).load)




def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill of each saved point model against a day-ahead persistence forecast."""
    actuals = _eval_chain(spark, tables_dir).actuals(EVAL_YEAR)
    preds = met.point_predictions(Landed(spark, tables_dir).model_predictions)
    return met.persistence_skill(met.pair(preds, actuals), actuals)


def renewable_ramps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: hour-to-hour ramps of renewable generation (on-the-hour readings)."""
    return ramp_summary(Chain(spark, tables_dir).renewable_share)


def ledger_from_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MW ledger rows built from the saved capacity-factor predictions and installed capacity."""
    chain = Chain(spark, tables_dir)
    assert_unique_snapshots(chain.capacity_years)
    return led.predictions_to_ledger(chain.landed.model_predictions, chain.capacity_years)


def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each series' readings land and how long they are revised."""
    t = Landed(spark, tables_dir)
    return revisions.revision_audit(revisions.deliveries(t.grid_load, t.generation_mix, t.border_flows, t.zone_borders))


def model_difference_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of saved point models, whether their difference in error is more than chance."""
    return significance.difference_test(residuals(spark, tables_dir))


def forecast_ensemble(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """The saved point forecasts combined with weights learnt on earlier hours, for the later hours.

    Weights, forecasts and the RMSE of the mix and of every model over the same cases are stored.
    """
    root = (location or session.run_location(spark, "forecast_ensemble")).rstrip("/")
    ensemble.common_cases(_point_pairs(spark, tables_dir)).write.mode("overwrite").parquet(f"{root}/cases")
    cases = spark.read.parquet(f"{root}/cases")
    ensemble.fit_weights(cases).write.mode("overwrite").parquet(f"{root}/weights")
    mixed = ensemble.combine(cases, spark.read.parquet(f"{root}/weights"))
    store.save_predictions(with_null_alpha(mixed), f"{root}/predictions")
    single = cases.where(~F.col("fits")).select("country_code", "hourly", "target", "actual", F.explode("predictions").alias("model", "prediction"))
    met.scores(mixed.unionByName(single), ["rmse"]).write.mode("overwrite").parquet(f"{root}/report")
    return mixed

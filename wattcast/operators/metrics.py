"""Forecast errors and scores over long prediction tables.

Predictions are long: one row per (model, zone, hour, target[, alpha]).
Actuals are long too: one row per (zone, hour, target). Pairing is a keyed
join, never positional, and every score is one grouped aggregate, so any
number of models and targets cost one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_KEY = ["country_code", "hourly", "target"]


def point_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("alpha").isNull())


def quantile_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("alpha").isNotNull())


def pair(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Predictions that have an actual row with the same (zone, hour, target)."""
    return predictions.join(actuals.select(*PAIR_KEY, "actual"), PAIR_KEY, "inner")


def residuals(pairs: DataFrame) -> DataFrame:
    """actual - prediction (an over-forecast is negative)."""
    return pairs.select("model", "country_code", "hourly", "target", "actual", "prediction",
                        (F.col("actual") - F.col("prediction")).alias("residual"))


def _error() -> Column:
    return F.col("actual") - F.col("prediction")


def rmse() -> Column:
    return F.sqrt(F.avg(_error() * _error()))


def mae() -> Column:
    return F.avg(F.abs(_error()))


def r2() -> Column:
    """1 - SSE/SST; 1 or 0 for a constant actual (perfect or not); NULL under two pairs."""
    n = F.count(F.lit(1))
    sse = F.sum(_error() * _error())
    sst = F.var_pop("actual") * n
    constant = F.min("actual") == F.max("actual")
    return (F.when(n < 2, F.lit(None).cast("double"))
             .when(constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
             .otherwise(F.lit(1.0) - sse / sst))


def scores(pairs: DataFrame, metrics: Sequence[str] = ("rmse", "mae", "r2"),
           by: Sequence[str] = ("model", "target")) -> DataFrame:
    """Chosen error metrics per group over pairs with a non-NULL actual."""
    funcs = {"rmse": rmse, "mae": mae, "r2": r2}
    valid = pairs.where(F.col("actual").isNotNull())
    return valid.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                  *[funcs[m]().alias(m) for m in metrics])


def mse_loss(pairs: DataFrame) -> DataFrame:
    """Mean squared error per model over all its rows and targets together."""
    valid = pairs.where(F.col("actual").isNotNull())
    return valid.groupBy("model").agg(F.count(F.lit(1)).alias("n"),
                                      F.avg(_error() * _error()).alias("mse"))


def pinball(alpha: Column, actual: Column, prediction: Column) -> Column:
    d = actual - prediction
    return F.greatest(alpha * d, (alpha - F.lit(1.0)) * d)


def pinball_loss(pairs: DataFrame) -> DataFrame:
    """Mean pinball loss per (model, alpha) over all rows and targets."""
    valid = pairs.where(F.col("actual").isNotNull())
    loss = pinball(F.col("alpha"), F.col("actual"), F.col("prediction"))
    return valid.groupBy("model", "alpha").agg(F.count(F.lit(1)).alias("n"),
                                               F.avg(loss).alias("pinball"))


def align_actuals(predictions: DataFrame, actuals_wide: DataFrame) -> DataFrame:
    """Per model, the actual rows at exactly the hours that model predicted."""
    hours = predictions.select("model", "country_code", "hourly").distinct()
    return hours.join(actuals_wide, ["country_code", "hourly"], "inner").select(
        "model", "country_code", "hourly", *[c for c in actuals_wide.columns
                                             if c not in ("country_code", "hourly")])


def band_pairs(rearranged: DataFrame, actuals: DataFrame, low: float = 0.1,
               mid: float = 0.5, high: float = 0.9) -> DataFrame:
    """Known actuals with the predictions at three levels, the outer two present."""
    def level(a: float) -> Column:
        return F.max(F.when(F.abs(F.col("alpha") - a) < 1e-9, F.col("prediction")))

    bands = (rearranged.groupBy("model", *PAIR_KEY)
                       .agg(level(low).alias("q_low"), level(mid).alias("q_mid"),
                            level(high).alias("q_high")))
    return bands.join(actuals.select(*PAIR_KEY, "actual"), PAIR_KEY, "inner").where(
        F.col("actual").isNotNull() & F.col("q_low").isNotNull() & F.col("q_high").isNotNull())


def interval_coverage(rearranged: DataFrame, actuals: DataFrame, low: float = 0.1,
                      mid: float = 0.5, high: float = 0.9) -> DataFrame:
    """Share of actuals inside the [low, high] quantile band, per model and target."""
    pairs = band_pairs(rearranged, actuals, low, mid, high)
    a = F.col("actual")
    inside = ((F.col("q_low") <= a) & (a <= F.col("q_high"))).cast("double")
    below = F.when(F.col("q_mid").isNotNull(), (a < F.col("q_mid")).cast("double"))
    return pairs.groupBy("model", "target").agg(
        F.count(F.lit(1)).alias("n"), F.avg(inside).alias("coverage"),
        F.lit(round(high - low, 10)).alias("nominal"), F.avg(below).alias("below_median"))


def forecast_vs_actual(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Full outer pairing of one model's predictions with the actuals."""
    preds = predictions.select(*PAIR_KEY, "prediction")
    return actuals.select(*PAIR_KEY, "actual").join(preds, PAIR_KEY, "full").select(
        *PAIR_KEY, "actual", "prediction")


def model_comparison(predictions: DataFrame, actuals: DataFrame,
                     models: Sequence[str]) -> DataFrame:
    """Actual and each listed model's prediction side by side.

    A union plus one conditional aggregate replaces a chain of full outer joins.
    """
    acts = actuals.select(*PAIR_KEY, F.lit(None).cast("string").alias("model"),
                          F.col("actual").alias("value"))
    preds = predictions.where(F.col("model").isin(list(models))).select(
        *PAIR_KEY, "model", F.col("prediction").alias("value"))
    both = acts.unionByName(preds)
    return both.groupBy(*PAIR_KEY).agg(
        F.max(F.when(F.col("model").isNull(), F.col("value"))).alias("actual"),
        *[F.max(F.when(F.col("model") == m, F.col("value"))).alias(m) for m in models])


def ledger_scoreboard(with_actuals: DataFrame) -> DataFrame:
    """Per (model, generation type): MAE, RMSE and bias of the MW errors."""
    parts = []
    for target in ["solar_generation", "wind_generation_off", "wind_generation_on"]:
        parts.append(with_actuals.select("model", F.lit(target).alias("target"),
                                         F.col(f"{target}_error").alias("e")))
    errors = parts[0]
    for p in parts[1:]:
        errors = errors.unionByName(p)
    errors = errors.where(F.col("e").isNotNull())
    return errors.groupBy("model", "target").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("e")).alias("mae_mw"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse_mw"), F.avg("e").alias("bias_mw"))


def ledger_interval_coverage(with_actuals: DataFrame) -> DataFrame:
    """Share of actual renewable totals inside each ledger model's 10-90% band, per zone."""
    total = (F.col("solar_generation_actual") + F.col("wind_generation_off_actual")
             + F.col("wind_generation_on_actual"))
    rows = with_actuals.select("model", "country_code", total.alias("total"),
                               "quantile_10", "quantile_50", "quantile_90")
    pairs = rows.where(F.col("total").isNotNull() & F.col("quantile_10").isNotNull()
                       & F.col("quantile_50").isNotNull() & F.col("quantile_90").isNotNull()
                       & (F.col("quantile_10") <= F.col("quantile_90")))
    inside = ((F.col("quantile_10") <= F.col("total"))
              & (F.col("total") <= F.col("quantile_90"))).cast("double")
    return pairs.groupBy("model", "country_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg(inside).alias("coverage"),
        F.lit(0.8).alias("nominal"),
        F.avg(F.col("quantile_90") - F.col("quantile_10")).alias("mean_width_mw"))


def persistence_skill(pairs: DataFrame, actuals: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Skill of each model against persistence (the actual ``lag_hours`` earlier).

    A pair counts when its actual and the persistence value are both present.
    ``skill`` = 1 - rmse / rmse_persistence (1 is perfect, 0 no better than persistence,
    NULL when persistence is exact). The shift is an equi-join on the lagged hour.
    """
    lagged = actuals.select("country_code", "target",
                            (F.col("hourly") + F.expr(f"INTERVAL {int(lag_hours)} HOURS")).alias("hourly"),
                            F.col("actual").alias("persisted"))
    both = pairs.join(lagged, PAIR_KEY, "inner").where(
        F.col("actual").isNotNull() & F.col("persisted").isNotNull())
    e_model = F.col("actual") - F.col("prediction")
    e_pers = F.col("actual") - F.col("persisted")
    out = both.groupBy("model", "target").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e_model * e_model)).alias("rmse"),
        F.sqrt(F.avg(e_pers * e_pers)).alias("rmse_persistence"))
    return out.withColumn("skill", F.lit(1.0) - F.try_divide(F.col("rmse"), F.nullif("rmse_persistence", F.lit(0.0))))

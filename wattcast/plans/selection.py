"""Jobs that judge models over time: refits year by year, and the choice among candidates.

Both store the wide model rows once and read them back, so the hourly views
behind them are computed a single time.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu
from wattcast.models import linear
from wattcast.models.base import check_model_type, usable
from wattcast.models.trainer import ship_package
from wattcast.operators import metrics as met
from wattcast.operators import scaling
from wattcast.plans.chain import Chain
from wattcast.plans.dataset import KEY, Prepared, prepare, scaled_rows
from wattcast.plans.models import fit_model
from wattcast.schemas import FEATURES, TARGETS
from wattcast.session import checkpoint_dir, run_location

TEST_YEARS = (2022, 2023, 2024)
FIRST_YEAR = 2020

# Model and settings by name; a tree model's own settings apply where none are given.
CANDIDATES = {
    "linear": ("linear", {}),
    "random_forest": ("random_forest", {}),
    "random_forest shallow": ("random_forest", {"maxDepth": 8, "numTrees": 50}),
    "gradient_boosting": ("gradient_boosting", {}),
    "gradient_boosting short": ("gradient_boosting", {"maxIter": 40, "stepSize": 0.1}),
}


# ---- refits year by year -------------------------------------------------------
def yearly_fits(rows: DataFrame, test_years: Sequence[int]) -> list[tuple]:
    """(test_year, t, n_train, train_mean, intercept, coefficients) of each fit on all earlier years.

    ``rows`` has year, features and targets, unscaled. One pass sums what least
    squares needs per year; a fit adds up the sums of its years, so no refit
    reads the data again.
    """
    sums = [r.asDict() for r in linear.moments(rows, "year").collect()]
    fits = []
    for year in test_years:
        for t in range(len(TARGETS)):
            parts = [s for s in sums if s["year"] < year and s["t"] == t]
            if parts:
                total = {k: sum(p[k] for p in parts) for k in parts[0] if k not in ("year", "t")}
                intercept, coefficients = linear.solve(total, standardise=True)
                fits.append((year, t, total["n"], float(total["sy"] / total["n"]), intercept, np.asarray(coefficients).tolist()))
    return fits


def backtest(rows: DataFrame, test_years: Sequence[int] = TEST_YEARS) -> DataFrame:
    """Scores of every refit on its test year, beside those of the mean of the fitted rows."""
    spark = rows.sparkSession
    fits = spark.createDataFrame(yearly_fits(rows, test_years),
                                 "year int, t int, n_train long, train_mean double, intercept double, coefficients array<double>")
    tested = usable(rows.where(F.col("year").isin(list(test_years)))).select("year", "features", F.posexplode("targets").alias("t", "actual"))
    tested = tested.where(F.col("actual").isNotNull() & ~F.isnan("actual")).join(F.broadcast(fits), ["year", "t"])
    products = F.zip_with("features", "coefficients", lambda x, b: x * b)
    tested = tested.withColumn("prediction", F.aggregate(products, F.col("intercept"), lambda total, p: total + p))
    off_mean = F.col("actual") - F.col("train_mean")
    names = F.array(*[F.lit(t) for t in TARGETS])
    return tested.groupBy("year", "t", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), met.rmse().alias("rmse"), met.mae().alias("mae"), met.r2().alias("r2"),
        F.sqrt(F.avg(off_mean * off_mean)).alias("baseline_rmse")).select(
        F.col("year").alias("test_year"), F.get(names, F.col("t")).alias("target"), "n_train", "n_test", "rmse", "mae", "r2", "baseline_rmse")


def walk_forward_backtest(spark: SparkSession, tables_dir: str, test_years: Sequence[int] = TEST_YEARS) -> DataFrame:
    """The linear model refitted for each year on all earlier ones and scored on that year."""
    years = [FIRST_YEAR, max(test_years)]
    chain = Chain(spark, tables_dir, time_range=tu.year_bounds_utc(*years))
    root = run_location(spark, "walk_forward_backtest")
    chain.dataset({"all": years}).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    return backtest(rows.select("year", F.array(*FEATURES).alias("features"), F.array(*TARGETS).alias("targets")), test_years)


# ---- choice among candidates -----------------------------------------------------
def target_scores(model, rows: DataFrame, wide: DataFrame) -> dict[str, tuple[int, float]]:
    """Rows scored and RMSE in capacity-factor units, per target that has actuals."""
    actuals = wide.unpivot(KEY, list(TARGETS), "target", "actual").where(~F.isnan("actual"))
    pairs = met.pair(model.predict(rows).where("prediction IS NOT NULL"), actuals)
    return {r["target"]: (r["n"], r["rmse"]) for r in met.scores(pairs, ["rmse"]).collect()}


def choose(scores: dict[str, dict[str, tuple[int, float]]]) -> dict[str, str]:
    """The candidate with the smallest error per target; ties go to the first by name."""
    targets = sorted({t for found in scores.values() for t in found})
    return {t: min((found[t][1], name) for name, found in scores.items() if t in found)[1] for t in targets}


def select_models(prepared: Prepared, root: str, candidates: dict[str, tuple[str, dict]]) -> DataFrame:
    """Validation error of every candidate per target, and the test error of the chosen one.

    Candidates are fitted on the training years only. The chosen one of each target
    is fitted again on training and validation years, with features scaled by the
    statistics of both, and saved with them under ``models/<target>``. Test rows are
    read only to score that model. Fits don't depend on each other and consist of many
    short jobs, so they run side by side.
    """
    spark = prepared.spark
    ship_package(spark)
    checkpoint_dir(spark)
    parts = {name: prepared.wide.where(F.col("split") == name) for name in ("valid", "test")}

    def judge(name: str) -> dict[str, tuple[int, float]]:
        model = fit_model(spark, prepared.rows, prepared.scaler, *candidates[name])
        return target_scores(model, prepared.split("valid"), parts["valid"])

    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        scores = dict(zip(candidates, pool.map(judge, candidates), strict=True))
    chosen = choose(scores)

    known = prepared.wide.where("split <> 'test'").withColumn("split", F.lit("train"))
    scaler = scaling.Scaler.from_stats(scaling.fit(known), [*FEATURES, *TARGETS]) if chosen else None

    def refit(name: str) -> dict[str, float]:
        targets = [t for t in TARGETS if chosen.get(t) == name]
        kind, settings = candidates[name]
        model = fit_model(spark, scaled_rows(known, scaler), scaler, kind, settings, [TARGETS.index(t) for t in targets])
        for target in targets:
            model.save(spark, f"{root}/models/{target}")
        found = target_scores(model, scaled_rows(parts["test"], scaler), parts["test"])
        return {t: found[t][1] for t in targets if t in found}

    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        tested = {t: rmse for found in pool.map(refit, sorted(set(chosen.values()))) for t, rmse in found.items()}

    rows = [(target, name, candidates[name][0], *found[target], chosen[target] == name, tested.get(target) if chosen[target] == name else None)
            for name, found in scores.items() for target in found]
    return spark.createDataFrame(rows, "target string, candidate string, model string, n_valid long, valid_rmse double,"
                                       " chosen boolean, test_rmse double")


def model_selection(spark: SparkSession, tables_dir: str,
                    candidates: dict[str, tuple[str, dict]] | None = None) -> DataFrame:
    """Choose model and settings per target on the validation year; only the choice is scored on the test year."""
    candidates = candidates or CANDIDATES
    for kind, _ in candidates.values():
        check_model_type(kind)
    root = run_location(spark, "model_selection")
    return select_models(prepare(spark, tables_dir, f"{root}/prepared"), root, candidates)

"""The forecast ledger: validated, all-or-nothing appends of daily batches.

A batch is the incoming rows of one (country_code, model, UTC day). Every rule
is checked before anything is written; a batch with any violation writes
nothing, and an accepted batch is appended whole. Violations are counted with
two aggregates (per key, then per batch) instead of per-row joins, so a key
repeated many times never lands in one task.

Parquet has no transactions: the append is safe for a single writer per
ledger folder. Run one ledger job at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wattcast import schemas
from wattcast.functions import timeutil as tu
from wattcast.operators.constraints import LEDGER_KEY, broken_rules, invalid_situation

BATCH = ["country_code", "model", "day"]
# Forecast technologies and the columns of their installed capacity.
TECHNOLOGIES = {t: f"{t}_capacity" for t in ("solar_generation", "wind_generation_off", "wind_generation_on")}


def with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", tu.utc_date("time_stamp"))


def batch_report(rows: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    """One row per batch: rows, violations and whether it is accepted."""
    per_row = with_day(rows).select(
        *LEDGER_KEY, "day",
        (F.size(broken_rules()) + invalid_situation().cast("int")).alias("row_violations"))
    per_key = per_row.groupBy(*LEDGER_KEY, "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("row_violations").alias("rule_violations"))
    if stored_keys is not None:
        stored = stored_keys.select(*LEDGER_KEY).distinct().withColumn("_stored", F.lit(True))
        per_key = per_key.join(stored, LEDGER_KEY, "left")
    else:
        per_key = per_key.withColumn("_stored", F.lit(False))
    # A row whose key is both repeated and stored counts once.
    taken = (F.col("n") > 1) | F.coalesce(F.col("_stored"), F.lit(False))
    per_key = per_key.withColumn("violations", F.col("rule_violations") + F.when(taken, F.col("n")).otherwise(F.lit(0)))
    report = per_key.groupBy(*BATCH).agg(F.sum("n").alias("n_rows"),
                                         F.sum("violations").alias("n_violations"))
    return report.select(*BATCH, F.col("n_rows").cast("long"),
                         F.col("n_violations").cast("long"),
                         (F.col("n_violations") == 0).alias("accepted"))


def accepted_rows(rows: DataFrame, report: DataFrame) -> DataFrame:
    """The incoming rows of accepted batches, in the ledger's column order."""
    ok = report.where(F.col("accepted")).select(*BATCH)
    kept = with_day(rows).join(ok, BATCH, "left_semi")
    return kept.select(*schemas.LEDGER.fieldNames())


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schemas.LEDGER).parquet(ledger_path)
    except AnalysisException:
        return None


def append_batches(spark: SparkSession, rows: DataFrame, ledger_path: str,
                   report_path: str) -> DataFrame:
    """Validate ``rows`` against themselves and the stored ledger, append accepted batches.

    The report is written first (to ``report_path``) and the append is driven
    from the written report, so validation and write see the same decision
    even if tasks are retried.
    """
    stored = read_ledger(spark, ledger_path)
    batch_report(rows, stored).write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    accepted_rows(rows, report).withColumn("year", tu.utc_year("time_stamp")) \
        .write.mode("append").partitionBy("year").parquet(ledger_path)
    return report


def predictions_to_ledger(predictions: DataFrame, capacity_years: DataFrame,
                          quantile_target: str = "renewable_total_capacity_factor") -> DataFrame:
    """Ledger rows in MW from capacity-factor predictions.

    Point predictions of the three technologies become ``*_pred`` = factor x that year's
    installed capacity of the zone. The quantile triple describes ``quantile_target``: for the
    fleet factor it is scaled by the zone's total known capacity, for a technology by its own
    capacity. A technology that the zone has no capacity of in any year gives 0 MW, and a complete
    triple is put in ascending order. One row per (time_stamp, country_code, model); the result goes through
    ``append_batches`` like any incoming batch.
    """
    caps = capacity_years.select(
        "country_code", "year", "solar_generation_capacity", "wind_generation_off_capacity",
        "wind_generation_on_capacity")
    known = [F.coalesce(F.nullif(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in
             ("solar_generation_capacity", "wind_generation_off_capacity", "wind_generation_on_capacity")]
    caps = caps.withColumn("total_capacity", F.nullif(known[0] + known[1] + known[2], F.lit(0.0)))
    lacking = caps.groupBy("country_code").agg(*[
        (F.coalesce(F.max(c), F.lit(0.0)) == 0).alias(f"_no_{t}") for t, c in TECHNOLOGIES.items()])
    caps = caps.join(lacking, "country_code")
    scale = {**TECHNOLOGIES, "renewable_total_capacity_factor": "total_capacity"}
    base = predictions.withColumn("year", tu.utc_year("hourly")).join(caps, ["country_code", "year"], "left")
    model = F.regexp_replace("model", "_quantile$", "")
    value = F.col("prediction") * F.col(scale[quantile_target])
    rows = base.groupBy(F.col("hourly").alias("time_stamp"), "country_code", model.alias("model")).agg(
        *[F.when(F.max(f"_no_{t}"), F.lit(0.0)).otherwise(F.max(F.when(
            F.col("alpha").isNull() & (F.col("target") == t), F.col("prediction") * F.col(c)))).alias(f"{t}_pred")
          for t, c in TECHNOLOGIES.items()],
        *[F.max(F.when((F.col("target") == quantile_target) & (F.abs(F.col("alpha") - a) < 1e-9), value))
          .alias(name) for a, name in ((0.1, "quantile_10"), (0.5, "quantile_50"), (0.9, "quantile_90"))])
    levels = ["quantile_10", "quantile_50", "quantile_90"]
    complete = F.col(levels[0]).isNotNull() & F.col(levels[1]).isNotNull() & F.col(levels[2]).isNotNull()
    rows = rows.withColumns({name: F.when(complete, F.get(F.array_sort(F.array(*levels)), F.lit(i)))
                             .otherwise(F.col(name)) for i, name in enumerate(levels)})
    return rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns
                         else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.LEDGER.fields])

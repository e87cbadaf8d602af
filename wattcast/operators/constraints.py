"""Ledger constraints and key uniqueness.

Parquet has no constraints, so the ledger's rules are checked as queries
before any write. A rule that evaluates to NULL passes, as a SQL CHECK does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu
from wattcast.operators.capacity import duplicate_snapshots

LEDGER_KEY = ["time_stamp", "country_code", "model"]


def broken_rules() -> Column:
    """Array of the names of the rules a ledger row breaks (possibly empty)."""
    order_ok = (F.col("quantile_10") <= F.col("quantile_50")) & (
        F.col("quantile_50") <= F.col("quantile_90"))
    checks = {
        "on_the_hour": ~tu.is_whole_hour("time_stamp"),
        "solar_not_null": F.col("solar_generation_pred").isNull(),
        "wind_off_not_null": F.col("wind_generation_off_pred").isNull(),
        "wind_on_not_null": F.col("wind_generation_on_pred").isNull(),
        "quantile_order": ~F.coalesce(order_ok, F.lit(True)),
    }
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))


def constraint_violations(ledger: DataFrame) -> DataFrame:
    """One row per ledger row and rule it breaks."""
    return ledger.select("time_stamp", "country_code", "model",
                         F.explode(broken_rules()).alias("rule"))


def invalid_situation() -> Column:
    """True when ``situation`` is present but not valid JSON."""
    return F.col("situation").isNotNull() & F.try_parse_json("situation").isNull()


def duplicate_keys(ledger: DataFrame, capacity_years: DataFrame) -> DataFrame:
    """Ledger keys sent more than once, and zone-years with several capacity snapshots."""
    ledger_dups = (ledger.groupBy(*LEDGER_KEY).agg(F.count(F.lit(1)).alias("n"))
                         .where(F.col("n") > 1)
                         .select(F.lit("ledger").alias("source"), "country_code", "model",
                                 "time_stamp", F.lit(None).cast("int").alias("year"), "n"))
    cap_dups = duplicate_snapshots(capacity_years).select(
        F.lit("capacity").alias("source"), "country_code", F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("timestamp").alias("time_stamp"), "year", F.col("n").cast("long"))
    return ledger_dups.unionByName(cap_dups)

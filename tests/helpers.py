"""Small DataFrames built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattcast import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark: SparkSession, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def load_rows(spark, rows) -> DataFrame:
    """rows of (time, zone, load, fetched)."""
    return frame(spark, [(ts(t), z, v, ts(f)) for t, z, v, f in rows], schemas.GRID_LOAD)


def generation_rows(spark, rows) -> DataFrame:
    """rows of (time, zone, technology, value, fetched); measure 'Actual Aggregated'."""
    return frame(spark, [(ts(t), z, tech, "Actual Aggregated", v, ts(f)) for t, z, tech, v, f in rows],
                 schemas.GENERATION_MIX)


def as_dicts(df: DataFrame, order=None) -> list[dict]:
    if order:
        df = df.orderBy(*order)
    return [r.asDict() for r in df.collect()]

"""Reading the landed input tables with their fixed schemas.

A folder of landed data holds one Parquet dataset per table
(``<folder>/<table>.parquet``). Reads always pass the schema, so no job pays
for inference and a renamed column fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcast import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, read with its fixed schema."""
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


class Landed:
    """Lazy handles on every landed table of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.LANDED:
            return read_landed(self.spark, self.tables_dir, name)
        raise AttributeError(name)

"""Stored tables: appends by name, year partitions and the prediction store.

Tables are Parquet folders with fixed schemas, partitioned by UTC ``year``
(or by ``model`` for predictions) so that reads prune partitions and a
re-run can replace exactly the partitions it owns (dynamic partition
overwrite) while leaving every other partition's files untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast import schemas
from wattcast.functions import timeutil as tu


def by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df``'s columns in ``schema``'s order and types, matched by name.

    A missing or unexpected column is an error; positions never matter.
    """
    wanted = schema.fieldNames()
    missing = [c for c in wanted if c not in df.columns]
    extra = [c for c in df.columns if c not in wanted]
    if missing or extra:
        raise ValueError(f"columns do not match the table: missing {missing}, unexpected {extra}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_utc_year(df: DataFrame, column: str = "time_stamp") -> DataFrame:
    return df.withColumn("year", tu.utc_year(column))


def append_by_name(df: DataFrame, path: str, schema: T.StructType,
                   partition_by: Sequence[str] = ("year",), time_column: str = "time_stamp") -> None:
    """Append rows to a stored table by column name, without de-duplication."""
    rows = by_name(df, schema)
    if "year" in partition_by:
        rows = with_utc_year(rows, time_column)
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table (re-running gives the same table)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               partitions: Sequence[tuple[str, T.DataType]] = (("year", T.IntegerType()),)) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(n, t, True) for n, t in partitions])
    return spark.read.schema(full).parquet(path)


def empty_table(spark: SparkSession, path: str, schema: T.StructType,
                partition_by: Sequence[str] = ("year",)) -> None:
    """Create (or reset) a table with its fixed schema and no rows."""
    fields = list(schema.fields)
    if "year" in partition_by:
        fields.append(T.StructField("year", T.IntegerType(), True))
    spark.createDataFrame([], T.StructType(fields)).write.mode("overwrite") \
        .partitionBy(*partition_by).parquet(path)


# ---- prediction store ------------------------------------------------------
PREDICTION_COLUMNS = schemas.MODEL_PREDICTIONS.fieldNames()


def save_predictions(predictions: DataFrame, path: str) -> None:
    """Write predictions partitioned by model; re-saving a model replaces only its partition."""
    rows = by_name(predictions.select(*PREDICTION_COLUMNS), schemas.MODEL_PREDICTIONS)
    overwrite_partitions(rows, path, ["model"])


def load_predictions(spark: SparkSession, path: str,
                     models: Sequence[str] | None = None) -> DataFrame:
    """Saved predictions of every model, or of the listed ones (partition pruning)."""
    body = T.StructType([f for f in schemas.MODEL_PREDICTIONS.fields if f.name != "model"]
                        + [T.StructField("model", T.StringType(), True)])
    rows = spark.read.schema(body).parquet(path)
    if models is not None:
        rows = rows.where(F.col("model").isin(list(models)))
    return rows.select(*PREDICTION_COLUMNS)

"""Model-ready data: year splits, train-only scaling, prepared rows and sequences.

``prepare`` runs the whole preparation once and materialises its three
products under one folder -- the wide dataset (partitioned by split), the
scaling statistics and the prepared table (partitioned by split) -- so the
iterative trainers read short, stable lineage from storage instead of
recomputing the views.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu
from wattcast.functions import calendar
from wattcast.operators import features as feat
from wattcast.operators import scaling
from wattcast.operators.sequences import number_rows, sequences as build_sequences
from wattcast.plans.chain import Chain
from wattcast.schemas import FEATURES, TARGETS
from wattcast.session import run_location

KEY = ["country_code", "hourly"]


@dataclass
class Prepared:
    spark: SparkSession
    root: str
    scaler: scaling.Scaler

    @property
    def wide(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/dataset")

    @property
    def stats(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/scaler").select("column", "n", "mean", "scale")

    @property
    def rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/prepared").select(
            *KEY, "split", "features", "targets")

    def scaled_by(self, scaler: scaling.Scaler) -> DataFrame:
        """The prepared rows with their features scaled by another table's statistics."""
        features = self.scaler.subset(FEATURES).rescale(F.col("features"), scaler.subset(FEATURES))
        return self.rows.withColumn("features", features)

    def split(self, name: str) -> DataFrame:
        return self.rows.where(F.col("split") == name)


def scaled_rows(wide: DataFrame, scaler: scaling.Scaler) -> DataFrame:
    """Model rows with scaled features and targets; the targets of split 'test' stay as they are."""
    x = scaler.subset(FEATURES).transform(F.array(*FEATURES))
    y_raw = F.array(*TARGETS)
    y = F.when(F.col("split") == "test", y_raw).otherwise(scaler.subset(TARGETS).transform(y_raw))
    return wide.select(*KEY, "split", x.alias("features"), y.alias("targets"))


def prepare(spark: SparkSession, tables_dir: str, root: str | None = None,
            splits=None) -> Prepared:
    """Build and store the prepared dataset; fails on duplicate capacity snapshots."""
    root = (root or run_location(spark, "prepared")).rstrip("/")
    ranges = feat.check_splits(splits or feat.DEFAULT_SPLITS)
    first = min(r[0] for r in ranges.values())
    last = max(r[1] for r in ranges.values())
    chain = Chain(spark, tables_dir, time_range=tu.year_bounds_utc(first, last))
    return prepare_rows(chain.dataset(splits), root)


def prepare_rows(wide: DataFrame, root: str) -> Prepared:
    """Store wide model rows, the statistics of their training rows and the scaled rows."""
    spark = wide.sparkSession
    wide.write.mode("overwrite").partitionBy("split").parquet(f"{root}/dataset")
    wide = spark.read.parquet(f"{root}/dataset")
    scaling.fit(wide.where(F.col("split") == "train")).write.mode("overwrite").parquet(f"{root}/scaler")
    scaler = scaling.Scaler.from_stats(spark.read.parquet(f"{root}/scaler"), [*FEATURES, *TARGETS])
    scaled_rows(wide, scaler).write.mode("overwrite").partitionBy("split").parquet(f"{root}/prepared")
    return Prepared(spark, root, scaler)


# ---- jobs ------------------------------------------------------------------------
def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the training years in one aggregate; nothing is stored and no other year is read."""
    years = feat.DEFAULT_SPLITS["train"]
    chain = Chain(spark, tables_dir, time_range=tu.year_bounds_utc(*feat.year_range(years)))
    return scaling.fit(chain.dataset({"train": years}))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(spark, tables_dir).rows.select(*KEY, "split", "features")


def unstandardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(spark, tables_dir)
    rows = p.rows.where(F.col("split").isin("train", "valid"))
    return rows.select(*KEY, "split", p.scaler.subset(TARGETS).inverse(F.col("targets")).alias("targets"))


def prepare_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(spark, tables_dir).rows


def sequences(spark: SparkSession, tables_dir: str, w: int = 24, contiguous: bool = False) -> DataFrame:
    samples = build_sequences(prepare(spark, tables_dir).rows, w, contiguous=contiguous)
    return samples.select("country_code", "split", "hourly", "inputs", "targets")


def positional_encoding(spark: SparkSession, tables_dir: str, w: int = 24) -> DataFrame:
    """Sequence samples with the sine and cosine encoding of each hour's place added to its features."""
    samples = sequences(spark, tables_dir, w)
    places = calendar.positional_encoding(w, len(FEATURES))
    encoded = F.zip_with("inputs", places, lambda row, place: F.zip_with(row, place, lambda x, p: x + p))
    return samples.select("country_code", "split", "hourly", encoded.alias("encoded"))


def sequence_timestamps(spark: SparkSession, tables_dir: str, w: int = 24) -> DataFrame:
    numbered = number_rows(prepare(spark, tables_dir).rows)
    return numbered.where(F.col("position") > w).select(
        "country_code", "split", "hourly", F.col("position").cast("long"))

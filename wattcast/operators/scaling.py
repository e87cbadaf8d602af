"""Standard scaling with statistics fitted on the training rows only.

The statistics are one global aggregate (partial per partition, merged once)
giving, per column, the count, mean and population standard deviation; a
constant column (minimum equals maximum) gets scale exactly 1. The sixteen
(mean, scale) pairs are tiny, so they are collected once and applied as
literal arrays inside ``transform`` -- JVM-side and code-generated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.schemas import FEATURES, TARGETS


def fit(train: DataFrame, columns: Sequence[str] = (*FEATURES, *TARGETS)) -> DataFrame:
    """(column, n, mean, scale) for each column over the given rows."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_pop(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    wide = train.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
        F.when(F.col(f"{c}__n") == 0, F.lit(None).cast("double"))
         .when(F.col(f"{c}__min") == F.col(f"{c}__max"), F.lit(1.0))
         .otherwise(F.col(f"{c}__std")).alias("scale")) for c in columns])
    return wide.select(F.inline(rows))


@dataclass(frozen=True)
class Scaler:
    """Fitted per-column statistics, in a fixed column order."""

    columns: tuple[str, ...]
    mean: tuple[float | None, ...]
    scale: tuple[float | None, ...]

    @classmethod
    def from_stats(cls, stats: DataFrame | list, columns: Sequence[str]) -> "Scaler":
        rows = stats.collect() if isinstance(stats, DataFrame) else stats
        by_name = {r["column"]: r for r in rows}
        return cls(tuple(columns), tuple(by_name[c]["mean"] for c in columns),
                   tuple(by_name[c]["scale"] for c in columns))

    def to_dict(self) -> dict:
        return {"columns": list(self.columns), "mean": list(self.mean), "scale": list(self.scale)}

    @classmethod
    def from_dict(cls, saved: dict) -> "Scaler":
        return cls(tuple(saved["columns"]), tuple(saved["mean"]), tuple(saved["scale"]))

    def rescale(self, arr: Column, to: "Scaler") -> Column:
        """Values scaled by these statistics, scaled by those of ``to`` instead."""
        return to.transform(self.inverse(arr))

    def subset(self, columns: Sequence[str]) -> "Scaler":
        idx = [self.columns.index(c) for c in columns]
        return Scaler(tuple(columns), tuple(self.mean[i] for i in idx),
                      tuple(self.scale[i] for i in idx))

    def _lits(self):
        return (F.array(*[F.lit(m).cast("double") for m in self.mean]),
                F.array(*[F.lit(s).cast("double") for s in self.scale]))

    def transform(self, arr: Column) -> Column:
        """Elementwise (x - mean) / scale; NULL stays NULL."""
        means, scales = self._lits()
        return F.transform(arr, lambda x, i: (x - F.get(means, i)) / F.get(scales, i))

    def inverse(self, arr: Column) -> Column:
        """Elementwise z * scale + mean (no clipping)."""
        means, scales = self._lits()
        return F.transform(arr, lambda z, i: z * F.get(scales, i) + F.get(means, i))

    def transform_value(self, column: str, value: Column) -> Column:
        i = self.columns.index(column)
        return (value - F.lit(self.mean[i])) / F.lit(self.scale[i])

    def inverse_value(self, column: str, value: Column) -> Column:
        i = self.columns.index(column)
        return value * F.lit(self.scale[i]) + F.lit(self.mean[i])

"""Model inputs: calendar and weather features, targets and year splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions import calendar as cal
from wattcast.functions import timeutil as tu
from wattcast.operators.capacity import capacity_by_year, target_columns
from wattcast.schemas import FEATURES, TARGETS

CALENDAR = FEATURES[:6]
WEATHER_INPUTS = FEATURES[6:]


def calendar_features(features: DataFrame) -> DataFrame:
    return features.select("country_code", "hourly", *cal.calendar_encoding("hourly"))


def cyclical_hour(features: DataFrame) -> DataFrame:
    return features.select("country_code", "hourly", *cal.hour_encoding("hourly"))


def with_feature_columns(features: DataFrame) -> DataFrame:
    """The view's rows with the six calendar columns added."""
    return features.select("*", *cal.calendar_encoding("hourly"))


def feature_matrix(features: DataFrame) -> DataFrame:
    """The twelve model inputs per zone and hour as one array, in model order."""
    wide = with_feature_columns(features)
    return wide.select("country_code", "hourly",
                       F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))


def time_window(df: DataFrame, start, end, column: str = "hourly") -> DataFrame:
    """Rows with ``start <= column < end`` (half-open)."""
    return df.where(tu.in_range(column, tu.utc_instant(start), tu.utc_instant(end)))


YearRange = Sequence[int]
DEFAULT_SPLITS = {"train": (2020, 2022), "valid": (2023, 2023), "test": (2024, 2024)}


def year_range(years: YearRange) -> tuple[int, int]:
    """``[y]`` or ``[first, last]`` as an inclusive pair; anything else is rejected."""
    years = list(years)
    if len(years) == 1:
        return int(years[0]), int(years[0])
    if len(years) == 2 and int(years[0]) <= int(years[1]):
        return int(years[0]), int(years[1])
    raise ValueError(f"expected [year] or [first, last] with first <= last, got {years}")


def check_splits(splits: dict[str, YearRange]) -> dict[str, tuple[int, int]]:
    ranges = {name: year_range(years) for name, years in splits.items()}
    ordered = sorted(ranges.items(), key=lambda kv: kv[1])
    for (a, (_, a_last)), (b, (b_first, _)) in zip(ordered, ordered[1:]):
        if b_first <= a_last:
            raise ValueError(f"splits {a} and {b} overlap")
    return ranges


def split_label(year_col, ranges: dict[str, tuple[int, int]]):
    label = None
    for name, (first, last) in ranges.items():
        cond = year_col.between(first, last)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def years_filter(ranges: dict[str, tuple[int, int]], column: str = "hourly"):
    """A pushed-down timestamp filter covering the split years."""
    cond = None
    for first, last in ranges.values():
        start, end = tu.year_bounds_utc(first, last)
        c = tu.in_range(column, start, end)
        cond = c if cond is None else cond | c
    return cond


def year_split(features: DataFrame, splits: dict[str, YearRange] | None = None) -> DataFrame:
    """Label rows train / valid / test by UTC calendar year; other years drop out."""
    ranges = check_splits(splits or DEFAULT_SPLITS)
    year = tu.utc_year("hourly")
    return (features.where(years_filter(ranges))
                    .select("country_code", "hourly", year.alias("year"),
                            split_label(year, ranges).alias("split")))


def dataset(features: DataFrame, capacity_years: DataFrame,
            splits: dict[str, YearRange] | None = None, check: bool = True) -> DataFrame:
    """Wide model rows: key, year, split, the twelve features and the four targets."""
    ranges = check_splits(splits or DEFAULT_SPLITS)
    rows = features.where(years_filter(ranges))
    rows = capacity_by_year(rows, capacity_years, check=check)
    rows = with_feature_columns(rows)
    return rows.select("country_code", "hourly", "year",
                       split_label(F.col("year"), ranges).alias("split"),
                       *[F.col(c).cast("double").alias(c) for c in FEATURES],
                       *target_columns())


def targets_long(wide: DataFrame, keys: Sequence[str] = ("country_code", "hourly")) -> DataFrame:
    """One row per (key..., target) with the target's value as ``actual``."""
    return wide.unpivot(list(keys), list(TARGETS), "target", "actual")

"""Latest-delivery de-duplication.

Market readings are re-delivered: the same reading key lands again with a
revised value and a later ``fetched_at``, and exact repeats occur. The rule is
"latest ``fetched_at`` wins; among equal landing times the larger value wins,
NULL lowest". It is one aggregate of ``max(struct(order..., value...))``:
structs compare field by field with NULL lowest, which is exactly that rule.
The aggregate is planned with a partial (map-side) step, so a hot key never
sends all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_struct(order: Sequence[str | Column], values: Sequence[str | Column] = ()) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in [*order, *values]]
    return F.max(F.struct(*cols))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``(order..., values...)`` tuple."""
    return (df.groupBy(*keys)
              .agg(latest_struct(order, values).alias("_latest"))
              .select(*keys, "_latest.*"))

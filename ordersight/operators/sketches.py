"""Approximate aggregates for very large order tables: one cheap pass, stated error.

Spark's ``percentile_approx`` keeps a mergeable quantile summary whose rank
error is at most ``1 / accuracy`` of the rows, and ``approx_count_distinct`` is
HyperLogLog++ with a chosen relative standard deviation; both combine map-side
so a hot key costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of approximate percentiles, as a fraction of the rows.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of approximate distinct counts.
DISTINCT_RSD = 0.01


def approx_percentiles(df: DataFrame, value: str, probs: Sequence[float], accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """One row per probability: ``percentile`` and a stored ``value`` within the rank error."""
    arr = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    return df.agg(arr.alias("_v")).select(F.inline(F.arrays_zip(probs_arr.alias("percentile"), F.col("_v").alias("value"))))


def approx_distinct_by(df: DataFrame, keys: Sequence[str], value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row counts and approximate distinct ``value`` counts per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.approx_count_distinct(value, rsd).alias("approx_distinct"))

"""Approximate per-group aggregates with bounded memory per group.

Both sketches merge partial states, so a hot group is summarised inside each
task before the shuffle and never held whole in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketch size (log2 of nominal entries): exact up to 16384 distinct
# values per group, about 0.8% relative standard error beyond.
DEFAULT_LG_ENTRIES = 14
# Rank accuracy of the quantile summary: relative rank error 1/accuracy.
DEFAULT_ACCURACY = 10000


def approx_distinct(df: DataFrame, key: str, value: str, name: str, lg_entries: int = DEFAULT_LG_ENTRIES) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key`` from a mergeable theta sketch."""
    sketch = F.theta_sketch_agg(F.col(value), lg_entries)
    return df.groupBy(key).agg(F.theta_sketch_estimate(sketch).cast("double").alias(name))


def approx_median(df: DataFrame, key: str, value: str, name: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """An observed value near the middle of each group's ``value`` distribution."""
    rated = df.where(F.col(value).isNotNull())
    return rated.groupBy(key).agg(F.percentile_approx(value, 0.5, accuracy).alias(name))

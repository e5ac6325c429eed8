"""Intermediate results kept as Parquet in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyframes.sinks.stored import stored

__all__ = ["numbered", "stored"]


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a number for each row in ``column``, stored so that no later step draws others."""
    return stored(df.withColumn(column, F.monotonically_increasing_id()), "numbered")

"""Intermediate results kept as Parquet in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyframes.session import checkpoint_dir, run_id


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as a scan of what was written.

    Later steps read the files instead of repeating the work, and a lost executor
    costs at most the tasks that it was running.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Typed Parquet tables of the movie data set.

The tables live as ``<data_dir>/<name>.parquet``. Reading goes through
``spark.read.parquet`` so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVIE_TABLES = (
    "movie_catalog",
    "movie_ratings",
    "movie_tags",
    "member_accounts",
    "viewer_profiles",
    "movie_listing",
    "profile_cells",
    "cell_deletes",
    "note_changes",
    "raw_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; callers select the columns they need right after."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every row of a table as typed records, values unchanged and unordered."""
    return read_table(spark, data_dir, name)


def register_views(spark: SparkSession, data_dir: str, names=MOVIE_TABLES) -> None:
    """Register tables as temporary views under their own names, for SQL."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)

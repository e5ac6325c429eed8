"""Writing results as catalog tables and text exports.

Each write goes to a fresh folder below the warehouse, as a staging table. Once
that write has finished, one catalog change points the target table at the new
folder, so a reader sees the old table or the new one and a stop leaves either.
Only a table whose columns or buckets change is dropped and named anew.
Nothing is deleted: earlier versions' folders are left for the operator's
retention policy. Text exports likewise go to a new folder per run, and the
last folder in name order is the newest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyframes.session import DEFAULT_DATABASE, ensure_database, run_id, warehouse_dir


def table_folder(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE, version: str | None = None) -> str:
    return f"{warehouse_dir(spark)}/{database}.db/{name}/v-{version or run_id()}"


@dataclass
class Staged:
    """A finished table that readers of ``target`` do not see yet."""

    spark: SparkSession
    table: str
    target: str
    folder: str


def save_table(df: DataFrame, name: str, **options) -> DataFrame:
    """Create or replace table ``name`` with the rows of ``df`` and read it back; options as for ``stage_table``."""
    return publish_tables([stage_table(df, name, **options)])[0]


def stage_table(
    df: DataFrame,
    name: str,
    *,
    database: str = DEFAULT_DATABASE,
    compression: str = "zstd",
    bucket_by: Sequence[str] | None = None,
    buckets: int | None = None,
    sort_by: Sequence[str] | None = None,
) -> Staged:
    """Write the rows of ``df`` for table ``database.name`` without changing it.

    ``compression`` is the Parquet codec: zstd by default (gzip's size at about a
    quarter of its write time here); ``"gzip"`` and the others Parquet supports
    can be chosen.
    With ``buckets``, rows are hash-partitioned by ``bucket_by`` into that many
    buckets and sorted by key inside each, so later joins and aggregations on
    the key skip the shuffle. Rows are first range-partitioned by bucket and key:
    the write stays parallel, and a bucket's files in name order are sorted.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    version = run_id()
    folder = table_folder(spark, name, database, version)
    staged = Staged(spark, f"`{database}`.`{name}__{version}`", f"`{database}`.`{name}`", folder)
    key = list(bucket_by or [])
    rows = df
    if buckets:
        rows = df.repartitionByRange(F.pmod(F.hash(*key), F.lit(buckets)), *(sort_by or key))
    writer = rows.write.format("parquet").option("compression", compression).option("path", staged.folder)
    if buckets:
        writer = writer.bucketBy(buckets, *key).sortBy(*(sort_by or key))
    writer.mode("errorifexists").saveAsTable(staged.table)
    return staged


def publish_tables(staged: Sequence[Staged]) -> list[DataFrame]:
    """Point each target table at its staged rows, one catalog change after the other."""
    tables = []
    for own in staged:
        spark = own.spark
        if spark.catalog.tableExists(own.target) and _definition(spark, own.target) == _definition(spark, own.table):
            spark.sql(f"ALTER TABLE {own.target} SET LOCATION '{own.folder}'")
            spark.catalog.refreshTable(own.target)
            spark.sql(f"DROP TABLE {own.table}")  # an external table: its files stay
        else:
            spark.sql(f"DROP TABLE IF EXISTS {own.target}")
            spark.sql(f"ALTER TABLE {own.table} RENAME TO {own.target}")
        tables.append(spark.table(own.target))
    return tables


def _definition(spark: SparkSession, table: str) -> tuple:
    """What must agree for one table's files to serve as the other's."""
    parts = ("Num Buckets", "Bucket Columns", "Sort Columns", "Provider")
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return spark.table(table).schema.simpleString(), *(details.get(p) for p in parts)


def export_folder(spark: SparkSession, name: str, version: str | None = None) -> str:
    """A new folder for one run of an export job, below the warehouse.

    Each run writes its own folder (``exports/<name>/v-<run>``). Runs are named by
    their time, so the last folder in name order is the current export; earlier
    runs' files are left for retention.
    """
    return f"{warehouse_dir(spark)}/exports/{name}/v-{version or run_id()}"


def export_lines(df: DataFrame, path: str, files: int = 1, order_by: Sequence[str] | None = None) -> None:
    """Write the one string column of ``df`` as text files to the new folder ``path``.

    With ``order_by`` the lines are range-partitioned and sorted, so the files
    read in name order give the lines in key order; ``files`` = 1 gives one file.
    The folder must not exist yet: an export never deletes earlier output.
    """
    if order_by:
        df = df.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by)
    else:
        df = df.repartition(files)
    line = [c for c in df.columns if c not in (order_by or [])]
    df.select(F.col(line[0])).write.mode("errorifexists").text(path)

"""Keyed tables stored in parts, for merges that rewrite only the parts they touch.

A row's key decides its part. Each version of a table is a catalog table partitioned by
``part``, and each partition names its own folder: a merge writes new folders for the
parts that it changes, and its version names the old folders for all others. Readers use a
view, which is replaced in one catalog change, so they see the old rows or the new ones
and a stop leaves either.

Versions are also bucketed by key, with one bucket for each part. Spark therefore joins
stored rows with changes where they lie: a merge shuffles the changes, not the table.

Earlier versions stay readable as ``<name>__<version>``. Once such a table is dropped,
folders that no other version names can go too; nothing is removed here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyframes.operators.keyed import upsert
from keyframes.session import DEFAULT_DATABASE, ensure_database, run_id
from keyframes.sinks.stored import stored
from keyframes.sinks.tables import table_folder

#: Choose so many that one part fits in a task at the size the table will reach.
PARTS = 64
_PART, _LATER = "part", "_later"


def _part(key: Sequence[str], parts: int) -> Column:
    """The part of a row, which is also its bucket."""
    return F.pmod(F.hash(*key), F.lit(parts))


def create_parts(
    rows: DataFrame, name: str, key: Sequence[str], *, parts: int = PARTS, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Store ``rows``, which have one row per ``key``, as ``database.name`` in ``parts`` parts; any earlier rows are replaced.

    The whole key is hashed, so parts stay even where one user or movie has a large share
    of the rows. Null keys are keys like others. No column may be named ``part``.
    """
    ensure_database(rows.sparkSession, database)
    return _publish(_gathered(rows, key, parts), name, database, key, parts, {})


def merge_parts(changes: DataFrame, name: str, *, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Put ``changes``, which have one row per key, into a table made by ``create_parts``.

    A changed row takes the place of the stored one with its key, and a row with a new key
    is added. Rows that the table already holds as they are count as no change, so a second
    merge of the same rows writes nothing. Parts without a changed row keep their files.

    Only one merge may run on a table at a time: of two, the later one to finish wins.
    """
    spark = changes.sparkSession
    properties = _properties(spark, name, database)
    key = properties["keyed.key"].split(",")
    if "keyed.buckets" not in properties:  # stored before parts were buckets
        create_parts(spark.table(f"`{database}`.`{name}`"), name, key, parts=int(properties["keyed.parts"]), database=database)
        properties = _properties(spark, name, database)
    parts, table = int(properties["keyed.buckets"]), spark.table(properties["keyed.version"])
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema if f.name != _PART]
    changes = stored(changes.select(*columns).withColumn(_PART, _part(key, parts)), f"{name}-changes")
    # Joins by bucket find no keys with a null; rows with such keys are compared and grouped apart.
    with_null = reduce(or_, [F.col(k).isNull() for k in key])

    # At most one number for each part comes to the driver here and below.
    named = table.where(F.col(_PART).isin(_numbers(changes)))
    found = named.join(_keys(changes, key), key, "left_semi").unionByName(named.where(with_null))
    changed = _numbers(changes.subtract(found.select(*changes.columns)))
    if not changed:
        return spark.table(f"`{database}`.`{name}`")
    before, changes = (rows.where(F.col(_PART).isin(changed)) for rows in (table, changes))
    kept = before.where(~with_null).join(_keys(changes, key), key, "left_anti").select(*table.columns)
    others = before.where(with_null).withColumn(_LATER, F.lit(0))
    written = upsert(others, changes.withColumn(_LATER, F.lit(1)), key, _LATER, keep_order=False)
    rows = kept.unionByName(_gathered(written, key, parts))
    return _publish(rows, name, database, key, parts, part_folders(table))


def part_folders(table: DataFrame) -> dict[int, str]:
    """The folder of each part of one version."""
    folders = {unquote(file).rpartition("/")[0] for file in table.inputFiles()}
    return {int(folder.rpartition("=")[2]): folder for folder in folders}


def current_version(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The rows that readers of ``name`` see now, with their ``part``."""
    return spark.table(_properties(spark, name, database)["keyed.version"])


def _properties(spark: SparkSession, name: str, database: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}


def _keys(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys to look up in stored rows: each task holds those of one part and reads the stored rows past them."""
    return changes.select(*key).hint("shuffle_hash")


def _gathered(rows: DataFrame, key: Sequence[str], parts: int) -> DataFrame:
    """``rows`` with their part, each part gathered for one writer, or for several if it is too large for one."""
    return rows.withColumn(_PART, _part(key, parts)).hint("rebalance", _PART)


def _numbers(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(_PART).distinct().collect()]


def _publish(
    rows: DataFrame, name: str, database: str, key: Sequence[str], parts: int, earlier: Mapping[int, str]
) -> DataFrame:
    """Write ``rows`` as new parts and show readers these and, for all other parts, the ``earlier`` folders."""
    spark = rows.sparkSession
    version = run_id()
    folder, table = table_folder(spark, name, database, version), f"`{database}`.`{name}__{version}`"
    writer = rows.write.format("parquet").option("compression", "zstd").option("path", folder)
    writer.partitionBy(_PART).bucketBy(parts, *key).saveAsTable(table)

    written = part_folders(spark.table(table))
    places = [f"PARTITION ({_PART} = {n}) LOCATION '{place}'" for n, place in sorted(earlier.items()) if n not in written]
    if places:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(places)}")
    properties = {"keyed.version": table, "keyed.key": ",".join(key), "keyed.buckets": parts}
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.`{name}` "
        f"TBLPROPERTIES ({', '.join(f'{k!r} = {str(v)!r}' for k, v in properties.items())}) "
        f"AS SELECT {', '.join(f'`{c}`' for c in rows.columns if c != _PART)} FROM {table}"
    )
    return spark.table(f"`{database}`.`{name}`")

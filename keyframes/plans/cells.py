"""Jobs over the versioned profile cells and their delete requests.

``profile_cells`` holds puts in write order (``seq``); a put without ``ts``
takes the write time. ``cell_deletes`` holds delete requests of eight kinds,
all later than the puts they target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyframes.operators import cells as ops
from keyframes.sinks.tables import save_table
from keyframes.sources.tables import read_table

VERSION_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
# The row, family and qualifier whose history the history job reads, and how many versions.
HISTORY_ROW = "user#000000000001"
HISTORY_FAMILY = "info"
HISTORY_QUALIFIER = "name"
HISTORY_VERSIONS = 10
# Versions a full scan returns per column.
SCAN_VERSIONS = 10
# Family and column read by the family and column jobs.
SELECTED_FAMILY = "prefs"
SELECTED_COLUMN = ("info", "email")
# Qualifiers of the typed profile record built from the 'info' family.
PROFILE_FIELDS = ("name", "email", "city", "lang")

VERSIONS_SQL = f"""
SELECT row_key, family, qualifier, coalesce(ts, {ops.DEFAULT_WRITE_TIME}) AS ts, value, seq FROM profile_cells
QUALIFY row_number() OVER (
  PARTITION BY row_key, family, qualifier, coalesce(ts, {ops.DEFAULT_WRITE_TIME}) ORDER BY seq DESC) = 1
"""

NUMBERED_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC)::INTEGER AS version
FROM ({VERSIONS_SQL})
"""


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_cells")


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.put_versions(_cells(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_deletes")


PUT_VERSIONS_SQL = VERSIONS_SQL


def put_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version per (column, ts), the latest put at a timestamp winning; written as table profile_history."""
    return save_table(_versions(spark, data_dir), "profile_history")


LATEST_CELLS_SQL = f"SELECT row_key, family, qualifier, ts, value FROM ({NUMBERED_SQL}) WHERE version = 1"


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest value of every column of every row."""
    return ops.latest_cells(_cells(spark, data_dir))


CELL_HISTORY_SQL = f"""
SELECT version, ts, value FROM ({NUMBERED_SQL})
WHERE row_key = '{HISTORY_ROW}' AND family = '{HISTORY_FAMILY}' AND qualifier = '{HISTORY_QUALIFIER}'
  AND version <= {HISTORY_VERSIONS}
"""


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 10 versions of one column of one row, newest first."""
    return ops.cell_history(_cells(spark, data_dir), HISTORY_ROW, HISTORY_FAMILY, HISTORY_QUALIFIER, HISTORY_VERSIONS)


SCAN_VERSIONS_SQL = f"""
SELECT row_key, family, qualifier, ts, value, version FROM ({NUMBERED_SQL}) WHERE version <= {SCAN_VERSIONS}
"""


def scan_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 10 versions of every column of every row, numbered newest first."""
    return ops.numbered_versions(_cells(spark, data_dir), SCAN_VERSIONS).drop("seq")


RETAIN_VERSIONS_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM ({NUMBERED_SQL})
WHERE version <= CASE family WHEN 'info' THEN 3 WHEN 'prefs' THEN 1 WHEN 'activity' THEN 10 ELSE 1 END
"""


def retain_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions within each family's cap (info 3, prefs 1, activity 10, others 1)."""
    return ops.retain_versions(_cells(spark, data_dir))


COMPACT_HISTORY_SQL = RETAIN_VERSIONS_SQL


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history rewritten without overwritten or surplus versions, replacing table profile_history."""
    # With the columns that put_versions stores, one catalog change replaces the table.
    compacted = ops.compact_history(_cells(spark, data_dir), keep_seq=True)
    return save_table(compacted, "profile_history").select(*VERSION_COLUMNS)


COPY_MATCHING_CELLS_SQL = f"""
WITH latest AS (SELECT * FROM ({LATEST_CELLS_SQL}) WHERE family = 'info')
SELECT * FROM latest WHERE row_key IN (SELECT row_key FROM latest WHERE qualifier = 'lang' AND contains(value, 'de'))
"""


def copy_matching_cells(
    spark: SparkSession, data_dir: str, family: str = "info", qualifier: str = "lang", needle: str = "de"
) -> DataFrame:
    """The newest ``family`` cells of rows whose ``qualifier`` contains ``needle``, copied into table profile_cells_matching."""
    latest = ops.latest_cells(_cells(spark, data_dir).where(F.col("family") == family))
    return save_table(ops.copy_matching_rows(latest, family, qualifier, needle), "profile_cells_matching")


ROWS_TO_CELLS_SQL = """
SELECT CAST(movie_id AS VARCHAR) AS row_key, 'movies' AS family, 'title' AS qualifier, title AS value
FROM movie_catalog WHERE title IS NOT NULL
UNION ALL
SELECT CAST(movie_id AS VARCHAR), 'movies', 'genres', genres FROM movie_catalog WHERE genres IS NOT NULL
"""


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie record as one cell per non-NULL field in family 'movies'."""
    catalog = read_table(spark, data_dir, "movie_catalog")
    return ops.rows_to_cells(catalog, "movie_id", ["title", "genres"], "movies")


CELLS_TO_ROWS_SQL = f"""
WITH l AS ({LATEST_CELLS_SQL})
SELECT row_key,
  max(CASE WHEN qualifier = 'name' THEN value END) AS name, max(CASE WHEN qualifier = 'email' THEN value END) AS email,
  max(CASE WHEN qualifier = 'city' THEN value END) AS city, max(CASE WHEN qualifier = 'lang' THEN value END) AS lang
FROM l WHERE family = 'info' GROUP BY row_key
"""


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profile records from each row's newest 'info' cells."""
    return ops.cells_to_rows(ops.latest_cells(_cells(spark, data_dir)), "info", PROFILE_FIELDS)


SELECT_FAMILY_SQL = f"""
SELECT row_key, qualifier, ts, value FROM ({LATEST_CELLS_SQL}) WHERE family = '{SELECTED_FAMILY}'
"""


def select_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest cells of family 'prefs'; rows without one are absent."""
    return ops.select_family(ops.latest_cells(_cells(spark, data_dir)), SELECTED_FAMILY)


SELECT_COLUMN_SQL = f"""
SELECT row_key, value FROM ({LATEST_CELLS_SQL})
WHERE family = '{SELECTED_COLUMN[0]}' AND qualifier = '{SELECTED_COLUMN[1]}'
"""


def select_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest value of column info:email per row; rows lacking it are absent."""
    return ops.select_column(ops.latest_cells(_cells(spark, data_dir)), *SELECTED_COLUMN)


COUNT_TABLE_ROWS_SQL = "SELECT count(DISTINCT row_key)::BIGINT AS row_count FROM profile_cells"


def count_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct row keys in the cell table."""
    return ops.count_rows(_cells(spark, data_dir))


# Reference SQL for the single-kind delete jobs: versions without those a request of the kind removes.
_DELETE_MATCH = {
    "version": "r.row_key = v.row_key AND r.family = v.family AND r.qualifier = v.qualifier AND r.ts = v.ts",
    "column": "r.row_key = v.row_key AND r.family = v.family AND r.qualifier = v.qualifier",
    "column_upto": "r.row_key = v.row_key AND r.family = v.family AND r.qualifier = v.qualifier AND v.ts <= r.ts",
    "family": "r.row_key = v.row_key AND r.family = v.family",
    "family_upto": "r.row_key = v.row_key AND r.family = v.family AND v.ts <= r.ts",
    "family_version": "r.row_key = v.row_key AND r.family = v.family AND v.ts = r.ts",
    "row": "r.row_key = v.row_key",
}


def _delete_sql(kind: str) -> str:
    if kind == "latest":
        return f"""
WITH v AS ({NUMBERED_SQL})
SELECT row_key, family, qualifier, ts, value FROM v
WHERE NOT (version = 1 AND EXISTS (SELECT 1 FROM cell_deletes r WHERE r.kind = 'latest'
  AND r.row_key = v.row_key AND r.family = v.family AND r.qualifier = v.qualifier))
"""
    return f"""
WITH v AS ({VERSIONS_SQL})
SELECT row_key, family, qualifier, ts, value FROM v
WHERE NOT EXISTS (SELECT 1 FROM cell_deletes r WHERE r.kind = '{kind}' AND {_DELETE_MATCH[kind]})
"""


DELETE_LATEST_VERSION_SQL = _delete_sql("latest")
DELETE_EXACT_VERSION_SQL = _delete_sql("version")
DELETE_COLUMN_SQL = _delete_sql("column")
DELETE_COLUMN_UPTO_SQL = _delete_sql("column_upto")
DELETE_FAMILY_SQL = _delete_sql("family")
DELETE_FAMILY_UPTO_SQL = _delete_sql("family_upto")
DELETE_FAMILY_VERSION_SQL = _delete_sql("family_version")
DELETE_ROWS_SQL = _delete_sql("row")


def _delete_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    requests = _requests(spark, data_dir).where(F.col("kind") == kind)
    return ops.delete_versions(_versions(spark, data_dir), requests).select(*VERSION_COLUMNS)


def delete_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the newest version of each column named by a 'latest' request."""
    return _delete_kind(spark, data_dir, "latest")


def delete_exact_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the exact versions named by 'version' requests."""
    return _delete_kind(spark, data_dir, "version")


def delete_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all versions of columns named by 'column' requests."""
    return _delete_kind(spark, data_dir, "column")


def delete_column_upto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove a column's versions up to and including the request's ts."""
    return _delete_kind(spark, data_dir, "column_upto")


def delete_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove a row's whole family."""
    return _delete_kind(spark, data_dir, "family")


def delete_family_upto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove a family's versions up to and including the request's ts."""
    return _delete_kind(spark, data_dir, "family_upto")


def delete_family_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove a family's cells at exactly the request's ts."""
    return _delete_kind(spark, data_dir, "family_version")


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove whole rows by key; unknown keys are no-ops."""
    return _delete_kind(spark, data_dir, "row")


def apply_cell_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions left after the whole delete log, applied in seq order; written as table profile_cells_remaining."""
    remaining = ops.apply_deletes_in_order(_versions(spark, data_dir), _requests(spark, data_dir))
    return save_table(remaining.select(*VERSION_COLUMNS), "profile_cells_remaining")

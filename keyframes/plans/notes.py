"""Jobs over the change log of a table keyed by (count, name).

``note_changes`` holds upserts and deletes in ``seq`` order. An upsert may
name the ``comment`` column (``comment_given``) or leave it out; a delete
removes every row with its name. Invalid upserts (a NULL key part or a name
over 50 code points) change nothing and are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyframes.operators.keyed import apply_changes, constraint_violations, delete_where, rejected_changes
from keyframes.sinks.tables import save_table
from keyframes.sources.tables import read_table

NOTE_COLUMNS = ["count", "name", "comment"]
# The predicate of the delete job: rows whose comment is exactly this text.
DEFAULT_DELETE_COMMENT = "legacy value"

_VALID_UPSERTS_SQL = """
SELECT * FROM note_changes
WHERE op = 'upsert' AND "count" IS NOT NULL AND name IS NOT NULL AND length(name) <= 50
"""

APPLY_NOTE_CHANGES_SQL = f"""
WITH u AS ({_VALID_UPSERTS_SQL}),
d AS (SELECT name, max(seq) AS dseq FROM note_changes WHERE op = 'delete' AND name IS NOT NULL GROUP BY name),
s AS (SELECT u.* FROM u LEFT JOIN d USING (name) WHERE d.dseq IS NULL OR u.seq > d.dseq)
SELECT "count", name, (list(comment ORDER BY seq DESC) FILTER (WHERE comment_given))[1] AS comment
FROM s GROUP BY "count", name
"""


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "note_changes")


def apply_note_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after the whole change log, written as table notes in one commit.

    Invalid upserts go to table notes_rejected with their seq and reason.
    """
    changes = _changes(spark, data_dir)
    save_table(rejected_changes(changes), "notes_rejected")
    return save_table(apply_changes(changes), "notes").select(*NOTE_COLUMNS)


UPSERT_NOTE_COLUMNS_SQL = f"""
WITH u AS ({_VALID_UPSERTS_SQL})
SELECT "count", name, (list(comment ORDER BY seq DESC) FILTER (WHERE comment_given))[1] AS comment
FROM u GROUP BY "count", name
"""


def upsert_note_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the upserts applied: unnamed columns keep their value, named NULLs clear it."""
    return apply_changes(_changes(spark, data_dir), with_deletes=False)


DELETE_NOTES_WHERE_SQL = f"""
WITH t AS ({UPSERT_NOTE_COLUMNS_SQL})
SELECT * FROM t WHERE NOT coalesce(comment = '{DEFAULT_DELETE_COMMENT}', false)
"""


def delete_notes_where(spark: SparkSession, data_dir: str, comment: str = DEFAULT_DELETE_COMMENT) -> DataFrame:
    """The upserted table without rows whose comment equals ``comment``; NULL comments stay."""
    table = upsert_note_columns(spark, data_dir)
    return delete_where(table, F.col("comment") == comment)


CHECK_NOTE_CONSTRAINTS_SQL = """
SELECT seq, 'count_null' AS rule FROM note_changes WHERE op = 'upsert' AND "count" IS NULL
UNION ALL SELECT seq, 'name_null' FROM note_changes WHERE op = 'upsert' AND name IS NULL
UNION ALL SELECT seq, 'name_too_long' FROM note_changes WHERE op = 'upsert' AND length(name) > 50
"""


def check_note_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and CHAR(50) violations of the key columns, one row per (seq, rule)."""
    upserts = _changes(spark, data_dir).where(F.col("op") == "upsert")
    return constraint_violations(upserts, "seq", ("count", "name"), {"name": 50})

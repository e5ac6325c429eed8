"""Deliveries merged into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyframes.plans.loads import RATING_ORDER, load_lines, load_sql
from keyframes.plans.movies import CURRENT_RATINGS_SQL, current_ratings
from keyframes.sinks.parts import PARTS, create_parts, merge_parts
from keyframes.sinks.tables import save_table
from keyframes.sources.tables import read_table
from keyframes.sources.text import RATINGS

RATING_KEY = ("user_id", "movie_id")

MERGE_NEW_RATINGS_SQL = f"""
WITH d AS ({load_sql(RATINGS, key=RATING_KEY, order=RATING_ORDER)})
SELECT * FROM d
UNION ALL
SELECT * FROM ({CURRENT_RATINGS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.user_id = c.user_id AND d.movie_id = c.movie_id)
"""


def merge_delivery(lines: DataFrame, name: str = "current_ratings") -> DataFrame:
    """Merge the ratings.dat lines of ``lines`` into the stored table ``name`` of current ratings.

    A delivered rating replaces the stored one of its user and movie, whatever the times of
    both. Malformed lines go to table ``<name>_quarantine``.
    """
    loaded = load_lines(lines, RATINGS, key=RATING_KEY, strict=False)
    save_table(loaded.quarantine, f"{name}_quarantine")
    return merge_parts(loaded.table, name)


def merge_new_ratings(spark: SparkSession, data_dir: str, parts: int = PARTS) -> DataFrame:
    """Store everyone's current ratings in parts, then merge the newly delivered ratings.dat lines into them."""
    create_parts(current_ratings(spark, data_dir), "current_ratings", RATING_KEY, parts=parts)
    return merge_delivery(read_table(spark, data_dir, "raw_lines"))

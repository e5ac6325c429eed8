"""What users do over time: sessions, retention and profiles as they were at a moment.

A user may hold a large share of all rows. Rows are therefore dealt out by user and span of
time, and what a span needs from earlier ones is carried on to it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyframes.operators.cells import put_versions
from keyframes.operators.movies import month_of

#: Seconds without activity after which the next row starts a new session.
SESSION_GAP = 1800
#: Milliseconds of a user's ratings and profile versions that are put in order together.
PROFILE_SPAN = 90 * 86_400_000


def activity_sessions(ratings: DataFrame, tags: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each user's ratings and tags in sessions without a pause of more than ``gap`` seconds.

    The order of arrival does not matter. Rows are shuffled once, by user and span of time, in
    which copies of a line meet as well. Sessions are found in each span; only those
    near its ends can go on in the next one and are then linked.
    """
    width = max(86_400, 48 * gap)
    columns = ["user_id", "ts", "movie_id", "line_no"]
    lines = ratings.select(*columns, F.lit(1).alias("rating")).unionByName(tags.select(*columns, F.lit(0).alias("rating")))
    group = ["user_id", "span"]
    lines = lines.withColumn("span", F.col("ts") - F.pmod("ts", F.lit(width))).repartition(*group)
    lines = lines.dropDuplicates([*group, "rating", "line_no"])
    parts = _with_start(lines, group, "ts", "ts", gap).groupBy(*group, "started_at").agg(
        F.max("ts").alias("ended_at"),
        F.sum("rating").alias("ratings"),
        F.sum(1 - F.col("rating")).alias("tags"),
        F.collect_set("movie_id").alias("seen"),
    )
    near_end = (F.col("started_at") - F.col("span") <= gap) | (F.col("span") + width - F.col("ended_at") <= gap)
    near_end = F.coalesce(near_end, F.lit(False))
    result = ["user_id", "started_at", "ended_at", "ratings", "tags"]
    whole = parts.where(~near_end).select(*result, F.size("seen").cast("bigint").alias("movies"))
    linked = _with_start(parts.where(near_end).withColumnRenamed("started_at", "from"), ["user_id"], "from", "ended_at", gap)
    # One row for each movie of a part; the first also stands for the part's counts.
    linked = linked.select(*result, F.posexplode_outer("seen").alias("place", "movie_id"))
    once = F.coalesce("place", F.lit(0)) == 0
    linked = linked.groupBy("user_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"),
        F.sum(F.when(once, F.col("ratings"))).alias("ratings"),
        F.sum(F.when(once, F.col("tags"))).alias("tags"),
        F.count_distinct("movie_id").alias("movies"),
    )
    return whole.unionByName(linked)


def _with_start(rows: DataFrame, group: list[str], start: str, end: str, gap: int) -> DataFrame:
    """Add ``started_at``: the latest ``start`` so far that lies more than ``gap`` after the ``end`` before it."""
    order = Window.partitionBy(*group).orderBy(start)
    before = F.lag(end).over(order)
    rows = rows.withColumn("__new", F.when(before.isNull() | (F.col(start) - before > gap), F.col(start)))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("started_at", F.max("__new").over(so_far)).drop("__new")


def user_retention(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """By first active month, how many users were active again in each later month.

    Rows become one for each user and month before anything else, so repeats and users
    with very many rows weigh nothing.
    """
    active = ratings.select("user_id", "ts").unionByName(tags.select("user_id", "ts"))
    active = active.select("user_id", month_of(F.col("ts")).alias("month")).distinct()
    active = active.withColumn("start_month", F.min("month").over(Window.partitionBy("user_id")))
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    later = (number("month") - number("start_month")).alias("months_later")
    counts = active.groupBy("start_month", later).agg(F.count("*").alias("users"))
    # Every user is active in the first month, which has the largest count.
    everyone = F.max("users").over(Window.partitionBy("start_month"))
    return counts.withColumn("share", F.col("users") / everyone)


def with_profile_at_time(ratings: DataFrame, cells: DataFrame, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Each rating line with what the user's profile said at that moment.

    ``fields`` names the new columns, each with the family and qualifier of its cells. Ratings
    and cell versions are shuffled once, by user and span of time, and put in order there; the
    newest version so far is then a running maximum. What was newest before a span comes from
    one row for each user and span. Cell times are milliseconds, rating times seconds.
    """
    lines = ratings.select("user_id", (F.col("ts") * 1000).alias("at"), F.lit(1).alias("kind"), "line_no", "movie_id", "rating")
    named = {c: (F.col("family") == family) & (F.col("qualifier") == name) for c, (family, name) in fields.items()}
    wanted = F.lit(False)
    for condition in named.values():
        wanted = wanted | condition
    user = F.substring("row_key", 6, 1_000).try_cast("bigint")
    versions = put_versions(cells.where(wanted)).withColumn("user_id", user).where(F.col("row_key") == _row_key("user_id"))
    versions = versions.groupBy("user_id", F.col("ts").alias("at"), F.lit(0).alias("kind")).agg(
        *(F.max(F.when(condition, F.struct("ts", "value"))).alias(c) for c, condition in named.items())
    )
    group = ["user_id", "span"]
    both = lines.unionByName(versions, allowMissingColumns=True)
    both = both.withColumn("span", F.col("at") - F.pmod("at", F.lit(PROFILE_SPAN))).repartition(*group)

    earlier = Window.partitionBy("user_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = both.groupBy(*group).agg(*(F.max(c).alias(c) for c in fields))
    before = before.select(*group, *(F.max(c).over(earlier).alias(f"before_{c}") for c in fields))
    so_far = Window.partitionBy(*group).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    # Copies of a line are equal and meet in its span.
    known = both.distinct().withColumns({c: F.max(c).over(so_far) for c in fields}).where("kind = 1").join(before, group, "left")
    values = [F.coalesce(c, f"before_{c}")["value"].alias(c) for c in fields]
    return known.select("line_no", "user_id", "movie_id", "rating", F.expr("at div 1000").alias("ts"), *values)


def _row_key(column: str) -> Column:
    """The row key of a user's cells: the id, padded to 12 digits."""
    user = F.col(column).cast("string")
    return F.concat(F.lit("user#"), F.lpad(user, F.greatest(F.lit(12), F.length(user)), F.lit("0")))

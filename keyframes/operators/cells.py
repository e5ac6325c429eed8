"""Versioned cells in long form: puts, latest values, history, retention, deletes.

A cell is ``(row_key, family, qualifier, ts) -> value``; ``seq`` is the write
order. ``(row_key, family, qualifier)`` is a column. These are queries over a
history table, expressed as aggregations, ranking windows and anti joins.

Skew: one row key (or one column) may hold a large share of all versions.
Latest values are plain aggregates, so each task combines its own rows first.
Version ranks filtered by a literal limit plan as a group limit that trims
each column before the shuffle. Delete requests meet the versions in one
anti join per scope (row, family, column, exact version) on that scope's full
key, against requests reduced to one row per key; adaptive execution splits
a join partition when a key is hot or broadcasts a measured small request side.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from keyframes.functions.strings import contains_text
from keyframes.operators.ordering import in_ranges
from keyframes.session import checkpoint_dir

COLUMN = ["row_key", "family", "qualifier"]
VERSION_KEY = [*COLUMN, "ts"]
# The write time given to puts without a timestamp: 2027-01-01 00:00 UTC in epoch milliseconds.
DEFAULT_WRITE_TIME = 1798761600000
# Versions kept per family by the history table (the cap the source tables were built with).
DEFAULT_RETENTION = {"info": 3, "prefs": 1, "activity": 10}
# A family without its own cap keeps one version.
DEFAULT_FAMILY_LIMIT = 1
DELETE_KINDS = (
    "latest",
    "version",
    "column",
    "column_upto",
    "family",
    "family_upto",
    "family_version",
    "row",
)


def with_write_time(cells: DataFrame, write_time: int = DEFAULT_WRITE_TIME) -> DataFrame:
    """A put without a timestamp takes the write time."""
    return cells.withColumn("ts", F.coalesce(F.col("ts"), F.lit(write_time).cast("bigint")))


def put_versions(cells: DataFrame, write_time: int = DEFAULT_WRITE_TIME) -> DataFrame:
    """One version per (column, ts): a later put at the same timestamp overwrites.

    Value and seq come from the put with the largest seq; exact repeats are one put.
    """
    last = F.max(F.struct(F.col("seq"), F.col("value"))).alias("__last")
    return (
        with_write_time(cells, write_time)
        .groupBy(*VERSION_KEY)
        .agg(last)
        .select(*VERSION_KEY, F.col("__last.value").alias("value"), F.col("__last.seq").alias("seq"))
    )


def _with_seq(cells: DataFrame) -> DataFrame:
    return cells if "seq" in cells.columns else cells.withColumn("seq", F.lit(0).cast("bigint"))


def latest_cells(cells: DataFrame, write_time: int = DEFAULT_WRITE_TIME) -> DataFrame:
    """The newest version of every column: largest ts, then largest seq.

    Works on raw puts as well as on versions, in one aggregation.
    """
    cells = with_write_time(_with_seq(cells), write_time)
    last = F.max(F.struct(F.col("ts"), F.col("seq"), F.col("value"))).alias("__last")
    return cells.groupBy(*COLUMN).agg(last).select(
        *COLUMN, F.col("__last.ts").alias("ts"), F.col("__last.value").alias("value")
    )


def numbered_versions(
    cells: DataFrame,
    max_versions: int | None = None,
    write_time: int = DEFAULT_WRITE_TIME,
    family_limits: Mapping[str, int] | None = None,
    default_limit: int = DEFAULT_FAMILY_LIMIT,
) -> DataFrame:
    """Versions numbered newest first within each column (1 is the largest ts).

    Takes raw puts: distinct timestamps are ranked, then repeated puts at one
    timestamp resolve to the largest seq. ``max_versions`` (a literal) lets
    the planner trim each column before the shuffle; ``family_limits`` caps
    each family further.
    """
    cells = with_write_time(_with_seq(cells), write_time)
    order = Window.partitionBy(*COLUMN).orderBy(F.col("ts").desc())
    ranked = cells.withColumn("version", F.dense_rank().over(order))
    cap = max_versions
    if family_limits is not None:
        cap = max([*family_limits.values(), default_limit]) if cap is None else cap
    if cap is not None:
        condition = F.col("version") <= F.lit(cap)
        if family_limits is not None:
            limit = F.lit(default_limit)
            for family, n in family_limits.items():
                limit = F.when(F.col("family") == family, F.lit(n)).otherwise(limit)
            condition = condition & (F.col("version") <= limit)
        ranked = ranked.where(condition)
    last = F.max(F.struct(F.col("seq"), F.col("value"))).alias("__last")
    return ranked.groupBy(*VERSION_KEY, "version").agg(last).select(
        *VERSION_KEY, "__last.value", "__last.seq", F.col("version").cast("int").alias("version")
    )


def cell_history(
    cells: DataFrame, row_key: str, family: str, qualifier: str, n: int = 10, write_time: int = DEFAULT_WRITE_TIME
) -> DataFrame:
    """Up to ``n`` versions of one column of one row, newest first.

    The key filter reaches the Parquet scan, so only that column's puts are read.
    """
    one = cells.where((F.col("row_key") == row_key) & (F.col("family") == family) & (F.col("qualifier") == qualifier))
    return numbered_versions(one, n, write_time).select("version", "ts", "value").orderBy("version")


def retain_versions(
    cells: DataFrame,
    limits: Mapping[str, int] | None = None,
    default_limit: int = DEFAULT_FAMILY_LIMIT,
    write_time: int = DEFAULT_WRITE_TIME,
) -> DataFrame:
    """Keep at most the per-family number of newest versions of each column."""
    limits = DEFAULT_RETENTION if limits is None else limits
    kept = numbered_versions(cells, None, write_time, family_limits=limits, default_limit=default_limit)
    return kept.select(*VERSION_KEY, "value")


def compact_history(
    cells: DataFrame,
    limits: Mapping[str, int] | None = None,
    default_limit: int = DEFAULT_FAMILY_LIMIT,
    write_time: int = DEFAULT_WRITE_TIME,
    partitions: int | None = None,
    keep_seq: bool = False,
) -> DataFrame:
    """The history without overwritten or surplus versions, clustered for rewriting.

    Rows come out range-partitioned by column and sorted newest first within
    each column, ready to replace the table as a whole. Running it on its own
    output changes nothing. With ``keep_seq`` rows have the columns of ``put_versions``.
    """
    limits = DEFAULT_RETENTION if limits is None else limits
    kept = numbered_versions(cells, None, write_time, family_limits=limits, default_limit=default_limit)
    kept = kept.select(*VERSION_KEY, "value", *(["seq"] if keep_seq else []))
    ranged = kept.repartitionByRange(partitions, *COLUMN) if partitions else kept.repartitionByRange(*COLUMN)
    return ranged.sortWithinPartitions(*COLUMN, F.col("ts").desc())


# Delete kinds by the key they name: (key, kind removing every version under
# it, kind removing versions with ts up to its own, kind removing the version
# at exactly its ts). 'latest' depends on the state and is handled apart.
DELETE_SCOPES = (
    (("row_key",), "row", None, None),
    (("row_key", "family"), "family", "family_upto", "family_version"),
    (tuple(COLUMN), "column", "column_upto", "version"),
)


def _requests(requests: DataFrame) -> DataFrame:
    return requests.select("seq", "row_key", "family", "qualifier", "ts", "kind")


def _of_kinds(requests: DataFrame, kinds: Sequence[str | None]) -> DataFrame:
    return requests.where(F.col("kind").isin([k for k in kinds if k]))


def _on_keys(keys: Sequence[str], v: str = "v", r: str = "r") -> Column:
    condition = F.lit(True)
    for k in keys:
        condition = condition & (F.col(f"{v}.{k}") == F.col(f"{r}.{k}"))
    return condition


def _remove_matched(versions: DataFrame, predicate: DataFrame, kinds: Sequence[str] = DELETE_KINDS) -> DataFrame:
    """Versions that no request of a predicate kind (every kind but 'latest') removes.

    Per scope, one anti join on its full key against requests reduced to one
    row per key (whole-key flag and largest bound), and one on the key and ts
    for exact versions, so a hot row meets each of its keys once rather than
    every request on it. Small request sides are broadcast by adaptive execution.
    """
    kept = versions
    for keys, whole, upto, exact in DELETE_SCOPES:
        if whole in kinds or upto in kinds:
            bounds = (
                _of_kinds(predicate, [whole, upto])
                .groupBy(*keys)
                .agg(
                    F.max(F.col("kind") == whole).alias("__whole"),
                    (F.max(F.when(F.col("kind") == upto, F.col("ts"))) if upto else F.lit(None).cast("bigint")).alias(
                        "__upto"
                    ),
                )
                .alias("r")
            )
            condition = _on_keys(keys) & (F.col("r.__whole") | (F.col("v.ts") <= F.col("r.__upto")))
            kept = kept.alias("v").join(bounds, condition, "left_anti")
        if exact in kinds:
            at = _of_kinds(predicate, [exact]).where(F.col("ts").isNotNull()).select(*keys, "ts").distinct()
            kept = kept.join(at, [*keys, "ts"], "left_anti")
    return kept


def delete_versions(versions: DataFrame, requests: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Apply delete requests all at once to the versions as given.

    Requests do not see each other's effects: a version goes if any request
    matches it, and each column named by 'latest' loses only its newest
    version, however many such requests there are. Unmatched requests are no-ops.
    """
    requests = _requests(requests)
    if kinds is not None:
        requests = _of_kinds(requests, kinds)
    kept = _remove_matched(versions, requests.where(F.col("kind") != "latest"), DELETE_KINDS if kinds is None else kinds)
    named = requests.where(F.col("kind") == "latest").select(*COLUMN).distinct()
    # Versions hold one row per (column, ts), so a column's newest version is its largest ts.
    newest = versions.join(named, COLUMN, "left_semi").groupBy(*COLUMN).agg(F.max("ts").alias("ts"))
    return kept.join(newest, VERSION_KEY, "left_anti")


def _running(df: DataFrame, keys: Sequence[str], order: Sequence[Column], aggregate) -> DataFrame:
    """``df`` with ``running`` and ``carried``: ``aggregate`` of ``value`` over each key's rows so far.

    Rows are cut into ranges of key and order, so a hot key is spread over many tasks.
    ``running`` covers the row's own range up to the row, ``carried`` the key's earlier
    ranges. Rows of equal order share a range.
    """
    checkpoint_dir(df.sparkSession)
    block = [*keys, "__block"]
    # The ranges are written once: a second evaluation could cut them elsewhere.
    ranged = df.repartitionByRange(*keys, *order).withColumn("__block", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*block).agg(aggregate("value").alias("value"))
    totals = totals.select(*block, aggregate("value").over(earlier).alias("carried"))
    return ranged.withColumn("running", aggregate("value").over(so_far)).join(totals, block)


def _kill_seq(versions: DataFrame, predicate: DataFrame) -> DataFrame:
    """For each version, the first request (by seq) that removes it; NULL if none.

    Kinds that name a whole key or one ts meet versions on that key, reduced to the
    smallest seq. For bounds on ts, versions and bounds are ordered from the newest, and
    the smallest seq so far belongs to the first request that reaches down to a version.
    """
    found = versions.select(*VERSION_KEY, F.lit(None).cast("bigint").alias("kill_seq"))
    sooner = F.least("kill_seq", "seq").alias("kill_seq")
    for keys, whole, upto, exact in DELETE_SCOPES:
        for kind, on in ((whole, list(keys)), (exact, [*keys, "ts"])):
            if kind:
                first = _of_kinds(predicate, [kind]).groupBy(*on).agg(F.min("seq").alias("seq"))
                found = found.join(first, on, "left").select(*VERSION_KEY, sooner)
        if upto:
            bounds = _of_kinds(predicate, [upto]).where("ts IS NOT NULL").groupBy(*keys, "ts").agg(F.min("seq").alias("value"))
            both = found.withColumn("bound", F.lit(False)).unionByName(
                bounds.withColumn("bound", F.lit(True)), allowMissingColumns=True
            )
            both = _running(both, keys, [F.desc("ts"), F.desc("bound")], F.min).where(~F.col("bound"))
            found = both.select(*VERSION_KEY, F.least("kill_seq", "running", "carried").alias("kill_seq"))
    return found


def _count_after(asks: Iterable[int]) -> tuple[int, list[int]]:
    """How a run of versions changes the number of versions taken, whatever it was before.

    A version is taken if fewer than its ``asks`` newer ones are. So the number after the run
    grows by 0 or 1 for each one more before it: from k, it is ``taken + k`` less the number of
    ``points`` up to k. No point, nor ``taken``, is above the largest of ``asks``.
    """
    taken, points = 0, []
    for ask in asks:
        if taken < ask:
            # The smallest k that has reached ``ask`` stays there, and all below it gain one.
            smaller = bisect_right(range(len(points)), ask - taken, key=lambda at: points[at] - at)
            points.insert(smaller, ask - taken + smaller)
            taken += 1
    return taken, points


def _range_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What a range does to the counts of its first and its last column.

    Ranges follow each other in the order of columns, so only these two go on in other ranges.
    """
    fields = [*COLUMN, "__range"]
    rows = (row for batch in batches for row in zip(*(batch[name].tolist() for name in [*fields, "asks"])))
    ends = []
    for column, own in groupby(rows, key=itemgetter(0, 1, 2, 3)):
        ends = [*ends[:1], (*column, *_count_after(row[-1] for row in own))]
    if ends:
        yield pd.DataFrame(ends, columns=[*fields, "taken", "points"])


def _taken_before(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many versions of a column earlier ranges take, from rows sorted by column and range."""
    column, count = None, 0
    for batch in batches:
        before = []
        for *own, taken, points in zip(*(batch[name] for name in [*COLUMN, "taken", "points"])):
            if own != column:
                column, count = own, 0
            before.append(count)
            count += taken - bisect_right(points, count)
        yield batch[[*COLUMN, "__range"]].assign(before=before)


def _newest_taken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The versions that 'latest' requests take, from a range sorted by column, newest first."""
    column, taken = None, 0
    for batch in batches:
        picked = []
        for *own, asks, before in zip(*(batch[name] for name in [*COLUMN, "asks", "before"])):
            if own != column:
                column, taken = own, before
            picked.append(taken < asks)
            taken += picked[-1]
        yield batch.loc[picked, VERSION_KEY]


def _taken_by_latest(asked: DataFrame) -> DataFrame:
    """The versions of ``asked`` that are taken: those with fewer newer ones taken than ``asks``.

    One column may have any number of versions, so they are cut into ranges. Each range first
    tells what it does to the count for any start, then these are chained, and then every
    range picks its versions from the start that is now known.
    """
    newest_first = [*COLUMN, F.desc("ts")]
    ranged = in_ranges(asked, COLUMN, [F.desc("ts")])
    key = ranged.select(*COLUMN, "__range").schema
    ends = ranged.sortWithinPartitions(*newest_first).mapInPandas(
        _range_ends, StructType([*key, StructField("taken", LongType()), StructField("points", ArrayType(LongType()))])
    )
    chained = ends.repartition(*COLUMN).sortWithinPartitions(*COLUMN, "__range")
    before = chained.mapInPandas(_taken_before, StructType([*key, StructField("before", LongType())]))
    # At most two rows for each range, so it can be broadcast.
    started = ranged.join(F.broadcast(before), [*COLUMN, "__range"], "left").withColumn("before", F.coalesce("before", F.lit(0)))
    return started.sortWithinPartitions(*newest_first).mapInPandas(_newest_taken, asked.select(*VERSION_KEY).schema)


def apply_deletes_in_order(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply a log of mixed delete requests one at a time in ascending seq.

    Every kind except 'latest' removes a fixed set of versions whenever it
    runs, so at the end a version is gone if any such request matches it
    (one anti join). 'latest' depends on the state: it removes the newest
    version still there. A column's 'latest' requests therefore take ever
    older versions, and one falls to them if more such requests came before
    its removal by another kind than there are newer versions taken.

    The number of Spark jobs does not depend on the log, and the versions of one
    column are dealt to many tasks.
    """
    requests = _requests(requests)
    predicate = requests.where(F.col("kind") != "latest")
    latest = requests.where(F.col("kind") == "latest").select(*COLUMN, "seq")
    kept = _remove_matched(versions, predicate)

    touched = versions.join(latest.select(*COLUMN).distinct(), COLUMN, "left_semi")
    removed = _kill_seq(touched, predicate).withColumnRenamed("kill_seq", "seq").withColumn("value", F.lit(0))
    both = removed.unionByName(latest.withColumn("value", F.lit(1)), allowMissingColumns=True)
    counted = _running(both, COLUMN, [F.asc_nulls_last("seq"), F.asc("value")], F.sum).where("value = 0")
    asked = counted.select(*VERSION_KEY, (F.col("running") + F.coalesce("carried", F.lit(0))).alias("asks")).where("asks > 0")
    return kept.join(_taken_by_latest(asked), VERSION_KEY, "left_anti")


def rows_to_cells(
    df: DataFrame, key: str, columns: Sequence[str], family: str
) -> DataFrame:
    """One cell per non-NULL field: row_key is the key as text, qualifier the field name."""
    cells = df.select(
        F.col(key).cast("string").alias("row_key"), *(F.col(c).cast("string").alias(c) for c in columns)
    ).unpivot("row_key", list(columns), "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value"
    )


def cells_to_rows(latest: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One record per row with a cell in ``family``: each named qualifier's newest value or NULL."""
    cells = latest.where(F.col("family") == family)
    fields = [F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers]
    return cells.groupBy("row_key").agg(*fields)


def select_family(latest: DataFrame, family: str) -> DataFrame:
    """Newest cells of one family; rows without a cell in it are absent."""
    return latest.where(F.col("family") == family).select("row_key", "qualifier", "ts", "value")


def select_column(latest: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Newest value of one column per row; rows lacking it are absent ('' is present)."""
    return latest.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select("row_key", "value")


def copy_matching_rows(
    cells: DataFrame,
    family: str,
    qualifier: str,
    needle: str,
    ignore_case: bool = False,
    write_time: int = DEFAULT_WRITE_TIME,
) -> DataFrame:
    """Every cell of the rows whose newest ``family:qualifier`` value contains ``needle``.

    The copy keeps all cells of a matching row with their own timestamps (not
    only the matched column), as a scan-and-copy job over a cell table does. A
    row without that column never matches.
    """
    wanted = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    matching = latest_cells(wanted, write_time).where(contains_text("value", needle, ignore_case)).select("row_key")
    return with_write_time(cells, write_time).join(matching.distinct(), "row_key", "left_semi")


def count_rows(cells: DataFrame) -> DataFrame:
    """Number of rows (distinct row keys), not cells or versions."""
    return cells.agg(F.count_distinct("row_key").alias("row_count"))

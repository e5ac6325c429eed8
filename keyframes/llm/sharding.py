"""Divide a corpus into shards of nearly equal bytes that keep equal texts together.

Texts fall by their hash into a fixed number of ordered groups. The smallest capacity
with which the groups, in order, fill no more than the wanted number of shards is found
by binary search, with a greedy check at each step, and the shards are cut there. A
group larger than a fair share gets a shard of its own first, so the others still share
the rest evenly.

The rows are handled by DataFrame functions alone. Only the groups' sizes reach the
driver, and their number does not depend on the corpus.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyframes.llm.storage import stored

SHARDS = 16
GROUPS = 1 << 14
SALTS = 64


def _fill(sizes: list[int], capacity: int) -> list[int]:
    """Where each shard starts when shards of ``capacity`` are filled in order."""
    starts, used = [0], 0
    for at, size in enumerate(sizes):
        if used + size > capacity:
            starts.append(at)
            used = 0
        used += size
    return starts


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """Starts of at most ``shards`` runs of ``sizes`` whose largest sum is least.

    Several cuts reach that least capacity; each shard here ends as near as it can to a
    fair share of what is left, so the last ones are not starved.
    """
    low, high = max(max(sizes, default=0), -(-sum(sizes) // shards)), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(_fill(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    # Filled from the end, shards show how early each later one may start.
    earliest = [len(sizes) - s for s in _fill(sizes[::-1], low)]
    starts, used, rest = [0], 0, sum(sizes)
    for at, size in enumerate(sizes):
        left = shards - len(starts)
        fair = (rest + used) / (left + 1)
        may_start = left > 0 and (left >= len(earliest) or at >= earliest[left])
        if used and (used + size > low or (may_start and used + size / 2 > fair)):
            starts.append(at)
            used = 0
        used += size
        rest -= size
    return starts


def plan_shards(sizes: list[int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Groups that stand alone with their shard, and where the other shards start."""
    alone: list[int] = []
    rest = sum(sizes)
    for at in sorted(range(len(sizes)), key=lambda g: -sizes[g])[: shards - 1]:
        if sizes[at] * (shards - len(alone)) <= rest:
            break
        alone.append(at)
        rest -= sizes[at]
    others = [0 if at in alone else size for at, size in enumerate(sizes)]
    starts = cut_evenly(others, shards - len(alone))
    return {group: shards - 1 - n for n, group in enumerate(alone)}, starts


def assign_shards(
    docs: DataFrame,
    size: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int = SHARDS,
    groups: int = GROUPS,
) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (its place there, gapless from 0).

    ``size`` is a document's bytes and must be positive. Equal texts share a shard, null
    ones among themselves. Within a group, slots follow the id in each of a fixed number
    of parts, so one text may have any number of copies.

    Repeated rows each get a slot. Columns named ``shard`` or ``slot`` are replaced and all
    others stay. An empty table gives an empty result; a small one may leave shards empty.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    docs = docs.select(
        F.struct(*others).alias("doc"),
        F.col(id_col).alias("_id"),
        F.pmod(F.xxhash64(F.col(text_col)), F.lit(groups)).alias("_group"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(SALTS)).alias("_part"),
        size.cast("long").alias("_size"),
    )
    parts = docs.groupBy("_group", "_part").agg(F.sum("_size").alias("bytes"), F.count("*").alias("n"))
    parts = stored(parts, "shard-sizes")
    sizes = [0] * groups
    for group, total in parts.groupBy("_group").agg(F.sum("bytes")).collect():
        sizes[group] = total
    alone, starts = plan_shards(sizes, shards)
    shard = reduce(add, [(F.col("_group") >= start).cast("int") for start in starts[1:]], F.lit(0))
    for group, own in alone.items():
        shard = F.when(F.col("_group") == group, own).otherwise(shard)

    # Documents of a shard are numbered by group, part and id.
    counts = parts.groupBy("_group").agg(F.sum("n").alias("n")).withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_group", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts_at = parts.select("_group", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_earlier"))
    starts_at = starts_at.join(counts, "_group")
    own = F.row_number().over(Window.partitionBy("_group", "_part").orderBy("_id"))
    placed = docs.withColumn("_row", own).join(starts_at, ["_group", "_part"])
    placed = placed.withColumn("slot", F.col("_before") + F.col("_earlier") + F.col("_row") - 1)
    return placed.select("doc.*", "shard", "slot")

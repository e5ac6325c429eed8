"""Ordered scans and global row numbers without funnelling rows through one task.

A global ``row_number()`` window with no partition sends every row to a single
task. Instead the rows are range-partitioned and sorted by the key; each task
numbers its own rows, and a per-partition row count (one row per partition,
a bound fixed by the partition count) gives each partition its offset.

Running aggregates work alike: a key's rows may lie in many ranges, each aggregated
by its own task, with what came before it carried on from range to range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyframes.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def scan_ordered(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows in key order, as a full scan of a keyed store returns them."""
    return df.orderBy(*key)


def with_position(df: DataFrame, key: Sequence[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ascending ``key`` order (keys should be unique).

    Strings compare as unsigned UTF-8 bytes, Spark's binary order.
    """
    key = list(key)
    ranged = df.repartitionByRange(partitions, *key) if partitions else df.repartitionByRange(*key)
    ids = ranged.sortWithinPartitions(*key).withColumn("__id", F.monotonically_increasing_id())
    ids = ids.withColumn("__part", F.shiftright("__id", _LOCAL_BITS)).withColumn(
        "__local", F.col("__id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # Offsets and rows must come from one partitioning: written once, both read the same.
    checkpoint_dir(df.sparkSession)
    ids = ids.checkpoint()
    counts = ids.groupBy("__part").agg(F.count("*").alias("__n"))
    offsets = counts.select(
        "__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset")
    )
    numbered = ids.join(F.broadcast(offsets), "__part")
    position = (F.col("__offset") + F.col("__local") + 1).alias(name)
    return numbered.select(position, *df.columns)


# How two results over neighbouring ranges become one over both; NULLs are passed over.
_COMBINED = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` cut into ranges of key and order, so that a key with very many rows is spread over tasks.

    Rows of equal key and order share a range. The ranges are written once, for a second
    evaluation could cut them elsewhere. ``__range`` numbers them.
    """
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*keys, *order).withColumn("__range", F.spark_partition_id()).checkpoint()


def running(
    ranged: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Mapping[str, tuple[str, Column]],
    wholes: Mapping[str, tuple[str, Column]] | None = None,
    *,
    own_row: bool = True,
) -> DataFrame:
    """Add running aggregates over each key's rows in order, for rows from ``in_ranges``.

    ``values`` names the new columns, each ``(kind, column)`` with kind ``sum``, ``min`` or
    ``max``, over the key's rows up to and including the row itself, or without it if
    ``own_row`` is false. ``wholes`` are the same over all of the key's rows. Every range is aggregated by itself; one row for each key and
    range then carries the results of earlier ranges on. NULL keys form a group.
    """
    wholes = wholes or {}
    every = {**values, **wholes}
    group = [*keys, "__range"]
    partial = ranged.groupBy(*group).agg(*(_COMBINED[kind][0](column).alias(name) for name, (kind, column) in every.items()))
    across = Window.partitionBy(*keys)
    earlier = across.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = partial.select(
        *(F.col(c).alias(f"__{c}") for c in group),
        *(_COMBINED[kind][0](name).over(earlier).alias(f"__{name}") for name, (kind, _) in values.items()),
        *(_COMBINED[kind][0](name).over(across).alias(name) for name, (kind, _) in wholes.items()),
    )
    so_far = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
    own = ranged.select("*", *(_COMBINED[kind][0](column).over(so_far).alias(name) for name, (kind, column) in values.items()))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys), F.col("__range") == F.col("____range"))
    combined = {name: _COMBINED[kind][1](F.col(name), F.col(f"__{name}")) for name, (kind, _) in values.items()}
    dropped = [f"__{c}" for c in [*group, *values]]
    return own.join(carried, same).withColumns(combined).drop(*dropped)

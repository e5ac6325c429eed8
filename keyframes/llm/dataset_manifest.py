"""Merkle trees over the rows of a dataset, with a proof for every row.

Every group of rows has a tree, and the tops of these trees have one of their own. On each
level an equijoin gives the first node of a run its siblings: their places are its own place
plus 1, 2 and so on. The first nodes then emit the parents. On the way down every node
hands its children what lies beside them on each level, which is all that is needed to
compute the root from a single row.

Everything is DataFrame functions. Joins are on a node's tree and place, so a group with a
large share of all rows is spread evenly. Levels are stored once, and each holds a fraction
``1 / fan_out`` of the nodes below it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyframes.llm.storage import stored
from keyframes.operators.ordering import with_position

FAN_OUT = 16


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's fields, each as its length in bytes, ``:`` and its text; a null is ``-``.

    With the lengths, no two different rows are hashed from the same text.
    """

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _parents(nodes: DataFrame, fan_out: int) -> DataFrame:
    """The next level: runs of ``fan_out`` neighbours become one node each and are kept in ``run``."""
    slots = F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))).alias("slot")
    firsts = nodes.where((F.col("size") > 1) & (F.col("place") % fan_out == 0)).select("tree", F.col("place").alias("first"), slots)
    siblings = firsts.withColumn("place", F.col("first") + F.col("slot")).join(nodes, ["tree", "place"])
    child = F.struct("slot", "digest", "row") if "row" in nodes.columns else F.struct("slot", "digest")
    runs = siblings.groupBy("tree", "first", "size").agg(F.collect_list(child).alias("run"))
    return runs.select(
        "tree",
        (F.col("first") / fan_out).cast("long").alias("place"),
        F.ceil(F.col("size") / fan_out).alias("size"),
        F.array_sort("run", lambda a, b: a["slot"] - b["slot"]).alias("run"),
    ).withColumn("digest", F.sha2(F.array_join("run.digest", ""), 256))


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """All levels from the leaves up. A tree ends on the level where it has one node."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(stored(_parents(levels[-1], fan_out), "manifest-level"))
        size = -(-size // fan_out)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    tops = [level.where("size = 1").select("tree", "digest") for level in levels]
    return reduce(DataFrame.unionByName, tops)


def _proven(levels: list[DataFrame], above: DataFrame, fan_out: int) -> DataFrame:
    """The ``row`` of every leaf with its ``path`` to the root.

    ``above`` has the path of each tree's top, and more columns that all its leaves get.
    """
    known_above = [c for c in above.columns if c != "tree"]
    # A run's slots are 0, 1, ... without gaps, so they are places in the array as well.
    slot = F.col("child.slot")
    beside = F.struct(
        F.array_join(F.slice("run", F.lit(1), slot)["digest"], "").alias("before"),
        F.array_join(F.slice("run", slot + 2, F.size("run"))["digest"], "").alias("after"),
    )
    path = F.concat(F.array(beside), "path").alias("path")
    others = [c for c in known_above if c != "path"]
    found = levels[0].where("size = 1").join(above, "tree").select("row", *known_above)
    known = None
    for number in range(len(levels) - 1, 0, -1):
        own = levels[number].where("size = 1").join(above, "tree")
        if known is not None:
            own = own.unionByName(levels[number].where("size > 1").join(known, ["tree", "place"]))
        children = own.withColumn("child", F.explode("run"))
        if number == 1:
            return children.select("child.row", *others, path).unionByName(found.select("row", *others, "path"))
        known = children.select("tree", (F.col("place") * fan_out + slot).alias("place"), *others, path)
    return found


def prove_rows(
    rows: DataFrame, *, digest_col: str = "digest", group_col: str = "source", order_cols: Sequence[str] = ("doc_id",),
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``.

    Within a group rows go by ``order_cols``, nulls first, and then by digest; groups go by
    the bytes of their name, the null group first. ``fan_out`` neighbours at a time become
    the digest of their joined digests, until one is left: the group's ``subroot``. The
    subroots give the dataset's ``root`` in the same way.

    ``path`` has an entry for each level from the row to the root: the joined digests
    ``before`` and ``after`` the node in its run. ``fold_path`` computes the root from it.

    Repeated rows each have their own place. Columns named ``subroot``, ``root`` or ``path``
    are replaced and all others stay. An empty table gives an empty result. Carry ids and
    digests, not texts: rows are copied once on their way up.
    """
    group = F.col(group_col).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(digest_col).alias("digest"), F.struct(*rows.columns).alias("row"))
    leaves = leaves.withColumns({f"order{i}": F.col("row")[c] for i, c in enumerate(order_cols)})
    order = ["tree", *(f"order{i}" for i in range(len(order_cols))), "digest"]
    placed = with_position(stored(leaves, "manifest-rows"), order)
    groups = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    leaves = placed.join(groups, "tree").select("tree", (F.col("position") - F.col("first")).alias("place"), "size", "digest", "row")
    levels = _levels(leaves, fan_out)

    tops = with_position(_tops(levels), ["tree"])
    count = tops.count()
    upper = tops.select(
        F.lit("").alias("tree"), (F.col("position") - 1).alias("place"), F.lit(count).cast("long").alias("size"), "digest",
        F.struct("tree", "digest").alias("row"),
    )
    upper_levels = _levels(upper, fan_out)
    nothing = F.array().cast("array<struct<before:string,after:string>>").alias("path")
    roots = _tops(upper_levels).select("tree", F.col("digest").alias("root"), nothing)
    above = _proven(upper_levels, roots, fan_out).select("row.tree", F.col("row.digest").alias("subroot"), "root", "path")
    proven = _proven(levels, above, fan_out)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return proven.select(*kept, "subroot", "root", "path")


def fold_path(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and what lies beside it on every level."""
    return F.aggregate(path, digest, lambda own, beside: F.sha2(F.concat(beside["before"], own, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings in a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)

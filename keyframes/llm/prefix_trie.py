"""The trie of conversation openings: which turns conversations share, and what sharing saves.

A node stands for the first turns of one or more conversations. Turns become 128-bit hashes
of their place and content, and running sums of them name the nodes, so a conversation with
very many turns is spread over tasks and no text is shuffled.

Sums over subtrees come from a centroid decomposition. A part of the tree is cut at its
centroid, the deepest node with half of the part's turns at or below it, into the parts under
the centroid and the part above it. Parts with more than ``LARGEST`` nodes are cut by joins
and all others inside one task. On the way back the parts under a centroid are summed, and
the sum is added to each node from the centroid up to the top of the part that it cut. The
number of rounds grows with the logarithm of the tree's size and not with its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyframes.llm.storage import stored
from keyframes.operators.ordering import in_ranges, running

#: Nodes of a part that one task decomposes.
LARGEST = 5_000

_SUMS = ["leaves", "saved"]
_HALVES = [f"half{i}" for i in range(4)]


def _name(halves: list[Column]) -> Column:
    return F.md5(F.concat_ws(",", *halves).cast("binary"))


def _root() -> Column:
    return _name([F.lit(0)] * len(_HALVES))


def _steps(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Each conversation's way from the root down: ``conv_id, depth, turns, bytes, node, parent``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("two"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    key, order = ["conv_id"], [F.asc_nulls_first("turn"), F.asc("one"), F.asc("two")]
    placed = running(in_ranges(rows, key, order), key, order, {"depth": ("sum", F.lit(1))}, {"turns": ("sum", F.lit(1))})
    for i, column in enumerate(("one", "two")):
        mixed = F.xxhash64("depth", column)
        placed = placed.withColumns({_HALVES[2 * i]: mixed.bitwiseAND(0xFFFFFFFF), _HALVES[2 * i + 1]: F.shiftrightunsigned(mixed, 32)})
    summed = running(placed, key, order, {f"sum_{h}": ("sum", F.col(h)) for h in _HALVES})
    node, parent = _name([F.col(f"sum_{h}") for h in _HALVES]), _name([F.col(f"sum_{h}") - F.col(h) for h in _HALVES])
    below = stored(summed.select("conv_id", "depth", "turns", "bytes", node.alias("node"), parent.alias("parent")), "trie-turns")

    tops = below.where("depth = 1").select("conv_id", "turns")
    if members is not None:
        turnless = members.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        tops = tops.unionByName(turnless.join(tops, "conv_id", "left_anti").withColumn("turns", F.lit(0).cast("long")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("string")
    roots = tops.select("conv_id", zero.alias("depth"), "turns", zero.alias("bytes"), _root().alias("node"), none.alias("parent"))
    return below.unionByName(roots)


def _cut(nodes: DataFrame, steps: DataFrame, largest: int) -> tuple[DataFrame, list[DataFrame]]:
    """Cut the tree at centroids until no part has more than ``largest`` nodes.

    Returns the nodes with their ``part`` and the round (``cut``) in which a node became the
    top of a part, and the centroids of each round with the ``top`` depth of what they cut.
    """
    done, rounds = [], []
    left = nodes.withColumns({"part": _root(), "cut": F.lit(None).cast("int")})
    while True:
        parts = left.groupBy("part").agg(F.count("*").alias("count"), F.max("below").alias("whole"), F.min("depth").alias("top"))
        large = stored(parts.where(F.col("count") > largest), "trie-parts")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*done, left]), rounds
        done.append(left.join(large, "part", "left_anti"))
        left = left.join(large.drop("count"), "part")
        deepest = F.max(F.struct("depth", "node", "conv_id", "below", "top")).alias("found")
        centroids = stored(left.where("2 * below >= whole").groupBy("part").agg(deepest).select("part", "found.*"), "trie-centroids")
        rounds.append(centroids)
        over = _above(centroids, steps).select("node", F.col("below").alias("less"))
        at = centroids.select("part", F.col("node").alias("centroid"), F.col("depth").alias("at"))
        left = left.drop("whole", "top").join(at, "part").withColumn("at", F.when(F.col("depth") > F.col("at"), F.col("at")))
        # A node lies under the centroid if its conversation takes a step down from there.
        down = steps.select("conv_id", (F.col("depth") - 1).alias("at"), F.col("parent").alias("centroid"), F.col("node").alias("child"))
        left = left.join(down, ["conv_id", "at", "centroid"], "left").join(over, "node", "left")
        part = F.when(F.col("node") == F.col("centroid"), F.col("node")).otherwise(F.coalesce("child", "part"))
        cut = F.coalesce("cut", F.when(part == F.col("node"), F.lit(len(rounds) - 1)))
        left = left.withColumns({"below": F.col("below") - F.coalesce("less", F.lit(0)), "part": part, "cut": cut})
        left = stored(left.select(*nodes.columns, "part", "cut"), "trie-cut")


def _above(centroids: DataFrame, steps: DataFrame) -> DataFrame:
    """The nodes from above each centroid up to the top of its part, with the centroid's other columns."""
    way = steps.select("conv_id", F.col("depth").alias("on"), F.col("node").alias("passed"))
    passed = centroids.join(way, "conv_id").where("on >= top AND on < depth")
    return passed.drop("node", "on").withColumnRenamed("passed", "node")


def roll_up(parents: list[int], values: list[list[int]]) -> list[list[int]]:
    """Sum each list of values over the subtree of every node, by centroid decomposition.

    ``parents`` has the place of each node's parent, -1 for a top. Nodes go by depth.
    """
    parts: dict[int, list[int]] = {}
    for node, parent in enumerate(parents):
        parts[node] = own = parts[parent] if parent >= 0 else []
        own.append(node)
    left = [part for node, part in parts.items() if parents[node] < 0]
    cuts = []
    while left:
        part = left.pop()
        size = dict.fromkeys(part, 1)
        for centroid in reversed(part):
            if 2 * size[centroid] >= len(part):
                break
            size[parents[centroid]] += size[centroid]
        under: dict[int, list[int]] = {}
        over, tops = [], []
        for node in part:
            parent = parents[node]
            if parent == centroid:
                under[node] = [node]
                tops.append(node)
            elif parent in under:
                under[node] = under[parent]
                under[node].append(node)
            elif node != centroid:
                over.append(node)
        left += [under[top] for top in tops]
        if over:
            left.append(over)
        cuts.append((centroid, part[0], tops))
    sums = [list(own) for own in values]
    for centroid, top, tops in reversed(cuts):
        for total, own in zip(sums, values):
            node = centroid
            total[node] = amount = own[node] + sum(total[t] for t in tops)
            while node != top:
                node = parents[node]
                total[node] += amount
    return sums


def _sum_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums inside each part; rows come sorted by part and depth, and parts are never split."""

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        places = {node: i for i, node in enumerate(rows["node"])}
        parents = [-1 if node == part else places[parent] for node, parent, part in zip(rows["node"], rows["parent"], rows["part"])]
        for name, total in zip(_SUMS, roll_up(parents, [rows[c].tolist() for c in _SUMS])):
            rows[name] = total
        return rows[["node", "parent", "cut", *_SUMS]]

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        ready = held["part"] != held["part"].iloc[-1]
        if ready.any():
            yield summed(held[ready].reset_index(drop=True))
            held = held[~ready]
    if held is not None:
        yield summed(held.reset_index(drop=True))


def _subtree_sums(nodes: DataFrame, steps: DataFrame, largest: int) -> DataFrame:
    """``node`` with its ``leaves`` and ``saved`` summed over the subtree."""
    parts, rounds = _cut(nodes, steps, largest)
    ordered = parts.select("node", "parent", "part", "depth", "cut", *_SUMS).repartition("part").sortWithinPartitions("part", "depth")
    inside = stored(ordered.mapInPandas(_sum_parts, "node string, parent string, cut int, leaves long, saved long"), "trie-sums")
    total = [F.sum(c).alias(c) for c in _SUMS]
    added: list[DataFrame] = []
    for number in reversed(range(len(rounds))):
        tops = inside.where(F.col("cut") == number)
        known = [tops, *(more.join(tops.select("node", "parent"), "node") for more in added)]
        under = reduce(DataFrame.unionByName, [k.select("parent", *_SUMS) for k in known]).groupBy(F.col("parent").alias("node")).agg(*total)
        own = rounds[number].join(inside.select("node", *_SUMS), "node")
        under = own.select("node").join(under, "node")
        both = own.select("node", *_SUMS).unionByName(under).groupBy("node").agg(*total)
        over = _above(rounds[number].join(both, "node"), steps)
        added.append(stored(under.unionByName(over.select("node", *_SUMS)), "trie-added"))
    return reduce(DataFrame.unionByName, [d.select("node", *_SUMS) for d in [inside, *added]]).groupBy("node").agg(*total)


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch.assign(ids=batch["conv_id"].astype(str)).groupby("node", sort=False)
        yield ids.agg(first=("conv_id", "first"), ids=("ids", ",".join)).reset_index()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the rows of each node, which follow each other; only the open digest is held."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        found = []
        for own, ids in zip(batch["node"], batch["ids"]):
            if own == node:
                digest.update(b"," + ids.encode())
            else:
                found.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(ids.encode())
        yield pd.DataFrame([f for f in found if f[0] is not None], columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _ends(steps: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order."""
    ends = steps.where("depth = turns").select("node", "conv_id")
    ranged = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ranged.mapInPandas(_joined_ids, "node string, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInPandas(_digests, "node string, ends_sha256 string")


def build_prefix_trie(turns: DataFrame, members: DataFrame | None = None, *, largest: int = LARGEST) -> DataFrame:
    """One row for each distinct opening of the conversations in ``conv_id, turn, role, text``.

    Turns are equal if role and text are; null and empty ones are alike. They go by ``turn``,
    nulls first; turns of one number go by a hash of their content. ``members`` (``conv_id``)
    adds conversations that may have no turn. Rows without a conversation id belong to none.
    Other columns are ignored. Without conversations there is no row.

    A node is known by ``conv_id``, the smallest member, and ``depth``, its number of turns.
    ``parent_conv_id`` is the parent's (null at the root, depth 0). ``n_convs`` counts the
    conversations that begin so, ``n_children`` the different next turns, ``n_leaves`` the
    subtree's nodes without a next turn. ``saved`` is what sharing saves in the subtree: for
    each node the bytes of its last text times its conversations but one. ``ends_sha256`` is
    over the ids of the conversations that have just these turns.
    """
    steps = _steps(turns, members)
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"),
        ((F.count("*") - 1) * F.max("bytes")).alias("saved"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("below"),
    )
    nodes = stored(nodes, "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    own = nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long"))
    sums = _subtree_sums(own.select("node", "parent", "conv_id", "depth", "below", *_SUMS), steps, largest)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("saved").join(sums, "node").join(_ends(steps), "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        "saved",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

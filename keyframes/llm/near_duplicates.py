"""Near-duplicate groups of documents by SuperMinHash, banding and union-find.

1. Every text becomes its set of distinct word shingles, as 64-bit hashes. Texts with
   equal sets are one node from here on, so exact copies cost nothing further.
2. SuperMinHash (Ertl, 2017) signs each set. The ranks that an element gives to the
   positions of the signature form a permutation, which lowers the variance, and an
   element stops as soon as no position can still improve.
3. Sets that agree in a whole band of the signature share a bucket. In each bucket, all
   members are checked against one pivot on their full sets.
4. Confirmed links form components. Where a bucket still holds several components, the
   members outside its largest one are compared with the members of others, block by
   block. In buckets of several blocks, a first pass names only as many pairs as could
   join the components, and the last pass names every pair still apart. So no link inside
   a bucket is lost, and a large group of copies is not written out pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyframes.llm.storage import numbered, stored
from keyframes.llm.word_hashes import mixed, shingle_sets

BANDS, ROWS = 32, 5
CHUNK = 100_000
#: Members of a bucket that are compared with each other at once.
BLOCK = 128

_STEP = 0x9E3779B97F4A7C15


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """The SuperMinHash signature of each non-empty set, one row each.

    In step j, an element draws a number r in [0, 1) and one of its positions not yet
    used, and offers r + j there. Later steps offer more, so a set is done once all its
    positions are taken.
    """
    sizes = np.array([len(s) for s in sets])
    seeds = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    ranks = np.tile(np.arange(length, dtype=np.uint8 if length <= 256 else np.uint16), (len(seeds), 1))
    best = np.full((len(sets), length), np.inf)
    rows = np.arange(len(seeds))
    for step in range(length):
        drawn = mixed(seeds[rows] + np.uint64((step + 1) * _STEP % 2**64))
        offer = (drawn >> np.uint64(32)).astype(np.float64) / 2**32 + step
        other = step + (((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(length - step)) >> np.uint64(32)).astype(np.int64)
        position = ranks[rows, other]
        ranks[rows, other] = ranks[rows, step]
        np.minimum.at(best, (owner[rows], position), offer)
        open_sets = np.isinf(best).any(axis=1)
        if not open_sets.any():
            break
        rows = rows[open_sets[owner[rows]]]
    return best


def band_keys(signed: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; the band's number is part of it."""
    values = signed.view(np.uint64).reshape(len(signed), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), values.shape[:2])
    for at in range(values.shape[2]):
        keys = mixed(keys * np.uint64(_STEP) + values[:, :, at])
    return keys.view(np.int64)


def _described(words: int, bands: int, rows: int):
    """A function from a text to its set's digest (null if empty), size and band keys."""

    @F.arrow_udf("digest binary, size long, bands array<long>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            digests, sizes, signed = [], [], np.full((len(texts), bands * rows), np.inf)
            owners, parts, held = [], [], 0

            def sign() -> None:
                if parts:
                    np.minimum.at(signed, owners, signatures(parts, bands * rows))
                owners.clear()
                parts.clear()

            for row, found in enumerate(shingle_sets((t.as_py() or b"" for t in texts), words)):
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sizes.append(len(found))
                # A signature is a minimum over elements, so a large set is signed in parts.
                for at in range(0, len(found), CHUNK):
                    owners.append(row)
                    parts.append(found[at : at + CHUNK])
                    held += len(parts[-1])
                    if held >= CHUNK:
                        sign()
                        held = 0
            sign()
            keys = [own if size else None for own, size in zip(band_keys(signed, bands), sizes)]
            yield pa.StructArray.from_arrays(
                [pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["digest", "size", "bands"],
            )

    return describe


def _sets_of_nodes(words: int):
    """The sets of nodes, also cut to 16-bit hashes, from rows of node and text.

    Results leave in small batches, since sets take more room than their texts.
    """

    def packed(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        whole = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
        short = pa.array([s.astype(np.uint16).tobytes() for s in sets], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), whole, short], names=["node", "shingles", "short"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets, held = [], [], 0
            texts = (t.as_py() or b"" for t in batch.column("text"))
            for node, own in zip(batch.column("node").to_pylist(), shingle_sets(texts, words)):
                nodes.append(node)
                sets.append(own)
                held += len(own)
                if held >= CHUNK:
                    yield packed(nodes, sets)
                    nodes, sets, held = [], [], 0
            if nodes:
                yield packed(nodes, sets)

    return cut


class Forest(dict):
    """Union-find: maps a node to one nearer to the smallest node of its component."""

    def find(self, node: int) -> int:
        top = node
        while self.setdefault(top, top) != top:
            top = self[top]
        while node != top:
            self[node], node = top, self[node]
        return top

    def join(self, a: int, b: int) -> bool:
        """Join two components; false if they are one already."""
        low, high = sorted((self.find(a), self.find(b)))
        self[high] = low
        return low != high


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each batch by one link from every node to its smallest."""
    for links in batches:
        forest = Forest()
        for a, b in zip(links["a"].tolist(), links["b"].tolist()):
            forest.join(a, b)
        yield pd.DataFrame([(n, forest.find(n)) for n in forest if forest.find(n) != n], columns=["a", "b"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` reaches through ``links`` (a, b).

    Union-find joins the links inside each batch. Across batches, every node's larger
    neighbours are linked to its smallest one, then its smaller ones (Kiveris et al.,
    2014), until nothing changes. These steps only group and join, so one node may have
    any number of links.
    """
    forest = stored(links.select("a", "b").mapInPandas(_union_find, "a long, b long").distinct(), "links")
    before = None
    while True:
        both = forest.unionByName(forest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").selectExpr("if(b = m, a, b) AS a", "m AS b").distinct()
        forest = stored(smaller, "links")
        now = forest.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = forest.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return forest.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the Jaccard similarity of their sets as ``shared`` of ``joint``."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    both = pairs.join(right, "b").join(left, "a")
    both = both.select("a", "b", (F.size("a_set") + F.size("b_set")).alias("total"), F.size(F.array_intersect("a_set", "b_set")).alias("shared"))
    return both.select("a", "b", "shared", (F.col("total") - F.col("shared")).alias("joint"))


def _compare_blocks(percent: int, sparse: bool):
    """Pairs from two blocks of a bucket that may be similar enough and are not yet linked.

    If ``sparse``, a task leaves out pairs whose components its earlier pairs could join.

    Sets come as 16-bit hashes. Common shingles always agree in those, so the count of
    agreeing ones is never too low and no similar pair is lost.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for batch in batches:
            for some, others in zip(batch.column("some"), batch.column("others")):
                theirs = others.values
                nodes, roots = (theirs.field(c).to_numpy() for c in ("node", "root"))
                sets = [np.frombuffer(s.as_buffer(), np.uint16) for s in theirs.field("short")]
                sizes = np.array([len(s) for s in sets])
                hashes, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
                for own in some:
                    short, there = np.frombuffer(own["short"].as_buffer(), np.uint16), np.zeros(1 << 16, np.int32)
                    there[short] = 1
                    shared = np.minimum(np.add.reduceat(there[hashes], starts), len(short))
                    near = (roots != own["root"].as_py()) & (shared * 100 >= percent * (len(short) + sizes - shared))
                    if sparse:
                        root = own["root"].as_py()
                        near = [at for at in np.flatnonzero(near) if forest.join(root, int(roots[at]))]
                    found = pa.array(nodes[near], pa.int64())
                    if len(found):
                        mine = pa.array(np.full(len(found), own["node"].as_py()), pa.int64())
                        yield pa.RecordBatch.from_arrays([mine, found], names=["a", "b"])

    return compare


def _across_components(members: DataFrame, sets: DataFrame, roots: DataFrame, percent: int, sparse: bool) -> DataFrame:
    """Pairs that share a bucket but no component and may still be similar enough.

    Only members outside a bucket's largest component look for partners. Both sides are
    dealt out in blocks, and pairs are formed and dismissed inside a task. If ``sparse``,
    only buckets of several blocks take part, with no more pairs than could join them.
    """
    placed = members.select("band", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = stored(placed, "placed")
    counts = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("band").agg(F.sum("n").alias("all"), F.max(F.struct("n", "root")).alias("top")).where("all > top.n")
    mixed = mixed.select("band", "top.root", F.ceil(F.col("all") / BLOCK).alias("blocks")).withColumnRenamed("root", "top")
    if sparse:
        mixed = mixed.where("blocks > 1")
    rest = placed.join(mixed, "band").join(sets.select("node", "short"), "node")
    rest = rest.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    block = F.collect_list(F.struct("node", "root", "short"))
    some = rest.where("root != top").groupBy("band", "block").agg(block.alias("some")).select("band", "some")
    others = rest.groupBy("band", "block").agg(block.alias("others")).select("band", "others")
    pairs = some.join(others, "band").select("some", "others").mapInArrow(_compare_blocks(percent, sparse), "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
    unique_ids: bool = False,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` in a hundred of their union. ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the document that bears it. With 32 bands of 5, a
    pair at 80 % misses every band about once in 300,000 times; nearer pairs less often.

    A null or blank text has no shingles, is linked with nothing and is kept. Repeated
    rows and rows with one id each get a row; those that bear the component's id are all
    kept. A row without an id is kept only if its whole component has none. Other columns
    are left out. An empty table gives no rows.

    Rows are told apart by a number, for which the texts are written once. ``unique_ids``
    saves that where every row has an id of its own.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    texts = texts.withColumn("row", F.col("id")) if unique_ids else numbered(texts, "row")
    described = texts.select("id", "row", _described(words, bands, rows)("text").alias("set")).select("id", "row", "set.*")
    described = stored(described, "signatures")

    # Equal sets are one node. Its number is drawn once, as the table is written.
    nodes = described.where("digest IS NOT NULL").groupBy("digest")
    nodes = nodes.agg(F.min("id").alias("id"), F.min("row").alias("row"), F.first("bands").alias("bands"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = nodes.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(buckets.select("band", "pivot"), "band"), "buckets")

    wanted = nodes.select("node", "row").join(members.select("node").distinct(), "node")
    found = texts.select("row", "text").join(wanted, "row").select("node", "text")
    found = found.mapInArrow(_sets_of_nodes(words), "node long, shingles array<long>, short binary")
    sets = stored(found, "sets")

    linked = F.col("shared") * 100 >= F.col("joint") * percent
    pairs = members.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    checked = stored(_compared(pairs, sets), "compared")
    links = checked.where(linked).select("a", "b")
    roots = components(links)
    for sparse in (True, False):
        others = _compared(_across_components(members, sets, roots, percent, sparse), sets)
        links = stored(links.unionByName(others.where(linked).select("a", "b")), "links")
        roots = components(links)

    placed = nodes.select("node", "digest", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Stored, so that the join can deal the nodes of one large component to several tasks.
    groups = stored(placed.groupBy("root").agg(F.min("id").alias("component_id")), "components")
    placed = placed.join(groups, "root").select("digest", "component_id")
    return described.join(placed, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(F.col("digest").isNull(), True).otherwise(F.col("id").eqNullSafe(F.col("component_id"))).alias("kept"),
    )

"""Merkle trees over the paragraphs and sections of texts, as column functions.

Leaves are hashes of paragraphs; a long paragraph is cut into pieces of a fixed number
of characters, counted from its start. Sixteen leaves make a section, whose hash covers
them, and the root covers the sections. Equal roots mean equal texts. Where roots differ,
only sections with differing hashes need a look to locate the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 64
SECTION_LEAVES = 16


def merkle_tree(text: Column) -> Column:
    """``root`` (hexadecimal SHA-256), ``sections`` and ``leaves`` (64-bit hashes) of a text.

    Line ends belong to their paragraph, so every character counts. A null text has the
    tree of an empty one, which has no leaves.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\n]{{1,{PIECE_CHARS}}}\n?|\n"), F.lit(0))
    leaves = F.transform(pieces, lambda piece: F.xxhash64(piece))
    return merkle_levels(leaves)


def merkle_levels(leaves: Column) -> Column:
    """The tree above given leaves."""

    def above(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(own), F.lit(1)), F.lit(SECTION_LEAVES))
        sections = F.transform(starts, lambda at: F.xxhash64(F.slice(own, at, F.lit(SECTION_LEAVES))))
        root = F.sha2(F.array_join(F.transform(sections, lambda s: s.cast("string")), ","), 256)
        return F.struct(root.alias("root"), sections.alias("sections"), own.alias("leaves"))

    # One pass of a lambda binds the leaves, so they are hashed once and used three times.
    return F.transform(F.array(leaves), above)[0]


def as_text(tree: Column) -> Column:
    """The tree as one string: its root, then eight hexadecimal digits of each leaf."""
    digits = F.transform(tree["leaves"], lambda leaf: F.substring(F.lpad(F.hex(leaf), 16, "0"), 1, 8))
    return F.concat_ws(":", tree["root"], F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """How much two trees share, from 0 to 1; 1 exactly if their roots are equal.

    Twice the common distinct leaves over the distinct leaves of both, wherever they stand.
    """
    mine, other = F.array_distinct(a["leaves"]), F.array_distinct(b["leaves"])
    all_leaves = F.size(mine) + F.size(other)
    shared = 2.0 * F.size(F.array_intersect(mine, other)) / F.greatest(all_leaves, F.lit(1))
    # The same leaves in another order are a different text.
    return F.when(a["root"] == b["root"], 1.0).otherwise(F.least(shared, 1.0 - 1.0 / (all_leaves + 1)))


def changed_leaves(a: Column, b: Column) -> Column:
    """Positions (from 0) of the leaves that differ, found by way of the differing sections."""
    longest = F.greatest(F.size(a["sections"]), F.size(b["sections"]))
    sections = F.filter(F.sequence(F.lit(0), longest - 1), lambda s: ~F.get(a["sections"], s).eqNullSafe(F.get(b["sections"], s)))
    places = F.flatten(
        F.transform(sections, lambda s: F.sequence(s * SECTION_LEAVES, s * SECTION_LEAVES + (SECTION_LEAVES - 1)))
    )
    return F.filter(places, lambda p: ~F.get(a["leaves"], p).eqNullSafe(F.get(b["leaves"], p)))


def fingerprint_documents(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tree``, each text's Merkle tree.

    Null and empty texts share the tree without leaves. Repeated rows get equal trees. A
    column named ``tree`` is replaced and all others stay. An empty table stays empty.
    """
    return docs.withColumn("tree", merkle_tree(F.col(text_col)))

"""Merkle proofs of dataset rows against a plain tree."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyframes.llm.dataset_manifest import fold_path, prove_rows, row_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes: list[str], fan_out: int) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)]
    return nodes[0]


@pytest.mark.parametrize("fan_out", [2, 3, 16])
def test_roots_and_proofs(spark, fan_out):
    # One group with most rows, one with a single row, a null group, repeated rows and a null id.
    rows = [(i, "hot", f"t{i}") for i in range(70)] + [(5, "one", None), (None, None, ""), (7, None, "é"), (7, None, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("path", F.lit("old"))
    proven = prove_rows(docs.withColumn("digest", row_digest("doc_id", "source", "text")), fan_out=fan_out)
    got = proven.withColumn("folded", fold_path(F.col("digest"), F.col("path"))).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, sha(*map(field, row))))
    tops = {name: top([digest for *_, digest in sorted(own)], fan_out) for name, own in groups.items()}
    root = top([tops[name] for name in (None, "hot", "one")], fan_out)
    assert len(got) == len(rows)
    assert {(r.subroot, r.source) for r in got} == {(digest, name) for name, digest in tops.items()}
    assert {r.root for r in got} == {r.folded for r in got} == {root}
    assert "doc_id" in proven.columns and proven.columns[-3:] == ["subroot", "root", "path"]


def test_a_changed_row_gives_another_root(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    changed = prove_rows(docs).select(fold_path(F.sha2("digest", 256), F.col("path")).alias("folded"), "root")
    assert changed.where("folded = root").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, digest string")
    assert prove_rows(docs).count() == 0

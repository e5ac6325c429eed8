"""The corpus pipeline on a small table that the test builds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

from .conftest import SCHEMA, table, words


@pytest.fixture()
def folder(spark, tmp_path, odd_texts):
    """Documents with junk, copies, a benchmark passage and a made-up credential."""
    item = " ".join(words(900, 25))
    good = [" ".join(words(s, 120)) + "." for s in range(40)]
    good[3] = good[2].replace(".", " end.")
    good[5] += f"\n{item}\n"
    good[6] += '\npassword: "Zx81-made-up-9Q"'.replace("-", "")
    junk = [" ".join(w.upper() + "!!" for w in words(1000 + s, 120)) for s in range(40)]
    docs = table(spark, [*good, *junk, *odd_texts]).withColumns({"score": F.lit("own"), "found": F.lit(1)})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), item


def test_stages_take_effect(spark, folder):
    path, item = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = []
    for number, (name, stage) in enumerate(pipeline.STAGES[:-1]):
        out = os.path.join(path, name)
        stage(spark, docs, path).write.parquet(out)
        columns, docs = docs.columns, spark.read.parquet(out)
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    quality, unique, clean, masked = kept
    assert set(range(40)) <= set(quality) and not set(range(40, 80)) & set(quality)
    assert set(quality) - set(unique) >= {3} and set(range(40)) - set(unique) == {3}
    assert item in unique[5] and item not in clean[5] and clean[0] == unique[0]
    assert "Zx81" in clean[6] and "Zx81" not in masked[6] and pipeline.SECRET_MARK in masked[6]
    assert {i: t for i, t in masked.items() if i < 5} == {i: t for i, t in clean.items() if i < 5}
    packed = pipeline.STAGES[-1][1](spark, docs, path)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(masked)


def test_empty_documents(spark, folder, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, folder[0]).count() == 0


def test_one_document_of_each_group_stays(spark, folder):
    text, other, last = (" ".join(words(s, 60)) for s in (1, 2, 3))
    ids = [4, 4, 9, None, None, None, 7, None, None]
    docs = table(spark, [text] * 4 + [other] * 2 + [last, None, None], ids)
    kept = pipeline.drop_near_duplicates(spark, docs, folder[0]).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept) == sorted([("", None), ("", None), (text, 4), (other, None), (last, 7)])

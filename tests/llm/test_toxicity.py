"""Restoring disguised words, and scores that hold for texts the model has not seen."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyframes.llm.toxicity import Restorer, count_letters, score_toxicity, train_toxicity_model

from .conftest import table, words

RUDE = ["blockhead", "nitwit", "scoundrel", "dunce"]


def texts(seed: int, count: int) -> list[str]:
    """Made-up texts; every fourth has rude words."""
    draw = random.Random(seed)
    out = []
    for i in range(count):
        own = words(seed * 1000 + i, 60)
        if i % 4 == 0:
            for word in draw.sample(RUDE, 3):
                own[draw.randrange(len(own))] = word
        out.append(" ".join(own))
    return out


@pytest.fixture(scope="module")
def model(spark):
    docs = table(spark, texts(1, 400))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    return train_toxicity_model(docs, labels.unionByName(spark.createDataFrame([(None, 1), (3, None), (9999, 1)], labels.schema)))


def test_disguises_are_undone(model):
    restore = model.restorer.restore
    for written in ("bl0ckh3ad", "B L O C K H E A D", "b.l.o.c.k.h.e.a.d", "blockheeeead", "8lockhe@d!!"):
        assert restore(f"of {written} in") == "of blockhead in"
    assert restore("An ordinary  text, with 12 words!") == "an ordinary text, with 12 words!"


def test_unseen_and_disguised_texts(spark, model, odd_texts):
    plain = texts(2, 200)
    disguised = [t.replace("o", "0").replace("i", "1") if i % 4 == 0 else t for i, t in enumerate(plain)]
    for own in (plain, disguised):
        scores = [r.score for r in score_toxicity(table(spark, own), model).orderBy("doc_id").collect()]
        assert sum((s >= 0.3) == (i % 4 == 0) for i, s in enumerate(scores)) >= 0.97 * len(own)
    odd = score_toxicity(table(spark, odd_texts).withColumn("score", F.lit("old")), model).orderBy("doc_id").collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert odd[0].score == odd[1].score == odd[9].score and odd[3].score == odd[4].score


def test_without_labels_or_rows(spark):
    docs = table(spark, ["some text", None])
    model = train_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0.5, 0.5]
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert Restorer(count_letters(docs.limit(0))).restore("A b1t") == "a bit"

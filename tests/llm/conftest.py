"""Small document tables that the tests build."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, count: int) -> list[str]:
    """Made-up words, different for each seed."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abdefgilmnoprstuv", k=draw.randint(2, 9))) for _ in range(count)]


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None, "s", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, repeated and very long texts, one with a made-up credential."""
    long_text = "\n".join(" ".join(words(s, 40)) + "." for s in range(3000))
    return [None, "", " \n\t", "One.", "One.", "élan 漢字 🙂 " * 30, long_text, long_text, 'token = "k3J9x0Qz81LmN4"', None]

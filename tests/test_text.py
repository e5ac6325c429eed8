"""Text lines into typed tables: splitting rules, rejections, keys, headers, strict mode."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from keyframes.functions import strings
from keyframes.functions.strings import genre_tokens, split_fields


def lines_df(spark, file, lines):
    return spark.createDataFrame([(i + 1, file, line) for i, line in enumerate(lines)], "line_no bigint, file string, line string")


def test_split_drops_trailing_empty_fields_only(spark):
    df = spark.createDataFrame([(v,) for v in ["a:::", "5::::Comedy", "5::Bare::", "", "::"]], "v string")
    got = {r.v: r.f for r in df.select("v", split_fields("v", "::").alias("f")).collect()}
    assert got == {"a:::": ["a", ":"], "5::::Comedy": ["5", "", "Comedy"], "5::Bare::": ["5", "Bare"], "": [""], "::": []}


def test_genre_tokens_follow_the_splitting_rule(spark):
    values = ["", "|", "a||b|", " Drama|drama", None, "Drama|Drama"]
    df = spark.createDataFrame([(v,) for v in values], "g string")
    got = [r.t for r in df.select(genre_tokens("g").alias("t")).collect()]
    assert got == [[""], [], ["a", "", "b"], [" Drama", "drama"], [], ["Drama", "Drama"]]


def test_normaliser_runs_where_the_package_is_not_installed(tmp_path):
    # Python workers unpickle the function in a fresh interpreter; it must not need this package.
    payload = cloudpickle.dumps(strings._series_function(True))
    code = (
        "import pickle, sys, pandas as pd; f = pickle.loads(sys.stdin.buffer.read()); "
        "print(f(pd.Series([' \u0041\u030a B ', None])).tolist())"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=payload, capture_output=True, cwd=tmp_path, env=env, timeout=120)
    assert done.returncode == 0, done.stderr.decode()
    assert done.stdout.decode().strip() == "['\u00e5 b', None]"

"""The command-line runner resolves jobs by name and writes their result."""

from __future__ import annotations

import pytest

from keyframes import cli
from keyframes.plans import movies


def test_resolve_names_jobs_by_module_and_function():
    assert cli.resolve("movies.genre_token_counts") is movies.genre_token_counts
    with pytest.raises(SystemExit):
        cli.resolve("nowhere.job")


def test_main_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["movies.genre_token_counts", small_dir, "--output", out])
    written = spark.read.parquet(out)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, movies.genre_token_counts(spark, small_dir).collect()))

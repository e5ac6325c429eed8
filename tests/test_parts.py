"""Merges into tables stored in parts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyframes.plans.deliveries import merge_delivery
from keyframes.sinks import parts
from keyframes.sinks.parts import create_parts, current_version, merge_parts, part_folders

SCHEMA = "user_id long, movie_id long, rating double, ts long"


def files(spark, name):
    return {part: sorted(os.listdir(folder.removeprefix("file:"))) for part, folder in folders(spark, name).items()}


def folders(spark, name):
    return part_folders(current_version(spark, name))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def stored(spark):
    found = [(u, m, 3.0, 100) for u in range(40) for m in range(10)] + [(None, 1, 2.0, None), (1, 99, None, 5)]
    create_parts(spark.createDataFrame(found, SCHEMA), "kept", ["user_id", "movie_id"], parts=32)
    return found


def test_small_merge_leaves_other_parts_alone(spark, stored):
    assert rows(spark.table("movielens.kept")) == sorted(stored, key=str)
    before, listed = folders(spark, "kept"), files(spark, "kept")
    assert len(before) == 32
    changes = [(3, 4, 5.0, 1), (1000, 4, None, 7), (None, 1, 4.0, 1), (5, 5, 3.0, 100)]
    merged = merge_parts(spark.createDataFrame(changes, SCHEMA), "kept")
    want = {r[:2]: r for r in stored} | {r[:2]: r for r in changes}
    assert rows(merged) == sorted(want.values(), key=str)

    after = folders(spark, "kept")
    new = {part for part in after if after[part] != before[part]}
    assert 1 <= len(new) <= 3  # the fourth row was there already
    assert all(files(spark, "kept")[part] == listed[part] for part in after if part not in new)


def test_merge_reads_stored_rows_where_they_lie(spark, stored, monkeypatch, capsys):
    written, publish = [], parts._publish
    monkeypatch.setattr(parts, "_publish", lambda rows, *rest: written.append(rows) or publish(rows, *rest))
    merge_parts(spark.createDataFrame([(u, 3, 5.0, 1) for u in range(60)], SCHEMA), "kept")
    written[0].explain()
    plan = capsys.readouterr().out.splitlines()
    join = next(i for i, line in enumerate(plan) if "Join" in line and "LeftAnti" in line)
    scan = next(i for i, line in enumerate(plan) if i > join and "FileScan" in line)
    assert "Bucketed: true" in plan[scan]
    assert not any("Exchange" in line for line in plan[join:scan])


def test_table_stored_without_buckets_is_merged_too(spark):
    rated = [(u, m, 3.0, 100) for u in range(20) for m in range(5)]
    part = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(8)).cast("int")
    early = spark.createDataFrame(rated, SCHEMA).withColumn("part", part)
    spark.sql("CREATE DATABASE IF NOT EXISTS movielens")
    early.write.partitionBy("part").saveAsTable("movielens.early__1")
    properties = "'keyed.version' = 'movielens.early__1', 'keyed.key' = 'user_id,movie_id', 'keyed.parts' = '8'"
    columns = "user_id, movie_id, rating, ts"
    spark.sql(f"CREATE VIEW movielens.early TBLPROPERTIES ({properties}) AS SELECT {columns} FROM movielens.early__1")
    changes = [(u, 2, 5.0, 1) for u in range(30)]
    want = {r[:2]: r for r in rated} | {r[:2]: r for r in changes}
    assert rows(merge_parts(spark.createDataFrame(changes, SCHEMA), "early")) == sorted(want.values(), key=str)


def test_second_merge_writes_nothing(spark, stored):
    changes = spark.createDataFrame([(3, 4, 5.0, 1), (41, 4, None, None)], SCHEMA)
    once = rows(merge_parts(changes, "kept"))
    before = folders(spark, "kept")
    assert rows(merge_parts(changes, "kept")) == once
    assert folders(spark, "kept") == before
    merge_parts(changes.limit(0), "kept")
    assert folders(spark, "kept") == before


def test_stop_before_the_end_leaves_the_old_rows(spark, stored, monkeypatch):
    def stop(_):
        raise KeyboardInterrupt

    steps = iter([part_folders, stop])  # the second call comes after the new files are written
    with monkeypatch.context() as patch:
        patch.setattr(parts, "part_folders", lambda table: next(steps)(table))
        with pytest.raises(KeyboardInterrupt):
            merge_parts(spark.createDataFrame([(3, 4, 5.0, 1)], SCHEMA), "kept")
    assert rows(spark.table("movielens.kept")) == sorted(stored, key=str)


def test_types_of_changes_follow_the_table(spark, stored):
    merged = merge_parts(spark.createDataFrame([(3, 4, 5, 1)], "user_id int, movie_id int, rating int, ts int"), "kept")
    assert merged.where("user_id = 3 AND movie_id = 4").collect() == [(3, 4, 5.0, 1)]


def test_empty_table_takes_rows(spark):
    create_parts(spark.createDataFrame([], SCHEMA), "fresh", ["user_id", "movie_id"])
    assert rows(merge_parts(spark.createDataFrame([(1, 2, 3.0, 4)], SCHEMA), "fresh")) == [(1, 2, 3.0, 4)]


def test_delivery_replaces_later_ratings_and_keeps_bad_lines(spark, stored):
    # Made-up lines.
    lines = ["3::4::1::50", "3::4::2::40", "x::4::2::40"]
    raw = spark.createDataFrame([(i, "ratings.dat", line) for i, line in enumerate(lines)], "line_no long, file string, line string")
    merged = merge_delivery(raw, "kept")
    assert merged.where("user_id = 3 AND movie_id = 4").collect() == [(3, 4, 2.0, 40)]
    assert merged.count() == len(stored)
    assert [r.line for r in spark.table("movielens.kept_quarantine").collect()] == ["x::4::2::40"]

"""Versioned cells: puts, latest values, history, retention and every kind of delete."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyframes.operators import cells as ops

CELL_SCHEMA = "row_key string, family string, qualifier string, ts bigint, value string, seq bigint"
REQUEST_SCHEMA = "seq bigint, row_key string, family string, qualifier string, ts bigint, kind string"


def twelve_cells(spark):
    """One row x families cf1, cf2 x qualifiers cell1, cell2 x timestamps 101-103."""
    rows, seq = [], 0
    for ts in (101, 102, 103):
        for family in ("cf1", "cf2"):
            for qualifier in ("cell1", "cell2"):
                seq += 1
                rows.append(("row1", family, qualifier, ts, f"v{ts}-{family}-{qualifier}-ü", seq))
    return spark.createDataFrame(rows, CELL_SCHEMA)


def remaining(spark, cells, requests):
    versions = ops.put_versions(cells)
    reqs = spark.createDataFrame(requests, REQUEST_SCHEMA)
    return ops.delete_versions(versions, reqs).collect()


def versions_of(rows, family="cf1", qualifier="cell1"):
    return sorted((r.ts for r in rows if r.family == family and r.qualifier == qualifier), reverse=True)


def test_twelve_cell_deletes(spark):
    cells = twelve_cells(spark)
    cases = [
        ((100, "row1", "cf1", "cell1", None, "latest"), 11, [102, 101]),
        ((100, "row1", "cf1", "cell1", 102, "version"), 11, [103, 101]),
        ((100, "row1", "cf1", "cell1", None, "column"), 9, []),
        ((100, "row1", "cf1", "cell1", 102, "column_upto"), 10, [103]),
        ((100, "row1", "cf1", None, None, "family"), 6, []),
        ((100, "row1", "cf1", None, 102, "family_upto"), 8, [103]),
        ((100, "row1", "cf1", None, 102, "family_version"), 10, [103, 101]),
        ((100, "row1", None, None, None, "row"), 0, []),
        ((100, "nope", None, None, None, "row"), 12, [103, 102, 101]),
    ]
    for request, count, left in cases:
        rows = remaining(spark, cells, [request])
        assert len(rows) == count, request
        assert versions_of(rows) == left, request
    values = {r.value for r in ops.put_versions(cells).collect()}
    assert "v103-cf1-cell1-ü" in values


def test_at_once_latest_requests_remove_one_version(spark):
    cells = twelve_cells(spark)
    twice = [(100, "row1", "cf1", "cell1", None, "latest"), (101, "row1", "cf1", "cell1", None, "latest")]
    assert versions_of(remaining(spark, cells, twice)) == [102, 101]
    ordered = ops.apply_deletes_in_order(ops.put_versions(cells), spark.createDataFrame(twice, REQUEST_SCHEMA))
    assert versions_of(ordered.collect()) == [101]


def test_latest_and_history_with_overwrites(spark):
    rows = [
        ("r", "info", "name", 5, "old", 1),
        ("r", "info", "name", 7, "newer", 2),
        ("r", "info", "name", 7, "rewritten ✓", 3),
        ("r", "info", "name", None, "", 4),
        ("r", "info", "name", 6, "mid", 5),
        ("r", "info", "name", 6, "mid", 5),
    ]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    latest = ops.latest_cells(cells, write_time=100).collect()
    assert [(r.ts, r.value) for r in latest] == [(100, "")]
    history = ops.cell_history(cells, "r", "info", "name", n=3, write_time=100).collect()
    assert [tuple(r) for r in history] == [(1, 100, ""), (2, 7, "rewritten ✓"), (3, 6, "mid")]
    assert ops.cell_history(cells, "r", "info", "email").count() == 0


def test_retention_and_compaction_are_stable(spark):
    rows = [("r", fam, "q", ts, f"{fam}{ts}", ts) for fam in ("info", "prefs", "activity", "other") for ts in range(1, 13)]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    kept = ops.retain_versions(cells).collect()
    per_family = {}
    for r in kept:
        per_family.setdefault(r.family, []).append(r.ts)
    assert {f: sorted(v, reverse=True) for f, v in per_family.items()} == {
        "info": [12, 11, 10],
        "prefs": [12],
        "activity": list(range(12, 2, -1)),
        "other": [12],
    }
    once = ops.compact_history(cells)
    twice = ops.compact_history(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_rows_to_cells_and_back(spark):
    movies = spark.createDataFrame(
        [(1, "A", "Drama"), (2, None, ""), (3, "C", None)], "movie_id bigint, title string, genres string"
    )
    cells = ops.rows_to_cells(movies, "movie_id", ["title", "genres"], "movies").withColumn("ts", F.lit(1).cast("bigint"))
    back = ops.cells_to_rows(ops.latest_cells(cells), "movies", ["title", "genres"])
    assert sorted(map(tuple, back.collect())) == [("1", "A", "Drama"), ("2", None, ""), ("3", "C", None)]


def apply_sequentially(versions, requests):
    """Delete requests applied one at a time, in seq order, to a set of versions."""
    alive = set(versions)
    for _seq, row, family, qualifier, ts, kind in sorted(requests):

        def hit(v):
            r, f, q, t = v
            same_family = r == row and f == family
            same_column = same_family and q == qualifier
            return (
                (kind == "row" and r == row)
                or (kind == "family" and same_family)
                or (kind == "family_upto" and same_family and t <= ts)
                or (kind == "family_version" and same_family and t == ts)
                or (kind == "column" and same_column)
                or (kind == "version" and same_column and t == ts)
                or (kind == "column_upto" and same_column and t <= ts)
            )

        if kind == "latest":
            column = [v for v in alive if v[:3] == (row, family, qualifier)]
            if column:
                alive.discard(max(column, key=lambda v: v[3]))
        else:
            alive = {v for v in alive if not hit(v)}
    return alive


def test_many_separate_bursts_on_one_column(spark):
    versions = [("r", "f", "q", ts) for ts in range(1, 201)]
    requests = []
    for burst in range(50):
        requests += [(3 * burst, "r", "f", "q", None, "latest"), (3 * burst + 1, "r", "f", "q", None, "latest")]
        requests.append((3 * burst + 2, "r", "f", "q", 197 - 3 * burst if burst % 2 else burst, ("version", "column_upto")[burst % 2 == 0]))
    cells = spark.createDataFrame([(*v, "x", 1) for v in versions], CELL_SCHEMA)
    got = ops.apply_deletes_in_order(ops.put_versions(cells), spark.createDataFrame(requests, REQUEST_SCHEMA))
    assert {(r.row_key, r.family, r.qualifier, r.ts) for r in got.collect()} == apply_sequentially(versions, requests)


def test_runs_of_versions_change_the_count_from_any_start():
    chance = random.Random(5)
    for _ in range(300):
        asks = [chance.randrange(9) for _ in range(chance.randrange(12))]
        taken, points = ops._count_after(asks)
        assert points == sorted(set(points))
        for start in range(12):
            count = start
            for ask in asks:
                count += count < ask
            assert start + taken - bisect_right(points, start) == count


def test_one_column_with_most_versions_is_spread_over_tasks(spark):
    chance = random.Random(3)
    asks = {("hot", "f", "q", ts): chance.randrange(1, 400) for ts in range(6000)}
    asks |= {(f"r{at}", "f", "q", ts): chance.randrange(1, 4) for at in range(40) for ts in range(5)}
    rows = spark.createDataFrame([(*key, n) for key, n in asks.items()], "row_key string, family string, qualifier string, ts long, asks long")
    want, taken = set(), Counter()
    for key in sorted(asks, key=lambda v: (v[:3], -v[3])):
        if taken[key[:3]] < asks[key]:
            taken[key[:3]] += 1
            want.add(key)
    # So few rows would otherwise be put back into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranges = ops.in_ranges(rows, ops.COLUMN, [F.desc("ts")]).where("row_key = 'hot'").select("__range").distinct()
        assert ranges.count() >= 3
        assert {tuple(r) for r in ops._taken_by_latest(rows).collect()} == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


KINDS = ["latest", "latest", "latest", "version", "column", "column_upto", "family", "family_upto", "family_version", "row"]
version = st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["f1", "f2"]), st.sampled_from(["q1", "q2"]), st.integers(1, 6))
request = st.tuples(
    st.sampled_from(["r1", "r2"]),
    st.sampled_from(["f1", "f2"]),
    st.sampled_from(["q1", "q2"]),
    st.integers(min_value=1, max_value=6),
    st.sampled_from(KINDS),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(version, max_size=20), st.lists(request, max_size=10))
def test_ordered_deletes_match_sequential_model(spark, versions, reqs):
    puts = [(*v, f"value{i}", i) for i, v in enumerate(sorted(versions))]
    requests = [
        (
            1000 + i,
            r,
            f if k != "row" else None,
            q if k in ("latest", "version", "column", "column_upto") else None,
            t if k in ("version", "column_upto", "family_upto", "family_version") else None,
            k,
        )
        for i, (r, f, q, t, k) in enumerate(reqs)
    ]
    cells = spark.createDataFrame(puts, CELL_SCHEMA)
    got = ops.apply_deletes_in_order(ops.put_versions(cells), spark.createDataFrame(requests, REQUEST_SCHEMA))
    assert {(r.row_key, r.family, r.qualifier, r.ts) for r in got.collect()} == apply_sequentially(versions, requests)


PREDICATE_KINDS = KINDS[3:]
junk_request = st.tuples(
    st.sampled_from(["r1", "r2", "r9"]),
    st.sampled_from(["f1", "f2"]),
    st.sampled_from(["q1", "q2"]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=7)),
    st.sampled_from(PREDICATE_KINDS),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(version, max_size=20), st.lists(junk_request, max_size=12))
def test_deletes_at_once_match_model_and_ignore_unused_fields(spark, versions, reqs):
    # Unused fields keep their made-up values here, and bounded kinds may lack a ts: both must be ignored
    # (a request without its bound removes nothing).
    puts = [(*v, f"value{i}", i) for i, v in enumerate(sorted(versions))]
    requests = [(1000 + i, r, f, q, t, k) for i, (r, f, q, t, k) in enumerate(reqs)]
    model = [
        (seq, r, None if k == "row" else f, q if k in ("version", "column", "column_upto") else None, t, k)
        for seq, r, f, q, t, k in requests
        if t is not None or k in ("row", "family", "column")
    ]
    cells = spark.createDataFrame(puts, CELL_SCHEMA)
    got = ops.delete_versions(ops.put_versions(cells), spark.createDataFrame(requests, REQUEST_SCHEMA))
    assert {(r.row_key, r.family, r.qualifier, r.ts) for r in got.collect()} == apply_sequentially(versions, model)


def test_copy_matching_rows_keeps_every_cell_and_timestamp(spark):
    rows = [
        ("1", "movies", "title", 5, "Heat", 1),
        ("1", "movies", "genres", 5, "Action|Comedy", 2),
        ("1", "movies", "genres", 3, "Drama", 3),
        ("2", "movies", "title", 5, "Dune", 4),
        ("2", "movies", "genres", 9, "comedy", 5),
        ("2", "movies", "genres", 4, "Comedy", 6),
        ("3", "movies", "title", 5, "Solo", 7),
    ]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    copied = ops.copy_matching_rows(cells, "movies", "genres", "Comedy").collect()
    assert sorted((r.row_key, r.qualifier, r.ts) for r in copied) == [
        ("1", "genres", 3), ("1", "genres", 5), ("1", "title", 5)
    ]
    either_case = ops.copy_matching_rows(cells, "movies", "genres", "Comedy", ignore_case=True)
    assert sorted({r.row_key for r in either_case.collect()}) == ["1", "2"]

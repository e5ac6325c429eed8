"""Recommendations, similar movies, sessions and past profiles on small tables that the tests build."""

from __future__ import annotations

import random

import pytest

from keyframes.operators.activity import activity_sessions, with_profile_at_time

LINES = "user_id long, movie_id long, ts long, line_no long"


def test_sessions(spark):
    # One user has most rows, in sessions that cross ranges; a late row links two sessions.
    busy = [(1, i % 9, 100 * i + (5000 if i >= 3000 else 0), i) for i in range(6000)]
    ratings = [*busy, (2, 1, 0, 7000), (2, 1, 1800, 7001), (2, 2, 3601, 7002), (2, 2, 3601, 7002), (3, 1, 0, 7003), (3, 1, 3000, 7004)]
    tags = [(3, 5, 1500, 1), (4, 1, -5, 2)]
    random.Random(7).shuffle(ratings)
    found = activity_sessions(*(spark.createDataFrame([(u, m, t, n) for u, m, t, n in rows], LINES) for rows in (ratings, tags)))
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, 299900, 3000, 0, 9),
        (1, 305000, 604900, 3000, 0, 9),
        (2, 0, 1800, 2, 0, 1),
        (2, 3601, 3601, 1, 0, 1),
        (3, 0, 3000, 2, 1, 2),
        (4, -5, -5, 0, 1, 1),
    ]


def test_sessions_shuffle_rows_once(spark):
    # A session of three days, through both midnights, in which movies come again.
    rows = [(1, i % 5, 1000 * i, i) for i in range(200)]
    found = activity_sessions(spark.createDataFrame([*rows, rows[3]], LINES), spark.createDataFrame([(1, 9, 86399, 1), (1, 8, 10**6, 2)], LINES))
    # Rows cut into ranges would be written in between and shuffled again.
    assert "__range" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, 0, 199000, 200, 1, 6), (1, 10**6, 10**6, 0, 1, 1)]


def test_profiles_of_a_busy_user(spark):
    draw = random.Random(9)
    cells = [("user#000000000001", "info", "city", draw.randrange(10**6), f"made-up city {i}", i) for i in range(3000)]
    cells += [("user#000000000001", "info", "city", 500_000, "", 4000), ("user#1234567890123", "info", "city", None, "never", 4001)]
    ratings = [(i, 1, i, 4.0, draw.randrange(-5, 1100)) for i in range(2000)] + [(5000, 1, 1, None, 500), (5001, 1234567890123, 1, 1.0, 9)]
    found = with_profile_at_time(
        spark.createDataFrame(ratings, "line_no long, user_id long, movie_id long, rating double, ts long"),
        spark.createDataFrame(cells, "row_key string, family string, qualifier string, ts long, value string, seq long"),
        {"city": ("info", "city")},
    ).collect()
    versions = {ts: value for *_, ts, value, _ in cells[:-1]}
    order = sorted(versions)
    assert len(found) == len(ratings)
    for row in found:
        known = [ts for ts in order if ts <= row.ts * 1000] if row.user_id == 1 else []
        assert row.city == (versions[known[-1]] if known else None)


def test_profiles_from_earlier_years(spark):
    year = 31_536_000
    cells = [("user#000000000001", "info", "city", 5000, "made-up city", 1), ("user#000000000001", "info", "lang", 9 * year * 1000, "xx", 2)]
    ratings = [(1, 1, 5, 4.0, 4), (2, 1, 5, 4.0, 5), (3, 1, 5, None, 8 * year), (4, 1, 6, 1.0, 20 * year), (4, 1, 6, 1.0, 20 * year), (5, 2, 6, 1.0, 9)]
    found = with_profile_at_time(
        spark.createDataFrame(ratings, "line_no long, user_id long, movie_id long, rating double, ts long"),
        spark.createDataFrame(cells, "row_key string, family string, qualifier string, ts long, value string, seq long"),
        {"city": ("info", "city"), "lang": ("info", "lang")},
    )
    # Rows cut into ranges would be written in between and shuffled again.
    assert "__range" not in found._jdf.queryExecution().executedPlan().toString()
    known = {r.line_no: (r.ts, r.city, r.lang) for r in found.collect()}
    city = "made-up city"
    assert known == {1: (4, None, None), 2: (5, city, None), 3: (8 * year, city, None), 4: (20 * year, city, "xx"), 5: (9, None, None)}

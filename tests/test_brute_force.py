"""Jobs without reference SQL, checked on the test tables against brute-force answers."""

from __future__ import annotations

from collections import defaultdict

from keyframes.operators.cells import DEFAULT_WRITE_TIME
from keyframes.plans import cells, movies

from .conftest import duck
from .test_cells import apply_sequentially


def test_ordered_delete_log_matches_sequential_model(spark, data_dir):
    con = duck(data_dir)
    newest = {}
    for row_key, family, qualifier, ts, value, seq in con.execute(
        "SELECT row_key, family, qualifier, ts, value, seq FROM profile_cells"
    ).fetchall():
        key = (row_key, family, qualifier, DEFAULT_WRITE_TIME if ts is None else ts)
        if key not in newest or seq > newest[key][0]:
            newest[key] = (seq, value)
    requests = con.execute("SELECT seq, row_key, family, qualifier, ts, kind FROM cell_deletes").fetchall()
    want = apply_sequentially(set(newest), requests)
    got = cells.apply_cell_deletes(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {(r.row_key, r.family, r.qualifier, r.ts) for r in got} == want
    assert all(r.value == newest[(r.row_key, r.family, r.qualifier, r.ts)][1] for r in got)


def test_distinct_rater_estimates_within_bounds(spark, data_dir):
    exact = dict(
        duck(data_dir).execute("SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings GROUP BY movie_id").fetchall()
    )
    got = {r.movie_id: r.raters_estimate for r in movies.approx_distinct_raters(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for movie, count in exact.items():
        if count <= 100:
            assert got[movie] == count
        else:
            assert abs(got[movie] - count) <= 0.05 * count


def test_median_rating_is_a_middle_value(spark, data_dir):
    ratings = defaultdict(list)
    for movie, rating in duck(data_dir).execute(
        "SELECT movie_id, rating FROM (SELECT DISTINCT line_no, movie_id, rating FROM movie_ratings) "
        "WHERE rating IS NOT NULL"
    ).fetchall():
        ratings[movie].append(rating)
    got = {r.movie_id: r.median_rating for r in movies.approx_median_rating(spark, data_dir).collect()}
    assert set(got) == set(ratings)
    for movie, values in ratings.items():
        v = got[movie]
        assert v in values
        assert sum(x <= v for x in values) >= 0.49 * len(values)
        assert sum(x < v for x in values) <= 0.51 * len(values)

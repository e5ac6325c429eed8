"""Keyed tables: last write wins, lookups, deletes, and change logs against a dictionary model."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyframes.operators.keyed import (
    apply_changes,
    change_state,
    constraint_violations,
    delete_keys,
    delete_where,
    get_by_keys,
    latest_by_key,
    resolve_change_state,
    upsert,
)

CHANGE_SCHEMA = "seq bigint, op string, count bigint, name string, comment string, comment_given boolean"


def apply_in_order(changes, with_deletes=True):
    """The change log applied one change at a time to a dictionary."""
    table: dict[tuple, str | None] = {}
    for seq, op, count, name, comment, given in sorted(changes):
        if op == "upsert":
            if count is None or name is None or len(name) > 50:
                continue
            if (count, name) not in table:
                table[(count, name)] = None
            if given:
                table[(count, name)] = comment
        elif op == "delete" and with_deletes and name is not None:
            for key in [k for k in table if k[1] == name]:
                del table[key]
    return table


names = st.sampled_from(["a", "A", "a ", "b", "é", "é", None, "x" * 51])
change = st.tuples(
    st.sampled_from(["upsert", "upsert", "delete"]),
    st.sampled_from([1, 2, None]),
    names,
    st.sampled_from([None, "c1", "c2", ""]),
    st.booleans(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, max_size=14), st.booleans())
def test_change_log_matches_sequential_application(spark, ops, with_deletes):
    rows = [(i * 3 + 1, op, c if op == "upsert" else None, n, m, g) for i, (op, c, n, m, g) in enumerate(ops)]
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    got = {(r["count"], r["name"]): r["comment"] for r in apply_changes(df, with_deletes=with_deletes).collect()}
    assert got == apply_in_order(rows, with_deletes)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=12), st.integers(min_value=0, max_value=12))
def test_change_state_merges_across_batches(spark, ops, cut):
    rows = [(i + 1, op, c if op == "upsert" else None, n, m, g) for i, (op, c, n, m, g) in enumerate(ops)]
    first, second = rows[:cut], rows[cut:]
    state = None
    for part in (second, first):
        if part:
            s = change_state(spark.createDataFrame(part, CHANGE_SCHEMA))
            state = s if state is None else state.unionByName(s)
    got = {(r["count"], r["name"]): r["comment"] for r in resolve_change_state(state).collect()}
    assert got == apply_in_order(rows)


def test_upsert_columns_fixture(spark):
    rows = [
        (1, "upsert", 1, "Smith", "first", True),
        (2, "upsert", 2, "Jones", None, False),
        (3, "upsert", 3, "Brown", "third", True),
        (4, "upsert", 4, "Smith", None, False),
        (5, "upsert", 5, "Green", None, True),
        (6, "upsert", 1, "Smith", None, False),
        (7, "upsert", 3, "Brown", None, True),
    ]
    got = {(r["count"], r["name"]): r["comment"] for r in apply_changes(spark.createDataFrame(rows, CHANGE_SCHEMA)).collect()}
    assert got == {(1, "Smith"): "first", (2, "Jones"): None, (3, "Brown"): None, (4, "Smith"): None, (5, "Green"): None}
    with_delete = rows + [(8, "delete", None, "Smith", None, False)]
    left = apply_changes(spark.createDataFrame(with_delete, CHANGE_SCHEMA))
    assert sorted(r["name"] for r in left.collect()) == ["Brown", "Green", "Jones"]


def test_violations_count_code_points(spark):
    rows = [(1, "upsert", None, None, None, False), (2, "upsert", 1, "é" * 50, None, False), (3, "upsert", 1, "a" * 50 + " ", None, False)]
    got = sorted(tuple(r) for r in constraint_violations(spark.createDataFrame(rows, CHANGE_SCHEMA)).collect())
    assert got == [(1, "count_null"), (1, "name_null"), (3, "name_too_long")]


def test_last_write_wins_and_batches_are_idempotent(spark):
    rows = spark.createDataFrame(
        [(1, "a", 1.0, 10), (1, "a", None, 12), (2, "b", 3.0, 11), (2, "b", 4.0, 9), (2, "b", 4.0, 9)],
        "k int, s string, v double, line_no bigint",
    )
    numeric = {tuple(r) for r in latest_by_key(rows, ["k"], "line_no", ["v"]).collect()}
    assert numeric == {(1, None), (2, 3.0)}
    mixed = {tuple(r) for r in latest_by_key(rows, ["k"], "line_no", ["s", "v"]).collect()}
    assert mixed == {(1, "a", None), (2, "b", 3.0)}
    once = upsert(None, rows, ["k"], "line_no")
    twice = upsert(once, rows, ["k"], "line_no")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_lookup_and_delete_by_key(spark):
    # Made-up accounts for the test; keys need not look like emails.
    table = spark.createDataFrame([("a@x", "A"), ("B@x", "B"), (" c@x", "C"), ("plain-key", "D")], "email string, forename string")
    keys = spark.createDataFrame([("a@x",), ("a@x",), ("missing",), ("plain-key",)], "email string")
    assert sorted(r.forename for r in get_by_keys(table, keys, "email").collect()) == ["A", "D"]
    assert sorted(r.forename for r in delete_keys(table, keys, "email").collect()) == ["B", "C"]


def test_delete_where_keeps_null_predicates(spark):
    table = spark.createDataFrame([(1, "legacy value"), (2, None), (3, "other")], "count bigint, comment string")
    kept = delete_where(table, F.col("comment") == "legacy value")
    assert sorted(r["count"] for r in kept.collect()) == [2, 3]


def test_accounts_save_lookup_and_delete(spark, small_dir):
    from keyframes.plans import accounts

    table = accounts.upsert_accounts(spark, small_dir)
    some = [r.email for r in table.orderBy("email").limit(3).collect()]
    asked = spark.createDataFrame([(e,) for e in some] + [("nobody@nowhere.invalid",)], "email string")
    found = accounts.find_accounts(table, asked)
    assert sorted(r.email for r in found.collect()) == sorted(some)
    assert found.columns == ["email", "forename", "surname", "password"]
    left = accounts.delete_accounts(table, asked)
    assert left.count() == table.count() - len(some)
    assert left.join(asked, "email", "left_semi").count() == 0

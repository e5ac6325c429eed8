"""Keyed tables on plain Parquet: upsert, lookup, delete and constraint checks.

A keyed table holds one row per key. Writes carry an explicit order column
(a file position or a sequence number); the last write wins. Everything here
is an aggregation or a join, so it partitions by key and combines partial
results before the shuffle where it can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LAST = "__last"
_ORDER = "__order"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


_FIXED_WIDTH = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
)


def latest_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: str,
    columns: Sequence[str] | None = None,
    keep_order: bool = False,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key, taken from the row with the largest ``order_by``.

    An ordinary aggregate, so each task combines its own rows before the
    shuffle and a hot key is never sorted in one place; exact repeats collapse
    for free. Fixed-width values use ``max_by`` per column, which runs as a
    hash aggregation; other values ride in ``max(struct(order, values...))``.
    ``partition_by`` (a subset of the key) shuffles by those columns first, so
    a following aggregation on them needs no second shuffle.
    """
    key = _names(key)
    if columns is None:
        columns = [c for c in df.columns if c not in key and c != order_by]
    if partition_by:
        df = df.repartition(*partition_by)
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in columns):
        aggs = [F.max_by(F.col(c), F.col(order_by)).alias(c) for c in columns]
        if keep_order or not aggs:
            aggs.append(F.max(order_by).alias(order_by))
        out = [*key, *columns, *([order_by] if keep_order else [])]
        return df.groupBy(*key).agg(*aggs).select(*out)
    last = F.max(F.struct(F.col(order_by).alias(_ORDER), *[F.col(c) for c in columns])).alias(_LAST)
    out = [*(F.col(k) for k in key), *(F.col(f"{_LAST}.{c}").alias(c) for c in columns)]
    if keep_order:
        out.append(F.col(f"{_LAST}.{_ORDER}").alias(order_by))
    return df.groupBy(*key).agg(last).select(*out)


def distinct_lines(df: DataFrame, line_col: str = "line_no") -> DataFrame:
    """One row per line number; rows sharing a line number are redelivered copies."""
    return df.dropDuplicates([line_col])


def upsert(
    base: DataFrame | None,
    changes: DataFrame,
    key: str | Sequence[str],
    order_by: str,
    keep_order: bool = True,
) -> DataFrame:
    """Insert or overwrite rows by key; the row with the largest order wins.

    ``base`` must carry the same order column, so applying a batch twice
    leaves the table as it was.
    """
    rows = changes if base is None else base.unionByName(changes)
    return latest_by_key(rows, key, order_by, keep_order=keep_order)


def get_by_keys(df: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key is among ``keys``; a missing key gives no row.

    A semi join against the distinct keys: repeated keys give one row and are
    combined before the shuffle; the planner broadcasts the key side only when
    its measured size is small.
    """
    return df.join(keys.select(*_names(key)).distinct(), on=_names(key), how="left_semi")


def delete_keys(df: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Remove whole rows by key; an unknown key is a no-op.

    Keys are made distinct first (combined inside each task), so a key named
    very many times does not pile up in one join partition.
    """
    return df.join(keys.select(*_names(key)).distinct(), on=_names(key), how="left_anti")


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows for which ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def constraint_violations(
    changes: DataFrame,
    order_col: str = "seq",
    not_null: Sequence[str] = ("count", "name"),
    max_length: dict[str, int] | None = None,
) -> DataFrame:
    """One row per (change, broken rule): ``<col>_null`` and ``<col>_too_long``.

    Lengths count Unicode code points, trailing spaces included, as a
    ``CHAR(n)`` key column would.
    """
    max_length = {"name": 50} if max_length is None else max_length
    rules = [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in not_null]
    rules += [F.when(F.char_length(c) > n, F.lit(f"{c}_too_long")) for c, n in max_length.items()]
    return (
        changes.select(F.col(order_col), F.explode(F.array_compact(F.array(*rules))).alias("rule"))
    )


def valid_upsert(count_col: str = "count", name_col: str = "name", max_length: int = 50) -> Column:
    """A keyed upsert is applied only when both key parts are set and the name fits."""
    return F.col(count_col).isNotNull() & F.col(name_col).isNotNull() & (F.char_length(name_col) <= max_length)


def change_state(
    changes: DataFrame,
    *,
    order_col: str = "seq",
    op_col: str = "op",
    count_col: str = "count",
    name_col: str = "name",
    value_col: str = "comment",
    given_col: str = "comment_given",
    max_length: int = 50,
    with_deletes: bool = True,
) -> DataFrame:
    """Reduce a change log to mergeable state rows.

    Per key ``(count, name)``: the seq of its last valid upsert and the last
    upsert that names the value (seq and value). Per name (with a NULL count):
    the seq of its last delete. Every field is a maximum, so state from any
    split of the log merges by taking maxima again (see ``merge_change_state``).
    """
    keyed = changes.where((F.col(op_col) == "upsert") & valid_upsert(count_col, name_col, max_length))
    named = F.when(F.col(given_col), F.struct(F.col(order_col).alias("seq"), F.col(value_col).alias("value")))
    state = keyed.groupBy(count_col, name_col).agg(
        F.max(order_col).alias("last_upsert"),
        F.max(named).alias("named"),
        F.lit(None).cast("bigint").alias("last_delete"),
    )
    if with_deletes:
        deletes = (
            changes.where((F.col(op_col) == "delete") & F.col(name_col).isNotNull())
            .groupBy(name_col)
            .agg(F.max(order_col).alias("last_delete"))
            .select(
                F.lit(None).cast("bigint").alias(count_col),
                F.col(name_col),
                F.lit(None).cast("bigint").alias("last_upsert"),
                F.lit(None).cast(state.schema["named"].dataType).alias("named"),
                F.col("last_delete"),
            )
        )
        state = state.unionByName(deletes)
    return state


def merge_change_state(state: DataFrame, count_col: str = "count", name_col: str = "name") -> DataFrame:
    """Combine state rows from several parts of a log into one row per key or name."""
    return state.groupBy(count_col, name_col).agg(
        F.max("last_upsert").alias("last_upsert"), F.max("named").alias("named"), F.max("last_delete").alias("last_delete")
    )


def resolve_change_state(
    state: DataFrame, count_col: str = "count", name_col: str = "name", value_col: str = "comment"
) -> DataFrame:
    """The table the log leaves behind, from (possibly unmerged) state rows.

    With ``D`` the last delete of a name, a key exists when its last valid
    upsert comes after ``D``; its value is the one named by its last naming
    upsert if that also comes after ``D``, else NULL.
    """
    keys = state.where(F.col(count_col).isNotNull()).groupBy(count_col, name_col).agg(
        F.max("last_upsert").alias("last_upsert"), F.max("named").alias("named")
    )
    deletes = state.where(F.col(count_col).isNull()).groupBy(name_col).agg(F.max("last_delete").alias("last_delete"))
    joined = keys.join(deletes, on=name_col, how="left")
    no_delete = F.col("last_delete").isNull()
    present = no_delete | (F.col("last_upsert") > F.col("last_delete"))
    named_after = no_delete | (F.col("named.seq") > F.col("last_delete"))
    return joined.where(present).select(
        F.col(count_col), F.col(name_col), F.when(named_after, F.col("named.value")).alias(value_col)
    )


def apply_changes(changes: DataFrame, *, with_deletes: bool = True, **columns) -> DataFrame:
    """Final state of a table keyed by (count, name) after an ordered change log.

    Upserts create their key; a named value (``comment_given``) sets or clears
    it and an unnamed one keeps it. A delete removes every row with its name.

    Applying the log in order has a closed form that needs no sequential pass
    (``resolve_change_state``): the whole log reduces with partial aggregation
    and one join of per-key state to per-name deletes.
    """
    state = change_state(changes, with_deletes=with_deletes, **columns)
    names = {k: columns[k] for k in ("count_col", "name_col", "value_col") if k in columns}
    return resolve_change_state(state, **names)


def rejected_changes(
    changes: DataFrame,
    *,
    order_col: str = "seq",
    op_col: str = "op",
    count_col: str = "count",
    name_col: str = "name",
    max_length: int = 50,
) -> DataFrame:
    """Upserts that change nothing because a key part is missing or too long, with the reason."""
    upserts = changes.where(F.col(op_col) == "upsert")
    return constraint_violations(upserts, order_col, (count_col, name_col), {name_col: max_length}).withColumnRenamed(
        "rule", "reason"
    )

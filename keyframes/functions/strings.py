"""Column expressions for splitting, validating and normalising text.

All of these are built from Spark's own expressions and run inside the JVM,
except ``normalise_text``, a vectorised pandas function for Unicode NFC,
which Spark SQL has no expression for.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A 64-bit integer as text: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number as text: optional sign, digits with an optional fraction, and
# an optional exponent ("4", "4.0", ".5", "1e3").
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text, separator: str, drop_trailing_empty: bool = True) -> Column:
    """Split ``text`` on a literal separator, without quoting.

    With ``drop_trailing_empty`` the result follows the classic line-splitting
    rule of the source files: empty fields at the end are dropped, so a value
    of only separators has no fields, while the empty string is one empty
    field. NULL stays NULL.
    """
    text = _col(text)
    parts = F.split(text, re.escape(separator), -1)
    if not drop_trailing_empty:
        return parts
    # Position (from the end) of the last non-empty field; 0 when all are empty.
    from_end = F.array_position(F.reverse(F.transform(parts, lambda p: p != F.lit(""))), True)
    kept = F.when(from_end == 0, F.lit(0)).otherwise(F.size(parts) - from_end + 1)
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, kept))


def genre_tokens(genres="genres", separator: str = "|") -> Column:
    """The tokens of a joined genre list, in order, duplicates kept, no trimming.

    NULL gives an empty array, so exploding it yields no rows.
    """
    genres = _col(genres)
    return F.coalesce(split_fields(genres, separator), F.array().cast("array<string>"))


def is_integer_text(c) -> Column:
    """True when the text is a signed 64-bit integer written in ASCII digits."""
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & _try_long(c).isNotNull()


def _try_long(c: Column) -> Column:
    return c.try_cast(T.LongType())


def parse_integer(c) -> Column:
    """The integer value of valid integer text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), _try_long(c))


def is_decimal_text(c) -> Column:
    c = _col(c)
    return c.rlike(DECIMAL_PATTERN)


def parse_decimal(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(T.DoubleType()))


def strip_carriage_return(c) -> Column:
    """Drop one trailing carriage return: it is not part of the line."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def contains_text(c, needle: str, ignore_case: bool = False) -> Column:
    """Substring match; NULL never matches (the result is false, not NULL)."""
    c = _col(c)
    hit = F.upper(c).contains(needle.upper()) if ignore_case else c.contains(needle)
    return F.coalesce(hit, F.lit(False))


def _series_function(unicode_form: bool):
    """The pandas function behind ``normalise_text``.

    Defined locally so that it is shipped to the Python workers by value: the
    workers run it without this package being installed on them.
    """

    def normalise(values: pd.Series) -> pd.Series:
        if unicode_form:
            values = values.str.normalize("NFC")
        return values.str.strip().str.lower()

    return normalise


# Marked non-deterministic only so the optimizer neither copies the call into a
# pushed-down filter nor evaluates it twice; the functions themselves are pure.
_normalise = F.pandas_udf(_series_function(True), T.StringType()).asNondeterministic()
_fold = F.pandas_udf(_series_function(False), T.StringType()).asNondeterministic()


def normalise_text(c, unicode_form: bool = True) -> Column:
    """Unicode NFC (optional), white space trimmed at both ends, full lower case.

    Spark's ``trim`` removes only the space character and Spark SQL has no
    NFC expression, so this one step runs as an Arrow-batched pandas function.
    """
    return _normalise(_col(c)) if unicode_form else _fold(_col(c))

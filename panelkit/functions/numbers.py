"""The one number grammar shared by every numeric decision in the library.

A cell is a number when the whole text matches NUMBER: optional blanks, an optional sign, digits
with an optional point and further digits (or a point and digits), an optional exponent, optional
blanks. Thousands separators, top-coding marks (``250,000+``), ``NaN``, ``inf``, ``1_000`` and
Java's ``1d`` suffixes are deliberately *not* numbers, so every engine agrees on the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell pattern for a number; blanks are spaces and tabs. ``\z`` is the true end of the
# text (``$`` would also accept a trailing line break).
NUMBER_PATTERN = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"


def is_number(raw: Column) -> Column:
    """True when ``raw`` matches the number grammar; false for null and for any other text."""
    return F.coalesce(raw.rlike(NUMBER_PATTERN), F.lit(False))


def to_number(raw: Column) -> Column:
    """The nearest double to ``raw`` when it is a number, else null.

    Spark's string-to-double cast trims surrounding whitespace itself, so one pattern test per
    cell is the whole cost.
    """
    return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_number_sql(expr: str) -> str:
    """``to_number`` as SQL text, for building very wide projections in one call."""
    return f"CASE WHEN {expr} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({expr} AS DOUBLE) END"


def quote(name: str) -> str:
    """A column name quoted for SQL text."""
    return _q(name)

"""Helpers for building Spark SQL expression strings.

Expressions in this library are SQL strings. PySpark makes several JVM calls for every operator on a
``Column``, which adds seconds to each job and micro-batch; a string is parsed in a single call.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def parse_expressions(**expressions: str) -> dict[str, Column]:
    """Parse SQL expressions into a name-to-column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def comma_separated(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def literal(value: object) -> str:
    """Format a number, string, ``None`` or a collection of these as a SQL literal.

    Strings must be defined in code; this is not safe for untrusted input.
    """
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, (int, str)):
        return repr(value)
    return f"array({comma_separated(map(literal, value))})"


def as_flag(condition: str) -> str:
    """Return SQL that evaluates to 1 if the condition is true and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def all_not_null(*columns: str) -> str:
    """Return a SQL predicate requiring every column to be non-null.

    Unlike ``dropna``, this predicate is pushed down to the Parquet scan.
    """
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"

"""Quoting and escaping for Spark SQL identifiers and literals.

Type conversion rules are written in SQL so that DataFrames and views share one definition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime

LiteralValue = str | bool | int | float | date | datetime | None


def identifier(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: LiteralValue) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` (no time zone)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return (
            f"({value!r}D)" if math.isfinite(value) else f"CAST('{value!r}' AS DOUBLE)"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    # Escape ${...} because Spark applies variable substitution even inside string literals.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def is_in_sql(column: str, values: Iterable[LiteralValue]) -> str:
    """Return a null-safe SQL ``IN`` predicate, where None in ``values`` matches null."""
    values = list(values)
    in_list = ", ".join(literal(value) for value in values if value is not None)
    predicates = [f"{identifier(column)} IN ({in_list})"] if in_list else []
    if None in values:
        predicates.append(f"{identifier(column)} IS NULL")
    return f"({' OR '.join(predicates)})" if predicates else "FALSE"

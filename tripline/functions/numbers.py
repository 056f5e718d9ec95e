"""Numeric parsing and monetary aggregation.

The expressions are kept short on purpose: the JVM does not JIT-compile generated methods larger
than 8000 bytes, and a projection that casts every trip column comes close to that limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripline.functions.sql_text import identifier, literal

# Strings treated as missing values.
MISSING_VALUE_MARKERS = ("", "NA")

_NUMERIC_BODY_PATTERN = (
    r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
NUMERIC_PATTERN = literal(f"^{_NUMERIC_BODY_PATTERN}")
SIGNED_DIGITS_PATTERN = literal(r"^ *+[+-]?+[0-9]++ *+\z")
_ZERO_PATTERN = literal(rf"^(?={_NUMERIC_BODY_PATTERN})[^1-9eE]*+(?![1-9])")
_MAX_19_DIGITS_PATTERN = literal(
    rf"^(?={_NUMERIC_BODY_PATTERN})[^1-9eE]*+(?:[0-9]\.?+){{1,19}}+[0.]*+(?![0-9])"
)
_PLAIN_INTEGER_PATTERN = literal(r"^-?+[0-9]{1,18}+(?:\.0*+)?+\z")
_PLAIN_DECIMAL_PATTERN = literal(r"^-?+[0-9]{1,300}+(?:\.[0-9]*+)?+\z")
_INFINITY = literal(float("inf"))
_MISSING_MARKERS_SQL = ", ".join(map(literal, MISSING_VALUE_MARKERS))


def is_missing(column: str) -> Column:
    """Return true where a string column is null, empty or exactly ``NA``."""
    return expr(f"coalesce({identifier(column)} IN ({_MISSING_MARKERS_SQL}), TRUE)")


def to_text(column: str) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return expr(
        f"IF({identifier(column)} IN ({_MISSING_MARKERS_SQL}), NULL, {identifier(column)})"
    )


def _integer_sql(col_sql: str) -> str:
    """Return SQL that parses a string as a 64-bit integer without rounding.

    A 64-bit integer has at most 19 significant digits, which DECIMAL(38, 19) represents exactly.
    The first branch is a fast path for common formats. The comparison with 0.5 excludes tiny
    values that the decimal cast would round to zero.
    """
    decimal_sql = f"try_cast({col_sql} AS DECIMAL(38, 19))"
    return f"""CASE
        WHEN {col_sql} RLIKE {_PLAIN_INTEGER_PATTERN} THEN CAST(substring_index({col_sql}, '.', 1) AS BIGINT)
        WHEN {col_sql} RLIKE {_ZERO_PATTERN} THEN 0
        WHEN {col_sql} RLIKE {_MAX_19_DIGITS_PATTERN} AND abs(CAST({col_sql} AS DOUBLE)) > 0.5D
            AND {decimal_sql} % 1 = 0 THEN try_cast({decimal_sql} AS BIGINT)
    END"""


def to_integer(column: str, strict: bool = False) -> Column:
    """Parse a string as a 64-bit integer: ``' 2 '``, ``'2.0'``, ``'+2'`` and ``'2e0'`` all return 2.

    Non-numeric strings return null. Fractional or out-of-range numbers are never rounded:
    they also return null, or fail the job if ``strict`` is set.
    """
    col_sql = identifier(column)
    if not strict:
        return expr(_integer_sql(col_sql))
    error_sql = f"raise_error({literal(f'{column} is not a whole 64-bit number: ')} || {col_sql})"
    return expr(
        f"coalesce({_integer_sql(col_sql)}, IF({col_sql} RLIKE {NUMERIC_PATTERN}, {error_sql}, NULL))"
    )


def is_non_int64_number(column: str) -> Column:
    """Return true for numeric strings not representable as a 64-bit integer, such as ``'1.5'``."""
    col_sql = identifier(column)
    return expr(
        f"{_integer_sql(col_sql)} IS NULL AND {col_sql} RLIKE {NUMERIC_PATTERN}"
    )


def integer_parse_status(column: str) -> Column:
    """Classify the result of :func:`to_integer` as ok, missing, junk, fractional or overflow."""
    col_sql = identifier(column)
    last_nonzero_position = (
        f"length(rtrim('0', regexp_replace({col_sql}, '[eE].*|[^0-9]', '')))"
    )
    digits_before_point = f"length(regexp_replace({col_sql}, '[.eE].*|[^0-9]', ''))"
    exponent = f"CAST(regexp_replace({col_sql}, '^.*[eE]|^.+| ', '') || '.0' AS DOUBLE)"
    return expr(f"""CASE
        WHEN {_integer_sql(col_sql)} IS NOT NULL THEN 'ok'
        WHEN {col_sql} IS NULL OR trim({col_sql}) IN ({_MISSING_MARKERS_SQL}) THEN 'missing'
        WHEN NOT {col_sql} RLIKE {NUMERIC_PATTERN} THEN 'junk'
        WHEN {last_nonzero_position} > {digits_before_point} + {exponent} THEN 'fractional'
        ELSE 'overflow'
    END""")


def to_strict_integer(column: str) -> Column:
    """Parse an integer, allowing only digits, an optional sign and surrounding spaces; ``'3.0'`` returns null."""
    col_sql = identifier(column)
    return expr(
        f"IF({col_sql} RLIKE {SIGNED_DIGITS_PATTERN}, try_cast({col_sql} AS BIGINT), NULL)"
    )


def to_amount(column: str) -> Column:
    """Parse a string as a finite double; ``'$12.50'``, ``'12,50'`` and ``'inf'`` return null."""
    col_sql = identifier(column)
    double_sql = f"CAST({col_sql} AS DOUBLE)"
    return expr(f"""IF(
        {col_sql} RLIKE {_PLAIN_DECIMAL_PATTERN} OR ({col_sql} RLIKE {NUMERIC_PATTERN} AND abs({double_sql}) < {_INFINITY}),
        {double_sql}, NULL
    )""")


def _finite_sql(column: str) -> str:
    return f"IF(abs({identifier(column)}) < {_INFINITY}, {identifier(column)}, NULL)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a numeric column with null."""
    return expr(_finite_sql(column))


def money_parts(column: str) -> list[Column]:
    """Return the partial sums ``cents`` and ``remainder`` over an amount column's finite values.

    Whole cents sum exactly in a double up to 2**53, so the total is independent of row order
    and much cheaper than decimal arithmetic. The remainder holds fractional cents and extremely
    large values. Both sums can be re-aggregated across groups.
    """
    amount_sql = _finite_sql(column)
    cents_sql = f"IF(abs({amount_sql}) >= 1e13, 0, rint({amount_sql} * 100))"
    return [
        expr(f"sum({cents_sql}) AS cents"),
        expr(f"sum({amount_sql} - {cents_sql} / 100) AS remainder"),
    ]


def money_from_parts(cents: Column, remainder: Column) -> Column:
    """Combine the partial sums from :func:`money_parts` into an amount rounded to cents."""
    return F.round(cents / 100 + remainder, 2)


def sum_money(column: str) -> Column:
    """Sum an amount column's finite values, rounded to cents. Returns null if there are none."""
    return money_from_parts(*money_parts(column))

"""Timestamp parsing and helpers for deriving dates, months and durations.

All timestamps stay in ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and
``timestampdiff`` convert through the session time zone, so they are avoided here.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripline.functions.sql_text import identifier, literal

_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_ISO_PATTERN = (
    r"^ *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]++)?+{_TIMEZONE_PATTERN}?+)?+ *+\z"
)
_MONTH_LABEL_PATTERN = r"^(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z"
_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
_FORMAT_FIELD_PATTERN = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def _reformat_as_iso_sql(col_sql: str, pattern: str) -> str:
    """Return a CASE branch that converts a string in a fixed-width pattern to ISO format."""
    tokens = _FORMAT_FIELD_PATTERN.split(pattern)
    fields = tokens[1::2]
    if len(set(fields)) < len(fields) or not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(
            f"a time pattern needs yyyy, MM and dd, each field once: {pattern!r}"
        )
    field_regexes = {"yyyy": "((?!0000)[0-9]{4})"}
    regex_body = "".join(
        field_regexes.get(token, "([0-9]{2})") if token in fields else re.escape(token)
        for token in tokens
    )
    regex = literal(rf"^ *+{regex_body} *+\z")
    replacement = _FORMAT_FIELD_PATTERN.sub(
        lambda match: f"${fields.index(match[0]) + 1}" if match[0] in fields else "00",
        _ISO_FORMAT,
    )
    return f"WHEN {col_sql} RLIKE {regex} THEN regexp_replace({col_sql}, {regex}, {literal(replacement)})"


def _iso_fast_path_sql(col_sql: str) -> str:
    """Return a CASE branch for plain ``yyyy-MM-dd HH:mm:ss`` that skips the regex match, halving the cost.

    Spark's cast is lenient: it accepts short fields, time zones and surrounding whitespace. Appending
    a fraction makes it reject anything after the seconds, so only full-width fields can fill 19 bytes.
    """
    is_plain_iso = f"octet_length({col_sql}) = 19 AND instr({col_sql}, '-') = 5 AND instr({col_sql}, ':') = 14 AND {col_sql} > '1'"
    return f"WHEN {is_plain_iso} THEN {col_sql} || '.0'"


def timestamp_sql(column: str, patterns: Sequence[str] = ()) -> str:
    """Return the SQL expression for :func:`to_timestamp`."""
    col_sql = identifier(column)
    may_resemble_iso = any(pattern.find("-") == 4 for pattern in patterns)
    custom_branches = " ".join(
        _reformat_as_iso_sql(col_sql, pattern) for pattern in patterns
    )
    return f"""try_cast(CASE
        {"" if may_resemble_iso else _iso_fast_path_sql(col_sql)}
        WHEN {col_sql} RLIKE {literal(_ISO_PATTERN)} THEN regexp_replace({col_sql}, {literal(_TIMEZONE_PATTERN)}, '')
        {custom_branches}
    END AS TIMESTAMP_NTZ)"""


def to_timestamp(column: str, patterns: Sequence[str] = ()) -> Column:
    """Parse strings as ``timestamp_ntz``, detecting the format per row. Unparseable values return null.

    ISO format is always accepted: a date, optionally followed by a space or ``T`` and a time with
    optional fractional seconds and UTC offset. The offset is ignored. ``patterns`` adds fixed-width
    formats built from ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``, such as ``MM/dd/yyyy HH:mm``.
    """
    return expr(timestamp_sql(column, patterns))


def truncate_to_date(column: str) -> Column:
    """Return the date part of a timestamp."""
    return expr(f"CAST({identifier(column)} AS DATE)")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    col_sql = identifier(column)
    return expr(
        f"CAST(CAST({col_sql} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({col_sql}))"
    )


def month_label(column: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``, preserving nulls."""
    return expr(f"left(CAST(CAST({identifier(column)} AS DATE) AS STRING), 7)")


def month_start(column: str) -> Column:
    """Return the first day of the month for a ``yyyy-MM`` label, or null if the label is invalid."""
    col_sql = identifier(column)
    return expr(
        f"IF({col_sql} RLIKE {literal(_MONTH_LABEL_PATTERN)}, CAST({col_sql} || '-01' AS DATE), NULL)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two timestamp columns (``end - start``), truncated toward zero."""
    return expr(f"CAST({identifier(end)} - {identifier(start)} AS BIGINT)")

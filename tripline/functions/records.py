"""Strict RFC 4180 CSV record parsing and formatting.

Spark's CSV reader silently repairs invalid quoting. These expressions detect malformed
records so that they can be quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripline.functions.sql_text import identifier, literal


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator.isalnum() or separator in '"\r\n':
        raise ValueError(
            f"the separator must be one punctuation character, got {separator!r}"
        )
    return "\\" + separator


def _field_regex(escaped_sep: str) -> str:
    # Possessive quantifiers keep Java's regex engine from recursing once per character of a long field.
    return rf'"(?:[^"]++|"")*+"|[^"{escaped_sep}]*+'


def is_record_sql(line_sql: str, separator: str = ",") -> str:
    """Return a SQL predicate that checks whether the expression ``line_sql`` is one well-formed record."""
    escaped_sep = _escape_separator(separator)
    field_pattern = _field_regex(escaped_sep)
    return f"({line_sql}) RLIKE {literal(rf'^(?:{field_pattern})(?:{escaped_sep}(?:{field_pattern}))*+\z')}"


def split_record(column: str, separator: str = ",") -> Column:
    """Split a record into unquoted fields, or return null if its quoting is invalid.

    Invalid quoting means an unclosed quote, a quote inside an unquoted field, or text after a
    closing quote. Most lines contain no quotes and skip regex validation.
    """
    line_sql = identifier(column)
    escaped_sep = _escape_separator(separator)
    # Unquoting fields with a lambda would disable codegen for every line. Instead, delimit them with a
    # sentinel that is absent from the line (appending the line's hash if needed) and unquote them in one pass.
    sentinel_sql = (
        f"'\\u001F' || IF(contains({line_sql}, '\\u001F'), md5({line_sql}), '')"
    )
    field_pattern = literal(
        rf'{escaped_sep}(?:"((?:[^"]++|"")*+)"|([^"{escaped_sep}]*+))'
    )
    delimited_sql = f"regexp_replace({literal(separator)} || {line_sql}, {field_pattern}, {sentinel_sql} || '$1$2')"
    return expr(f"""CASE
        WHEN NOT contains({line_sql}, '"') THEN split({line_sql}, {literal(escaped_sep)})
        WHEN {is_record_sql(line_sql, separator)}
            THEN split(replace(substr({delimited_sql}, length({sentinel_sql}) + 1), '""', '"'), {sentinel_sql})
    END""")


def join_record(columns: Sequence[str], separator: str = ",") -> Column:
    """Format string columns as a CSV record, quoting only fields containing a separator, quote or line break."""
    needs_quotes_pattern = literal(rf'["\r\n{_escape_separator(separator)}]')
    fields = (
        f"""IF({col_sql} RLIKE {needs_quotes_pattern}, '"' || replace({col_sql}, '"', '""') || '"',
               coalesce({col_sql}, ''))"""
        for col_sql in map(identifier, columns)
    )
    return expr(f"concat_ws({literal(separator)}, {', '.join(fields)})")

"""Parse delimited files line by line, for input too malformed for Spark's CSV reader.

A lines DataFrame has the columns ``file_name``, ``line_id`` and ``line``. Within a file, ``line_id``
increases in file order and the lowest value identifies the header. Each line is one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, lower, transform

from tripline.functions.records import split_record
from tripline.functions.sql_text import identifier, is_in_sql, literal
from tripline.operators.frames import filter_without_pushdown
from tripline.operators.joins import lookup_join

# Errors that cause a line to be rejected. Lines with too few fields are padded instead.
FATAL_PARSE_ERRORS = (
    "bad_header",
    "blank",
    "repeated_header",
    "bad_quoting",
    "too_many_fields",
)
PARSE_ERRORS = (*FATAL_PARSE_ERRORS, "too_few_fields")


def extract_file_headers(lines_df: DataFrame, strip_mark: bool = True) -> DataFrame:
    """Return one row per file with ``header_id``, ``header`` and ``line_count`` (excluding the header).

    ``strip_mark`` removes a leading byte-order mark (BOM) from the header.
    """
    header_sql = "min_by(line, line_id)"
    if strip_mark:
        header_sql = f"regexp_replace({header_sql}, '^\\uFEFF', '')"
    return lines_df.groupBy("file_name").agg(
        expr("min(line_id) AS header_id"),
        expr(f"{header_sql} AS header"),
        expr("count(*) - 1 AS line_count"),
    )


def _validate_lines(
    lines_df: DataFrame, headers_df: DataFrame, separator: str
) -> DataFrame:
    """Split the lines after each header into ``fields`` and record the first matching parse error in ``fault``."""
    return (
        lookup_join(lines_df, headers_df.drop("line_count"), ["file_name"], "inner")
        .where("line_id != header_id")
        .withColumn("fields", split_record("line", separator))
        .withColumn(
            "fault",
            expr("""CASE
                WHEN width IS NULL THEN 'bad_header'
                WHEN line = '' THEN 'blank'
                WHEN line = header THEN 'repeated_header'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN array_size(fields) > width THEN 'too_many_fields'
                WHEN array_size(fields) < width THEN 'too_few_fields'
            END"""),
        )
    )


def parse_by_header(
    lines_df: DataFrame, columns: Sequence[str] = (), separator: str = ","
) -> DataFrame:
    """Parse each file using its own header, returning each line's ``fault`` and the requested ``columns``.

    Names are matched case-insensitively, and duplicates resolve to the first occurrence. A value is
    null if the field is empty, the line is too short or the file lacks the column.
    """
    header_names = transform(
        split_record("header", separator), lambda name: lower(name)
    )
    positions = ", ".join(
        f"array_position(names, {literal(name.lower())})" for name in columns
    )
    headers_df = (
        extract_file_headers(lines_df)
        .withColumn("names", header_names)
        .selectExpr(
            "*",
            "array_size(names) AS width",
            f"CAST(array({positions}) AS ARRAY<INT>) AS places",
        )
        .drop("names")
    )
    column_exprs = (
        f"nullif(get(fields, places[{index}] - 1), '') AS {identifier(name)}"
        for index, name in enumerate(columns)
    )
    return _validate_lines(lines_df, headers_df, separator).selectExpr(
        *lines_df.columns, "fault", "fields", *column_exprs
    )


def parse_by_position(
    lines_df: DataFrame, columns: Sequence[str], separator: str = ";"
) -> DataFrame:
    """Parse like :func:`parse_by_header`, but map fields to ``columns`` by position, ignoring header names."""
    headers_df = extract_file_headers(lines_df, strip_mark=False).withColumn(
        "width", lit(len(columns))
    )
    column_exprs = (
        f"nullif(get(fields, {index}), '') AS {identifier(name)}"
        for index, name in enumerate(columns)
    )
    return _validate_lines(lines_df, headers_df, separator).selectExpr(
        *lines_df.columns, "fault", "fields", *column_exprs
    )


def filter_parsable_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines without a fatal parse error."""
    return filter_without_pushdown(
        parsed_df, f"fault IS NULL OR NOT {is_in_sql('fault', FATAL_PARSE_ERRORS)}"
    )


def filter_malformed_lines(
    parsed_df: DataFrame, error_codes: Sequence[str] = PARSE_ERRORS
) -> DataFrame:
    """Return lines matching ``error_codes``, with the error as ``reason`` and ``field_count`` for count mismatches."""
    return filter_without_pushdown(
        parsed_df, is_in_sql("fault", error_codes)
    ).selectExpr(
        "line_id",
        "file_name",
        "fault AS reason",
        "IF(fault IN ('too_many_fields', 'too_few_fields'), array_size(fields), NULL) AS field_count",
        "line",
    )


def detect_header_drift(
    lines_df: DataFrame, required: Sequence[str], separator: str = ","
) -> DataFrame:
    """Compare each file's header with the baseline, the header that has the lowest ``line_id``.

    Reports ``missing`` and ``added`` columns, whether the shared columns are ``reordered``,
    and whether the file is ``loadable`` (has all ``required`` columns). Headers are split on
    every separator so that they can be compared even when their quoting is invalid.
    """
    names_sql = f"split(lower(replace(header, '\"', '')), {literal(f'[{separator}]')})"
    headers_df = extract_file_headers(lines_df).withColumn(
        "names", expr(f"array_distinct({names_sql})")
    )
    baseline = headers_df.agg(expr("min_by(names, header_id)")).scalar()
    required_sql = ", ".join(literal(name.lower()) for name in required)

    def join_names_sql(names: str) -> str:
        return f"IF(array_size({names}) > 0, array_join({names}, ','), NULL)"

    return headers_df.withColumn("baseline", baseline).selectExpr(
        "file_name",
        f"{join_names_sql('array_except(baseline, names)')} AS missing",
        f"{join_names_sql('array_except(names, baseline)')} AS added",
        "array_intersect(names, baseline) != array_intersect(baseline, names) AS reordered",
        f"array_size(array_except(array({required_sql}), names)) = 0 AS loadable",
        "line_count",
    )

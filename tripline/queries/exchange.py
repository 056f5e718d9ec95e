"""Queries that import and export semicolon-delimited files and parse JSON from external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.functions.records import join_record
from tripline.plans.file_copy import (
    ACCOUNT_COLUMNS,
    SEPARATOR,
    publish_copies,
    read_copies,
)
from tripline.plans.models import TRIP_TYPES
from tripline.queries import duckdb_sql as duck
from tripline.sources.datasets import read_dataset
from tripline.sources.json_documents import explode_json_fields
from tripline.sources.lines import parse_by_position, filter_parsable_lines
from tripline.storage.delimited import read_delimited, write_delimited
from tripline.storage.warehouse import Warehouse


def delimited_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the parsable lines of the account files into eight string columns, leaving values unchanged."""
    parsed_df = parse_by_position(
        read_dataset(spark, data_dir, "churn_lines"), ACCOUNT_COLUMNS, SEPARATOR
    )
    return filter_parsable_lines(parsed_df).select("file_name", *ACCOUNT_COLUMNS)


_ACCOUNT_RECORDS_SQL = f"""(SELECT * FROM (
        SELECT file_name, line, {duck.parse_csv_fields("line", ";")} AS fields,
            first(line) OVER (PARTITION BY file_name ORDER BY line_id) AS header FROM churn_lines)
    WHERE line NOT IN ('', header) AND len(fields) <= 8)"""

DELIMITED_CSV_SCAN_SQL = f"""
SELECT file_name, {", ".join(f"nullif(fields[{pos}], '') AS {name}" for pos, name in enumerate(ACCOUNT_COLUMNS, 1))}
FROM {_ACCOUNT_RECORDS_SQL}
"""


def delimited_file_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cleaned copy of each account file and return the data lines of the copies."""
    warehouse = Warehouse.scratch(spark)
    copies_dir = warehouse.path("copies")
    publish_copies(
        read_dataset(spark, data_dir, "churn_lines"),
        copies_dir,
        warehouse.path("set_aside"),
    )
    return read_copies(spark, copies_dir).select(
        "file_name", join_record(ACCOUNT_COLUMNS, SEPARATOR).alias("line")
    )


DELIMITED_FILE_COPY_SQL = rf"""
SELECT file_name, array_to_string(list_transform(list_resize(fields, 8, ''),
    lambda f: IF(regexp_matches(f, '[;"\r\n]'), '"' || replace(f, '"', '""') || '"', f)), ';') AS line
FROM {_ACCOUNT_RECORDS_SQL}
"""


def delimited_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table twice, overwriting the first export, and read the files back."""
    raw_df = read_dataset(spark, data_dir, "raw_trips")
    export_dir = Warehouse.scratch(spark).path("export")
    for _ in range(2):
        write_delimited(raw_df, export_dir, SEPARATOR)
    return read_delimited(spark, export_dir, raw_df.schema, SEPARATOR, line_end="\n")


DELIMITED_CSV_WRITE_SQL = f"""
SELECT * REPLACE (nullif(load_month, '') AS load_month,
    {", ".join(f"nullif({name}, '') AS {name}" for name, dtype in TRIP_TYPES.items() if dtype == "string")})
FROM raw_trips
"""


def json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response into one row per ``args`` or ``headers`` key, with ``origin`` and ``url``."""
    responses_df = read_dataset(spark, data_dir, "api_responses").select(
        "response_id", "body"
    )
    return explode_json_fields(
        responses_df, "body", objects=["args", "headers"], strings=["origin", "url"]
    )


JSON_TO_ROWS_SQL = """
WITH documents AS (SELECT response_id, IF(json_valid(body), body, 'null')::JSON AS body FROM api_responses),
tops AS (
    SELECT response_id, top.key AS name, last(top.value ORDER BY top.id) AS value
    FROM documents, json_each(body) AS top WHERE json_type(body) = 'OBJECT' GROUP BY ALL),
members AS (
    SELECT response_id, name, member.key AS field_name, last(member.value ->> '$' ORDER BY member.id) AS text
    FROM tops, json_each(tops.value) AS member
    WHERE name IN ('args', 'headers') AND json_type(tops.value) = 'OBJECT' GROUP BY ALL),
strings AS (
    SELECT response_id, max(value ->> '$') FILTER (name = 'origin') AS origin,
        max(value ->> '$') FILTER (name = 'url') AS url
    FROM tops WHERE json_type(value) = 'VARCHAR' GROUP BY response_id)
SELECT response_id, field_name, max(text) FILTER (name = 'args') AS args,
    max(text) FILTER (name = 'headers') AS headers, origin, url
FROM members LEFT JOIN strings USING (response_id) GROUP BY ALL
"""

"""Queries that read source CSV files, land monthly loads and replay them into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tripline.operators.frames import create_local_df
from tripline.operators.profiling import detect_types
from tripline.plans.drops import DropZone
from tripline.plans.ingest import land_feed, replay_bronze
from tripline.plans.lake import Lake
from tripline.plans.models import MODEL_NAMES, TRIP_COLUMNS, bronze_rows
from tripline.queries import duckdb_sql as duck
from tripline.sources import lines
from tripline.sources.datasets import read_dataset
from tripline.sources.months import filter_month_files, extract_file_month
from tripline.storage.warehouse import Warehouse

_TRIP_HEADERS_SQL = """(SELECT file_name, min(line_id) AS header_id, count(*) - 1 AS line_count,
        regexp_replace(arg_min(line, line_id), '^' || chr(65279), '') AS header
    FROM trip_lines GROUP BY file_name)"""
TRIP_RECORDS_SQL = f"""(SELECT *, {duck.parse_csv_fields("line", ",")} AS fields,
        {duck.parse_csv_fields("lower(header)", ",")} AS names
    FROM trip_lines JOIN {_TRIP_HEADERS_SQL} USING (file_name) WHERE line_id > header_id)"""


def csv_month_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read monthly files into one all-string schema, allowing headers to differ in order, case and columns."""
    parsed_df = lines.parse_by_header(
        read_dataset(spark, data_dir, "trip_lines"), TRIP_COLUMNS
    )
    load_month = extract_file_month("file_name", anywhere=True).alias("load_month")
    return lines.filter_parsable_lines(parsed_df).select(
        "file_name", load_month, *TRIP_COLUMNS
    )


CSV_MONTH_SCAN_SQL = rf"""
SELECT file_name,
    nullif(regexp_extract(file_name, 'tripdata_(\d{{4}}-(?:0[1-9]|1[0-2]))\.csv$', 1), '') AS load_month,
    {", ".join(f"nullif(fields[list_position(names, '{name}')], '') AS {name}" for name in TRIP_COLUMNS)}
FROM {TRIP_RECORDS_SQL}
WHERE line NOT IN ('', header) AND len(fields) <= len(names)
"""


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed CSV lines to a quarantine table, each with its failure reason."""
    parsed_df = lines.parse_by_header(read_dataset(spark, data_dir, "trip_lines"))
    return Warehouse.scratch(spark).store(
        "quarantined_lines", lines.filter_malformed_lines(parsed_df)
    )


CSV_LINE_QUARANTINE_SQL = f"""
SELECT line_id, file_name, reason, IF(reason LIKE 'too%', len(fields), NULL)::INT AS field_count, line
FROM (SELECT *, CASE
        WHEN names IS NULL THEN 'bad_header' WHEN line = '' THEN 'blank'
        WHEN line = header THEN 'repeated_header' WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN len(fields) < len(names) THEN 'too_few_fields' END AS reason
    FROM {TRIP_RECORDS_SQL})
WHERE reason IS NOT NULL
"""


def ingest_drifting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files with schema drift and malformed lines, and return a per-file ingestion report."""
    drop_zone = DropZone(Lake.scratch(spark))
    drop_zone.ingest(read_dataset(spark, data_dir, "trip_lines"))
    return drop_zone.report()


INGEST_DRIFTING_FILES_SQL = f"""
WITH files AS (
    SELECT *, coalesce(list_has_all(names, {list(MODEL_NAMES)}), FALSE) AS loaded
    FROM (SELECT *, {duck.parse_csv_fields("lower(header)", ",")} AS names FROM {_TRIP_HEADERS_SQL})),
firsts AS (
    SELECT name, arg_min(file_name, header_id) AS file_name, arg_min(list_position(names, name), header_id) AS place
    FROM (SELECT *, unnest(names) AS name FROM files WHERE loaded) GROUP BY name),
stored AS (
    SELECT file_name, count(*) AS n,
        count(*) FILTER (fields[list_position(names, 'meter_note')] NOT IN ('', 'NA')) AS notes
    FROM {TRIP_RECORDS_SQL} SEMI JOIN (FROM files WHERE loaded) USING (file_name)
    WHERE line NOT IN ('', header) AND len(fields) <= len(names) GROUP BY file_name)
SELECT file_name, IF(loaded, 'loaded', 'refused') AS status, line_count - coalesce(n, 0) AS set_aside,
    coalesce(n, 0) AS bronze_rows, coalesce(n, 0) AS raw_table_rows, new_columns, coalesce(notes, 0) AS notes
FROM files LEFT JOIN stored USING (file_name)
LEFT JOIN (SELECT file_name, string_agg(name, ',' ORDER BY place) AS new_columns FROM firsts GROUP BY 1)
    USING (file_name)
"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the first file's and check that it has the columns bronze requires."""
    return lines.detect_header_drift(
        read_dataset(spark, data_dir, "trip_lines"), required=list(MODEL_NAMES)
    )


CSV_HEADER_DRIFT_SQL = f"""
WITH split AS (SELECT *, string_split(lower(replace(header, '"', '')), ',') AS pieces FROM {_TRIP_HEADERS_SQL}),
named AS (SELECT *, list_filter(pieces, lambda p, i: list_position(pieces, p) = i) AS names FROM split),
compared AS (SELECT *, first(names) OVER (ORDER BY header_id) AS baseline FROM named)
SELECT file_name,
    list_string_agg(list_filter(baseline, lambda n: NOT list_contains(names, n))) AS missing,
    list_string_agg(list_filter(names, lambda n: NOT list_contains(baseline, n))) AS added,
    list_filter(names, lambda n: list_contains(baseline, n))
        != list_filter(baseline, lambda n: list_contains(names, n)) AS reordered,
    list_has_all(names, ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime',
        'passenger_count', 'store_and_fwd_flag']) AS loadable,
    line_count
FROM compared
"""


def csv_type_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per source file, along with the common type across files."""
    return detect_types(
        read_dataset(spark, data_dir, "trip_feed"), "file_name", TRIP_COLUMNS
    )


CSV_TYPE_DETECTION_SQL = rf"""
WITH cells AS (
    SELECT file_name, column_name, coalesce(cell IN ('', 'NA', 'NaN'), TRUE) AS is_missing, cell
    FROM trip_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({duck.TRIP_COLUMNS_SQL}))),
detected AS (
    SELECT file_name, column_name, count(*) FILTER (is_missing) AS missing_cells, max(CASE
        WHEN is_missing THEN 1
        WHEN regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 2
        WHEN {duck.is_numeral("cell")} THEN 3 ELSE 4 END) AS width
    FROM cells GROUP BY ALL)
SELECT file_name, column_name, missing_cells,
    ['empty', 'bigint', 'double', 'string'][width] AS detected_type,
    ['empty', 'bigint', 'double', 'string'][max(width) OVER (PARTITION BY column_name)] AS common_type
FROM detected
"""


def raw_month_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every monthly file as raw Parquet and return the row count for each month."""
    lake = Lake.scratch(spark)
    land_feed(lake, read_dataset(spark, data_dir, "trip_feed"))
    return lake.layer_totals().select("load_month", "raw_file_rows")


RAW_MONTH_WRITE_SQL = f"SELECT load_month, count(*) AS raw_file_rows FROM {duck.MONTH_FILES} GROUP BY load_month"


def parquet_month_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every monthly file, then read back only the latest month with its stored schema."""
    lake = Lake.scratch(spark)
    feed_df = read_dataset(spark, data_dir, "trip_feed")
    landed_months = land_feed(lake, feed_df)
    if not landed_months:
        return filter_month_files(feed_df).select(*TRIP_COLUMNS, "load_month")
    return lake.raw_files.read_month(landed_months[-1])


PARQUET_MONTH_SCAN_SQL = f"""
SELECT {duck.TRIP_COLUMNS_SQL}, {duck.FILE_MONTH} AS load_month FROM trip_feed
QUALIFY load_month = max(load_month) OVER ()
"""


def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast source rows to the bronze schema. Unparsable values become null, and no row is dropped."""
    return bronze_rows(read_dataset(spark, data_dir, "trip_feed"), keep=())


BRONZE_TRIPS_SQL = f"SELECT {duck.BRONZE_COLUMNS_SQL} FROM {duck.TYPED_FEED}"


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the monthly files to bronze, counting the rows read and appended in the same scan."""
    observation = Observation()
    feed_df = read_dataset(spark, data_dir, "trip_feed").observe(
        observation, expr("count(*) AS rows")
    )
    rows_appended = Lake.scratch(spark).bronze.append(
        bronze_rows(filter_month_files(feed_df)), shuffle=False
    )
    return create_local_df(
        spark,
        [(observation.get["rows"], rows_appended)],
        "rows_read bigint, rows_appended bigint",
    )


LOAD_ROW_COUNT_SQL = f"SELECT count(*) AS rows_read, count({duck.FILE_MONTH}) AS rows_appended FROM trip_feed"


def replay_bronze_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every monthly file as raw Parquet, then fully rebuild bronze from the raw layer only."""
    lake = Lake.scratch(spark)
    land_feed(lake, read_dataset(spark, data_dir, "trip_feed"))
    replay_bronze(lake)
    return lake.read_bronze()


REPLAY_BRONZE_FROM_RAW_SQL = (
    f"SELECT {duck.BRONZE_COLUMNS_SQL}, load_month FROM {duck.MONTH_FILES}"
)

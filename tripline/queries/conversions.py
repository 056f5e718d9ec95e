"""Queries for column renaming, type coercion, surrogate keys and coercion losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripline.functions import keys
from tripline.functions.numbers import integer_parse_status, to_amount, to_integer
from tripline.functions.times import truncate_to_date, to_timestamp
from tripline.operators.profiling import audit_keys, profile_coercion_losses
from tripline.plans.models import ID_COLUMNS, MODEL_NAMES, with_model_names
from tripline.queries import duckdb_sql as duck
from tripline.sources.datasets import read_dataset

US_TIME_PATTERN = "MM/dd/yyyy HH:mm"
CANDIDATE_KEYS = {
    "vendor_pickup": ID_COLUMNS,
    "vendor_times": (*ID_COLUMNS, "tpep_dropoff_datetime"),
    "vendor_times_zones": (
        *ID_COLUMNS,
        "tpep_dropoff_datetime",
        "pulocationid",
        "dolocationid",
    ),
}


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw table columns used by the models, leaving other columns unchanged."""
    return with_model_names(read_dataset(spark, data_dir, "raw_trips"))


RENAME_COLUMNS_SQL = """
SELECT * RENAME (vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime)
FROM raw_trips
"""


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw table columns used by the models, in model order. Other columns are pruned from the scan."""
    return read_dataset(spark, data_dir, "raw_trips").select(*MODEL_NAMES)


SELECT_COLUMNS_SQL = """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, store_and_fwd_flag FROM raw_trips
"""


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pickup and drop-off timestamps in ISO or US format. Unparseable values become null."""
    timestamps = read_dataset(spark, data_dir, "trip_feed").select(
        "line_id",
        to_timestamp("tpep_pickup_datetime", [US_TIME_PATTERN]).alias(
            "pickup_datetime"
        ),
        to_timestamp("tpep_dropoff_datetime", [US_TIME_PATTERN]).alias(
            "dropoff_datetime"
        ),
    )
    return timestamps.withColumn("pickup_date", truncate_to_date("pickup_datetime"))


def _us_or_iso_sql(text: str) -> str:
    return duck.parse_timestamp(
        rf"regexp_replace({text}, '^ *(\d\d)/(\d\d)/(\d{{4}}) (\d\d:\d\d) *$', '\3-\1-\2 \4:00')"
    )


COERCE_TIMESTAMP_SQL = f"""
SELECT line_id, {_us_or_iso_sql("tpep_pickup_datetime")} AS pickup_datetime,
    {_us_or_iso_sql("tpep_dropoff_datetime")} AS dropoff_datetime, pickup_datetime::DATE AS pickup_date
FROM trip_feed
"""


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vendor id and passenger count as integers, with a parse status explaining any null."""
    return read_dataset(spark, data_dir, "trip_feed").select(
        "line_id",
        to_integer("vendorid").alias("vendor_id"),
        integer_parse_status("vendorid").alias("vendor_outcome"),
        to_integer("passenger_count").alias("passenger_count"),
        integer_parse_status("passenger_count").alias("passenger_outcome"),
    )


def _parse_status_sql(text: str) -> str:
    return f"""CASE WHEN coalesce(trim({text}), '') IN ('', 'NA') THEN 'missing'
        WHEN NOT {duck.is_numeral(text)} THEN 'junk' WHEN NOT {duck.is_whole(text)} THEN 'fractional'
        WHEN {duck.parse_integer(text)} IS NULL THEN 'overflow' ELSE 'ok' END"""


COERCE_INTEGER_SQL = f"""
SELECT line_id, {duck.parse_integer("vendorid")} AS vendor_id, {_parse_status_sql("vendorid")} AS vendor_outcome,
    {duck.parse_integer("f.passenger_count")} AS passenger_count, {_parse_status_sql("f.passenger_count")} AS passenger_outcome
FROM trip_feed f
"""


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values silently coerced to null, per file and column."""
    parsers = {
        "vendorid": to_integer,
        "passenger_count": to_integer,
        "tpep_pickup_datetime": to_timestamp,
        "tpep_dropoff_datetime": to_timestamp,
        "fare_amount": to_amount,
    }
    return profile_coercion_losses(
        read_dataset(spark, data_dir, "trip_feed"), "file_name", parsers
    )


COERCION_LOSS_REPORT_SQL = f"""
WITH texts AS (
    SELECT file_name, column_name, cell, count(*) AS n, coalesce(cell IN ('', 'NA'), TRUE) AS is_missing
    FROM trip_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        vendorid, passenger_count, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount))
    GROUP BY file_name, column_name, cell),
judged AS (SELECT *, NOT is_missing AND CASE
        WHEN column_name = 'fare_amount' THEN {duck.parse_amount("cell")} IS NULL
        WHEN column_name LIKE 'tpep%' THEN {duck.parse_timestamp("cell")} IS NULL
        ELSE {duck.parse_integer("cell")} IS NULL END AS is_lost FROM texts)
SELECT file_name, column_name, sum(n)::BIGINT AS cells, sum(IF(is_missing, n, 0))::BIGINT AS missing,
    sum(IF(is_lost, n, 0))::BIGINT AS lost, first(cell ORDER BY n DESC, cell) FILTER (is_lost) AS commonest_lost
FROM judged GROUP BY file_name, column_name
"""


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup and drop-off date, which identifies trips that cross midnight."""
    timestamps = read_dataset(spark, data_dir, "raw_trips").select(
        to_timestamp("tpep_pickup_datetime").alias("pickup"),
        to_timestamp("tpep_dropoff_datetime").alias("dropoff"),
    )
    date_columns = truncate_to_date("pickup").alias("pickup_date"), truncate_to_date(
        "dropoff"
    ).alias("dropoff_date")
    return timestamps.groupBy(*date_columns).agg(expr("count(*) AS trips"))


DERIVE_DATE_SQL = f"""
SELECT pickup_date, dropoff_datetime::DATE AS dropoff_date, count(*) AS trips FROM {duck.STAGING_SUBQUERY} GROUP BY ALL
"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's surrogate key and the two columns it is hashed from."""
    return read_dataset(spark, data_dir, "raw_trips").select(
        keys.surrogate_key(*ID_COLUMNS).alias("id"), *ID_COLUMNS
    )


SURROGATE_KEY_SQL = (
    f"SELECT id, vendorid, tpep_pickup_datetime FROM {duck.STAGING_SUBQUERY}"
)


def surrogate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit three candidate keys for duplicates and collisions between distinct trips."""
    return audit_keys(read_dataset(spark, data_dir, "raw_trips"), CANDIDATE_KEYS)


SURROGATE_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS key_name, count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
        count(*) FILTER (variants > 1) AS conflicting_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
        coalesce(max(n), 0) AS largest_group
    FROM (SELECT count(*) AS n, count(DISTINCT r) AS variants FROM raw_trips r GROUP BY {", ".join(columns)})"""
    for name, columns in CANDIDATE_KEYS.items()
)

"""Data quality checks on the raw table and its downstream models. A check passes if it returns no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import checks
from tripline.operators.profiling import profile_columns
from tripline.operators.rules import run_rules
from tripline.plans.build import validate_models
from tripline.plans.models import (
    DECLARED_CHECKS,
    ID_COLUMNS,
    STAGING_COLUMNS,
    TRIP_TYPES,
    staging_rows,
    vendor_totals,
)
from tripline.plans.monitoring import faults_by_load
from tripline.queries import duckdb_sql as duck
from tripline.sources.datasets import read_dataset

REQUIRED_COLUMNS = ("id", "vendor_id", "pickup_datetime", "pickup_date")
IS_UNDISPUTED = "payment_type != 4"
# Maps each trip foreign key to the lookup dataset and column it references.
FOREIGN_KEYS = {
    "vendorid": ("vendor_codes", "vendor_id"),
    "pulocationid": ("zone_codes", "location_id"),
    "dolocationid": ("zone_codes", "location_id"),
}

_STAGING_SQL = f"SELECT {duck.STAGING_COLUMNS_SQL} FROM {duck.STAGING_SUBQUERY}"
_RAW_TYPES = {**TRIP_TYPES, "load_month": "string"}


def _read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "raw_trips")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows with a null in a required column, once per ``failed_column``."""
    not_null_checks = {name: checks.not_null(name) for name in REQUIRED_COLUMNS}
    return checks.label_violations(
        staging_rows(_read_raw_trips(spark, data_dir)), not_null_checks, "failed_column"
    )


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS failed_column, * FROM ({_STAGING_SQL}) WHERE {name} IS NULL"
    for name in REQUIRED_COLUMNS
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate staging ids with their counts."""
    return checks.unique_key("id", ID_COLUMNS).violations(
        staging_rows(_read_raw_trips(spark, data_dir), keep=ID_COLUMNS)
    )


CHECK_UNIQUE_SQL = f"SELECT id, count(*) AS n_records FROM {duck.STAGING_SUBQUERY} GROUP BY id HAVING count(*) > 1"


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows whose ``vendor_id`` is outside the range 1 to 7."""
    return DECLARED_CHECKS["staging"]["vendor_id_between"].violations(
        staging_rows(_read_raw_trips(spark, data_dir))
    )


CHECK_BETWEEN_SQL = f"{_STAGING_SQL} WHERE vendor_id NOT BETWEEN 1 AND 7"


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``store_and_fwd_flag`` values that are not exactly N or Y, with their counts."""
    violations_df = DECLARED_CHECKS["staging"]["flag_accepted_values"].violations(
        staging_rows(_read_raw_trips(spark, data_dir))
    )
    return violations_df.toDF("value_field", "n_records")


CHECK_ACCEPTED_VALUES_SQL = """
SELECT store_and_fwd_flag AS value_field, count(*) AS n_records FROM raw_trips
WHERE store_and_fwd_flag NOT IN ('N', 'Y') GROUP BY 1
"""


def check_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids among undisputed trips; all other trips are filtered out before counting."""
    trips_df = staging_rows(
        _read_raw_trips(spark, data_dir), keep=[*ID_COLUMNS, "payment_type"]
    )
    return checks.unique_key("id", ID_COLUMNS).where(IS_UNDISPUTED).violations(trips_df)


CHECK_SCOPED_SQL = f"""
SELECT id, count(*) AS n_records FROM {duck.STAGING_SUBQUERY} WHERE payment_type <> 4 GROUP BY id HAVING count(*) > 1
"""


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor totals for which ``total_passengers > 0`` is false, before the mart's filter is applied."""
    totals_df = vendor_totals(staging_rows(_read_raw_trips(spark, data_dir)))
    return DECLARED_CHECKS["mart"]["total_passengers_positive"].violations(totals_df)


CHECK_EXPRESSION_SQL = """
SELECT vendorid AS vendor_id, sum(passenger_count)::BIGINT AS total_passengers, count(*) AS total_trips
FROM raw_trips GROUP BY 1 HAVING sum(passenger_count) <= 0
"""


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a zero or negative fare."""
    return checks.positive("fare_amount").violations(_read_raw_trips(spark, data_dir))


CHECK_POSITIVE_SQL = "SELECT * FROM raw_trips WHERE fare_amount <= 0"


def check_no_nulls_in_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows with a null in any column."""
    return checks.no_nulls_in_columns().violations(
        staging_rows(_read_raw_trips(spark, data_dir))
    )


CHECK_NO_NULLS_IN_COLUMNS_SQL = f"""
FROM ({_STAGING_SQL}) WHERE {" OR ".join(f"{name} IS NULL" for name in STAGING_COLUMNS)}
"""


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a negative passenger count."""
    return DECLARED_CHECKS["src"]["passenger_count_non_negative"].violations(
        _read_raw_trips(spark, data_dir)
    )


CHECK_NON_NEGATIVE_SQL = "SELECT * FROM raw_trips WHERE passenger_count < 0"


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor and zone codes missing from their lookup tables, with the first load month of each."""
    parent_keys = {
        column: read_dataset(spark, data_dir, lookup).select(key)
        for column, (lookup, key) in FOREIGN_KEYS.items()
    }
    return checks.find_missing_keys(
        _read_raw_trips(spark, data_dir), parent_keys, first_of="load_month"
    )


CHECK_RELATIONSHIPS_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS missing_value, count(*) AS n_records,
        min(load_month) AS first_load_month
    FROM raw_trips WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {lookup}) GROUP BY {column}"""
    for column, (lookup, key) in FOREIGN_KEYS.items()
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 13 declared checks on source, staging and mart, and return each one's failure count and status."""
    return validate_models(_read_raw_trips(spark, data_dir))


QUALITY_REPORT_SQL = f"""
WITH staging AS {duck.STAGING_SUBQUERY}, mart AS ({duck.mart_query("staging")})
SELECT *, IF(failures = 0, 'pass', 'fail') AS status FROM (
    SELECT 'src' AS model, 'passenger_count_non_negative' AS check_name, count(*) AS failures
        FROM raw_trips WHERE passenger_count < 0
    UNION ALL SELECT 'staging', 'id_not_null', count(*) - count(id) FROM staging
    UNION ALL SELECT 'staging', 'id_unique', count(*) FROM (SELECT id FROM staging GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'staging', 'vendor_id_not_null', count(*) - count(vendor_id) FROM staging
    UNION ALL SELECT 'staging', 'vendor_id_between', count(*) FROM staging WHERE vendor_id NOT BETWEEN 1 AND 7
    UNION ALL SELECT 'staging', 'pickup_datetime_not_null', count(*) - count(pickup_datetime) FROM staging
    UNION ALL SELECT 'staging', 'pickup_date_not_null', count(*) - count(pickup_date) FROM staging
    UNION ALL SELECT 'staging', 'flag_accepted_values', count(DISTINCT store_and_fwd_flag)
        FROM staging WHERE store_and_fwd_flag NOT IN ('N', 'Y')
    UNION ALL SELECT 'mart', 'vendor_id_not_null', count(*) - count(vendor_id) FROM mart
    UNION ALL SELECT 'mart', 'vendor_id_unique', count(vendor_id) - count(DISTINCT vendor_id) FROM mart
    UNION ALL SELECT 'mart', 'total_passengers_not_null', count(*) - count(total_passengers) FROM mart
    UNION ALL SELECT 'mart', 'total_passengers_positive', count(*) FROM mart WHERE total_passengers <= 0
    UNION ALL SELECT 'mart', 'total_trips_not_null', count(*) - count(total_trips) FROM mart)
"""


def rule_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw table against the user-defined checks in the rule table."""
    return run_rules(
        _read_raw_trips(spark, data_dir), read_dataset(spark, data_dir, "check_rules")
    )


def _cell_sql(name: str, kind: str) -> str:
    value_sql = f"IF(isnan({name}), NULL, {name} + 0)" if kind == "double" else name
    numeric_sql = "NULL" if kind == "string" else value_sql
    return f"""SELECT '{name}' AS column_name, load_month, {numeric_sql}::DOUBLE AS number,
        ({value_sql})::VARCHAR AS text FROM raw_trips"""


_CELLS_SQL = " UNION ALL ".join(
    _cell_sql(name, kind) for name, kind in _RAW_TYPES.items()
)
_COLUMNS_SQL = (
    f"(VALUES {', '.join(map(str, _RAW_TYPES.items()))}) AS columns(column_name, type)"
)

RULE_TABLE_REPORT_SQL = f"""
WITH valid AS (
    SELECT check_rules.* FROM check_rules JOIN {_COLUMNS_SQL} USING (column_name)
    WHERE kind IN ('not_null', 'unique') OR (kind IN ('between', 'positive') AND type <> 'string')
        OR (kind = 'accepted_values' AND type <> 'double')),
seen AS (
    SELECT rule_id, number, text, count(*) AS n FROM valid JOIN ({_CELLS_SQL}) USING (column_name)
    WHERE only_month IS NULL OR only_month = load_month GROUP BY ALL),
counted AS (
    SELECT rule_id, coalesce(sum(n), 0)::BIGINT AS rows_checked, coalesce(sum(CASE kind
        WHEN 'not_null' THEN IF(text IS NULL, n, 0)
        WHEN 'unique' THEN IF(text IS NOT NULL AND n > 1, 1, 0)
        WHEN 'between' THEN IF((number < min_value AND NOT isnan(min_value)) OR number > max_value, n, 0)
        WHEN 'positive' THEN IF(number <= 0, n, 0)
        ELSE IF(text IS NOT NULL AND NOT coalesce(list_contains(accepted, text), FALSE), 1, 0)
    END), 0)::BIGINT AS failures
    FROM valid LEFT JOIN seen USING (rule_id) GROUP BY rule_id)
SELECT rule_id, rows_checked, failures,
    CASE WHEN failures IS NULL THEN 'invalid' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM check_rules LEFT JOIN counted USING (rule_id)
"""


def quality_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures of the declared row-level checks by load month and vendor to trace bad data to its source."""
    return faults_by_load(_read_raw_trips(spark, data_dir))


QUALITY_BY_LOAD_SQL = f"""
SELECT load_month, vendor_id, count(*) AS trips,
    count(*) FILTER (a) AS negative_passengers, count(*) FILTER (b) AS bad_vendor, count(*) FILTER (c) AS bad_pickup,
    count(*) FILTER (d) AS bad_flag, count(*) FILTER (e) AS shared_id,
    count(*) FILTER ((a OR b OR c OR d OR e) IS NOT TRUE) / count(*) AS clean_share
FROM (SELECT load_month, vendor_id, passenger_count < 0 AS a, coalesce(vendor_id, 0) NOT BETWEEN 1 AND 7 AS b,
        pickup_datetime IS NULL AS c, store_and_fwd_flag NOT IN ('N', 'Y') AS d,
        count(*) OVER (PARTITION BY vendorid, tpep_pickup_datetime) > 1 AS e
    FROM {duck.STAGING_SUBQUERY})
GROUP BY load_month, vendor_id
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw table column: null count, distinct count, numeric range and maximum length."""
    return profile_columns(_read_raw_trips(spark, data_dir))


COLUMN_PROFILE_SQL = f"""
SELECT column_name, count(load_month) AS row_count, count(load_month) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number,
    (max(length(text)) FILTER (type = 'string'))::INT AS max_length
FROM {_COLUMNS_SQL} LEFT JOIN ({_CELLS_SQL}) USING (column_name) GROUP BY column_name
"""

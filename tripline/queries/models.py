"""Queries that build, materialize and read staging and the passengers-by-vendor mart."""

from __future__ import annotations

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tripline.functions.sql_text import is_in_sql, literal
from tripline.operators.declarations import parse_checks
from tripline.operators.frames import checkpoint, union_all
from tripline.plans import build, models, staging
from tripline.plans.lake import Lake
from tripline.plans.marts import trip_counts, trip_totals
from tripline.plans.models import STAGING_COLUMNS, staging_rows
from tripline.queries import duckdb_sql as duck
from tripline.sources.datasets import dataset_path, read_dataset
from tripline.storage.warehouse import Table, Warehouse

SLICE_VENDOR = 1
SLICE_FIRST_DAY = date(2023, 2, 24)
SLICE_LAST_DAY = date(2023, 3, 2)
FIRST_MONTH_AFTER_VIEW = "2023-07"


def _materialize_staging(spark: SparkSession, data_dir: str) -> Table:
    table = Lake.scratch(spark).staging
    staging.store_staging(table, read_dataset(spark, data_dir, "raw_trips"))
    return table


def passengers_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart directly from the raw table: passenger and trip totals for vendors with passengers."""
    return models.passengers_by_vendor(
        staging_rows(read_dataset(spark, data_dir, "raw_trips"))
    )


PASSENGERS_BY_VENDOR_SQL = duck.mart_query(duck.STAGING_SUBQUERY)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily build and checks for staging and the mart in report-only mode, and return the mart."""
    lake = Lake.scratch(spark)
    source_table = lake.warehouse.attach(
        "source_trips", dataset_path(data_dir, "raw_trips")
    )
    build.build_models(lake, source_table, gate=False)
    return lake.mart.read()


BUILD_MODELS_SQL = PASSENGERS_BY_VENDOR_SQL


def build_with_declared_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily build with only the TOML-declared checks, in report-only mode and then as a quality gate."""
    declared_checks = parse_checks(
        files(__package__).joinpath("house_checks.toml").read_text()
    )
    lake = Lake.scratch(spark)
    raw_df = read_dataset(spark, data_dir, "raw_trips")
    results = []
    for mode in ("report", "gated"):
        build.build_models(
            lake,
            raw_df,
            gate=mode == "gated",
            extra_checks=declared_checks,
            built_in_checks=False,
        )
        check_results_df = lake.check_results.read().selectExpr(
            f"{literal(mode)} AS mode",
            "CAST(check_name AS INT) AS check_no",
            "rows_checked",
            "failures",
            "status",
        )
        results.append(checkpoint(check_results_df))
    return union_all(results)


BUILD_WITH_DECLARED_CHECKS_SQL = f"""
WITH staging AS {duck.STAGING_SUBQUERY},
counts AS (
    SELECT 1 AS check_no, 1 AS layer, count(*) AS n, count(*) FILTER (tip_amount <> 0) AS bad
        FROM raw_trips WHERE payment_type = 2
    UNION ALL SELECT 2, 2, count(*), count(*) FILTER (dropoff_datetime < pickup_datetime)
        FROM staging WHERE store_and_fwd_flag = 'N'
    UNION ALL SELECT 3, 2, coalesce(sum(n), 0)::BIGINT, count(pickup_datetime) FILTER (n > 1)
        FROM (SELECT pickup_datetime, count(*) AS n FROM staging WHERE vendor_id = 1 GROUP BY 1)
    UNION ALL SELECT 4, 3, count(*), count(*) FILTER (total_passengers > 2 * total_trips)
        FROM ({duck.mart_query("staging")})),
runs AS (
    SELECT *, mode = 'gated' AND layer > (SELECT coalesce(min(layer), 3) FROM counts WHERE bad > 0) AS skipped
    FROM counts, (VALUES ('report'), ('gated')) AS modes(mode))
SELECT mode, check_no, IF(skipped, NULL, n) AS rows_checked, IF(skipped, NULL, bad) AS failures,
    CASE WHEN skipped THEN 'skipped' WHEN bad = 0 THEN 'pass' ELSE 'fail' END AS status
FROM runs
"""


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart as a table and return it, without materializing staging."""
    return Warehouse.scratch(spark).store(
        "passengers_by_vendor", passengers_by_vendor(spark, data_dir)
    )


MATERIALIZE_TABLE_SQL = PASSENGERS_BY_VENDOR_SQL


def source_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw files as a schema-qualified table and query it for totals by load month."""
    source_table = Warehouse.scratch(spark).attach(
        "source_trips", dataset_path(data_dir, "raw_trips")
    )
    return trip_totals(spark.table(source_table), "load_month")


SOURCE_TABLE_SCAN_SQL = (
    f"SELECT load_month, {duck.TOTALS} FROM raw_trips GROUP BY load_month"
)


def ephemeral_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging trips by vendor and flag using Spark SQL, without materializing staging."""
    return spark.sql(
        """
        SELECT vendor_id, store_and_fwd_flag, count(*) AS trips, min(pickup_date) AS first_day
        FROM {staging} GROUP BY vendor_id, store_and_fwd_flag
        """,
        staging=staging_rows(read_dataset(spark, data_dir, "raw_trips")),
    )


EPHEMERAL_MODEL_SQL = f"""
SELECT vendor_id, store_and_fwd_flag, count(*) AS trips, min(pickup_date) AS first_day FROM {duck.STAGING_SUBQUERY} GROUP BY ALL
"""


def staging_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return staging, partitioned by pickup date and clustered by vendor."""
    return _materialize_staging(spark, data_dir).read().select(*STAGING_COLUMNS)


STAGING_TRIPS_SQL = f"SELECT {duck.STAGING_COLUMNS_SQL} FROM {duck.STAGING_SUBQUERY}"


def staging_slice_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize staging, then read one week of one vendor's trips using partition pruning."""
    slice_df = staging.read_slice(
        _materialize_staging(spark, data_dir),
        SLICE_VENDOR,
        SLICE_FIRST_DAY,
        SLICE_LAST_DAY,
    )
    return slice_df.select(*STAGING_COLUMNS)


STAGING_SLICE_READ_SQL = f"""
{STAGING_TRIPS_SQL} WHERE vendor_id = 1 AND pickup_date BETWEEN '2023-02-24' AND '2023-03-02'
"""


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize staging and count the rows in each date partition; null dates get their own partition."""
    return (
        _materialize_staging(spark, data_dir)
        .read()
        .groupBy("pickup_date")
        .agg(expr("count(*) AS trips"))
    )


PARTITIONED_WRITE_SQL = (
    f"SELECT pickup_date, count(*) AS trips FROM {duck.STAGING_SUBQUERY} GROUP BY ALL"
)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize staging and report whether each vendor's rows are contiguous within every file."""
    row_spans_df = (
        _materialize_staging(spark, data_dir)
        .read()
        .select("vendor_id", "_metadata.file_path", "_metadata.row_index")
        .groupBy("vendor_id", "file_path")
        .agg(
            expr("count(*) AS trips"),
            expr("max(row_index) - min(row_index) + 1 AS span"),
        )
    )
    return row_spans_df.groupBy("vendor_id").agg(
        expr("sum(trips) AS trips"), expr("bool_and(trips = span) AS is_clustered")
    )


CLUSTERED_WRITE_SQL = "SELECT vendorid AS vendor_id, count(*) AS trips, TRUE AS is_clustered FROM raw_trips GROUP BY 1"


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a staging view before and after later months are loaded, with no rebuild in between."""
    lake = Lake.scratch(spark)
    raw_df = read_dataset(spark, data_dir, "raw_trips")
    is_initial_load = col("load_month") < FIRST_MONTH_AFTER_VIEW
    lake.raw_table.replace(raw_df.where(is_initial_load), shuffle=False)
    view = staging.publish_staging_view(lake.warehouse, lake.raw_table)

    def summarize_view(stage: str) -> DataFrame:
        return spark.sql(f"""
            SELECT {literal(stage)} AS stage, vendor_id, count(*) AS trips,
                count(DISTINCT id) AS distinct_ids, max(pickup_datetime) AS latest_pickup
            FROM {view} GROUP BY vendor_id""")

    before_df = checkpoint(summarize_view("before"))
    lake.raw_table.append(raw_df.where(~is_initial_load), shuffle=False)
    return before_df.unionByName(summarize_view("after"))


MATERIALIZE_VIEW_SQL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, vendor_id, count(*) AS trips,
        count(DISTINCT [tpep_pickup_datetime]) AS distinct_ids, max(pickup_datetime) AS latest_pickup
    FROM {duck.STAGING_SUBQUERY} WHERE {predicate} GROUP BY vendor_id"""
    for stage, predicate in (("before", "load_month < '2023-07'"), ("after", "TRUE"))
)


def staging_incremental_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging without the latest month, load it incrementally twice, and summarize each date partition."""
    table = Lake.scratch(spark).staging
    raw_df = read_dataset(spark, data_dir, "raw_trips")
    latest_month = (
        raw_df.groupBy("load_month").count().agg(F.max("load_month")).first()[0]
    )
    is_new = f"load_month = {literal(latest_month)}"
    staging.refresh_staging(table, raw_df.where(f"NOT {is_new}"))
    rewritten_days = {
        day for _ in range(2) for day in staging.add_load(table, raw_df, latest_month)
    }
    daily_df = (
        table.read()
        .groupBy("pickup_date")
        .agg(*trip_counts(), expr(f"count_if({is_new}) AS new_trips"))
    )
    return daily_df.selectExpr(
        "*", f"coalesce({is_in_sql('pickup_date', rewritten_days)}, FALSE) AS rewritten"
    )


STAGING_INCREMENTAL_DAYS_SQL = f"""
SELECT pickup_date, {duck.COUNTS},
    count(*) FILTER (load_month = (SELECT max(load_month) FROM raw_trips)) AS new_trips, new_trips > 0 AS rewritten
FROM {duck.STAGING_SUBQUERY} GROUP BY pickup_date
"""


def staging_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return staging deduplicated by id, writing dropped duplicates to a separate table."""
    warehouse = Warehouse.scratch(spark)
    deduplicated_table = warehouse.table("unique_trips")
    staging_df = staging_rows(
        read_dataset(spark, data_dir, "raw_trips"), keep=["load_month"]
    )
    staging.deduplicate(
        staging_df, deduplicated_table, warehouse.table("dropped_trips")
    )
    return deduplicated_table.read()


STAGING_DEDUP_SQL = f"""
SELECT {duck.STAGING_COLUMNS_SQL}, load_month, count(*) OVER (PARTITION BY id) AS copies FROM {duck.STAGING_SUBQUERY}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_month DESC, dropoff_datetime DESC NULLS LAST,
    passenger_count DESC NULLS LAST, store_and_fwd_flag DESC NULLS LAST) = 1
"""


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging rows that pass every check, quarantine the rest with failure reasons, and return both."""
    staging_df = staging_rows(read_dataset(spark, data_dir, "raw_trips"))
    accepted_df, quarantined_df = staging.quarantine(
        staging_df, Warehouse.scratch(spark)
    )
    return quarantined_df.withColumn("target", lit("quarantine")).unionByName(
        accepted_df.withColumn("target", lit("accepted")), allowMissingColumns=True
    )


STAGING_QUARANTINE_SQL = f"""
SELECT *, IF(reasons IS NULL, 'accepted', 'quarantine') AS target FROM (
    SELECT {duck.STAGING_COLUMNS_SQL}, nullif(concat_ws(',',
        IF(passenger_count < 0, 'negative_passengers', NULL),
        IF(vendor_id BETWEEN 1 AND 7, NULL, 'bad_vendor'),
        IF(pickup_datetime IS NULL, 'bad_pickup', NULL),
        IF(store_and_fwd_flag NOT IN ('N', 'Y'), 'bad_flag', NULL),
        IF(count(*) OVER (PARTITION BY id) > 1, 'shared_id', NULL)), '') AS reasons
    FROM {duck.STAGING_SUBQUERY})
"""

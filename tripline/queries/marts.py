"""Queries that compute aggregates and demand metrics from the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.plans import marts
from tripline.queries import duckdb_sql as duck
from tripline.sources.datasets import read_dataset
from tripline.storage.warehouse import Warehouse


def total_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total of all fares in the raw table, to the cent."""
    return marts.total_fare(read_dataset(spark, data_dir, "raw_trips"))


TOTAL_FARE_SQL = f"SELECT {duck.TOTAL_FARE} FROM raw_trips"


def grouped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return trip, passenger and fare totals by day and vendor, keeping every group."""
    totals_df = marts.daily_vendor_totals(read_dataset(spark, data_dir, "raw_trips"))
    return Warehouse.scratch(spark).store("daily_vendor_totals", totals_df)


GROUPED_TOTALS_SQL = f"SELECT pickup_date, vendor_id, {duck.TOTALS} FROM {duck.STAGING_SUBQUERY} GROUP BY ALL"


def vendor_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return totals by load month and vendor, with subtotals and a grand total."""
    rollup_df = marts.vendor_month_rollup(read_dataset(spark, data_dir, "raw_trips"))
    return Warehouse.scratch(spark).store("vendor_month_rollup", rollup_df)


VENDOR_MONTH_ROLLUP_SQL = f"""
SELECT ['month_vendor', 'month', 'vendor', 'total'][grouping(load_month, vendorid) + 1] AS level,
    load_month, vendorid AS vendor_id, {duck.TOTALS},
    count(*) / (SELECT nullif(count(*), 0) FROM raw_trips) AS trip_share
FROM raw_trips GROUP BY CUBE (load_month, vendorid)
"""


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return totals by pickup zone, with zone names and trip count ranks within each district."""
    totals_df = marts.zone_totals(
        read_dataset(spark, data_dir, "raw_trips"),
        read_dataset(spark, data_dir, "zone_codes"),
    )
    return Warehouse.scratch(spark).store("zone_totals", totals_df)


ZONE_TOTALS_SQL = f"""
SELECT location_id, district, zone_name, trips, passengers, total_fare,
    (rank() OVER (PARTITION BY district ORDER BY trips DESC))::INT AS district_rank
FROM (SELECT pulocationid AS location_id, {duck.TOTALS} FROM raw_trips GROUP BY 1)
LEFT JOIN zone_codes USING (location_id)
"""


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts, passenger totals and exact duration percentiles by weekday and hour."""
    return marts.hourly_demand(read_dataset(spark, data_dir, "raw_trips"))


HOURLY_DEMAND_SQL = f"""
SELECT weekday, pickup_hour, {duck.COUNTS}, count(seconds) AS timed_trips,
    list_sort(list(seconds))[(count(seconds) + 1) // 2] AS median_seconds,
    list_sort(list(seconds))[(count(seconds) * 95 + 99) // 100] AS p95_seconds
FROM (SELECT isodow(pickup_datetime)::INT AS weekday, hour(pickup_datetime)::INT AS pickup_hour, passenger_count,
        {duck.seconds_between("pickup_datetime", "dropoff_datetime")} AS elapsed,
        IF(elapsed BETWEEN 1 AND 86400, elapsed, NULL) AS seconds
    FROM {duck.STAGING_SUBQUERY} WHERE pickup_datetime IS NOT NULL)
GROUP BY weekday, pickup_hour
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return marts.peak_concurrent_trips(read_dataset(spark, data_dir, "raw_trips"))


PEAK_CONCURRENT_TRIPS_SQL = f"""
WITH trips AS (
    SELECT * FROM {duck.STAGING_SUBQUERY}
    WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS),
swept AS (
    SELECT *, (sum(change) OVER (ORDER BY instant))::BIGINT AS under_way
    FROM (SELECT pickup_datetime AS instant, 1 AS change FROM trips UNION ALL SELECT dropoff_datetime, -1 FROM trips))
SELECT instant::DATE AS pickup_date, count(*) AS trips, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM swept WHERE change = 1 GROUP BY 1
"""

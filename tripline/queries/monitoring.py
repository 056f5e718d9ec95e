"""Queries that monitor the raw table for freshness, outages, volume anomalies, drift and late-arriving data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripline.plans import monitoring
from tripline.queries import duckdb_sql as duck
from tripline.sources.datasets import read_dataset

SOURCE_CHECKED_AT = (
    datetime(2024, 1, 1, 12),
    datetime(2024, 1, 3),
    datetime(2024, 1, 5),
)
VENDORS_CHECKED_AT = datetime(2024, 1, 1, 18)
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2023, 12, 31)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the age of the latest pickup as of three timestamps: warning after 36 hours, error after 72."""
    return monitoring.source_freshness(
        read_dataset(spark, data_dir, "raw_trips"), SOURCE_CHECKED_AT
    )


SOURCE_FRESHNESS_SQL = f"""
SELECT *, {duck.seconds_between("latest_pickup", "as_of")} AS age_seconds, {duck.freshness_status("age_seconds")} AS status
FROM (SELECT unnest(['2024-01-01 12:00:00', '2024-01-03', '2024-01-05']::TIMESTAMP[]) AS as_of,
    max(pickup_datetime) AS latest_pickup FROM {duck.STAGING_SUBQUERY})
"""


def freshness_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source freshness thresholds per vendor, so active vendors do not mask a stale one."""
    return monitoring.freshness_by_vendor(
        read_dataset(spark, data_dir, "raw_trips"),
        read_dataset(spark, data_dir, "vendor_codes"),
        VENDORS_CHECKED_AT,
    )


FRESHNESS_BY_VENDOR_SQL = f"""
SELECT vendor_id, vendor_name, latest_pickup,
    {duck.seconds_between("latest_pickup", "TIMESTAMP '2024-01-01 18:00:00'")} AS age_seconds,
    {duck.freshness_status("age_seconds")} AS status
FROM vendor_codes FULL JOIN (
    SELECT vendor_id, max(pickup_datetime) FILTER (pickup_datetime <= '2024-01-01 18:00:00') AS latest_pickup
    FROM {duck.STAGING_SUBQUERY} WHERE vendor_id IS NOT NULL GROUP BY vendor_id) USING (vendor_id)
"""


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical gaps between a vendor's consecutive pickups that exceed the freshness thresholds."""
    return monitoring.vendor_feed_gaps(read_dataset(spark, data_dir, "raw_trips"))


VENDOR_FEED_GAPS_SQL = f"""
SELECT *, {duck.freshness_status("gap_seconds")} AS status FROM (
    SELECT *, {duck.seconds_between("gap_start", "gap_end")} AS gap_seconds FROM (
        SELECT vendor_id, lag(pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY pickup_datetime) AS gap_start,
            pickup_datetime AS gap_end
        FROM {duck.STAGING_SUBQUERY} WHERE vendor_id IS NOT NULL AND strftime(pickup_datetime, '%Y-%m') = load_month))
WHERE gap_seconds > 129600
"""


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 2023 daily trip counts far from the trailing 28-day median, a sign of missing or duplicated data."""
    return monitoring.daily_volume_alerts(
        read_dataset(spark, data_dir, "raw_trips"), FIRST_DAY, LAST_DAY
    )


DAILY_VOLUME_ALERTS_SQL = f"""
WITH days AS (
    SELECT pickup_date, count(id) AS trips
    FROM (SELECT DATE '2023-01-01' + range::INT AS pickup_date FROM range(365))
    LEFT JOIN {duck.STAGING_SUBQUERY} USING (pickup_date) GROUP BY pickup_date),
compared AS (
    SELECT *, IF(count(*) OVER before = 28, median(trips) OVER before, NULL)::DOUBLE AS baseline FROM days
    WINDOW before AS (ORDER BY pickup_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN trips < baseline / 2 THEN 'low'
    WHEN trips > baseline * 1.5 THEN 'high' ELSE 'normal' END AS status
FROM compared
"""


def fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fare distribution drift between consecutive loads with the population stability index (PSI)."""
    return monitoring.fare_drift(read_dataset(spark, data_dir, "raw_trips"))


FARE_DRIFT_SQL = """
WITH months AS (
    SELECT load_month, lag(load_month) OVER (ORDER BY load_month) AS previous_month, count(*) AS trips
    FROM raw_trips GROUP BY load_month),
counted AS (
    SELECT load_month, count(*) AS n, IF(fare_amount IS NULL OR isnan(fare_amount), 9,
        len(list_filter([0, 5, 10, 15, 20, 30, 50, 100], lambda cut: fare_amount >= cut))) AS bucket
    FROM raw_trips GROUP BY ALL),
shares AS (
    SELECT load_month, previous_month, trips, bucket, (coalesce(n, 0) + 1) / (trips + 10) AS p,
        lag(p) OVER (PARTITION BY bucket ORDER BY load_month) AS q
    FROM (SELECT *, unnest(range(10)) AS bucket FROM months) LEFT JOIN counted USING (load_month, bucket))
SELECT load_month, previous_month, trips, sum((p - q) * ln(p / q) ORDER BY bucket) AS psi FROM shares GROUP BY ALL
"""


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by load month and pickup month to identify late-arriving, early and undated rows."""
    return monitoring.late_arrivals(read_dataset(spark, data_dir, "raw_trips"))


MONTH_LABEL_SQL = rf"""
SELECT load_month, pickup_month,
    IF(regexp_full_match(load_month, '\d{{4}}-\d\d'), date_diff('month', (pickup_month || '-01')::DATE,
        try_cast(load_month || '-01' AS DATE)), NULL)::INT AS months_late,
    trips, trips / sum(trips) OVER (PARTITION BY load_month) AS share
FROM (SELECT load_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips
    FROM {duck.STAGING_SUBQUERY} GROUP BY ALL)
"""

"""Audit queries for data quality issues that the declared checks do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.plans import audits
from tripline.queries import duckdb_sql as duck
from tripline.sources.datasets import read_dataset


def fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative fares to the charges they reverse and count unmatched reversals."""
    return audits.fare_reversals(read_dataset(spark, data_dir, "raw_trips"))


FARE_REVERSALS_SQL = """
SELECT *, greatest(reversals - charges, 0) AS unmatched FROM (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        abs(fare_amount) AS amount, count(*) FILTER (fare_amount < 0) AS reversals,
        count(*) FILTER (fare_amount > 0) AS charges
    FROM raw_trips WHERE isfinite(fare_amount) GROUP BY ALL)
WHERE reversals > 0
"""


def resent_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate records of the same trip, resent by a meter with clock drift."""
    return audits.find_resent_trips(read_dataset(spark, data_dir, "trip_feed"))


RESENT_TRIP_CLUSTERS_SQL = f"""
WITH RECURSIVE points AS (
    SELECT line_id, [vendorid, pulocationid, dolocationid, trip_distance, fare_amount] AS cells,
        epoch_us({duck.parse_timestamp("tpep_pickup_datetime")}) AS p, epoch_us({duck.parse_timestamp("tpep_dropoff_datetime")}) AS d
    FROM trip_feed
    WHERE vendorid <> '' AND pulocationid <> '' AND dolocationid <> '' AND trip_distance <> '' AND fare_amount <> ''),
links AS (
    SELECT a.line_id AS one, b.line_id AS other FROM points a JOIN points b USING (cells)
    WHERE a.line_id <> b.line_id AND abs(a.p - b.p) <= 60000000 AND abs(a.d - b.d) <= 60000000),
reached(line_id, origin) AS (
    SELECT one, one FROM links UNION SELECT other, origin FROM reached JOIN links ON one = line_id)
SELECT line_id, min(origin) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY line_id
"""


def fare_bounds_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's plausible fare range by sigma clipping until no outliers remain."""
    return audits.plausible_fares(read_dataset(spark, data_dir, "raw_trips"))


FARE_BOUNDS_CLIPPING_SQL = """
WITH RECURSIVE steps(vendor_id, rounds, total, fares) AS (
    SELECT vendorid, 0, count(*), list(fare_amount) FROM raw_trips
    WHERE fare_amount > 0 AND isfinite(fare_amount) GROUP BY vendorid
    UNION ALL
    SELECT vendor_id, rounds + 1, total, kept FROM (
        SELECT *, list_filter(fares, lambda fare: abs(fare - mean) <= reach) AS kept
        FROM (SELECT *, list_avg(fares) AS mean, 3 * list_stddev_pop(fares) + 0.005 AS reach FROM steps))
    WHERE len(kept) < len(fares))
SELECT vendor_id, rounds, len(fares) AS kept, total - len(fares) AS dropped,
    list_avg(fares) AS mean_fare, list_min(fares) AS min_fare, list_max(fares) AS max_fare
FROM steps QUALIFY rounds = max(rounds) OVER (PARTITION BY vendor_id)
"""


def trip_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips by how anomalous their combination of duration, distance, fare and passenger count is."""
    return audits.rank_anomalies(read_dataset(spark, data_dir, "raw_trips"))

"""Monitoring for loaded data: freshness, outages, volume, drift and check failures by source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, month, struct, when, year

from tripline.functions.sql_text import literal
from tripline.functions.times import month_label, month_start
from tripline.operators.freshness import find_gaps, with_freshness_status
from tripline.plans.models import FRESHNESS, ROW_CHECKS, staging_rows

BASELINE_DAYS = 28
LOW_VOLUME, HIGH_VOLUME = 0.5, 1.5
# Bin edges for comparing fare distributions between loads.
FARE_CUTS = (0, 5, 10, 15, 20, 30, 50, 100)


def source_freshness(raw: DataFrame, as_of_times: Sequence[datetime]) -> DataFrame:
    """Return the latest pickup's age and status at each as-of time. Timestamps are parsed before comparison."""
    latest_pickup = staging_rows(raw).agg(expr("max(pickup_datetime) AS latest_pickup"))
    return with_freshness_status(latest_pickup, "latest_pickup", as_of_times, FRESHNESS)


def freshness_by_vendor(
    raw: DataFrame, vendors: DataFrame, as_of: datetime
) -> DataFrame:
    """Return freshness for each vendor in ``vendors`` or ``raw``, ignoring pickups after ``as_of``."""
    latest_pickups = (
        staging_rows(raw)
        .where("vendor_id IS NOT NULL")
        .groupBy("vendor_id")
        .agg(
            expr(
                f"max(IF(pickup_datetime <= {literal(as_of)}, pickup_datetime, NULL)) AS latest_pickup"
            )
        )
    )
    vendor_pickups = vendors.select("vendor_id", "vendor_name").join(
        latest_pickups, "vendor_id", "full"
    )
    return with_freshness_status(
        vendor_pickups, "latest_pickup", [as_of], FRESHNESS
    ).drop("as_of")


def vendor_feed_gaps(raw: DataFrame) -> DataFrame:
    """Find past outages per vendor. Pickups outside their load month are ignored to exclude clock resets."""
    trips = staging_rows(raw, keep=["load_month"]).where("vendor_id IS NOT NULL")
    in_month_pickup = when(
        month_label("pickup_datetime") == col("load_month"), col("pickup_datetime")
    )
    return find_gaps(
        trips.select("vendor_id", in_month_pickup.alias("time")),
        "vendor_id",
        "time",
        FRESHNESS,
    )


def daily_counts(raw: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count ``trips`` per ``pickup_date`` over an inclusive range, filling missing dates with 0."""
    date_spine = raw.sparkSession.sql(
        f"SELECT explode(sequence({literal(start_date)}, {literal(end_date)})) AS pickup_date, 0L AS trips"
    )
    counts = staging_rows(raw).groupBy("pickup_date").agg(expr("count(*) AS counted"))
    return date_spine.join(counts, "pickup_date", "left").selectExpr(
        "pickup_date", "coalesce(counted, trips) AS trips"
    )


def daily_volume_alerts(raw: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Classify each day's trip count as low, normal or high against the median of the previous four weeks.

    The first four weeks have no ``baseline`` and get the status ``unknown``.
    """
    # Explode each day's count across the later dates whose baseline includes it.
    exploded_counts = daily_counts(raw, start_date, end_date).selectExpr(
        "pickup_date", "trips", f"explode(sequence(0, {BASELINE_DAYS})) AS days_later"
    )
    daily_stats = exploded_counts.groupBy(
        expr("date_add(pickup_date, days_later) AS pickup_date")
    ).agg(
        expr("max(IF(days_later = 0, trips, NULL)) AS trips"),
        expr(
            f"IF(max(days_later) = {BASELINE_DAYS}, median(IF(days_later > 0, trips, NULL)), NULL) AS baseline"
        ),
    )
    return daily_stats.where("trips IS NOT NULL").selectExpr(
        "*",
        f"""CASE WHEN baseline IS NULL THEN 'unknown'
                 WHEN trips < {LOW_VOLUME} * baseline THEN 'low'
                 WHEN trips > {HIGH_VOLUME} * baseline THEN 'high'
                 ELSE 'normal' END AS status""",
    )


def fare_drift(raw: DataFrame) -> DataFrame:
    """Compute the population stability index (``psi``) of each load's fares against the previous load.

    Missing fares get their own bin. Add-one smoothing ensures that no bin is empty.
    """
    num_bins = len(FARE_CUTS) + 2
    bin_index_sql = " + ".join(
        f"CAST(fare_amount >= {edge} AS INT)" for edge in FARE_CUTS
    )
    counts = raw.groupBy(
        "load_month",
        expr(
            f"IF(nanvl(fare_amount, NULL) IS NULL, 0, 1 + {bin_index_sql}) AS fare_range"
        ),
    ).count()
    shares = ", ".join(
        f"(sum(IF(fare_range = {i}, count, 0)) + 1) / (sum(count) + {num_bins})"
        for i in range(num_bins)
    )
    histograms = counts.groupBy("load_month").agg(
        expr("sum(count) AS trips"), expr(f"array({shares}) AS shares")
    )
    # The unpartitioned window is safe because its input has only one row per load.
    previous_load = lag(struct("load_month", "shares")).over(
        Window.orderBy("load_month")
    )
    psi_terms = "zip_with(shares, previous.shares, (p, q) -> (p - q) * ln(p / q))"
    return histograms.withColumn("previous", previous_load).selectExpr(
        "load_month",
        "previous.load_month AS previous_month",
        "trips",
        f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS psi",
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Count trips by load month and pickup month, with ``months_late`` and their ``share`` of the load."""
    counts_by_day = (
        staging_rows(raw, keep=["load_month"])
        .groupBy("load_month", "pickup_date")
        .count()
    )
    counts_by_month = counts_by_day.groupBy(
        "load_month", month_label("pickup_date").alias("pickup_month")
    ).agg(expr("sum(count) AS trips"))

    def to_month_index(column: str):
        return year(month_start(column)) * 12 + month(month_start(column))

    return counts_by_month.select(
        "load_month",
        "pickup_month",
        (to_month_index("load_month") - to_month_index("pickup_month")).alias(
            "months_late"
        ),
        "trips",
        expr("trips / sum(trips) OVER (PARTITION BY load_month) AS share"),
    )


def faults_by_load(raw: DataFrame) -> DataFrame:
    """Return failure counts for each check and the share of valid trips, per load month and vendor.

    Rows are pre-aggregated by id and month before duplicate ids are detected across months, so a
    hot key contributes only a few rows to its window partition.
    """
    trips = staging_rows(raw, keep=["tpep_pickup_datetime", "load_month"])
    any_check_failed = " OR ".join(f"({check.fault})" for check in ROW_CHECKS.values())
    counts = trips.groupBy("vendor_id", "tpep_pickup_datetime", "load_month").agg(
        expr("count(*) AS trips"),
        expr(f"count_if({any_check_failed}) AS faulty"),
        *(
            expr(f"count_if({check.fault}) AS {name}")
            for name, check in ROW_CHECKS.items()
        ),
    )
    flagged = counts.selectExpr(
        "*",
        "sum(trips) OVER (PARTITION BY tpep_pickup_datetime, vendor_id) > 1 AS is_shared",
    )
    return flagged.groupBy("load_month", "vendor_id").agg(
        *(expr(f"sum({name}) AS {name}") for name in ("trips", *ROW_CHECKS)),
        expr("sum(IF(is_shared, trips, 0)) AS shared_id"),
        expr("sum(IF(is_shared, 0, trips - faulty)) / sum(trips) AS clean_share"),
    )

"""Reporting marts over the raw table. All of them aggregate before they join, rank or sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank

from tripline.functions.numbers import money_from_parts, money_parts, sum_money
from tripline.functions.times import seconds_between
from tripline.operators.frames import checkpoint_with_metrics
from tripline.operators.intervals import daily_peak_concurrency
from tripline.plans.models import staging_rows

MAX_TRIP_SECONDS = 24 * 3600


def trip_counts() -> list[Column]:
    """Return the ``trips`` and ``passengers`` aggregate expressions. Negative passenger counts are included."""
    return [expr("count(*) AS trips"), expr("sum(passenger_count) AS passengers")]


def trip_totals(trips_df: DataFrame, *group_by: str | Column) -> DataFrame:
    """Aggregate ``trips``, ``passengers`` and ``total_fare`` per group. Groups are never filtered by their totals."""
    return trips_df.groupBy(*group_by).agg(
        *trip_counts(), sum_money("fare_amount").alias("total_fare")
    )


def total_fare(raw: DataFrame) -> DataFrame:
    """Return a single row with the sum of all finite fares, including reversals."""
    return raw.agg(sum_money("fare_amount").alias("total_fare"))


def daily_vendor_totals(raw: DataFrame) -> DataFrame:
    """Return totals per pickup date and vendor, including groups with a null date or vendor."""
    return trip_totals(
        staging_rows(raw, keep=["fare_amount"]), "pickup_date", "vendor_id"
    )


def vendor_month_rollup(raw: DataFrame) -> DataFrame:
    """Return totals by month and vendor, subtotals for each and a grand total, identified by ``level``.

    Trips are aggregated once at the finest grain, and the subtotals are computed from that small result.
    """
    month_vendor_df, metrics = checkpoint_with_metrics(
        raw.groupBy("load_month", col("vendorid").alias("vendor_id")).agg(
            *trip_counts(), *money_parts("fare_amount")
        ),
        trips="coalesce(sum(trips), 0)",
    )
    agg_exprs = [
        expr("coalesce(sum(trips), 0) AS trips"),
        expr("sum(passengers) AS passengers"),
        money_from_parts(F.sum("cents"), F.sum("remainder")).alias("total_fare"),
    ]
    keys = ["load_month", "vendor_id"]
    subtotals_df = month_vendor_df.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        expr(
            "array('month_vendor', 'month', 'vendor')[CAST(grouping_id() AS INT)] AS level"
        ),
        *agg_exprs,
    )
    # Compute the grand total separately, because a grouping set returns no row for empty input.
    grand_total_df = month_vendor_df.agg(expr("'total' AS level"), *agg_exprs)
    return subtotals_df.unionByName(
        grand_total_df, allowMissingColumns=True
    ).selectExpr(
        "level",
        *keys,
        "trips",
        "passengers",
        "total_fare",
        f"try_divide(trips, {metrics['trips']}L) AS trip_share",
    )


def zone_totals(raw: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return totals per pickup zone, joined to zone names in ``zones_df`` and ranked by trips within each district."""
    totals_df = trip_totals(raw, col("pulocationid").alias("location_id"))
    rank_window = Window.partitionBy("district").orderBy(desc("trips"))
    return totals_df.join(zones_df, "location_id", "left").select(
        "location_id",
        "district",
        "zone_name",
        "trips",
        "passengers",
        "total_fare",
        rank().over(rank_window).alias("district_rank"),
    )


def hourly_demand(raw: DataFrame) -> DataFrame:
    """Return trips, passengers and exact duration percentiles per weekday (1 is Monday) and hour.

    Durations are whole seconds up to one day, so the percentiles are computed from a histogram of
    bounded size instead of by sorting the trips.
    """
    keys = ["weekday", "pickup_hour"]
    durations_df = staging_rows(raw).select(
        expr("weekday(pickup_date) + 1 AS weekday"),
        expr("hour(pickup_datetime) AS pickup_hour"),
        seconds_between("pickup_datetime", "dropoff_datetime").alias("seconds"),
        "passenger_count",
    )
    histogram_df = durations_df.groupBy(
        *keys,
        expr(f"IF(seconds BETWEEN 1 AND {MAX_TRIP_SECONDS}, seconds, NULL) AS seconds"),
    ).agg(*trip_counts())
    window = Window.partitionBy(*keys)
    timed_trips = expr("sum(IF(seconds IS NULL, 0, trips))")
    cumulative_df = histogram_df.withColumns(
        {
            "at_or_below": timed_trips.over(window.orderBy("seconds")),
            "timed_trips": timed_trips.over(window),
        }
    )
    return (
        cumulative_df.groupBy(*keys)
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(passengers) AS passengers"),
            expr("max(timed_trips) AS timed_trips"),
            expr(
                "min(IF(100 * at_or_below >= 50 * timed_trips, seconds, NULL)) AS median_seconds"
            ),
            expr(
                "min(IF(100 * at_or_below >= 95 * timed_trips, seconds, NULL)) AS p95_seconds"
            ),
        )
        .where("weekday IS NOT NULL")
    )


def peak_concurrent_trips(raw: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per pickup date and the time it was first reached."""
    peaks_df = daily_peak_concurrency(
        staging_rows(raw), "pickup_datetime", "dropoff_datetime"
    )
    return peaks_df.toDF("pickup_date", "trips", "peak_trips", "peak_at")

"""Streaming aggregations, updated incrementally as files arrive.

Each job takes a stream of rows with a ``file_name`` and the trip columns, from any source.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tripline.functions.numbers import money_from_parts, money_parts, to_integer
from tripline.functions.sql_text import identifier
from tripline.functions.times import (
    truncate_to_hour,
    month_label,
    month_start,
    to_timestamp,
)
from tripline.operators.frames import checkpoint, distinct_values
from tripline.plans.marts import trip_counts
from tripline.plans.models import (
    bronze_rows,
    filter_vendors_with_passengers,
    vendor_totals,
)
from tripline.sources.months import filter_month_files
from tripline.storage.warehouse import Warehouse
from tripline.streaming.arrivals import (
    AVAILABLE_NOW,
    Trigger,
    publish,
    start_streaming_query,
    with_batch_id,
)

# How far a pickup timestamp may fall outside its file's month and still be valid.
MONTH_TOLERANCE = timedelta(hours=72)


def with_timing_violation(df: DataFrame, pickup_column: str) -> DataFrame:
    """Validate pickups against ``load_month`` and add a ``reason`` column: undated, late, early, or null if valid."""
    pickup_sql = identifier(pickup_column)
    tolerance = f"INTERVAL {MONTH_TOLERANCE // timedelta(seconds=1)} SECONDS"
    reason = expr(f"""CASE
        WHEN {pickup_sql} IS NULL OR first_day IS NULL THEN 'undated'
        WHEN {pickup_sql} + {tolerance} < CAST(first_day AS TIMESTAMP_NTZ) THEN 'late'
        WHEN {pickup_sql} - {tolerance} >= CAST(add_months(first_day, 1) AS TIMESTAMP_NTZ) THEN 'early'
    END""")
    return (
        df.withColumn("first_day", month_start("load_month"))
        .withColumn("reason", reason)
        .drop("first_day")
    )


class StreamingMart:
    """Maintains the passengers-by-vendor mart. Streaming state also retains vendors filtered out of the mart."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.mart = warehouse.table("streamed_passengers_by_vendor")

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Aggregate the monthly files in ``stream_df`` into running vendor totals."""
        totals = vendor_totals(bronze_rows(filter_month_files(stream_df)))
        return start_streaming_query(
            totals,
            self.warehouse,
            "vendor_totals",
            self.store_batch,
            trigger,
            "complete",
        )

    def store_batch(self, totals: DataFrame, batch_id: int) -> None:
        """Overwrite the mart from the complete-mode totals."""
        publish(self.mart, filter_vendors_with_passengers(totals))

    def read(self) -> DataFrame:
        """Return the current contents of the mart."""
        return self.mart.read(
            if_absent="vendor_id bigint, total_passengers bigint, total_trips bigint"
        )


class HourlyTrips:
    """Maintains trip and passenger counts per pickup hour and vendor.

    Lateness is measured against the month of the row's source file rather than a watermark, so a
    far-future timestamp cannot make other rows late and out-of-order months are not dropped.
    Counts are stored per micro-batch, and the affected months are re-aggregated from them.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.batch_counts = warehouse.table(
            "hourly_trips_by_batch", partition_by=["pickup_month", "batch_id"]
        )
        self.hours = warehouse.table("hourly_trips", partition_by=["pickup_month"])
        self.set_aside = warehouse.table(
            "hourly_trips_set_aside", partition_by=["batch_id"]
        )

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Aggregate the monthly files in ``stream_df`` into hourly counts."""
        trips = filter_month_files(stream_df).withColumn(
            "pickup", to_timestamp("tpep_pickup_datetime")
        )
        return start_streaming_query(
            with_timing_violation(trips, "pickup"),
            self.warehouse,
            "hourly_trips",
            self.store_batch,
            trigger,
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine rows with a non-null ``reason`` and update the hourly counts from the valid rows."""
        batch_df = checkpoint(batch_df)
        rejected = batch_df.where("reason IS NOT NULL").drop("pickup")
        self.set_aside.replace_partitions(with_batch_id(rejected, batch_id))
        counts = checkpoint(
            batch_df.where("reason IS NULL")
            .withColumn("passenger_count", to_integer("passenger_count"))
            .groupBy(
                truncate_to_hour("pickup").alias("hour_start"),
                to_integer("vendorid").alias("vendor_id"),
            )
            .agg(*trip_counts())
            .withColumn("pickup_month", month_label("hour_start"))
        )
        self.batch_counts.replace_partitions(with_batch_id(counts, batch_id))
        affected_counts = self.batch_counts.read_partitions(
            distinct_values(counts, "pickup_month")
        )
        self.hours.replace_partitions(
            affected_counts.groupBy("pickup_month", "hour_start", "vendor_id").agg(
                expr("sum(trips) AS trips"), expr("sum(passengers) AS passengers")
            )
        )

    def read(self) -> DataFrame:
        """Return the current hourly counts, including the most recent hour."""
        schema = "hour_start timestamp_ntz, vendor_id bigint, trips bigint, passengers bigint"
        return self.hours.read(if_absent=schema).drop("pickup_month")


class LatestRevisionTotals:
    """Maintains per-vendor totals for the latest revision of each month, regardless of arrival order.

    Streaming state accumulates each revision across micro-batches. Stored totals are replaced only by
    a newer revision or a higher trip count for the same revision, so replaying a batch is idempotent.
    """

    _SCHEMA = (
        "load_month string, vendor_id bigint, issued_at timestamp_ntz, "
        "trips bigint, passengers bigint, total_fare double"
    )

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.totals = warehouse.table("reissue_totals", partition_by=["load_month"])

    def start(
        self, revisions: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Aggregate a stream of raw rows versioned by ``issued_at``."""
        sums = revisions.groupBy(
            "load_month", col("vendorid").alias("vendor_id"), "issued_at"
        ).agg(*trip_counts(), *money_parts("fare_amount"))
        totals = sums.withColumn(
            "total_fare", money_from_parts(col("cents"), col("remainder"))
        )
        return start_streaming_query(
            totals.drop("cents", "remainder"),
            self.warehouse,
            "reissue_totals",
            self.store_batch,
            trigger,
            "update",
        )

    def store_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the totals changed by a micro-batch, rewriting only the affected month partitions."""
        updates = checkpoint(updates)
        stored_totals = self.read().where(
            col("load_month").isin(distinct_values(updates, "load_month"))
        )
        ranked = updates.unionByName(stored_totals).selectExpr(
            "*",
            "max(issued_at) OVER (PARTITION BY load_month) AS newest",
            "row_number() OVER (PARTITION BY load_month, vendor_id ORDER BY issued_at DESC, trips DESC) AS place",
        )
        latest_totals = ranked.where("issued_at = newest AND place = 1").drop(
            "newest", "place"
        )
        self.totals.replace_partitions(latest_totals, shuffle=False)

    def read(self) -> DataFrame:
        """Return the current totals."""
        stored_totals = self.totals.read(if_absent=self._SCHEMA)
        return stored_totals.select(
            "load_month", "vendor_id", "issued_at", "trips", "passengers", "total_fare"
        )

"""Streaming data quality checks and freshness alerts for incoming files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tripline.functions.sql_text import literal
from tripline.functions.times import seconds_between
from tripline.operators.frames import checkpoint, union_all
from tripline.plans.models import DECLARED_CHECKS, FRESHNESS, ROW_CHECKS, bronze_rows
from tripline.sources.months import filter_month_files
from tripline.storage.warehouse import Warehouse
from tripline.streaming.arrivals import (
    AVAILABLE_NOW,
    Trigger,
    publish,
    start_streaming_query,
    with_batch_id,
)
from tripline.streaming.totals import with_timing_violation

FILE_CHECKS = {
    "negative_passengers": ROW_CHECKS["negative_passengers"],
    "null_vendor": DECLARED_CHECKS["staging"]["vendor_id_not_null"],
    "vendor_out_of_range": DECLARED_CHECKS["staging"]["vendor_id_between"],
    "null_pickup": ROW_CHECKS["bad_pickup"],
    "bad_flag": ROW_CHECKS["bad_flag"],
}


class FileCheckLog:
    """Logs the number of rows in each file that fail the declared row-level checks."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.log = warehouse.table("file_check_log", partition_by=["batch_id"])

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Validate every file in ``stream_df``, regardless of file name."""
        trips = bronze_rows(stream_df, keep=["file_name"]).drop(
            "dropoff_datetime", "pickup_date"
        )
        return start_streaming_query(
            trips, self.warehouse, "file_checks", self.store_batch, trigger
        )

    def store_batch(self, trips: DataFrame, batch_id: int) -> None:
        """Log per-file row and violation counts for a micro-batch."""
        counts = trips.groupBy("file_name").agg(
            expr("count(*) AS row_count"),
            *(
                expr(f"count_if({check.fault}) AS {name}")
                for name, check in FILE_CHECKS.items()
            ),
        )
        self.log.replace_partitions(with_batch_id(counts, batch_id), shuffle=False)

    def read(self) -> DataFrame:
        """Return one row per file, with counts summed across batches and a pass or fail ``status``."""
        count_columns = ["row_count", *FILE_CHECKS]
        log = self.log.read(
            if_absent=", ".join(
                ["file_name string", *(f"{name} bigint" for name in count_columns)]
            )
        )
        file_totals = log.groupBy("file_name").agg(
            *(expr(f"sum({name}) AS {name}") for name in count_columns)
        )
        return file_totals.selectExpr(
            "*", f"IF({' + '.join(FILE_CHECKS)} = 0, 'pass', 'fail') AS status"
        )


class FreshnessWatch:
    """Alerts when the latest pickup for the whole feed or a single vendor exceeds a freshness threshold.

    A stream cannot detect that files have stopped arriving, so it only tracks the latest pickups.
    :meth:`check` evaluates their age whether or not new files have arrived. Pickups far outside
    their file's month are ignored so that one bad timestamp cannot suppress all alerts.
    """

    _ALERT_SCHEMA = (
        "raised_at timestamp_ntz, scope string, vendor_id bigint, level string, "
        "latest_pickup timestamp_ntz, age_seconds bigint"
    )

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.latest = warehouse.table("latest_pickups")
        self.alerts = warehouse.table("freshness_alerts")

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Track the latest pickup per vendor and monthly file in ``stream_df``."""
        bronze_trips = bronze_rows(
            filter_month_files(stream_df), keep=["load_month", "file_name"]
        )
        trips = with_timing_violation(bronze_trips, "pickup_datetime")
        valid_pickup = expr("IF(reason IS NULL, pickup_datetime, NULL)")
        latest_pickups = trips.groupBy("file_name", "vendor_id").agg(
            F.max(valid_pickup).alias("latest_pickup")
        )
        return start_streaming_query(
            latest_pickups,
            self.warehouse,
            "latest_pickups",
            self.store_batch,
            trigger,
            "complete",
        )

    def store_batch(self, latest_pickups: DataFrame, batch_id: int) -> None:
        """Overwrite the latest pickups table."""
        publish(self.latest, latest_pickups)

    def check(
        self, *as_of_times: datetime, deliveries: DataFrame | None = None
    ) -> DataFrame:
        """Store and return new alerts as of each given time. Each level is raised once until fresher data arrives.

        ``deliveries`` maps each ``file_name`` to its ``arrived_at`` time. If provided, each as-of time is evaluated
        using only the files that had arrived by then, so missed checks can be backfilled in a single job.
        """
        latest_pickups = self.latest.read(
            if_absent="file_name string, vendor_id bigint, latest_pickup timestamp_ntz"
        )
        as_of_expr = f"explode(CAST(array({', '.join(map(literal, as_of_times))}) AS ARRAY<TIMESTAMP_NTZ>)) AS as_of"
        pickups_as_of = latest_pickups.selectExpr("*", as_of_expr)
        if deliveries is not None:
            first_arrivals = deliveries.groupBy("file_name").agg(
                expr("min(arrived_at) AS arrived_at")
            )
            pickups_as_of = pickups_as_of.join(first_arrivals, "file_name").where(
                "arrived_at <= as_of"
            )
        scopes = [
            pickups_as_of.where("vendor_id IS NOT NULL").selectExpr(
                "as_of", "'vendor' AS scope", "vendor_id", "latest_pickup"
            ),
            pickups_as_of.selectExpr("as_of", "'feed' AS scope", "latest_pickup"),
            self.warehouse.spark.range(1).selectExpr(as_of_expr, "'feed' AS scope"),
        ]
        candidate_alerts = (
            union_all(scopes, fill_missing=True)
            .groupBy("as_of", "scope", "vendor_id")
            .agg(expr("max(latest_pickup) AS latest_pickup"))
            .withColumn("age_seconds", seconds_between("latest_pickup", "as_of"))
            .groupBy(
                "scope",
                "vendor_id",
                FRESHNESS.status("age_seconds").alias("level"),
                "latest_pickup",
            )
            .agg(
                expr("min(as_of) AS raised_at"), expr("min(age_seconds) AS age_seconds")
            )
            .where("level != 'pass'")
            .select(
                "raised_at",
                "scope",
                "vendor_id",
                "level",
                "latest_pickup",
                "age_seconds",
            )
        )
        join_condition = " AND ".join(
            f"due.{name} <=> raised.{name}"
            for name in ("scope", "vendor_id", "level", "latest_pickup")
        )
        new_alerts = checkpoint(
            candidate_alerts.alias("due").join(
                self.read().alias("raised"), expr(join_condition), "left_anti"
            )
        )
        self.alerts.append(new_alerts.coalesce(1))
        return new_alerts

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read(if_absent=self._ALERT_SCHEMA)

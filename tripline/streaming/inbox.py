"""Run multiple streaming jobs over a shared inbox of monthly files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tripline.plans.models import TRIP_COLUMNS
from tripline.sources.deliveries import delivery_name
from tripline.sources.landing import Landing
from tripline.sources.lines import (
    FATAL_PARSE_ERRORS,
    filter_malformed_lines,
    parse_by_header,
    filter_parsable_lines,
)
from tripline.sources.months import (
    FILE_PREFIX,
    FILE_SUFFIX,
    month_label_sql,
    extract_file_month,
)
from tripline.sources.text_files import TextFiles
from tripline.storage import files
from tripline.storage.delimited import text_schema
from tripline.storage.warehouse import Warehouse
from tripline.streaming.arrivals import (
    AVAILABLE_NOW,
    BATCH_BYTES,
    Trigger,
    read_text_stream,
    start_streaming_query,
    with_batch_id,
)
from tripline.streaming.dedup import StreamingDeduplicator
from tripline.streaming.monitoring import FileCheckLog, FreshnessWatch
from tripline.streaming.totals import HourlyTrips, StreamingMart

INBOX_JOBS = {
    "totals": StreamingMart,
    "hours": HourlyTrips,
    "first-arrivals": StreamingDeduplicator,
    "checks": FileCheckLog,
    "freshness": FreshnessWatch,
}


class TripInbox:
    """Parses each monthly file in a landing zone once, for any number of downstream jobs.

    Fields are mapped to columns using each file's header. Malformed lines are quarantined with a reason.
    """

    def __init__(
        self, warehouse: Warehouse, landing: Landing, batch_bytes: int = BATCH_BYTES
    ):
        self.warehouse = warehouse
        self.landing = landing
        self.batch_bytes = batch_bytes
        self.parsed = warehouse.path("arrived_trips")
        self.set_aside = warehouse.table(
            "arrived_lines_set_aside", partition_by=["batch_id"]
        )

    def start(self, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
        """Start parsing monthly files not processed by an earlier run. Other files are never opened."""
        stream_df = read_text_stream(
            self.landing.spark, self.landing.location, batch_bytes=self.batch_bytes
        )
        deliveries_df = stream_df.withColumn(
            "delivery", delivery_name(self.landing.spark, self.landing.location)
        )
        monthly_df = deliveries_df.where(
            extract_file_month("delivery", self.landing.prefix).isNotNull()
        ).drop("delivery")
        return start_streaming_query(
            monthly_df, self.warehouse, "arrived_trips", self.store_batch, trigger
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish a batch atomically and exactly once, since downstream jobs treat every new file as new data."""
        spark = self.warehouse.spark
        output_path = f"{self.parsed}/{batch_id}"
        if files.exists(spark, output_path):
            return
        text_files = TextFiles(
            batch_df, self.landing.location, ",", multi_line=self.landing.multi_line
        )
        parsed_df = parse_by_header(text_files.lines(), TRIP_COLUMNS)
        self.set_aside.replace_partitions(
            with_batch_id(
                filter_malformed_lines(parsed_df, FATAL_PARSE_ERRORS), batch_id
            ),
            shuffle=False,
        )
        canonical_name = concat(
            lit(FILE_PREFIX), expr(month_label_sql("delivery")), lit(FILE_SUFFIX)
        )
        staging_path = self.warehouse.path(f"_writing/arrived_trips-{uuid.uuid4().hex}")
        filter_parsable_lines(parsed_df).select(
            canonical_name.alias("file_name"), *TRIP_COLUMNS
        ).write.parquet(staging_path)
        files.rename(spark, staging_path, output_path)

    def stream(self) -> DataFrame:
        """Return the parsed rows as a stream of string columns, with the canonical ``file_name`` for their month."""
        file_system, parsed_dir = files.resolve_path(self.warehouse.spark, self.parsed)
        file_system.mkdirs(parsed_dir)
        reader = self.warehouse.spark.readStream.schema(
            text_schema(["file_name", *TRIP_COLUMNS])
        )
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            self.parsed, recursiveFileLookup=True
        )


def start_inbox_jobs(
    inbox: TripInbox,
    job_names: Iterable[str] = INBOX_JOBS,
    trigger: Trigger = AVAILABLE_NOW,
) -> dict[str, StreamingQuery]:
    """Start the named jobs concurrently on the inbox's parsed rows, including any parsed while they run.

    Each job has its own checkpoint, so a newly added or failed job catches up independently.
    """
    return {
        name: INBOX_JOBS[name](inbox.warehouse).start(inbox.stream(), trigger)
        for name in job_names
    }

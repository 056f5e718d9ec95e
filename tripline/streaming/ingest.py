"""Streaming ingestion of monthly files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripline.plans.ingest import MonthLoad, ingest_months, unloaded_months
from tripline.plans.lake import Lake
from tripline.plans.retries import Retries
from tripline.sources.landing import Landing, StreamedLandingZone
from tripline.sources.months import Month
from tripline.sources.text_files import TextFiles
from tripline.storage import files
from tripline.storage.warehouse import Table
from tripline.streaming.arrivals import (
    AVAILABLE_NOW,
    BATCH_BYTES,
    Trigger,
    read_text_stream,
    start_streaming_query,
)


@dataclass(frozen=True)
class StreamingIngest:
    """Streams monthly files from a landing zone into the lake, with the same result as a backfill.

    The stream reads files as text and tracks which have been processed. Micro-batches use the batch
    pipeline's parser, declared types, layers, retries and log. A month is overwritten whenever one of its
    part files arrives, so replaying a batch or reloading a backfilled month cannot duplicate rows.
    """

    lake: Lake
    landing: Landing
    strict: bool = True
    retries: Retries = Retries()
    batch_bytes: int = BATCH_BYTES

    @property
    def strays(self) -> Table:
        """Quarantine table for lines from misnamed files, stored unparsed because their format is unknown."""
        return self.lake.warehouse.table("stray_file_lines", ["delivery"])

    def start(self, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
        """Reload months that exhausted their retries in an earlier run, then stream unprocessed files."""
        exhausted_months = [
            Month.parse(load.load_month)
            for load in unloaded_months(self.lake)
            if load.status == "exhausted"
        ]
        self._ingest(self.landing, exhausted_months)
        text_stream = read_text_stream(
            self.lake.spark, self.landing.location, batch_bytes=self.batch_bytes
        )
        return start_streaming_query(
            text_stream, self.lake.warehouse, "ingest", self.store_batch, trigger
        )

    def catch_up(self) -> list[MonthLoad]:
        """Process all available files, stop, and return the unloaded months with the reason for each."""
        self.start().awaitTermination()
        return unloaded_months(self.lake)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest the micro-batch's monthly files and quarantine the rest."""
        batch_files = TextFiles(
            batch_df, self.landing.location, ",", multi_line=self.landing.multi_line
        )
        part_counts = batch_files.deliveries()
        parts_per_month = {
            month: part_counts[name]
            for name in part_counts
            if (month := self.landing.month_of(name))
        }
        complete_months = {
            month
            for month, count in parts_per_month.items()
            if count >= self._delivered_parts(month)
        }
        self._ingest(
            StreamedLandingZone(
                **vars(self.landing), arrived=batch_files, whole=complete_months
            ),
            list(parts_per_month),
        )
        if misnamed_files := [
            name for name in part_counts if not self.landing.month_of(name)
        ]:
            self.strays.replace_partitions(
                batch_files.lines(misnamed_files).select("line_id", "line", "delivery"),
                shuffle=False,
            )

    def _delivered_parts(self, month: Month) -> int:
        return sum(
            1 for _ in files.iter_data_files(self.lake.spark, self.landing.path(month))
        )

    def _ingest(self, landing: Landing, months: list[Month]) -> None:
        if months:
            ingest_months(
                self.lake, landing, months, self.strict, True, len(months), self.retries
            )

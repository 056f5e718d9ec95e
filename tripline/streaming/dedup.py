"""Streaming deduplication that keeps the first record for each trip ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tripline.functions.keys import surrogate_key
from tripline.functions.numbers import to_integer
from tripline.functions.times import month_label, to_timestamp
from tripline.operators.bloom import bloom_semi_join
from tripline.operators.frames import checkpoint, distinct_values
from tripline.storage import files
from tripline.storage.warehouse import Warehouse
from tripline.streaming.arrivals import (
    AVAILABLE_NOW,
    Trigger,
    start_streaming_query,
    with_batch_id,
)

_SCHEMA = "id string, line_id bigint, file_name string, vendor_id bigint, passenger_count bigint"
COMPACTION_INTERVAL = 16
# Opening a file costs about as much as reading this many bytes.
SMALL_FILE_BYTES = 4 * 1024 * 1024


class StreamingDeduplicator:
    """Deduplicates by ID, however late a duplicate arrives. Within a batch, the lowest ``line_id`` is kept.

    The output table also tracks seen IDs, which avoids an unbounded state store. An ID determines
    its pickup month, so each batch is compared only with the matching month partitions. Of their
    IDs, only those that pass a Bloom filter built from the batch are shuffled.

    Each batch writes its own files, which are overwritten on replay. Every ``compaction_interval`` batches,
    completed batches are compacted into one if the mean file size is below ``small_file_bytes``. The file
    count therefore scales with data size rather than batch count, and tables of large files are never rewritten.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        compaction_interval: int = COMPACTION_INTERVAL,
        small_file_bytes: int = SMALL_FILE_BYTES,
    ):
        if compaction_interval < 1:
            raise ValueError(f"batches cannot be folded once in {compaction_interval}")
        self.warehouse = warehouse
        self.fold_every = compaction_interval
        self.small_file_bytes = small_file_bytes
        self.table = warehouse.table(
            "first_arrivals", partition_by=["pickup_month", "batch_id"]
        )

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Deduplicate a stream of string columns that includes ``file_name``.

        If the stream has no ``line_id``, as with a CSV source, the row with the lowest file name is kept.
        """
        typed_df = stream_df.select(
            (
                "line_id"
                if "line_id" in stream_df.columns
                else expr("CAST(NULL AS BIGINT) AS line_id")
            ),
            "file_name",
            to_integer("vendorid").alias("vendor_id"),
            to_integer("passenger_count").alias("passenger_count"),
            expr("nullif(tpep_pickup_datetime, '') AS pickup_text"),
            to_timestamp("tpep_pickup_datetime").alias("pickup"),
        )
        keyed_df = typed_df.withColumns(
            {
                "id": surrogate_key("vendor_id", "pickup_text"),
                "pickup_month": month_label("pickup"),
            }
        ).drop("pickup_text", "pickup")
        return start_streaming_query(
            keyed_df, self.warehouse, "first_arrivals", self.store_batch, trigger
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's first row for each ID not seen in an earlier batch."""
        first_record = expr(
            "min(struct(line_id, file_name, vendor_id, passenger_count, pickup_month)) AS first"
        )
        deduped_df = batch_df.groupBy("id").agg(first_record).select("id", "first.*")
        if self.table.exists():
            if batch_id and batch_id % self.fold_every == 0:
                self._fold_before(batch_id)
            deduped_df = checkpoint(deduped_df)
            seen_df = self.table.read_partitions(
                distinct_values(deduped_df, "pickup_month")
            ).where(f"batch_id < {batch_id}")
            # Both sides have one row per ID, so a hot key cannot skew this join.
            deduped_df = deduped_df.join(
                bloom_semi_join(seen_df.select("id"), deduped_df, "id"),
                "id",
                "left_anti",
            )
        self.table.replace_partitions(with_batch_id(deduped_df, batch_id))

    def _fold_before(self, batch_id: int) -> None:
        """Compact earlier batches if the files are small. Writes a new snapshot, so a crash cannot lose IDs."""
        if (
            files.mean_file_bytes(self.warehouse.spark, self.table.location)
            < self.small_file_bytes
        ):
            self.table.replace(
                self.table.scan().withColumn(
                    "batch_id", greatest("batch_id", lit(batch_id - 1))
                )
            )
            self.table.expire(keep=2)

    def read(self) -> DataFrame:
        """Return the deduplicated records written so far."""
        return self.table.read(if_absent=_SCHEMA).drop("pickup_month", "batch_id")

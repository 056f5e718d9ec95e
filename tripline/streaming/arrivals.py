"""Helpers for reading file streams and starting streaming queries.

A delivery is a file or a directory of part files in the inbox. It must appear atomically, for example
by a rename, and under a new name: Spark processes each path once and ignores later changes to it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tripline.session import using_settings
from tripline.sources.text_files import TEXT_COLUMNS
from tripline.storage.warehouse import Table, Warehouse

# Keyword arguments of DataStreamWriter.trigger, such as {"processingTime": "10 minutes"}.
Trigger = Mapping[str, Any]
# Process all available data and stop. Intended for scheduled jobs.
AVAILABLE_NOW: Trigger = {"availableNow": True}
# Approximate micro-batch size when processing a backlog. Each batch is committed separately.
BATCH_BYTES = 1 << 40

# The stateful aggregations here have few keys, and each state partition writes files in every batch.
_STATE_PARTITIONS = 4


def read_text_stream(
    spark: SparkSession,
    inbox: str,
    line_end: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read incoming files as a text stream. Use ``TextFiles`` to convert each batch to a DataFrame of lines."""
    reader = spark.readStream.schema("value string").option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.text(
        inbox, lineSep=line_end or "\n", recursiveFileLookup=True
    ).selectExpr(*TEXT_COLUMNS)


def start_streaming_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    store_batch: Callable[[DataFrame, int], object],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that is checkpointed in the warehouse under ``name``.

    After a crash, Spark replays the last batch to ``store_batch`` with the same rows and batch ID.
    To stay idempotent, every job overwrites a batch's output instead of appending it.
    """
    writer = (
        stream_df.writeStream.foreachBatch(store_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"_checkpoints/{name}"))
        .trigger(**trigger)
    )
    if output_mode == "append":
        return writer.start()
    with using_settings(
        stream_df.sparkSession, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    ):
        return writer.start()


def publish(table: Table, df: DataFrame) -> None:
    """Overwrite a table with a batch's complete result, retaining the previous snapshot for in-flight reads."""
    table.replace(df)
    table.expire(keep=2)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the ``batch_id`` partition column, so a replayed batch overwrites its own output."""
    return df.withColumn("batch_id", lit(batch_id))

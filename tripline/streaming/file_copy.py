"""Streaming consumer for the account file transfer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripline.plans.file_copy import (
    ACCOUNT_COLUMNS,
    SEPARATOR,
    publish_copies,
    read_copies,
)
from tripline.sources.text_files import TextFiles
from tripline.storage.warehouse import Warehouse
from tripline.streaming.arrivals import (
    AVAILABLE_NOW,
    BATCH_BYTES,
    Trigger,
    read_text_stream,
    start_streaming_query,
)


class StreamingFileCopy:
    """Copies the rows of each published file to semicolon-delimited output files exactly once.

    The inbox may be a producer's output directory. Records end in LF or CRLF unless a custom ``line_end``
    is set. Quoted fields may contain any number of line breaks, even in records with too few fields.
    A line with malformed quoting is quarantined without affecting subsequent lines.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        columns: Sequence[str] = ACCOUNT_COLUMNS,
        line_end: str | None = None,
    ):
        self.warehouse = warehouse
        self.columns = columns
        self.line_end = line_end
        self.copies = warehouse.path("arrival_copies")
        self.set_aside = warehouse.path("arrival_copies_set_aside")

    def start(
        self,
        inbox: str,
        trigger: Trigger = AVAILABLE_NOW,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start copying files that have not been processed by an earlier run."""
        stream_df = read_text_stream(
            self.warehouse.spark, inbox, self.line_end, batch_bytes
        )
        return start_streaming_query(
            stream_df,
            self.warehouse,
            "arrival_copy",
            partial(self.store_batch, inbox),
            trigger,
        )

    def store_batch(self, inbox: str, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output files for one batch. Each part file in a delivery has its own header."""
        lines_df = TextFiles(batch_df, inbox, SEPARATOR, self.line_end).lines()
        batch_dir = f"batch_id={batch_id}"
        publish_copies(
            lines_df,
            f"{self.copies}/{batch_dir}",
            f"{self.set_aside}/{batch_dir}",
            self.columns,
            "delivery",
        )

    def read(self) -> DataFrame:
        """Return all rows copied so far, with their source ``file_name``."""
        return read_copies(self.warehouse.spark, self.copies, self.columns)

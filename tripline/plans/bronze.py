"""Bronze table maintenance: schema-enforced appends, time travel reads and compaction."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tripline.operators.frames import checkpoint, union_all
from tripline.plans.lake import Lake
from tripline.plans.marts import trip_counts
from tripline.storage.compaction import TARGET_FILE_BYTES, compact, partition_statistics
from tripline.storage.versioned import VersionedTable
from tripline.storage.warehouse import SchemaMismatch, Table

BRONZE_ORDER = ("pickup_date", "vendor_id")


@dataclass(frozen=True)
class BatchResult:
    """Result of writing one batch, with an outcome of ``created``, ``appended`` or ``rejected``."""

    outcome: str
    rows_added: int
    table_rows: int
    location: str
    reason: str | None = None


def append_batches(table: Table, batches: Iterable[DataFrame]) -> list[BatchResult]:
    """Append batches in order. The first write sets the schema; a mismatched batch is rejected entirely."""
    table_rows = table.read().count() if table.exists() else None
    results = []
    for batch in batches:
        try:
            rows_added = table.append(batch)
        except SchemaMismatch as mismatch:
            results.append(
                BatchResult("rejected", 0, table_rows, table.location, str(mismatch))
            )
            continue
        outcome = "created" if table_rows is None else "appended"
        table_rows = (table_rows or 0) + rows_added
        results.append(BatchResult(outcome, rows_added, table_rows, table.location))
    return results


def vendor_counts_by_version(
    bronze: VersionedTable, versions: Iterable[int]
) -> DataFrame:
    """Return each vendor's ``trips`` and ``passengers`` as of each given version of the bronze table."""
    return union_all(
        bronze.read(version)
        .groupBy(lit(version).alias("version"), "vendor_id")
        .agg(*trip_counts())
        for version in versions
    )


def compact_bronze(lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact fragmented bronze partitions, sorting by date and vendor, and return statistics for every month.

    Returns ``rows``, file and byte counts before and after, and ``rows_unchanged``, which compares
    the month's row count and content checksum before and after the rewrite.
    """
    before = checkpoint(partition_statistics(lake.bronze))
    compact(lake.bronze, BRONZE_ORDER, before, target_file_bytes)
    totals = [
        F.sum(name).alias(name) for name in ("files", "bytes", "rows", "checksum")
    ]
    before, after = (
        stats.groupBy("load_month").agg(*totals)
        for stats in (before, partition_statistics(lake.bronze))
    )
    join_condition = expr("before.load_month <=> after.load_month")
    return (
        before.alias("before")
        .join(after.alias("after"), join_condition, "left")
        .selectExpr(
            "before.load_month",
            "after.rows",
            *(
                f"{side}.{name} AS {name}_{side}"
                for name in ("files", "bytes")
                for side in ("before", "after")
            ),
            "before.rows <=> after.rows AND before.checksum <=> after.checksum AS rows_unchanged",
        )
    )

"""Compact the small files produced by appends into fewer, larger, sorted files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright, struct, to_json, xxhash64

from tripline.functions.keys import row_hash
from tripline.functions.sql_text import LiteralValue
from tripline.operators.frames import collect_bounded, union_all
from tripline.storage.warehouse import Table

TARGET_FILE_BYTES = 256 * 1024 * 1024
# Lower and upper bounds for the per-file row limit.
_FILE_ROW_LIMITS = (500_000, 20_000_000)


def partition_statistics(table: Table) -> DataFrame:
    """Compute ``files``, ``bytes``, ``rows`` and an order-independent ``checksum`` for each partition."""
    df = table.read()
    file_stats_df = df.groupBy(
        *table.partition_by, "_metadata.file_name", "_metadata.file_size"
    ).agg(
        expr("count(*) AS rows"),
        F.sum(shiftright(row_hash(*df.columns), 32)).alias("checksum"),
    )
    return file_stats_df.groupBy(*table.partition_by).agg(
        expr("count(*) AS files"),
        expr("sum(file_size) AS bytes"),
        expr("sum(rows) AS rows"),
        expr("sum(CAST(checksum AS DECIMAL(28, 0))) AS checksum"),
    )


def _target_file_counts(partitions: Sequence[Row], target_file_bytes: int) -> list[int]:
    """Return the target number of files for each partition.

    Each file is written by one task, and duplicate rows compress to almost nothing. Files are therefore
    also capped at twice the average partition's row count, so a skewed partition cannot stall the rewrite.
    """
    lower_bound, upper_bound = _FILE_ROW_LIMITS
    average_rows = sum(row.rows for row in partitions) / max(len(partitions), 1)
    max_file_rows = min(max(2 * average_rows, lower_bound), upper_bound)
    return [
        math.ceil(max(row.bytes / target_file_bytes, row.rows / max_file_rows))
        for row in partitions
    ]


def _repartition_by_range(
    df: DataFrame, num_files: int, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows, breaking ties on a hash of source file and row index so duplicates can span files."""
    tiebreaker = xxhash64("_metadata.file_name", "_metadata.row_index").alias("_place")
    return (
        df.select("*", tiebreaker)
        .repartitionByRange(num_files, *order_by, "_place")
        .drop("_place")
    )


def compact(
    table: Table,
    order_by: Sequence[str],
    stats_df: DataFrame | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[LiteralValue]:
    """Compact the partitions that have more than twice their target number of files.

    Partitions that need several files are range-partitioned by ``order_by``, so that filters on
    those columns can skip most files. Pass ``stats_df`` to avoid recomputing partition statistics.
    Returns the value of the first partition column for each compacted partition.
    """
    partition_cols = table.partition_by
    partition_key = to_json(struct(*partition_cols))
    stats_df = partition_statistics(table) if stats_df is None else stats_df
    partitions = collect_bounded(
        stats_df.withColumn("partition_key", partition_key), "partitions"
    )
    compaction_plan = {
        row.partition_key: target_files
        for row, target_files in zip(
            partitions, _target_file_counts(partitions, target_file_bytes), strict=True
        )
        if row.files > 2 * target_files
    }
    compacted_dfs = []
    if single_file_keys := [
        key for key, target_files in compaction_plan.items() if target_files == 1
    ]:
        compacted_dfs.append(
            table.read()
            .where(partition_key.isin(single_file_keys))
            .repartition(len(single_file_keys), *partition_cols)
        )
    if multi_file_keys := [
        key for key, target_files in compaction_plan.items() if target_files > 1
    ]:
        num_files = sum(compaction_plan[key] for key in multi_file_keys)
        compacted_dfs.append(
            _repartition_by_range(
                table.read().where(partition_key.isin(multi_file_keys)),
                num_files,
                [*partition_cols, *order_by],
            )
        )
    if compacted_dfs:
        sorted_table = table.warehouse.table(table.short_name, partition_cols, order_by)
        sorted_table.replace_partitions(union_all(compacted_dfs), shuffle=False)
    return [
        row[partition_cols[0]]
        for row in partitions
        if row.partition_key in compaction_plan
    ]

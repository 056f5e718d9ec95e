"""Global ranks and running totals without a single-partition window.

Rows are range-partitioned and sorted. Each partition computes its own running total, offset by the
sum of the preceding partitions. Only the per-partition totals are collected to the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tripline.operators.frames import checkpoint, collect_bounded

_MAX_RANGES = 10_000_000
# monotonically_increasing_id() stores the row index in this many low bits and the partition ID above them.
ROW_BITS = 33


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column
) -> tuple[DataFrame, list[int]]:
    """Sort and checkpoint ``df`` with ``_amount`` and ``_place``, and return it with each partition's offset."""
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_amount": amount.cast("long"), "_place": monotonically_increasing_id()}
        )
    )
    totals_df = sorted_df.groupBy(shiftright("_place", ROW_BITS)).agg(F.sum("_amount"))
    totals = dict(collect_bounded(totals_df, "ranges", _MAX_RANGES))
    return sorted_df, list(
        itertools.accumulate(
            (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
        )
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based row number in the given order. Tied rows get consecutive numbers."""
    sorted_df, offsets = _range_partition_with_offsets(df, order_by, lit(1))
    offset = from_json(lit(str(offsets)), "array<long>")[
        shiftright("_place", ROW_BITS).cast("int")
    ]
    return sorted_df.withColumn(
        output_column, offset + col("_place") % (1 << ROW_BITS) + 1
    ).drop("_amount", "_place")


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount_column: str,
    output_column: str,
) -> DataFrame:
    """Add the sum of the integer ``amount_column`` over all preceding rows. Nulls count as 0."""
    sorted_df, offsets = _range_partition_with_offsets(
        df, order_by, coalesce(amount_column, lit(0))
    )

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = None
        for batch in filter(len, batches):
            if running_total is None:
                running_total = offsets[batch["_place"][0].as_py() >> ROW_BITS]
            amounts = batch["_amount"].to_numpy()
            inclusive_sums = running_total + np.cumsum(amounts)
            running_total = inclusive_sums[-1]
            column_index = batch.schema.get_field_index("_amount")
            yield batch.set_column(
                column_index,
                batch.schema.field(column_index),
                pa.array(inclusive_sums - amounts),
            )

    return (
        sorted_df.mapInArrow(accumulate, sorted_df.schema)
        .withColumn(output_column, col("_amount"))
        .drop("_amount", "_place")
    )

"""Detect and repair inconsistencies caused by loading tables without a shared transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripline.functions.numbers import to_text
from tripline.functions.sql_text import is_in_sql, literal
from tripline.operators.frames import checkpoint, collect_bounded
from tripline.operators.multisets import (
    count_copies,
    reconcile,
    repeat_rows,
    repetition_factors,
)
from tripline.plans.lake import Lake
from tripline.plans.models import MODEL_NAMES, staging_rows
from tripline.sources.months import MONTH_FILE
from tripline.storage.warehouse import Table


def reconcile_layers(bronze: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile bronze with the raw table per load month, comparing row contents as well as counts."""
    common_columns = [*MODEL_NAMES.values(), "load_month"]
    typed_raw = staging_rows(raw, keep=["load_month"]).withColumn(
        "store_and_fwd_flag", to_text("store_and_fwd_flag")
    )
    return reconcile(
        bronze.select(*common_columns),
        typed_raw.select(*common_columns),
        ["load_month"],
    ).selectExpr(
        "load_month",
        "left_rows AS bronze_rows",
        "right_rows AS raw_table_rows",
        "only_left AS only_in_bronze",
        "only_right AS only_in_raw_table",
        "IF(only_left = 0 AND only_right = 0, 'match', 'mismatch') AS status",
    )


def record_reconciliation(lake: Lake) -> DataFrame:
    """Reconcile the bronze and raw tables across all loads, then write and return the result."""
    lake.reconciliation.replace(
        reconcile_layers(lake.read_bronze(), lake.read_raw_table())
    )
    return lake.reconciliation.read()


def deduplicate_loads(table: Table) -> DataFrame:
    """Deduplicate months that retries appended more than once.

    A month is considered loaded k times when every distinct row's count is a multiple of k.
    Dividing the counts by k preserves duplicates present in the source file. Other months are
    unchanged, as are rows from drop-folder files, which are never appended. Returns each month's
    ``stored_rows``, ``distinct_rows`` and ``times_loaded`` before the repair.
    """
    appended_rows = (
        table.read().where(col("load_source") == MONTH_FILE).drop("load_source")
    )
    stats = checkpoint(
        repetition_factors(appended_rows, "load_month").withColumnRenamed(
            "factor", "times_loaded"
        )
    )
    duplicate_loads = dict(
        collect_bounded(
            stats.where("times_loaded > 1").select("load_month", "times_loaded"),
            "months",
        )
    )
    if duplicate_loads:
        factors_sql = ", ".join(
            f"{literal(month)}, {load_count}"
            for month, load_count in duplicate_loads.items()
        )
        row_counts = count_copies(
            appended_rows.where(is_in_sql("load_month", duplicate_loads))
        )
        table.replace_partitions(
            repeat_rows(
                row_counts.withColumn(
                    "copies", expr(f"copies div map({factors_sql})[load_month]")
                )
            )
        )
    return stats

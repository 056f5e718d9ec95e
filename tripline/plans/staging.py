"""Publish and maintain staging: full refresh, view, incremental load, upsert, quarantine and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripline.functions.keys import surrogate_key
from tripline.functions.sql_text import literal
from tripline.operators import checks
from tripline.operators.frames import distinct_values, create_local_df
from tripline.operators.joins import lookup_join
from tripline.operators.multisets import best_per_key, subtract_rows
from tripline.plans.models import ID_COLUMNS, ROW_CHECKS, STAGING_SELECT, staging_rows
from tripline.storage.warehouse import Table, Warehouse
from tripline.storage.writing import WriteResult

# For each id, keep the row that sorts highest on these columns, so the latest load takes precedence.
DEDUP_ORDER = (
    "load_month",
    "dropoff_datetime",
    "passenger_count",
    "store_and_fwd_flag",
)


def store_staging(
    staging: Table, raw: DataFrame, keep: Sequence[str] = (), tally: Sequence[str] = ()
) -> WriteResult:
    """Rebuild staging, retaining the raw columns in ``keep`` and counting matches for each ``tally`` condition.

    Ids are hashed after repartitioning by date because the hashes do not compress and would
    double the shuffle size.
    """
    rows_without_id = staging_rows(raw, keep=[*keep, *ID_COLUMNS]).drop("id")

    def with_id(df: DataFrame) -> DataFrame:
        return df.select(surrogate_key(*ID_COLUMNS).alias("id"), "*").drop(*ID_COLUMNS)

    return staging.rebuild(rows_without_id, finish=with_id, tally=tally)


def publish_staging_view(
    warehouse: Warehouse, raw_table: Table, name: str = "staging_view"
) -> str:
    """Publish staging as a view so new loads are visible immediately, and return its qualified name."""
    raw_table.register()
    return warehouse.publish_view(
        name, f"SELECT {', '.join(STAGING_SELECT)} FROM {raw_table.name}"
    )


def read_slice(
    staging: Table, vendor_id: int, start_date: date, end_date: date
) -> DataFrame:
    """Read one vendor's trips over an inclusive date range, using partition pruning."""
    return staging.read().where(
        f"pickup_date BETWEEN {literal(start_date)} AND {literal(end_date)} AND vendor_id = {literal(vendor_id)}"
    )


def _load_day_index(staging: Table) -> Table:
    """Return the index of date partitions that may contain each load's rows, used to avoid full scans."""
    return staging.warehouse.table(f"{staging.short_name}_days")


def _rebuild_day_index(staging: Table) -> None:
    _load_day_index(staging).replace(
        staging.scan().select("load_month", "pickup_date").distinct().coalesce(1)
    )


def refresh_staging(staging: Table, raw: DataFrame) -> int:
    """Fully refresh a staging table maintained by :func:`add_load`, retaining ``load_month``."""
    write_result = store_staging(staging, raw, keep=["load_month"])
    _rebuild_day_index(staging)
    return write_result.rows


def add_load(staging: Table, raw: DataFrame, load_month: str) -> list[date | None]:
    """Merge one load of ``raw`` into staging, reading only the affected partitions, and return their dates.

    Existing rows from the same load are replaced, so the operation is idempotent and the table
    always matches a full refresh.
    """
    load_filter = f"load_month = {literal(load_month)}"
    new_rows = staging_rows(raw.where(load_filter), keep=["load_month"])
    new_days = distinct_values(new_rows, "pickup_date")
    day_index = _load_day_index(staging)
    if not staging.exists():
        refresh_staging(staging, raw.where(load_filter))
        return new_days
    if not day_index.exists():
        _rebuild_day_index(staging)

    indexed_days = distinct_values(day_index.read().where(load_filter), "pickup_date")
    # Update the index first so it covers every partition even if the job fails partway through.
    if new_entries := [(load_month, day) for day in set(new_days) - set(indexed_days)]:
        day_index.append(
            create_local_df(
                staging.spark, new_entries, "load_month string, pickup_date date"
            ).coalesce(1)
        )

    def find_days_with_load(days: Sequence[date | None]) -> list[date | None]:
        return (
            distinct_values(
                staging.read_partitions(days).where(load_filter), "pickup_date"
            )
            if days
            else []
        )

    stale_days = find_days_with_load(list(set(indexed_days) - set(new_days)))
    staging.replace_partitions(
        staging.read_partitions(new_days + stale_days)
        .where(f"NOT {load_filter}")
        .unionByName(new_rows)
    )
    # Partitions containing only rows from an earlier version of this load were not overwritten above.
    for day in find_days_with_load(stale_days):
        staging.empty_partition(day)
    return new_days + stale_days


def upsert_rows(table: Table, changes: DataFrame, key_columns: list[str]) -> int:
    """Upsert ``changes``, replacing all existing rows with a matching key and inserting rows with new keys.

    The table's partition column must be part of the key. Only partitions with changes are rewritten.
    """
    (partition_column,) = table.partition_by
    if partition_column not in key_columns:
        raise ValueError(
            f"the key must include the partition column {partition_column}"
        )
    existing_rows = table.read_partitions(distinct_values(changes, partition_column))
    unchanged_rows = lookup_join(
        existing_rows, changes.select(*key_columns).distinct(), key_columns, "left_anti"
    )
    return table.replace_partitions(unchanged_rows.unionByName(changes), shuffle=False)


def with_failure_reasons(staging: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the declared checks each row fails, or null if it passes them all."""
    duplicate_ids = (
        checks.unique("id").violations(staging).selectExpr("id", "TRUE AS is_shared")
    )
    row_checks = {**ROW_CHECKS, "shared_id": checks.RowCheck("is_shared")}
    return checks.with_reasons(
        lookup_join(staging, duplicate_ids, ["id"]), row_checks
    ).drop("is_shared")


def quarantine(staging: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Split staging into valid rows and quarantined rows with failure reasons. No rows are dropped.

    Both sets are written in one pass as partitions of the ``judged_trips`` table, so a rerun
    replaces them together. They are published as the views ``accepted_trips`` and
    ``quarantined_trips``, and returned in that order.
    """
    table = warehouse.table("judged_trips", partition_by=["target"])
    target = expr("IF(reasons IS NULL, 'accepted', 'quarantine')")
    table.replace(
        with_failure_reasons(staging).withColumn("target", target), shuffle=False
    )

    def publish_partition_view(
        name: str, target: str, excluded_columns: str
    ) -> DataFrame:
        query = f"SELECT * EXCEPT ({excluded_columns}) FROM {table.name} WHERE target = {literal(target)}"
        return warehouse.spark.table(warehouse.publish_view(name, query))

    return (
        publish_partition_view(
            "accepted_trips", "accepted", excluded_columns="reasons, target"
        ),
        publish_partition_view(
            "quarantined_trips", "quarantine", excluded_columns="target"
        ),
    )


def deduplicate(
    staging: DataFrame, deduplicated_table: Table, duplicates_table: Table
) -> None:
    """Write one row per id with its ``copies`` count, and write the removed duplicates to a separate table."""
    deduplicated_table.replace(best_per_key(staging, "id", DEDUP_ORDER))
    retained_rows = (
        deduplicated_table.read().where("copies > 1").select(*staging.columns)
    )
    duplicate_id_rows = lookup_join(
        staging, retained_rows.select("id"), ["id"], "left_semi"
    )
    duplicates_table.replace(subtract_rows(duplicate_id_rows, retained_rows))

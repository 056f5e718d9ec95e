"""Reports that depend only on the raw table, materialized in the same warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tripline.operators.profiling import profile_columns
from tripline.plans import audits, marts, monitoring
from tripline.storage.warehouse import Warehouse

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "total_fare": marts.total_fare,
    "daily_vendor_totals": marts.daily_vendor_totals,
    "vendor_month_rollup": marts.vendor_month_rollup,
    "hourly_demand": marts.hourly_demand,
    "peak_concurrent_trips": marts.peak_concurrent_trips,
    "vendor_feed_gaps": monitoring.vendor_feed_gaps,
    "late_arrivals": monitoring.late_arrivals,
    "fare_drift": monitoring.fare_drift,
    "faults_by_load": monitoring.faults_by_load,
    "column_profile": profile_columns,
    "fare_reversals": audits.fare_reversals,
    "plausible_fares": audits.plausible_fares,
    "crowded_ids": audits.crowded_ids,
    "unusual_trips": audits.rank_anomalies,
}


def store_reports(
    warehouse: Warehouse, raw: DataFrame, names: Iterable[str] = REPORTS
) -> dict[str, int]:
    """Overwrite each named report's table and return the row counts by report name."""
    names = list(dict.fromkeys(names))
    if unknown_names := [name for name in names if name not in REPORTS]:
        raise ValueError(f"unknown reports {unknown_names}; known are {list(REPORTS)}")
    return {name: warehouse.table(name).replace(REPORTS[name](raw)) for name in names}

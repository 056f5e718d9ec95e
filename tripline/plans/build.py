"""The daily build: raw table to staging to the mart, validating each layer as it is written.

Row check failures are counted during a layer's write. The staging table is therefore read twice:
once for all value checks combined, and once to build the mart.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from tripline.functions.sql_text import literal
from tripline.operators.checks import (
    EVERY_ROW,
    Check,
    RowCheck,
    TableCheck,
    ValueCheck,
    check_report,
    count_failures,
    with_status,
)
from tripline.operators.frames import checkpoint, create_local_df, union_all
from tripline.plans.lake import Lake
from tripline.plans.models import (
    DECLARED_CHECKS,
    filter_vendors_with_passengers,
    passengers_by_vendor,
    staging_rows,
    vendor_totals,
)
from tripline.plans.staging import store_staging
from tripline.session import job_settings, using_settings
from tripline.storage.warehouse import SnapshotState

Suites = Mapping[str, Mapping[str, Check]]

_RESULT_SCHEMA = "model string, check_name string, rows_checked bigint, failures bigint, status string"
_COPY_SCHEMA = (
    "model string, copy_no int, is_current boolean, row_count bigint, passengers bigint"
)


@dataclass(frozen=True)
class LayerResult:
    """A layer's row count, plus failures and rows checked per check; all empty if the layer was skipped."""

    layer: str
    row_count: int | None = None
    failures: Mapping[str, int] = field(default_factory=dict)
    rows_checked: Mapping[str, int] = field(default_factory=dict)

    @property
    def status(self) -> str:
        """``skipped``, ``failed`` or ``passed``."""
        if self.row_count is None:
            return "skipped"
        return "failed" if any(self.failures.values()) else "passed"


@dataclass(frozen=True)
class BuildResult:
    """Layer results in build order, plus snapshot states if the build ran snapshot expiration."""

    layers: tuple[LayerResult, ...]
    copies: tuple[SnapshotState, ...] = ()

    @property
    def failed_checks(self) -> list[str]:
        """The checks that found violations, as ``layer.check``."""
        return [
            f"{layer.layer}.{name}"
            for layer in self.layers
            for name, n in layer.failures.items()
            if n
        ]

    @property
    def failed(self) -> bool:
        """Whether any check found a violation."""
        return bool(self.failed_checks)


def with_extra_checks(extra: Suites | None, built_in: bool = True) -> Suites:
    """Merge each model's user-defined checks with the built-in checks, unless those are disabled."""
    extra = extra or {}
    if unknown := extra.keys() - DECLARED_CHECKS.keys():
        raise ValueError(
            f"checks for unknown models {sorted(unknown)}; known are {list(DECLARED_CHECKS)}"
        )
    return {
        model: {**(suite if built_in else {}), **extra.get(model, {})}
        for model, suite in DECLARED_CHECKS.items()
    }


def validate_models(raw: DataFrame, extra_checks: Suites | None = None) -> DataFrame:
    """Run every check on the source and its downstream models without writing any tables.

    One pass computes the mart's vendor totals and counts invalid rows in the source and staging.
    Value checks require a second pass.
    """
    suites = with_extra_checks(extra_checks)
    row_checks = [
        (model, name, expr(check.fault))
        for model in ("src", "staging")
        for name, check in suites[model].items()
        if isinstance(check, RowCheck)
    ]
    src_flags, staging_flags = (
        {
            f"fault_{i}": condition
            for i, (model, _, condition) in enumerate(row_checks)
            if model == layer
        }
        for layer in ("src", "staging")
    )
    flagged = staging_rows(
        raw.withColumns(src_flags), keep=list(src_flags)
    ).withColumns(staging_flags)
    totals = checkpoint(
        vendor_totals(
            flagged,
            also=[count_if(col).alias(col) for col in src_flags | staging_flags],
        )
    )
    count_structs = ", ".join(
        f"({literal(model)}, {literal(name)}, coalesce(sum(fault_{i}), 0))"
        for i, (model, name, _) in enumerate(row_checks)
    )
    failure_counts = totals.selectExpr(
        f"inline(array({count_structs})) AS (model, check_name, failures)"
    )

    evaluated_checks = {(model, name) for model, name, _ in row_checks}
    remaining_suites = {
        model: {
            name: check
            for name, check in suite.items()
            if (model, name) not in evaluated_checks
        }
        for model, suite in suites.items()
    }
    mart = filter_vendors_with_passengers(totals.drop(*src_flags, *staging_flags))
    report = check_report(
        {"src": raw, "staging": staging_rows(raw), "mart": mart}, remaining_suites
    )
    return with_status(failure_counts).unionByName(report)


def _metric_conditions(suite: Mapping[str, Check]) -> list[str]:
    """Return the row-level predicates to count: all rows, each check's scope, and its failure condition if any."""
    failure_conditions = (
        check.fault for check in suite.values() if not isinstance(check, TableCheck)
    )
    return list(
        dict.fromkeys(
            [
                EVERY_ROW.fault,
                *(check.scope for check in suite.values()),
                *failure_conditions,
            ]
        )
    )


def _store(
    lake: Lake, layer: str, df: DataFrame, conditions: list[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Build a layer from the previous one, counting ``conditions`` during the write. The source is not written."""
    if layer == "staging":
        metrics = store_staging(lake.staging, df, tally=conditions).tallies
        return lake.staging.scan(), metrics
    if layer == "mart":
        metrics = lake.mart.rebuild(passengers_by_vendor(df), tally=conditions).tallies
        return lake.mart.read(), metrics
    return df, {}


def _validate_layer(
    layer: str, df: DataFrame, suite: Mapping[str, Check], metrics: Mapping[str, int]
) -> LayerResult:
    """Validate a layer, scanning it only for results that its write ``metrics`` do not determine."""

    def requires_scan(check: Check) -> bool:
        if isinstance(check, ValueCheck):
            return metrics.get(check.fault, check.least) >= check.least
        return isinstance(check, TableCheck)

    pending = {
        condition: RowCheck(condition)
        for condition in _metric_conditions(suite)
        if condition not in metrics
    }
    pending |= {
        f"failures of {name}": check
        for name, check in suite.items()
        if requires_scan(check)
    }
    with using_settings(df.sparkSession, job_settings(df.sparkSession)):
        counts = {**metrics, **dict(count_failures(df, pending).collect())}
    failures = {
        name: (
            counts[check.fault]
            if isinstance(check, RowCheck)
            else counts.get(f"failures of {name}", 0)
        )
        for name, check in suite.items()
    }
    rows_checked = {name: counts[check.scope] for name, check in suite.items()}
    return LayerResult(layer, counts[EVERY_ROW.fault], failures, rows_checked)


def expire_models(lake: Lake, keep_copies: int) -> list[SnapshotState]:
    """Expire all but the latest snapshots of the tables that each build replaces; see :meth:`Table.expire`."""
    return [
        state
        for table in (lake.staging, lake.mart, lake.check_results)
        for state in table.expire(keep_copies)
    ]


def list_model_snapshots(lake: Lake) -> DataFrame:
    """List each ``model`` snapshot with its ``copy_no``, ``is_current`` flag, row count and passenger total."""
    models = {
        "staging": (lake.staging, "passenger_count"),
        "mart": (lake.mart, "total_passengers"),
    }
    summaries = [
        table.read_copy(snapshot_id).selectExpr(
            f"'{model}' AS model",
            f"{snapshot_id} AS copy_no",
            f"{literal(i == 0)} AS is_current",
            "count(*) AS row_count",
            f"sum({passenger_col}) AS passengers",
        )
        for model, (table, passenger_col) in models.items()
        for i, snapshot_id in enumerate(table.copies.complete())
    ]
    return union_all([create_local_df(lake.spark, [], _COPY_SCHEMA), *summaries])


def build_models(
    lake: Lake,
    source: str | DataFrame | None = None,
    gate: bool = True,
    extra_checks: Suites | None = None,
    built_in_checks: bool = True,
    keep_copies: int | None = None,
) -> BuildResult:
    """Run a full refresh of staging and the mart, and record every check's result in the lake.

    ``source`` is a table name or a DataFrame and defaults to the lake's raw table; it is not
    copied. With ``gate``, a failed check blocks downstream layers, which keep their existing
    data. Without it, failures are only reported. If a write fails, ``ReplaceFailed`` identifies the
    table, and that table and downstream layers also keep their existing data. ``keep_copies`` runs
    :func:`expire_models` after the build; retaining two snapshots lets reads started before the build finish.
    """
    if keep_copies is not None and keep_copies < 1:
        raise ValueError(f"at least the current copy must be kept, not {keep_copies}")
    if source is None:
        source = lake.read_raw_table()
    df = lake.spark.table(source) if isinstance(source, str) else source
    suites = with_extra_checks(extra_checks, built_in_checks)

    layers: list[LayerResult] = []
    for layer, suite in suites.items():
        if gate and any(upstream.status != "passed" for upstream in layers):
            layers.append(LayerResult(layer))
            continue
        df, metrics = _store(lake, layer, df, _metric_conditions(suite))
        layers.append(_validate_layer(layer, df, suite, metrics))

    statuses = {None: "skipped", 0: "pass"}
    results = [
        (
            layer.layer,
            name,
            layer.rows_checked.get(name),
            failures,
            statuses.get(failures, "fail"),
        )
        for layer in layers
        for name in suites[layer.layer]
        for failures in [layer.failures.get(name)]
    ]
    lake.check_results.replace(
        create_local_df(lake.spark, results, _RESULT_SCHEMA).coalesce(1)
    )
    return BuildResult(
        tuple(layers), tuple(expire_models(lake, keep_copies) if keep_copies else ())
    )

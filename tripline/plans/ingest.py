"""Ingestion of monthly CSV files into raw Parquet, bronze and the raw table.

The CSV is parsed once into raw Parquet, and both tables are loaded from there without a shuffle. Malformed
lines are counted per month in the same pass, so a bad file does not affect the others.
The three writes are not transactional. Instead, each overwrites its month's partition, and a month is logged
as loaded only after the last write, so steps are idempotent and runs can be repeated or resumed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tripline.functions.numbers import is_non_int64_number, to_strict_integer
from tripline.functions.sql_text import is_in_sql, literal
from tripline.operators.frames import collect_bounded, distinct_values, create_local_df
from tripline.plans.lake import Lake
from tripline.plans.models import MODEL_NAMES, STRICT_COLUMNS, bronze_rows, raw_rows
from tripline.plans.retries import Retries
from tripline.sources.landing import Landing, stored_name
from tripline.sources.months import LOAD_COLUMNS, Month, filter_month_files, month_range
from tripline.storage import files
from tripline.storage.raw_files import RawFileStore
from tripline.storage.warehouse import SchemaMismatch, Table

_LOAD_SCHEMA = (
    "load_month string, status string, rows_read bigint, rows_added bigint, reason string, "
    "raw_location string, bronze_location string, raw_table_location string, delivery string"
)
_LOG_SCHEMA = f"run_no int, {_LOAD_SCHEMA}"
_FAILURE_SCHEMA = (
    "run_no int, load_month string, step string, attempt int, error string"
)
# Internal status of a month that is still in progress; never reported.
_OPEN = "open"


@dataclass(frozen=True)
class MonthLoad:
    """One month's load result: ``loaded``, ``missing``, or ``failed``, ``exhausted`` or ``kept`` with a ``reason``.

    ``failed`` means the data is invalid, and ``exhausted`` that storage or cluster errors used up all retries.
    ``kept`` means the input has no rows, so an earlier load was retained. ``rows_added`` counts the rows written to each
    of bronze and the raw table. A location is set once that layer is written. ``delivery`` is the input's fingerprint.
    """

    load_month: str
    status: str
    rows_read: int = 0
    rows_added: int = 0
    reason: str | None = None
    raw_location: str | None = None
    bronze_location: str | None = None
    raw_table_location: str | None = None
    delivery: str | None = None


def _loads_to_df(lake: Lake, loads: Iterable[MonthLoad]) -> DataFrame:
    return create_local_df(lake.spark, map(astuple, loads), _LOAD_SCHEMA)


def _find_invalid_integer_months(text_df: DataFrame) -> dict[str, str]:
    """Return an error message for each month with fractional or out-of-range numbers in a strict column."""
    # These columns have low cardinality, so parse each distinct combination once instead of every row.
    value_counts_df = text_df.groupBy("load_month", *STRICT_COLUMNS).count()
    invalid_counts_df = value_counts_df.groupBy("load_month").agg(
        *(
            F.sum(when(is_non_int64_number(name), col("count"))).alias(name)
            for name in STRICT_COLUMNS
        )
    )
    return {
        row.load_month: "; ".join(
            f"{row[name]} values of {name} are no whole 64-bit numbers"
            for name in STRICT_COLUMNS
            if row[name]
        )
        for row in collect_bounded(invalid_counts_df, "months")
        if any(row[name] for name in STRICT_COLUMNS)
    }


class _IngestBatch:
    """Loads a batch of months into each layer. Steps skip completed work, so they are safe to retry."""

    def __init__(
        self, lake: Lake, landing: Landing, strict: bool, loads: dict[Month, MonthLoad]
    ):
        self.lake = lake
        self.landing = landing
        self.strict = strict
        self.loads = loads
        self.columns: dict[Month, tuple[str, ...]] = {}

    def ingest(self, months: Sequence[Month]) -> None:
        """Write raw Parquet, then write bronze for the months that pass validation."""
        for group in self._awaiting("raw_location", months):
            self._land(group)
        for group in self._awaiting("bronze_location", months):
            for label, reason in self._refusals(group).items():
                self.update(Month.parse(label), status="failed", reason=reason)
        for group in self._awaiting("bronze_location", months):
            self._write(
                self.lake.bronze,
                bronze_rows(self._cells(group), LOAD_COLUMNS),
                group,
                "bronze_location",
            )

    def load(self, months: Sequence[Month]) -> None:
        """Load the ingested months from raw Parquet into the raw table."""
        for group in self._awaiting("raw_table_location", months):
            raw_df = raw_rows(self._cells(group), LOAD_COLUMNS, self.lake.column_types)
            self._write(self.lake.raw_table, raw_df, group, "raw_table_location")
            for month in group:
                self.update(
                    month, status="loaded", rows_added=self.loads[month].rows_read
                )

    def update(self, month: Month, **changes: str | int) -> None:
        """Update a month's load state."""
        self.loads[month] = replace(self.loads[month], **changes)

    def _awaiting(
        self, location_field: str, months: Sequence[Month]
    ) -> list[list[Month]]:
        """Return the in-progress months not yet written to a layer, grouped by schema."""
        groups: dict[tuple[str, ...], list[Month]] = {}
        for month in months:
            load = self.loads[month]
            if load.status != _OPEN or getattr(load, location_field):
                continue
            if not load.raw_location:
                self.columns[month] = tuple(
                    map(stored_name, self.landing.header(month) or ())
                )
            elif month not in self.columns:
                self.columns[month] = tuple(
                    self.lake.raw_files.read_month(month).drop("load_month").columns
                )
            groups.setdefault(self.columns[month], []).append(month)
        return list(groups.values())

    def _cells(self, months: Sequence[Month]) -> DataFrame:
        return self.lake.raw_files.read(self.columns[months[0]], months)

    def _land(self, months: Sequence[Month]) -> None:
        """Parse months that share a header in one job, and commit raw Parquet for those with no malformed lines."""
        columns = self.columns[months[0]]
        raw_files = self.lake.raw_files
        if len(set(map(str.lower, columns))) < len(columns):
            parse_results = dict.fromkeys(
                months, (0, "the header names a column twice")
            )
        elif not columns:
            parse_results = dict.fromkeys(months, (0, None))
        else:
            with raw_files.trial() as temp_store:
                parse_results = _write_with_error_counts(
                    self.landing.judge(*months), temp_store, months
                )
                valid_months = [
                    month
                    for month, (row_count, error) in parse_results.items()
                    if row_count and not error
                ]
                raw_files.adopt(temp_store, valid_months, columns)

        for month, (row_count, error) in parse_results.items():
            if error:
                self.update(month, status="failed", reason=error)
            elif row_count:
                self.update(
                    month, rows_read=row_count, raw_location=raw_files.path(month)
                )
            elif files.has_data_files(self.lake.spark, raw_files.path(month)):
                self.update(
                    month,
                    status="kept",
                    reason="no rows were delivered, so the earlier load stays",
                )
            else:
                self.update(month, status="missing")

    def _refusals(self, months: Sequence[Month]) -> dict[str, str]:
        """Return rejection reasons for landed months that share a header. Runs before either table is written."""
        text_df = self._cells(months)
        labels = [month.label for month in months]
        if missing_columns := [
            name for name in MODEL_NAMES if name not in map(str.lower, text_df.columns)
        ]:
            return dict.fromkeys(labels, f"no column {', '.join(missing_columns)}")
        try:
            self.lake.check_types(text_df)
        except SchemaMismatch as exc:
            return dict.fromkeys(labels, str(exc))
        return _find_invalid_integer_months(text_df) if self.strict else {}

    def _write(
        self, table: Table, df: DataFrame, months: Sequence[Month], location_field: str
    ) -> None:
        rows_expected = sum(self.loads[month].rows_read for month in months)
        if (
            rows_written := table.replace_partitions(table.widen_for(df), shuffle=False)
        ) != rows_expected:
            raise RuntimeError(
                f"read {rows_expected} rows but wrote {rows_written} to {table.name}"
            )
        changes = {location_field: table.location}
        for month in months:
            self.update(month, **changes)


def _write_with_error_counts(
    parsed_df: DataFrame, target: RawFileStore, months: Sequence[Month]
) -> dict[Month, tuple[int, str | None]]:
    """Write parsed lines and return each month's row count and first parse error, if any."""

    def build_month_metrics(month: Month) -> Column:
        month_filter = f"load_month = {literal(month.label)}"
        error_sql = f"IF(fault IS NOT NULL AND {month_filter}, fault, NULL)"
        message_sql = f"min({error_sql}).message || IF(count({error_sql}) > 1, ' (1 of ' || count({error_sql}) || ' faulty lines)', '')"
        return expr(f"array(string(count_if({month_filter})), {message_sql})").alias(
            month.label
        )

    observation = Observation()
    target.write(
        parsed_df.observe(observation, *map(build_month_metrics, months)).drop("fault")
    )
    return {
        Month.parse(label): (int(row_count), error)
        for label, (row_count, error) in observation.get.items()
    }


def _run_ingest_steps(batch: _IngestBatch, retries: Retries, run_no: int) -> None:
    """Run the ingest and load steps with retries, and log every failure and each month's result."""
    lake, failures = batch.lake, []
    for name, step in (("ingest", batch.ingest), ("load", batch.load)):
        for failure in retries.run(
            step, [month for month, load in batch.loads.items() if load.status == _OPEN]
        ):
            failures.append(
                (
                    run_no,
                    failure.month and failure.month.label,
                    name,
                    failure.attempt,
                    failure.error,
                )
            )
            if retries.gives_up_after(failure):
                batch.update(
                    failure.month,
                    status="exhausted",
                    reason=f"{name} failed: {failure.error}",
                )
    if failures:
        lake.failure_log.append(
            create_local_df(lake.spark, failures, _FAILURE_SCHEMA).coalesce(1)
        )
    lake.load_log.append(
        _loads_to_df(lake, batch.loads.values())
        .selectExpr(f"{run_no} AS run_no", "*")
        .coalesce(1)
    )


def latest_loads(lake: Lake) -> DataFrame:
    """Return the latest log entry for each month, including its ``run_no``."""
    log_df = lake.load_log.read(if_absent=_LOG_SCHEMA)
    return (
        log_df.groupBy("load_month")
        .agg(expr("max_by(struct(*), run_no) AS entry"))
        .select("entry.*")
    )


def logged_failures(lake: Lake) -> DataFrame:
    """Return every storage or cluster failure, with its ``run_no``, ``load_month``, ``step`` and ``attempt``."""
    return lake.failure_log.read(if_absent=_FAILURE_SCHEMA)


def _read_log(lake: Lake) -> tuple[dict[Month, MonthLoad], int]:
    """Return each month's latest load result and the latest run number."""
    entries = (
        collect_bounded(latest_loads(lake), "logged months")
        if lake.load_log.exists()
        else []
    )
    loads = {Month.parse(entry.load_month): MonthLoad(*entry[1:]) for entry in entries}
    return loads, max((entry.run_no for entry in entries), default=0)


def unloaded_months(lake: Lake) -> list[MonthLoad]:
    """Return the months whose latest status is not ``loaded``, in month order."""
    return [
        load
        for _, load in sorted(_read_log(lake)[0].items())
        if load.status != "loaded"
    ]


def _get_resume_state(
    month: Month, fingerprint: str | None, previous_load: MonthLoad | None
) -> MonthLoad:
    """Return a month's logged state if it can be reused for this input, or a fresh state otherwise."""
    if (
        previous_load
        and previous_load.status == "loaded"
        and previous_load.delivery == fingerprint
    ):
        return previous_load
    if (
        previous_load
        and previous_load.status == "exhausted"
        and fingerprint in (previous_load.delivery, None)
    ):
        return replace(previous_load, status=_OPEN, reason=None)
    return MonthLoad(month.label, _OPEN, delivery=fingerprint)


def ingest_months(
    lake: Lake,
    landing: Landing,
    months: Iterable[Month],
    strict: bool = True,
    resume: bool = False,
    months_per_step: int = 12,
    retries: Retries = Retries(),
) -> list[MonthLoad]:
    """Ingest months in batches, several per Spark job, and return their results in month order.

    New columns are added to the raw table's schema, and columns a month lacks are null. A month fails if a
    line is malformed, a required column is missing or a column's type conflicts with the tables,
    or, with ``strict``, if a vendor ID or passenger count is fractional or out of range. A failed month adds
    no rows to bronze or the raw table. Storage and cluster errors are retried, never treated as data
    errors. One month's failure does not block the others. ``resume`` skips work already logged as complete
    for the current input fingerprint. Progress is logged every ``months_per_step`` months.
    """
    previous_loads, last_run_no = _read_log(lake)
    loads = {
        month: _get_resume_state(
            month,
            landing.fingerprint(month),
            previous_loads.get(month) if resume else None,
        )
        for month in sorted(set(months))
    }
    for batch_months in batched(
        [month for month, load in loads.items() if load.status == _OPEN],
        months_per_step,
    ):
        batch = _IngestBatch(
            lake, landing, strict, {month: loads[month] for month in batch_months}
        )
        _run_ingest_steps(batch, retries, last_run_no + 1)
        loads |= batch.loads
    return list(loads.values())


def ingest_month(
    lake: Lake,
    landing: Landing,
    year: int | str,
    month: int | str,
    strict: bool = True,
    retries: Retries = Retries(),
) -> MonthLoad:
    """Ingest one month, overwriting any earlier load of it. The year and month are validated first."""
    return ingest_months(
        lake, landing, [Month.of(year, month)], strict, retries=retries
    )[0]


def backfill(
    lake: Lake,
    landing: Landing,
    start_month: Month,
    end_month: Month,
    strict: bool = True,
    reload: bool = False,
    months_per_step: int = 12,
    retries: Retries = Retries(),
) -> list[MonthLoad]:
    """Load an inclusive range of months, resuming where an earlier run stopped.

    Months that are already loaded from their current file are skipped unless ``reload`` is set.
    Progress is logged after each batch, so an interruption loses at most ``months_per_step`` months of progress.
    """
    return ingest_months(
        lake,
        landing,
        month_range(start_month, end_month),
        strict,
        not reload,
        months_per_step,
        retries,
    )


def load_report(lake: Lake) -> DataFrame:
    """Return each logged month's latest ``status`` and ``run_no``, with the actual totals in each layer."""
    totals_df = lake.layer_totals()
    count_columns = [
        name for name in totals_df.columns if name.endswith(("_rows", "_pickups"))
    ]
    status_df = latest_loads(lake).select("load_month", "status", "run_no")
    return status_df.join(totals_df, "load_month", "left").fillna(
        0, subset=count_columns
    )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Return each ``request_id`` with its requested ``load_month`` or a ``refusal`` code: bad_year or bad_month."""
    parsed_df = requests_df.select(
        "request_id",
        to_strict_integer("year_text").alias("year"),
        to_strict_integer("month_text").alias("month"),
    )
    validated_df = parsed_df.selectExpr(
        "*",
        """CASE WHEN year IS NULL THEN 'bad_year'
                WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'bad_month' END AS refusal""",
    )
    return validated_df.selectExpr(
        "request_id",
        "IF(refusal IS NULL, printf('%d-%02d', year, month), NULL) AS load_month",
        "refusal",
    )


def run_requests(lake: Lake, landing: Landing, requests_df: DataFrame) -> DataFrame:
    """Process load requests (``request_id``, ``year_text``, ``month_text``) and return the result of each.

    Each valid month is ingested once, even if it is requested multiple times. ``status`` is bad_year,
    bad_month, no_file, failed or loaded; ``rows_stored`` counts the month's rows in bronze.
    """
    validated_df = validate_requests(requests_df)
    available_df = create_local_df(
        lake.spark, [(month.label,) for month in landing.months()], "load_month string"
    )
    months_to_load = distinct_values(
        validated_df.join(available_df, "load_month", "left_semi"), "load_month"
    )
    loads_df = _loads_to_df(
        lake, ingest_months(lake, landing, map(Month.parse, months_to_load))
    )

    bronze_df = lake.read_bronze().where(is_in_sql("load_month", months_to_load))
    row_counts_df = bronze_df.groupBy("load_month").agg(expr("count(*) AS rows_stored"))
    results_df = loads_df.where("status != 'missing'").join(
        row_counts_df, "load_month", "left"
    )
    return validated_df.join(results_df, "load_month", "left").selectExpr(
        "request_id",
        "load_month",
        "coalesce(refusal, status, 'no_file') AS status",
        "rows_read",
        "IF(status = 'loaded', rows_stored, NULL) AS rows_stored",
    )


def land_feed(lake: Lake, feed_df: DataFrame) -> list[Month]:
    """Write a feed's monthly files to raw Parquet. The feed has string columns plus ``file_name`` and ``line_id``.

    Returns all months in the raw layer after the write.
    """
    lake.raw_files.write(filter_month_files(feed_df).drop("file_name", "line_id"))
    return lake.raw_files.months()


def append_raw_month(lake: Lake, month: Month) -> int:
    """Append one month of raw Parquet to the raw table. Not idempotent: appending again duplicates its rows.

    Raises ``SchemaMismatch`` and rejects the whole month if its columns or types differ from the table's.
    """
    return lake.raw_table.append(
        raw_rows(lake.raw_files.read_month(month), types=lake.column_types),
        shuffle=False,
    )


def replay_bronze(lake: Lake) -> int:
    """Rebuild all of bronze from the raw Parquet of monthly and drop zone files, without rereading the CSV.

    Invalid values never fail the load. If bronze has rows but there is no raw Parquet, the lake is
    inconsistent, so this raises ``FileNotFoundError`` and leaves bronze unchanged.
    """
    if (
        not files.has_data_files(lake.spark, lake.raw_files.location)
        and not lake.read_bronze().isEmpty()
    ):
        raise FileNotFoundError(
            f"{lake.raw_files.location} holds no load to rebuild bronze from"
        )
    return lake.bronze.replace(
        bronze_rows(lake.raw_files.read(list(MODEL_NAMES)), LOAD_COLUMNS), shuffle=False
    )

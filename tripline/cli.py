"""The pipeline's jobs as commands. Each prints its outcome as JSON lines and exits with 1 if it failed."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripline.errors import get_root_cause
from tripline.operators.declarations import parse_checks
from tripline.operators.frames import collect_bounded
from tripline.operators.rules import run_rules
from tripline.plans import ingest, monitoring
from tripline.plans.bronze import compact_bronze
from tripline.plans.build import Suites, build_models, validate_models, expire_models
from tripline.plans.drops import DropZone
from tripline.plans.file_copy import publish_copies
from tripline.plans.lake import Lake
from tripline.plans.reissues import replace_months
from tripline.plans.repair import record_reconciliation, deduplicate_loads
from tripline.plans.reports import REPORTS, store_reports
from tripline.plans.retries import Retries
from tripline.queries.catalog import named_queries
from tripline.session import start_session
from tripline.sources.landing import Landing
from tripline.sources.months import FILE_PREFIX, Month
from tripline.sources.text_files import read_lines
from tripline.storage.warehouse import ReplaceFailed, Warehouse
from tripline.streaming.arrivals import BATCH_BYTES
from tripline.streaming.file_copy import StreamingFileCopy
from tripline.streaming.inbox import INBOX_JOBS, TripInbox, start_inbox_jobs
from tripline.streaming.ingest import StreamingIngest
from tripline.streaming.monitoring import FreshnessWatch

Report = Iterable[Mapping[str, object]]
_FAILING_STATUSES = {
    "failed",
    "exhausted",
    "missing",
    "kept",
    "refused",
    "fail",
    "error",
    "invalid",
    "mismatch",
}


def _rows(frame: DataFrame) -> Report:
    return [row.asDict() for row in collect_bounded(frame, "rows to print")]


def _create_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(
        Warehouse(spark, options.namespace, options.warehouse), dict(options.types)
    )


def _read_source(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    rows = (
        spark.table(options.source)
        if options.source
        else _create_lake(spark, options).raw_table.scan()
    )
    return rows.drop("load_source")


def _create_landing(spark: SparkSession, options: argparse.Namespace) -> Landing:
    return Landing(
        spark, options.landing, options.prefix, multi_line=not options.single_line
    )


def _declared_checks(path: str) -> Suites:
    try:
        return parse_checks(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_stream_outcome(job: str, query: StreamingQuery) -> Mapping[str, object]:
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        return {"job": job, "status": "failed", "reason": get_root_cause(error)}
    return {"job": job, "status": "caught_up"}


def _create_retry_policy(options: argparse.Namespace) -> Retries:
    return Retries(options.retries, timedelta(seconds=options.retry_delay))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Ingest one month's CSV file, replacing an earlier load of it."""
    lake = _create_lake(spark, options)
    landing = _create_landing(spark, options)
    strict = not options.lenient
    return [
        asdict(
            ingest.ingest_month(
                lake,
                landing,
                options.year,
                options.month,
                strict,
                _create_retry_policy(options),
            )
        )
    ]


def _backfill(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Ingest an inclusive range of months, resuming where an earlier run stopped."""
    lake = _create_lake(spark, options)
    landing = _create_landing(spark, options)
    months = (options.first, options.last)
    strict = not options.lenient
    step = options.months_per_step
    return map(
        asdict,
        ingest.backfill(
            lake,
            landing,
            *months,
            strict,
            options.reload,
            step,
            _create_retry_policy(options),
        ),
    )


def _drops(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Ingest the new CSV files below a folder, whatever their columns, setting unreadable lines aside."""
    drops = DropZone(_create_lake(spark, options))
    drops.ingest_folder(options.files, multi_line=not options.single_line)
    return _rows(drops.report().orderBy("file_name"))


def _follow(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Ingest the month files that have arrived since the last run, and show every month's last outcome."""
    lake = _create_lake(spark, options)
    landing = _create_landing(spark, options)
    StreamingIngest(
        lake,
        landing,
        not options.lenient,
        _create_retry_policy(options),
        options.batch_bytes,
    ).catch_up()
    return _rows(
        ingest.latest_loads(lake)
        .select("load_month", "status", "rows_added", "reason")
        .orderBy("load_month")
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Bring streamed totals, checks and alerts up to date with the month files that have arrived."""
    warehouse = _create_lake(spark, options).warehouse
    inbox = TripInbox(warehouse, _create_landing(spark, options), options.batch_bytes)
    if (parsed := _get_stream_outcome("parsing", inbox.start()))["status"] == "failed":
        return [parsed]
    queries = start_inbox_jobs(inbox, options.jobs or INBOX_JOBS)
    report = [_get_stream_outcome(job, query) for job, query in queries.items()]
    if "freshness" in queries:
        alerts = FreshnessWatch(warehouse).check(options.as_of or datetime.now())
        report += _rows(
            alerts.withColumnRenamed("level", "status").orderBy("scope", "vendor_id")
        )
    return report


def _replay(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Rebuild bronze from raw Parquet."""
    return [{"bronze_rows": ingest.replay_bronze(_create_lake(spark, options))}]


def _build(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Rebuild staging and the mart, checking each layer."""
    lake = _create_lake(spark, options)
    source = _read_source(spark, options)
    gate = not options.report_only
    built_in = not options.only_declared
    result = build_models(lake, source, gate, options.checks, built_in, options.keep)
    layers = [
        {
            **asdict(layer),
            "status": (
                "reported"
                if options.report_only and layer.status == "failed"
                else layer.status
            ),
        }
        for layer in result.layers
    ]
    return layers + [state._asdict() for state in result.copies]


def _expire(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Take all but the newest copies of the built tables out of the catalog, and list the folders that can go."""
    return [
        state._asdict()
        for state in expire_models(_create_lake(spark, options), options.keep)
    ]


def _check(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Run the checks of the build, or those of a rule table, storing no table."""
    raw = _read_source(spark, options)
    if options.rules:
        return _rows(run_rules(raw, spark.read.parquet(options.rules)))
    return _rows(validate_models(raw, options.checks))


def _freshness(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Judge the age of the latest pickup."""
    return _rows(
        monitoring.source_freshness(
            _read_source(spark, options), [options.as_of or datetime.now()]
        )
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Store reports on the raw table as tables of the warehouse."""
    stored = store_reports(
        _create_lake(spark, options).warehouse,
        _read_source(spark, options),
        options.reports or REPORTS,
    )
    return [{"table": name, "rows": rows} for name, rows in stored.items()]


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Compare bronze with the raw table month by month, and record the result."""
    return _rows(
        record_reconciliation(_create_lake(spark, options)).orderBy("load_month")
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Undo loads that were appended to the raw table more than once."""
    return _rows(
        deduplicate_loads(_create_lake(spark, options).raw_table).orderBy("load_month")
    )


def _reissue(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Replace republished months in the raw table with their latest issue."""
    return [
        {
            "replaced": replace_months(
                _create_lake(spark, options), spark.read.parquet(options.issues)
            )
        }
    ]


def _compact(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Rewrite bronze's small files into few ordered ones."""
    return _rows(compact_bronze(_create_lake(spark, options)).orderBy("load_month"))


def _publish(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Publish clean copies of semicolon-separated account files."""
    lines = read_lines(spark, options.files)
    publish_copies(lines, options.copies, options.set_aside, name_column="delivery")
    return [
        {
            "copies": options.copies,
            "lines_set_aside": spark.read.parquet(options.set_aside).count(),
        }
    ]


def _consume(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Copy onward the account files that were published since the last run."""
    job = StreamingFileCopy(_create_lake(spark, options).warehouse)
    job.start(options.inbox, batch_bytes=options.batch_bytes).awaitTermination()
    return [{"copies": job.copies}]


def _query(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Run a ready-made query over a data folder, and show or store its result."""
    result = named_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
    return []


def _format_query_list() -> str:
    """Each ready-made query's name, with the first line of its description below."""
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in named_queries().items()
    }
    return "queries:\n" + "\n".join(
        f"  {name}\n      {summary}" for name, summary in summaries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--warehouse", required=True, help="folder that holds the tables")
    lake.add_argument(
        "--namespace", default="trips", help="catalog namespace of the tables"
    )
    lake.set_defaults(types=[])
    csv_files = argparse.ArgumentParser(add_help=False, parents=[lake])
    csv_files.add_argument(
        "--single-line", action="store_true", help="no field spans lines"
    )
    month_files = argparse.ArgumentParser(add_help=False, parents=[csv_files])
    month_files.add_argument(
        "--prefix", default=FILE_PREFIX, help="what file names have before the month"
    )
    typed = argparse.ArgumentParser(add_help=False)
    typed.add_argument(
        "--type",
        nargs=2,
        action="append",
        default=[],
        dest="types",
        metavar=("COLUMN", "TYPE"),
        help="store a further column as bigint or double; may be repeated",
    )
    loading = argparse.ArgumentParser(add_help=False, parents=[typed])
    loading.add_argument(
        "--lenient",
        action="store_true",
        help="a fractional count becomes null instead of failing",
    )
    loading.add_argument(
        "--retries",
        type=int,
        default=Retries.count,
        help="further attempts after storage has failed",
    )
    loading.add_argument(
        "--retry-delay",
        type=float,
        default=Retries.delay.total_seconds(),
        help="in seconds",
    )
    streamed = argparse.ArgumentParser(add_help=False)
    streamed.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="how much input is committed together",
    )
    landing = argparse.ArgumentParser(add_help=False, parents=[month_files, loading])
    landing.add_argument(
        "--landing", required=True, help="folder with the monthly CSV files"
    )
    inbox = argparse.ArgumentParser(add_help=False, parents=[month_files, streamed])
    inbox.add_argument(
        "landing", metavar="inbox", help="folder in which the monthly CSV files arrive"
    )
    source = argparse.ArgumentParser(add_help=False, parents=[lake])
    source.add_argument(
        "--source", help="schema.table to read instead of the warehouse's raw table"
    )
    checked = argparse.ArgumentParser(add_help=False, parents=[source])
    checked.add_argument(
        "--checks",
        type=_declared_checks,
        help="TOML file of further checks on src, staging or mart",
    )

    parser = argparse.ArgumentParser(prog="tripline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    one_month = command(_ingest, landing)
    one_month.add_argument("year", type=int)
    one_month.add_argument("month", type=int, choices=range(1, 13), metavar="month")
    months = command(_backfill, landing)
    months.add_argument("first", type=Month.parse, help="yyyy-MM")
    months.add_argument("last", type=Month.parse, help="yyyy-MM")
    months.add_argument(
        "--reload", action="store_true", help="also load months that are up to date"
    )
    months.add_argument(
        "--months-per-step",
        type=int,
        default=1,
        help="how many months are finished together",
    )
    command(_drops, csv_files, typed).add_argument(
        "files", help="folder below which the files lie"
    )
    command(_follow, inbox, loading)
    watch = command(_watch, inbox)
    watch.add_argument(
        "--job", action="append", dest="jobs", choices=INBOX_JOBS, help="by default all"
    )
    watch.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the moment that alerts are for; by default now",
    )
    command(_replay, lake)
    build = command(_build, checked)
    build.add_argument(
        "--report-only", action="store_true", help="failed checks block nothing"
    )
    build.add_argument(
        "--only-declared", action="store_true", help="leave out the built-in checks"
    )
    build.add_argument(
        "--keep",
        type=int,
        help="afterwards, expire all but so many copies of each table",
    )
    command(_expire, lake).add_argument(
        "--keep", type=int, default=2, help="copies to keep of each table"
    )
    command(_check, checked).add_argument("--rules", help="Parquet rule table")
    command(_freshness, source).add_argument(
        "--as-of", type=datetime.fromisoformat, help="by default now"
    )
    command(_report, source).add_argument(
        "--name",
        action="append",
        dest="reports",
        choices=REPORTS,
        metavar="NAME",
        help="by default all: %(choices)s",
    )
    command(_reconcile, lake)
    command(_repair, lake)
    command(_reissue, lake).add_argument(
        "issues", help="Parquet with the raw table's columns and issued_at"
    )
    command(_compact, lake)
    producer = command(_publish)
    for folder in ("files", "copies", "set_aside"):
        producer.add_argument(folder)
    command(_consume, lake, streamed).add_argument("inbox")
    query = command(_query)
    query.epilog, query.formatter_class = (
        _format_query_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir")
    query.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(arguments)
    try:
        report = list(options.run(start_session(), options))
    except ReplaceFailed as failure:
        report = [{"table": failure.table, "status": "failed", "reason": str(failure)}]
    for line in report:
        print(json.dumps(line, default=str))
    return int(any(line.get("status") in _FAILING_STATUSES for line in report))

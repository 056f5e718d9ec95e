"""End-to-end CLI tests, from input files to exit codes."""

from __future__ import annotations

import json

import pytest

from tests.comparing import assert_rows
from tests.trips import (
    GOLDEN_MART,
    GOLDEN_MONTH,
    write_month_csv,
    make_raw_df,
    make_trip,
)
from tripline.cli import main
from tripline.plans.file_copy import ACCOUNT_COLUMNS
from tripline.plans.models import TRIP_COLUMNS
from tripline.plans.reports import REPORTS
from tripline.sources.landing import Landing
from tripline.streaming.dedup import StreamingDeduplicator
from tripline.streaming.inbox import INBOX_JOBS, TripInbox
from tripline.streaming.monitoring import FileCheckLog
from tripline.streaming.totals import HourlyTrips, StreamingMart

HEADER = ",".join(TRIP_COLUMNS)


@pytest.fixture
def run(capsys, warehouse):
    def run_cli(*args, in_warehouse=True):
        warehouse_args = (
            ["--warehouse", warehouse.location, "--namespace", warehouse.namespace]
            if in_warehouse
            else []
        )
        exit_code = main([*map(str, args), *warehouse_args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def get_exit_code_and_statuses(result):
    exit_code, report = result
    return exit_code, [line["status"] for line in report]


def test_pipeline_runs_from_files_to_mart(run, lake, tmp_path):
    write_month_csv(tmp_path, "2024-01", *GOLDEN_MONTH.splitlines()[1:])
    assert get_exit_code_and_statuses(
        run("ingest", 2024, 1, "--landing", tmp_path, "--type", "tolls", "double")
    ) == (0, ["loaded"])
    assert get_exit_code_and_statuses(
        run("backfill", "2024-01", "2024-02", "--landing", tmp_path)
    ) == (1, ["loaded", "missing"])
    assert run("replay") == (0, [{"bronze_rows": 9}])
    assert get_exit_code_and_statuses(run("reconcile")) == (0, ["match"])
    assert run("repair")[1][0]["times_loaded"] == 1
    assert run("compact")[1][0]["rows_unchanged"]

    assert get_exit_code_and_statuses(run("build")) == (
        1,
        ["failed", "skipped", "skipped"],
    )
    assert get_exit_code_and_statuses(
        run("build", "--report-only", "--source", lake.raw_table.name)
    ) == (0, ["reported"] * 3)
    assert_rows(lake.mart.read(), GOLDEN_MART)
    assert get_exit_code_and_statuses(run("expire", "--keep", 1)) == (
        0,
        ["current", "current", "current", "removed"],
    )
    assert get_exit_code_and_statuses(run("check"))[1].count("fail") == 8
    assert get_exit_code_and_statuses(run("freshness", "--as-of", "2024-02-03")) == (
        0,
        ["warn"],
    )
    assert get_exit_code_and_statuses(run("freshness")) == (1, ["error"])


def test_reports_are_stored_as_tables(run, spark, lake):
    lake.raw_table.replace(
        make_raw_df(
            spark,
            [
                make_trip(),
                make_trip(fare=-4.0),
                make_trip(vendor=None, pickup="bad", fare=None),
            ],
        )
    )
    exit_code, report = run("report")
    assert exit_code == 0 and [line["table"] for line in report] == list(REPORTS)
    assert run("report", "--name", "total_fare") == (
        0,
        [{"table": "total_fare", "rows": 1}],
    )
    assert_rows(spark.table(lake.warehouse.qualified("total_fare")), [(6.0,)])


def test_follow_and_watch_process_inbox_files(run, warehouse, tmp_path):
    write_month_csv(
        tmp_path,
        "2024-01",
        *["1,2024-01-31 12:10:00,,2"] * 2,
        "9,bad,,1",
        header=HEADER,
    )
    write_month_csv(tmp_path, "stray", "not,a,trip", header="other,header")
    assert run("follow", tmp_path) == (
        0,
        [
            {
                "load_month": "2024-01",
                "status": "loaded",
                "rows_added": 3,
                "reason": None,
            }
        ],
    )
    caught_up = ["caught_up"] * len(INBOX_JOBS)
    assert get_exit_code_and_statuses(
        run("watch", tmp_path, "--as-of", "2024-02-03")
    ) == (1, [*caught_up, "warn", "warn", "error"])

    write_month_csv(tmp_path, "2024-02", "1,2024-01-31 12:10:00,,5", header=HEADER)
    assert get_exit_code_and_statuses(
        run("watch", tmp_path, "--as-of", "2024-02-03")
    ) == (0, caught_up)
    assert_rows(StreamingMart(warehouse).read(), [(1, 9, 3), (9, 1, 1)])
    assert_rows(HourlyTrips(warehouse).read().select("trips", "passengers"), [(3, 9)])
    assert_rows(
        StreamingDeduplicator(warehouse).read().select("vendor_id", "passenger_count"),
        [(1, 2), (9, 1)],
    )
    assert_rows(
        FileCheckLog(warehouse).read().select("row_count", "status"),
        [(3, "fail"), (1, "pass")],
    )


def test_follow_build_and_watch_support_custom_header_and_prefix(run, lake, tmp_path):
    file = write_month_csv(tmp_path, "2024-01", *GOLDEN_MONTH.splitlines()[1:])
    file.rename(file.with_name(f"city_{file.name}"))
    source_args = ["--prefix", "city_tripdata_", "--single-line"]
    assert get_exit_code_and_statuses(run("follow", tmp_path, *source_args)) == (
        0,
        ["loaded"],
    )
    run("build", "--report-only")
    assert_rows(lake.mart.read(), GOLDEN_MART)
    assert get_exit_code_and_statuses(
        run("watch", tmp_path, "--job", "totals", *source_args)
    ) == (0, ["caught_up"])
    assert_rows(StreamingMart(lake.warehouse).read(), GOLDEN_MART)


def test_declared_checks_gate_the_build(run, spark, lake, tmp_path):
    lake.raw_table.replace(
        make_raw_df(
            spark,
            [make_trip(), make_trip(passengers=5), make_trip(vendor=2, passengers=9)],
        )
    )
    checks_path = tmp_path / "checks.toml"
    checks_path.write_text(
        '[staging.small]\nkind = "between"\ncolumn = "passenger_count"\nhigh = 4\nwhere = "vendor_id = 1"'
    )
    assert get_exit_code_and_statuses(
        run("build", "--checks", checks_path, "--only-declared")
    ) == (1, ["passed", "failed", "skipped"])
    assert_rows(lake.check_results.read(), [("staging", "small", 2, 1, "fail")])
    checks_path.write_text('[staging.small]\nkind = "between"\nhihg = 4')
    with pytest.raises(SystemExit, match="2"):
        run("build", "--checks", checks_path)


def test_drops_command_loads_files_and_quarantines_malformed_lines(run, tmp_path):
    write_month_csv(tmp_path, "2025-01", "1", '2,"open')
    exit_code, (line,) = run("drops", tmp_path)
    assert (exit_code, line["status"], line["bronze_rows"], line["set_aside"]) == (
        0,
        "loaded",
        1,
        1,
    )


def test_stream_resumes_in_new_catalog_after_batch_with_only_invalid_dates(
    run, spark, warehouse, tmp_path
):
    write_month_csv(tmp_path, "2024-01", "1,bad", header=HEADER)
    assert get_exit_code_and_statuses(
        run("watch", tmp_path, "--job", "first-arrivals")
    ) == (0, ["caught_up"])
    for table in spark.catalog.listTables(warehouse.namespace):
        spark.sql(
            f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {warehouse.qualified(table.name)}"
        )
    write_month_csv(tmp_path, "2024-02", "1,bad", "1,2024-02-01", header=HEADER)
    assert get_exit_code_and_statuses(
        run("watch", tmp_path, "--job", "first-arrivals")
    ) == (0, ["caught_up"])
    assert StreamingDeduplicator(warehouse).read().count() == 2


def test_batch_write_failure_is_reported_with_reason(run, spark, warehouse, tmp_path):
    FileCheckLog(warehouse).log.append(spark.sql("SELECT 1 AS other, 0 AS batch_id"))
    write_month_csv(tmp_path, "2024-01", "1,bad", header=HEADER)
    exit_code, (line,) = run("watch", tmp_path, "--job", "checks")
    assert exit_code == 1 and "refuses the batch" in line["reason"]


def test_watch_maps_columns_by_header_and_quarantines_malformed_lines(
    run, warehouse, tmp_path
):
    write_month_csv(
        tmp_path,
        "2024-01",
        "3,1",
        '4,"open',
        "5,1",
        "6,1,surplus",
        header="passenger_count,vendorid",
    )
    assert get_exit_code_and_statuses(run("watch", tmp_path, "--job", "totals")) == (
        0,
        ["caught_up"],
    )
    assert_rows(StreamingMart(warehouse).read(), [(1, 8, 2)])
    quarantined_df = TripInbox(
        warehouse, Landing(warehouse.spark, str(tmp_path))
    ).set_aside.read()
    assert_rows(
        quarantined_df.select("line_id", "reason"),
        [(2, "bad_quoting"), (4, "too_many_fields")],
    )


def test_publish_does_not_overwrite_directory_with_unrelated_files(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "accounts.csv").write_text(";".join(ACCOUNT_COLUMNS) + "\n1;a\n")
    for output_dir, quarantine_dir in (("in", "aside"), ("out", "in")):
        with pytest.raises(FileExistsError, match="no earlier output"):
            run(
                "publish",
                tmp_path / "in",
                tmp_path / output_dir,
                tmp_path / quarantine_dir,
                in_warehouse=False,
            )
    assert (tmp_path / "in" / "accounts.csv").exists()


def test_publish_and_consume_transfer_valid_rows(run, spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "accounts.csv").write_text(
        ";".join(ACCOUNT_COLUMNS) + '\n1;a\n2;"open\n'
    )
    _, report = run(
        "publish",
        tmp_path / "in",
        tmp_path / "out",
        tmp_path / "aside",
        in_warehouse=False,
    )
    assert report[0]["lines_set_aside"] == 1
    _, report = run("consume", tmp_path / "out")
    assert spark.read.csv(report[0]["copies"], sep=";", header=True).count() == 1


def test_runs_query_by_name(run, spark, small_dir, tmp_path):
    assert run(
        "query",
        "total_fare",
        small_dir,
        "--output",
        tmp_path / "result",
        in_warehouse=False,
    ) == (0, [])
    assert spark.read.parquet(str(tmp_path / "result")).columns == ["total_fare"]


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert "total_fare\n      The total of all fares" in capsys.readouterr().out


def test_out_of_range_month_is_a_usage_error(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("ingest", 2024, 13, "--landing", tmp_path)

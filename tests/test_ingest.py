"""Test CSV ingestion, including reruns, failures, restarts and repair."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.comparing import assert_rows, collect_sorted_rows
from tests.trips import GOLDEN_HEADER, GOLDEN_MONTH, list_data_files, write_month_csv
from tripline.operators.frames import create_local_df
from tripline.plans import ingest
from tripline.plans.bronze import compact_bronze, append_batches
from tripline.plans.build import build_models
from tripline.plans.drops import DropZone
from tripline.plans.lake import Lake
from tripline.plans.repair import (
    reconcile_layers,
    record_reconciliation,
    deduplicate_loads,
)
from tripline.sources.landing import Landing
from tripline.sources.months import Month
from tripline.storage.raw_files import RawFileStore
from tripline.storage.warehouse import ReplaceFailed, SchemaMismatch, Warehouse

JANUARY, FEBRUARY, MARCH = (Month(2024, month) for month in (1, 2, 3))
GOLDEN_LINES = GOLDEN_MONTH.splitlines()[1:]
GOOD_LINE = "1.0,2024-02-01 10:00:00,2024-02-01 10:09:00, 2 ,NA,8.5"


@pytest.fixture
def landing(spark, tmp_path):
    write_month_csv(tmp_path, "2024-01", *GOLDEN_LINES)
    return Landing(spark, str(tmp_path))


def get_statuses(loads):
    return [load.status for load in loads]


def get_layer_row_counts(lake):
    return lake.layer_totals().select(
        "load_month", "raw_file_rows", "bronze_rows", "raw_table_rows"
    )


def test_ingest_month_writes_all_three_layers(lake, landing, tmp_path):
    write_month_csv(tmp_path, "2024-02", GOOD_LINE)
    load = ingest.ingest_month(lake, landing, "2024", "2")
    assert (load.status, load.rows_read, load.rows_added) == ("loaded", 1, 1)

    assert_rows(ingest.load_report(lake), [("2024-02", "loaded", 1, 1, 1, 1, 2, 2, 0)])
    assert list_data_files(load.bronze_location) and list_data_files(
        load.raw_table_location
    )

    raw_df = lake.spark.read.parquet(load.raw_location)
    assert raw_df.columns == GOLDEN_HEADER.split(",")
    assert_rows(raw_df, [GOOD_LINE.split(",")])
    pickup = datetime(2024, 2, 1, 10)
    dropoff = datetime(2024, 2, 1, 10, 9)
    assert_rows(
        lake.read_bronze(), [(1, pickup, dropoff, 2, None, date(2024, 2, 1), "2024-02")]
    )
    assert_rows(
        lake.read_raw_table(), [(1, str(pickup), str(dropoff), 2, None, 8.5, "2024-02")]
    )


def test_invalid_month_is_rejected_before_any_write(lake, landing):
    with pytest.raises(ValueError, match="from 1 to 12"):
        ingest.ingest_month(lake, landing, 2024, 13)
    assert not list_data_files(lake.warehouse.location)


def test_reingest_overwrites_only_the_target_month(lake, landing, tmp_path):
    write_month_csv(tmp_path, "2024-02", GOOD_LINE, GOOD_LINE)
    ingest.backfill(lake, landing, JANUARY, FEBRUARY)
    write_month_csv(tmp_path, "2024-02", GOOD_LINE)
    ingest.ingest_month(lake, landing, 2024, 2)
    assert_rows(
        get_layer_row_counts(lake), [("2024-01", 9, 9, 9), ("2024-02", 1, 1, 1)]
    )


def test_backfill_isolates_and_reports_failures_per_month(lake, landing, tmp_path):
    write_month_csv(tmp_path, "2024-02", GOOD_LINE, GOOD_LINE.replace(" 2 ", "1.5"))
    write_month_csv(tmp_path, "2024-03", GOOD_LINE + ",surplus")
    write_month_csv(tmp_path, "2024-04", "1,2", header="VendorID,passenger_count")
    write_month_csv(
        tmp_path, "2024-05", GOOD_LINE + ",0.5", header=GOLDEN_HEADER + ",surcharge"
    )
    write_month_csv(tmp_path, "2024-06")
    write_month_csv(
        tmp_path,
        "2024-08",
        ",".join(reversed(GOOD_LINE.split(","))),
        header=",".join(reversed(GOLDEN_HEADER.lower().split(","))),
    )

    loads = ingest.backfill(lake, landing, JANUARY, Month(2024, 8))
    assert get_statuses(loads) == [
        "loaded",
        "failed",
        "failed",
        "failed",
        "loaded",
        "missing",
        "missing",
        "loaded",
    ]
    for load, reason in zip(
        loads[1:], ["values of passenger_count", "too many fields", "no column"]
    ):
        assert reason in load.reason
    assert_rows(
        get_layer_row_counts(lake),
        [
            ("2024-01", 9, 9, 9),
            ("2024-02", 2, 0, 0),
            ("2024-04", 1, 0, 0),
            ("2024-05", 1, 1, 1),
            ("2024-08", 1, 1, 1),
        ],
    )
    assert_rows(
        lake.raw_table.read_partitions(["2024-08"]).select("vendorid", "fare_amount"),
        [(1, 8.5)],
    )
    assert_rows(
        ingest.latest_loads(lake).select("load_month", "status"),
        [(load.load_month, load.status) for load in loads],
    )


def test_extra_columns_default_to_string_unless_a_type_is_configured(
    warehouse, landing, tmp_path
):
    write_month_csv(
        tmp_path,
        "2024-02",
        GOOD_LINE + ",0.50,07",
        header=GOLDEN_HEADER + ",Surcharge,garage",
    )
    lake = Lake(warehouse, {"SURCHARGE": "double"})
    ingest.ingest_month(lake, landing, 2024, 2)
    assert_rows(lake.read_raw_table().select("surcharge", "garage"), [(0.5, "07")])
    with pytest.raises(ValueError, match="cannot be"):
        Lake(warehouse, {"surcharge": "money"})


def test_non_strict_load_converts_fractional_count_to_null(lake, landing, tmp_path):
    write_month_csv(tmp_path, "2024-02", GOOD_LINE.replace(" 2 ", "1.5"))
    assert ingest.ingest_month(lake, landing, 2024, 2, strict=False).status == "loaded"
    assert_rows(lake.read_bronze().select("passenger_count"), [(None,)])


def test_backfill_skips_loaded_months_unless_source_changes(lake, landing, tmp_path):
    write_month_csv(tmp_path, "2024-02", GOOD_LINE)
    initial_loads = ingest.backfill(lake, landing, JANUARY, FEBRUARY)
    files_before = list_data_files(lake.warehouse.location)
    assert ingest.backfill(lake, landing, JANUARY, FEBRUARY) == initial_loads
    assert list_data_files(lake.warehouse.location) == files_before

    write_month_csv(tmp_path, "2024-02", GOOD_LINE, GOOD_LINE)
    ingest.backfill(lake, landing, JANUARY, FEBRUARY)
    assert {
        file.parts[-3]
        for file in files_before - list_data_files(lake.warehouse.location)
    } == {"load_month=2024-02"}

    rows_before = collect_sorted_rows(lake.read_bronze()), collect_sorted_rows(
        lake.read_raw_table()
    )
    ingest.backfill(lake, landing, JANUARY, FEBRUARY, reload=True)
    assert (
        collect_sorted_rows(lake.read_bronze()),
        collect_sorted_rows(lake.read_raw_table()),
    ) == rows_before


def test_backfill_interrupted_between_writes_resumes_with_new_catalog(
    lake, landing, tmp_path, monkeypatch
):
    write_month_csv(tmp_path, "2024-02", GOOD_LINE, GOOD_LINE)
    write_month_csv(tmp_path, "2024-03", GOOD_LINE)
    original_replace = lake.raw_table.replace_partitions

    def interrupt_second_write(rows, shuffle):
        if lake.raw_table.exists():
            raise KeyboardInterrupt
        return original_replace(rows, shuffle)

    monkeypatch.setattr(lake.raw_table, "replace_partitions", interrupt_second_write)
    with pytest.raises(KeyboardInterrupt):
        ingest.ingest_months(
            lake, landing, [JANUARY, FEBRUARY, MARCH], months_per_step=1
        )
    assert_rows(
        reconcile_layers(lake.read_bronze(), lake.read_raw_table()),
        [("2024-01", 9, 9, 0, 0, "match"), ("2024-02", 2, 0, 2, 0, "mismatch")],
    )

    restarted_lake = Lake(
        Warehouse(
            lake.spark, lake.warehouse.namespace + "_restarted", lake.warehouse.location
        )
    )
    assert (
        get_statuses(ingest.backfill(restarted_lake, landing, JANUARY, MARCH))
        == ["loaded"] * 3
    )
    assert_rows(
        get_layer_row_counts(restarted_lake),
        [("2024-01", 9, 9, 9), ("2024-02", 2, 2, 2), ("2024-03", 1, 1, 1)],
    )
    assert_rows(
        ingest.latest_loads(restarted_lake).select("load_month", "run_no"),
        [("2024-01", 1), ("2024-02", 2), ("2024-03", 2)],
    )


def test_run_requests_reports_every_request_and_loads_each_month_once(
    lake, landing, tmp_path
):
    write_month_csv(tmp_path, "2024-02", GOOD_LINE.replace("1.0", "1e30"))
    requests = [
        ("2024", "1"),
        (" +2024", "01"),
        ("2024", "2"),
        ("24", "1"),
        ("2024", "13"),
        ("next", "14"),
    ]
    requests_df = create_local_df(
        lake.spark,
        [(n, *request) for n, request in enumerate(requests)],
        "request_id long, year_text string, month_text string",
    )
    assert_rows(
        ingest.run_requests(lake, landing, requests_df),
        [
            (0, "2024-01", "loaded", 9, 9),
            (1, "2024-01", "loaded", 9, 9),
            (2, "2024-02", "failed", 1, None),
            (3, "24-01", "no_file", None, None),
            (4, None, "bad_month", None, None),
            (5, None, "bad_year", None, None),
        ],
    )


def test_deduplicate_loads_removes_repeated_appends_but_keeps_source_duplicates(
    lake, landing, tmp_path
):
    write_month_csv(tmp_path, "2024-02", GOOD_LINE, GOOD_LINE, GOLDEN_LINES[0])
    ingest.backfill(lake, landing, JANUARY, FEBRUARY)
    rows_before = collect_sorted_rows(lake.read_raw_table())
    january_files = list_data_files(f"{lake.raw_table.location}/load_month=2024-01")

    assert [ingest.append_raw_month(lake, FEBRUARY) for _ in range(2)] == [3, 3]
    assert_rows(
        deduplicate_loads(lake.raw_table), [("2024-01", 9, 9, 1), ("2024-02", 9, 2, 3)]
    )
    assert collect_sorted_rows(lake.read_raw_table()) == rows_before
    assert (
        list_data_files(f"{lake.raw_table.location}/load_month=2024-01")
        == january_files
    )
    assert_rows(deduplicate_loads(lake.raw_table).select("times_loaded"), [(1,), (1,)])


def test_replay_from_raw_files_handles_schema_drift(lake, landing, tmp_path):
    write_month_csv(
        tmp_path,
        "2024-02",
        GOOD_LINE + ",0.5",
        header=GOLDEN_HEADER.lower() + ",surcharge",
    )
    assert get_statuses(ingest.backfill(lake, landing, JANUARY, FEBRUARY)) == [
        "loaded",
        "loaded",
    ]
    with pytest.raises(SchemaMismatch, match="surcharge"):
        ingest.append_raw_month(Lake(lake.warehouse, {"surcharge": "double"}), FEBRUARY)
    assert [ingest.replay_bronze(lake) for _ in range(2)] == [10, 10]
    assert_rows(
        lake.read_bronze().where("vendor_id = 1").groupBy("load_month").count(),
        [("2024-01", 3), ("2024-02", 1)],
    )


def test_batches_append_in_order_and_compaction_preserves_rows(lake, landing):
    ingest.ingest_month(lake, landing, 2024, 1)
    batch_df = lake.spark.createDataFrame(
        lake.read_bronze().toArrow(), lake.read_bronze().schema
    )
    results = append_batches(
        lake.bronze,
        [batch_df, batch_df.drop("pickup_date"), batch_df.limit(0), batch_df],
    )
    assert [
        (result.outcome, result.rows_added, result.table_rows) for result in results
    ] == [
        ("appended", 9, 18),
        ("rejected", 0, 18),
        ("appended", 0, 18),
        ("appended", 9, 27),
    ]
    assert [
        result.outcome
        for result in append_batches(lake.warehouse.table("new"), [batch_df.limit(0)])
    ] == ["created"]
    report_df = compact_bronze(lake).select(
        "load_month", "rows", "files_before", "files_after", "rows_unchanged"
    )
    assert_rows(report_df, [("2024-01", 27, 3, 1, True)])


def test_raw_table_schema_evolution_persists_in_new_catalog(lake, landing, tmp_path):
    write_month_csv(
        tmp_path, "2024-02", GOOD_LINE + ",0.5", header=GOLDEN_HEADER + ",surcharge"
    )
    write_month_csv(tmp_path, "2024-03", GOOD_LINE)
    assert (
        get_statuses(ingest.backfill(lake, landing, JANUARY, MARCH, months_per_step=1))
        == ["loaded"] * 3
    )
    restarted_lake = Lake(
        Warehouse(
            lake.spark, lake.warehouse.namespace + "_restarted", lake.warehouse.location
        )
    )
    for current_lake in (lake, restarted_lake):
        surcharges_df = (
            current_lake.read_raw_table().select("load_month", "surcharge").distinct()
        )
        assert_rows(
            surcharges_df, [("2024-01", None), ("2024-02", "0.5"), ("2024-03", None)]
        )


def test_reingesting_empty_file_keeps_and_reports_previous_load(
    lake, landing, tmp_path
):
    ingest.ingest_month(lake, landing, 2024, 1)
    write_month_csv(tmp_path, "2024-01")
    assert "earlier load stays" in ingest.ingest_month(lake, landing, 2024, 1).reason
    assert_rows(
        ingest.load_report(lake).select("status", "bronze_rows", "raw_table_rows"),
        [("kept", 9, 9)],
    )


def test_replay_with_unreadable_raw_files_leaves_bronze_unchanged(
    lake, landing, tmp_path
):
    write_month_csv(tmp_path, "2024-02", GOOD_LINE)
    ingest.backfill(lake, landing, JANUARY, FEBRUARY)
    rows_before = collect_sorted_rows(lake.read_bronze())
    # Corrupt the Parquet pages but keep the footer readable.
    (file,) = list_data_files(lake.raw_files.path(FEBRUARY))
    file.write_bytes(b"PAR1" + b"\xff" * 60 + file.read_bytes()[64:])
    with pytest.raises(ReplaceFailed, match="bronze_trips"):
        ingest.replay_bronze(lake)
    lake.raw_files = RawFileStore(lake.spark, str(tmp_path / "nothing"))
    with pytest.raises(FileNotFoundError):
        ingest.replay_bronze(lake)
    assert collect_sorted_rows(lake.read_bronze()) == rows_before


def test_drop_zone_ingest_is_idempotent_and_accounts_for_every_line(
    spark, warehouse, lake
):
    def make_lines_df(files):
        rows = [(name, line) for name, lines in files.items() for line in lines]
        return create_local_df(
            spark,
            [(n, *row) for n, row in enumerate(rows)],
            "line_id long, file_name string, line string",
        )

    initial_files = {
        "a/tripdata_2025-01.csv": [GOLDEN_HEADER, GOOD_LINE, "", '1,"open', "1"],
        "b.csv": ["vendorid", "1", "2"],
    }
    new_files = {
        "c/tripdata_2025-01.csv": [
            f"{GOLDEN_HEADER},Meter_Note,line,",
            f"{GOOD_LINE},hi,x,y",
            f"{GOOD_LINE},NA",
        ]
    }
    drop_zone = DropZone(lake)
    drop_zone.ingest(make_lines_df(initial_files))
    drop_zone.ingest(make_lines_df(initial_files | new_files))
    files_before = list_data_files(warehouse.location)
    drop_zone.ingest(make_lines_df(initial_files | new_files))
    assert list_data_files(warehouse.location) == files_before
    assert_rows(
        drop_zone.report(),
        [
            ("a/tripdata_2025-01.csv", "loaded", 2, 2, 2, GOLDEN_HEADER.lower(), 0),
            ("b.csv", "refused", 2, 0, 0, None, 0),
            ("c/tripdata_2025-01.csv", "loaded", 0, 2, 2, "meter_note,line,", 1),
        ],
    )
    assert_rows(
        lake.raw_table.read()
        .where("line_ = 'x'")
        .select("vendorid", "_", "load_month"),
        [(1, "y", "2025-01")],
    )
    assert_rows(
        drop_zone.set_aside.read().select("reason"),
        [("blank",), ("bad_quoting",)] + [("refused_file",)] * 2,
    )
    assert (
        "no column tpep_pickup_datetime"
        in drop_zone.log.read().where("status = 'refused'").first().reason
    )


def test_monthly_and_drop_zone_files_share_layers_and_downstream_jobs(
    lake, landing, tmp_path_factory
):
    def collect_row_counts():
        return collect_sorted_rows(get_layer_row_counts(lake))

    drop_dir = tmp_path_factory.mktemp("drops")
    drop_zone = DropZone(lake)
    write_month_csv(drop_dir, "2024-01", GOOD_LINE, GOOD_LINE)
    drop_zone.ingest_folder(str(drop_dir))
    ingest.ingest_month(lake, landing, 2024, 1)
    (drop_dir / "late 50%").mkdir()
    write_month_csv(
        drop_dir / "late 50%",
        "2024-01",
        f'{GOOD_LINE},"two\nlines"',
        header=f"{GOLDEN_HEADER},meter_note",
    )
    write_month_csv(drop_dir, "undated", GOOD_LINE)
    moved_dir = drop_dir.rename(f"{drop_dir}-moved")
    drop_zone.ingest_folder(str(moved_dir))
    expected = [("2024-01", 12, 12, 12), (None, 1, 1, 1)]
    assert collect_row_counts() == expected

    ingest.ingest_month(lake, landing, 2024, 1)
    assert ingest.replay_bronze(lake) == 13
    lake.raw_table.append(lake.raw_table.read().where("load_source = 'month_file'"))
    assert_rows(deduplicate_loads(lake.raw_table), [("2024-01", 18, 9, 2)])
    assert_rows(
        compact_bronze(lake).select("rows", "rows_unchanged"), [(12, True), (1, True)]
    )
    assert collect_row_counts() == expected
    assert_rows(record_reconciliation(lake).select("status"), [("match",)] * 2)
    assert build_models(lake, gate=False).layers[1].row_count == 13
    notes_df = (
        lake.raw_table.read()
        .where("meter_note IS NOT NULL")
        .select("meter_note", "load_source")
    )
    assert_rows(notes_df, [("two\nlines", "drop/late 50%/tripdata_2024-01.csv")])


def test_backfill_detects_malformed_months_in_one_pass_and_keeps_previous_loads(
    lake, landing, tmp_path, monkeypatch
):
    ingest.ingest_month(lake, landing, 2024, 1)
    write_month_csv(tmp_path, "2024-01", GOOD_LINE, '1,"open', GOOD_LINE + ",surplus")
    write_month_csv(tmp_path, "2024-02", GOOD_LINE, '1,"short\nrecord"')
    write_month_csv(tmp_path, "2024-03", GOOD_LINE + ",surplus")
    write_month_csv(tmp_path, "2024-04", "1,1", header="vendorid,VendorID")
    read_calls, original_lines = [], Landing.lines
    monkeypatch.setattr(
        Landing,
        "lines",
        lambda self, months: read_calls.append(list(months))
        or original_lines(self, months),
    )

    january, february, march, april = ingest.backfill(
        lake, landing, JANUARY, Month(2024, 4)
    )
    assert read_calls == [[JANUARY, FEBRUARY, MARCH]]
    assert january.reason.startswith(
        "broken quoting in line 3"
    ) and january.reason.endswith("(1 of 2 faulty lines)")
    assert (
        february.status == "loaded"
        and "too many fields" in march.reason
        and "twice" in april.reason
    )
    assert_rows(
        get_layer_row_counts(lake), [("2024-01", 9, 9, 9), ("2024-02", 2, 2, 2)]
    )
    assert (
        len(list_data_files(lake.raw_files.location)) == 2
        and not lake.failure_log.exists()
    )


@pytest.mark.parametrize(
    ("header", "types", "difference"),
    [
        (f"{GOLDEN_HEADER},tolls,extra", {}, "extra is string instead of absent"),
        (GOLDEN_HEADER, {}, "tolls is absent instead of string"),
        (
            f"{GOLDEN_HEADER},tolls",
            {"tolls": "double"},
            "tolls is double instead of string",
        ),
    ],
)
def test_append_rejects_schema_mismatch(spark, lake, header, types, difference):
    for month, columns in ((JANUARY, f"{GOLDEN_HEADER},tolls"), (FEBRUARY, header)):
        select_exprs = (f"'1' AS {name}" for name in columns.split(","))
        lake.raw_files.write(
            spark.range(1).selectExpr(*select_exprs, f"'{month.label}' AS load_month")
        )
    ingest.append_raw_month(lake, JANUARY)
    schema = lake.raw_table.read().schema
    with pytest.raises(SchemaMismatch, match=difference):
        ingest.append_raw_month(Lake(lake.warehouse, types), FEBRUARY)
    assert (lake.raw_table.read().schema, lake.raw_table.read().count()) == (schema, 1)

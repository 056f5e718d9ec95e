"""Tests for the daily build and other maintenance operations on the staging and mart tables."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tests.comparing import assert_rows, collect_sorted_rows
from tests.trips import (
    GOLDEN_MART,
    GOLDEN_MONTH,
    list_data_files,
    make_raw_df,
    make_trip,
)
from tripline.operators import checks
from tripline.plans import marts, monitoring, staging
from tripline.plans.build import (
    build_models,
    validate_models,
    expire_models,
    list_model_snapshots,
)
from tripline.plans.ingest import ingest_month
from tripline.plans.models import DECLARED_CHECKS, STAGING_COLUMNS, staging_rows
from tripline.session import using_settings
from tripline.sources.landing import Landing
from tripline.storage.warehouse import ReplaceFailed
from tripline.storage.writing import TableLayout

ISSUED_AT_FIELD = "issued_at timestamp_ntz"
EARLIER = datetime(2024, 1, 9)
LATER = datetime(2024, 2, 13)


@pytest.fixture
def golden(lake, tmp_path):
    (tmp_path / "rides_2024-01.csv").write_text(GOLDEN_MONTH)
    ingest_month(lake, Landing(lake.spark, str(tmp_path), prefix="rides_"), 2024, 1)
    return lake


def outcome(result):
    return [(layer.status, layer.row_count) for layer in result.layers]


def test_csv_to_mart_build_reports_all_check_failures(golden):
    for _ in range(2):
        result = build_models(golden, gate=False)
        assert outcome(result) == [("failed", 9), ("failed", 9), ("failed", 4)]
        assert_rows(golden.mart.read(), GOLDEN_MART)

    failures = [1, 0, 1, 1, 1, 1, 1, 2, 1, 0, 0, 0, 0]
    names = [
        (model, name) for model, suite in DECLARED_CHECKS.items() for name in suite
    ]
    expected = [
        (*name, count, "fail" if count else "pass")
        for name, count in zip(names, failures, strict=True)
    ]
    assert_rows(golden.check_results.read().drop("rows_checked"), expected)
    row_counts_df = (
        golden.check_results.read().select("model", "rows_checked").distinct()
    )
    assert_rows(row_counts_df, [("src", 9), ("staging", 9), ("mart", 4)])
    assert_rows(validate_models(golden.read_raw_table()), expected)
    assert len({file.parent for file in list_data_files(golden.staging.location)}) == 8
    assert_rows(marts.total_fare(golden.read_raw_table()), [(90.0,)])


def test_freshness_status_changes_exactly_at_thresholds(golden):
    as_of_times = [
        datetime(2024, 2, 2, 11, 59, 59),
        datetime(2024, 2, 2, 12),
        datetime(2024, 2, 3, 23, 59, 59),
        datetime(2024, 2, 4),
    ]
    freshness_df = monitoring.source_freshness(
        golden.read_raw_table(), as_of_times
    ).select("age_seconds", "status")
    assert_rows(
        freshness_df,
        [(129600, "pass"), (129601, "warn"), (259200, "warn"), (259201, "error")],
    )


def test_failed_check_skips_downstream_layers_and_preserves_their_data(spark, lake):
    assert not build_models(lake, make_raw_df(spark, [make_trip(passengers=3)])).failed

    result = build_models(lake, make_raw_df(spark, [make_trip(passengers=-1)]))
    assert outcome(result) == [("failed", 1), ("skipped", None), ("skipped", None)]
    assert result.failed_checks == ["src.passenger_count_non_negative"]
    assert_rows(lake.staging.read().select("passenger_count"), [(3,)])
    assert lake.check_results.read().where("status = 'skipped'").count() == 12

    result = build_models(lake, make_raw_df(spark, [make_trip(), make_trip()]))
    assert outcome(result) == [("passed", 2), ("failed", 2), ("skipped", None)]
    assert result.failed_checks == ["staging.id_unique"]
    assert_rows(lake.mart.read(), [(1, 3, 1)])


def test_source_read_failure_leaves_staging_and_mart_unchanged(spark, lake):
    build_models(lake, make_raw_df(spark, [make_trip(passengers=3)]))
    unreadable_df = spark.range(9).selectExpr(
        "id AS vendorid",
        "IF(id = 8, raise_error('unreadable'), '2023-01-10') AS tpep_pickup_datetime",
        "'' AS tpep_dropoff_datetime",
        "1L AS passenger_count",
        "'N' AS store_and_fwd_flag",
    )
    with pytest.raises(Exception, match="unreadable"):
        build_models(lake, unreadable_df)
    assert_rows(lake.staging.read().select("passenger_count"), [(3,)])
    assert_rows(lake.mart.read(), [(1, 3, 1)])


@pytest.mark.parametrize("layer", ["staging", "mart"])
def test_task_failure_during_write_leaves_table_unchanged(spark, lake, layer):
    build_models(
        lake,
        make_raw_df(
            spark, [make_trip(passengers=3), make_trip(vendor=2, pickup="2023-01-11")]
        ),
    )
    table = getattr(lake, layer)
    before = collect_sorted_rows(table.read())
    failing_df = table.read().withColumn(
        "vendor_id", expr("IF(vendor_id = 2, raise_error('disk full'), 7L)")
    )
    with pytest.raises(ReplaceFailed, match=f"{table.short_name}.*disk full"):
        table.replace(failing_df, shuffle=False)
    assert (
        collect_sorted_rows(table.read()) == collect_sorted_rows(table.scan()) == before
    )
    build_models(lake, make_raw_df(spark, [make_trip(vendor=5)]))
    assert_rows(table.read().select("vendor_id"), [(5,)])


def test_staging_table_is_scanned_only_twice(golden, monkeypatch):
    plans = []
    collect = ClassicDataFrame.collect
    write = TableLayout.write

    def record_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(
        ClassicDataFrame, "collect", lambda df: collect(record_plan(df))
    )
    monkeypatch.setattr(
        TableLayout,
        "write",
        lambda layout, df, *options: write(layout, record_plan(df), *options),
    )
    with using_settings(golden.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert {"staging.id_unique", "staging.vendor_id_between"} <= set(
            build_models(golden, gate=False).failed_checks
        )
    assert len(re.findall("FileScan.*staging_trips", "\n".join(plans))) == 2


def test_check_evaluated_during_write_supports_subquery(spark, lake):
    vendor_check = checks.expression_is_true(
        "vendor_id IN (SELECT id FROM range(2))"
    ).where("passenger_count = 1")
    raw_df = make_raw_df(
        spark, [make_trip(), make_trip(vendor=2), make_trip(vendor=3, passengers=2)]
    )
    layer = build_models(
        lake, raw_df, extra_checks={"staging": {"known": vendor_check}}
    ).layers[1]
    assert (layer.row_count, layer.rows_checked["known"], layer.failures["known"]) == (
        3,
        2,
        1,
    )


def test_build_retains_configured_number_of_snapshots(spark, lake):
    with pytest.raises(ValueError, match="at least the current copy"):
        build_models(lake, make_raw_df(spark, [make_trip()]), keep_copies=0)
    for passengers in ([1], [], [2, 3]):
        trips = [make_trip(vendor=count, passengers=count) for count in passengers]
        result = build_models(lake, make_raw_df(spark, trips), keep_copies=2)
    assert [state.status for state in result.copies[:3]] == [
        "current",
        "kept",
        "removed",
    ]
    latest_snapshots = [(model, 3, True, 2, 5) for model in ("staging", "mart")]
    assert_rows(
        list_model_snapshots(lake),
        [
            *latest_snapshots,
            *((model, 2, False, 0, None) for model in ("staging", "mart")),
        ],
    )
    expire_models(lake, 1)
    assert_rows(list_model_snapshots(lake), latest_snapshots)


def test_incremental_load_does_not_read_unaffected_partitions(spark, lake):
    late_trip = make_trip(pickup="2023-01-20", month="2023-02")
    staging.refresh_staging(lake.staging, make_raw_df(spark, [make_trip(), late_trip]))
    # Corrupt this partition so that any attempt to read it fails.
    for file in list_data_files(f"{lake.staging.location}/pickup_date=2023-01-10"):
        file.write_bytes(b"unreadable")
    updated_df = make_raw_df(spark, [make_trip(pickup="2023-02-01", month="2023-02")])
    assert set(staging.add_load(lake.staging, updated_df, "2023-02")) == {
        date(2023, 1, 20),
        date(2023, 2, 1),
    }


def test_supports_custom_checks(spark, lake):
    raw_df = make_raw_df(spark, [make_trip(fare=0.0)])
    custom_checks = {"src": {"fare_positive": checks.positive("fare_amount")}}
    assert build_models(lake, raw_df, extra_checks=custom_checks).failed_checks == [
        "src.fare_positive"
    ]
    assert_rows(
        validate_models(raw_df, custom_checks).where("status = 'fail'"),
        [("src", "fare_positive", 1, "fail")],
    )
    with pytest.raises(ValueError, match="unknown models"):
        validate_models(raw_df, {"stagging": {}})


def test_staging_view_matches_model_and_reflects_new_loads(spark, lake):
    lake.raw_table.append(
        make_raw_df(spark, [make_trip(), make_trip(pickup="bad", vendor=None)])
    )
    view = staging.publish_staging_view(lake.warehouse, lake.raw_table)
    assert spark.table(view).count() == 2
    lake.raw_table.append(
        make_raw_df(
            spark, [make_trip(pickup=" 2023-03-12T02:30:00+01:00", month="2023-03")]
        )
    )
    assert collect_sorted_rows(spark.newSession().table(view)) == collect_sorted_rows(
        staging_rows(lake.raw_table.read())
    )


def test_incremental_load_overwrites_only_affected_partitions_and_matches_full_refresh(
    spark, lake
):
    def make_trip_on(day, load_month):
        return make_trip(pickup=day and f"2023-01-{day:02d} 08:00:00", month=load_month)

    def collect_staging_rows():
        return collect_sorted_rows(
            lake.staging.read().select(*STAGING_COLUMNS, "load_month")
        )

    january = [
        make_trip_on(1, "2023-01"),
        make_trip_on(2, "2023-01"),
        make_trip_on(3, "2023-01"),
    ]
    assert (
        len(staging.add_load(lake.staging, make_raw_df(spark, january), "2023-01")) == 3
    )
    first_day_files = list_data_files(f"{lake.staging.location}/pickup_date=2023-01-01")

    raw_df = make_raw_df(
        spark,
        [
            *january,
            make_trip_on(2, "2023-02"),
            make_trip_on(4, "2023-02"),
            make_trip_on(None, "2023-02"),
        ],
    )
    for _ in range(2):
        assert set(staging.add_load(lake.staging, raw_df, "2023-02")) == {
            date(2023, 1, 2),
            date(2023, 1, 4),
            None,
        }
        assert collect_staging_rows() == collect_sorted_rows(
            staging_rows(raw_df, keep=["load_month"])
        )

    # The redelivered load omits the partitions that only it populated, so they must be cleared.
    raw_df = make_raw_df(spark, [*january, make_trip_on(3, "2023-02")])
    staging.add_load(lake.staging, raw_df, "2023-02")
    assert collect_staging_rows() == collect_sorted_rows(
        staging_rows(raw_df, keep=["load_month"])
    )
    assert (
        list_data_files(f"{lake.staging.location}/pickup_date=2023-01-01")
        == first_day_files
    )


def test_quarantine_and_deduplication_account_for_all_rows(spark, warehouse):
    trips = [
        make_trip(),
        make_trip(),
        make_trip(passengers=5),
        make_trip(vendor=2),
        make_trip(vendor=9, pickup=None, flag="y", passengers=-1),
    ]
    staging_df = staging_rows(make_raw_df(spark, trips), keep=["load_month"])

    staging.quarantine(
        staging_rows(make_raw_df(spark, [make_trip(vendor=3), make_trip(vendor=0)])),
        warehouse,
    )
    accepted_df, quarantined_df = staging.quarantine(staging_df, warehouse)
    assert accepted_df.columns == staging_df.columns
    assert_rows(accepted_df.select("vendor_id"), [(2,)])
    assert_rows(
        quarantined_df.select("reasons"),
        [("shared_id",)] * 3
        + [("negative_passengers,bad_vendor,bad_pickup,bad_flag",)],
    )
    assert (
        checks.count_failures(accepted_df, DECLARED_CHECKS["staging"])
        .where("failures > 0")
        .isEmpty()
    )
    assert collect_sorted_rows(
        spark.table(warehouse.qualified("accepted_trips"))
    ) == collect_sorted_rows(accepted_df)

    deduped_table = warehouse.table("good")
    duplicates_table = warehouse.table("bad")
    staging.deduplicate(staging_df, deduped_table, duplicates_table)
    assert_rows(
        deduped_table.read().select("vendor_id", "passenger_count", "copies"),
        [(1, 5, 3), (2, 1, 1), (9, -1, 1)],
    )
    assert collect_sorted_rows(
        deduped_table.read().drop("copies").unionByName(duplicates_table.read())
    ) == collect_sorted_rows(staging_df)

"""Check reports against hand-computed results on small synthetic inputs with ties, boundary values, nulls and NaN."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from math import inf, log, nan

import pytest

from tests.awkward import write_dataset
from tests.comparing import assert_rows
from tests.trips import make_trip
from tripline.plans.models import TRIP_COLUMNS
from tripline.queries.catalog import named_queries

PICKUP = make_trip()["tpep_pickup_datetime"]
_COLUMNS = {
    "raw_trips": [*TRIP_COLUMNS, "load_month"],
    "reissued_trips": [*TRIP_COLUMNS, "load_month", "issued_at"],
    "trip_feed": ["line_id", "file_name", *TRIP_COLUMNS],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **datasets):
        for dataset, rows in datasets.items():
            columns = _COLUMNS.get(dataset)
            write_dataset(
                tmp_path,
                dataset,
                [tuple(map(row.get, columns)) for row in rows] if columns else rows,
            )
        return named_queries()[name](spark, str(tmp_path))

    return run_query


def make_feed_rows(*rows):
    return [
        {"line_id": line_id, "file_name": "a"} | row for line_id, row in enumerate(rows)
    ]


def test_header_names_are_unquoted_and_lowercased_but_not_trimmed(run):
    lines = [
        (1, "a", "\ufeffVendorID,x,y"),
        (2, "a", "1"),
        (5, "b", '"Y",vendorid, x,y'),
    ]
    assert_rows(
        run("csv_header_drift", trip_lines=lines),
        [("a", None, None, False, False, 1), ("b", "x", " x", True, False, 0)],
    )


def test_inferred_types_widen_across_files(run):
    rows = make_feed_rows(
        {"vendorid": " +3 ", "passenger_count": "inf"},
        {"vendorid": "NA", "passenger_count": ""},
        {"vendorid": "NaN"},
        {"vendorid": str(2**63), "file_name": "b"},
    )
    assert_rows(
        run("csv_type_detection", trip_feed=rows).where(
            "column_name IN ('vendorid', 'passenger_count')"
        ),
        [
            ("a", "vendorid", 2, "bigint", "double"),
            ("b", "vendorid", 0, "double", "double"),
            ("a", "passenger_count", 2, "string", "string"),
            ("b", "passenger_count", 1, "empty", "string"),
        ],
    )


def test_coercion_loss_report_breaks_frequency_ties_by_lowest_value(run):
    rows = make_feed_rows(
        *({"vendorid": value} for value in ("1.5", "b", "b", "a", "a", "NA", "2.0"))
    )
    report_df = run("coercion_loss_report", trip_feed=rows).where(
        "column_name IN ('vendorid', 'fare_amount')"
    )
    assert_rows(
        report_df,
        [("a", "vendorid", 7, 1, 5, "a"), ("a", "fare_amount", 7, 7, 0, None)],
    )


def test_surrogate_key_audit_distinguishes_null_from_empty_and_treats_nans_as_equal(
    run,
):
    rows = [
        make_trip(fare=nan),
        make_trip(fare=nan),
        make_trip(pickup=None),
        make_trip(pickup=""),
    ]
    rows += [
        make_trip(vendor=2, dropoff="x"),
        make_trip(vendor=2, dropoff="y"),
        make_trip(vendor=2, dropoff="y", pulocationid=1),
    ]
    assert_rows(
        run("surrogate_key_audit", raw_trips=rows),
        [
            ("vendor_pickup", 4, 2, 1, 3, 3),
            ("vendor_times", 5, 2, 1, 2, 2),
            ("vendor_times_zones", 6, 1, 0, 1, 2),
        ],
    )


def test_column_profile_treats_nan_as_null_and_signed_zeros_as_equal(run):
    rows = [make_trip(fare=fare) for fare in (nan, 0.0, -0.0, inf)] + [
        make_trip(fare=2.5, meter_note=""),
        make_trip(fare=None, meter_note="😀é"),
    ]
    profile_df = run("column_profile", raw_trips=rows).where(
        "column_name IN ('fare_amount', 'meter_note')"
    )
    assert_rows(
        profile_df,
        [
            ("fare_amount", 6, 2, 3, 0.0, 2.5, None),
            ("meter_note", 6, 4, 2, None, None, 2),
        ],
    )


def test_rules_use_inclusive_bounds_and_reject_incompatible_column_types(run):
    rows = [make_trip(fare=fare) for fare in (nan, 0.0, 5.0, 5.0)] + [
        make_trip(fare=10.0, month="2023-02")
    ]
    rules = {
        ("fare_amount", "not_null", None, None, None, None): (5, 1, "fail"),
        ("fare_amount", "unique", None, None, None, None): (5, 1, "fail"),
        ("fare_amount", "unique", None, None, None, "2023-02"): (1, 0, "pass"),
        ("fare_amount", "between", 0.0, 5.0, None, None): (5, 1, "fail"),
        ("fare_amount", "between", 0.0, 5.0, None, "2023-01"): (4, 0, "pass"),
        ("fare_amount", "positive", None, None, None, None): (5, 1, "fail"),
        ("vendorid", "accepted_values", None, None, ("01", None), None): (5, 1, "fail"),
        ("store_and_fwd_flag", "between", 0.0, 1.0, None, None): (
            None,
            None,
            "invalid",
        ),
        ("fare_amount", "accepted_values", None, None, ("5.0",), None): (
            None,
            None,
            "invalid",
        ),
    }
    report_df = run(
        "rule_table_report",
        raw_trips=rows,
        check_rules=[(n, *rule) for n, rule in enumerate(rules)],
    )
    assert_rows(
        report_df, [(n, *expected) for n, expected in enumerate(rules.values())]
    )


def test_quality_by_load_counts_duplicate_ids_across_loads_and_multiple_violations_per_row(
    run,
):
    rows = [
        make_trip(),
        make_trip(month="2023-02"),
        make_trip(pickup="bad", passengers=-1, flag="y"),
        make_trip(pickup="2023-01-11", flag=None),
    ]
    assert_rows(
        run("quality_by_load", raw_trips=[*rows, make_trip(vendor=None)]),
        [
            ("2023-01", 1, 3, 1, 0, 1, 1, 1, 1 / 3),
            ("2023-02", 1, 1, 0, 0, 0, 0, 1, 0.0),
            ("2023-01", None, 1, 0, 1, 0, 0, 0, 0.0),
        ],
    )


def test_volume_exactly_at_alert_thresholds_is_normal(run):
    volumes = [2] * 14 + [6] * 14 + [2, 6, 2, 10]
    rows = [
        make_trip(pickup=str(date(2023, 1, 1) + timedelta(day)))
        for day, trip_count in enumerate(volumes)
        for _ in range(trip_count)
    ]
    alerts_df = run("daily_volume_alerts", raw_trips=rows).where(
        "pickup_date BETWEEN '2023-01-28' AND '2023-02-01'"
    )
    expected = [
        (6, None, "unknown"),
        (2, 4.0, "normal"),
        (6, 4.0, "normal"),
        (2, 6.0, "low"),
        (10, 6.0, "high"),
    ]
    assert_rows(
        alerts_df,
        [
            (date(2023, 1, 28) + timedelta(day), *row)
            for day, row in enumerate(expected)
        ],
    )


def test_fare_drift_puts_boundary_value_in_upper_bucket_and_nan_in_null_bucket(run):
    fares = {"01": 4.99, "03": 5.0, "04": 9.99, "05": nan, "06": None}
    drift_df = run(
        "fare_drift",
        raw_trips=[make_trip(month=month, fare=fare) for month, fare in fares.items()],
    )
    shift_psi = 2 / 11 * log(2)
    expected = [
        ("01", None, None),
        ("03", "01", shift_psi),
        ("04", "03", 0.0),
        ("05", "04", shift_psi),
        ("06", "05", 0.0),
    ]
    assert_rows(
        drift_df,
        [(month, previous_month, 1, psi) for month, previous_month, psi in expected],
    )


def test_feed_gaps_are_rounded_down_and_must_exceed_thresholds(run):
    times = [
        "01 00:00:00",
        "02 12:00:00",
        "04 00:00:00.5",
        "07 00:00:00.5",
        "10 00:00:01.5",
    ]
    rows = [make_trip(pickup=f"2023-01-{time}") for time in times] + [
        make_trip(pickup="2009-01-01")
    ]
    start, middle, end = (
        datetime.fromisoformat(f"2023-01-{time}") for time in times[2:]
    )
    assert_rows(
        run("vendor_feed_gaps", raw_trips=rows),
        [(1, start, middle, 259200, "warn"), (1, middle, end, 259201, "error")],
    )


def test_vendor_freshness_passes_at_threshold_and_ignores_future_pickups(run):
    rows = [
        make_trip(pickup="2023-12-31 06:00:00"),
        make_trip(pickup="2024-01-01 18:00:01"),
        make_trip(vendor=None),
    ]
    rows.append(make_trip(vendor=2, pickup="2023-12-29 18:00:00"))
    assert_rows(
        run(
            "freshness_by_vendor",
            raw_trips=rows,
            vendor_codes=[(1, "One"), (3, "Idle")],
        ),
        [
            (1, "One", datetime(2023, 12, 31, 6), 129600, "pass"),
            (2, None, datetime(2023, 12, 29, 18), 259200, "warn"),
            (3, "Idle", None, None, "error"),
        ],
    )


def test_arrival_lag_is_measured_in_calendar_months(run):
    rows = [
        make_trip(pickup=pickup)
        for pickup in ("2022-12-31", "2022-12-01", "2023-02-01", "bad")
    ] + [make_trip(month="2023-13")]
    assert_rows(
        run("month_label", raw_trips=rows),
        [
            ("2023-01", "2022-12", 1, 2, 0.5),
            ("2023-01", "2023-02", -1, 1, 0.25),
            ("2023-01", None, None, 1, 0.25),
            ("2023-13", "2023-01", None, 1, 1.0),
        ],
    )


def test_tied_zones_share_rank_and_unmatched_zones_are_ranked_in_null_district(run):
    rows = [make_trip(pulocationid=zone) for zone in (1, 1, 2, 2, 99, 99)] + [
        make_trip(pulocationid=3, fare=nan),
        make_trip(passengers=None),
    ]
    zones = [(1, "N", "Same"), (2, "N", "Same"), (3, "N", None), (4, "N", "Idle")]
    assert_rows(
        run("zone_totals", raw_trips=rows, zone_codes=zones),
        [
            (1, "N", "Same", 2, 2, 20.0, 1),
            (2, "N", "Same", 2, 2, 20.0, 1),
            (3, "N", None, 1, 1, None, 3),
            (99, None, None, 2, 2, 20.0, 1),
            (None, None, None, 1, None, 10.0, 2),
        ],
    )


def test_rollup_distinguishes_null_vendor_from_totals(run):
    assert_rows(
        run(
            "vendor_month_rollup",
            raw_trips=[
                make_trip(fare=0.1),
                make_trip(vendor=None, passengers=-1, fare=inf),
            ],
        ),
        [
            ("month_vendor", "2023-01", 1, 1, 1, 0.1, 0.5),
            ("month_vendor", "2023-01", None, 1, -1, None, 0.5),
            ("month", "2023-01", None, 2, 0, 0.1, 1.0),
            ("vendor", None, 1, 1, 1, 0.1, 0.5),
            ("vendor", None, None, 1, -1, None, 0.5),
            ("total", None, None, 2, 0, 0.1, 1.0),
        ],
    )


def test_percentiles_are_discrete_and_use_durations_from_one_second_to_one_day(run):
    monday = datetime(2023, 1, 2, 8)
    rows = [
        make_trip(pickup=str(monday), dropoff=str(monday + timedelta(seconds=n)))
        for n in (0.9, 1, 10, 30, 86400, 86401)
    ]
    rows.append(make_trip(pickup="2023-03-12 02:30:00", passengers=None))
    assert_rows(
        run("hourly_demand", raw_trips=rows),
        [(1, 8, 6, 6, 4, 10, 86400), (7, 2, 1, None, 0, None, None)],
    )


def test_charge_matches_at_most_one_reversal_of_equal_amount(run):
    rows = [make_trip(fare=fare) for fare in (-5.0, -5.0, -inf, nan, 0.0, 7.0)] + [
        make_trip(fare=5.0, month="2023-02")
    ]
    assert_rows(
        run("fare_reversals", raw_trips=rows),
        [(1, PICKUP, None, None, None, 5.0, 2, 1, 1)],
    )

"""Test approximations against exact results and models against held-out rows."""

from __future__ import annotations

import bisect
import math
import random
from datetime import date, datetime, timedelta

import pytest

from tests.comparing import connect, collect_sorted_rows
from tests.trips import make_raw_df, make_trip
from tripline.plans import audits
from tripline.plans import estimates as models
from tripline.queries import duckdb_sql as duck
from tripline.queries import estimates
from tripline.queries.audits import trip_anomaly_ranking

START = datetime(2023, 1, 2)


@pytest.fixture(params=["small_dir", "medium_dir"])
def ordinary_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def mean(values):
    values = list(values)
    return sum(values) / len(values)


def test_approx_distinct_ids_are_within_five_percent(spark, any_dir):
    sql = f"SELECT load_month, count(*), count(DISTINCT id) FROM {duck.STAGING_SUBQUERY} GROUP BY ROLLUP (load_month)"
    expected = {month: counts for month, *counts in run_duckdb_query(any_dir, sql)}
    actual = collect_sorted_rows(estimates.approx_distinct_ids(spark, any_dir))
    assert {month: trips for month, trips, _ in actual} == {
        month: trips for month, (trips, _) in expected.items()
    }
    assert all(
        abs(ids - expected[month][1]) <= max(2, 0.05 * expected[month][1])
        for month, _, ids in actual
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    sql = """SELECT vendorid, measure, list(value ORDER BY value)
        FROM (SELECT vendorid, fare_amount, trip_distance, passenger_count::DOUBLE AS passenger_count FROM raw_trips)
        UNPIVOT (value FOR measure IN (fare_amount, trip_distance, passenger_count)) WHERE isfinite(value)
            GROUP BY ALL"""
    values = {
        (vendor, measure): sorted_values
        for vendor, measure, sorted_values in run_duckdb_query(any_dir, sql)
    }
    actual = collect_sorted_rows(estimates.approx_trip_quantiles(spark, any_dir))
    assert {row[:3] for row in actual} == {
        (*group, percent) for group in values for percent in (1, 25, 50, 75, 99)
    }
    for vendor, measure, percent, count, estimate in actual:
        sorted_values = values[vendor, measure]
        assert count == len(sorted_values) and estimate in sorted_values
        assert (
            bisect.bisect_left(sorted_values, estimate)
            <= (percent / 100 + 0.002) * count
        )
        assert (
            bisect.bisect_right(sorted_values, estimate)
            >= (percent / 100 - 0.002) * count
        )


def test_approx_frequent_ids_include_heavy_hitters_and_exclude_rare_ids(spark, any_dir):
    counts = {
        row[:2]: row[2]
        for row in run_duckdb_query(
            any_dir,
            "SELECT vendorid, tpep_pickup_datetime, count(*) FROM raw_trips GROUP BY ALL",
        )
    }
    threshold = max(4, sum(counts.values()) / 5000)
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_frequent_ids(spark, any_dir))
    }
    assert (
        actual.keys()
        >= {key for key, count in counts.items() if count >= threshold}
        != set()
    )
    assert all(
        counts[key] >= threshold / 2 >= abs(estimate - counts[key])
        for key, estimate in actual.items()
    )


def test_fare_model_beats_median_baseline_on_held_out_trips(spark, ordinary_dir):
    ((median,),) = run_duckdb_query(
        ordinary_dir,
        f"SELECT median(fare_amount) FROM raw_trips WHERE {models.IS_SCORABLE} AND {models.IS_USABLE_FARE}",
    )
    predictions = collect_sorted_rows(
        estimates.fare_prediction(spark, ordinary_dir).where(models.IS_USABLE_FARE)
    )
    mae = mean(abs(fare - predicted) for _, fare, predicted in predictions)
    assert mae < 0.15 * mean(abs(fare - median) for _, fare, _ in predictions)


def test_every_scorable_trip_gets_a_finite_fare(spark, any_dir):
    distance = duck.parse_amount("trip_distance")
    sql = f"SELECT line_id, {duck.parse_amount('fare_amount')} FROM trip_feed WHERE {distance} > 0 AND {distance} <= 100"
    actual = collect_sorted_rows(estimates.fare_prediction(spark, any_dir))
    assert {row[:2] for row in actual} == set(run_duckdb_query(any_dir, sql))
    assert all(math.isfinite(predicted) for *_, predicted in actual)


def test_fare_model_tracks_price_increase_without_target_leakage(spark, warehouse):
    rng = random.Random(6)

    def build_trip(month, miles):
        return make_trip(
            miles=miles,
            fare=(3 + 2 * miles) * (1.5 if month > 4 else 1),
            month=f"2023-{month:02d}",
        )

    training_rows = [
        build_trip(month, rng.uniform(1, 9))
        for month in range(1, 13)
        for _ in range(40)
    ]
    model = warehouse.table("model")
    models.train_fare_model(make_raw_df(spark, training_rows), model)
    scored_df = models.predict_fares(
        make_raw_df(
            spark, [make_trip(miles=5.0, fare=fare) for fare in (1.0, 150.0, None)]
        ),
        model,
    )
    ((predicted,),) = scored_df.select("predicted_fare").distinct().collect()
    assert predicted == pytest.approx(19.5, rel=0.02)


def test_passenger_model_beats_mean_baseline_on_held_out_trips(spark, ordinary_dir):
    ((mean_count,),) = run_duckdb_query(
        ordinary_dir,
        "SELECT avg(passenger_count) FROM raw_trips WHERE passenger_count BETWEEN 1 AND 6",
    )
    labeled_rows = collect_sorted_rows(
        estimates.passenger_count_imputation(spark, ordinary_dir).where(
            "reported_count IS NOT NULL"
        )
    )
    mse = mean((count - predicted) ** 2 for _, count, predicted, _ in labeled_rows)
    assert mse < 0.85 * mean(
        (count - mean_count) ** 2 for _, count, _, _ in labeled_rows
    )


def test_passenger_model_learns_zone_effects_and_deduplicates_trips(spark, warehouse):
    def build_trip(n, zone, passengers):
        return make_trip(
            pickup=str(START + timedelta(seconds=n)),
            pulocationid=zone,
            passengers=passengers,
        )

    training_rows = [
        build_trip(n, *case)
        for n in range(1000)
        for case in ((5000, 5), (6000, 1), (None, 3))
    ]
    model = warehouse.table("model")
    models.train_passenger_model(
        make_raw_df(spark, training_rows + [build_trip(0, 6000, 6)] * 5000), model
    )
    input_df = make_raw_df(
        spark, [build_trip(0, zone, None) for zone in (5000, 6000, None, 7000)]
    )
    predictions = dict(
        models.impute_passengers(input_df, model)
        .select("pulocationid", "expected_count")
        .collect()
    )
    assert predictions == pytest.approx({5000: 5, 6000: 1, None: 3, 7000: 3}, abs=0.2)


def test_every_trip_gets_a_plausible_passenger_count(spark, awkward_dir):
    sql = f"SELECT line_id, IF(passenger_count BETWEEN 1 AND 6, passenger_count, NULL) FROM {duck.TYPED_FEED}"
    actual = collect_sorted_rows(
        estimates.passenger_count_imputation(spark, awkward_dir)
    )
    assert {row[:2] for row in actual} == set(run_duckdb_query(awkward_dir, sql))
    assert all(
        1 <= predicted <= 6 and imputed == (reported or predicted)
        for _, reported, predicted, imputed in actual
    )


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, ordinary_dir
):
    counts = dict(
        run_duckdb_query(
            ordinary_dir,
            f"SELECT pickup_date, count(*) FROM {duck.staging_subquery('(SELECT DISTINCT * FROM raw_trips)')} GROUP BY 1",
        )
    )
    days = [date(2023, 12, 4) + timedelta(n) for n in range(28)]
    baseline = [
        mean(counts.get(days[n % 7] - timedelta(weeks=lag), 0) for lag in range(1, 9))
        for n in range(28)
    ]
    forecast_rows = sorted(estimates.daily_trip_forecast(spark, ordinary_dir).collect())
    assert [row[:2] for row in forecast_rows] == [
        (day, counts.get(day, 0)) for day in days
    ]
    mae = mean(abs(row.actual_trips - row.forecast_trips) for row in forecast_rows)
    assert mae <= 0.5 + 1.1 * mean(
        abs(row.actual_trips - weekday_mean)
        for row, weekday_mean in zip(forecast_rows, baseline, strict=True)
    )


def test_forecast_ignores_future_data_outages_and_duplicates(spark):
    def get_trip_count(day):
        return 60 if day >= 70 else 0 if day == 66 else [2, 4, 4, 4, 4, 6, 3][day % 7]

    trips = [
        make_trip(pickup=str(START + timedelta(days=day, minutes=n)))
        for day in range(77)
        for n in range(get_trip_count(day))
    ]
    forecast_df = models.forecast_daily_trips(
        make_raw_df(spark, trips + trips[200:]),
        START.date(),
        START.date() + timedelta(69),
        days=7,
    )
    assert [row[1:] for row in sorted(forecast_df.collect())] == [
        (60, pytest.approx(expected)) for expected in [2, 4, 4, 4, 4, 6, 3]
    ]


def test_injected_anomalies_rank_above_normal_trips(spark):
    rng = random.Random(8)

    def build_trip(vendor, miles, minutes, fare, passengers=1):
        pickup = START + timedelta(minutes=rng.randrange(10**5))
        dropoff = minutes and str(pickup + timedelta(seconds=round(60 * minutes)))
        return make_trip(
            vendor=vendor,
            pickup=str(pickup),
            dropoff=dropoff,
            miles=miles,
            fare=fare,
            passengers=passengers,
        )

    normal_trips = [
        build_trip(
            1,
            miles,
            miles * rng.uniform(3, 5),
            3 + miles * rng.uniform(3.8, 4.2),
            rng.randint(1, 4),
        )
        for miles in [rng.uniform(1, 12) for _ in range(2000)]
    ]
    anomalies = {
        # Each value is within its normal range; only the combination is anomalous.
        "fare": build_trip(2, 2.0, 8, 48.0),
        "duration": build_trip(3, 5.0, 1400, 23.0),
        "distance": build_trip(4, 9000.0, 20, 23.0),
        "passengers": build_trip(5, 5.0, 20, 23.0, 208),
    }
    invalid_trips = [build_trip(1, math.nan, None, math.inf, None)]
    ranked = sorted(
        audits.rank_anomalies(
            make_raw_df(
                spark, normal_trips + invalid_trips + [*anomalies.values()] * 2
            ),
            top=4,
        ).collect()
    )
    assert [row["rank"] for row in ranked] == [1, 2, 3, 4]
    assert {(row.main_cause, row.vendor_id, row.copies) for row in ranked} == {
        (cause, row["vendorid"], 2) for cause, row in anomalies.items()
    }


def test_anomaly_ranking_covers_all_trips_and_does_not_cap_anomalies(spark):
    rng = random.Random(9)
    rows = [
        make_trip(
            vendor=1 + (n < 1200),
            miles=miles,
            fare=(3 + 4 * miles) * rng.uniform(0.95, 1.05) * (40 if n < 1200 else 1),
        )
        for n, miles in enumerate(rng.uniform(1, 12) for _ in range(40_000))
    ]
    ranked = sorted(
        audits.rank_anomalies(make_raw_df(spark, rows))
        .select("rank", "vendor_id", "is_anomalous")
        .collect()
    )
    assert [row["rank"] for row in ranked] == list(range(1, 40_001))
    assert all(row.vendor_id == 2 and row.is_anomalous for row in ranked[:1200])


def test_anomaly_scores_are_descending_and_finite(spark, any_dir):
    scores = [
        row.score for row in sorted(trip_anomaly_ranking(spark, any_dir).collect())
    ]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))

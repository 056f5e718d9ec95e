"""Fare prediction, passenger count imputation and daily volume forecasting from historical trips.

The two regression models are persisted as tables and read back for scoring, so training and scoring can run
as separate jobs. Both expect the raw table's column types; cast a text feed with ``raw_rows`` first.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import islice

import numpy as np
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripline.functions.sql_text import literal
from tripline.functions.times import seconds_between, timestamp_sql, to_timestamp
from tripline.operators.frames import (
    checkpoint_with_metrics,
    collect_bounded,
    distinct_values,
    create_local_df,
)
from tripline.plans.monitoring import daily_counts
from tripline.storage.warehouse import Table

logger = logging.getLogger(__name__)

IS_SCORABLE = "trip_distance > 0 AND trip_distance <= 100"
IS_USABLE_FARE = "fare_amount > 0 AND fare_amount <= 200"
FEWEST_PASSENGERS, MOST_PASSENGERS = 1, 6
IS_PLAUSIBLE_COUNT = (
    f"passenger_count BETWEEN {FEWEST_PASSENGERS} AND {MOST_PASSENGERS}"
)

# Non-metered rate codes: flat fare and negotiated fare.
_SPECIAL_RATE_CODES = (2, 5)
# Base fare, per-mile and per-minute terms. Trips with no duration are priced by distance only.
_METER_TERMS = (
    "1D",
    "trip_distance",
    "coalesce(minutes, 0D)",
    "IF(minutes IS NULL, 1D, 0D)",
    "IF(minutes IS NULL, trip_distance, 0D)",
)
_FARE_TERMS = [
    *_METER_TERMS[1:],
    *(
        f"IF(ratecodeid = {code}, {term}, 0D)"
        for code in _SPECIAL_RATE_CODES
        for term in _METER_TERMS
    ),
]
# Sample weights decay by this factor for each older load, so the model tracks price changes.
_WEIGHT_DECAY_PER_LOAD = 0.6
# Just enough regularization to shrink rate codes with few trips toward the metered prices.
_FARE_L2_PENALTY = 1e-3

# Categorical features of the passenger model. Each value seen in training gets its own coefficient.
_PASSENGER_FEATURES = (
    "vendorid",
    "pickup_hour",
    "pickup_weekday",
    "pulocationid",
    "dolocationid",
)
# Shrinkage strength: a category with about this many trips has its coefficient halved.
_PRIOR_TRIP_COUNT = 50

_LEVEL_WEEKS = 8


def _fit_ridge(
    training_df: DataFrame, feature_columns: list[str], l2_penalty: float
) -> list[float]:
    """Fit a ridge regression on pre-aggregated trips and return the intercept followed by the coefficients.

    Each row has a ``label`` and is weighted by its ``trips`` count times a ``relevance`` from 0 to 1.
    """
    weighted_df = training_df.selectExpr("*", "trips * relevance AS weight")
    features_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(weighted_df)
    regression = LinearRegression(
        weightCol="weight", regParam=l2_penalty, standardization=False
    )
    model = regression.fit(features_df)
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _deduplicate_trips(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Select distinct rows of vendor, timestamps and the given columns, so duplicates do not bias the fit."""
    return raw_df.select(
        "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", *columns
    ).distinct()


def _zero_weights(model_table: Table, num_coefficients: int) -> list[float]:
    logger.warning(
        "no trips to learn from: %s will predict the lowest possible value",
        model_table.name,
    )
    return [0.0] * (1 + num_coefficients)


def _store(
    model_table: Table,
    weights: list[float],
    feature_categories: Sequence[list[int]] = (),
) -> None:
    schema = "intercept double, coefficients array<double>, levels array<array<bigint>>"
    model_table.replace(
        create_local_df(
            model_table.spark,
            [(weights[0], weights[1:], list(feature_categories))],
            schema,
        )
    )


def _load_weights_sql(model_table: Table) -> tuple[str, list[str]]:
    """Load a model's intercept and coefficients as SQL literals, so scoring needs no feature vectors."""
    model_row = model_table.read().first()
    return literal(model_row.intercept), [
        literal(weight) for weight in model_row.coefficients
    ]


def _with_duration_minutes(trips_df: DataFrame) -> DataFrame:
    """Add the trip duration as ``minutes``, or null if the timestamps imply an implausible speed."""
    durations_df = trips_df.withColumns(
        {
            "pickup": to_timestamp("tpep_pickup_datetime"),
            "dropoff": to_timestamp("tpep_dropoff_datetime"),
        }
    ).withColumn("minutes", seconds_between("pickup", "dropoff") / 60)
    is_plausible = (
        "minutes BETWEEN trip_distance / 2 AND least(15 + 30 * trip_distance, 360)"
    )
    return durations_df.selectExpr(
        *trips_df.columns, f"IF({is_plausible}, minutes, NULL) AS minutes"
    )


def train_fare_model(raw_df: DataFrame, model_table: Table) -> None:
    """Train the fare model on scorable trips with a usable fare and save it to ``model_table``.

    Trips are first averaged by load month, rate code, 0.1-mile distance bin and one-minute duration bin.
    This bounds the size of the training set, and the linear fit is as good as one on individual trips.
    """
    months_desc_sql = ", ".join(
        map(literal, sorted(distinct_values(raw_df, "load_month"), reverse=True))
    )
    load_age_sql = f"array_position(CAST(array({months_desc_sql}) AS ARRAY<STRING>), load_month) - 1"
    valid_df = raw_df.where(f"{IS_SCORABLE} AND {IS_USABLE_FARE}")
    grouped = _with_duration_minutes(
        _deduplicate_trips(
            valid_df, "load_month", "ratecodeid", "trip_distance", "fare_amount"
        )
    ).groupBy(
        "load_month",
        expr(
            f"IF(ratecodeid IN {_SPECIAL_RATE_CODES}, ratecodeid, NULL) AS ratecodeid"
        ),
        expr("floor(trip_distance * 10) AS tenths"),
        expr("floor(minutes) AS whole_minutes"),
    )
    averages_df = grouped.agg(
        expr("avg(trip_distance) AS trip_distance"),
        expr("avg(minutes) AS minutes"),
        expr("avg(fare_amount) AS label"),
        expr("count(*) AS trips"),
    )
    terms = {f"term_{i}": term for i, term in enumerate(_FARE_TERMS)}
    training_df, metrics = checkpoint_with_metrics(
        averages_df.selectExpr(
            "label",
            "trips",
            f"greatest(pow({_WEIGHT_DECAY_PER_LOAD}, {load_age_sql}), 1e-6) AS relevance",
            *(f"{term} AS {name}" for name, term in terms.items()),
        ),
        trips="sum(trips)",
    )
    _store(
        model_table,
        (
            _fit_ridge(training_df, list(terms), _FARE_L2_PENALTY)
            if metrics["trips"]
            else _zero_weights(model_table, len(terms))
        ),
    )


def predict_fares(trips_df: DataFrame, model_table: Table) -> DataFrame:
    """Return the scorable trips with ``predicted_fare``. Fare, tip and total amounts are not used as features."""
    intercept, weights = _load_weights_sql(model_table)
    fare_sql = " + ".join(
        [
            intercept,
            *(
                f"{weight} * {term}"
                for weight, term in zip(weights, _FARE_TERMS, strict=True)
            ),
        ]
    )
    return _with_duration_minutes(trips_df.where(IS_SCORABLE)).selectExpr(
        *trips_df.columns, f"greatest({fare_sql}, 0D) AS predicted_fare"
    )


def _with_time_features(trips_df: DataFrame) -> DataFrame:
    pickup_sql = timestamp_sql("tpep_pickup_datetime")
    return trips_df.selectExpr(
        "*",
        f"hour({pickup_sql}) AS pickup_hour",
        f"weekday(CAST({pickup_sql} AS DATE)) AS pickup_weekday",
    )


def _category_index_sql(column: str, categories: Sequence[int]) -> str:
    """Build SQL for a value's 1-based category index. Unseen values map to 0 and nulls to ``len(categories) + 1``."""
    categories_sql = (
        f"CAST(array({', '.join(map(literal, categories))}) AS ARRAY<BIGINT>)"
    )
    return f"CAST(coalesce(array_position({categories_sql}, CAST({column} AS BIGINT)), {len(categories) + 1}) AS INT)"


def train_passenger_model(raw_df: DataFrame, model_table: Table) -> None:
    """Train the passenger model on trips with plausible counts and save it to ``model_table``.

    Vendor, hour, weekday and zones are one-hot encoded. Trips with identical features are averaged
    first, which gives the same fit from fewer rows.
    """
    valid_df = _deduplicate_trips(
        raw_df.where(IS_PLAUSIBLE_COUNT),
        "pulocationid",
        "dolocationid",
        "passenger_count",
    )
    training_df, metrics = checkpoint_with_metrics(
        _with_time_features(valid_df)
        .groupBy(*_PASSENGER_FEATURES)
        .agg(
            expr("avg(passenger_count) AS label"),
            expr("count(*) AS trips"),
            expr("1D AS relevance"),
        ),
        trips="sum(trips)",
    )
    seen_values = training_df.selectExpr(
        f"posexplode(CAST(array({', '.join(_PASSENGER_FEATURES)}) AS ARRAY<BIGINT>))"
    )
    seen_values = sorted(
        collect_bounded(
            seen_values.where("col IS NOT NULL").distinct(), "vendor and zone codes"
        )
    )
    feature_categories = [
        [value for pos, value in seen_values if pos == i]
        for i in range(len(_PASSENGER_FEATURES))
    ]
    if not metrics["trips"]:
        _store(
            model_table,
            _zero_weights(model_table, 2 * len(feature_categories)),
            feature_categories,
        )
        return
    # Declare each feature's cardinality so its offset in the coefficient vector is deterministic.
    for name, categories in zip(_PASSENGER_FEATURES, feature_categories):
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(categories) + 2}}
        training_df = training_df.withColumn(
            name, expr(_category_index_sql(name, categories))
        ).withMetadata(name, metadata)
    encoded_columns = [f"is_{name}" for name in _PASSENGER_FEATURES]
    encoder = OneHotEncoder(
        inputCols=list(_PASSENGER_FEATURES), outputCols=encoded_columns, dropLast=False
    )
    _store(
        model_table,
        _fit_ridge(
            encoder.fit(training_df).transform(training_df),
            encoded_columns,
            _PRIOR_TRIP_COUNT / metrics["trips"],
        ),
        feature_categories,
    )


def impute_passengers(trips_df: DataFrame, model_table: Table) -> DataFrame:
    """Add ``reported_count`` (null if implausible) and the predicted ``expected_count``, coalesced as ``filled_count``."""
    intercept, weights = _load_weights_sql(model_table)
    weight_iter = iter(weights)
    terms = (
        f"array({', '.join(islice(weight_iter, len(categories) + 2))})[{_category_index_sql(name, categories)}]"
        for name, categories in zip(
            _PASSENGER_FEATURES, model_table.read().first().levels, strict=True
        )
    )
    prediction_sql = " + ".join([intercept, *terms])
    counts_df = _with_time_features(trips_df).selectExpr(
        *trips_df.columns,
        f"IF({IS_PLAUSIBLE_COUNT}, passenger_count, NULL) AS reported_count",
        f"least(greatest({prediction_sql}, {FEWEST_PASSENGERS}D), {MOST_PASSENGERS}D) AS expected_count",
    )
    return counts_df.selectExpr(
        "*", "coalesce(CAST(reported_count AS DOUBLE), expected_count) AS filled_count"
    )


def _trimmed_mean(values: np.ndarray) -> np.ndarray:
    """Return each column's mean after trimming 20% from both tails, to exclude holidays and outages."""
    trim_count = len(values) // 5
    return np.sort(values, axis=0)[trim_count : len(values) - trim_count].mean(axis=0)


def _forecast_next_week(counts: np.ndarray) -> np.ndarray:
    """Forecast the next seven days of a daily series as the recent level times each weekday's seasonal index."""
    weeks = counts[len(counts) % 7 :].reshape(-1, 7).astype(float)
    nonzero_weeks = weeks[weeks.sum(axis=1) > 0]
    if not len(nonzero_weeks):
        return np.zeros(7)
    seasonality = _trimmed_mean(
        nonzero_weeks / nonzero_weeks.mean(axis=1, keepdims=True)
    )
    if not seasonality.any():
        return weeks[-_LEVEL_WEEKS:].mean(axis=0)
    active_days = seasonality > 0
    return seasonality * _trimmed_mean(
        (weeks[-_LEVEL_WEEKS:, active_days] / seasonality[active_days]).ravel()
    )


def forecast_daily_trips(
    raw_df: DataFrame, history_start: date, history_end: date, days: int = 28
) -> DataFrame:
    """Return ``forecast_trips`` and ``actual_trips`` for the days after ``history_end``.

    Rows are deduplicated so that a duplicate load does not inflate demand. The forecast only uses
    data from ``history_start`` through ``history_end``.
    """
    history_days = (history_end - history_start).days + 1
    if history_days < 7:
        raise ValueError("a forecast needs at least a week of history")
    forecast_end = history_end + timedelta(days)
    in_range_df = raw_df.where(
        to_timestamp("tpep_pickup_datetime")
        .cast("date")
        .between(history_start, forecast_end)
    )
    series = sorted(
        collect_bounded(
            daily_counts(in_range_df.distinct(), history_start, forecast_end), "days"
        )
    )
    week_forecast = _forecast_next_week(
        np.array([row.trips for row in series[:history_days]])
    )
    rows = [
        (row.pickup_date, row.trips, float(week_forecast[i % 7]))
        for i, row in enumerate(series[history_days:])
    ]
    return create_local_df(
        raw_df.sparkSession,
        rows,
        "pickup_date date, actual_trips bigint, forecast_trips double",
    )

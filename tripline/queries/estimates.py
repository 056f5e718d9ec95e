"""Estimates from sketches and fitted models. They have no exact SQL equivalent, so tests check error bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import sketches
from tripline.plans import estimates
from tripline.plans.audits import crowded_ids
from tripline.plans.models import ID_COLUMNS, raw_rows
from tripline.sources.datasets import read_dataset
from tripline.storage.warehouse import Warehouse

QUANTILE_MEASURES = ("fare_amount", "trip_distance", "passenger_count")
QUANTILE_PERCENTS = (1, 25, 50, 75, 99)
FIRST_DAY = date(2023, 1, 1)
LAST_KNOWN_DAY = date(2023, 12, 3)


def _read_typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_rows(
        read_dataset(spark, data_dir, "trip_feed"), keep=["line_id", "file_name"]
    )


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and estimate distinct ids per load and overall, as a cheap check for duplicate loads.

    One HyperLogLog sketch is stored per load, and the overall estimate uses only those sketches.
    """
    id_sketches = sketches.build_hll_sketches(
        read_dataset(spark, data_dir, "raw_trips"), "load_month", ID_COLUMNS
    )
    stored_sketches = Warehouse.scratch(spark).store("id_summaries", id_sketches)
    return sketches.estimate_distinct(stored_sketches, "load_month").toDF(
        "load_month", "trips", "distinct_ids"
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare, distance and passenger count quantiles per vendor, for use in range checks."""
    trips = read_dataset(spark, data_dir, "raw_trips").withColumnRenamed(
        "vendorid", "vendor_id"
    )
    return sketches.estimate_quantiles(
        trips, "vendor_id", QUANTILE_MEASURES, QUANTILE_PERCENTS
    )


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter trip ids, such as those caused by stuck clocks, with estimated row counts."""
    return crowded_ids(read_dataset(spark, data_dir, "raw_trips"))


def fare_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on the raw table and return the actual and predicted fare for each new trip."""
    model_table = Warehouse.scratch(spark).table("fare_model")
    estimates.train_fare_model(read_dataset(spark, data_dir, "raw_trips"), model_table)
    predictions = estimates.predict_fares(
        _read_typed_feed(spark, data_dir), model_table
    )
    return predictions.select("line_id", "fare_amount", "predicted_fare")


def passenger_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the raw table and impute missing or implausible passenger counts for new trips."""
    model_table = Warehouse.scratch(spark).table("passenger_model")
    estimates.train_passenger_model(
        read_dataset(spark, data_dir, "raw_trips"), model_table
    )
    imputed_trips = estimates.impute_passengers(
        _read_typed_feed(spark, data_dir), model_table
    )
    return imputed_trips.select(
        "line_id", "reported_count", "expected_count", "filled_count"
    )


def daily_trip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily trips for the last four weeks of 2023 from earlier data, alongside the actual counts."""
    return estimates.forecast_daily_trips(
        read_dataset(spark, data_dir, "raw_trips"), FIRST_DAY, LAST_KNOWN_DAY
    )

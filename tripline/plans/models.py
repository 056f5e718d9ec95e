"""Trip record schema, the models derived from it, and their data quality checks.

string columns -+-> bronze
                +-> raw table -> staging -> passengers by vendor
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tripline.functions.keys import surrogate_key_sql
from tripline.functions.numbers import to_amount, to_integer, to_text
from tripline.functions.sql_text import identifier
from tripline.functions.times import truncate_to_date, timestamp_sql, to_timestamp
from tripline.operators import checks
from tripline.operators.freshness import Thresholds

# Trip columns and their types in the raw table. Timestamps are stored as strings.
TRIP_TYPES = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "string",
    "tpep_dropoff_datetime": "string",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
    "meter_note": "string",
}
TRIP_COLUMNS = list(TRIP_TYPES)
RAW_SCHEMA = (
    ", ".join(f"{name} {data_type}" for name, data_type in TRIP_TYPES.items())
    + ", load_month string"
)

# Maps the source columns used by the models to their model column names.
MODEL_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "passenger_count": "passenger_count",
    "store_and_fwd_flag": "store_and_fwd_flag",
}
# A fractional value or integer overflow in these columns fails that month's load.
STRICT_COLUMNS = ("vendorid", "passenger_count")
ID_COLUMNS = ("vendorid", "tpep_pickup_datetime")

BRONZE_SCHEMA = (
    "vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, store_and_fwd_flag string, pickup_date date, load_month string"
)

# The id hashes the raw pickup string so that trips with unparseable timestamps keep distinct ids.
_STAGING_SQL = {
    "id": surrogate_key_sql(ID_COLUMNS),
    "vendor_id": "vendorid",
    "pickup_datetime": timestamp_sql("tpep_pickup_datetime"),
    "dropoff_datetime": timestamp_sql("tpep_dropoff_datetime"),
    "pickup_date": f"CAST({timestamp_sql('tpep_pickup_datetime')} AS DATE)",
    "passenger_count": "passenger_count",
    "store_and_fwd_flag": "store_and_fwd_flag",
}
STAGING_COLUMNS = list(_STAGING_SQL)
STAGING_SELECT = [f"{sql} AS {name}" for name, sql in _STAGING_SQL.items()]

# Valid vendor codes and flags, and freshness thresholds for the latest pickup.
FIRST_VENDOR, LAST_VENDOR = 1, 7
FLAGS = ("N", "Y")
FRESHNESS = Thresholds(warn_after=timedelta(hours=36), error_after=timedelta(hours=72))

DECLARED_CHECKS: dict[str, dict[str, checks.Check]] = {
    "src": {
        "passenger_count_non_negative": checks.non_negative("passenger_count"),
    },
    "staging": {
        "id_not_null": checks.not_null("id"),
        "id_unique": checks.unique("id"),
        "vendor_id_not_null": checks.not_null("vendor_id"),
        "vendor_id_between": checks.between("vendor_id", FIRST_VENDOR, LAST_VENDOR),
        "pickup_datetime_not_null": checks.not_null("pickup_datetime"),
        "pickup_date_not_null": checks.not_null("pickup_date"),
        "flag_accepted_values": checks.accepted_values("store_and_fwd_flag", FLAGS),
    },
    "mart": {
        "vendor_id_not_null": checks.not_null("vendor_id"),
        "vendor_id_unique": checks.unique("vendor_id"),
        "total_passengers_not_null": checks.not_null("total_passengers"),
        "total_passengers_positive": checks.expression_is_true("total_passengers > 0"),
        "total_trips_not_null": checks.not_null("total_trips"),
    },
}

# Declared checks that apply to individual staging rows, keyed by failure reason.
ROW_CHECKS = {
    "negative_passengers": checks.non_negative("passenger_count"),
    "bad_vendor": checks.expression_is_true(
        f"vendor_id IS NOT NULL AND vendor_id BETWEEN {FIRST_VENDOR} AND {LAST_VENDOR}"
    ),
    "bad_pickup": checks.not_null("pickup_datetime"),
    "bad_flag": checks.one_of("store_and_fwd_flag", FLAGS),
}

# String parser for each data type in the raw table.
PARSERS = {"bigint": to_integer, "double": to_amount, "string": to_text}


def raw_rows(
    cells: DataFrame,
    keep: Sequence[str] = ("load_month",),
    types: Mapping[str, str] = TRIP_TYPES,
) -> DataFrame:
    """Cast string columns to raw table types and lowercase their names. Columns not in ``types`` stay strings.

    Types are declared rather than inferred so that a blank value cannot cause schema drift between months.
    """
    source_columns = (name for name in cells.columns if name not in keep)
    typed_columns = (
        PARSERS[types.get(name.lower(), "string")](name).alias(name.lower())
        for name in source_columns
    )
    return cells.select(*typed_columns, *keep)


def with_model_names(trips: DataFrame) -> DataFrame:
    """Rename the source columns used by the models, leaving other columns unchanged."""
    return trips.withColumnsRenamed(MODEL_NAMES)


def bronze_rows(cells: DataFrame, keep: Sequence[str] = ("load_month",)) -> DataFrame:
    """Parse string columns into the six typed bronze columns. Unparseable values become null."""
    typed_trips = with_model_names(cells).select(
        to_integer("vendor_id").alias("vendor_id"),
        to_timestamp("pickup_datetime").alias("pickup_datetime"),
        to_timestamp("dropoff_datetime").alias("dropoff_datetime"),
        to_integer("passenger_count").alias("passenger_count"),
        to_text("store_and_fwd_flag").alias("store_and_fwd_flag"),
        *keep,
    )
    return typed_trips.select(
        *MODEL_NAMES.values(),
        truncate_to_date("pickup_datetime").alias("pickup_date"),
        *keep,
    )


def staging_rows(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build staging rows: rename columns, parse timestamps and add an id, without filtering or deduplicating."""
    return raw.selectExpr(*STAGING_SELECT, *map(identifier, keep))


def vendor_totals(
    trips: DataFrame, group_by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate passengers, trips and the extra expressions in ``also`` per vendor.

    Negative passenger counts are included in the sum, and a null vendor forms its own group.
    """
    return trips.groupBy(*group_by, "vendor_id").agg(
        expr("sum(passenger_count) AS total_passengers"),
        expr("count(*) AS total_trips"),
        *also,
    )


def filter_vendors_with_passengers(totals: DataFrame) -> DataFrame:
    """Keep only vendors with a positive passenger total, as required by the mart."""
    return totals.where("total_passengers > 0")


def passengers_by_vendor(staging: DataFrame) -> DataFrame:
    """Build the mart with columns ``vendor_id``, ``total_passengers`` and ``total_trips``."""
    return filter_vendors_with_passengers(vendor_totals(staging))

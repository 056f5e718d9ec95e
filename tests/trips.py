"""Helpers for building small trip DataFrames and CSV files in tests. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripline.operators.frames import create_local_df
from tripline.plans.models import RAW_SCHEMA, TRIP_COLUMNS

# Covers a duplicate id, a null grouping key, an unparseable timestamp, a late trip and every kind of invalid value.
GOLDEN_MONTH = """\
VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,store_and_fwd_flag,fare_amount
1,2024-01-15 08:00:00,2024-01-15 08:10:00,1,N,10.50
1,2024-01-15 08:00:00,2024-01-15 08:25:00,2,Y,20.00
1,2024-01-31 23:59:59,2024-02-01 00:12:00,,,7.25
2,2023-12-31 23:50:00,2024-01-01 00:05:00,4,N,15.00
2,bad,2024-01-16 09:30:00,-1,X,-5.00
3,2024-01-17 10:00:00,2024-01-17 10:05:00,0,N,0.00
7,2024-01-18 11:00:00,,,y,
8,2024-01-19 12:00:00,2024-01-19 12:20:00,5,X,30.00
,2024-01-20 13:00:00,2024-01-20 13:15:00,2,N,12.25
"""
GOLDEN_HEADER = GOLDEN_MONTH.splitlines()[0]
GOLDEN_MART = [(1, 3, 3), (2, 3, 2), (8, 5, 1), (None, 2, 1)]

_COLUMN_ALIASES = {
    "vendor": "vendorid",
    "pickup": "tpep_pickup_datetime",
    "dropoff": "tpep_dropoff_datetime",
    "passengers": "passenger_count",
    "flag": "store_and_fwd_flag",
    "fare": "fare_amount",
    "miles": "trip_distance",
    "month": "load_month",
}


def make_trip(**overrides) -> dict:
    """Build a trip record from valid defaults and the given overrides."""
    defaults = {
        "vendor": 1,
        "pickup": "2023-01-10 08:00:00",
        "passengers": 1,
        "flag": "N",
        "fare": 10.0,
        "month": "2023-01",
    }
    return {
        _COLUMN_ALIASES.get(name, name): value
        for name, value in (defaults | overrides).items()
    }


def make_raw_df(
    spark: SparkSession, trips: list[dict], extra_column_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of trips with the raw table's schema; ``extra_column_ddl`` adds one column."""
    columns = [*TRIP_COLUMNS, "load_month", *extra_column_ddl.split()[:1]]
    schema = f"{RAW_SCHEMA}, {extra_column_ddl}" if extra_column_ddl else RAW_SCHEMA
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in trips], schema
    )


def write_month_csv(
    directory: Path, month: str, *lines: str, header: str = GOLDEN_HEADER
) -> Path:
    """Write a monthly CSV file and return its path."""
    path = directory / f"tripdata_{month}.csv"
    path.write_bytes("\n".join([header, *lines, ""]).encode())
    return path


def list_data_files(location: str) -> set[Path]:
    """Return the part files under a local directory. File names change on every rewrite."""
    return set(Path(location.removeprefix("file:")).rglob("part-*"))

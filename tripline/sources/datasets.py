"""Read datasets stored as ``<name>.parquet`` in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to a dataset, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with the schema stored in its files."""
    return spark.read.parquet(dataset_path(data_dir, name))

"""DataFrame utilities: creating and collecting small DataFrames, checkpoints, unions and filters without pushdown."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripline.session import ensure_shared_dir, using_settings

MAX_COLLECTED_ROWS = 200_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples. Reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect job control data, such as months or rules, to the driver. Raises if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def distinct_values(df: DataFrame, column: str) -> list[Any]:
    """Collect the distinct values of a low-cardinality column, such as the month or day partitions in a batch."""
    return [
        row[0]
        for row in collect_bounded(df.select(column).distinct(), f"values of {column}")
    ]


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    The upstream shuffle files are never read again, so Spark is configured to remove them immediately.
    """
    ensure_shared_dir(df.sparkSession)
    with using_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        planned_df = df.select("*")
    return planned_df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    aggregates = (expr(sql).alias(name) for name, sql in metrics.items())
    return checkpoint(df.observe(observation, *aggregates)), observation.get


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns, evaluating them only once.

    Spark pushes a plain filter below the projection and inlines a column's full expression at every
    reference. A generator that yields zero or one row acts as a filter but is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(TRUE), NULL)) AS _kept"
    ).drop("_kept")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill_missing`` is set, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)

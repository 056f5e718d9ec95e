"""Data freshness checks and detection of historical gaps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from tripline.functions.sql_text import identifier, literal
from tripline.functions.times import truncate_to_date, seconds_between


@dataclass(frozen=True)
class Thresholds:
    """Age thresholds above which stale data triggers a warning or an error."""

    warn_after: timedelta
    error_after: timedelta

    def status(self, age_column: str) -> Column:
        """Map an age in seconds to ``pass``, ``warn`` or ``error``. A null age maps to ``error``."""
        age = identifier(age_column)
        return expr(f"""CASE
            WHEN {age} <= {int(self.warn_after.total_seconds())} THEN 'pass'
            WHEN {age} <= {int(self.error_after.total_seconds())} THEN 'warn'
            ELSE 'error'
        END""")


def with_freshness_status(
    latest_df: DataFrame,
    time_column: str,
    as_of_times: Sequence[datetime],
    thresholds: Thresholds,
) -> DataFrame:
    """Add ``as_of``, ``age_seconds`` and ``status`` to each latest timestamp, producing one row per as-of time."""
    return (
        latest_df.selectExpr(
            f"explode(array({', '.join(map(literal, as_of_times))})) AS as_of", "*"
        )
        .withColumn("age_seconds", seconds_between(time_column, "as_of"))
        .withColumn("status", thresholds.status("age_seconds"))
    )


def find_gaps(
    df: DataFrame, group_column: str, time_column: str, thresholds: Thresholds
) -> DataFrame:
    """Find gaps longer than ``thresholds.warn_after`` between consecutive timestamps in each group.

    The threshold must be at least a day, so only each day's first and last timestamps matter. The
    window therefore sorts one row per group and day, regardless of group size.
    """
    if thresholds.warn_after < timedelta(days=1):
        raise ValueError("gaps shorter than a day are not supported")
    daily_df = (
        df.where(col(time_column).isNotNull())
        .groupBy(group_column, truncate_to_date(time_column).alias("day"))
        .agg(F.min(time_column).alias("gap_end"), F.max(time_column).alias("last_time"))
    )
    return (
        daily_df.withColumn(
            "gap_start",
            lag("last_time").over(Window.partitionBy(group_column).orderBy("day")),
        )
        .select(
            group_column,
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        )
        .withColumn("status", thresholds.status("gap_seconds"))
        .where("gap_start IS NOT NULL AND status != 'pass'")
    )

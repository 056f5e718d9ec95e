"""Concurrency of overlapping time intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripline.functions.sql_text import identifier
from tripline.operators.frames import filter_without_pushdown


def daily_peak_concurrency(
    df: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Return ``started``, ``peak`` and ``peak_at`` for each ``day`` on which an interval starts.

    ``peak`` is the maximum number of concurrent intervals at any of that day's start times, and
    ``peak_at`` is the earliest such time. Intervals are half-open: ``[start, end)``. Intervals that
    are empty, reversed or longer than a day are ignored.

    Uses a sweep line over +1 and -1 events. The running sum is computed in two stages, within each
    minute and then across a day's minutes, so no task has to sort a full day of events. An interval
    that crosses midnight is reopened at midnight, making each day independent of the previous one.
    """
    intervals_df = filter_without_pushdown(
        df.selectExpr(
            f"{identifier(start_column)} AS opens",
            f"{identifier(end_column)} AS closes",
        ),
        "closes - opens BETWEEN INTERVAL '0.000001' SECONDS AND INTERVAL 24 HOURS",
    )
    events_df = (
        intervals_df.selectExpr(
            "*", "CAST(CAST(closes AS DATE) AS TIMESTAMP_NTZ) AS midnight"
        )
        .selectExpr(
            "stack(3, opens, 1, 1, closes, -1, 0, IF(opens < midnight, midnight, NULL), 1, 0) AS (instant, change, started)"
        )
        .where("instant IS NOT NULL")
    )
    per_instant_df = (
        events_df.groupBy("instant")
        .agg(expr("sum(change) AS change"), expr("sum(started) AS started"))
        .selectExpr(
            "*",
            "CAST(instant AS DATE) AS day",
            "hour(instant) * 60 + minute(instant) AS minute",
        )
    )

    minute_window = Window.partitionBy("day", "minute").orderBy("instant")
    per_minute_df = (
        per_instant_df.withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("day", "minute")
        .agg(
            expr("sum(change) AS change"),
            expr("sum(started) AS started"),
            expr("min(IF(started > 0, struct(-rise AS fall, instant), NULL)) AS best"),
        )
    )

    day_window = Window.partitionBy("day").orderBy("minute")
    return (
        per_minute_df.withColumn(
            "open_before", F.sum("change").over(day_window) - col("change")
        )
        .where("started > 0")
        .groupBy("day")
        .agg(
            expr("sum(started) AS started"),
            expr("min(struct(best.fall - open_before AS fall, best.instant)) AS best"),
        )
        .selectExpr("day", "started", "-best.fall AS peak", "best.instant AS peak_at")
    )

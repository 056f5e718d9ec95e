"""Audits for issues the declared checks do not cover: fare reversals, resent records and anomalous trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, log1p, signum

from tripline.functions.numbers import finite_or_null
from tripline.functions.times import seconds_between, to_timestamp
from tripline.operators.frames import checkpoint
from tripline.operators.multisets import count_copies
from tripline.operators.ordering import with_rank
from tripline.operators.outliers import sigma_clip, with_anomaly_scores
from tripline.operators.proximity import cluster_by_proximity
from tripline.operators.sketches import frequent_items
from tripline.plans.models import staging_rows

# Columns that match a reversal to the charge it cancels, in addition to the amount.
REVERSAL_KEY = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)
# Columns that are unchanged when a meter resends a trip, and the maximum allowed clock drift.
RESEND_KEY = (
    "vendorid",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
)
RESEND_DRIFT_SECONDS = 60
HALF_A_CENT = 0.005
# Fewer than 1 in 300 normal trips score above this threshold.
MIN_ANOMALY_SCORE = 4.0


def fare_reversals(raw: DataFrame) -> DataFrame:
    """Count negative fares, matching charges and ``unmatched`` reversals per key and amount.

    A charge offsets at most one reversal, so comparing counts avoids pairing individual rows.
    """
    fares = raw.where(finite_or_null("fare_amount") != 0)
    fare_counts = fares.groupBy(*REVERSAL_KEY, expr("abs(fare_amount) AS amount")).agg(
        expr("count_if(fare_amount < 0) AS reversals"),
        expr("count_if(fare_amount > 0) AS charges"),
    )
    return fare_counts.where("reversals > 0").selectExpr(
        "*", "greatest(reversals - charges, 0) AS unmatched"
    )


def find_resent_trips(feed: DataFrame) -> DataFrame:
    """Find feed lines that are near-duplicates of the same trip, with ``cluster_id`` and ``cluster_size``."""
    candidates = feed.where(
        " AND ".join(f"{name} != ''" for name in RESEND_KEY)
    ).select(
        "line_id",
        *RESEND_KEY,
        to_timestamp("tpep_pickup_datetime").alias("pickup"),
        to_timestamp("tpep_dropoff_datetime").alias("dropoff"),
    )
    return cluster_by_proximity(
        candidates, "line_id", RESEND_KEY, ("pickup", "dropoff"), RESEND_DRIFT_SECONDS
    )


def plausible_fares(raw: DataFrame) -> DataFrame:
    """Return each vendor's range of positive fares after iterative three-sigma clipping."""
    clipped = sigma_clip(
        raw, "vendorid", "fare_amount", deviations=3, slack=HALF_A_CENT
    )
    return clipped.toDF(
        "vendor_id", "rounds", "kept", "dropped", "mean_fare", "min_fare", "max_fare"
    )


def crowded_ids(raw: DataFrame, one_in: int = 5000, at_least: int = 4) -> DataFrame:
    """Find (vendor, pickup string) hot keys that occur in at least one in ``one_in`` rows, e.g. from stuck clocks."""
    # The key can be split back unambiguously: vendor IDs contain no colon, and a null pickup omits the separator.
    composite_key = expr(
        "concat_ws(':', coalesce(CAST(vendorid AS STRING), ''), tpep_pickup_datetime)"
    )
    return frequent_items(raw, composite_key, one_in, at_least).selectExpr(
        "try_cast(substring_index(item, ':', 1) AS BIGINT) AS vendor_id",
        "get(split(item, ':', 2), 1) AS pickup_text",
        "estimated_rows",
    )


def rank_anomalies(raw: DataFrame, top: int | None = None) -> DataFrame:
    """Rank trips by a multivariate anomaly score over duration, distance, fare and passenger count.

    ``is_anomalous`` flags scores above ``MIN_ANOMALY_SCORE``, and ``top`` limits the result to the top ranks.

    Features are compared on a log scale, where they are roughly linearly related. Exact
    duplicates are ranked once, with their count in ``copies``.
    """
    trips = staging_rows(raw, keep=["trip_distance", "fare_amount", "load_month"])
    trip_metrics = trips.select(
        "id",
        "load_month",
        "vendor_id",
        "pickup_datetime",
        seconds_between("pickup_datetime", "dropoff_datetime").alias(
            "duration_seconds"
        ),
        "trip_distance",
        "fare_amount",
        "passenger_count",
    )
    features = {
        "duration": F.col("duration_seconds") / 60,
        "distance": finite_or_null("trip_distance"),
        "fare": finite_or_null("fare_amount"),
        "passengers": F.col("passenger_count").cast("double"),
    }
    # Use a signed log transform so that negative values can be scored too.
    scaled = trip_metrics.withColumns(
        {name: signum(col) * log1p(F.abs(col)) for name, col in features.items()}
    )
    scored = with_anomaly_scores(scaled, list(features)).drop(*features)

    # Checkpoint to avoid recomputation, since range partitioning samples its input before sorting.
    flagged = checkpoint(
        count_copies(scored).withColumn(
            "is_anomalous", F.col("score") > MIN_ANOMALY_SCORE
        )
    )
    ranked = with_rank(flagged, [desc("score"), *trip_metrics.columns], "rank").select(
        "rank", *flagged.columns
    )
    return ranked if top is None else ranked.where(F.col("rank") <= top)

"""Outlier detection using sigma clipping and Mahalanobis distance."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripline.functions.sql_text import identifier, literal
from tripline.operators.frames import (
    checkpoint_with_metrics,
    filter_without_pushdown,
    union_all,
)
from tripline.operators.joins import lookup_join

# Values are aggregated into log-scale buckets. These settings give one-cent resolution for amounts
# up to 655.00 and cap each group at 1.4 million buckets.
_BUCKETS_PER_LOG_UNIT = 2**16
_LOG_RANGE = (-7, 14)

# Histogram bins per unit, which sets the resolution of a feature's inlier bounds.
_FENCE_STEPS_PER_UNIT = 100

_CLIP_STATE_SCHEMA = "rounds int, total long, kept long, mean double, low double, high double, done boolean"


def _make_clip_task(
    group_col: str, deviations: float, slack: float
) -> Callable[[pa.Table], pa.Table]:
    """Return an Arrow function that clips a group's buckets until it converges or a bound splits a bucket."""

    def clip_group(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("least")
        counts, means, variances, mins, maxes = (
            buckets[name].to_numpy()
            for name in ("size", "mean", "variance", "least", "greatest")
        )
        rounds = buckets["rounds"][0].as_py()
        total = buckets["total"][0].as_py() or int(counts.sum())
        means = means.clip(mins, maxes)
        while True:
            with np.errstate(over="ignore", invalid="ignore"):
                group_mean = np.average(means, weights=counts)
                stddev = np.sqrt(
                    np.average(variances + (means - group_mean) ** 2, weights=counts)
                )
                low, high = group_mean - (deviations * stddev + slack), group_mean + (
                    deviations * stddev + slack
                )
            converged = not (mins[0] < low or maxes[-1] > high)
            low, high = (
                (mins[0], maxes[-1])
                if converged
                else (max(low, mins[0]), min(high, maxes[-1]))
            )
            rounds += not converged
            inside = (mins >= low) & (maxes <= high)
            outside = (maxes < low) | (mins > high)
            if converged or not (inside | outside).all():
                break
            counts, means, variances, mins, maxes = (
                values[inside] for values in (counts, means, variances, mins, maxes)
            )
        state = {
            "total": total,
            "kept": counts.sum(),
            "mean": group_mean,
            "low": low,
            "high": high,
            "done": converged,
        }
        return pa.table(
            {
                group_col: buckets[group_col].slice(0, 1),
                "rounds": pa.array([rounds], pa.int32()),
            }
            | {name: [value] for name, value in state.items()}
        )

    return clip_group


def sigma_clip(
    df: DataFrame,
    group_col: str,
    value_col: str,
    deviations: float = 3.0,
    slack: float = 0.0,
) -> DataFrame:
    """Drop each group's outliers again and again until none is left, and describe what remains.

    A round drops the values further from the mean than ``deviations`` population standard
    deviations plus ``slack``. Gives ``rounds`` that dropped something, ``kept``, ``dropped``, and
    the ``mean``, ``low`` and ``high`` of the kept values. Only positive, finite values count.

    One scan reduces each group to the moments of a bounded number of narrow buckets, on which all
    rounds run in memory. The result is exact: if a cut falls inside a bucket, the values within
    the cut are scanned and summarised again.
    """
    values = df.selectExpr(
        identifier(group_col), f"CAST({identifier(value_col)} AS DOUBLE) AS value"
    ).where(f"value > 0 AND value < {literal(float('inf'))}")
    min_log, max_log = _LOG_RANGE
    bucket = expr(
        f"floor(least(greatest(ln(value), {min_log}), {max_log}) * {_BUCKETS_PER_LOG_UNIT})"
    )
    state_schema = f"{identifier(group_col)} {values.schema[group_col].dataType.simpleString()}, {_CLIP_STATE_SCHEMA}"

    converged_dfs = []
    remaining = values.selectExpr("*", "0 AS rounds", "0L AS total")
    while True:
        buckets = remaining.groupBy(
            group_col, "rounds", "total", bucket.alias("bucket")
        ).agg(
            expr("count(*) AS size"),
            expr("avg(value) AS mean"),
            expr("var_pop(value) AS variance"),
            expr("min(value) AS least"),
            expr("max(value) AS greatest"),
        )
        states, metrics = checkpoint_with_metrics(
            buckets.groupBy(group_col).applyInArrow(
                _make_clip_task(group_col, deviations, slack), state_schema
            ),
            unfinished="count_if(NOT done)",
        )
        converged_dfs.append(states.where("done"))
        if not metrics["unfinished"]:
            break
        bounds = states.where("NOT done").select(
            group_col, "rounds", "total", "low", "high"
        )
        remaining = lookup_join(values, bounds, [group_col], "inner").where(
            "value BETWEEN low AND high"
        )

    return union_all(converged_dfs).selectExpr(
        identifier(group_col),
        "rounds",
        "kept",
        "total - kept AS dropped",
        "mean",
        "low",
        "high",
    )


def _inlier_condition(df: DataFrame, columns: Sequence[str], trim: float) -> str:
    """Build a SQL predicate requiring each column to lie within its ``trim`` quantiles, widened to bin edges.

    The quantiles are computed from a histogram, so they do not depend on how the rows are partitioned.
    """
    bin_exprs = [f"floor({name} * {_FENCE_STEPS_PER_UNIT})" for name in columns]
    histogram = (
        df.selectExpr(f"posexplode(array({', '.join(bin_exprs)})) AS (position, step)")
        .groupBy("position", "step")
        .agg(expr("count(step) AS size"))
    )
    feature_window = Window.partitionBy("position")
    cumulative = histogram.withColumns(
        {
            "through": F.sum("size").over(feature_window.orderBy("step")),
            "total": F.sum("size").over(feature_window),
        }
    )
    inlier_bins = cumulative.where(
        f"size > 0 AND through > {trim} * total AND through - size < {1 - trim} * total"
    )
    bounds = inlier_bins.groupBy("position").agg(F.min("step"), F.max("step")).collect()
    return (
        " AND ".join(
            f"{bin_exprs[position]} BETWEEN {low} AND {high}"
            for position, low, high in bounds
        )
        or "TRUE"
    )


def with_anomaly_scores(
    df: DataFrame, features: Sequence[str], trim: float = 0.005
) -> DataFrame:
    """Add ``score``, each row's Mahalanobis distance from the inlier mean, and its ``main_cause``.

    Mean and covariance are estimated from rows within the ``trim`` quantiles of every feature, so
    outliers are not masked by their own effect on the estimates. The distance also detects unusual
    combinations of individually normal values. ``main_cause`` is the feature with the largest
    standardised residual given the others. Nulls are imputed with the feature mean. Features must
    otherwise be finite and on a compact scale, such as a log scale.
    """
    columns = [identifier(name) for name in features]
    moments = (
        filter_without_pushdown(
            df.select(*columns), _inlier_condition(df, columns, trim)
        )
        .agg(
            expr(
                f"array({', '.join(f'coalesce(avg({name}), 0D)' for name in columns)})"
            ),
            expr(
                f"array({', '.join(f'coalesce(covar_pop({a}, {b}), 0D)' for a in columns for b in columns)})"
            ),
        )
        .first()
    )
    covariance = np.reshape(moments[1], (len(columns), len(columns)))
    # Ridge regularisation keeps the matrix invertible when a feature is constant across the inliers.
    precision = np.linalg.inv(covariance + 1e-4 * np.eye(len(columns)))

    offsets = [
        f"coalesce({name} - {literal(mean)}, 0D)"
        for name, mean in zip(columns, moments[0], strict=True)
    ]
    residuals = [
        " + ".join(
            f"{literal(float(weight))} * {offset}"
            for weight, offset in zip(weights, offsets, strict=True)
        )
        for weights in precision
    ]
    squared_dist = " + ".join(
        f"{offset} * ({residual})"
        for offset, residual in zip(offsets, residuals, strict=True)
    )
    cause_structs = ", ".join(
        f"struct(abs({residual}) / {literal(float(scale))} AS surprise, {literal(name)} AS name)"
        for name, residual, scale in zip(
            features, residuals, np.sqrt(precision.diagonal()), strict=True
        )
    )
    return df.selectExpr(
        "*",
        f"sqrt(greatest({squared_dist}, 0D)) AS score",
        f"array_max(array({cause_structs})).name AS main_cause",
    )

"""Approximate aggregations using sketches, which need a scan but very little shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, lit, spark_partition_id

from tripline.functions.keys import row_hash
from tripline.functions.numbers import finite_or_null
from tripline.functions.sql_text import identifier, literal

# 2**14 registers give a standard error of 0.8% in 16 KB.
_DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.06% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 5000
# Partial sketches are first merged in this many groups, so that no task receives all of them.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return spark_partition_id() % _MERGE_GROUPS


def build_hll_sketches(
    df: DataFrame, group_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return each group's exact ``rows`` count and a HyperLogLog ``summary`` of its keys; nulls compare equal."""
    sketch = hll_sketch_agg(row_hash(*key_cols), _DISTINCT_PRECISION)
    return df.groupBy(group_col).agg(expr("count(*) AS rows"), sketch.alias("summary"))


def estimate_distinct(sketches: DataFrame, group_col: str) -> DataFrame:
    """Return ``rows`` and estimated ``distinct_keys`` per sketch, and for their union with a null ``group_col``."""
    per_group = sketches.selectExpr(
        identifier(group_col), "rows", "hll_sketch_estimate(summary) AS distinct_keys"
    )
    overall = sketches.agg(
        expr("coalesce(sum(rows), 0) AS rows"),
        expr("hll_sketch_estimate(hll_union_agg(summary)) AS distinct_keys"),
    )
    return per_group.unionByName(overall, allowMissingColumns=True)


def estimate_quantiles(
    df: DataFrame, group_col: str, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return a quantile ``estimate`` and the exact ``value_count`` per group, ``measure`` and ``percent``.

    Only finite values are included, and each estimate is an observed value. A frequent group has a
    partial sketch in every task, so the sketches are merged in two stages.
    """
    values = df.select(
        group_col,
        *(finite_or_null(name).cast("double").alias(name) for name in measures),
    )
    sketch_structs = ", ".join(
        f"""struct({literal(name)} AS measure, count({identifier(name)}) AS value_count,
            kll_sketch_agg_double({identifier(name)}, {_QUANTILE_SKETCH_SIZE}) AS sketch)"""
        for name in measures
    )
    merged = (
        values.groupBy(group_col, _merge_group())
        .agg(expr(f"array({sketch_structs}) AS sketches"))
        .selectExpr(identifier(group_col), "inline(sketches)")
        .where("value_count > 0")
        .groupBy(group_col, "measure")
        .agg(
            expr("sum(value_count) AS value_count"),
            expr(f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
    )
    fractions = ", ".join(literal(percentile / 100) for percentile in percentiles)
    return (
        merged.withColumn(
            "estimates",
            expr(f"kll_sketch_get_quantile_double(sketch, array({fractions}))"),
        )
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .selectExpr(
            identifier(group_col),
            "measure",
            f"array({', '.join(map(str, percentiles))})[position] AS percent",
            "value_count",
            "estimate",
        )
    )


def frequent_items(
    df: DataFrame, item: Column, one_in: int, min_count: int = 1
) -> DataFrame:
    """Find heavy hitters: strings that occur in at least one in ``one_in`` rows and at least ``min_count`` times.

    Returns ``item`` and ``estimated_rows``, with no false negatives. Counts are never underestimated,
    and are overestimated by less than half the threshold: a Misra-Gries sketch with m counters has an
    error of at most 2.7 n / m on n rows, and there are eight counters for each item that could qualify.
    """
    num_counters = 8 * one_in
    partial_sketches = (
        df.select(item.alias("item"))
        .groupBy(_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters}) AS summary"),
            expr("count(*) AS rows"),
        )
    )
    # Group by a constant because approx_top_k_combine fails in a task that has no input sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(summary, {num_counters}) AS summary"),
        expr("sum(rows) AS rows"),
    )
    return (
        merged.selectExpr(
            "rows", f"inline(approx_top_k_estimate(summary, {2 * one_in}))"
        )
        .where(f"count >= greatest({min_count}, rows div {one_in})")
        .selectExpr("item", "count AS estimated_rows")
    )

"""Tests for global ranks and prefix sums, compared with results from a single sorted list."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql.functions import desc

from tests.comparing import assert_rows
from tripline.operators.ordering import with_rank, with_exclusive_prefix_sum
from tripline.session import using_settings


@pytest.fixture
def many_ranges(spark):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark


def test_rank_is_global_across_range_partitions(many_ranges):
    df = many_ranges.range(0, 500, 1, 5).selectExpr("id * 37 % 500 AS value")
    assert_rows(
        with_rank(df, [desc("value")], "rank"),
        [(value, 500 - value) for value in range(500)],
    )


def test_tied_rows_get_consecutive_ranks(many_ranges):
    ranked_df = with_rank(
        many_ranges.range(9).selectExpr("id % 2 AS value"), ["value"], "rank"
    )
    assert_rows(ranked_df, [(int(rank > 5), rank) for rank in range(1, 10)])


def test_prefix_sum_spans_range_partitions_and_ignores_nulls(many_ranges):
    df = many_ranges.range(0, 500, 1, 5).selectExpr(
        "499 - id AS key", "nullif((499 - id) % 7, 0) AS amount"
    )
    prefix_sums = itertools.accumulate((key % 7 for key in range(499)), initial=0)
    assert_rows(
        with_exclusive_prefix_sum(df, ["key"], "amount", "before").drop("amount"),
        enumerate(prefix_sums),
    )


def test_empty_input_returns_no_rows(spark):
    assert with_rank(spark.range(0), ["id"], "rank").collect() == []
    assert (
        with_exclusive_prefix_sum(spark.range(0), ["id"], "id", "before").collect()
        == []
    )

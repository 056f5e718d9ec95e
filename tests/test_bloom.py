"""Tests for the uniqueness check's Bloom prefilter, using a group-by count as the baseline."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows, collect_sorted_rows, sum_shuffle_metric
from tripline.functions.keys import surrogate_key
from tripline.operators import checks
from tripline.operators.bloom import bloom_semi_join, find_duplicate_candidates
from tripline.operators.frames import create_local_df


@pytest.fixture
def trips(spark):
    """Return skewed data where a third of the rows share one id and a few other ids appear twice."""
    number_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN id + 1 ELSE nullif(id, 5) END AS number"
    return (
        spark.range(90_000, numPartitions=4)
        .selectExpr(number_expr)
        .withColumn("id", surrogate_key("number"))
    )


def count_duplicate_ids(df):
    return df.groupBy("id").count().where("count > 1")


@pytest.mark.parametrize(
    "check", [checks.unique("id"), checks.unique_key("id", ["number"])]
)
def test_duplicate_ids_match_baseline_with_under_half_the_shuffle_bytes(trips, check):
    actual_df = check.violations(trips)
    baseline_df = count_duplicate_ids(trips)
    assert (
        sum_shuffle_metric(actual_df, "shuffleBytesWritten")
        < sum_shuffle_metric(baseline_df, "shuffleBytesWritten") / 2
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(baseline_df)


def test_single_pass_duplicate_count_shuffles_packed_ids(trips):
    actual_df = checks.count_failures(trips, {"id_unique": checks.unique("id")})
    baseline_df = count_duplicate_ids(trips)
    assert sum_shuffle_metric(
        actual_df, "shuffleBytesWritten"
    ) < 0.7 * sum_shuffle_metric(baseline_df, "shuffleBytesWritten")
    assert_rows(actual_df, [("id_unique", baseline_df.count())])


def test_hex_id_does_not_collide_with_similar_strings_or_its_raw_bytes(spark):
    key = b"JKLMNOjklmnoJKLM".hex()
    texts = [
        key,
        key.upper(),
        "JKLMNOjklmnoJKLM",
        "JKLMNOjklmnoJKL",
        "JKLMNOjklmnoJKL\0",
        "JKLMNOjklmnoJKLM\0",
    ]
    texts += [
        "",
        "\0",
        "0" * 31,
        "0" * 32,
        "0" * 33,
        "g" * 32,
        "é" * 16,
        " " + key[1:],
        key[:-1] + "\n",
    ]
    duplicate_counts = {text: 2 + i for i, text in enumerate(texts)}
    values = [
        (text,)
        for text, count in {**duplicate_counts, None: 2, "once": 1}.items()
        for _ in range(count)
    ]
    df = create_local_df(spark, values, "id string")
    assert_rows(checks.unique("id").violations(df), list(duplicate_counts.items()))
    assert_rows(
        checks.count_failures(df, {"unique": checks.unique("id")}),
        [("unique", len(texts))],
    )


def test_undersized_bloom_filter_has_no_false_negatives(trips):
    candidates_df = find_duplicate_candidates(trips, col("id"), word_bits=2)
    assert candidates_df.count() > 60_000 and collect_sorted_rows(
        count_duplicate_ids(candidates_df)
    ) == collect_sorted_rows(count_duplicate_ids(trips))


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(trips):
    keys_df = trips.where("number BETWEEN 0 AND 999")
    matched_df = bloom_semi_join(trips, keys_df, "id")
    assert (
        keys_df.exceptAll(matched_df).isEmpty()
        and matched_df.count() < keys_df.count() + 5
    )
    assert bloom_semi_join(trips, keys_df.limit(0), "id").isEmpty()

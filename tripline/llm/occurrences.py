"""Skew-tolerant detection of the first and subsequent occurrences of a text span.

An occurrence is a row with an ``id`` and a position: its document's ``doc_id`` and ``key``, and the
offset ``at`` within that document. Positions are ordered by those three columns, null ``doc_id`` last.

Occurrences are shuffled once. Each ID is salted in proportion to its frequency, so a window partition holds about
``rows_per_salt`` rows at any corpus size. A partially aggregated minimum then combines the first row of each salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, count, expr, rank

from tripline.operators.frames import checkpoint_with_metrics
from tripline.operators.joins import lookup_join

ROWS_PER_SALT = 1000
_SAMPLED_PER_SALT = 10
_POSITION_SQL = "struct(doc_id IS NULL AS unnamed, doc_id, key, at)"


def sample_for_skew(df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Sample enough occurrences, or their source documents, to estimate which IDs need salting."""
    return df.sample(min(_SAMPLED_PER_SALT / rows_per_salt, 1.0), seed=0)


def salt_hot_keys(occurrences_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Spread each ``id`` that is frequent in the sample over ``salt`` values starting at 1; other IDs get salt 0.

    The sample affects only partitioning, never the result.
    """
    salt_counts_df = (
        sample_df.groupBy("id")
        .agg(expr(f"count(*) div {_SAMPLED_PER_SALT} + 1 AS salts"))
        .where("salts > 1")
    )
    salt = expr("int(coalesce(pmod(hash(key, at), salts) + 1, 0))")
    return (
        lookup_join(occurrences_df, salt_counts_df, ["id"])
        .withColumn("salt", salt)
        .drop("salts")
    )


def corpus_order() -> list[Column | str]:
    """Return the sort keys that order occurrences by position in the corpus."""
    return [asc_nulls_last("doc_id"), "key", "at"]


def is_duplicate_within_salt(*partition_cols: str) -> Column:
    """Return whether an earlier occurrence has the same ``id``, ``salt`` and ``partition_cols`` values."""
    return (
        rank().over(
            Window.partitionBy("id", "salt", *partition_cols).orderBy(*corpus_order())
        )
        > 1
    )


def flag_duplicates_across_salts(ranked_df: DataFrame, dedup_key: str) -> DataFrame:
    """Extend the per-``salt`` duplicate flag ``later`` across all occurrences with the same ``dedup_key`` value."""
    is_first_in_salt = "salt > 0 AND NOT later"
    ranked_df, metrics = checkpoint_with_metrics(
        ranked_df, finalists=f"count_if({is_first_in_salt})"
    )
    if not metrics["finalists"]:
        return ranked_df
    first_per_salt_df = ranked_df.where(is_first_in_salt)
    first_per_key_df = first_per_salt_df.groupBy(dedup_key).agg(
        expr(f"min({_POSITION_SQL}) AS first")
    )
    flagged_df = (
        lookup_join(first_per_salt_df, first_per_key_df, [dedup_key])
        .withColumn("later", expr(f"{_POSITION_SQL} > first"))
        .drop("first")
    )
    return ranked_df.where(f"NOT ({is_first_in_salt})").unionByName(flagged_df)


def find_subsequent_occurrences(
    occurrences_df: DataFrame, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return ``key`` and ``at`` for every occurrence except the first of each ``id``."""
    occurrences_df = occurrences_df.select("id", "doc_id", "key", "at")
    ranked_df = salt_hot_keys(
        occurrences_df, sample_for_skew(occurrences_df, rows_per_salt)
    ).withColumn("later", is_duplicate_within_salt())
    return (
        flag_duplicates_across_salts(ranked_df.where("later OR salt > 0"), "id")
        .where("later")
        .select("key", "at")
    )


def find_duplicated_occurrences(
    occurrences_df: DataFrame, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return ``key`` and ``at`` for every occurrence whose ``id`` appears more than once."""
    occurrences_df = occurrences_df.select("id", "key", "at")
    occurrence_count = count("*").over(Window.partitionBy("id", "salt"))
    counted_df = salt_hot_keys(
        occurrences_df, sample_for_skew(occurrences_df, rows_per_salt)
    ).withColumn("holders", occurrence_count)
    return counted_df.where("holders > 1 OR salt > 0").select("key", "at")

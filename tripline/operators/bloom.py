"""Prefilter rows before a shuffle using a Bloom filter stored as a small DataFrame.

The high bits of a hash select a 64-bit word, and the low bits set three bits in it. The filter has one
row per non-empty word, so it is tiny for few keys and never exceeds ``2 ** WORD_BITS`` rows, which makes
it safe to broadcast. More keys only raise the false positive rate: callers compare the remaining rows
exactly, so correctness is unaffected. With ten million keys, the false positive rate is about 5%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

WORD_BITS = 20

_MASK = "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(_hash >> 6 & 63)) | shiftleft(1L, int(_hash >> 12 & 63))"


def _apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, word_bits: int
) -> DataFrame:
    word_index_sql = f"shiftrightunsigned(_hash, {64 - word_bits})"
    bloom_df = build_df.groupBy(expr(f"{word_index_sql} AS _word")).agg(
        expr(f"bit_or({_MASK}) AS _bits")
    )
    has_all_bits = expr(f"{word_index_sql} = _word AND ({_MASK}) & ~_bits = 0")
    return probe_df.join(broadcast(bloom_df), has_all_bits, "left_semi").drop("_hash")


def bloom_semi_join(
    df: DataFrame, other_df: DataFrame, key: str, word_bits: int = WORD_BITS
) -> DataFrame:
    """Return all rows whose ``key`` occurs in ``other_df``, plus false positives, without shuffling ``df``."""
    probe_df, build_df = (
        side.withColumn("_hash", xxhash64(key)) for side in (df, other_df)
    )
    return _apply_bloom_filter(probe_df, build_df, word_bits)


def find_duplicate_candidates(
    df: DataFrame, value: Column, word_bits: int = WORD_BITS
) -> DataFrame:
    """Return all rows with a duplicate ``value``, plus false positives.

    The first pass shuffles only an 8-byte hash per value. The second pass is skipped if no hash repeats.
    """
    hashed_df = df.withColumn("_hash", xxhash64(value))
    return _apply_bloom_filter(
        hashed_df, hashed_df.groupBy("_hash").count().where("count > 1"), word_bits
    )

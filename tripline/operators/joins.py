"""A lookup join that handles skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType

from tripline.functions.sql_text import identifier
from tripline.operators.frames import checkpoint_with_metrics

BROADCAST_BYTES = 32 * 1024 * 1024
# A key is hot if its share of rows exceeds 1 / HOT_KEY_PARTS or one shuffle partition's share, whichever is smaller.
HOT_KEY_PARTS = 1000
_ROUTING_SAMPLE = 0.01
_ROW_OVERHEAD_BYTES = 16


def _bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size in bytes in a broadcast row."""
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({value_sql}), 0)"
    if data_type.typeName() in ("array", "map", "struct", "binary", "variant"):
        return f"24 + 2 * coalesce(octet_length(CAST({value_sql} AS STRING)), 0)"
    return "8"


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its estimated broadcast size in bytes."""
    row_bytes_sql = " + ".join(
        _bytes_sql(identifier(field.name), field.dataType) for field in df.schema
    )
    df, metrics = checkpoint_with_metrics(
        df, bytes=f"coalesce(sum({_ROW_OVERHEAD_BYTES} + {row_bytes_sql}), 0)"
    )
    return df, metrics["bytes"]


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, keeping a single copy of the join keys."""
    key_aliases = {name: f"lookup_{name}" for name in on}
    join_condition = " AND ".join(
        f"{identifier(a)} <=> {identifier(b)}" for a, b in key_aliases.items()
    )
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the hot keys found by sampling, or None if there are none.

    ``_salts`` is the number of shuffle partitions each key would fill. The number of hot keys is less
    than ``HOT_KEY_PARTS`` or the shuffle partition count, whichever is greater.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df, metrics = checkpoint_with_metrics(
        rows.select(*on)
        .sample(_ROUTING_SAMPLE, seed=0)
        .groupBy(*on)
        .agg(expr("count(*) AS seen")),
        total="coalesce(sum(seen), 0)",
        largest="coalesce(max(seen), 0)",
    )
    threshold = metrics["total"] // max(HOT_KEY_PARTS, num_partitions)
    if metrics["largest"] <= threshold:
        return None
    num_salts = expr(
        f"int(ceil(seen / {metrics['total']} * {num_partitions})) AS _salts"
    )
    return counts_df.where(f"seen > {threshold}").select(*on, num_salts)


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, hot: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a sort-merge join that salts each hot key's rows and replicates its lookup row for every salt.

    The salt is derived from the partition ID, so identical rows are split too and task retries assign the same salts.
    """
    salted_df, replicated_df = (
        _null_safe_join(side, hot, on, "left")
        .withColumn("_salt", expr(salt_sql))
        .drop("_salts")
        for side, salt_sql in (
            (rows, "spark_partition_id() % coalesce(_salts, 1)"),
            (lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
        )
    )
    return _null_safe_join(
        salted_df, replicated_df.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have one row per key, using null-safe equality.

    The lookup is materialized once, and broadcast if its estimated size is small enough. Otherwise,
    rows with hot keys are broadcast-joined to just those keys' lookup rows, and only the remaining
    rows are shuffled. If even that subset of the lookup is too large to broadcast, hot keys are salted.
    Sampling for hot keys only affects the join strategy, never the result.
    AQE skew handling alone is not enough, because it skips joins whose input is an aggregate.

    ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    lookup_df, lookup_bytes = _materialize_with_size(lookup_df)
    if lookup_bytes <= broadcast_bytes:
        return _null_safe_join(rows, broadcast(lookup_df), on, how)

    hot_keys_df = find_hot_keys(rows, on)
    if hot_keys_df is None:
        return _null_safe_join(rows, lookup_df.hint("merge"), on, how)
    hot_keys_df = broadcast(hot_keys_df)
    hot_lookup_df, hot_lookup_bytes = _materialize_with_size(
        _null_safe_join(lookup_df, hot_keys_df, on, "left_semi")
    )
    if hot_lookup_bytes > max(broadcast_bytes, BROADCAST_BYTES):
        return _salted_join(rows, lookup_df, hot_keys_df, on, how)
    hot_df = _null_safe_join(
        _null_safe_join(rows, hot_keys_df, on, "left_semi"),
        broadcast(hot_lookup_df),
        on,
        how,
    )
    cold_df = _null_safe_join(
        _null_safe_join(rows, hot_keys_df, on, "left_anti"),
        lookup_df.hint("merge"),
        on,
        how,
    )
    return hot_df.unionByName(cold_df)

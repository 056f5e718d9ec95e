"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripline.functions.sql_text import identifier, literal

# These must match the separator and null placeholder used to hash existing trip ids.
KEY_SEPARATOR = "-"
KEY_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def key_text_sql(columns: Sequence[str]) -> str:
    """Return SQL that concatenates the columns into the hash input for a surrogate key."""
    if not columns:
        raise ValueError("a surrogate key needs at least one column")
    parts = (
        f"coalesce(CAST({identifier(name)} AS STRING), {literal(KEY_NULL_PLACEHOLDER)})"
        for name in columns
    )
    return f"concat_ws({literal(KEY_SEPARATOR)}, {', '.join(parts)})"


def surrogate_key_sql(columns: Sequence[str]) -> str:
    """Return the SQL expression for :func:`surrogate_key`."""
    return f"md5({key_text_sql(columns)})"


def surrogate_key(*columns: str) -> Column:
    """Hash the columns, in order, to 32 hex digits. The key is never null, and null and '' hash differently."""
    return expr(surrogate_key_sql(columns))


def pack_key_sql(key_sql: str) -> str:
    """Return SQL that losslessly packs a string as binary. Only surrogate keys pack to 16 bytes (down from 32)."""
    unhex_sql = f"IF(octet_length({key_sql}) = 32 AND {key_sql} = lower({key_sql}), unhex({key_sql}), NULL)"
    return f"coalesce({unhex_sql}, IF(octet_length({key_sql}) < 16, binary({key_sql}), binary({key_sql}) || X'00'))"


def unpack_key_sql(packed_key: str) -> str:
    """Return SQL that reverses :func:`pack_key_sql`."""
    length_sql = f"length({packed_key})"
    return f"IF({length_sql} = 16, lower(hex({packed_key})), string(substr({packed_key}, 1, {length_sql} - int({length_sql} > 16))))"


def row_hash(*columns: str) -> Column:
    """Compute a fast 64-bit hash of the columns. Null flags are included because ``xxhash64`` skips nulls."""
    return expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(identifier, columns))})"
    )

"""Derive delivery names from file URIs. A delivery is a file or a directory of part files in the input directory.

A Spark partition directory named ``file_name=<name>`` resolves to ``<name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripline.functions.sql_text import literal
from tripline.storage import files

_PARTITION_PREFIX = "file_name="


def _url_decode_sql(expr: str) -> str:
    return f"IF(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"


def _relative_path_sql(spark: SparkSession, folder: str) -> str:
    prefix = files.uri_path(spark, folder) + "/"
    return f"substr(file_name, instr(file_name, {literal(prefix)}) + {len(prefix)})"


def _decode_file_name(encoded_sql: str) -> Column:
    name = _url_decode_sql(encoded_sql)
    partition_value = _url_decode_sql(f"substr({name}, {len(_PARTITION_PREFIX) + 1})")
    return F.expr(
        f"IF(startswith({name}, '{_PARTITION_PREFIX}'), {partition_value}, {name})"
    )


def delivery_name(spark: SparkSession, folder: str) -> Column:
    """Return the first path component of the ``file_name`` URI relative to ``folder``."""
    return _decode_file_name(
        f"substring_index({_relative_path_sql(spark, folder)}, '/', 1)"
    )


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of the ``file_name`` URI relative to ``folder``."""
    return _decode_file_name(_relative_path_sql(spark, folder))

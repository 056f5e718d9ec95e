"""Data profiling: column statistics, type inference and candidate key analysis."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from tripline.functions.numbers import (
    NUMERIC_PATTERN,
    SIGNED_DIGITS_PATTERN,
    finite_or_null,
    is_missing,
)
from tripline.functions.sql_text import identifier, literal
from tripline.operators.frames import create_local_df
from tripline.operators.multisets import count_copies

# From narrowest to widest: each type can hold the values of those before it.
DETECTED_TYPES = ("empty", "bigint", "double", "string")
_MISSING_MARKERS_SQL = "('', 'NA', 'NaN')"


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, numeric range and maximum string length.

    NaN is treated as null, and the range covers finite values only. The table is scanned once, and
    partial aggregation means each task shuffles each distinct value only once.
    """
    stack_args = []
    for position, field in enumerate(rows.schema):
        column = identifier(field.name)
        int_expr = double_expr = string_expr = "NULL"
        if isinstance(field.dataType, IntegralType):
            int_expr = column
        elif isinstance(field.dataType, DoubleType | FloatType):
            double_expr = f"nanvl({column}, NULL)"
        else:
            string_expr = column
            double_expr = column if isinstance(field.dataType, NumericType) else "NULL"
        stack_args.append(
            f"{position}, CAST({int_expr} AS BIGINT), CAST({double_expr} AS DOUBLE), CAST({string_expr} AS STRING)"
        )

    stacked = rows.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, whole, real, text)"
    )
    value_counts = count_copies(stacked).selectExpr(
        "*",
        "coalesce(real, whole) AS number",
        "coalesce(real, whole) IS NULL AND text IS NULL AS is_null",
    )
    column_stats = value_counts.groupBy("position").agg(
        expr("sum(copies) AS row_count"),
        expr("sum(IF(is_null, copies, 0)) AS null_count"),
        expr("count_if(NOT is_null) AS distinct_count"),
        F.min(finite_or_null("number")).alias("min_number"),
        F.max(finite_or_null("number")).alias("max_number"),
        expr("max(length(text)) AS max_length"),
    )
    column_metadata = create_local_df(
        rows.sparkSession,
        [
            (i, field.name, isinstance(field.dataType, StringType))
            for i, field in enumerate(rows.schema)
        ],
        "position int, column_name string, is_text boolean",
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("row_count", "null_count", "distinct_count")
    )
    return column_metadata.join(column_stats, "position", "left").selectExpr(
        "column_name",
        *count_exprs,
        "min_number",
        "max_number",
        "IF(is_text, max_length, NULL) AS max_length",
    )


def detect_types(rows: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, per group.

    Returns ``missing_cells``, ``detected_type`` and ``common_type``, the column's widest type across
    all groups. Where the two types differ, per-file schema inference would be inconsistent.
    """
    summary_exprs = []
    for name in columns:
        column = identifier(name)
        missing = f"coalesce({column} IN {_MISSING_MARKERS_SQL}, TRUE)"
        type_rank = f"""CASE
            WHEN {missing} THEN 0
            WHEN {column} RLIKE {SIGNED_DIGITS_PATTERN}
                THEN IF(octet_length({column}) < 19 OR try_cast({column} AS BIGINT) IS NOT NULL, 1, 2)
            WHEN {column} RLIKE {NUMERIC_PATTERN} THEN 2
            ELSE 3
        END"""
        summary_exprs.append(
            f"struct({literal(name)} AS column_name, count_if({missing}) AS missing_cells, max({type_rank}) AS width)"
        )
    group_types = (
        rows.groupBy(group_col)
        .agg(expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .selectExpr(identifier(group_col), "inline(summaries)")
    )
    common_types = group_types.groupBy("column_name").agg(
        expr("max(width) AS common_width")
    )
    type_names = f"array({', '.join(map(literal, DETECTED_TYPES))})"
    # One row per column of the table, so it is always small enough to broadcast.
    return group_types.join(broadcast(common_types), "column_name").selectExpr(
        identifier(group_col),
        "column_name",
        "missing_cells",
        f"{type_names}[width] AS detected_type",
        f"{type_names}[common_width] AS common_type",
    )


def profile_coercion_losses(
    rows: DataFrame, group_col: str, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count total ``cells``, ``missing`` values and values ``lost`` to type coercion, per group and column.

    ``commonest_lost`` is the most frequent unparseable string, with ties broken by the lowest value.
    """
    parse_results = rows.select(
        group_col,
        *(is_missing(name).alias(f"missing_{i}") for i, name in enumerate(parsers)),
        *(
            when(~is_missing(name) & parse(name).isNull(), col(name)).alias(f"lost_{i}")
            for i, (name, parse) in enumerate(parsers.items())
        ),
    )
    # Nearly all rows parse cleanly, so aggregating first leaves very few rows to unpivot.
    stack_args = ", ".join(
        f"{literal(name)}, missing_{i}, lost_{i}" for i, name in enumerate(parsers)
    )
    value_counts = (
        count_copies(parse_results)
        .selectExpr(
            identifier(group_col),
            "copies",
            f"stack({len(parsers)}, {stack_args}) AS (column_name, is_missing, text)",
        )
        .groupBy(group_col, "column_name", "is_missing", "text")
        .agg(expr("sum(copies) AS copies"))
    )
    return value_counts.groupBy(group_col, "column_name").agg(
        expr("sum(copies) AS cells"),
        expr("sum(IF(is_missing, copies, 0)) AS missing"),
        expr("sum(IF(text IS NULL, 0, copies)) AS lost"),
        expr(
            "min(IF(text IS NULL, NULL, struct(-copies, text))).text AS commonest_lost"
        ),
    )


def audit_keys(rows: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute uniqueness metrics for each candidate key, treating nulls as equal.

    ``repeated_keys`` counts keys with multiple rows, ``conflicting_keys`` counts keys whose rows
    differ in any column, and ``surplus_rows`` counts the rows that deduplicating by key would remove.
    """
    key_columns = list(
        dict.fromkeys(name for columns in keys.values() for name in columns)
    )
    stack_args = ", ".join(
        ", ".join(
            [
                str(i),
                *(
                    identifier(name) if name in columns else "NULL"
                    for name in key_columns
                ),
            ]
        )
        for i, columns in enumerate(keys.values())
    )
    key_aliases = [f"part_{i}" for i in range(len(key_columns))]
    key_counts = (
        count_copies(rows)
        .selectExpr(
            "copies",
            f"stack({len(keys)}, {stack_args}) AS (position, {', '.join(key_aliases)})",
        )
        .groupBy("position", *key_aliases)
        .agg(expr("sum(copies) AS size"), expr("count(*) AS variants"))
    )
    metrics = {
        "distinct_keys": "count(*)",
        "repeated_keys": "count_if(size > 1)",
        "conflicting_keys": "count_if(variants > 1)",
        "surplus_rows": "sum(size - 1)",
        "largest_group": "max(size)",
    }
    key_stats = key_counts.groupBy("position").agg(
        *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    key_names = create_local_df(
        rows.sparkSession, enumerate(keys), "position int, key_name string"
    )
    return key_names.join(key_stats, "position", "left").selectExpr(
        "key_name", *(f"coalesce({name}, 0) AS {name}" for name in metrics)
    )

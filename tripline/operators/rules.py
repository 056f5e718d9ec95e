"""Data quality checks configured in a rule table instead of in code."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from tripline.functions.sql_text import identifier, literal
from tripline.operators import checks
from tripline.operators.frames import collect_bounded, create_local_df

MAX_RULES = 10_000

_CANONICAL_INTEGER = re.compile(r"0|-?[1-9][0-9]{0,18}")


def _normalize_bound(value: float | None) -> float | None:
    return None if value is None or math.isnan(value) else value


def _build_rule_check(rule: Row, data_type: DataType | None) -> checks.Check | None:
    """Build the check for a rule, or return None if the rule is invalid for its column."""
    if data_type is None:
        return None
    column = rule.column_name
    is_numeric = isinstance(data_type, NumericType)
    accepted_strings = [text for text in rule.accepted or [] if text is not None]
    match rule.kind:
        case "not_null":
            return checks.not_null(column)
        case "unique":
            return checks.unique(column)
        case "between" if is_numeric:
            return checks.between(
                column,
                _normalize_bound(rule.min_value),
                _normalize_bound(rule.max_value),
            )
        case "positive" if is_numeric:
            return checks.positive(column)
        case "accepted_values" if isinstance(data_type, StringType):
            return checks.accepted_values(column, accepted_strings)
        case "accepted_values" if isinstance(data_type, IntegralType):
            # Values are compared as strings, so an entry such as '01' matches no integer.
            accepted_ints = [
                int(text)
                for text in accepted_strings
                if _CANONICAL_INTEGER.fullmatch(text)
            ]
            return checks.accepted_values(column, accepted_ints)
    return None


def _nan_as_null(df: DataFrame) -> DataFrame:
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {name: expr(f"nanvl({identifier(name)}, NULL)") for name in float_cols}
    )


def run_rules(
    df: DataFrame, rules: DataFrame, month_col: str = "load_month"
) -> DataFrame:
    """Validate ``df`` against a rule table and return ``rule_id``, ``rows_checked``, ``failures`` and ``status``.

    A rule has ``rule_id``, ``column_name``, ``kind`` (not_null, unique, between, positive or
    accepted_values), ``min_value``, ``max_value``, ``accepted``, and ``only_month`` to restrict it
    to one month. NaN is treated as null. A rule with an unknown column or kind, or an incompatible
    column type, is reported as ``invalid`` and does not stop the others.

    Rules are configuration: they are collected to the driver and compiled into regular checks, so
    any number of rules takes two scans.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    suite: dict[str, checks.Check] = {}
    rule_mappings = []
    for rule in collect_bounded(rules, "rules", MAX_RULES):
        check = _build_rule_check(rule, column_types.get(rule.column_name))
        if check is None:
            rule_mappings.append((rule.rule_id, None, None))
            continue
        scope = "TRUE"
        if rule.only_month is not None:
            scope = f"{identifier(month_col)} = {literal(rule.only_month)}"
        # Key each check by its rule definition so that duplicate rules run only once.
        check_name = repr(
            [value for key, value in rule.asDict().items() if key != "rule_id"]
        )
        suite[check_name], suite[scope] = check.where(scope), checks.EVERY_ROW.where(
            scope
        )
        rule_mappings.append((rule.rule_id, scope, check_name))

    counts = checks.count_failures(_nan_as_null(df), suite)
    counts_by_name = counts.agg(
        expr("map_from_entries(collect_list((check_name, failures)))")
    ).scalar()
    return (
        create_local_df(
            df.sparkSession,
            rule_mappings,
            "rule_id bigint, scope string, check_name string",
        )
        .withColumn("counts", counts_by_name)
        .selectExpr(
            "rule_id", "counts[scope] AS rows_checked", "counts[check_name] AS failures"
        )
        .selectExpr(
            "*",
            "CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'invalid' END AS status",
        )
    )

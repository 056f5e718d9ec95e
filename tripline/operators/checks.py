"""Data quality checks. A check passes when it finds no violations.

A condition that evaluates to NULL is not a violation, so only the null checks flag nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tripline.functions.keys import key_text_sql, pack_key_sql, unpack_key_sql
from tripline.functions.sql_text import LiteralValue, identifier, is_in_sql, literal
from tripline.operators.bloom import find_duplicate_candidates
from tripline.operators.frames import union_all


def _and_sql(left: str, right: str) -> str:
    return right if left == "TRUE" else f"({left}) AND ({right})"


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. ``fault`` is the SQL predicate that matches invalid rows.

    As with every check, ``scope`` is the predicate that selects the rows it applies to.
    """

    fault: str
    scope: str = "TRUE"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows unchanged."""
        return df.where(self.fault)

    def where(self, scope: str) -> RowCheck:
        """Return a copy of this check restricted to rows matching a SQL predicate."""
        return RowCheck(_and_sql(scope, self.fault), _and_sql(self.scope, scope))


@dataclass(frozen=True)
class ValueCheck:
    """A check that flags column values occurring in at least ``least`` rows that match ``fault``.

    ``made_from`` is a SQL expression for the value's source, for when that is cheaper to compute than the value.
    """

    column: str
    fault: str
    least: int = 1
    scope: str = "TRUE"
    made_from: str | None = None

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each invalid value with its exact row count, ``n_records``.

        Duplicate checks on string or binary columns prefilter by hash to avoid shuffling unique values.
        Any remaining candidate surrogate keys are packed to half their size for the shuffle.
        """
        column = identifier(self.column)
        candidates_df = df.where(self.fault)
        dtype = df.select(column).dtypes[0][1]
        if self.least > 1 and dtype in ("string", "binary"):
            candidates_df = find_duplicate_candidates(
                candidates_df, expr(self.made_from or column)
            )
        key_sql, value_sql = (
            (pack_key_sql(column), unpack_key_sql("key"))
            if dtype == "string"
            else (column, "key")
        )
        counts_df = (
            candidates_df.selectExpr(f"{key_sql} AS key")
            .groupBy("key")
            .agg(expr("count(*) AS n_records"))
        )
        return counts_df.where(f"n_records >= {self.least}").selectExpr(
            f"{value_sql} AS {column}", "n_records"
        )

    def where(self, scope: str) -> ValueCheck:
        """Return a copy of this check restricted to rows matching a SQL predicate."""
        return replace(
            self, fault=_and_sql(scope, self.fault), scope=_and_sql(self.scope, scope)
        )


@dataclass(frozen=True)
class TableCheck:
    """A table-level check defined by a function that takes a DataFrame and returns its violations."""

    violations: Callable[[DataFrame], DataFrame]
    scope: str = "TRUE"

    def where(self, scope: str) -> TableCheck:
        """Return a copy of this check restricted to rows matching a SQL predicate."""
        return TableCheck(
            lambda df: self.violations(df.where(scope)), _and_sql(self.scope, scope)
        )


Check = RowCheck | ValueCheck | TableCheck

# Every row fails this check, so its failure count is the number of rows in scope.
EVERY_ROW = RowCheck("TRUE")


def not_null(column: str) -> RowCheck:
    """Flag rows where the column is null."""
    return RowCheck(f"{identifier(column)} IS NULL")


def between(
    column: str, low: LiteralValue = None, high: LiteralValue = None
) -> RowCheck:
    """Flag rows outside the inclusive bounds. A bound of None leaves that side unbounded."""
    name = identifier(column)
    conditions = [
        f"{name} {op} {literal(bound)}"
        for op, bound in (("<", low), (">", high))
        if bound is not None
    ]
    return RowCheck(" OR ".join(conditions) or "FALSE")


def positive(column: str) -> RowCheck:
    """Flag rows where the column is zero or negative."""
    return RowCheck(f"{identifier(column)} <= 0")


def non_negative(column: str) -> RowCheck:
    """Flag rows where the column is negative."""
    return between(column, low=0)


def expression_is_true(expression: str) -> RowCheck:
    """Flag rows where a SQL expression over the table's columns is false."""
    return RowCheck(f"NOT ({expression})")


def one_of(column: str, values: Sequence[LiteralValue]) -> RowCheck:
    """Flag rows whose non-null value does not exactly match one of ``values``."""
    is_accepted = is_in_sql(column, (value for value in values if value is not None))
    return RowCheck(f"{identifier(column)} IS NOT NULL AND NOT {is_accepted}")


def no_nulls_in_columns() -> TableCheck:
    """Flag rows with a null in any column. Columns are resolved when the check runs."""
    return TableCheck(
        lambda df: df.where(" OR ".join(not_null(name).fault for name in df.columns))
    )


def unique(column: str) -> ValueCheck:
    """Flag duplicate values, each with its ``n_records``."""
    return ValueCheck(column, f"{identifier(column)} IS NOT NULL", least=2)


def unique_key(column: str, source_columns: Sequence[str]) -> ValueCheck:
    """Like :func:`unique`, but for a surrogate key whose source columns are still present.

    The key is only computed for duplicate candidates.
    """
    return ValueCheck(column, "TRUE", least=2, made_from=key_text_sql(source_columns))


def accepted_values(column: str, values: Sequence[LiteralValue]) -> ValueCheck:
    """Flag distinct values that are not in ``values``, each with its ``n_records``."""
    return ValueCheck(column, one_of(column, values).fault)


def find_missing_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], first_of: str | None = None
) -> DataFrame:
    """Find, in one scan, the foreign key values missing from each column's single-column parent DataFrame.

    Returns ``column_name``, ``missing_value`` and ``n_records``. If ``first_of`` is set, that column's
    minimum is added as ``first_<name>``. All key columns must have the same type. Rows are aggregated
    before the join, so a hot key is joined only once.
    """
    extra_columns = [identifier(first_of)] if first_of else []
    stack_args = ", ".join(
        f"{literal(column)}, {identifier(column)}" for column in parents
    )
    counts_df = (
        df.selectExpr(
            f"stack({len(parents)}, {stack_args}) AS (column_name, missing_value)",
            *extra_columns,
        )
        .where("missing_value IS NOT NULL")
        .groupBy("column_name", "missing_value")
        .agg(
            expr("count(*) AS n_records"),
            *(F.min(name).alias(f"first_{first_of}") for name in extra_columns),
        )
    )
    keys_df = union_all(
        parent.toDF("key").withColumn("child", lit(column))
        for column, parent in parents.items()
    )
    # Wrapping the join key in a struct stops Spark from repeating the aggregation for each parent.
    keys_df = keys_df.selectExpr("struct(child, key) AS known").distinct()
    return counts_df.join(
        keys_df,
        expr("column_name = known.child AND missing_value = known.key"),
        "left_anti",
    )


def relationships(
    column: str, parent_df: DataFrame, parent_column: str, first_of: str | None = None
) -> TableCheck:
    """Flag foreign key values missing from ``parent_df``, as reported by :func:`find_missing_keys`."""

    def find_orphan_keys(df: DataFrame) -> DataFrame:
        missing_df = find_missing_keys(
            df, {column: parent_df.select(identifier(parent_column))}, first_of
        )
        return missing_df.drop("column_name").withColumnRenamed("missing_value", column)

    return TableCheck(find_orphan_keys)


def _count_value_failures(df: DataFrame, checks: Mapping[str, ValueCheck]) -> DataFrame:
    """Count failures for all value checks in one scan by unpivoting their columns, with string keys packed."""
    columns = list(dict.fromkeys(check.column for check in checks.values()))
    dtype_by_column = dict(
        zip(
            columns, (dtype for _, dtype in df.select(*map(identifier, columns)).dtypes)
        )
    )
    dtypes = list(dict.fromkeys(dtype_by_column.values()))

    def build_stack_row(index: int, check: ValueCheck) -> str:
        column = identifier(check.column)
        column_dtype = dtype_by_column[check.column]
        value = pack_key_sql(column) if column_dtype == "string" else column
        values = (value if dtype == column_dtype else "NULL" for dtype in dtypes)
        return ", ".join(
            [f"IF({check.fault}, {index}, NULL)", str(check.least), *values]
        )

    fields = ["number", "least", *(f"value_{i}" for i in range(len(dtypes)))]
    stack_args = ", ".join(
        build_stack_row(index, check) for index, check in enumerate(checks.values())
    )
    stacked_df = df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS ({', '.join(fields)})"
    ).where("number IS NOT NULL")
    violations_df = (
        stacked_df.groupBy(*fields)
        .count()
        .where("count >= least")
        .selectExpr("number", "1L AS failures")
    )
    zeros_df = df.sparkSession.range(len(checks), numPartitions=1).selectExpr(
        "int(id) AS number", "0L AS failures"
    )
    totals_df = (
        violations_df.unionByName(zeros_df)
        .groupBy("number")
        .agg(expr("sum(failures) AS failures"))
    )
    return totals_df.selectExpr(
        f"array({', '.join(map(literal, checks))})[number] AS check_name", "failures"
    )


def count_failures(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Return one row per check with its ``check_name`` and its violation count, ``failures``.

    Row checks share one scan and value checks share another. Each table check runs its own scan.
    """
    count_dfs = [
        check.violations(df).agg(
            expr(f"{literal(name)} AS check_name"), expr("count(*) AS failures")
        )
        for name, check in checks.items()
        if isinstance(check, TableCheck)
    ]
    if value_checks := {
        name: check for name, check in checks.items() if isinstance(check, ValueCheck)
    }:
        count_dfs.append(_count_value_failures(df, value_checks))
    predicates = {
        name: check.fault
        for name, check in checks.items()
        if isinstance(check, RowCheck)
    }
    if predicates:
        map_args = ", ".join(
            f"{literal(name)}, count_if({predicate})"
            for name, predicate in predicates.items()
        )
        totals_df = df.agg(expr(f"map({map_args}) AS failures_by_name"))
        count_dfs.append(
            totals_df.selectExpr("explode(failures_by_name) AS (check_name, failures)")
        )
    if not count_dfs:
        return df.sparkSession.sql(
            "SELECT '' AS check_name, 0L AS failures WHERE FALSE"
        )
    return union_all(count_dfs)


def with_status(counts_df: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``pass`` if ``failures`` is zero, otherwise ``fail``."""
    return counts_df.selectExpr("*", "IF(failures = 0, 'pass', 'fail') AS status")


def check_report(
    models: Mapping[str, DataFrame], checks: Mapping[str, Mapping[str, Check]]
) -> DataFrame:
    """Run every model's checks, even if some fail. Returns ``model``, ``check_name``, ``failures`` and ``status``."""
    count_dfs = (
        count_failures(models[model], suite).selectExpr(
            f"{literal(model)} AS model", "check_name", "failures"
        )
        for model, suite in checks.items()
    )
    return with_status(union_all(count_dfs))


def label_violations(
    df: DataFrame, checks: Mapping[str, RowCheck], label_column: str
) -> DataFrame:
    """Return each row once per failed check, with the check name prepended as ``label_column``. Uses one scan."""
    names_sql = ", ".join(
        f"IF({check.fault}, {literal(name)}, NULL)" for name, check in checks.items()
    )
    invalid_df = df.where(" OR ".join(f"({check.fault})" for check in checks.values()))
    labelled_df = invalid_df.selectExpr(
        f"explode(array({names_sql})) AS {identifier(label_column)}", "*"
    )
    return labelled_df.where(f"{identifier(label_column)} IS NOT NULL")


def with_reasons(df: DataFrame, checks: Mapping[str, RowCheck]) -> DataFrame:
    """Add a ``reasons`` column with the comma-separated names of the failed checks, or null if all pass."""
    names_sql = ", ".join(
        f"IF({check.fault}, {literal(name)}, NULL)" for name, check in checks.items()
    )
    return df.selectExpr("*", f"nullif(concat_ws(',', {names_sql}), '') AS reasons")

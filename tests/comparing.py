"""Helpers for comparing Spark results with DuckDB results or Python rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each dataset in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so that rounding differences do not reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"surplus {actual[len(expected):][:3]}, lacking {expected[len(actual):][:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        assert df.dtypes == list(
            zip(result.columns, types)
        ), f"{df.dtypes} != {list(zip(result.columns, types))}"
        assert_rows(df, result.fetchall())


def sum_shuffle_metric(df, metric):
    """Execute a DataFrame and sum a metric across the shuffle exchanges in its physical plan."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.longMetric(metric).value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def run_comparisons_concurrently(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    reference_sql: Mapping[str, str],
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a comparison future for each selected test using the calling fixture, keyed by ``(name, folder)``.

    A single query on data this small leaves most cores idle, so queries run concurrently in separate sessions.
    """
    spark = request.getfixturevalue("spark")
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            queries[name](spark.newSession(), data_dir), reference_sql[name], data_dir
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(compare, name, request.getfixturevalue(folder))
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)

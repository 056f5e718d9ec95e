"""Compare every query that has a SQL equivalent with DuckDB on typical, edge-case and empty data."""

from __future__ import annotations

import sys

import pytest

from tests.comparing import run_comparisons_concurrently
from tripline.queries.catalog import named_queries

QUERIES = named_queries()
SQL = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, sql in SQL.items() if sql]


@pytest.fixture(scope="module")
def comparisons(request):
    yield from run_comparisons_concurrently(request, QUERIES, SQL)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(QUERIES_WITH_SQL)))
def test_approximate_query_handles_empty_input(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert len(rows) == {"approx_distinct_ids": 1, "daily_trip_forecast": 28}.get(
        name, 0
    )


def test_queries_leave_session_config_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    QUERIES["build_models"](spark, awkward_dir).collect()
    assert spark.conf.getAll == original_conf


def test_new_session_inherits_time_zone_required_by_comparisons(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone") == "America/New_York"
    )

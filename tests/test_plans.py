"""Tests for physical plans: scans, predicate pushdown, shuffles and code generation."""

from __future__ import annotations

import re

import pytest

from tripline.plans.models import bronze_rows, raw_rows
from tripline.queries import conversions, exchange, ingestion, marts, models, quality
from tripline.queries.catalog import named_queries
from tripline.sources.datasets import read_dataset

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_mart_reads_two_columns_and_shuffles_once(spark, small_dir, plan_of):
    plan = plan_of(models.passengers_by_vendor(spark, small_dir))
    assert "ReadSchema: struct<vendorid:bigint,passenger_count:bigint>" in plan
    assert count_shuffles(plan) == 1 and "partial_sum" in plan and "md5" not in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (quality.check_non_negative, "LessThan(passenger_count,0)"),
        (quality.check_between, "Or(LessThan(vendorid,1),GreaterThan(vendorid,7))"),
        (quality.check_scoped, "Not(EqualTo(payment_type,4))"),
    ],
)
def test_quality_checks_push_down_predicates(spark, small_dir, plan_of, query, pushed):
    assert pushed in plan_of(query(spark, small_dir))


def test_staging_slice_prunes_date_partitions(spark, awkward_dir, plan_of):
    plan = plan_of(models.staging_slice_read(spark, awkward_dir))
    assert re.search(
        r"PartitionFilters: .*pickup_date#\d+ >= 2023-02-24.*<= 2023-03-02", plan
    )
    assert "EqualTo(vendor_id,1)" in plan and "pickup_date=2023-12-30" not in plan


@pytest.mark.parametrize(
    "query",
    [exchange.json_to_rows, ingestion.csv_month_scan, conversions.coerce_integer],
)
def test_narrow_transformations_do_not_shuffle(spark, small_dir, plan_of, query):
    assert count_shuffles(plan_of(query(spark, small_dir))) == 0


@pytest.mark.parametrize(
    ("query", "parses"),
    [
        (marts.peak_concurrent_trips, 2),
        (marts.hourly_demand, 4),
        (ingestion.csv_month_scan, 2),
    ],
)
def test_filters_do_not_duplicate_expensive_parsing(
    spark, small_dir, plan_of, query, parses
):
    assert plan_of(query(spark, small_dir)).count("RLIKE") <= parses


@pytest.mark.parametrize("typed", [bronze_rows, raw_rows])
def test_type_conversion_codegen_stays_below_jit_limit(
    spark, small_dir, plan_of, typed
):
    plan = plan_of(
        typed(
            read_dataset(spark, small_dir, "trip_feed"), keep=["line_id", "file_name"]
        ),
        "codegen",
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    "module", ["conversions", "quality", "monitoring", "marts", "exchange"]
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, awkward_dir, plan_of, module
):
    for name, query in named_queries().items():
        if query.__module__.endswith(module):
            assert not re.search(
                "EvalPython|CartesianProduct|NestedLoopJoin",
                plan_of(query(spark, awkward_dir)),
            ), name


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (quality.rule_table_report, 2),
        (quality.check_relationships, 1),
        (quality.quality_report, 1),
    ],
)
def test_quality_checks_share_scans(spark, small_dir, plan_of, query, scans):
    """The quality report runs one extra scan eagerly for vendor totals, which its plan does not show."""
    assert (
        len(re.findall(r"Location: .*raw_trips", plan_of(query(spark, small_dir))))
        <= scans
    )

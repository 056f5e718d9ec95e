"""Tests for per-month retry counts and restart recovery, using simulated transient storage failures."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from tests.comparing import assert_rows
from tests.trips import list_data_files, write_month_csv
from tripline.plans import ingest, retries
from tripline.plans.retries import Retries
from tripline.sources.landing import Landing
from tripline.sources.months import Month
from tripline.storage.writing import TableLayout
from tripline.streaming.ingest import StreamingIngest

MONTHS = JANUARY, FEBRUARY, MARCH = [Month(2024, month) for month in (1, 2, 3)]
NO_DELAY_RETRIES = Retries(delay=timedelta(0))


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(retries.time, "sleep", sleep_durations.append)
    return sleep_durations


@pytest.mark.parametrize(
    "message", ["cannot write load_month={}", "executor lost on 2024-01-31"]
)
def test_only_failing_month_exhausts_retries(waits, message):
    completed = []

    def step(months):
        if FEBRUARY in months:
            raise OSError(message.format(FEBRUARY.label))
        completed.extend((month, len(waits)) for month in months)

    failures = Retries().run(step, MONTHS)
    assert [failure[:2] for failure in failures if failure.month] == [
        (FEBRUARY, 1),
        (FEBRUARY, 2),
        (FEBRUARY, 3),
    ]
    assert list(filter(Retries().gives_up_after, failures)) == failures[-1:]
    assert completed == [(JANUARY, 0), (MARCH, 0)] and waits == [300, 300]


def test_programming_errors_are_not_retried(spark, waits):
    for step in (lambda months: 1 / 0, lambda months: spark.sql("SELECT nothing")):
        with pytest.raises(Exception, match="division|UNRESOLVED"):
            Retries().run(step, MONTHS)
    assert not waits


@pytest.fixture
def outages(monkeypatch):
    """Inject task failures into writes and return a counter of upcoming writes to fail per layer."""
    remaining_failures = Counter()
    original_write = TableLayout.write

    def flaky_write(layout, rows, location, *args, **kwargs):
        for layer in +remaining_failures:
            if f"/{layer}/" in location:
                remaining_failures[layer] -= 1
                rows = rows.where(
                    "assert_true(load_month = '', 'disk unavailable') IS NULL"
                )
        return original_write(layout, rows, location, *args, **kwargs)

    monkeypatch.setattr(TableLayout, "write", flaky_write)
    return remaining_failures


def test_write_failures_in_every_layer_are_retried_and_logged_without_rejecting_data(
    lake, tmp_path, outages
):
    write_month_csv(tmp_path, "2024-01", "1", "2")
    outages.update(raw_files=1, bronze_trips=1, raw_trips=2)
    load = ingest.ingest_month(
        lake, Landing(lake.spark, str(tmp_path)), 2024, 1, retries=NO_DELAY_RETRIES
    )
    assert (load.status, load.rows_added, lake.read_bronze().count()) == (
        "loaded",
        2,
        2,
    )
    assert_rows(
        ingest.logged_failures(lake)
        .where("error LIKE '%disk unavailable%'")
        .drop("error"),
        [
            (1, "2024-01", step, attempt)
            for step in ("ingest", "load")
            for attempt in (1, 2)
        ],
    )


def test_restart_recovers_month_from_stored_files_after_retries_are_exhausted(
    lake, tmp_path, outages
):
    job = StreamingIngest(
        lake, Landing(lake.spark, str(tmp_path)), retries=Retries(1, timedelta(0))
    )
    source_file = write_month_csv(tmp_path, "2024-01", "1", "2")
    outages.update(bronze_trips=2)
    (failed_load,) = job.catch_up()
    assert (
        failed_load.status == "exhausted"
        and "ingest failed" in failed_load.reason
        and not lake.raw_table.exists()
    )

    raw_files = list_data_files(lake.raw_files.location)
    source_file.unlink()
    assert (
        job.catch_up() == [] and list_data_files(lake.raw_files.location) == raw_files
    )
    assert_rows(
        ingest.load_report(lake).select("status", "bronze_rows", "raw_table_rows"),
        [("loaded", 2, 2)],
    )

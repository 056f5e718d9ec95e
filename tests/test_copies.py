"""Tests for atomic table replacement with concurrent readers, and for snapshot expiration."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import assert_rows, collect_sorted_rows
from tripline.storage import files
from tripline.storage.copies import SnapshotStore
from tripline.storage.warehouse import ReplaceFailed, Table, Warehouse


def make_version_df(spark, version):
    """Return a DataFrame whose rows, partitions and columns differ for each version."""
    return spark.range(version + 2).selectExpr(
        f"{version} AS column_{version}", f"string(id + {version}) AS part"
    )


def list_warehouse_paths(warehouse):
    return set(Path(warehouse.location.removeprefix("file:")).rglob("*"))


def reopen_in_new_namespace(warehouse):
    return Warehouse(
        warehouse.spark, warehouse.namespace + "_later", warehouse.location
    ).table("t", ["part"])


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("t", ["part"])
    table.replace(make_version_df(spark, 1))
    return table


def test_reads_during_replace_see_old_or_new_snapshot_without_side_effects(
    spark, warehouse, table, monkeypatch
):
    reader_session = spark.newSession()
    namespaces = (warehouse.namespace, "none")
    observed = []
    readers = [
        Warehouse(reader_session, name, warehouse.location).table("t", ["part"])
        for name in namespaces
    ]

    def read_after(step):
        def wrapper(*args):
            result = step(*args)
            before = list_warehouse_paths(warehouse)
            observed.append(
                [
                    collect_sorted_rows(df)
                    for df in (
                        reader_session.table(table.name),
                        *(reader.read() for reader in readers),
                    )
                ]
            )
            assert list_warehouse_paths(
                warehouse
            ) == before and not reader_session.catalog.databaseExists("none")
            return result

        return wrapper

    monkeypatch.setattr(spark, "sql", read_after(spark.sql))
    for name in ("make_folder", "rename"):
        monkeypatch.setattr(files, name, read_after(getattr(files, name)))
    table.replace(make_version_df(spark, 2))
    old = collect_sorted_rows(make_version_df(spark, 1))
    new = collect_sorted_rows(make_version_df(spark, 2))
    for history in map(list, zip(*observed)):
        commit_idx = history.index(new)
        assert commit_idx > 3 and history == [old] * commit_idx + [new] * (
            len(history) - commit_idx
        )


def test_concurrent_reader_sees_only_complete_snapshots(spark, table):
    snapshots = [
        collect_sorted_rows(make_version_df(spark, version)) for version in range(1, 6)
    ]
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [
                table.replace(make_version_df(spark, version))
                for version in range(2, 6)
            ]
        )
        while not write_future.done():
            assert collect_sorted_rows(spark.table(table.name)) in snapshots
    assert (
        write_future.result() == [4, 5, 6, 7]
        and collect_sorted_rows(spark.table(table.name)) == snapshots[-1]
    )


def test_read_started_before_replace_uses_retained_snapshot(spark, table):
    in_flight_df = table.read()
    table.replace(make_version_df(spark, 2))
    table.expire(keep=2)
    assert collect_sorted_rows(in_flight_df) == collect_sorted_rows(
        make_version_df(spark, 1)
    )


@pytest.mark.parametrize(
    ("owner", "step", "visible"),
    [(SnapshotStore, "record", 1), (Table, "_point_to", 2)],
)
def test_writer_crash_during_commit_leaves_table_consistent(
    spark, warehouse, table, monkeypatch, owner, step, visible
):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(owner, step, simulate_crash)
        table.replace(make_version_df(spark, 2))
    assert collect_sorted_rows(spark.table(table.name)) == collect_sorted_rows(
        make_version_df(spark, 1)
    )
    reopened_table = warehouse.table("t", ["part"])
    reopened_table.expire(keep=1)
    assert (
        collect_sorted_rows(reopened_table.read())
        == collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(make_version_df(spark, visible))
    )
    reopened_table.replace(make_version_df(spark, 3))
    assert collect_sorted_rows(spark.table(table.name)) == collect_sorted_rows(
        make_version_df(spark, 3)
    )


def test_failed_write_leaves_no_orphan_files(spark, warehouse, table):
    before = list_warehouse_paths(warehouse)
    with pytest.raises(ReplaceFailed, match="broken"):
        table.replace(
            spark.range(9, numPartitions=1).selectExpr(
                "IF(id = 8, raise_error('broken'), id)", "'a' part"
            )
        )
    assert list_warehouse_paths(warehouse) == before


def test_expire_removes_only_snapshots_beyond_retention_and_is_idempotent(
    spark, warehouse, table
):
    for version in (2, 3):
        table.replace(make_version_df(spark, version))
    Path(table.copies.root.removeprefix("file:"), "notes.txt").write_text(
        "someone else's"
    )
    before = list_warehouse_paths(warehouse)
    assert [state[1:3] for state in table.expire(2)] == [
        (3, "current"),
        (2, "kept"),
        (1, "removed"),
    ]
    after = list_warehouse_paths(warehouse)
    assert after == {path for path in before if "copy-000001" not in path.parts}
    assert [state.status for state in table.expire(2)] == [
        "current",
        "kept",
    ] and list_warehouse_paths(warehouse) == after
    assert collect_sorted_rows(table.read_copy(2)) == collect_sorted_rows(
        make_version_df(spark, 2)
    )
    with pytest.raises(ValueError, match="at least the current copy"):
        table.expire(0)


def test_expire_reports_but_never_deletes_snapshots_from_previous_runs(
    spark, warehouse, table, monkeypatch
):
    monkeypatch.setattr(files, "_own_folders", set())
    table.replace(make_version_df(spark, 2))
    before = list_warehouse_paths(warehouse)
    assert [state.status for state in table.expire(1)] == ["current", "expired"]
    with pytest.raises(ValueError, match="not made by this process"):
        files.remove_owned_dir(spark, warehouse.location)
    assert list_warehouse_paths(warehouse) == before


def test_exists_raises_for_data_outside_any_snapshot(spark, warehouse):
    make_version_df(spark, 1).write.parquet(warehouse.path("t"), partitionBy="part")
    with pytest.raises(ValueError, match="outside of any copy"):
        warehouse.table("t", ["part"]).exists()


def test_empty_snapshot_preserves_schema_in_new_catalog(spark, warehouse, table):
    table.replace(make_version_df(spark, 2).limit(0))
    reopened_table = reopen_in_new_namespace(warehouse)
    assert reopened_table.read().dtypes == make_version_df(spark, 2).dtypes
    reopened_table.register()
    assert_rows(spark.table(reopened_table.name), [])

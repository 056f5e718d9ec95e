"""Tests for warehouse tables, versioning, compaction, delimited files and the shared directory."""

from __future__ import annotations

import os
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows, collect_sorted_rows
from tests.trips import list_data_files
from tripline.operators.frames import collect_bounded, create_local_df
from tripline.session import ensure_shared_dir, using_settings
from tripline.storage.compaction import compact
from tripline.storage.delimited import read_delimited, write_delimited
from tripline.storage.versioned import VersionedTable
from tripline.storage.warehouse import SchemaMismatch, Warehouse


def months(spark, *rows):
    return create_local_df(spark, rows, "n bigint, month string")


def test_append_creates_table_and_keeps_duplicates(spark, warehouse):
    table = warehouse.table("t", ["month"])
    assert not table.exists()
    assert [table.append(months(spark, (1, "a"), (2, None))) for _ in range(2)] == [
        2,
        2,
    ]
    assert_rows(spark.table(f"{warehouse.namespace}.t"), [(1, "a"), (2, None)] * 2)


@pytest.mark.parametrize(
    "drifted",
    ["7.5D AS n, 'a' AS month", "'a' AS month", "1L AS n, 'a' AS month, 1 AS more"],
)
def test_schema_drift_rejects_entire_batch(spark, warehouse, drifted):
    table = warehouse.table("t", ["month"])
    table.append(months(spark, (1, "a")))
    for write in (table.append, table.replace_partitions):
        with pytest.raises(SchemaMismatch):
            write(spark.sql(f"SELECT {drifted}"))
    assert_rows(table.read(), [(1, "a")])


def test_columns_are_matched_by_name(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.sql("SELECT 'a' AS x, 'b' AS y"))
    table.append(spark.sql("SELECT 'b' AS Y, 'a' AS x"))
    assert_rows(table.read(), [("a", "b")] * 2)


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrites_ignore_session_partition_overwrite_mode(
    spark, warehouse, session_mode
):
    table = warehouse.table("t", ["month"])
    with using_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        table.replace(months(spark, (1, "a"), (2, "b"), (3, None)))
        table.replace_partitions(
            table.read_partitions(["b"]).withColumn("n", col("n") * 10)
        )
        assert_rows(table.read(), [(1, "a"), (20, "b"), (3, None)])
        table.empty_partition(None)
        assert_rows(table.read(), [(1, "a"), (20, "b")])
        table.replace(spark.sql("SELECT 'other' AS schema, 'c' AS month"))
        assert_rows(table.read(), [("other", "c")])


def test_failed_write_leaves_partitions_unchanged(spark, warehouse):
    table = warehouse.table("t", ["month"])
    table.replace(months(spark, (1, "a")))
    with pytest.raises(Exception, match="broken"):
        table.replace_partitions(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('broken'), id) AS n", "'a' AS month"
            ),
            False,
        )
    assert_rows(table.read(), [(1, "a")])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_missing_from_catalog_is_recovered_from_files(
    spark, warehouse, file_format
):
    original_warehouse = Warehouse(
        spark, warehouse.namespace, warehouse.location, file_format
    )
    original_warehouse.table("t", ["day"]).replace(
        create_local_df(spark, [(1, date(2024, 1, 1)), (2, None)], "n long, day date")
    )
    reopened_warehouse = Warehouse(
        spark, warehouse.namespace + "_later", warehouse.location, file_format
    )
    assert_rows(
        reopened_warehouse.table("t", ["day"]).read(),
        [(1, date(2024, 1, 1)), (2, None)],
    )


def test_partition_column_types_are_not_inferred_from_directory_names(spark, warehouse):
    df = create_local_df(spark, [(1, None, "007")], "n long, day date, code string")
    warehouse.table("t", ["day", "code"]).replace(df)
    reopened_warehouse = Warehouse(
        spark, warehouse.namespace + "_later", warehouse.location
    )
    table = reopened_warehouse.table("t", ["day", "code"])
    table.append(df)
    assert table.read().dtypes == df.dtypes
    assert_rows(table.read(), [(1, None, "007")] * 2)


def test_warehouse_supports_relative_path_with_special_characters(
    spark, warehouse, tmp_path
):
    relative_path = os.path.relpath(tmp_path / "50% of a folder")
    for _ in range(2):
        table = Warehouse(spark, warehouse.namespace, relative_path).table(
            "t", ["month"]
        )
        table.append(months(spark, (1, "a/b")))
    assert_rows(table.read(), [(1, "a/b")] * 2)
    assert len(list_data_files(relative_path)) == 2


def test_same_named_table_at_another_location_is_not_overwritten(spark, warehouse):
    warehouse.create_namespace()
    spark.range(3).write.saveAsTable(f"{warehouse.namespace}.t")
    with pytest.raises(ValueError, match="not as a table over"):
        warehouse.table("t").replace(spark.range(1))
    assert spark.table(f"{warehouse.namespace}.t").count() == 3


def test_skewed_partition_is_written_by_multiple_tasks_in_cluster_order(
    spark, warehouse
):
    df = spark.range(600_000, numPartitions=8).selectExpr(
        "md5(CAST(id AS STRING)) AS payload",
        "id % 7 AS vendor",
        "IF(id % 50 = 0, 'cold', 'hot') AS day",
    )
    table = warehouse.table("t", ["day"], ["vendor"])
    assert table.replace(df) == 600_000
    assert len(list_data_files(f"{table.location}/day=hot")) > 2
    assert len(list_data_files(f"{table.location}/day=cold")) == 1
    for file in list_data_files(table.location):
        vendors = pq.read_table(file, columns=["vendor"])["vendor"].to_pylist()
        assert vendors == sorted(vendors)


def test_clustering_is_preserved_with_concurrent_output_writers(spark, warehouse):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "hash(id) % 50 AS vendor", "id % 20 AS day"
    )
    table = warehouse.table("t", ["day"], ["vendor"])
    with using_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        table.replace(df, shuffle=False)
    for file in list_data_files(table.location):
        vendors = pq.read_table(file, columns=["vendor"])["vendor"].to_pylist()
        assert len(vendors) == 1000 and vendors == sorted(vendors)


def test_task_writes_all_rows_when_partitions_exceed_open_writer_limit(
    spark, warehouse
):
    df = spark.range(400, numPartitions=1).selectExpr("id", "id % 40 AS day")
    table = warehouse.table("t", ["day"])
    assert table.replace(df, shuffle=False) == 400
    assert (
        collect_sorted_rows(table.read()) == collect_sorted_rows(df)
        and len(list_data_files(table.location)) == 40
    )


def test_versions_are_immutable_and_uncommitted_appends_are_invisible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert [
        table.append(df) for df in (spark.range(2), spark.range(0), spark.range(1))
    ] == [1, 2, 3]
    snapshot_df = table.read(2)

    spark.range(100).write.parquet(table.path(4))
    Path(table.path(4), "_SUCCESS").unlink()
    assert table.latest_version() == 3
    assert_rows(table.read(), [(0,), (1,), (0,)])
    with pytest.raises(ValueError, match="versions 1 to 3"):
        table.read(4)

    assert table.append(spark.range(7, 8)) == 4
    assert_rows(table.read(), [(0,), (1,), (0,), (7,)])
    assert_rows(snapshot_df, [(0,), (1,)])
    with pytest.raises(SchemaMismatch):
        table.append(spark.sql("SELECT 1.5D AS id"))


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, warehouse
):
    table = warehouse.table("t", ["month"])
    table.append(
        spark.range(60, numPartitions=6).selectExpr(
            "nullif(id % 4, 0) AS n", "'many' AS month"
        ),
        shuffle=False,
    )
    table.append(months(spark, (1, "few")))
    original_rows = collect_sorted_rows(table.read())
    untouched_files = list_data_files(f"{table.location}/month=few")

    assert compact(table, ["n"]) == ["many"]
    (file,) = list_data_files(f"{table.location}/month=many")
    assert (
        pq.read_table(file, columns=["n"])["n"].to_pylist()
        == [None] * 15 + [1] * 15 + [2] * 15 + [3] * 15
    )
    assert collect_sorted_rows(table.read()) == original_rows
    assert list_data_files(f"{table.location}/month=few") == untouched_files
    assert compact(table, ["n"]) == []


def test_compaction_splits_large_partition_into_ranges_despite_duplicate_keys(
    spark, warehouse
):
    table = warehouse.table("t", ["month"])
    table.append(
        spark.range(2400, numPartitions=24).selectExpr(
            "IF(id % 4 = 0, id, 0) AS n", "'a' AS month"
        ),
        False,
    )
    total_bytes = sum(file.stat().st_size for file in list_data_files(table.location))
    compact(table, ["n"], target_file_bytes=total_bytes // 4 + 1)
    ranges = sorted(
        pq.read_table(file, columns=["n"])["n"].to_pylist()
        for file in list_data_files(table.location)
    )
    assert len(ranges) == 4 and max(map(len, ranges)) < 1000
    assert sorted(sum(ranges, [])) == [0] * 1800 + list(range(0, 2400, 4))


def test_compaction_splits_skewed_partition_of_duplicates_and_is_idempotent(
    spark, warehouse
):
    month_expr = "CASE id % 100 WHEN 0 THEN 'a' WHEN 1 THEN 'b' WHEN 2 THEN 'c' WHEN 3 THEN 'd' ELSE 'hot' END AS month"
    table = warehouse.table("t", ["month"])
    table.append(
        spark.range(1_200_000, numPartitions=8).selectExpr("0L AS n", month_expr),
        shuffle=False,
    )
    assert sorted(compact(table, ["n"])) == ["a", "b", "c", "d", "hot"]

    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(f"{table.location}/month=hot")
    ]
    assert (
        len(rows_per_file) == 3
        and sum(rows_per_file) == 1_152_000
        and max(rows_per_file) < 600_000
    )
    assert len(list_data_files(table.location)) == 7
    assert compact(table, ["n"]) == []


def test_scan_matches_read_and_has_size_statistics(spark, warehouse, capsys):
    table = warehouse.table("t", ["month"])
    table.append(months(spark, (1, "007"), (2, None)))
    assert table.scan().schema == table.read().schema and collect_sorted_rows(
        table.scan()
    ) == collect_sorted_rows(table.read())
    table.scan().explain("cost")
    assert "EiB" not in capsys.readouterr().out


def test_delimited_files_round_trip(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(4)
        for chars in product('a;"\\\n\r #\0\ufeff🚕', repeat=length)
    ]
    df = create_local_df(
        spark, [(value, value) for value in values], "a string, b string"
    )
    write_delimited(df, str(tmp_path))
    assert_rows(
        read_delimited(spark, str(tmp_path), df.schema, line_end="\n"),
        [(value or None,) * 2 for value in values],
    )


def test_write_delimited_uses_minimal_quoting_and_overwrites_existing_files(
    spark, tmp_path
):
    df = create_local_df(
        spark,
        [("#1", "Silva; A", 'say "hi"'), ("2", " pad ", None)],
        "id string, name string, note string",
    )
    write_delimited(df.repartition(2), str(tmp_path))
    write_delimited(df.coalesce(1), str(tmp_path))
    (file,) = list_data_files(str(tmp_path))
    assert file.read_text() == 'id;name;note\n#1;"Silva; A";"say ""hi"""\n2; pad ;\n'


def session_without_checkpoint_folder(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session, checkpoint_dirs = session_without_checkpoint_folder("local[2]")
    assert [ensure_shared_dir(local_session)] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(session_without_checkpoint_folder("yarn")[0])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), "things", limit=3)


def test_write_registers_partitions_without_table_repair(spark, warehouse, monkeypatch):
    table = warehouse.table("by_batch", partition_by=["name", "batch"])
    table.append(spark.sql("SELECT 0 AS n, 'a' AS name, 0 AS batch"))
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    table.replace_partitions(
        original_sql(
            "SELECT * FROM VALUES (1, 'a/b=c\\'', 1), (2, NULL, 1), (3, '', 2) AS t(n, name, batch)"
        )
    )
    assert not any("REPAIR" in statement for statement in statements)
    assert_rows(
        table.read(), [(0, "a", 0), (1, "a/b=c'", 1), (2, None, 1), (3, None, 2)]
    )

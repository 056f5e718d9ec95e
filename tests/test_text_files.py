"""Compare the block reader with Python's csv module and a sequential parser on synthetic files."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest

from tests.comparing import assert_rows, sum_shuffle_metric
from tripline.functions.records import split_record
from tripline.session import using_settings
from tripline.sources import quote_scan, text_files
from tripline.sources.text_files import read_lines

FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",]*)'
RECORD_PATTERN = re.compile(rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*")


def using_block_size(spark, block_bytes, batch_rows=10_000):
    settings = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.maxPartitionNum": 8,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    return using_settings(spark, {key: str(value) for key, value in settings.items()})


def parse_records_sequentially(text):
    """Return (first line index, record) pairs, joining lines after an open quote only if they form a valid record."""
    lines = text.removesuffix("\n").split("\n") if text else []
    records = []
    start = 0
    while start < len(lines):
        stop = start + 1
        while stop < len(lines) and RECORD_PATTERN.fullmatch(
            "\n".join(lines[start:stop]) + '"'
        ):
            stop += 1
        if not RECORD_PATTERN.fullmatch(
            "\n".join(lines[start:stop]).removesuffix("\r")
        ):
            stop = start + 1
        records.append((start, "\n".join(lines[start:stop]).removesuffix("\r")))
        start = stop
    return records


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 1 << 20])
def test_reader_matches_csv_module_on_valid_files_at_any_block_size(
    spark, tmp_path, block_bytes
):
    rng, expected = random.Random(block_bytes), []
    for file_index in range(25):
        fields = (
            "".join(rng.choices('ab,""\n\n\ré \x1f', k=rng.randint(0, 5)))
            for _ in range(100)
        )
        rows = [
            [next(fields) for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randint(1, 8))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerows(rows)
        (tmp_path / f"{file_index}.csv").write_bytes(buffer.getvalue().encode())
        expected += [
            (f"{file_index}.csv", row)
            for row in csv.reader(io.StringIO(buffer.getvalue(), newline=""))
        ]
    with using_block_size(spark, block_bytes):
        assert_rows(
            read_lines(spark, str(tmp_path), ",").select(
                "delivery", split_record("line")
            ),
            expected,
        )


@pytest.mark.parametrize(
    ("block_bytes", "batch_rows", "broadcast_bytes"),
    [(3, 100, 1 << 30), (23, 3, 1 << 30), (23, 50, 0), (999, 2, 1 << 30)],
)
def test_reader_matches_sequential_parser_on_malformed_quoting(
    spark, tmp_path, monkeypatch, block_bytes, batch_rows, broadcast_bytes
):
    monkeypatch.setattr(text_files, "BROADCAST_BLOCK_BYTES", broadcast_bytes)
    rng = random.Random(block_bytes + batch_rows)
    expected = []
    lines = '|a,b|a,b|"|"|""|",a,"|a,"b|a,"|a",b|",a|a"b|"a"|a""b|a","b|"""'.split("|")
    for file_index in range(8 * min(block_bytes, 20)):
        text = rng.choice(["\n", "\r\n"]).join(rng.choices(lines, k=rng.randint(1, 50)))
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        expected += [
            (f"{file_index}.csv", *record)
            for record in parse_records_sequentially(text)
        ]
    with using_block_size(spark, block_bytes, batch_rows):
        assert_rows(
            read_lines(spark, str(tmp_path), ",").select("delivery", "line_id", "line"),
            expected,
        )


def test_open_quote_joins_lines_only_if_they_form_a_valid_record(spark, tmp_path):
    records = [
        "a,b,c",
        '1,"open,x',
        "2,b,x",
        '3,6" gap',
        '4,"real\nbreak"',
        '5,"open,x',
        '6,"quoted",x',
        '7,6",x',
    ]
    (tmp_path / "one.csv").write_text("\n".join(records))
    assert [
        row.line
        for row in read_lines(spark, str(tmp_path), ",").orderBy("line_id").collect()
    ] == records


def test_only_cross_block_records_are_shuffled_even_without_auto_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quote_scan, "EARLY_LINES", 0)
    (tmp_path / "one.csv").write_text("a,b\n" + '1,plain\n2,"two\nlines"\n' * 2000)
    with using_block_size(spark, 4001), using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        lines_df = read_lines(spark, str(tmp_path), ",")
        assert 0 < sum_shuffle_metric(lines_df, "shuffleRecordsWritten") <= 2 * 11
    assert lines_df.count() == 4001 and lines_df.sparkSession is spark


def count_text_scans(df):
    return df._jdf.queryExecution().sparkPlan().toString().count("FileScan text")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_ending_early_in_next_block_need_no_shuffle_or_extra_scan(
    spark, tmp_path, line_end
):
    records = [
        f'{n},"first\n\nmiddle, ""{n}""\r\nlast"' if n % 3 else f'{n},"two\n"'
        for n in range(400)
    ]
    text = line_end.join(["a,b", *records])
    (tmp_path / "one.csv").write_bytes(text.encode())
    with using_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "499",
            "spark.sql.files.openCostInBytes": "499",
        },
    ):
        lines_df = read_lines(spark, str(tmp_path), ",").select("line_id", "line")
        assert (
            count_text_scans(lines_df) == 1
            and sum_shuffle_metric(lines_df, "shuffleRecordsWritten") == 0
        )
    assert_rows(lines_df, parse_records_sequentially(text))


@pytest.mark.parametrize(
    ("rest", "broadcast_bytes"),
    [
        ("x\n" * quote_scan.EARLY_LINES, 1 << 30),
        ("x" * (quote_scan.EARLY_LINE_BYTES + 1) + "\n", 1 << 30),
        ("x" * 2000 + "\n", 2000),
    ],
    ids=["many lines", "a long line", "too much to broadcast"],
)
def test_oversized_record_continuation_is_read_with_extra_scan(
    spark, tmp_path, monkeypatch, rest, broadcast_bytes
):
    monkeypatch.setattr(text_files, "BROADCAST_BLOCK_BYTES", broadcast_bytes)
    text = f'a,b\n1,"{"y" * 100_000}\n{rest}end"\n2,plain\n'
    (tmp_path / "one.csv").write_text(text)
    with using_block_size(spark, 100_000), using_settings(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    ):
        lines_df = read_lines(spark, str(tmp_path), ",").select("line_id", "line")
    assert count_text_scans(lines_df) == 2
    assert_rows(lines_df, parse_records_sequentially(text))


def test_files_without_open_quotes_need_no_python_udf(spark, tmp_path, capsys):
    (tmp_path / "one.csv").write_text('a,b\n1,"quoted, but ""whole"""\n')
    read_lines(spark, str(tmp_path), ",").explain()
    assert not re.search("Arrow|hashpartitioning", capsys.readouterr().out)


def test_read_fails_if_file_gains_lines_between_scans(spark, tmp_path):
    (tmp_path / "one.csv").write_text("abc\ndef\n")
    lines_df = read_lines(spark, str(tmp_path), ",")
    (tmp_path / "one.csv").write_text("a\nb\nc\nd\n")
    with pytest.raises(Exception, match="one.csv has changed"):
        lines_df.collect()

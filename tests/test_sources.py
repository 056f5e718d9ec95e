"""Tests for month handling, the landing zone, and parsing of CSV lines and JSON documents."""

from __future__ import annotations

import csv
import os
import random

import pytest

from tests.comparing import assert_rows, collect_sorted_rows
from tests.trips import write_month_csv
from tripline.operators.frames import create_local_df
from tripline.session import using_settings
from tripline.sources import lines
from tripline.sources.json_documents import explode_json_fields
from tripline.sources.landing import Landing
from tripline.sources.months import Month, month_range
from tripline.sources.text_files import read_lines

JANUARY = Month(2024, 1)


def test_months_are_zero_padded_and_ranges_span_years():
    assert Month.of(" 2024", "+3").file_name() == "tripdata_2024-03.csv"
    assert [month.label for month in month_range(Month(2023, 12), Month(2024, 2))] == [
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    with pytest.raises(ValueError, match="before it starts"):
        month_range(Month(2024, 2), JANUARY)


@pytest.mark.parametrize(
    ("year", "month"),
    [
        ("x", 1),
        (2024, "3.0"),
        (2024, 0),
        (2024, 13),
        (None, 1),
        (2024, True),
        ("2_024", 1),
    ],
)
def test_invalid_years_and_months_are_rejected(year, month):
    with pytest.raises(ValueError, match="must be"):
        Month.of(year, month)


def test_landing_lists_only_months_with_valid_file_names(spark, tmp_path):
    for label in ("2024-01", "2024-7", "2024-13", "2023-12", "x"):
        write_month_csv(tmp_path, label)
    (tmp_path / "tripdata_2024-03.csv.tmp").touch()
    assert Landing(spark, str(tmp_path)).months() == [Month(2023, 12), JANUARY]


def test_fingerprint_changes_when_part_file_is_overwritten(spark, tmp_path):
    parts_dir = tmp_path / JANUARY.file_name()
    landing = Landing(spark, str(tmp_path))
    assert landing.fingerprint(JANUARY) is None
    parts_dir.mkdir()
    (parts_dir / "one.csv").write_text("a\n1\n")
    os.utime(parts_dir / "one.csv", (1000, 1000))
    original_fingerprint = landing.fingerprint(JANUARY)

    (parts_dir / "_SUCCESS").write_text("marker")
    assert landing.fingerprint(JANUARY) == original_fingerprint
    (parts_dir / "one.csv").write_text("a\n2\n")
    assert landing.fingerprint(JANUARY) != original_fingerprint


@pytest.fixture(params=["whole files", "tiny blocks"])
def landing(spark, tmp_path, request):
    block_bytes = "134217728" if request.param == "whole files" else "9"
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        yield Landing(spark, str(tmp_path))


def test_landing_preserves_raw_text_and_fills_missing_fields_with_null(
    landing, tmp_path
):
    write_month_csv(
        tmp_path,
        "2024-01",
        ' 01 ,NA,"a,""b"""\r',
        "\r",
        "2\r",
        header="\ufeffVendorID,B,odd.name\r",
    )
    df = landing.read(JANUARY)
    assert df.columns == ["VendorID", "B", "odd.name", "load_month"]
    assert_rows(df, [(" 01 ", "NA", 'a,"b"', "2024-01"), ("2", None, None, "2024-01")])
    assert df.count() == 2


def test_landing_reads_months_with_two_and_four_digit_years_together(landing, tmp_path):
    for label in ("24-05", "2024-01"):
        write_month_csv(tmp_path, label, label, header="a")
    assert_rows(
        landing.read(Month(24, 5), JANUARY),
        [("24-05", "24-05"), ("2024-01", "2024-01")],
    )


def test_landing_rejects_line_with_too_many_fields(landing, tmp_path):
    write_month_csv(tmp_path, "2024-01", '1,"a,b"', "2,b,surplus", header="a,b")
    with pytest.raises(Exception, match="too many fields"):
        landing.read(JANUARY).collect()


def test_landing_rejects_part_files_with_different_column_order(landing, tmp_path):
    parts_dir = tmp_path / JANUARY.file_name()
    parts_dir.mkdir()
    (parts_dir / "one.csv").write_text("a,b\n1,2\n")
    (parts_dir / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        landing.read(JANUARY).collect()


def test_large_file_with_multiline_fields_is_read_in_blocks(spark, tmp_path):
    rng = random.Random(9)
    values = [
        "plain",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "\n\n",
        "crlf\r\nhere",
        'a,b\n"\n""',
        "long\n" * 200,
        None,
    ]
    rows = [
        (rng.choice(values), rng.choice(values), str(row_index))
        for row_index in range(300)
    ]
    parts_dir = tmp_path / JANUARY.file_name()
    parts_dir.mkdir()
    for file_name, part_rows in (("one.csv", rows[:250]), ("two.csv", rows[250:])):
        with open(parts_dir / file_name, "w", newline="") as file:
            csv.writer(file).writerows([("a", "b", "number"), *part_rows])

    with using_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        df = Landing(spark, str(tmp_path)).read(JANUARY)
    assert_rows(df.drop("load_month"), rows)


@pytest.mark.parametrize("faulty", ['1,"open', '1,6" gap', '1,"closed" late'])
def test_malformed_quoting_fails_read_with_line_number(landing, tmp_path, faulty):
    write_month_csv(tmp_path, "2024-01", "0,a", faulty, "2,b", header="a,b")
    with pytest.raises(Exception, match="broken quoting in line 3 of"):
        landing.read(JANUARY).collect()


def test_quoted_line_breaks_are_preserved(landing, tmp_path):
    write_month_csv(
        tmp_path, "2024-01", '1,"x\r\ny"\r', '"\n","\n"\r', '3,"a\rb"\r', header="a,b\r"
    )
    assert_rows(
        landing.read(JANUARY).drop("load_month"),
        [("1", "x\r\ny"), ("\n", "\n"), ("3", "a\rb")],
    )


def test_files_split_into_blocks_are_parsed_with_their_own_header(spark, tmp_path):
    (tmp_path / "one file+.csv").write_text(
        "a,b\n" + "".join(f"{n},x\n" for n in range(300)) + 'a,b\n1,"open\n'
    )
    (tmp_path / "two.csv").write_text("\ufeffB,A\ny,-1\n")
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        parsed_df = lines.parse_by_header(
            read_lines(spark, str(tmp_path), ","), ["a", "b"]
        )
    expected = [("one file+.csv", str(n), "x") for n in range(300)] + [
        ("two.csv", "-1", "y")
    ]
    assert_rows(
        lines.filter_parsable_lines(parsed_df).select("delivery", "a", "b"), expected
    )
    assert_rows(
        lines.filter_malformed_lines(parsed_df).select("reason"),
        [("repeated_header",), ("bad_quoting",)],
    )


def test_json_fields_are_exploded_into_rows(spark):
    bodies = [
        '{"args":{"B":"9"},"headers":{"A":"1","B":"2"},"origin":"o","url":"u"}',
        '{"args": {"n": 1, "n": {"deep": [1, true]}}, "origin": 7}',
        '{"args": {"n": 1}} trailing',
        '{"args": {"n": NaN}}',
        '{"args": {"n": 1,}}',
    ]
    documents_df = create_local_df(spark, enumerate(bodies), "id int, body string")
    assert_rows(
        explode_json_fields(
            documents_df, "body", ["args", "headers"], ["origin", "url"]
        ),
        [
            (0, "A", None, "1", "o", "u"),
            (0, "B", "9", "2", "o", "u"),
            (1, "n", '{"deep":[1,true]}', None, None, None),
        ],
    )


def test_json_preserves_numeric_literals_and_keeps_last_duplicate_key(spark):
    bodies = [
        '{"args":{"a":1},"args":5,"headers":{"h":"1"}}',
        '{"args":{"big":12345678901234567890.123456789,"huge":1e999,"in":[-0.10, {"x 1": "2"}]}}',
        '{"args":"{\\"a\\":1}","headers":{"q":"say \\"7\\" \\u00e9\\\\"},"url":"u","url":{"no":"string"}}',
        '{"args":{"long":123456789012345678901234567890,"in":[-7, 0]},"url":5}',
        '{"args":{"zero":\n -0}}',
    ]
    documents_df = create_local_df(spark, enumerate(bodies), "id int, body string")
    assert_rows(
        explode_json_fields(documents_df, "body", ["args", "headers"], ["url"]),
        [
            (0, "h", None, "1", None),
            (1, "big", "12345678901234567890.123456789", None, None),
            (1, "huge", "1e999", None, None),
            (1, "in", '[-0.10,{"x 1":"2"}]', None, None),
            (2, "q", None, 'say "7" é\\', None),
            (3, "long", "123456789012345678901234567890", None, None),
            (3, "in", "[-7,0]", None, None),
            (4, "zero", "-0", None, None),
        ],
    )


def test_json_fast_path_matches_slow_path(spark):
    rng = random.Random(4)
    keys = ['"a"', '"A"', '""', '"é\\u00e9"', '"q\\"1.5"', '"[{"']
    values = [
        *keys,
        "0",
        "-7",
        "9" * 18,
        "9" * 19,
        "1.50",
        "1E2",
        "-0",
        "true",
        "false",
        "null",
        '"null"',
    ]

    def make_object():
        return (
            "{"
            + " ,".join(
                f"{key}:{rng.choice(values)}"
                for key in rng.sample(keys, rng.randint(0, 3))
            )
            + "}"
        )

    bodies = [
        f'"args": {make_object()},"headers":{make_object()},\n"url":{rng.choice(values)}}} '
        for _ in range(300)
    ]
    fast_path_df, slow_path_df = (
        explode_json_fields(
            create_local_df(
                spark,
                enumerate(prefix + body for body in bodies),
                "id int, body string",
            ),
            "body",
            ["args", "headers"],
            ["url"],
        )
        for prefix in ("{", '{"ignored": [0.10], ')
    )
    assert collect_sorted_rows(fast_path_df) == collect_sorted_rows(slow_path_df) != []


def test_month_of_returns_none_for_two_digit_year(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    assert landing.month_of("tripdata_2024-05.csv").label == "2024-05"
    assert landing.month_of("tripdata_24-05.csv") is None

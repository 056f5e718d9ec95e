"""Test column expressions on fixed cases and against Python reference implementations on generated input."""

from __future__ import annotations

import csv
import hashlib
import io
import math
import random
import re
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tripline.functions import keys, numbers, records, times
from tripline.functions.sql_text import identifier, is_in_sql, literal
from tripline.operators.frames import create_local_df

# Each Hypothesis example is a batch of strings, since Spark job overhead far exceeds the per-row cost.
batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, texts, *columns):
    rows = (
        create_local_df(spark, [(text,) for text in texts], "text string")
        .select(*columns)
        .collect()
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


@pytest.mark.parametrize(
    ("outcome", "cases"),
    [
        (
            "ok",
            {
                "1": 1,
                "1.0": 1,
                " 2 ": 2,
                "1e2": 100,
                "02": 2,
                "+3": 3,
                "-1.50E1": -15,
                "0e99999999999": 0,
            },
        ),
        (
            "ok",
            {
                "9223372036854775807.0": 2**63 - 1,
                "-9.223372036854775808e18": -(2**63),
                "1" + "0" * 60 + "e-60": 1,
            },
        ),
        ("missing", dict.fromkeys([None, "", " ", "NA"])),
        (
            "junk",
            dict.fromkeys(
                ["x", "NaN", "1,0", "1 2", "1e", ".", "1d", "１", "1\n", "na"]
            ),
        ),
        (
            "fractional",
            dict.fromkeys(
                ["1.5", "1e-400", "1e-99999999999", "0." + "9" * 25, "1" * 25 + ".5"]
            ),
        ),
        (
            "overflow",
            dict.fromkeys(
                ["9223372036854775808", "-9223372036854775809", "1e19", "1e99999999999"]
            ),
        ),
    ],
)
def test_integer_parsing(spark, outcome, cases):
    actual = evaluate(
        spark, cases, numbers.to_integer("text"), numbers.integer_parse_status("text")
    )
    assert actual == [(value, outcome) for value in cases.values()]


def reference_parse_integer(text):
    value = Fraction(text.strip())
    if value.denominator != 1:
        return None, "fractional", True
    return (
        (int(value), "ok", False)
        if -(2**63) <= value < 2**63
        else (None, "overflow", True)
    )


NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?([019]{1,21}\.?[005]{0,21}|\.[019]{1,21})([eE][+-]?[012]?[0-9])? ?",
    fullmatch=True,
)


@batch_settings
@given(st.lists(NUMERIC_STRINGS, min_size=40, max_size=80))
def test_integer_parsing_matches_exact_arithmetic(spark, texts):
    columns = (
        numbers.to_integer("text"),
        numbers.integer_parse_status("text"),
        numbers.is_non_int64_number("text"),
    )
    assert evaluate(spark, texts, *columns) == [
        reference_parse_integer(text) for text in texts
    ]


@pytest.mark.parametrize("text", ["1.5", "1e30"])
def test_strict_integer_parsing_raises_on_fraction_or_overflow(spark, text):
    strict_col = numbers.to_integer("text", strict=True)
    assert evaluate(spark, ["2.0", "junk", None], strict_col) == [2, None, None]
    with pytest.raises(Exception, match=f"not a whole 64-bit number: {text}"):
        evaluate(spark, ["1", text], strict_col)


def test_amount_parsing(spark):
    cases = {"9.5": 9.5, " -1.2e1 ": -12.0, ".5": 0.5, "7.": 7.0}
    cases |= dict.fromkeys(
        ["$12.50", "12,50", "inf", "NaN", "1e999", "9" * 400, "1d", "", None]
    )
    assert evaluate(spark, cases, numbers.to_amount("text")) == list(cases.values())


def test_sum_money_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    cents = [rng.randrange(-(10**12), 10**12) for _ in range(5000)]
    amounts = [(cent / 100,) for cent in cents] + [(None,), (math.nan,), (math.inf,)]
    for num_partitions in (1, 7):
        df = create_local_df(spark, amounts, "fare double").repartition(num_partitions)
        assert df.agg(numbers.sum_money("fare")).first()[0] == sum(cents) / 100


@pytest.mark.parametrize(
    ("amounts", "total"),
    [([0.004] * 1000, 4.0), ([1e307, 1.0], 1e307), ([math.nan], None)],
)
def test_sum_money_preserves_fractional_cents_and_large_values(spark, amounts, total):
    df = create_local_df(spark, [(amount,) for amount in amounts], "fare double")
    assert df.agg(numbers.sum_money("fare")).first()[0] == total


def test_timestamp_parsing(spark):
    base_time = datetime(2024, 1, 15, 8)
    cases = dict.fromkeys(
        ["2024-01-15 08:00:00", " 2024-01-15T08:00:00Z ", "2024-01-15 08:00:00-05:00"],
        base_time,
    )
    cases |= {
        "2024-01-15": datetime(2024, 1, 15),
        "2024-01-15 08:00:00.1234569": base_time.replace(microsecond=123456),
    }
    cases |= {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    cases |= dict.fromkeys(
        [
            "2024-02-30 00:00:00",
            "2024-01-15 25:00:00",
            "0000-01-01",
            "2024",
            "2024-1-15",
            "bad",
            "",
        ]
    )
    cases |= dict.fromkeys(
        [
            "2024-01-15 08:00",
            "2024-01-15Z",
            "01/15/2024 08:00",
            "2024-01-15 08:00:00 UTC",
            None,
        ]
    )
    assert evaluate(spark, cases, times.to_timestamp("text")) == list(cases.values())


def strict_time(text):
    match = re.fullmatch(
        r" *(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|[+-]\d\d:\d\d)?)? *",
        text,
        re.ASCII,
    )
    if not match:
        return None
    *fields, fraction = match.groups("0")
    try:
        return datetime(*map(int, fields), int(fraction.ljust(6, "0")[:6]))
    except ValueError:
        return None


def test_timestamp_parsing_matches_strict_parser_on_mutated_input(spark):
    canonical = "2024-11-15 18:30:45"
    replacements = "05-+:. TZ\t\0é"
    texts = {
        canonical[:i]
        + first_char
        + canonical[i + 1 : j]
        + second_char
        + canonical[j + 1 :]
        for i, j in combinations(range(len(canonical)), 2)
        for first_char in {canonical[i], *replacements}
        for second_char in {canonical[j], *replacements}
    }
    # Cover strings with short fields that reach the canonical length through a sign, time zone, fraction or whitespace.
    for prefix, day, time, suffix in product(
        ["", " ", "+", "-", "1"],
        ["2024-11-15", "2024-1-15", "2024-1-5", "0999-11-15", "0000-11-15"],
        [
            "",
            " 18",
            " 18:30",
            " 8:30:45",
            " 18:3:45",
            "T18:30:4",
            " 18:3:4",
            "T18:30:45",
        ],
        ["", " ", "  ", "   ", " " * 9, "Z", " Z", ".", ".5", "+1", "UT", "UTC", ":"],
    ):
        texts.add(prefix + day + time + suffix)
    texts = sorted(texts)
    assert evaluate(spark, texts, times.to_timestamp("text")) == list(
        map(strict_time, texts)
    )


def test_custom_timestamp_formats(spark):
    cases = {
        " 01/15/2024 08:05": datetime(2024, 1, 15, 8, 5),
        "15.01.2024": datetime(2024, 1, 15),
    }
    cases |= dict.fromkeys(
        ["1/15/2024 08:05", "02/30/2024 08:05", "01/15/0000 08:05", "15x01x2024"]
    )
    parsed_col = times.to_timestamp("text", ["MM/dd/yyyy HH:mm", "dd.MM.yyyy"])
    assert evaluate(spark, cases, parsed_col) == list(cases.values())
    iso_like_col = times.to_timestamp("text", ["yyyy-MM-dd_HH:mm:ss"])
    mixed_format_texts = ["2024-01-15_08:05:00", "2024-01-15 08:05:00"]
    assert (
        evaluate(spark, mixed_format_texts, iso_like_col)
        == [datetime(2024, 1, 15, 8, 5)] * 2
    )
    with pytest.raises(ValueError, match="needs yyyy"):
        times.to_timestamp("text", ["HH:mm"])


def test_derived_times_ignore_daylight_saving(spark):
    interval_df = create_local_df(
        spark,
        [(datetime(2024, 3, 10, 2, 30, 0, 900), datetime(2024, 3, 10, 3, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    derived_df = interval_df.select(
        times.truncate_to_date("a"),
        times.truncate_to_hour("a"),
        times.month_label("a"),
        times.seconds_between("a", "b"),
        times.seconds_between("b", "a"),
    )
    assert tuple(derived_df.first()) == (
        date(2024, 3, 10),
        datetime(2024, 3, 10, 2),
        "2024-03",
        3599,
        -3599,
    )


def test_surrogate_keys(spark):
    rows = [
        (1, "2024-01-15 08:00:00"),
        (2, "bad"),
        (None, "2024-01-20 13:00:00"),
        (2, ""),
        (2, None),
        (2, "é"),
    ]
    ids = [
        row[0]
        for row in create_local_df(spark, rows, "v long, p string")
        .select(keys.surrogate_key("v", "p"))
        .collect()
    ]
    assert ids[:3] == [
        "2e70d3663c8acc667e1afa583bbdaf59",
        "cf81ea1d64aa2a36b799965b9c8d04eb",
        "67303bb9e8b6d409ffff7fb9f489b7f7",
    ]
    assert ids[3] != ids[4]
    assert ids[5] == hashlib.md5("2-é".encode()).hexdigest()


def test_row_hash_distinguishes_null_positions(spark):
    hashes_df = create_local_df(spark, [(1, None), (None, 1)], "a long, b long").select(
        keys.row_hash("a", "b")
    )
    assert hashes_df.distinct().count() == 2


def reference_split_record(line):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^";]*)'
    if not re.fullmatch(f"{field_pattern}(?:;{field_pattern})*", line):
        return None
    return next(csv.reader(io.StringIO(line), delimiter=";"), [""])


@batch_settings
@given(st.lists(st.text('a;"\\ é', max_size=7), min_size=100, max_size=200))
def test_split_record_matches_reference_csv_parser(spark, lines):
    assert evaluate(spark, lines, records.split_record("text", ";")) == [
        reference_split_record(line) for line in lines
    ]


@batch_settings
@given(
    st.lists(
        st.tuples(*[st.text('a|"\n\r ', max_size=5)] * 3), min_size=50, max_size=100
    )
)
def test_join_and_split_record_round_trip(spark, rows):
    lines_df = create_local_df(spark, rows, "a string, b string, c string").select(
        records.join_record("abc", "|").alias("line")
    )
    assert [
        tuple(row[0])
        for row in lines_df.select(records.split_record("line", "|")).collect()
    ] == rows


def test_sql_literals_and_identifiers_are_escaped(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "\\${x}",
        "two\nlines",
        -0.5,
        1e300,
        2**63 - 1,
        True,
        None,
    ]
    values += [date(1, 1, 1), datetime(2024, 3, 10, 2, 30, 0, 1)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values

    df = create_local_df(spark, [(1,), (2,), (None,)], "x int").select(
        col("x").alias("odd `name`.x")
    )
    assert df.where(f"{identifier('odd `name`.x')} = 1").count() == 1
    assert [
        df.where(is_in_sql("odd `name`.x", in_list)).count()
        for in_list in ([], [None], [1, None])
    ] == [0, 1, 2]

"""Generators for small edge-case test datasets. All values are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripline.plans.models import TRIP_TYPES

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_TIMESTAMP_TYPE = pa.timestamp("us")
_TRIP_FIELDS = [(name, _ARROW_TYPES[dtype]) for name, dtype in TRIP_TYPES.items()]
_LINE_FIELDS = [
    ("line_id", pa.int64()),
    ("file_name", pa.string()),
    ("line", pa.string()),
]

SCHEMAS = {
    "raw_trips": [*_TRIP_FIELDS, ("load_month", pa.string())],
    "reissued_trips": [
        *_TRIP_FIELDS,
        ("load_month", pa.string()),
        ("issued_at", _TIMESTAMP_TYPE),
    ],
    "trip_feed": [*_LINE_FIELDS[:2], *((name, pa.string()) for name in TRIP_TYPES)],
    "trip_lines": _LINE_FIELDS,
    "churn_lines": _LINE_FIELDS,
    "api_responses": [
        ("response_id", pa.int64()),
        ("fetched_at", _TIMESTAMP_TYPE),
        ("status_code", pa.int32()),
        ("body", pa.string()),
    ],
    "load_requests": [
        ("request_id", pa.int64()),
        ("requested_at", _TIMESTAMP_TYPE),
        ("year_text", pa.string()),
        ("month_text", pa.string()),
    ],
    "check_rules": [
        ("rule_id", pa.int64()),
        ("column_name", pa.string()),
        ("kind", pa.string()),
        ("min_value", pa.float64()),
        ("max_value", pa.float64()),
        ("accepted", pa.list_(pa.string())),
        ("only_month", pa.string()),
    ],
    "feed_arrivals": [
        ("arrival_id", pa.int64()),
        ("file_name", pa.string()),
        ("arrived_at", _TIMESTAMP_TYPE),
    ],
    "vendor_codes": [("vendor_id", pa.int64()), ("vendor_name", pa.string())],
    "zone_codes": [
        ("location_id", pa.int64()),
        ("district", pa.string()),
        ("zone_name", pa.string()),
    ],
}

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    " ",
    "bad",
    "2023",
    "2023-3-1",
    "2023-02-30 10:00:00",
    "0000-01-01 00:00:00",
    "2023-03-01 24:00:00",
    "2023-03-01 23:59:60",
    "2023-03-01 10:00",
    "2023-03-01",
    " 2023-03-01T10:00:00Z ",
    "2023-03-01 10:00:00+23:59",
    "2023-03-01 10:00:00.1234567-05:00",
    "2023-03-01 10:00:00\n",
    "03/01/2023 10:00",
    "13/01/2023 10:00",
    "２０２３-03-01 10:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59.999999",
    "2084-03-01 10:00:00",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "NaN",
    "inf",
    "two",
    "1,0",
    "$1",
    "1.0",
    " 2 ",
    "+3",
    "02",
    "-1",
    "1e0",
    "20E-1",
    ".5e1",
    "4.",
    "0e999",
    "-0",
    "1e",
    "1d",
    "0x1",
    "٢",
    "1\n",
]
NON_INT64_NUMBERS = [
    "1.5",
    "1e-999",
    "1e999",
    "9223372036854775808",
    "1.00000000000000000001",
    "99999999999999999999.5",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "#first",
    '"',
    '""',
    'say "hi"',
    "a;b,c",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rhere",
    "crlf\r\nhere",
    "\n",
    " padded ",
    "\ttab",
    "信号 🚕",
    "nul\0here",
    "\ufeffmark",
    "x" * 20_000,
    '";' * 3000,
]
EDGE_CASE_JSON = [
    None,
    "",
    "null",
    "[]",
    '[{"args": {"a": 1}}]',
    '"text"',
    "<html></html>",
    "{'args': {'a': 1}}",
    '{"args": {"a": 1}',
    '{"args": {"a": 1}} junk',
    '{"args": {"a": 1}}]',
    '{"args": {"a": 1}}{"args": {"b": 2}}',
    '{"args": {"a": 1}},{"args": {}}',
    '{"args": {"a": tru}, "headers": {"b": "1"}}',
    "{}",
    '{"args": {}, "headers": null}',
    ' \n{ "args" : { "a" : 1 , "A" : true , "a" : "last" } , "origin" : "o" } \t',
    '{"args": {"a": null, "": "unnamed", "q\\"uote": "caf\\u00e9\\n"}, "headers": {"a": "both"}}',
    '{"args": {"a": 1}, "url": "u", "origin": 5}',
    '{"args": "{\\"a\\": 1}", "headers": {"h": {"deep": [1, "two", null]}}, "url": {"u": 1}, "origin": null}',
    '{"args": [1, {"a": 2}], "headers": {"big": 12345678901234567890123, "long": "'
    + "y" * 30_000
    + '"}, "url": ""}',
    '{"Args": {"a": 1}, "headers": {"x": "1", "x": null}, "other": {"args": {"b": 2}}}',
]


def _random_trip_times(
    rng: random.Random, base_times: list[datetime]
) -> list[str | None]:
    pickup = rng.choice(base_times) + timedelta(
        seconds=rng.choice([0, 0, 30, 59, 60, 61, 119.5, 1800, 5400.25])
    )
    dropoff = pickup + timedelta(
        seconds=rng.choice(
            [-5, 0, 0.5, 1, 540, 600, 660, 3600, 86_400, 86_400.5, 90_000]
        )
    )
    return [
        rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.15 else str(time)
        for time in (pickup, dropoff)
    ]


def _make_raw_rows(rng: random.Random, months: list[str], count: int) -> list[tuple]:
    # Covers both New York DST transitions: the skipped hour in spring and the repeated hour in autumn.
    base_times = [
        datetime(2023, *parts)
        for parts in [
            (2, 24),
            (2, 28, 23, 30),
            (3, 2, 23, 59),
            (3, 12, 1, 30),
            (11, 5, 1),
            (12, 30, 5),
        ]
    ]
    rows = []
    for _ in range(count):
        row = (
            rng.choice([1, 1, 2, 2, 2, 3, 7, 0, 8, -1, 2**53 + 1, None]),
            *_random_trip_times(rng, base_times),
            rng.choice([1, 1, 2, 6, 0, -9, 208, None]),
            rng.choice([1.0, 2.5, 0.0, -0.0, NAN, 1e9, None]),
            rng.choice([1, 2, 5, 99, None]),
            rng.choice(["N", "N", "N", "Y", "y", " N", "", "NA", "Ｙ", None]),
            rng.choice([1, 2, 3, 4, 999, None]),
            rng.choice([1, 2, -5, None]),
            rng.choice([1, 4, None]),
            rng.choice(
                [
                    5.0,
                    10.0,
                    10.1,
                    12.5,
                    -12.5,
                    -10.0,
                    0.0,
                    -0.0,
                    0.0004,
                    100.0,
                    999.99,
                    NAN,
                    INFINITY,
                    -INFINITY,
                    None,
                ]
            ),
            rng.choice([0.0, 1e-300, None]),
            rng.choice([13.0, 1.7976931348623157e308, None]),
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice(months),
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rows


def _make_feed_rows(rng: random.Random) -> list[tuple]:
    file_names = [f"tripdata_2024-{month:02d}.csv" for month in (1, 2, 3, 5, 6, 9, 10)]
    file_names += [
        "tripdata_2025-01.csv",
        "tripdata_24-05.csv",
        "tripdata_2024-13.csv",
        "tripdata_2024-7.csv",
        "a b/c%20+d.tmp",
    ]
    rows = []
    for file_name in file_names:
        month_start = (
            datetime(2024, int(file_name[14:16]), 1)
            if file_name in file_names[:7]
            else datetime(2024, 3, 1)
        )
        offsets = [
            timedelta(hours=hours)
            for hours in (-72, -72.01, 9 * 24 + 2, 34 * 24 - 0.01)
        ]
        base_times = [month_start + offset for offset in offsets]
        numeric_strings = EDGE_CASE_NUMBERS + (
            NON_INT64_NUMBERS * 3 if "2024-09" in file_name else []
        )
        for _ in range(60):
            values = (
                rng.choice(
                    [
                        "1",
                        "2",
                        "2",
                        "2",
                        "8",
                        "9007199254740993",
                        rng.choice(numeric_strings),
                        rng.choice(numeric_strings),
                    ]
                ),
                *_random_trip_times(rng, base_times),
                rng.choice(["1", "2", "0", "-3", rng.choice(numeric_strings)]),
                rng.choice(["1.5", "1.5", "1.5", "1.50", "101", "", None]),
                rng.choice(["1", "2.0", None]),
                rng.choice(["N", "N", "Y", "y", "", "NA", " N", None]),
                rng.choice(["1", "1", "1", "999", ""]),
                "2",
                "1",
                rng.choice(
                    [
                        "9.5",
                        "9.5",
                        "9.5",
                        "-9.5",
                        "1.2e1",
                        "1e999",
                        "12,50",
                        rng.choice(EDGE_CASE_NUMBERS),
                    ]
                ),
                None,
                rng.choice(["1", "9223372036854775808"]),
                rng.choice(EDGE_CASE_STRINGS),
            )
            rows += [(file_name, *values)] * rng.choice([1, 1, 1, 2])
    return [(3 * i - 50, *row) for i, row in enumerate(rows)]


def _make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(7 * i, name, line) for i, (name, line) in enumerate(lines)]


def _make_trip_lines() -> list[tuple]:
    header = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,store_and_fwd_flag,meter_note"
    body = [
        "1,a,b,2,N,plain",
        "1,a,b,2,N,plain",
        "",
        " ",
        ",,,,,",
        '"1","a,b","",NA, N ,"say ""hi"""',
        "1,a",
        "1,a,b,2,N,x,",
        '1,a,b,2,N,"two\nlines"',
        '1,a,b,2,N,"open',
        '1,a,b,2,N,in"side',
        '1,a,b,2,N,"closed"after',
        '1,a,b,2,N, "late"',
        '1,a,b,2,N,"' + 'x"",' * 8000 + '"',
        '1,a,b,2,N,""""',
        header,
        "\ufeff" + header,
    ]
    return _make_line_rows(
        {
            "drop_1/tripdata_2025-02.csv": [header, *body],
            "drop_1/tripdata_2025-03.csv": ["\ufeff" + header, *body],
            "tripdata_2025-13.csv": [
                '"METER_NOTE",vendorid,VENDORID,"extra,one",,passenger_count',
                *body,
            ],
            "xtripdata_2025-04.csv": ['vendorid,"broken', *body[:4]],
            "tripdata_2025-05.csv.tmp": ["", "1", "", "1,2"],
            "drop_2/tripdata_2025-06.csv": [header + ",Vendorid, fare_amount"],
        }
    )


def _make_churn_lines() -> list[tuple]:
    header = "account_id;holder;region;plan;tenure_months;balance;note;churned"
    body = [
        "007;Ann;north;NA;1;1,5; padded ;0",
        "007;Ann;north;NA;1;1,5; padded ;0",
        '"8";"B; C";"";x;;;"say ""hi""";1',
        "",
        "#9;short",
        ";;;;;;;",
        ";;;;;;;;",
        " ",
        '1;"open',
        '1;in"side',
        '1;"closed"after',
        header,
        '2;"two\nlines";"cr\rhere"',
        '3;back\\slash\\;"\\"""',
        '4;"' + 'x"";' * 8000 + '"',
        '5;"""""";\ttab;信号',
    ]
    return _make_line_rows(
        {
            "churn_1.csv": [header, *body],
            "a b/c%20+d=e.csv": ["other;header", "other;header", *body],
            "007": [header, body[0]],
            "only_header.csv": [header],
        }
    )


def _make_rule_rows() -> list[tuple]:
    columns = [
        "vendorid",
        "fare_amount",
        "trip_distance",
        "store_and_fwd_flag",
        "VendorID",
        "nothing",
        None,
    ]
    kinds = [
        "not_null",
        "unique",
        "between",
        "positive",
        "accepted_values",
        "UNIQUE",
        None,
    ]
    rules = [
        (column, kind, 1.0, 10.0, ["1", "02", "-1", "N", "", None], None)
        for column in columns
        for kind in kinds
    ]
    rules += [
        ("fare_amount", "between", None, None, None, "2023-03"),
        ("fare_amount", "between", NAN, INFINITY, None, None),
        ("vendorid", "between", 5.0, 1.5, None, None),
        ("vendorid", "accepted_values", None, None, None, "2023-02"),
        (
            "meter_note",
            "accepted_values",
            None,
            None,
            ["'", "${user.name}", "back\\slash\\", "two\nlines"],
            None,
        ),
        ("meter_note", "unique", None, None, None, "it's never"),
        ("load_month", "unique", None, None, None, None),
    ]
    return [
        (rule_id, *rule) for rule_id, rule in enumerate([*rules, rules[0], rules[1]])
    ]


def write_dataset(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to ``data_dir`` as a Parquet file, using the named dataset's schema."""
    schema = pa.schema(SCHEMAS[name])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, data_dir / f"{name}.parquet")


def write_edge_case_datasets(data_dir: Path) -> None:
    """Write all datasets with edge-case values, duplicate rows and duplicate keys, in random row order."""
    rng = random.Random(7)
    raw_rows = _make_raw_rows(
        rng, ["2023-02", "2023-03", "2023-11", "2023-12", "2023-7", "it's/later"], 400
    )
    raw_rows += [row for row in raw_rows if row[-1] == "2023-11"] * 2
    issue_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 4, 1, 0, 0, 0, 1),
        datetime(2024, 5, 1),
    ]
    reissued_rows = [
        (*row, issued_at)
        for issued_at, months in zip(
            issue_times, [["2023-03", "2023-11"], ["2023-03"], ["2022-12"]], strict=True
        )
        for row in [row for row in raw_rows if row[-1] in months and rng.random() < 0.8]
        + _make_raw_rows(rng, months, 15)
    ]
    years = [
        "2024",
        " +2024 ",
        "24",
        "2023",
        "2024.0",
        "",
        None,
        "9223372036854775808",
        "-5",
    ]
    months = ["1", "03", " 5", "9", "4", "0", "13", "3.0", None]
    datasets = {
        "raw_trips": raw_rows,
        "reissued_trips": reissued_rows,
        "trip_feed": _make_feed_rows(rng),
        "trip_lines": _make_trip_lines(),
        "churn_lines": _make_churn_lines(),
        "api_responses": [
            (i, issue_times[0], 200, body)
            for i, body in enumerate(EDGE_CASE_JSON + EDGE_CASE_JSON[-2:])
        ],
        "load_requests": [
            (i, issue_times[0], *request)
            for i, request in enumerate((y, m) for y in years for m in months)
        ],
        "check_rules": _make_rule_rows(),
        "feed_arrivals": [
            (
                i,
                f"tripdata_2024-{month:02d}.csv",
                datetime(2024, 2, 3, 2, 30) + timedelta(days),
            )
            for i, (month, days) in enumerate(
                [(1, 0), (3, 61), (2, 61), (1, 36), (13, -9), (4, 90), (10, 275)]
            )
        ],
        "vendor_codes": [(1, "One"), (2, None), (11, "Idle")],
        "zone_codes": [
            (1, "North", "Same"),
            (2, "North", "Same"),
            (3, None, None),
            (4, "north", "Four"),
            (5, "South", "Idle"),
        ],
    }
    for name, rows in datasets.items():
        rng.shuffle(rows)
        write_dataset(data_dir, name, rows)


def write_empty_datasets(data_dir: Path) -> None:
    """Write all datasets with no rows, except ``check_rules``, so that the rules run against empty input."""
    for name in SCHEMAS:
        write_dataset(
            data_dir, name, _make_rule_rows()[:7] if name == "check_rules" else []
        )

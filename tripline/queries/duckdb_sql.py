"""DuckDB equivalents of the type coercion rules and models, used to build the ``*_SQL`` constants."""

from __future__ import annotations

TRIP_COLUMNS_SQL = """vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
    fare_amount, tip_amount, total_amount, meter_note"""
STAGING_COLUMNS_SQL = """id, vendor_id, pickup_datetime, dropoff_datetime, pickup_date,
    passenger_count, store_and_fwd_flag"""
BRONZE_COLUMNS_SQL = """vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
    store_and_fwd_flag, pickup_date"""

_ISO_PATTERN = r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *"
_WALL_CLOCK_PATTERN = r"\d{4}-\d\d-\d\d(.\d\d:\d\d:\d\d(\.\d{1,6})?)?"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an ISO string as a timestamp, ignoring any time zone offset."""
    return f"""(CASE WHEN regexp_full_match({text}, '{_ISO_PATTERN}') AND NOT trim({text}) LIKE '0000%'
        THEN try_cast(regexp_extract({text}, '{_WALL_CLOCK_PATTERN}') AS TIMESTAMP) END)"""


def is_numeral(text: str) -> str:
    """Return SQL that checks whether a string is a decimal number."""
    return rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def _extract_digits(text: str) -> str:
    return rf"regexp_replace({text}, '[eE].*|\D', '', 'g')"


def _decimal_point_position(text: str) -> str:
    exponent = (
        rf"coalesce(try_cast(regexp_extract({text}, '[eE]([+-]?\d+)', 1) AS DOUBLE), 0)"
    )
    return (
        rf"greatest(length(regexp_extract({text}, '^ *[+-]?(\d*)', 1)) + {exponent}, 0)"
    )


def is_whole(text: str) -> str:
    """Return SQL that checks whether a numeric string has no fractional part after applying its exponent."""
    return f"(length(rtrim({_extract_digits(text)}, '0')) <= {_decimal_point_position(text)})"


def parse_integer(text: str) -> str:
    """Return SQL that parses a string as a BIGINT, or null if it is invalid, fractional or out of range."""
    integer_digits = f"rpad({_extract_digits(text)}, least({_decimal_point_position(text)}, length({text}) + 20)::INT, '0')"
    return f"""(CASE WHEN {is_numeral(text)} AND {is_whole(text)} THEN try_cast(
        IF(trim({text}) LIKE '-%', '-0', '0') || {integer_digits} AS BIGINT) END)"""


def parse_amount(text: str) -> str:
    """Return SQL that parses a string as a DOUBLE, or null if it is invalid or not finite."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"(CASE WHEN {is_numeral(text)} AND isfinite({number}) THEN {number} END)"


def trip_id(vendor: str, pickup_text: str) -> str:
    """Return SQL for the trip's surrogate key."""
    null_sentinel = "'_dbt_utils_surrogate_key_null_'"
    return f"md5(coalesce({vendor}::VARCHAR, {null_sentinel}) || '-' || coalesce({pickup_text}, {null_sentinel}))"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds between two timestamps, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def freshness_status(age: str) -> str:
    """Return SQL that maps an age in seconds to a freshness status."""
    return f"CASE WHEN {age} IS NULL OR {age} > 259200 THEN 'error' WHEN {age} > 129600 THEN 'warn' ELSE 'pass' END"


def staging_subquery(raw_table: str) -> str:
    """Return a subquery that adds the staging columns to a raw table."""
    return f"""(SELECT *, pickup_datetime::DATE AS pickup_date FROM (
        SELECT *, {trip_id("vendorid", "tpep_pickup_datetime")} AS id, vendorid AS vendor_id,
            {parse_timestamp("tpep_pickup_datetime")} AS pickup_datetime,
            {parse_timestamp("tpep_dropoff_datetime")} AS dropoff_datetime
        FROM {raw_table}))"""


def mart_query(trips: str) -> str:
    """Return the passengers-by-vendor mart query. ``trips`` must have ``vendor_id`` and ``passenger_count``."""
    return f"""SELECT vendor_id, sum(passenger_count)::BIGINT AS total_passengers, count(*) AS total_trips
        FROM {trips} GROUP BY vendor_id HAVING sum(passenger_count) > 0"""


def parse_csv_fields(line: str, separator: str) -> str:
    """Return SQL that splits an RFC 4180 record into fields, or null if its quoting is malformed."""
    field = f'"(?:[^"]|"")*"|[^"{separator}]*'
    return f"""(CASE WHEN regexp_full_match({line}, '(?:{field})(?:{separator}(?:{field}))*') THEN list_transform(
        regexp_extract_all({line} || '{separator}', '({field}){separator}', 1),
        lambda f: IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END)"""


STAGING_SUBQUERY = staging_subquery("raw_trips")
COUNTS = "count(*) AS trips, sum(passenger_count)::BIGINT AS passengers"
TOTAL_FARE = "round(fsum(fare_amount) FILTER (isfinite(fare_amount)), 2) AS total_fare"
TOTALS = f"{COUNTS}, {TOTAL_FARE}"
FILE_MONTH = r"nullif(regexp_extract(file_name, '^tripdata_(\d{4}-(?:0[1-9]|1[0-2]))\.csv$', 1), '')"

# The feed parsed into bronze columns; is_unfit flags rows with a fractional value or integer overflow.
TYPED_FEED = f"""(SELECT *, pickup_datetime::DATE AS pickup_date,
        coalesce(({is_numeral("vendor_text")} AND vendor_id IS NULL)
            OR ({is_numeral("passenger_text")} AND passenger_count IS NULL), FALSE) AS is_unfit
    FROM (SELECT line_id, file_name, {FILE_MONTH} AS load_month,
        vendorid AS vendor_text, f.passenger_count AS passenger_text, tpep_pickup_datetime AS pickup_text,
        {parse_integer("vendorid")} AS vendor_id,
        {parse_timestamp("tpep_pickup_datetime")} AS pickup_datetime,
        {parse_timestamp("tpep_dropoff_datetime")} AS dropoff_datetime,
        {parse_integer("f.passenger_count")} AS passenger_count,
        nullif(nullif(f.store_and_fwd_flag, ''), 'NA') AS store_and_fwd_flag,
        {parse_amount("f.fare_amount")} AS fare_amount
    FROM trip_feed f))"""
MONTH_FILES = f"(SELECT * FROM {TYPED_FEED} WHERE load_month IS NOT NULL)"

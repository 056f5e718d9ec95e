"""Calendar months, the unit in which trips are delivered and loaded."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tripline.functions.sql_text import identifier, literal

FILE_PREFIX = "tripdata_"
FILE_SUFFIX = ".csv"
# Lineage columns that identify a row's load, and the ``load_source`` value for rows from a monthly file.
LOAD_COLUMNS = ("load_month", "load_source")
MONTH_FILE = "month_file"

_INTEGER_PATTERN = re.compile(r" *[+-]?[0-9]+ *")
_MONTH_LABEL_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"


def _parse_integer(value: object, field_name: str) -> int:
    if isinstance(value, bool) or not _INTEGER_PATTERN.fullmatch(str(value)):
        raise ValueError(f"the {field_name} must be an integer, got {value!r}")
    return int(value)


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month in a specific year."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"the month must be from 1 to 12, got {self.month}")

    @classmethod
    def of(cls, year: int | str, month: int | str) -> Month:
        """Parse and validate a year and month from scheduler or user input."""
        return cls(_parse_integer(year, "year"), _parse_integer(month, "month"))

    @classmethod
    def parse(cls, label: str) -> Month:
        """Parse a label such as ``2024-03``."""
        year, _, month = label.rpartition("-")
        return cls.of(year, month)

    @property
    def label(self) -> str:
        """The value of ``load_month`` for this month's rows."""
        return f"{self.year}-{self.month:02d}"

    def file_name(self, prefix: str = FILE_PREFIX) -> str:
        """Return the expected file name for this month."""
        return f"{prefix}{self.label}{FILE_SUFFIX}"


def month_range(first: Month, last: Month) -> list[Month]:
    """Return every month from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(
            f"the range ends in {last.label}, before it starts in {first.label}"
        )
    start, stop = (month.year * 12 + month.month for month in (first, last))
    return [Month(index // 12, index % 12 + 1) for index in range(start - 1, stop)]


def _is_month_file_sql(column: str, prefix: str, anywhere: bool = False) -> str:
    pattern = rf"{'' if anywhere else '^'}{re.escape(prefix)}{_MONTH_LABEL_PATTERN}{re.escape(FILE_SUFFIX)}\z"
    return f"{identifier(column)} RLIKE {literal(pattern)}"


def month_label_sql(column: str) -> str:
    """Build SQL that extracts ``yyyy-MM`` from an already validated monthly file name."""
    return f"substr({identifier(column)}, {-len('yyyy-MM' + FILE_SUFFIX)}, {len('yyyy-MM')})"


def extract_file_month(
    column: str, prefix: str = FILE_PREFIX, anywhere: bool = False
) -> Column:
    """Extract ``yyyy-MM`` from a monthly file name, or return null if the name does not match.

    With ``anywhere``, only the end of the name has to match, so it may include parent directories.
    """
    return expr(
        f"IF({_is_month_file_sql(column, prefix, anywhere)}, {month_label_sql(column)}, NULL)"
    )


def filter_month_files(df: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` exactly matches the monthly file pattern, and add ``load_month``."""
    matched_df = df.where(_is_month_file_sql("file_name", FILE_PREFIX))
    return matched_df.withColumn("load_month", expr(month_label_sql("file_name")))

"""Read monthly CSV deliveries from the landing zone."""

from __future__ import annotations

import csv
import hashlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, to_json, when

from tripline.functions.records import split_record
from tripline.functions.sql_text import identifier
from tripline.operators.frames import filter_without_pushdown, union_all
from tripline.sources.months import FILE_PREFIX, FILE_SUFFIX, LOAD_COLUMNS, Month
from tripline.sources.text_files import TextFiles
from tripline.storage import files

_BYTE_ORDER_MARK = "\ufeff"
_RESERVED_NAMES = ("", "line_id", "line", "fault", "reason", "file_name", *LOAD_COLUMNS)


def stored_name(name: str) -> str:
    """Return a source column's stored name, appending an underscore if it could collide with a reserved or escaped name."""
    return f"{name}_" if name.rstrip("_").lower() in _RESERVED_NAMES else name


@dataclass(frozen=True)
class Landing:
    """A directory of monthly CSV files with headers. Each month is one file or a directory of part files.

    Disable ``multi_line`` only if no quoted field contains a line break.
    """

    spark: SparkSession
    location: str
    prefix: str = FILE_PREFIX
    multi_line: bool = True

    def path(self, month: Month) -> str:
        """Return the expected path of the month's file."""
        return f"{self.location.rstrip('/')}/{month.file_name(self.prefix)}"

    def month_of(self, name: str) -> Month | None:
        """Parse the month from a discovered file's name, or return None if it does not use exactly ``yyyy-MM``."""
        month = self._month_at(name)
        return month if month and 1000 <= month.year <= 9999 else None

    def _month_at(self, name: str) -> Month | None:
        """Return the month whose ``path`` has this file name, without restricting the year."""
        try:
            month = Month.parse(
                name.removeprefix(self.prefix).removesuffix(FILE_SUFFIX)
            )
        except ValueError:
            return None
        return month if month.file_name(self.prefix) == name else None

    def months(self) -> list[Month]:
        """List the delivered months, ignoring files that do not match the naming pattern."""
        return sorted(
            filter(
                None,
                map(self._month_at, files.list_child_names(self.spark, self.location)),
            )
        )

    def header(self, month: Month) -> tuple[str, ...] | None:
        """Return the month's column names, or None if its file is missing or empty."""
        first_file = next(files.iter_data_files(self.spark, self.path(month)), None)
        if first_file is None:
            return None
        header_line = files.first_line(self.spark, first_file.path).removeprefix(
            _BYTE_ORDER_MARK
        )
        return tuple(next(csv.reader([header_line]))) or None

    def fingerprint(self, month: Month) -> str | None:
        """Return a file metadata hash that changes when any of the month's files is added, removed or rewritten."""
        parts = sorted(files.iter_data_files(self.spark, self.path(month)))
        listing = "\n".join(
            f"{part.path.rpartition('/')[2]} {part.bytes} {part.modified_at}"
            for part in parts
        )
        return hashlib.sha256(listing.encode()).hexdigest()[:32] if parts else None

    def lines(self, months: Sequence[Month]) -> DataFrame:
        """Read the files for the given months into a lines DataFrame."""
        paths = [self.path(month) for month in months]
        return TextFiles.read(
            self.spark, self.location, ",", multi_line=self.multi_line, paths=paths
        ).lines()

    def judge(self, *months: Month) -> DataFrame:
        """Parse months that share a header into raw string columns, plus ``load_month`` and ``fault``.

        Empty fields become null, short records are padded with nulls and empty lines are skipped. For invalid
        quoting, extra fields or a mismatched header, ``fault`` holds the error and its location.
        """
        columns = self.header(months[0])
        if not columns:
            raise FileNotFoundError(self.path(months[0]))
        # Compare column names as JSON, because a higher-order function would disable codegen for every row.
        header_matches = lower(to_json(split_record("line"))) == lower(
            to_json(lit(list(columns)))
        )
        is_skipped = when(
            col("line_id") == 0, header_matches.eqNullSafe(True)
        ).otherwise(col("line") == "")
        error_message = """CASE
            WHEN fields IS NULL THEN 'broken quoting'
            WHEN line_id = 0 THEN 'header does not conform to the first one'
            ELSE 'too many fields'
        END || ' in line ' || (line_id + 1) || ' of ' || file_name || ': ' || left(line, 200)"""
        is_valid = f"line_id > 0 AND array_size(fields) <= {len(columns)}"
        month_label = f"substr(delivery, {len(self.prefix) + 1}, length(delivery) - {len(self.prefix + FILE_SUFFIX)})"
        return (
            self.lines(months)
            .where(~is_skipped)
            .withColumn("fields", split_record("line"))
            .selectExpr(
                *(
                    f"nullif(get(fields, {index}), '') AS {identifier(stored_name(name))}"
                    for index, name in enumerate(columns)
                ),
                f"{month_label} AS load_month",
                f"IF({is_valid}, NULL, struct(file_name, line_id, {error_message} AS message)) AS fault",
            )
        )

    def read(self, *months: Month) -> DataFrame:
        """Parse like :meth:`judge`, but fail on any parse error to prevent silent data loss."""
        return filter_without_pushdown(
            self.judge(*months), "assert_true(fault IS NULL, fault.message) IS NULL"
        ).drop("fault")


@dataclass(frozen=True, kw_only=True)
class StreamedLandingZone(Landing):
    """A landing zone backed by a micro-batch that fully covers the months in ``whole`` and may partly cover others."""

    arrived: TextFiles
    whole: Collection[Month]

    def lines(self, months: Sequence[Month]) -> DataFrame:
        """Return the micro-batch's lines, rereading from storage only months with part files from earlier batches."""
        streamed_deliveries = [
            month.file_name(self.prefix) for month in months if month in self.whole
        ]
        dfs = [self.arrived.lines(streamed_deliveries)] if streamed_deliveries else []
        if partial_months := [month for month in months if month not in self.whole]:
            dfs.append(super().lines(partial_months))
        return union_all(dfs)

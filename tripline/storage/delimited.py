"""Read and write delimited text files with headers, preserving values on a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tripline.storage import files


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def read_options(separator: str, multi_line: bool = True) -> dict[str, str | bool]:
    """Return reader options for RFC 4180 files. A header that does not match the schema fails the read."""
    return {
        "sep": separator,
        "header": True,
        "escape": '"',
        # This defaults to the NUL character, which would then be dropped when adjacent to a quote.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": multi_line,
        "enforceSchema": False,
    }


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ";",
    multi_line: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Read delimited files. Empty fields become null; spaces and the string ``NA`` are preserved.

    The line ending is auto-detected unless specified. Auto-detection also converts CRLF inside quoted
    fields to LF, so pass ``line_end="\\n"`` to read back exactly what :func:`write_delimited` wrote.
    """
    options = read_options(separator, multi_line)
    return spark.read.options(**options).csv(path, schema=schema, lineSep=line_end)


def write_delimited(
    df: DataFrame, path: str, separator: str = ";", partition_by: Sequence[str] = ()
) -> None:
    """Write delimited files with headers and minimal quoting, overwriting any previous export."""
    files.validate_output_dir(df.sparkSession, path, ".csv")
    df.write.save(
        path,
        format="csv",
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        partitionOverwriteMode="static",
        sep=separator,
        header=True,
        lineSep="\n",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # The writer quotes the first field if it starts with the comment character ('#' by default).
        # Use the quote character instead, since fields that start with it are quoted anyway.
        comment='"',
    )

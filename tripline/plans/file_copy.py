"""Transfer of semicolon-delimited account files from a producer to a consumer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripline.operators.frames import create_local_df
from tripline.sources.lines import (
    FATAL_PARSE_ERRORS,
    filter_malformed_lines,
    parse_by_position,
    filter_parsable_lines,
)
from tripline.storage import files
from tripline.storage.delimited import read_delimited, text_schema, write_delimited

SEPARATOR = ";"
# The fields of an account file, in order.
ACCOUNT_COLUMNS = (
    "account_id",
    "holder",
    "region",
    "plan",
    "tenure_months",
    "balance",
    "note",
    "churned",
)


def publish_copies(
    lines_df: DataFrame,
    copies_dir: str,
    quarantine_dir: str,
    columns: Sequence[str] = ACCOUNT_COLUMNS,
    name_column: str = "file_name",
) -> None:
    """Rewrite each file in ``lines_df`` as valid RFC 4180 text, overwriting earlier copies.

    Each copy is a ``file_name=<name>`` partition under ``copies_dir``, with a header in every part file.
    Values are unchanged and short lines are padded. Unparsable lines are written to ``quarantine_dir``
    as Parquet, with the reason. ``name_column`` holds the output name of each copy.
    """
    files.validate_output_dir(lines_df.sparkSession, quarantine_dir, ".parquet")
    parsed_df = parse_by_position(lines_df, columns, SEPARATOR).withColumn(
        "file_name", col(name_column)
    )
    valid_df = filter_parsable_lines(parsed_df).sortWithinPartitions(
        "file_name", "line_id"
    )
    write_delimited(
        valid_df.select("file_name", *columns),
        copies_dir,
        SEPARATOR,
        partition_by=["file_name"],
    )
    filter_malformed_lines(parsed_df, FATAL_PARSE_ERRORS).write.parquet(
        quarantine_dir, mode="overwrite"
    )


def read_copies(
    spark: SparkSession, copies_dir: str, columns: Sequence[str] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Read the published copies, including each row's source ``file_name``."""
    schema = text_schema(["file_name", *columns])
    if not files.has_data_files(spark, copies_dir):
        return create_local_df(spark, [], schema.toDDL())
    return read_delimited(spark, copies_dir, schema, SEPARATOR, line_end="\n").select(
        *schema.names
    )

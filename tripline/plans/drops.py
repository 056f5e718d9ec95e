"""Incremental ingestion of ad hoc CSV files, with schema drift, malformed lines and multiple files per month.

Unlike a monthly file, which is all-or-nothing, a drop zone file is loaded permissively. Every line after
the header is either written to the three layers or quarantined with a reason. The layers are shared with
monthly files, so replay, reconciliation, compaction and the build see both. Each file has its own
partition and is logged only after its last write, so runs are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    substr,
    transform,
)

from tripline.functions.records import split_record
from tripline.functions.sql_text import identifier, is_in_sql
from tripline.operators.frames import checkpoint, collect_bounded, create_local_df
from tripline.operators.joins import lookup_join
from tripline.plans.lake import Lake
from tripline.plans.models import MODEL_NAMES, bronze_rows, raw_rows
from tripline.sources.landing import stored_name
from tripline.sources.lines import (
    FATAL_PARSE_ERRORS,
    extract_file_headers,
    parse_by_header,
)
from tripline.sources.months import LOAD_COLUMNS, extract_file_month
from tripline.sources.text_files import TextFiles

_LOG_SCHEMA = (
    "file_name string, status string, new_columns array<string>, reason string"
)
_SOURCE_PREFIX = "drop/"


def _get_rejection_reason(header: Sequence[str] | None) -> str | None:
    if header is None:
        return "the header is misquoted"
    missing_columns = [name for name in MODEL_NAMES if name not in header]
    return f"no column {', '.join(missing_columns)}" if missing_columns else None


class DropZone:
    """Loads ad hoc files into a lake, tracking them in ``log`` and quarantining rejected lines in ``set_aside``."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark
        self.set_aside = lake.warehouse.table("dropped_lines_set_aside", ["file_name"])
        self.log = lake.warehouse.table("drop_log")

    def ingest_folder(
        self, folder: str, line_end: str | None = None, multi_line: bool = True
    ) -> None:
        """Load new CSV files under a folder. Files are tracked by relative path, so the folder can be moved."""
        self.ingest(
            TextFiles.read(self.spark, folder, ",", line_end, multi_line).lines(
                relative=True
            )
        )

    def ingest(self, lines_df: DataFrame) -> None:
        """Load the files in ``lines_df`` that have not been processed yet, ordered by ``header_id``.

        A file is rejected if its header is misquoted or lacks a required column. Column names are matched
        case-insensitively, using the first of any duplicates. New columns are added to the raw layers.
        """
        log_df = self.log.read(if_absent=_LOG_SCHEMA)
        headers_df = extract_file_headers(lines_df).join(
            log_df, "file_name", "left_anti"
        )
        header_names = array_distinct(
            transform(split_record("header"), lambda name: lower(name))
        )
        known_columns = {
            name
            for (name,) in collect_bounded(
                log_df.select(explode("new_columns")), "columns"
            )
        }
        log_entries, columns = [], {}
        for _, file_name, header in sorted(
            collect_bounded(
                headers_df.select("header_id", "file_name", header_names), "files"
            )
        ):
            if reason := _get_rejection_reason(header):
                log_entries.append((file_name, "refused", [], reason))
                continue
            log_entries.append(
                (
                    file_name,
                    "loaded",
                    [name for name in header if name not in known_columns],
                    None,
                )
            )
            known_columns.update(header)
            columns |= dict.fromkeys(header)
        if log_entries:
            entries_df = create_local_df(self.spark, log_entries, _LOG_SCHEMA)
            # Part files inherit the month of a parent folder that is named like a monthly file.
            paths_df = entries_df.withColumn(
                "whole", regexp_replace("file_name", r"(?<=\.csv)/.*", "")
            )
            new_files_df = paths_df.select(
                "file_name",
                "status",
                extract_file_month("whole", anywhere=True).alias("load_month"),
            )
            self._store(
                lookup_join(lines_df, new_files_df, ["file_name"], "inner"),
                list(columns),
            )
            self.log.append(entries_df.coalesce(1))

    def _store(self, lines_df: DataFrame, columns: Sequence[str]) -> None:
        stored_names = [stored_name(name) for name in columns]
        line_columns = ["file_name", "load_month", "line_id", "line", "status"]
        parsed_df = parse_by_header(lines_df.select(*line_columns), columns)
        reason_sql = f"IF(status = 'refused', 'refused_file', IF({is_in_sql('fault', FATAL_PARSE_ERRORS)}, fault, NULL))"
        temp_names = [f"cell_{i}" for i in range(len(columns))]
        parsed_df = checkpoint(
            parsed_df.toDF(*line_columns, "fault", "fields", *temp_names).selectExpr(
                "file_name",
                "load_month",
                "line_id",
                f"{reason_sql} AS reason",
                f"IF({reason_sql} IS NULL, NULL, line) AS line",
                *(
                    f"{temp_name} AS {identifier(name)}"
                    for temp_name, name in zip(temp_names, stored_names)
                ),
            )
        )
        rejected_df = parsed_df.where("reason IS NOT NULL")
        self.set_aside.replace_partitions(
            rejected_df.select("line_id", "reason", "line", "file_name")
        )
        if not columns:
            return
        load_source = concat(lit(_SOURCE_PREFIX), "file_name").alias("load_source")
        valid_df = parsed_df.where("reason IS NULL").select(
            *map(identifier, stored_names), "load_month", load_source
        )
        self.lake.check_types(valid_df)
        self.lake.raw_files.write(valid_df)
        layer_dfs = {
            self.lake.bronze: bronze_rows(valid_df, LOAD_COLUMNS),
            self.lake.raw_table: raw_rows(
                valid_df, LOAD_COLUMNS, self.lake.column_types
            ),
        }
        for table, df in layer_dfs.items():
            table.replace_partitions(table.widen_for(df), shuffle=False)

    def report(self) -> DataFrame:
        """Return each file's ``status``, ``new_columns`` and counts of quarantined lines, loaded rows and notes."""
        bronze_df, raw_df = (
            table.read(if_absent="load_source string")
            .where(col("load_source").startswith(_SOURCE_PREFIX))
            .withColumn(
                "file_name", substr("load_source", lit(len(_SOURCE_PREFIX) + 1))
            )
            for table in (self.lake.bronze, self.lake.raw_table)
        )
        note_count = count(
            "meter_note" if "meter_note" in raw_df.columns else lit(None)
        )
        count_dfs = (
            self.set_aside.read("file_name string")
            .groupBy("file_name")
            .agg(expr("count(*) AS set_aside")),
            bronze_df.groupBy("file_name").agg(expr("count(*) AS bronze_rows")),
            raw_df.groupBy("file_name").agg(
                expr("count(*) AS raw_table_rows"), note_count.alias("notes")
            ),
        )
        report_df = self.log.read(if_absent=_LOG_SCHEMA)
        for count_df in count_dfs:
            report_df = report_df.join(count_df, "file_name", "left")
        new_columns_sql = "IF(array_size(new_columns) > 0, array_join(new_columns, ','), NULL) AS new_columns"
        return report_df.fillna(0).selectExpr(
            "file_name",
            "status",
            "set_aside",
            "bronze_rows",
            "raw_table_rows",
            new_columns_sql,
            "notes",
        )

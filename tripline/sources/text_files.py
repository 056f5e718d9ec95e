"""Read delimited files into lines DataFrames. All batch and streaming jobs share this reader.

Files of any size are read in blocks, and split boundaries never affect the result. A record may span
any number of lines and have any number of fields. The first scan summarizes each block's quote state (see
``quote_scan``). The second assembles records locally in the block where they start. A record needs a third
scan and a shuffle only if it ends in a later block and the first scan did not buffer its remaining lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from tripline.functions.sql_text import is_in_sql
from tripline.operators.frames import (
    checkpoint_with_metrics,
    collect_bounded,
    create_local_df,
)
from tripline.sources.deliveries import delivery_name, relative_path
from tripline.sources.quote_scan import (
    CLOSES,
    DECIDES,
    OPENS,
    join_records,
    classify_line_sql,
    scan_blocks,
    strip_carriage_return_sql,
)

# Columns that ``TextFiles`` requires from a batch or streaming text source.
TEXT_COLUMNS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS block_start",
    "value AS line",
)
# Broadcast threshold: about a million blocks, or over 100 TB in one read. Above it, lines are shuffled by block.
BROADCAST_BLOCK_BYTES = 128 * 1024 * 1024

_FILE_KEY = "xxhash64(file_name) AS file"
_LEAST_BLOCKS = "spark.sql.files.minPartitionNum"
# Sentinel ``first_line`` value for lines already attached to the previous block.
_HANDED_BACK = -1


class TextFiles:
    """The text of the files under a directory, with their block metadata. Each part file counts as a separate file.

    ``text`` must have the same splits on every read, as a streaming micro-batch does. Without ``line_end``,
    it must be split on line feeds, and records end in LF or CRLF. Fields are assumed not to contain
    an explicit ``line_end``, or any line break when ``multi_line`` is disabled.
    """

    def __init__(
        self,
        text: DataFrame,
        folder: str,
        separator: str,
        line_end: str | None = None,
        multi_line: bool = True,
    ):
        self._folder = folder
        self._line = (
            "line" if line_end else f"{strip_carriage_return_sql('line')} AS line"
        )
        kind_sql = (
            classify_line_sql("line", separator) if multi_line and not line_end else "0"
        )
        self._rows = text.selectExpr(
            "*", "monotonically_increasing_id() AS row"
        ).selectExpr("*", f"{kind_sql} AS kind")
        self._blocks, metrics = checkpoint_with_metrics(
            scan_blocks(self._rows).withColumn(
                "delivery", delivery_name(text.sparkSession, folder)
            ),
            bytes="coalesce(sum(96 + octet_length(delivery) + IF(block_start = 0, octet_length(file_name), 0)), 0)",
            openers="count_if(has_opener)",
            crossings="count(head_end)",
            tails="count(tail_text)",
            tail_bytes="coalesce(sum(octet_length(tail_text)), 0)",
        )
        self._is_small = metrics["bytes"] <= BROADCAST_BLOCK_BYTES
        self._has_openers = metrics["openers"] > 0
        self._unfetched_parts = metrics["crossings"]
        if metrics["bytes"] + metrics["tail_bytes"] <= BROADCAST_BLOCK_BYTES:
            self._unfetched_parts -= metrics["tails"]
        else:
            self._blocks = self._blocks.withColumns(
                {"tail_text": expr("string(NULL)"), "hands_back": lit(False)}
            )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        separator: str = ";",
        line_end: str | None = None,
        multi_line: bool = True,
        paths: Sequence[str] | None = None,
    ) -> TextFiles:
        """Scan all files under ``folder``, or only the given ``paths`` within it."""
        reader = _session_with_fixed_splits(spark).read
        text_df = reader.text(
            list(paths or [folder]), lineSep=line_end or "\n", recursiveFileLookup=True
        )
        caller_session_df = create_local_df(
            spark, [], "file_name string, block_start bigint, line string"
        )
        return cls(
            caller_session_df.union(text_df.selectExpr(*TEXT_COLUMNS)),
            folder,
            separator,
            line_end,
            multi_line,
        )

    def deliveries(self) -> dict[str, int]:
        """Return the number of non-empty files scanned for each delivery."""
        file_counts_df = (
            self._blocks.where("block_start = 0").groupBy("delivery").count()
        )
        return dict(collect_bounded(file_counts_df, "deliveries"))

    def lines(
        self, deliveries: Iterable[str] | None = None, relative: bool = False
    ) -> DataFrame:
        """Return a lines DataFrame with one row per record, optionally filtered to ``deliveries``.

        ``line_id`` is the record's zero-based starting line. ``file_name`` is a URI, or a path under the folder if ``relative``.
        """
        numbered_df = self._placed()
        block_local_df = numbered_df.where("first_line IS NULL").drop("first_line")
        records_df = (
            block_local_df.mapInArrow(join_records, block_local_df.schema)
            if self._has_openers
            else block_local_df
        ).drop("kind")
        if self._unfetched_parts:
            cross_block_groups = numbered_df.where(
                f"first_line != {_HANDED_BACK}"
            ).groupBy("file", "first_line")
            record_text = expr(
                "array_join(sort_array(collect_list(struct(line_id, line))).line, '\\n')"
            )
            records_df = records_df.union(cross_block_groups.agg(record_text))
        files_df = self._blocks.where("block_start = 0").selectExpr(
            _FILE_KEY, "delivery", "file_name"
        )
        if deliveries is not None:
            files_df = files_df.where(is_in_sql("delivery", deliveries))
        if relative:
            files_df = files_df.withColumn(
                "file_name", relative_path(files_df.sparkSession, self._folder)
            )
        joined_df = records_df.join(
            files_df.hint("broadcast" if self._is_small else "merge"), "file"
        )
        return joined_df.selectExpr("delivery", "file_name", "line_id", self._line)

    def _placed(self) -> DataFrame:
        """Number each block's lines in order, appending any buffered text from the next block to the last line.

        Lines of all other cross-block records are tagged with the record's ``first_line``.
        """
        lines_df, blocks_df = (
            df.selectExpr("* EXCEPT (file_name)", _FILE_KEY).selectExpr(
                "*", "file ^ block_start AS block"
            )
            for df in (self._rows, self._blocks)
        )
        if self._is_small:
            joined_df = lines_df.join(
                broadcast(blocks_df.drop("file")), "block", "left"
            )
        else:
            shuffled_df = lines_df.repartition("block").join(
                blocks_df.drop("file").hint("merge"), "block", "left"
            )
            joined_df = shuffled_df.sortWithinPartitions("row")
        should_append_tail = "row = last_row AND tail_text IS NOT NULL"
        # Reset the state at block boundaries, so local assembly never spans blocks or merges an unterminated record.
        kind_sql = f"""CASE
            WHEN {should_append_tail} THEN IF(row = tail_row, {DECIDES}, {DECIDES | CLOSES})
            WHEN row = tail_row THEN IF(tail_text IS NULL, {DECIDES}, {DECIDES | OPENS})
            WHEN row = coalesce(head_end + 1, first_row) THEN kind & {OPENS} | {DECIDES}
            ELSE kind
        END"""
        return joined_df.selectExpr(
            "file",
            "row + shift AS line_id",
            f"IF({should_append_tail}, line || '\\n' || tail_text, line) AS line",
            f"{kind_sql} AS kind",
            f"""CASE
                WHEN (row BETWEEN first_row AND last_row) IS NOT TRUE
                    THEN raise_error(coalesce(delivery, 'a file') || ' has changed while it was read')
                WHEN row <= head_end THEN IF(hands_back, {_HANDED_BACK}, head_line)
                WHEN row >= tail_row AND tail_closes AND tail_text IS NULL THEN tail_row + shift
            END AS first_line""",
        )


def _session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Create a session that pins the current file splits against later changes to config or executor count."""
    session = spark.newSession()
    settings = {
        _LEAST_BLOCKS: str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def read_lines(
    spark: SparkSession,
    folder: str,
    separator: str = ";",
    line_end: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read the files under ``folder`` into a lines DataFrame with a ``delivery`` column."""
    return TextFiles.read(spark, folder, separator, line_end, multi_line).lines()

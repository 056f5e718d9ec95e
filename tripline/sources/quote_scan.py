"""Detect record boundaries in files that are read in blocks, when quoted fields may contain line breaks.

Parsing is a two-state machine: after each line, a multiline record is either open or not. The state
transition depends only on the line and is encoded as its ``kind``. A line with no quotes, or only quotes
that are valid inside an open record, leaves the state unchanged. Any other line resolves an open record
(``DECIDES``): it either terminates the record (``CLOSES``) or shows that the opening quote was invalid. In
that case the intervening lines stay separate, so a malformed quote affects only its own line. A line may
also start a multiline record (``OPENS``), unless it has just closed one.

Each block therefore reduces to a state transition function. A prefix scan over each file, with one row
per block, determines whether a block starts inside a record and whether its last record is ever closed.
The scan also buffers the first few lines that each task reads. If they complete a record from the previous
block, they are attached to that block, so the record can be assembled without an extra read or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripline.functions.records import is_record_sql
from tripline.operators.ordering import ROW_BITS

# Bit flags for a line's kind. A line that can both close and open toggles the state; other resolving lines set it.
DECIDES, CLOSES, OPENS = 1, 2, 4
_FLIPS = DECIDES | CLOSES | OPENS
_KINDS = 8
# Limits on the number and size of leading lines buffered per task. They affect the execution path, never the result.
EARLY_LINES, EARLY_LINE_BYTES = 64, 1 << 16


def strip_carriage_return_sql(text: str) -> str:
    """Build SQL that strips the carriage return of a CRLF line ending. Slicing bytes avoids counting characters."""
    return f"IF(endswith({text}, '\\r'), string(substr(binary({text}), 1, octet_length({text}) - 1)), {text})"


def classify_line_sql(line: str, separator: str) -> str:
    """Build SQL for a line's ``kind`` flags. Only a line with an odd number of quotes can close or open a record."""
    quote = "'\"'"
    return f"""CASE
        WHEN NOT contains({line}, {quote}) THEN 0
        WHEN (octet_length({line}) - octet_length(replace({line}, {quote}, ''))) % 2 = 1 THEN {DECIDES}
            + IF({is_record_sql(f"{quote} || {strip_carriage_return_sql(line)}", separator)}, {CLOSES}, 0)
            + IF({is_record_sql(f"{line} || {quote}", separator)}, {OPENS}, 0)
        WHEN {is_record_sql(f"{quote} || {line} || {quote}", separator)} THEN 0
        ELSE {DECIDES}
    END"""


def _summarise_blocks(lines_df: DataFrame) -> DataFrame:
    """Compute each block's state transition: the last state it ``sets``, if any, and the number of later ``flips``.

    ``head_text`` holds the lines through the first resolving line, if it can close a record and all were buffered.
    """
    block_keys = ["file_name", "block_start"]
    packed_row_kind = f"row * {_KINDS} + kind"
    is_buffered = f"block_start > 0 AND row % {1 << ROW_BITS} < {EARLY_LINES} AND octet_length(line) <= {EARLY_LINE_BYTES}"
    # Give each toggling or buffered line its own group, so that all other lines are aggregated with codegen.
    extra_keys = (
        f"IF(kind = {_FLIPS}, row, NULL) AS flipping_row",
        f"IF({is_buffered}, struct(row, line), NULL) AS early",
    )
    partial_agg_df = lines_df.groupBy(*block_keys, *map(expr, extra_keys)).agg(
        expr("min(row) AS first_row"),
        expr("max(row) AS last_row"),
        expr(f"min(IF(kind > 0, {packed_row_kind}, NULL)) AS first_mark"),
        expr("max(IF(kind > 0, row, NULL)) AS last_deciding_row"),
        expr(
            f"max(IF(kind NOT IN (0, {_FLIPS}), {packed_row_kind}, NULL)) AS setting_mark"
        ),
        expr("max(kind) AS top_kind"),
    )
    blocks_df = partial_agg_df.groupBy(*block_keys).agg(
        *(F.min(name).alias(name) for name in ("first_row", "first_mark")),
        *(
            F.max(name).alias(name)
            for name in ("last_row", "last_deciding_row", "setting_mark", "top_kind")
        ),
        expr("collect_list(flipping_row) AS flipping_rows"),
        expr("sort_array(collect_list(early)) AS early"),
    )
    head_lines = f"filter(early, kept -> kept.row <= first_mark div {_KINDS}).line"
    return blocks_df.selectExpr(
        "* EXCEPT (early)",
        f"int(setting_mark & {OPENS} > 0) AS sets",
        f"array_size(filter(flipping_rows, row -> row > coalesce(setting_mark div {_KINDS}, -1))) AS flips",
        f"first_mark & {CLOSES} > 0 AS closes_first",
        f"""IF(first_mark & {CLOSES} > 0 AND array_size({head_lines}) = first_mark div {_KINDS} - first_row + 1,
            array_join({head_lines}, '\\n'), NULL) AS head_text""",
    )


def scan_blocks(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``file_name`` and ``block_start``, given lines with a ``kind`` and consecutive ``row`` IDs.

    Adding the block's ``shift`` to a row ID gives its line number. Rows up to ``head_end`` continue a record
    that started earlier, at line ``head_line``. A record remains open from ``tail_row`` to the end of the block, and
    ``tail_closes`` indicates whether a later block closes it. ``has_opener`` is false if no line can open a record.
    If the next block supplies the rest of that record (``hands_back``), it is stored in this block's ``tail_text``.
    """
    file_window = "OVER (PARTITION BY file_name ORDER BY block_start)"
    window_sql = "OVER (PARTITION BY file_name ORDER BY block_start {} ROWS BETWEEN UNBOUNDED PRECEDING AND {})".format
    running_window = window_sql("ASC", "CURRENT ROW")
    preceding_window = window_sql("ASC", "1 PRECEDING")
    following_window = window_sql("DESC", "1 PRECEDING")
    return (
        _summarise_blocks(lines_df)
        .selectExpr(
            "*",
            f"sum(last_row - first_row + 1) {running_window} - last_row - 1 AS shift",
            f"sum(flips) {running_window} - flips AS flips_before",
        )
        .selectExpr(
            "*",
            f"(coalesce(last(sets + flips_before, TRUE) {preceding_window}, 0) + flips_before) % 2 AS starts_open",
            f"max(last_deciding_row + shift) {preceding_window} AS head_line",
            f"coalesce(last(closes_first, TRUE) {following_window}, FALSE) AS tail_closes",
        )
        .selectExpr(
            "file_name",
            "block_start",
            "first_row",
            "last_row",
            "shift",
            "head_line",
            "head_text",
            f"""IF(starts_open = 1 AND coalesce(closes_first, tail_closes),
                coalesce(first_mark div {_KINDS}, last_row), NULL) AS head_end""",
            "IF((coalesce(sets, starts_open) + flips) % 2 = 1, last_deciding_row, NULL) AS tail_row",
            "tail_closes",
            f"top_kind & {OPENS} > 0 AS has_opener",
        )
        .selectExpr(
            "* EXCEPT (head_text)",
            f"IF(tail_row IS NULL, NULL, lead(head_text) {file_window}) AS tail_text",
            f"head_text IS NOT NULL AND lag(tail_row) {file_window} IS NOT NULL AS hands_back",
        )
    )


def _compute_open_record_states(kinds: np.ndarray) -> np.ndarray:
    """Return whether a record is open after each resolving line, assuming none is open initially."""
    toggle_counts = np.cumsum(kinds == _FLIPS)
    last_set_indices = np.maximum.accumulate(
        np.where(kinds == _FLIPS, -1, np.arange(len(kinds)))
    )
    offset = np.where(
        last_set_indices < 0, 0, ((kinds & OPENS > 0) + toggle_counts)[last_set_indices]
    )
    return (offset + toggle_counts) % 2 == 1


def join_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines into the ``line`` of its first row and drop the rest. Used with ``mapInArrow``."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        if pending_batches and not batch["kind"].to_numpy().any():
            pending_batches.append(batch)
            continue
        rows = (
            pa.Table.from_batches([*pending_batches, batch])
            .combine_chunks()
            .to_batches()[0]
            if pending_batches
            else batch
        )
        kinds = rows["kind"].to_numpy()
        resolving_indices = np.flatnonzero(kinds)
        is_open = _compute_open_record_states(kinds[resolving_indices])
        resolved_count = resolving_indices[-1] if is_open[-1:].any() else len(rows)
        pending_batches = [rows[resolved_count:]] if resolved_count < len(rows) else []

        matched_openers = np.flatnonzero(
            is_open[:-1] & (kinds[resolving_indices[1:]] & CLOSES > 0)
        )
        depth_deltas = np.zeros(resolved_count + 1, np.int8)
        (
            depth_deltas[resolving_indices[matched_openers] + 1],
            depth_deltas[resolving_indices[matched_openers + 1] + 1],
        ) = (1, -1)
        offsets = np.flatnonzero(np.cumsum(depth_deltas) == 0).astype(np.int32)
        lines = rows["line"]
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), pa.scalar("\n", lines.type)
        )
        columns = [
            records if name == "line" else rows[name].take(offsets[:-1])
            for name in rows.schema.names
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=rows.schema)
    yield from pending_batches

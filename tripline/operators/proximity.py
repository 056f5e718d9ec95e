"""Single-linkage clustering of rows by timestamp proximity.

Two rows are linked when their keys are equal and each of two timestamps differs by at most a
tolerance. Pairwise comparison would be quadratic for a hot key, so rows are assigned to a grid
whose cells are one tolerance wide in both dimensions. All rows in a cell are linked, only adjacent
cells can be linked, and one sorted sweep determines whether they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, xxhash64

from tripline.functions.sql_text import identifier
from tripline.operators.components import connected_components
from tripline.operators.frames import checkpoint
from tripline.operators.joins import lookup_join

_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
# Offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))
_CELL_COLUMNS = ["key", "column", "row"]
_CELLS_PER_SLOT = 10
_CELLS_PER_LOCALITY = 1440


def _assign_grid_cells(
    df: DataFrame,
    id_col: str,
    keys: Sequence[str],
    time_cols: Sequence[str],
    tolerance_secs: int,
) -> DataFrame:
    """Compute each row's grid cell and its ``x`` and ``y`` offsets within the cell, in microseconds."""
    cell_width = tolerance_secs * 1_000_000
    first_micros, second_micros = (
        f"CAST(CAST({identifier(name)} - {_ORIGIN} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
        for name in time_cols
    )
    points = df.selectExpr(
        f"{identifier(id_col)} AS id",
        f"struct({', '.join(map(identifier, keys))}) AS key",
        f"{first_micros} AS first",
        f"{second_micros} AS second",
    )
    return points.where("first IS NOT NULL AND second IS NOT NULL").selectExpr(
        "id",
        "key",
        f"first div {cell_width} AS column",
        f"second div {cell_width} AS row",
        f"first % {cell_width} AS x",
        f"second % {cell_width} AS y",
    )


def _drop_isolated_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, tolerance_secs: int
) -> DataFrame:
    """Filter out rows that cannot have a link, at the cost of shuffling one hash per row.

    Each row is assigned to its own time slot, and also to the next if it is within the tolerance of
    it, so linked rows always share a slot. Hash collisions only add a few false positives.
    """
    slot_width = tolerance_secs * _CELLS_PER_SLOT
    with_elapsed = df.selectExpr(
        "*", f"CAST({identifier(time_col)} - {_ORIGIN} AS BIGINT) AS elapsed"
    )
    entries = with_elapsed.selectExpr(
        "*",
        f"explode_outer(sequence(elapsed div {slot_width}, (elapsed + {tolerance_secs}) div {slot_width})) AS slot",
    ).where("slot IS NOT NULL")
    entries = entries.withColumn("slot", xxhash64(*keys, "slot")).drop("elapsed")
    shared_slots = entries.groupBy("slot").count().where("count > 1").select("slot")
    return (
        lookup_join(entries, shared_slots, ["slot"], "left_semi")
        .drop("slot")
        .distinct()
    )


def _build_cell_edges(points: DataFrame) -> DataFrame:
    """Build edges between linked cells, identifying each cell by its minimum id.

    A point b in the cell at offset (dx, dy) from the cell of a is linked to a if and only if
    dx * b.x <= dx * a.x and dy * b.y <= dy * a.y. Each cell pair is therefore swept along dx * x,
    tracking the running minimum of dy * y in the far cell.
    """
    offset_structs = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy, {is_far} AS far)"
        for dx, dy in _DIRECTIONS
        for is_far in (0, 1)
    )
    pair_keys = [*_CELL_COLUMNS, "dx", "dy"]
    sweep_events = (
        points.selectExpr("*", f"inline(array({offset_structs}))")
        .selectExpr(
            "id",
            "key",
            "column - far * dx AS column",
            "row - far * dy AS row",
            "dx",
            "dy",
            "far",
            "dx * x AS along",
            "dy * y AS across",
        )
        .groupBy(*pair_keys, "along")
        .agg(
            expr("max(IF(far = 0, across, NULL)) AS near_across"),
            expr("min(IF(far = 1, across, NULL)) AS far_across"),
            expr("min(IF(far = 0, id, NULL)) AS near_id"),
            expr("min(IF(far = 1, id, NULL)) AS far_id"),
        )
    )
    sweep_window = Window.partitionBy(*pair_keys).orderBy("along")
    cell_pairs = (
        sweep_events.withColumn("lowest_far", F.min("far_across").over(sweep_window))
        .groupBy(*pair_keys)
        .agg(
            expr("min(near_id) AS source"),
            expr("min(far_id) AS target"),
            expr("bool_or(lowest_far <= near_across) AS is_linked"),
        )
    )
    return cell_pairs.where("is_linked").selectExpr(
        "source",
        "target",
        f"xxhash64(key, column div {_CELLS_PER_LOCALITY}) AS locality",
    )


def cluster_by_proximity(
    df: DataFrame,
    id_col: str,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    tolerance_secs: int,
) -> DataFrame:
    """Return the id, ``cluster_id`` and ``cluster_size`` of each row in a cluster of two or more.

    A cluster is a connected component of linked rows, identified by its minimum id.
    ``id_col`` must hold unique 64-bit integers. A row has no links if either timestamp is null.
    """
    candidates = checkpoint(
        _drop_isolated_rows(
            df.select(id_col, *keys, *time_cols), keys, time_cols[0], tolerance_secs
        )
    )
    points = _assign_grid_cells(candidates, id_col, keys, time_cols, tolerance_secs)

    components = connected_components(_build_cell_edges(points))
    cells = checkpoint(
        points.groupBy(*_CELL_COLUMNS)
        .agg(expr("min(id) AS node"), expr("count(*) AS size"))
        .join(components, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    clusters = cells.groupBy("root").agg(
        expr("min(node) AS cluster_id"), expr("sum(size) AS cluster_size")
    )
    clustered_cells = lookup_join(
        cells, clusters.where("cluster_size > 1"), ["root"], "inner"
    )
    labels = clustered_cells.select(*_CELL_COLUMNS, "cluster_id", "cluster_size")
    return lookup_join(points, labels, _CELL_COLUMNS, "inner").selectExpr(
        f"id AS {identifier(id_col)}", "cluster_id", "cluster_size"
    )

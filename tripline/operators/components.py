"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripline.operators.frames import checkpoint_with_metrics
from tripline.operators.joins import lookup_join


def label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest node index in its component."""
    parent = np.arange(num_nodes)
    while not np.array_equal(
        source_roots := parent[sources], target_roots := parent[targets]
    ):
        np.minimum.at(
            parent,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _make_contraction_task(
    level: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that maps each node in a partition to the root of its local component.

    Roots are chosen in hash order, with a different hash at each level. In ID order, a long chain
    spread over many partitions could shrink by as little as one node per level.
    """
    hash_multiplier = np.uint64(pow(0x9E3779B97F4A7C15, level + 1, 2**64))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        endpoints = [
            batch[column].to_numpy()
            for column in ("source", "target")
            for batch in batches
        ]
        if not endpoints:
            return
        endpoints = np.concatenate(endpoints)
        _, first_indices, ranks = np.unique(
            endpoints.view(np.uint64) * hash_multiplier,
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[label_components(len(nodes), *np.split(ranks, 2))],
            }
        )

    return contract_partition


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list to a ``root`` that identifies its connected component.

    ``edges_df`` has the 64-bit node IDs ``source`` and ``target``, plus ``locality``: a partitioning key
    that tends to be equal for edges in the same component. It only affects performance.

    Each task contracts the edges in its partition. A node assigned different roots by two tasks becomes
    an edge between those roots, and the much smaller graph of roots is contracted in turn. Partitions
    are sized by bytes, so a component does not have to fit in a single task.
    """
    level_dfs = []
    for level in itertools.count():
        partitioned_df = edges_df.hint("rebalance", "locality").select(
            "source", "target"
        )
        local_roots_df = partitioned_df.mapInArrow(
            _make_contraction_task(level), "node long, root long"
        )
        # A node has at most one root per partition.
        nodes_df, metrics = checkpoint_with_metrics(
            local_roots_df.groupBy("node").agg(expr("collect_set(root) AS roots")),
            disputed="count_if(array_size(roots) > 1)",
        )
        level_dfs.append(nodes_df.selectExpr("node", "array_min(roots) AS root"))
        if not metrics["disputed"]:
            break
        edges_df = (
            nodes_df.selectExpr(
                "array_min(roots) AS source", "explode(roots) AS target"
            )
            .where("source != target")
            .distinct()
            .withColumn("locality", col("source"))
        )

    resolved_df = level_dfs.pop()
    for level_df in reversed(level_dfs):
        roots_df = resolved_df.selectExpr("node AS root", "root AS final_root")
        resolved_df = lookup_join(level_df, roots_df, ["root"]).selectExpr(
            "node", "coalesce(final_root, root) AS root"
        )
    return resolved_df

"""Pairwise comparison of group members without materializing a row per pair.

Each group is split into chunks of bounded size. A tile pairs a chunk with itself or with another chunk.
It is compared within a single task, which emits only each member's link count and one member it is
connected to. Regardless of group size, a task holds at most two of the group's chunks.

``members`` has a ``group``, a 64-bit ``id`` and the payload size in ``bytes``. ``payloads`` has the
``id``, the binary ``payload`` passed to the predicate, and the number of ``copies`` the id represents.
``members`` may also have a ``keys`` array, in which case only members that share a key need comparing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, greatest, least, lit

from tripline.llm.arrays import from_blobs
from tripline.llm.memory import Batches, releasing
from tripline.operators.components import connected_components, label_components
from tripline.operators.frames import checkpoint, checkpoint_with_metrics
from tripline.operators.joins import lookup_join

CHUNK_MEMBERS = 512
CHUNK_BYTES = 4 << 20

# Takes a tile's concatenated payloads, their offsets and the left and right slices, and returns a match matrix.
PairPredicate = Callable[[np.ndarray, np.ndarray, slice, slice], np.ndarray]


def _chunk_count_sql(chunk_members: int, condition: str = "TRUE") -> str:
    """Return a SQL aggregate for the number of chunks needed by the members matching ``condition``."""
    return f"CAST(ceil(sum(IF({condition}, greatest(1 / {chunk_members}, bytes / {CHUNK_BYTES}), 0))) AS INT)"


def _collect_tiles(assignments: DataFrame) -> DataFrame:
    """Group ids into tiles, given a row per member with its ``chunk`` for each ``other`` chunk to compare with."""
    return (
        assignments.groupBy(
            "group",
            least("chunk", "other").alias("low"),
            greatest("chunk", "other").alias("high"),
        )
        .agg(
            expr("sort_array(collect_list(IF(chunk <= other, id, NULL))) AS ours"),
            expr("sort_array(collect_list(IF(chunk > other, id, NULL))) AS theirs"),
        )
        .where(
            "IF(low = high, array_size(ours) > 1, array_size(ours) > 0 AND array_size(theirs) > 0)"
        )
        .select("ours", "theirs")
    )


def _pair_chunks_by_key(chunked: DataFrame) -> DataFrame:
    """Pair each member with every ``other`` chunk of its group that contains one of its shared ``keys``."""
    keyed = chunked.selectExpr("group", "id", "chunk", "reach", "explode(keys) AS key")
    key_index = keyed.groupBy("group", "key").agg(
        expr("collect_set(chunk) AS chunks"), expr("count(*) AS holders")
    )
    return (
        lookup_join(
            keyed,
            key_index.where("holders > 1").drop("holders"),
            ["group", "key"],
            "inner",
        )
        .groupBy("group", "id", "chunk", "reach")
        .agg(expr("array_distinct(flatten(collect_list(chunks))) AS chunks"))
        .selectExpr(
            "group",
            "id",
            "chunk",
            "explode(filter(chunks, other -> other < reach)) AS other",
        )
    )


def _build_candidate_tiles(members: DataFrame, chunk_members: int) -> DataFrame:
    """Build tiles that cover each pair in a group once, skipping pairs where both members are ``settled``.

    If ``keys`` is present, a member of a multi-chunk group is assigned only to tiles where it shares a key.
    """
    chunk_counts = members.groupBy("group").agg(
        expr(f"{_chunk_count_sql(chunk_members, 'NOT settled')} AS open"),
        expr(f"{_chunk_count_sql(chunk_members, 'settled')} AS closed"),
    )
    chunked = lookup_join(
        members, chunk_counts.where("open > 0"), ["group"], "inner"
    ).selectExpr(
        "*",
        "IF(settled, open + pmod(hash(id), closed), pmod(hash(id), open)) AS chunk",
        "IF(settled, open, open + closed) AS reach",
    )
    all_pairs_exprs = "group", "id", "chunk", "explode(sequence(0, reach - 1)) AS other"
    if "keys" not in members.columns:
        return _collect_tiles(chunked.selectExpr(*all_pairs_exprs))
    single_chunk = chunked.where("open + closed = 1")
    multi_chunk = chunked.where("open + closed > 1")
    return _collect_tiles(
        single_chunk.selectExpr(*all_pairs_exprs).unionByName(
            _pair_chunks_by_key(multi_chunk)
        )
    )


def _compare(tiles: DataFrame, payloads: DataFrame, test: PairPredicate) -> DataFrame:
    """Return the ``id``, tile-local component ``root`` and ``links`` count of each linked member of each tile."""

    @releasing
    def compare_tiles(batches: Batches) -> Batches:
        for batch in batches:
            offsets = batch["members"].offsets.to_numpy()
            is_right, ids, copies, blobs = batch["members"].values.flatten()
            is_right, ids, copies = (
                column.to_numpy(zero_copy_only=False)
                for column in (is_right, ids, copies)
            )
            data, bounds = from_blobs(blobs)
            roots = ids.copy()
            links = np.zeros(len(ids), np.int64)
            for start, stop in zip(offsets[:-1], offsets[1:]):
                count = stop - start
                left_count = count - int(is_right[start:stop].sum())
                left = slice(0, left_count)
                right = slice(left_count % count, count)
                passed = test(
                    data[bounds[start] : bounds[stop]],
                    bounds[start : stop + 1] - bounds[start],
                    left,
                    right,
                )
                src, dst = np.nonzero(passed)
                dst += right.start
                src, dst = src[src < dst], dst[src < dst]
                if len(src):
                    roots[start:stop] = ids[start + label_components(count, src, dst)]
                    np.add.at(links, start + src, copies[start + dst])
                    np.add.at(links, start + dst, copies[start + src])
            linked = links > 0
            yield pa.record_batch(
                {"id": ids[linked], "root": roots[linked], "links": links[linked]}
            )

    # Deduplicate tiles: members that share many groups, as near-duplicates share LSH bands, yield identical ones.
    tile_members = tiles.distinct().selectExpr(
        "xxhash64(ours, theirs, array_size(ours)) AS tile",
        "array_size(ours) AS n_ours",
        "posexplode(concat(ours, theirs)) AS (place, id)",
    )
    return (
        tile_members.join(payloads, "id")
        .groupBy("tile")
        .agg(
            expr(
                "sort_array(collect_list(struct(place >= n_ours AS opposite, id, copies, payload))) AS members"
            )
        )
        .select("members")
        .mapInArrow(compare_tiles, "id long, root long, links long")
    )


def _resolve_components(links: DataFrame) -> DataFrame:
    """Return the connected components of the ``id`` to ``root`` edges, using the same two columns."""
    edges = links.where("id != root").selectExpr(
        "id AS source", "root AS target", "root AS locality"
    )
    return checkpoint(connected_components(edges).withColumnRenamed("node", "id"))


def cluster_similar(
    members: DataFrame,
    load_payloads: Callable[[DataFrame], DataFrame],
    test: PairPredicate,
    chunk_members: int = CHUNK_MEMBERS,
) -> DataFrame:
    """Return the connected components (``id``, ``root``) of all pairs that share a group and satisfy ``test``.

    ``load_payloads`` receives the ids that share a group with another id. The first pass compares each
    chunk only with itself and its group's lowest id. The second pass skips pairs that are already in the
    group's largest component, so a very large group of near-duplicates takes linear time.
    """
    group_stats = members.groupBy("group").agg(
        expr("count(*) AS size"),
        expr(f"{_chunk_count_sql(chunk_members)} AS chunks"),
        expr("min(id) AS pivot"),
    )
    candidates, metrics = checkpoint_with_metrics(
        lookup_join(
            members, group_stats.where("size > 1").drop("size"), ["group"], "inner"
        ),
        chunks="coalesce(max(chunks), 0)",
    )
    payloads = checkpoint(load_payloads(candidates.select("id").distinct()))
    chunks = candidates.groupBy("group", "pivot", expr("pmod(hash(id), chunks)"))
    intra_chunk_tiles = chunks.agg(collect_list("id").alias("ids")).selectExpr(
        "sort_array(array_union(ids, array(pivot))) AS ours",
        "CAST(array() AS array<long>) AS theirs",
    )
    components = _resolve_components(_compare(intra_chunk_tiles, payloads, test))
    if metrics["chunks"] <= 1:
        return components

    labeled = checkpoint(
        candidates.where("chunks > 1")
        .join(components, "id", "left")
        .selectExpr("* EXCEPT (chunks, pivot, root)", "coalesce(root, id) AS root")
    )
    largest = (
        labeled.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(expr("max_by(root, count) AS largest"))
    )
    flagged = checkpoint(
        lookup_join(labeled, largest, ["group"]).withColumn(
            "settled", expr("root = largest")
        )
    )
    second_pass_links = _compare(
        _build_candidate_tiles(flagged, chunk_members), payloads, test
    )
    return _resolve_components(components.unionByName(second_pass_links.drop("links")))


def count_links(
    members: DataFrame,
    payloads: DataFrame,
    test: PairPredicate,
    chunk_members: int = CHUNK_MEMBERS,
) -> DataFrame:
    """Count links by testing every pair within each group. Groups must be disjoint.

    Returns each linked ``id`` with its component's ``root`` and ``links``, the total copies of its neighbors.
    """
    tiles = _build_candidate_tiles(
        members.withColumn("settled", lit(False)), chunk_members
    )
    links = checkpoint(_compare(tiles, payloads, test))
    return _resolve_components(links).join(
        links.groupBy("id").agg(F.sum("links").alias("links")), "id"
    )

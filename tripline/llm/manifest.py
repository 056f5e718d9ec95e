"""A Merkle manifest: one root hash that commits to a corpus, and a short inclusion proof for each document.

Each source has a Merkle tree with its documents as leaves. The roots of those trees, the subroots, are the
leaves of a top-level tree. Each group of ``arity`` nodes is hashed with SHA-256 until one node remains.

A tree is split into aligned blocks that span a few levels. A block is one row, and stores each level
as a string of concatenated hex digests. A parent is then the hash of a fixed-width substring, and a
node's siblings are the substrings on either side of it. The block roots become the nodes of the
next tier, until one is left. Row size is bounded regardless of corpus or source size, and text is
read once and never shuffled. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    sha2,
)

from tripline.functions.sql_text import identifier
from tripline.operators.frames import (
    checkpoint,
    checkpoint_with_metrics,
    create_local_df,
)
from tripline.operators.joins import lookup_join
from tripline.operators.ordering import with_rank

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST_CHARS = 64
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_SUMMARY_SCHEMA = "root string, arity int, block_levels int, fields array<string>"


@dataclass(frozen=True)
class MerkleTreeShape:
    """The branching factor and the number of levels per block. Only ``arity`` affects the hashes."""

    arity: int = 3
    block_levels: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                f"{self} needs an arity of at least 2 and at least one level in a block"
            )

    @property
    def span(self) -> int:
        """The number of nodes in the bottom level of a full block."""
        return self.arity**self.block_levels


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row. Each field is encoded as ``<byte length>:<text>``, or ``-`` if null, so boundaries are unambiguous."""
    cast_exprs = (f"CAST({identifier(name)} AS STRING)" for name in fields)
    encoded_fields = (
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in cast_exprs
    )
    return F.expr(f"sha2(concat({', '.join(encoded_fields)}), 256)")


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root hash from a leaf and the sibling hashes ``before`` and ``after`` it at each level."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _hash_blocks(nodes_df: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    """Group each ``node`` into a block by its ``place`` in a ``tree`` of ``width`` nodes, and hash each block.

    ``top`` is the block root and ``levels`` holds the levels below it, fewer if the tree ends within the block.
    """
    blocks_df = nodes_df.groupBy(
        "tree", "width", F.expr(f"place div {shape.span} AS block")
    ).agg(
        F.expr(
            "concat_ws('', sort_array(collect_list(struct(place, node))).node) AS level_0"
        )
    )
    group_chars = shape.arity * _DIGEST_CHARS
    has_parent_exprs = [
        f"width > {shape.arity**level}" for level in range(shape.block_levels)
    ]
    for level, has_parent in enumerate(has_parent_exprs):
        child_col = f"level_{level}"
        parents = f"transform(sequence(1, octet_length({child_col}), {group_chars}), at -> sha2(substr({child_col}, at, {group_chars}), 256))"
        blocks_df = blocks_df.selectExpr(
            "*",
            f"IF({has_parent}, concat_ws('', {parents}), {child_col}) AS level_{level + 1}",
        )
    level_cols = ", ".join(f"level_{level}" for level in range(shape.block_levels))
    height = " + ".join(f"int({has_parent})" for has_parent in has_parent_exprs)
    return blocks_df.selectExpr(
        "tree",
        "block",
        "width",
        f"slice(array({level_cols}), 1, {height}) AS levels",
        f"level_{shape.block_levels} AS top",
    )


def _with_proofs(
    nodes_df: DataFrame, blocks_df: DataFrame, shape: MerkleTreeShape
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` columns to rows identified by ``tree`` and ``place``."""

    def build_siblings_sql(level: int) -> str:
        node_index = f"int(place % {shape.span} div {shape.arity**level})"
        left_count = f"({node_index} % {shape.arity})"
        digests = f"get(levels, {level})"
        before = f"substr({digests}, ({node_index} - {left_count}) * {_DIGEST_CHARS} + 1, {left_count} * {_DIGEST_CHARS})"
        after = f"substr({digests}, ({node_index} + 1) * {_DIGEST_CHARS} + 1, ({shape.arity - 1} - {left_count}) * {_DIGEST_CHARS})"
        return f"struct({before} AS before, {after} AS after)"

    block_proof = f"slice(array({', '.join(map(build_siblings_sql, range(shape.block_levels)))}), 1, array_size(levels))"
    lookup_df = blocks_df.select(
        "tree", "block", "levels", "path", "subroot", "root"
    ).hint("merge")
    return (
        nodes_df.withColumn("block", F.expr(f"place div {shape.span}"))
        .join(lookup_df, ["tree", "block"], "left")
        .selectExpr(
            *nodes_df.columns,
            "subroot",
            "root",
            f"concat({block_proof}, path) AS proof",
        )
    )


def _build_blocks_with_roots(
    nodes_df: DataFrame, num_trees: int, max_width: int, shape: MerkleTreeShape
) -> DataFrame:
    """Build one tier of blocks, each with its ``subroot``, the ``root``, and the proof ``path`` from block to root."""
    blocks_df = checkpoint(_hash_blocks(nodes_df, shape))
    node_exprs = ["top AS node", f"struct({', '.join(blocks_df.columns)}) AS below"]
    if max_width > shape.span:
        block_roots_df = blocks_df.selectExpr(
            "tree",
            f"(width - 1) div {shape.span} + 1 AS width",
            "block AS place",
            *node_exprs,
        )
        parent_blocks_df = _build_blocks_with_roots(
            block_roots_df, num_trees, (max_width - 1) // shape.span + 1, shape
        )
        subroot_expr = "subroot"
    elif num_trees > 1:
        ranked_df = with_rank(blocks_df, ["tree"], "rank")
        block_roots_df = ranked_df.selectExpr(
            "0L AS tree", f"{num_trees}L AS width", "rank - 1 AS place", *node_exprs
        )
        parent_blocks_df = _build_blocks_with_roots(block_roots_df, 1, num_trees, shape)
        subroot_expr = "node AS subroot"
    else:
        return blocks_df.selectExpr(
            "*",
            f"CAST(array() AS {_PROOF_TYPE}) AS path",
            "top AS subroot",
            "top AS root",
        )
    return _with_proofs(block_roots_df, parent_blocks_df, shape).selectExpr(
        "below.*", "proof AS path", subroot_expr, "root"
    )


class Manifest:
    """A manifest stored in a directory. Only ``root`` needs to be published; it is None for an empty corpus.

    ``leaves/`` stores each document's tree position, and ``blocks/`` stores the lowest tier with its proof
    paths to the root, so proofs take about 200 bytes per document. ``summary/`` is written last.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        summary = spark.read.parquet(f"{path}/summary").first()
        self.root: str | None = summary.root
        self.fields = summary.fields
        self.shape = MerkleTreeShape(summary.arity, summary.block_levels)
        self._leaves = spark.read.parquet(f"{path}/leaves")
        self._blocks = spark.read.parquet(f"{path}/blocks")

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        fields: Sequence[str] = FIELDS,
        shape: MerkleTreeShape = MerkleTreeShape(),
    ) -> Manifest:
        """Hash the ``fields`` of every row and write the Merkle trees to a new directory.

        Sources are sorted in byte order and their leaves by ``doc_id``, both nulls first, with ties broken
        by hash. Null and empty fields hash differently, text is never truncated, and each duplicate row
        gets its own leaf. Other columns are ignored. Empty input has no root.
        """
        # The unique row ID lets the sort spread a heavily duplicated row across tasks.
        hashed_df = checkpoint(
            docs_df.select(
                "doc_id",
                "source",
                leaf_hash(fields).alias("leaf"),
                monotonically_increasing_id().alias("n"),
            )
        )
        ranked_df = with_rank(hashed_df, ["source", "doc_id", "leaf", "n"], "rank")
        sources_df, metrics = checkpoint_with_metrics(
            ranked_df.groupBy("source").agg(
                F.expr("min(rank) AS tree"), F.expr("count(*) AS width")
            ),
            trees="count(*)",
            widest="coalesce(max(width), 0)",
        )
        leaves_df = lookup_join(ranked_df, sources_df, ["source"], "inner").withColumn(
            "place", F.expr("rank - tree")
        )
        leaves_df.select(
            "doc_id", "source", "leaf", "tree", "width", "place"
        ).write.parquet(f"{path}/leaves")

        spark = docs_df.sparkSession
        nodes_df = spark.read.parquet(f"{path}/leaves").withColumnRenamed(
            "leaf", "node"
        )
        _build_blocks_with_roots(
            nodes_df, metrics["trees"], metrics["widest"], shape
        ).write.parquet(f"{path}/blocks")
        (root,) = spark.read.parquet(f"{path}/blocks").select("root").first() or [None]
        summary_df = create_local_df(
            spark,
            [(root, shape.arity, shape.block_levels, list(fields))],
            _SUMMARY_SCHEMA,
        )
        summary_df.write.parquet(f"{path}/summary")
        return cls(spark, path)

    def proofs(self) -> DataFrame:
        """Return each document's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return _with_proofs(self._leaves, self._blocks, self.shape).drop(
            "tree", "width", "place"
        )

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its ``documents`` count and ``subroot``, which changes whenever the source does."""
        first_leaves_df = _with_proofs(
            self._leaves.where("place = 0"), self._blocks.where("block = 0"), self.shape
        )
        return first_leaves_df.selectExpr("source", "width AS documents", "subroot")

    def verify(self, docs_df: DataFrame) -> DataFrame:
        """Verify each row against the manifest entry with the same ``doc_id``, preferring a match on all fields.

        Returns ``doc_id``, the stored ``leaf``, ``subroot``, ``root`` and ``proof``, the ``folded_root`` computed
        from the row's own hash and that proof, and ``verified``, which is true if it equals the published root.
        Rows whose ID is not in the manifest get nulls and fail verification. IDs use null-safe equality.
        """
        hashed_df = checkpoint(
            docs_df.select("doc_id", leaf_hash(self.fields).alias("leaf"))
        )
        first_leaf = F.expr("min(struct(tree, place, leaf))")
        first_by_id_df = self._leaves.groupBy("doc_id").agg(first_leaf.alias("same_id"))
        duplicate_ids_df = (
            self._leaves.groupBy("doc_id").count().where("count > 1").drop("count")
        )
        duplicate_id_leaves_df = lookup_join(
            self._leaves, duplicate_ids_df, ["doc_id"], "left_semi"
        )
        first_by_hash_df = duplicate_id_leaves_df.groupBy("doc_id", "leaf").agg(
            first_leaf.alias("same_row")
        )
        joined_df = lookup_join(
            lookup_join(hashed_df, first_by_hash_df, ["doc_id", "leaf"]),
            first_by_id_df,
            ["doc_id"],
        )
        best_match_df = joined_df.selectExpr(
            "doc_id", "leaf AS shown", "coalesce(same_row, same_id) AS listed"
        )
        return (
            _with_proofs(
                best_match_df.select("doc_id", "shown", "listed.*"),
                self._blocks,
                self.shape,
            )
            .select(
                "doc_id",
                "leaf",
                "subroot",
                "root",
                "proof",
                compute_root_from_proof("shown", "proof").alias("folded_root"),
            )
            .withColumn(
                "verified", coalesce(col("folded_root") == lit(self.root), lit(False))
            )
        )

    def missing_from(self, docs_df: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``source`` of manifest entries with no matching row hash in ``docs_df``."""
        hashes_df = docs_df.select(leaf_hash(self.fields).alias("leaf")).distinct()
        return lookup_join(self._leaves, hashes_df, ["leaf"], "left_anti").select(
            "doc_id", "source"
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Diff against a previous manifest, returning the ``source``, ``doc_id`` and ``change`` of each difference.

        ``change`` is ``added``, ``removed`` or ``changed``, which includes a different duplicate count. No text is
        read, and the leaves of sources with unchanged subroots are not shuffled. Keys use null-safe equality.
        """
        if previous.fields != self.fields:
            raise ValueError(
                f"a manifest of {self.fields} cannot be compared with one of {previous.fields}"
            )
        subroot_counts_df = (
            self.subroots()
            .unionByName(previous.subroots())
            .groupBy("source", "subroot")
            .count()
        )
        changed_sources_df = (
            subroot_counts_df.where("count = 1").select("source").distinct()
        )
        leaves_df = self._leaves.selectExpr("*", "1 AS now", "0 AS before").unionByName(
            previous._leaves.selectExpr("*", "0 AS now", "1 AS before")
        )
        count_exprs = [F.sum(side).alias(side) for side in ("now", "before")]
        change_expr = "CASE WHEN before = 0 THEN 'added' WHEN now = 0 THEN 'removed' ELSE 'changed' END AS change"
        return (
            lookup_join(leaves_df, changed_sources_df, ["source"], "left_semi")
            .groupBy("source", "doc_id", "leaf")
            .agg(*count_exprs)
            .groupBy("source", "doc_id")
            .agg(*count_exprs, F.expr("any(now != before) AS differs"))
            .where("differs")
            .selectExpr("source", "doc_id", change_expr)
        )

"""A self-join of documents on the Jaccard similarity of their word shingles, with Bayesian pruning.

Identical texts are deduplicated first. Texts that collide in a MinHash band become candidate pairs.
Their signatures are compared incrementally, and a pair is pruned as soon as it is very unlikely to
reach the threshold. Only texts connected by the remaining pairs are read again, and only those pairs
are verified exactly, so a long chain of revisions takes linear time.

There are no false positives. For a pair exactly at the threshold, the false negative rate is about
``miss`` from LSH banding and a few times ``tolerance`` from pruning. It is far lower above the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, expr, struct

from tripline.llm.minhash import (
    Banding,
    bayesian_test,
    shingle_set,
    minhash_sketch,
    pruned_jaccard_test,
)
from tripline.llm.texts import text_key
from tripline.llm.tiles import (
    CHUNK_MEMBERS,
    PairPredicate,
    cluster_similar,
    count_links,
)
from tripline.operators.frames import checkpoint
from tripline.operators.joins import lookup_join


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Similarity criteria and acceptable false negative rates for the join."""

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 128
    miss: float = 1e-4
    tolerance: float = 1e-5
    chunk_members: int = CHUNK_MEMBERS


class _Candidates(NamedTuple):
    """The result of candidate generation.

    ``rows`` maps each input row to its text ``id``, and ``texts`` holds the distinct texts.
    ``members`` and ``payloads`` describe the candidates to verify with the ``test`` predicate.
    """

    rows: DataFrame
    texts: DataFrame
    members: DataFrame
    payloads: DataFrame
    test: PairPredicate


def _find_candidates(docs: DataFrame, settings: JaccardJoinSettings) -> _Candidates:
    banding = Banding.tuned(settings.threshold, settings.hashes, settings.miss)
    sketch_col = minhash_sketch(
        "text", settings.shingle_words, settings.hashes, banding
    )
    rows = checkpoint(
        docs.select("doc_id", text_key().alias("id"), sketch_col.alias("sketch"))
    )
    texts = checkpoint(
        rows.where("sketch.n_words > 0")
        .groupBy("id")
        .agg(
            expr("count(*) AS copies"),
            expr("min(doc_id) AS first_id"),
            expr("first(sketch) AS sketch"),
        )
    )

    def get_signatures(ids: DataFrame) -> DataFrame:
        return lookup_join(
            texts.selectExpr("id", "copies", "sketch.signature AS payload"),
            ids,
            ["id"],
            "left_semi",
        )

    candidate_clusters = cluster_similar(
        texts.selectExpr(
            "explode(sketch.bands) AS group", "id", f"{settings.hashes} AS bytes"
        ),
        get_signatures,
        bayesian_test(settings.threshold, settings.hashes, settings.tolerance),
        settings.chunk_members,
    )
    text_metadata = texts.selectExpr(
        "id",
        "copies",
        "8 * sketch.n_words AS bytes",
        "sketch.bands AS keys",
        "sketch.signature",
    )
    members = checkpoint(
        candidate_clusters.withColumnRenamed("root", "group").join(text_metadata, "id")
    )
    keyed_texts = docs.select(text_key().alias("id"), "text")
    payloads = (
        lookup_join(keyed_texts, members.select("id"), ["id"], "left_semi")
        .dropDuplicates(["id"])
        .join(members.select("id", "copies", "signature").hint("merge"), "id")
        .select(
            "id",
            "copies",
            concat("signature", shingle_set("text", settings.shingle_words)).alias(
                "payload"
            ),
        )
    )
    test = pruned_jaccard_test(
        settings.threshold, settings.hashes, settings.tolerance, banding
    )
    return _Candidates(
        rows.drop("sketch"),
        texts.drop("sketch"),
        members.drop("copies", "signature"),
        payloads,
        test,
    )


def _assign_clusters(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Return texts that are duplicated or in a component, with their cluster's ID, size and ``first_text``."""
    clustered_texts = checkpoint(
        texts.join(components, "id", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .withColumn("root", coalesce("root", "id"))
    )
    clusters = clustered_texts.groupBy("root").agg(
        expr("min(first_id) AS class_id"),
        expr("sum(copies) AS class_size"),
        expr("min_by(id, struct(first_id IS NULL, first_id, id)) AS first_text"),
    )
    return lookup_join(clustered_texts, clusters, ["root"])


def jaccard_join(
    docs: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Link document pairs that meet the similarity threshold and cluster them into connected components.

    Returns ``doc_id``, ``class_id`` (the lowest ``doc_id`` in the cluster), ``class_size`` and
    ``n_links``, the number of other rows directly similar to the document.

    Null texts and texts without words are never linked. Duplicate rows count as ordinary exact duplicates.
    ``class_id`` is null only if every ``doc_id`` in the cluster is null. Texts are never truncated.
    Empty input returns an empty DataFrame.
    """
    candidates = _find_candidates(docs, settings)
    link_counts = count_links(
        candidates.members, candidates.payloads, candidates.test, settings.chunk_members
    )
    clusters = _assign_clusters(candidates.texts, link_counts).selectExpr(
        "id", "class_id", "class_size", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    return lookup_join(candidates.rows, clusters, ["id"]).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ``doc_id`` in each ``jaccard_join`` cluster.

    Links are not counted, so comparisons between already connected texts can be skipped.
    Duplicate rows are reduced to one. Null and empty texts are never treated as duplicates and are all kept.
    Empty input returns an empty DataFrame.
    """
    candidates = _find_candidates(docs, settings)
    components = cluster_similar(
        candidates.members,
        lambda _: candidates.payloads,
        candidates.test,
        settings.chunk_members,
    )
    clusters = _assign_clusters(candidates.texts, components)
    keyed_docs = docs.select(text_key().alias("id"), struct("*").alias("document"))
    clustered_docs = lookup_join(
        keyed_docs, clusters.select("id", "class_id", "first_text"), ["id"]
    )
    representatives = clustered_docs.where(
        "id = first_text AND document.doc_id <=> class_id"
    ).dropDuplicates(["id"])
    return (
        clustered_docs.where("first_text IS NULL")
        .unionByName(representatives)
        .select("document.*")
    )

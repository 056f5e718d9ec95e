"""Deduplicate paragraphs and passages across a corpus, keeping the first occurrence of each.

Paragraphs are bucketed by MinHash LSH, candidate pairs are verified exactly, and only the first member of
each connected component is kept. Exact duplicates would collide in every band, so only one is bucketed.

A long line is treated as a paragraph and removed whole. Line matching misses passages that are embedded
in a line or span several short lines, so texts are also split into content-defined segments (see
``segments``). Candidate segments with the same first and last shingles lie inside a duplicated passage:
they are verified by Jaccard similarity and removed along with any edits. Other candidates may extend past
the passage, so they are shifted a few words each way and removed only on an exact match with an earlier one.

Lines and segments never share a bucket or an id, so a single pass verifies, clusters and ranks both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sequence,
    split,
    when,
    xxhash64,
)

from tripline.llm import occurrences
from tripline.llm.arrays import (
    span_mask,
    counts_to_offsets,
    row_sums,
    to_blobs,
    to_lists,
    to_struct,
)
from tripline.llm.minhash import Banding, jaccard_test, shingle_set, minhash_sketch
from tripline.llm.segments import Segments
from tripline.llm.texts import Words, merge_spans, text_key, text_udf
from tripline.llm.tiles import CHUNK_MEMBERS, cluster_similar
from tripline.operators.frames import checkpoint
from tripline.operators.joins import lookup_join

_LINE_BREAK = ord("\n")
# Line numbers start at this negative offset so they can share a column with word positions.
_FIRST_LINE = -(1 << 31)
_CLEANED_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, stop: long>>, text string"


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate detection settings. ``miss`` is the LSH false-negative rate for a pair exactly at the threshold.

    The hash counts, ``chunk_members`` and ``rows_per_salt`` affect only performance.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    miss: float = 1e-3
    hashes: int = 64
    segment_hashes: int = 16
    chunk_members: int = CHUNK_MEMBERS
    rows_per_salt: int = occurrences.ROWS_PER_SALT

    @property
    def segments(self) -> Segments:
        """The segmenter that splits texts independently of line breaks."""
        return Segments(self.min_words, self.shingle_words, self.threshold)


def _extract_long_lines(docs_df: DataFrame, config: DedupConfig) -> DataFrame:
    """Return each ``line`` with enough bytes to be a paragraph, with its ``id`` and encoded line number (``at``)."""
    return (
        docs_df.select(
            "doc_id", "key", posexplode(split("text", "\n")).alias("at", "line")
        )
        .where(octet_length("line") >= 2 * config.min_words - 1)
        .withColumns({"id": text_key("line"), "at": col("at") + _FIRST_LINE})
    )


def _compute_paragraph_bands(docs_df: DataFrame, config: DedupConfig) -> DataFrame:
    """Return the lines that qualify as paragraphs, with their LSH ``bands`` and shingle set size in ``bytes``."""
    banding = Banding.tuned(config.threshold, config.hashes, config.miss)
    return checkpoint(
        _extract_long_lines(docs_df, config)
        .withColumn(
            "sketch",
            minhash_sketch("line", config.shingle_words, config.hashes, banding),
        )
        .where(col("sketch.n_words") >= config.min_words)
        .selectExpr(
            "doc_id", "key", "at", "id", "8 * sketch.n_words AS bytes", "sketch.bands"
        )
    )


def _deduplicate_exact_segments(docs_df: DataFrame, config: DedupConfig) -> DataFrame:
    """Return segments that repeat an earlier one's context (flagged ``later``), plus others that may share a core.

    Every band key includes the core hash, so a segment with a unique core needs no MinHash signature.
    """

    def extract_segments(df: DataFrame) -> DataFrame:
        anchors_df = df.select(
            "doc_id", "key", config.segments.cut("text").alias("cut")
        ).select("doc_id", "key", "cut.*")
        exploded_df = anchors_df.select(
            "doc_id", "key", inline(arrays_zip("at", "core", "surroundings"))
        )
        return exploded_df.withColumnRenamed("core", "id")

    core_window = (
        Window.partitionBy("id", "salt")
        .orderBy("surroundings", *occurrences.corpus_order())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sample_df = extract_segments(
        occurrences.sample_for_skew(docs_df, config.rows_per_salt)
    )
    salted_df = occurrences.salt_hot_keys(
        extract_segments(docs_df), sample_df
    ).withColumns(
        {
            "holders": count("*").over(core_window),
            "differing": F.min("surroundings").over(core_window)
            != F.max("surroundings").over(core_window),
        }
    )
    flagged_df = salted_df.where("holders > 1 OR salt > 0").withColumn(
        "later", occurrences.is_duplicate_within_salt("surroundings")
    )
    candidates_df = flagged_df.where("later OR differing OR salt > 0").drop(
        "id", "holders", "differing"
    )
    return occurrences.flag_duplicates_across_salts(candidates_df, "surroundings")


def _with_anchors(docs_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Return the documents containing any of the given segments, with the anchor positions as ``anchors``."""
    return lookup_join(
        docs_df,
        segments_df.groupBy("key").agg(collect_set("at").alias("anchors")),
        ["key"],
        "inner",
    )


def _find_candidate_segments(
    docs_df: DataFrame, segments_df: DataFrame, config: DedupConfig
) -> DataFrame:
    """Return the segments that share an LSH bucket with another, with their ``start``, ``id`` and ``frame``."""
    banding = Banding.tuned(config.threshold, config.segment_hashes, config.miss)
    sketches_col = config.segments.sketches("text", "anchors", banding).alias(
        "sketches"
    )
    sketches_df = checkpoint(
        _with_anchors(docs_df, segments_df).select("doc_id", "key", sketches_col)
    )
    bands_df = sketches_df.select("key", inline("sketches")).selectExpr(
        "key", "at", "explode(bands) AS id"
    )
    collisions_df = occurrences.find_duplicated_occurrences(
        bands_df, config.rows_per_salt
    ).distinct()
    exploded_df = sketches_df.select("doc_id", "key", inline("sketches")).drop("bands")
    return checkpoint(
        exploded_df.join(collisions_df.hint("merge"), ["key", "at"], "left_semi")
    )


def _cluster_near_duplicates(
    docs_df: DataFrame,
    lines_df: DataFrame,
    candidates_df: DataFrame,
    config: DedupConfig,
) -> DataFrame:
    """Map each verified near-duplicate ``id`` to its cluster ``root``, bucketing lines by band and segments by frame."""
    segmenter = config.segments

    def load_shingle_sets(ids_df: DataFrame) -> DataFrame:
        line_texts_df, anchors_df = (
            lookup_join(df, ids_df, ["id"], "left_semi").dropDuplicates(["id"])
            for df in (
                _extract_long_lines(docs_df, config).select("id", "line"),
                candidates_df.select("key", "at", "id"),
            )
        )
        line_sets_df = line_texts_df.select(
            "id", shingle_set("line", config.shingle_words).alias("payload")
        )
        segment_sets_df = _with_anchors(docs_df, anchors_df).select(
            segmenter.shingle_sets("text", "anchors").alias("sets")
        )
        return line_sets_df.unionByName(
            segment_sets_df.select(inline("sets"))
        ).withColumn("copies", lit(1))

    distinct_lines_df = checkpoint(
        lines_df.select("id", "bytes", "bands").dropDuplicates(["id"])
    )
    line_buckets_df = distinct_lines_df.selectExpr(
        "explode(bands) AS group", "id", "bytes"
    )
    segment_buckets_df = (
        candidates_df.where("frame IS NOT NULL")
        .selectExpr("frame AS group", "id")
        .distinct()
    )
    members_df = line_buckets_df.unionByName(
        segment_buckets_df.withColumn("bytes", lit(8 * segmenter.shingles))
    )
    return cluster_similar(
        members_df,
        load_shingle_sets,
        jaccard_test(config.threshold),
        config.chunk_members,
    )


def _find_removals(docs_df: DataFrame, config: DedupConfig) -> DataFrame:
    """Return the duplicate ``lines`` and word ``spans`` per document ``key``. A span may run past the text's end."""
    segmenter = config.segments
    lines_df = _compute_paragraph_bands(docs_df, config)
    segments_df = _deduplicate_exact_segments(docs_df, config)
    candidates_df = _find_candidate_segments(
        docs_df, segments_df.where("NOT later"), config
    )
    passages_df = lines_df.select("doc_id", "key", "at", "id").union(
        candidates_df.select("doc_id", "key", "start", "id")
    )
    clustered_df = lookup_join(
        passages_df,
        _cluster_near_duplicates(docs_df, lines_df, candidates_df, config),
        ["id"],
    )
    occurrences_df = clustered_df.where("at < 0 OR root IS NOT NULL").selectExpr(
        "doc_id", "key", "at", "coalesce(root, id) AS id"
    )

    with_shifts_df = _with_anchors(docs_df, candidates_df).withColumn(
        "shifts", segmenter.shifts("text", "anchors")
    )
    shifts_df = checkpoint(with_shifts_df.select("doc_id", "key", "shifts.*"))
    occurrences_df = occurrences_df.unionByName(
        shifts_df.select("doc_id", "key", inline(arrays_zip("at", "id")))
    )
    duplicates_df = occurrences.find_subsequent_occurrences(
        occurrences_df, config.rows_per_salt
    )

    before, after = segmenter.reach
    exact_spans_df = segments_df.where("later").selectExpr(
        "key", f"greatest(at - {before}, 0) AS start", f"at + {after} AS stop"
    )
    similar_spans_df = duplicates_df.selectExpr(
        "key", "at AS start", f"at + IF(at < 0, 1, {segmenter.length}) AS stop"
    )
    line_numbers = sequence(col("start") - _FIRST_LINE, col("stop") - _FIRST_LINE - 1)
    spans_by_doc = merge_spans(
        exact_spans_df.unionByName(similar_spans_df), "key"
    ).groupBy("key")
    return spans_by_doc.agg(
        flatten(collect_list(when(col("start") < 0, line_numbers))).alias("lines"),
        expr("collect_set(IF(start >= 0, struct(start, stop), NULL)) AS spans"),
    )


def _remove_lines_and_spans(
    texts: pa.Array, lines: pa.Array, spans: pa.Array
) -> pa.Array:
    """Remove the given lines and word spans from each text, along with the leftover whitespace."""
    words = Words(texts)
    data = np.frombuffer(words.data, np.uint8)
    line_starts = np.append(0, np.flatnonzero(data == _LINE_BREAK) + 1)
    line_word_offsets = np.searchsorted(words.starts, line_starts)
    line_idx = (
        np.searchsorted(line_starts, words.text_bounds)[pc.list_parent_indices(lines)]
        + lines.flatten().to_numpy()
    )
    text_starts, text_stops = (
        bounds[pc.list_parent_indices(spans)]
        for bounds in (words.offsets, words.offsets[1:])
    )
    span_starts, span_stops = (
        np.minimum(text_starts + field.to_numpy(), text_stops)
        for field in spans.flatten().flatten()
    )
    span_starts = np.append(span_starts, line_word_offsets[line_idx])
    span_stops = np.append(span_stops, line_word_offsets[line_idx + 1])
    is_removed = span_mask(span_starts, span_stops, len(words.starts))

    is_span_start = is_removed & ~np.roll(is_removed, 1)
    is_span_end = is_removed & ~np.roll(is_removed, -1)
    has_words = np.diff(words.offsets) > 0
    first_words = words.offsets[:-1][has_words]
    last_words = words.offsets[1:][has_words] - 1
    is_span_start[first_words], is_span_end[last_words] = (
        is_removed[first_words],
        is_removed[last_words],
    )
    starts = np.flatnonzero(is_span_start)
    stops = np.flatnonzero(is_span_end) + 1
    offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(offsets))

    byte_starts = words.starts[starts]
    byte_stops = words.stops[stops - 1]
    # If a span starts mid-line and ends at a line break, keep the break and remove the preceding space instead.
    is_line_suffix = (data[byte_stops] == _LINE_BREAK) & (
        data[byte_starts - 1] != _LINE_BREAK
    )
    keep_mask = ~span_mask(
        byte_starts - is_line_suffix, byte_stops + 1 - is_line_suffix, len(data)
    )
    keep_mask[words.text_bounds[1:] - 1] = False
    return to_struct(
        n_words=np.diff(words.offsets),
        n_removed=row_sums(is_removed, words.offsets),
        removed=to_lists(
            to_struct(start=starts - text_starts, stop=stops - text_starts), offsets
        ),
        text=to_blobs(
            data[keep_mask], counts_to_offsets(row_sums(keep_mask, words.text_bounds))
        ).cast(pa.string()),
    )


def remove_duplicate_passages(
    docs_df: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove duplicate paragraphs and passages, keeping the first occurrence by ``doc_id`` and position.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as word positions (``stop``
    is exclusive) and the remaining ``text``, which is unchanged if nothing was removed.

    A null text stays null, and a text may become empty. Null ids sort last. Rows with the same
    ``doc_id`` and ``text`` are treated as one document and get identical results. Texts are searched
    in full regardless of length. Empty input produces empty output.
    """
    docs_df = docs_df.select(
        "doc_id",
        xxhash64("doc_id", "text").alias("key"),
        make_valid_utf8("text").alias("text"),
    )
    cleaned_col = text_udf(_remove_lines_and_spans, _CLEANED_SCHEMA)(
        "text", coalesce("lines", array()), coalesce("spans", array())
    )
    return (
        lookup_join(docs_df, _find_removals(docs_df, config), ["key"])
        .select("doc_id", isnull("text").alias("absent"), cleaned_col.alias("cleaned"))
        .selectExpr(
            "doc_id",
            "cleaned.n_words",
            "cleaned.n_removed",
            "cleaned.removed",
            "IF(absent, NULL, cleaned.text) AS text",
        )
    )

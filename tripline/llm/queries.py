"""Corpus operators with their production settings, run over a directory of Parquet datasets.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``benchmark`` has ``item_id`` and
``text``; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tripline.llm.decontamination import find_overlaps
from tripline.llm.jaccard_join import jaccard_join
from tripline.llm.language import LanguageModel, fit_languages
from tripline.llm.licenses import fit_licenses, scan_licenses
from tripline.llm.literals import create_literal_df
from tripline.llm.mixing import Schedule, plan_mix
from tripline.llm.pitman_yor import score_documents
from tripline.llm.quality import RULES, judge_documents
from tripline.llm.substring_dedup import remove_duplicate_passages
from tripline.llm.token_files import TokenStore
from tripline.llm.tokenizing import get_tokenizer_path
from tripline.llm.url_filter import classify_urls
from tripline.llm.warc import read_archives, resolve_revisits, write_archives
from tripline.session import new_scratch_dir
from tripline.sources.datasets import read_dataset

TOKENIZER = "byte_bpe_50k.json"
END_TOKEN_ID = 0
# Mean weights of 5, 2 and 1. The mix shifts towards the highest-weighted sources as training progresses.
SCHEDULES = (((0, 3), (1, 7)), ((0, 2), (1, 2)), ((0, 1.5), (1, 0.5)))
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _is_in_holdout_fold(num_folds: int, holdout_fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % num_folds == holdout_fold, lit(True)
    )


def rotating_curriculum(sources: Sequence[str | None]) -> list[Schedule]:
    """Assign the three schedules to the sources in round-robin order."""
    return list(itertools.islice(itertools.cycle(SCHEDULES), len(sources)))


def train_language_model(docs_df: DataFrame) -> LanguageModel:
    """Fit language models on 80% of the documents, holding out the rest for evaluation."""
    return fit_languages(docs_df.where(~_is_in_holdout_fold(5, 0)))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training position in a mix sized at 150% of the corpus."""
    return plan_mix(
        read_dataset(spark, data_dir, "documents"), rotating_curriculum
    ).drop("key")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, with its holdout and rejection flags."""
    docs_df = read_dataset(spark, data_dir, "documents")
    predictions_df = docs_df.select(
        "doc_id", train_language_model(docs_df).predict().alias("language")
    )
    return predictions_df.select(
        "doc_id", _is_in_holdout_fold(5, 0).alias("held_out"), "language.*"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under a model trained on 6/7 of the corpus and under a unigram baseline."""
    return score_documents(
        read_dataset(spark, data_dir, "documents"), ~_is_in_holdout_fold(7, 2)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to its host's reputation."""
    rules_df = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_dataset(spark, data_dir, "pages"), rules_df)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of direct matches."""
    return jaccard_join(read_dataset(spark, data_dir, "documents"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, then read each one's location and checksum back from the files."""
    docs_df = read_dataset(spark, data_dir, "documents")
    return TokenStore.write(
        docs_df, new_scratch_dir(spark), get_tokenizer_path(TOKENIZER), END_TOKEN_ID
    ).checksums()


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    overlaps_df = find_overlaps(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "benchmark"),
    )
    return overlaps_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(array_size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _words_sql(table: str) -> str:
    lowered = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return rf"SELECT *, regexp_extract_all({lowered}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM {table}"


BENCHMARK_OVERLAPS_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, words FROM ({_words_sql("documents")})),
items AS (SELECT item_id, words, least(len(words), 10) AS width FROM ({_words_sql("benchmark")}) WHERE len(words) > 0),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
        AS phrase
    FROM items),
doc_windows AS (
    SELECT doc, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word
        FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the long paragraphs and passages that occur earlier in the corpus."""
    return remove_duplicate_passages(read_dataset(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after document- and source-level checks."""
    return judge_documents(read_dataset(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{RULES['too_short']} OR {RULES['repetitive']} AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document and the paragraphs where they appear."""
    return scan_licenses(
        read_dataset(spark, data_dir, "documents"), fit_licenses(spark)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back their record metadata. Any corrupt record fails the query."""
    archive_dir = new_scratch_dir(spark)
    write_archives(read_dataset(spark, data_dir, "pages"), archive_dir)
    assert_valid = "assert_true(fault IS NULL, concat_ws(' ', fault, 'at byte', offset, 'of', file)) IS NULL"
    captures_df = resolve_revisits(
        read_archives(spark, archive_dir, payloads=False).where(assert_valid)
    ).where(assert_valid)
    return captures_df.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
firsts AS (
    SELECT *, IF(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, IF(first IS NULL, 'response', 'revisit') AS record_type,
    first AS refers_to
FROM firsts
"""

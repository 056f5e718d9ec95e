"""Test the predefined corpus queries with production settings against pure-Python references."""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_rows
from tests.llm.corpus import words_of
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_quality import reference_metrics
from tests.llm.test_substring_dedup import find_repeated_positions
from tripline.llm import queries
from tripline.llm.tokenizing import get_tokenizer_path
from tripline.sources.datasets import read_dataset


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return sorted(
        read_dataset(spark, small_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )


def test_curriculum_mix_allocates_150_percent_of_corpus_size(spark, small_dir, docs):
    plan = queries.curriculum_mix(spark, small_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc.doc_id: len(words_of(doc.text)) for doc in docs
    }
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    for source in {doc.source for doc in docs}:
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 2 * row.size for row in source_rows)


def test_url_verdicts_use_longest_matching_rule(spark, small_dir):
    expected = []
    for page in read_dataset(spark, small_dir, "pages").collect():
        host, path = re.search("://([^/?#]*)([^?#]*)", page.url).groups()
        matching_rules = [
            (len(domain + path_prefix), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{domain}")
            and path.startswith(path_prefix)
        ]
        expected += [(page.page_id, *max(matching_rules)[1:])] if matching_rules else []
    matched_df = queries.url_verdicts(spark, small_dir).where("rule IS NOT NULL")
    assert_rows(matched_df.select("page_id", "rule", "verdict"), expected)


def test_near_duplicate_classes_match_brute_force(spark, small_dir, docs):
    assert_rows(
        queries.near_duplicate_classes(spark, small_dir), brute_force_jaccard_join(docs)
    )


def test_packed_tokens_match_tokenizer_output(spark, small_dir, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    encoded = [
        [
            *tokenizer.encode(doc.text, add_special_tokens=False).ids,
            queries.END_TOKEN_ID,
        ]
        for doc in docs
    ]
    offsets = itertools.accumulate(map(len, encoded), initial=0)
    assert_rows(
        queries.packed_tokens(spark, small_dir),
        [
            (doc.doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
            for doc, ids, offset in zip(docs, encoded, offsets)
        ],
    )


def test_deduplicated_texts_contain_no_long_duplicate_passages(spark, small_dir, docs):
    texts = [
        row.text
        for row in sorted(queries.deduplicated_texts(spark, small_dir).collect())
    ]
    assert any(find_repeated_positions([doc.text for doc in docs], 50))
    assert not any(find_repeated_positions(texts, 50))


def test_short_and_repetitive_documents_fail_base_rules_and_are_rejected(
    spark, small_dir, docs
):
    verdicts_df = queries.quality_verdicts(spark, small_dir)
    expected_metrics = [reference_metrics(doc.doc_id, doc.text) for doc in docs]
    assert_rows(
        verdicts_df.select(verdicts_df.columns[:7]),
        [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected_metrics],
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()


def test_detected_license_families_match_license_notices(spark, small_dir, docs):
    license_notices = {
        "GPL": "under the GNU General Public License",
        "MIT": "under the MIT License",
        "Apache": "under the Apache License",
        "CC-BY-NC": "under CC BY-NC",
        "proprietary": "All rights reserved",
    }
    actual = (
        queries.license_findings(spark, small_dir)
        .selectExpr("doc_id", "explode(licenses)")
        .collect()
    )
    expected = Counter(
        (doc.doc_id, family)
        for doc in docs
        for family, notice in license_notices.items()
        if notice in doc.text
    )
    assert Counter(map(tuple, actual)) == expected != Counter()

"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import random

import pytest

from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tripline.llm.decontamination import drop_contaminated, find_overlaps
from tripline.llm.queries import BENCHMARK_OVERLAPS_SQL, benchmark_overlaps
from tripline.operators.frames import create_local_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def brute_force_overlaps(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN, lower=True)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text, *_ in rows:
        words, matched_positions, matched_item_ids = (
            words_of(text, WORD_PATTERN, lower=True),
            set(),
            set(),
        )
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            str(item_id) for item_id in matched_item_ids - {None}
        )


def run_find_overlaps(spark, rows, items):
    return find_overlaps(documents(spark, rows), make_benchmark_df(spark, items))


@pytest.mark.parametrize("alphabet", ["ab", "abc"])
def test_finds_all_overlaps_with_frequent_hash_ties(spark, alphabet):
    rng = random.Random(alphabet)
    items = [
        (n * 3, " ".join(rng.choices(alphabet, k=n)))
        for n in (6, 7, 9, 10, 11, 25, 40, 40)
    ]
    rows = [(n, " ".join(rng.choices(alphabet, k=5 * n))) for n in range(60)]
    assert_rows(
        run_find_overlaps(spark, rows, items).drop("text_key", "spans"),
        brute_force_overlaps(rows, items),
    )


def test_spans_extend_to_maximal_matches(spark):
    item_words = generate_text(1, 30, "bb").split()
    text = f"one two {'-'.join(item_words[3:20])} three {' '.join(item_words[:9])} four {', '.join(item_words[20:])}"
    (row,) = run_find_overlaps(
        spark, [(1, text)], [(7, " ".join(item_words))]
    ).collect()
    assert ([tuple(span) for span in row.spans], row.n_hit, row.item_ids) == (
        [(2, 19), (30, 40)],
        27,
        ["7"],
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text = make_edge_case_rows()[8][1]
    items = [
        (1, None),
        (2, "?!"),
        (None, generate_text(905, 12)),
        (10, long_text[-200:]),
        (9, "IT'S"),
        (9, "it s"),
        (8, generate_text(903, 60)),
    ]
    assert_rows(
        run_find_overlaps(spark, make_edge_case_rows(), items).drop(
            "text_key", "spans"
        ),
        brute_force_overlaps(make_edge_case_rows(), items),
    )
    docs = documents(spark, make_edge_case_rows())
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id"),
        [
            row[:1]
            for row in brute_force_overlaps(make_edge_case_rows(), items)
            if not row[2]
        ],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert run_find_overlaps(spark, [], [(1, "an item")]).collect() == []
    assert_rows(
        run_find_overlaps(spark, [(1, "an item")], []).drop("text_key"),
        [(1, 2, 0, [], [])],
    )


def test_benchmark_overlaps_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        benchmark_overlaps(spark, small_dir), BENCHMARK_OVERLAPS_SQL, small_dir
    )

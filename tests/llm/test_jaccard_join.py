"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tripline.llm import tiles
from tripline.llm.jaccard_join import (
    JaccardJoinSettings,
    drop_near_duplicates,
    jaccard_join,
)
from tripline.llm.minhash import Banding, bayesian_test, posterior_at_least


def brute_force_jaccard_join(rows):
    doc_words = [words_of(row[1], lower=True) for row in rows]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in doc_words
    ]
    degrees = Counter()
    clusters = [{n} for n in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        intersection_size = len(shingles[a] & shingles[b])
        if (
            intersection_size
            and intersection_size
            / (len(shingles[a]) + len(shingles[b]) - intersection_size)
            >= 0.8
        ):
            degrees.update((a, b))
            for n in (merged := clusters[a] | clusters[b]):
                clusters[n] = merged
    min_doc_ids = [
        min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (row[0], min_doc_ids[n], len(clusters[n]), degrees[n])
        for n, row in enumerate(rows)
    ]


def make_near_duplicate_rows():
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 120)
    unique_words = [f"w{n}" for n in range(60)]
    revisions = itertools.accumulate(
        range(12),
        lambda text, seed: replace_random_words(text, seed, 3),
        initial=generate_text(3, 200),
    )
    texts = [
        *(replace_random_words(base_text, seed, seed % 5) for seed in range(70)),
        *revisions,
        *(
            f"{shared_prefix} {generate_text(seed, 10 + seed % 30)}"
            for seed in range(100, 130)
        ),
        *(generate_text(seed, 80) for seed in range(200, 220)),
        # Sharing 40 of 50 shingles is exactly at the similarity threshold; 39 is just below it.
        *(" ".join(unique_words[:length]) for length in (54, 44, 43)),
        base_text.upper(),
        "two words",
        "Two\nwords",
    ]
    return list(enumerate(texts)) + make_edge_case_rows()


@pytest.mark.parametrize("chunk_members", [512, 8])
def test_clusters_and_degrees_match_brute_force_for_any_chunk_size(
    spark, chunk_members
):
    rows = make_near_duplicate_rows()
    assert_rows(
        jaccard_join(
            documents(spark, rows), JaccardJoinSettings(chunk_members=chunk_members)
        ),
        brute_force_jaccard_join(rows),
    )


@pytest.mark.parametrize("chunk_members", [512, 8])
def test_deduplication_keeps_one_row_per_cluster(spark, chunk_members):
    rows = make_near_duplicate_rows()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(
        docs, JaccardJoinSettings(chunk_members=chunk_members)
    )
    assert deduped_df.columns == docs.columns
    expected = {
        (row[0], row[1])
        for row, result in zip(rows, brute_force_jaccard_join(rows))
        if result[0] == result[1]
    }
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_long_revision_chain_compares_only_neighbours(spark, monkeypatch):
    words = [f"w{n}" for n in range(8 * 600 + 100)]
    tile_member_counts = []
    original_compare = tiles._compare

    def compare_spy(tiles_df, payloads, test):
        tile_member_counts.append(
            tiles_df.selectExpr("sum(array_size(ours) + array_size(theirs))").first()[0]
        )
        return original_compare(tiles_df, payloads, test)

    monkeypatch.setattr(tiles, "_compare", compare_spy)
    revisions_df = documents(
        spark, [(n, " ".join(words[8 * n : 8 * n + 100])) for n in range(600)]
    )
    joined_df = jaccard_join(revisions_df, JaccardJoinSettings(chunk_members=8))
    assert_rows(joined_df, [(n, 0, 600, 1 if n in (0, 599) else 2) for n in range(600)])
    assert tile_member_counts[-1] < 12 * 600


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_banding_meets_target_false_negative_rate():
    assert Banding.tuned(0.8, 128, 1e-4) == (24, 5)
    with pytest.raises(ValueError, match="too few"):
        Banding.tuned(0.1, 8, 1e-4)


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**24 * (1 - grid) ** 8
    assert posterior_at_least(0.8, 24, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), abs=1e-4
    )


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.8, 1, 1), (0.45, 0, 0.01)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, least, most
):
    candidates = (np.random.default_rng(0).random((2000, 128)) > similarity).astype(
        np.uint8
    )
    signatures = np.vstack([np.zeros(128, np.uint8), candidates]).ravel()
    assert (
        least
        <= bayesian_test(0.8, 128, 1e-5)(
            signatures, None, slice(0, 1), slice(1, 2001)
        ).mean()
        <= most
    )

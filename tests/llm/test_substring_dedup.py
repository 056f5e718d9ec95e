"""Test that injected duplicate paragraphs and passages are removed and all other text is preserved."""

from __future__ import annotations

import random

import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tripline.llm.occurrences import (
    find_subsequent_occurrences,
    salt_hot_keys,
    sample_for_skew,
)
from tripline.llm.substring_dedup import DedupConfig, remove_duplicate_passages


def run_remove_repeats(spark, texts, config=DedupConfig()):
    return sorted(
        remove_duplicate_passages(documents(spark, enumerate(texts)), config).collect()
    )


def replace_every_nth_word(text, step, offset):
    """Replace every ``step``-th word so the result shares no long exact substring with the original."""
    return " ".join(
        "other" if pos % step == offset else word
        for pos, word in enumerate(text.split())
    )


def test_removes_near_duplicate_paragraph_and_keeps_dissimilar_one(spark):
    paragraph = generate_text(1, 200)
    intro = generate_text(2, 12)
    near_duplicate = replace_random_words(paragraph, 1, 3)
    dissimilar = replace_every_nth_word(paragraph, 20, 7)
    rows = run_remove_repeats(
        spark,
        [
            paragraph,
            f"{intro}\n{near_duplicate}\nthe end",
            f"{dissimilar}\n{intro}",
            near_duplicate,
        ],
    )
    assert [row.text for row in rows] == [
        paragraph,
        f"{intro}\nthe end",
        f"{dissimilar}\n{intro}",
        "",
    ]
    assert [row.n_removed for row in rows] == [0, 200, 0, 200]
    assert [tuple(span) for span in rows[1].removed] == [(12, 212)]


@pytest.mark.parametrize("chunk_members", [512, 8])
def test_keeps_only_first_paragraph_per_connected_component(spark, chunk_members):
    # Segments span a whole paragraph, so only similarity matching can detect these near-duplicates.
    config = DedupConfig(min_words=120, chunk_members=chunk_members)
    texts = [
        replace_random_words(generate_text(seed % 2, 120), seed, 1)
        for seed in range(90)
    ]
    assert [row.n_removed for row in run_remove_repeats(spark, texts, config)] == [
        0,
        0,
    ] + [120] * 88


def test_detects_passage_within_line_and_across_short_lines(spark):
    passages = [generate_text(seed, 50 + seed) for seed in range(20)]
    texts = [
        f"{generate_text(100 + n, 90, 'bb')} {passage} {generate_text(200 + n, 70, 'bb')}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        f"{generate_text(300 + n, 33, 'cc')} {passage.replace(' ', chr(10), 30)}"
        for n, passage in enumerate(passages)
    ]
    rows = run_remove_repeats(spark, texts)
    assert [row.text for row in rows[:20]] == texts[:20]
    for row, text, passage in zip(rows[20:], texts[20:], passages):
        ((start, stop),), words = row.removed, words_of(text)
        assert (start, stop) == (33, len(words))
        assert words_of(row.text) == words[:start] + words[stop:]


def find_repeated_positions(texts, ngram_size):
    """Return the word positions in each text covered by a previously seen n-gram, using a brute-force scan."""
    seen, repeated_positions = set(), []
    for words in map(words_of, texts):
        repeated_positions.append(set())
        for pos in range(len(words) - ngram_size + 1):
            ngram = tuple(words[pos : pos + ngram_size])
            if ngram in seen:
                repeated_positions[-1].update(range(pos, pos + ngram_size))
            seen.add(ngram)
    return repeated_positions


@pytest.mark.parametrize(("seed", "rows_per_salt"), [(3, 1000), (8, 10), (12, 1000)])
def test_removed_positions_match_repeated_ngrams(spark, seed, rows_per_salt):
    rng = random.Random(seed)
    word_pool = generate_text(1, 150).split() + ["echo"] * 30

    def generate_doc_words(seed):
        fragments = [
            word_pool[pos : pos + rng.randint(5, 25)]
            for pos in rng.choices(range(len(word_pool)), k=3)
        ]
        return [
            word
            for n, fragment in enumerate(fragments)
            for word in (*fragment, *generate_text(3 * seed + n, n, "bb").split())
        ]

    # Use one word per line so no paragraph is long enough for similarity matching.
    texts = ["\n".join(generate_doc_words(seed)) for seed in range(300)]
    texts += texts[:20] + [
        "\n".join(generate_text(seed, 60, "cc").split()) for seed in range(3000)
    ]
    rows = run_remove_repeats(
        spark, texts, DedupConfig(min_words=12, rows_per_salt=rows_per_salt)
    )
    removed_positions = [
        {pos for start, stop in row.removed for pos in range(start, stop)}
        for row in rows
    ]
    assert removed_positions == find_repeated_positions(texts, 12)


def test_removes_edited_passage_without_exact_fifty_word_match(spark):
    passages = [generate_text(seed, 149) for seed in range(30)]
    edited_copies = [replace_every_nth_word(passage, 50, 49) for passage in passages]
    texts = [
        f"{generate_text(n, 60, 'bb')} {passage} {generate_text(n, 60, 'cc')}"
        for n, passage in enumerate(passages + edited_copies)
    ]
    assert not any(find_repeated_positions(texts, 50))
    rows = run_remove_repeats(spark, texts)
    assert [row.text for row in rows[:30]] == texts[:30]
    assert all(
        60 <= start and stop <= 209 for row in rows[30:] for start, stop in row.removed
    )
    assert not any("other" in words_of(row.text) for row in rows[30:])


def test_detects_min_length_passages_at_any_offset_without_false_positives(spark):
    passages = [generate_text(seed, 50) for seed in range(200)] + ["echo " * 50]

    def make_padding(n, side):
        return " ".join(f"{side}{n}x{pos}" for pos in range(n * len(side) % 13))

    texts = [
        f"{make_padding(n, 'front')} {passage} {make_padding(n, 'end')}"
        for n, passage in enumerate(2 * passages)
    ]
    texts.append(f"{'again ' * 40}{generate_text(1, 10, 'bb')}{' again' * 40}")
    texts = ["\n".join(text.split()) for text in texts]
    removed_positions = [
        {pos for start, stop in row.removed for pos in range(start, stop)}
        for row in run_remove_repeats(spark, texts)
    ]
    assert removed_positions == find_repeated_positions(texts, 50)


def test_paragraph_recall_against_all_pairs(spark):
    texts = [
        replace_random_words(generate_text(seed % 40, 150), seed, seed % 7 // 2)
        for seed in range(240)
    ]
    shingle_sets = [
        set(zip(*(words[shift:] for shift in range(5))))
        for words in map(words_of, texts)
    ]
    duplicate_ids = {
        n
        for n, shingles in enumerate(shingle_sets)
        for other in shingle_sets[:n]
        if len(shingles & other) >= 0.8 * len(shingles | other)
    }
    rows = run_remove_repeats(spark, texts)
    assert len(duplicate_ids) > 100 and not any(row.n_removed for row in rows[:40])
    assert sum(rows[n].text == "" for n in duplicate_ids) >= 0.99 * len(duplicate_ids)


def test_salts_keys_by_row_count_regardless_of_relative_frequency(spark):
    # One hot key holds a third of the rows; every other key holds less than 0.1%.
    columns = (
        "IF(id % 3 = 0, -1, id % 1000) AS id",
        "id AS doc_id",
        "id AS key",
        "0 AS at",
    )
    skewed_df = spark.range(150_000).selectExpr(*columns)
    assert (
        salt_hot_keys(skewed_df, sample_for_skew(skewed_df, 20))
        .groupBy("id", "salt")
        .count()
        .agg({"count": "max"})
        .first()[0]
        <= 60
    )
    first_occurrences_df = skewed_df.join(
        find_subsequent_occurrences(skewed_df, 20), ["key", "at"], "left_anti"
    ).select("id", "key")
    assert_rows(
        first_occurrences_df,
        [tuple(row) for row in skewed_df.groupBy("id").min("key").collect()],
    )


def test_keeps_short_duplicates_and_deduplicates_within_document(spark):
    short_passage = generate_text(1, 49)
    long_passage = generate_text(2, 60)
    texts = [
        f"{short_passage}\n{generate_text(3, 80, 'bb')}",
        f"{generate_text(4, 80, 'cc')}\n{short_passage}",
        f"{long_passage}\nbetween\n{long_passage}",
    ]
    assert [row.text for row in run_remove_repeats(spark, texts)] == [
        *texts[:2],
        f"{long_passage}\nbetween\n",
    ]


def test_edge_case_rows_are_unchanged(spark):
    result_df = remove_duplicate_passages(documents(spark, make_edge_case_rows())).drop(
        "removed"
    )
    assert_rows(
        result_df,
        [
            (doc_id, len(words_of(text)), 0, text)
            for doc_id, text, *_ in make_edge_case_rows()
        ],
    )


def test_prefers_non_null_id_and_handles_empty_input(spark):
    result_df = remove_duplicate_passages(
        documents(spark, [(None, generate_text(1, 60)), (5, generate_text(1, 60))])
    )
    assert_rows(result_df.select("doc_id", "n_removed"), [(None, 60), (5, 0)])
    assert remove_duplicate_passages(documents(spark, [])).collect() == []

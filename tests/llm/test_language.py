"""Test character n-gram language models: probabilities, held-out accuracy and rejection."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tripline.llm import language
from tripline.llm.arrays import hash_rows, lookup_sorted
from tripline.llm.language import CalibrationSettings, fit_languages
from tripline.llm.queries import language_predictions
from tripline.sources.datasets import read_dataset

TRAINED_LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            generate_text(n, 20 + n % 90, TRAINED_LANGUAGES[n % 3]),
            TRAINED_LANGUAGES[n % 3],
        )
        for n in range(300)
    ]
    return fit_languages(documents(spark, rows + make_edge_case_rows()[:8]))


def predict(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.predict().alias("found"))
        .collect()
    )
    return [row.found for row in sorted(rows)]


@pytest.mark.parametrize("context", ["kar", "zzz", "  k", "zka"])
def test_probabilities_sum_to_one_for_any_context(context):
    ngrams, inverse, _ = language._extract_char_ngrams(
        pa.array([generate_text(1, 500)]), 4
    )
    levels = language._fit_kneser_ney(ngrams, np.bincount(inverse))
    query_ngrams = np.column_stack(
        [np.tile([ord(char) for char in context], (1 << 16, 1)), np.arange(1 << 16)]
    )
    probability = np.full(len(query_ngrams), 1 / len(query_ngrams))
    for n, (
        ngram_hashes,
        discounted_probs,
        context_hashes,
        backoff_weights,
    ) in enumerate(levels, 1):
        weight = lookup_sorted(
            context_hashes, backoff_weights, hash_rows(query_ngrams[:, 4 - n : -1]), 1
        )
        probability = (
            lookup_sorted(
                ngram_hashes, discounted_probs, hash_rows(query_ngrams[:, -n:]), 0
            )
            + weight * probability
        )
    assert probability.sum() == pytest.approx(1, abs=1e-5)


def test_classifies_and_accepts_unseen_texts(spark, model):
    predictions = predict(
        spark,
        model,
        [
            generate_text(1000 + n, 3 + n, TRAINED_LANGUAGES[n % 3]).upper()
            for n in range(90)
        ],
    )
    assert [row.lang_pred for row in predictions] == list(TRAINED_LANGUAGES) * 30
    assert not any(row.rejected for row in predictions) and all(
        0.5 < row.score <= 1 for row in predictions
    )


def test_unknown_language_gets_nearest_label_but_is_rejected(spark, model):
    predictions = predict(
        spark,
        model,
        [generate_text(n, 30, "untaught") for n in range(10)]
        + ["漢字だけの文章です" * 9],
    )
    assert all(
        row.rejected and row.lang_pred in TRAINED_LANGUAGES for row in predictions
    )


def test_prediction_uses_full_text(spark, model):
    (prediction,) = predict(
        spark,
        model,
        [generate_text(1, 3000, "aa") + " " + generate_text(2, 30_000, "cc")],
    )
    assert prediction.lang_pred == "cc"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict(spark, model, [None, "", " \n", "12345 !!! ???", "😀"])
    assert {
        (row.lang_pred, row.score, row.cross_entropy, row.rejected)
        for row in predictions
    } == {("und", 0, None, True)}


def test_filtering_edge_case_rows_preserves_columns_and_duplicates(spark, model):
    docs = documents(spark, make_edge_case_rows()[:10])
    accepted_df = model.keep_accepted(docs)
    assert accepted_df.columns == docs.columns
    assert sorted(
        row.doc_id or 0 for row in accepted_df.select("doc_id").collect()
    ) == [0, 903, 903, 903, 906]


def test_trains_on_one_document_per_language_even_above_sample_limit(spark):
    tiny_model = fit_languages(
        documents(
            spark,
            [(1, generate_text(1, 50), "aa"), (2, generate_text(2, 50, "cc"), "cc")],
        ),
        sample_bytes=1,
    )
    assert [
        row.lang_pred
        for row in predict(
            spark, tiny_model, [generate_text(3, 9), generate_text(4, 9, "cc")]
        )
    ] == ["aa", "cc"]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_languages(documents(spark, []))
    assert [
        (row.lang_pred, row.rejected)
        for row in predict(spark, untrained_model, ["some words"])
    ] == [("und", True)]
    assert untrained_model.keep_accepted(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no language was learned"):
        untrained_model.keep_accepted(documents(spark, [(1, "some words")]))


def reference_cross_entropy(training_texts, text, order=4):
    def extract_ngrams(text):
        padded = " " * (order - 1) + "".join(
            f"{word} " for word in re.findall(r"[a-z\x80-\U0010ffff]+", text.lower())
        )
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    levels = [
        Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text)
        )
    ]
    for _ in range(order - 1):
        levels.insert(0, Counter(ngram[1:] for ngram in levels[0]))

    def probability(ngram):
        if not ngram:
            return 1 / (1 << 16)
        counts = levels[len(ngram) - 1]
        backoff_prob = probability(ngram[1:])
        n1, n2 = (
            sum(count == frequency for count in counts.values()) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        return (
            (
                max(counts[ngram] - discount, 0)
                + discount * len(successor_counts) * backoff_prob
            )
            / sum(successor_counts)
            if successor_counts
            else backoff_prob
        )

    return sum(-math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


def test_cross_entropy_matches_reference_kneser_ney_and_ties_break_alphabetically(
    spark,
):
    training_texts = [generate_text(n, 40, "bb") for n in range(9)]
    tied_model = fit_languages(
        documents(
            spark,
            [(n, text, lang) for n, text in enumerate(training_texts) for lang in "yx"],
        )
    )
    texts = [
        training_texts[0],
        generate_text(50, 9, "bb").upper(),
        "Ein, zwei... 3 Öfen!",
        "да",
    ]
    predictions = predict(spark, tied_model, texts)
    assert [row.cross_entropy for row in predictions] == pytest.approx(
        [reference_cross_entropy(training_texts, t) for t in texts]
    )
    assert {(row.lang_pred, row.score) for row in predictions} == {("x", 0.5)}


def test_model_retains_all_sampled_ngrams(spark):
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9FFF, 150_000)))
    (levels,) = fit_languages(documents(spark, [(1, text, "zz")])).models
    assert [len(level[0]) for level in (levels[0], levels[-1])] == [
        len(set(text)) + 1,
        len(text) + 1,
    ]


def test_false_rejection_rate_matches_target_without_minimum_margin(spark):
    docs = documents(spark, [(n, generate_text(n, 60), "aa") for n in range(1500)])
    strict_model = fit_languages(
        docs, calibration=CalibrationSettings(false_rejections=0.2, least_margin_bits=0)
    )
    predictions = predict(
        spark, strict_model, [generate_text(5000 + n, 60) for n in range(600)]
    )
    assert np.mean([row.rejected for row in predictions]) == pytest.approx(
        0.2, abs=0.08
    )


def test_held_out_accuracy_on_the_corpus(spark, medium_dir):
    predictions_df = language_predictions(spark, medium_dir).join(
        read_dataset(spark, medium_dir, "documents"), "doc_id"
    )
    accuracy, rejection_rate = (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(rejected))")
        .first()
    )
    assert accuracy > 0.98 and rejection_rate < 0.01

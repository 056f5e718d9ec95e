"""Test the Pitman-Yor sampler against exact distributions and its scores against pure-Python references."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words_of
from tripline.llm import pitman_yor
from tripline.llm.pitman_yor import PitmanYorSettings, score_documents
from tripline.llm.queries import language_model_scores
from tripline.llm.seating import PitmanYorParams
from tripline.llm.stirling import log_large_stirling, log_stirling

SHORT_CHAIN = {"burn_in": 1, "samples": 2}


class ReferenceRestaurant:
    """Reference Chinese restaurant process that adds and removes one customer at a time."""

    def __init__(self, params, parent, rng, vocab_size):
        (self.discount, self.strength), self.parent, self.chance, self.dishes = (
            params,
            parent,
            rng,
            vocab_size,
        )
        self.tables = defaultdict(list)

    def _weights(self, token):
        base_prob = self.parent.probability(token) if self.parent else 1 / self.dishes
        new_table_weight = (
            self.strength + self.discount * sum(map(len, self.tables.values()))
        ) * base_prob
        return [size - self.discount for size in self.tables[token]] + [
            new_table_weight
        ]

    def probability(self, token):
        return sum(self._weights(token)) / (
            self.strength + sum(map(sum, self.tables.values()))
        )

    def seat(self, token):
        tables = self.tables[token]
        (table,) = self.chance.choices(range(len(tables) + 1), self._weights(token))
        if table == len(tables):
            tables.append(0)
            if self.parent:
                self.parent.seat(token)
        tables[table] += 1

    def unseat(self, token):
        tables = self.tables[token]
        (table,) = self.chance.choices(range(len(tables)), tables)
        tables[table] -= 1
        if not tables[table]:
            del tables[table]
            if self.parent:
                self.parent.unseat(token)


def reference_scores(training_texts, eval_texts, settings, sweeps=600):
    def get_bigrams(text):
        return list(itertools.pairwise([None, *text.split(), None]))

    rng = random.Random(0)
    training_bigrams = [
        bigram for text in training_texts for bigram in get_bigrams(text)
    ]
    parent = ReferenceRestaurant(
        settings.parent, None, rng, len({token for _, token in training_bigrams}) + 1
    )
    contexts = defaultdict(
        lambda: ReferenceRestaurant(settings.contexts, parent, rng, None)
    )
    mean_probs = Counter()
    for sweep in range(-20, sweeps):
        for context, token in training_bigrams:
            if sweep > -20:
                contexts[context].unseat(token)
            contexts[context].seat(token)
        for context, token in (
            {bigram for text in eval_texts for bigram in get_bigrams(text)}
            if sweep >= 0
            else ()
        ):
            mean_probs[context, token] += contexts[context].probability(token) / sweeps
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in get_bigrams(text))
        for text in eval_texts
    ]


def test_stirling_numbers_for_three_customers():
    assert np.exp(log_stirling(0.5, 3)[3]) == pytest.approx([0, 0.5 * 1.5, 3 * 0.5, 1])


@pytest.mark.parametrize("discount", [0.1, 0.7, 0.85, 0.95])
def test_large_stirling_numbers_satisfy_recurrence(discount):
    def compute_log_stirling(customers, tables):
        return log_large_stirling(discount, np.full(len(tables), customers), tables)

    assert compute_log_stirling(1500, np.arange(1, 1501)) == pytest.approx(
        log_stirling(discount, 1500)[1500, 1:], abs=1e-9
    )
    for customers in (10**6, 10**9):
        tables = np.geomspace(2, customers, 50).astype(np.int64)
        existing_table_term = compute_log_stirling(customers, tables) + np.log(
            customers - discount * tables
        )
        expected = np.logaddexp(
            compute_log_stirling(customers, tables - 1), existing_table_term
        )
        assert compute_log_stirling(customers + 1, tables) == pytest.approx(
            expected, abs=customers * 1e-13
        )


@pytest.mark.parametrize("customers", [2, 7, 129, 1024, 1025, 2500])
@pytest.mark.parametrize("pull", [0.01, 0.8, 4.0, 60.0, 5000.0])
def test_sampled_table_counts_match_exact_distribution(customers, pull):
    params = PitmanYorParams(0.85, 1.0)
    num_samples = 4000 if customers <= 1024 else 1500
    tables = params.draw_tables(
        np.full(num_samples, customers),
        np.full(num_samples, pull),
        log_stirling(0.85),
        np.random.default_rng(1),
    )
    logits = log_stirling(0.85, customers)[customers] + np.arange(
        customers + 1
    ) * math.log(pull)
    exact_pmf = np.exp(logits - np.logaddexp.reduce(logits))
    empirical_pmf = np.bincount(tables, minlength=customers + 1) / num_samples
    assert np.abs(np.cumsum(empirical_pmf - exact_pmf)).max() < 1.7 / math.sqrt(
        num_samples
    )


def test_scores_match_sequential_gibbs_sampler(spark):
    rng = random.Random(2)
    words = "a b c d e f g h i j k l".split()
    training_texts = [
        " ".join(rng.choices(words, [2**-n for n in range(12)], k=20))
        for _ in range(30)
    ]
    eval_texts = [*training_texts[:3], "a b a a c a b d a a", "l k j never i h g", ""]
    settings = PitmanYorSettings(burn_in=7, samples=8)
    docs = documents(
        spark,
        [
            *enumerate(training_texts),
            *((100 + n, text) for n, text in enumerate(eval_texts)),
        ],
    )
    scored_rows = (
        score_documents(docs, col("doc_id") < 100, settings)
        .where("held_out")
        .orderBy("doc_id")
        .collect()
    )
    # At this chain length, scores of low-probability texts vary by about 1.4% across seeds.
    assert [row.score for row in scored_rows] == pytest.approx(
        reference_scores(training_texts, eval_texts, settings), rel=0.04
    )


def test_counts_and_baseline_match_reference_including_rare_words(spark):
    rows = [(n, generate_text(n, n).title()) for n in range(40)] + make_edge_case_rows()
    tokenized_docs = [(row[0], [*words_of(row[1], lower=True), None]) for row in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id is not None and doc_id % 3
        for token in tokens
    )
    total = counts.total()
    scored_df = score_documents(
        documents(spark, rows),
        col("doc_id") % 3 != 0,
        PitmanYorSettings(common_words=50, **SHORT_CHAIN),
    )
    expected = [
        (
            doc_id,
            not (doc_id or 0) % 3,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    assert_rows(scored_df.drop("score", "perplexity"), expected)


@pytest.mark.parametrize("common_words", [0, 3, 100])
def test_text_probabilities_sum_to_one(spark, common_words):
    """Texts of up to five words, over the vocabulary plus one unknown word, must cover nearly all probability mass."""
    training_rows = [
        (n, text, "train")
        for n, text in enumerate([""] * 400 + ["a"] * 30 + ["a b", "b", "c"] * 3)
    ]
    texts, longest_texts = [""], [""]
    for _ in range(5):
        longest_texts = [
            f"{text} {word}"
            for text in longest_texts
            for word in ("a", "b", "c", "unknown")
        ]
        texts += longest_texts
    docs = documents(
        spark,
        training_rows + [(1000 + n, text, "test") for n, text in enumerate(texts)],
    )
    scored_df = score_documents(
        docs,
        col("lang") == "train",
        PitmanYorSettings(common_words=common_words, **SHORT_CHAIN),
    )
    assert scored_df.where("held_out").agg(expr("sum(pow(10, score))")).first()[
        0
    ] == pytest.approx(1, abs=1e-4)


def test_scores_depend_on_word_order_and_are_deterministic(spark):
    phrases = [generate_text(n, 6) for n in range(20)]
    rows = [
        (n, " ".join(phrases[(n * step) % 20] for step in range(1, 9)))
        for n in range(100)
    ]
    rows += [(-1, phrases[3]), (-2, " ".join(reversed(phrases[3].split())))]
    docs = documents(spark, rows)
    settings = PitmanYorSettings(**SHORT_CHAIN)
    scored_df = score_documents(docs, col("doc_id") >= 0, settings)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[-1] > scores[-2] + 2
    assert_rows(
        score_documents(docs.repartition(5), col("doc_id") >= 0, settings),
        collect_sorted_rows(scored_df),
    )


def test_broadcast_vocabulary_size_does_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "_BUCKET_WORDS", 100, raising=False)
    monkeypatch.setattr(pitman_yor, "_SHARD_TOKENS", 1000)
    rows = [
        (n, generate_text(n % 50, 60) + " seldom heard" * (n < 3)) for n in range(80)
    ]
    docs = documents(
        spark,
        [
            *rows,
            (-1, "seldom heard"),
            (-2, "heard seldom"),
            (-3, generate_text(99, 60)),
        ],
    )
    partial_broadcast_df, full_broadcast_df = (
        score_documents(
            docs,
            col("doc_id") >= 0,
            PitmanYorSettings(common_words=common_words, **SHORT_CHAIN),
        )
        for common_words in (20, 1 << 19)
    )
    assert_rows(partial_broadcast_df, collect_sorted_rows(full_broadcast_df))
    scores = dict(partial_broadcast_df.select("doc_id", "score").collect())
    assert scores[-1] > scores[-2] + 1


def test_handles_empty_training_set_and_empty_input(spark):
    settings = PitmanYorSettings(burn_in=0, samples=1)
    untrained_df = score_documents(
        documents(spark, [(1, "two words")]), lit(False), settings
    )
    assert_rows(untrained_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert score_documents(documents(spark, []), lit(True), settings).collect() == []


def test_model_outperforms_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = language_model_scores(spark, medium_dir).where("held_out")
    assert held_out_df.selectExpr("avg(int(score > base_score))").first()[0] > 0.9

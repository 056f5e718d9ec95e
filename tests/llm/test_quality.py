"""Test quality metrics against a pure-Python reference and check host-level filtering."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words_of
from tripline.llm.quality import fit_prior, judge_documents
from tripline.operators.frames import create_local_df

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_including_edge_cases(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "é\n",
        "\n",
        " \n",
        "#",
        "A\t",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=3 * n))) for n in range(80)
    ] + make_edge_case_rows()
    assert_rows(
        judge_documents(documents(spark, rows)).select(*METRIC_COLUMNS),
        [reference_metrics(*row[:2]) for row in rows],
    )


def test_reports_failed_rules_by_name(spark):
    failed_rules_by_text = {
        generate_text(1, 20): [],
        generate_text(1, 19): ["too_short"],
        f"{generate_text(2, 15, 'bb')} {generate_text(3, 70)} {generate_text(2, 15, 'bb')}": [],
        f"{generate_text(2, 15, 'bb')} {generate_text(3, 69)} {generate_text(2, 15, 'bb')}": [
            "repetitive"
        ],
        generate_text(4, 40).replace(" ", " | "): ["symbols"],
        generate_text(5, 60) + "\nmenu" * 5: ["duplicate_lines"],
        " ".join("abcdefghijklmnopqrstuvwxyz"): ["word_length"],
    }
    result_df = judge_documents(
        documents(spark, enumerate(failed_rules_by_text))
    ).select("doc_id", "failed_rules", "kept")
    assert_rows(
        result_df,
        [
            (n, failed_rules, not failed_rules)
            for n, failed_rules in enumerate(failed_rules_by_text.values())
        ],
    )


def test_host_filter_drops_low_quality_hosts_but_tolerates_small_samples(spark):
    host_stats = {f"usual{n}": (40, 2 + n % 5) for n in range(20)} | {
        "farm": (60, 55),
        "unlucky": (3, 2),
        None: (30, 29),
    }
    rows = [
        (n, "too short" if n < failures else generate_text(n, 30), None, host)
        for host, (size, failures) in host_stats.items()
        for n in range(size)
    ]
    passing_df = judge_documents(documents(spark, rows)).where(
        "array_size(failed_rules) = 0"
    )
    assert_rows(passing_df.where("NOT kept").select("host"), [("farm",)] * 5)
    assert 0.1 < passing_df.where("host = 'unlucky'").first().host_failure_rate < 0.5


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    host_stats = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, len(sizes))).tolist()
    )
    assert fit_prior(
        create_local_df(spark, host_stats, "documents long, failures long")
    ) == pytest.approx((3, 12), rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert judge_documents(documents(spark, [])).collect() == []

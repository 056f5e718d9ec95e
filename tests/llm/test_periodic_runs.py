"""Test longest common extensions (LCE) and periodic runs against brute-force word comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words_of
from tripline.llm import periodic_runs
from tripline.llm.arrays import counts_to_offsets
from tripline.llm.extensions import (
    DIFFERENCE_COVER,
    PERIOD,
    LongestCommonExtensionIndex,
)
from tripline.llm.periodic_runs import (
    RunThresholds,
    collapse_runs,
    enumerate_runs,
    find_runs,
    most_repeated_run,
)

# Repeat subsequences recursively to generate nested, overlapping and adjacent runs.
REPETITIVE_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 12)), max_size=3).map(
        lambda parts: [
            symbol for pattern, repeats in parts for symbol in pattern * repeats
        ][:400]
    ),
    max_leaves=6,
)


def reference_runs(words, thresholds=RunThresholds()):
    """Return (start, length, period) for every run by checking each period at each position."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // thresholds.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(
            thresholds.min_words, thresholds.min_repeats * period
        )
        for start, length in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            run_words = words[start : start + length]
            if not any(
                run_words[shift:] == run_words[:-shift] for shift in range(1, period)
            ):
                runs.append((start, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse_runs(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def fibonacci_word(length):
    previous, current = ["a"], ["a", "b"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None)
@given(REPETITIVE_SEQUENCES)
def test_lce_matches_dynamic_programming_for_all_pairs(symbols):
    size = len(symbols)
    array = np.array(symbols, np.int32)
    lce_table = np.zeros((size + 1, size + 1), np.int64)
    for pos in reversed(range(size)):
        lce_table[pos, :size] = (array == array[pos]) * (lce_table[pos + 1, 1:] + 1)
    left, right = np.nonzero(~np.eye(size, dtype=bool))
    assert (
        LongestCommonExtensionIndex(array).lengths(left, right)
        == lce_table[left, right]
    ).all()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(REPETITIVE_SEQUENCES, min_size=1, max_size=4),
    st.sampled_from([RunThresholds(), RunThresholds(1, 2), RunThresholds(7, 4)]),
)
def test_runs_match_brute_force_and_respect_text_boundaries(texts, thresholds):
    offsets = counts_to_offsets(np.array(list(map(len, texts))))
    actual = enumerate_runs(
        np.array(list(itertools.chain(*texts)), np.int32), offsets, thresholds
    )
    assert actual.T.tolist() == [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in reference_runs(text, thresholds)
    ]


def test_probe_batch_size_does_not_affect_results(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PROBES_AT_ONCE", 50)
    words = fibonacci_word(3000)
    starts, stops, periods = enumerate_runs(
        np.array(list(map(ord, words))), np.array([0, 3000]), RunThresholds()
    )
    assert list(zip(starts, stops - starts, periods)) == reference_runs(words)


def test_find_runs_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [
        " ".join(fibonacci_word(700)),
        "a " * 23,
        "a " * 24,
        "A a " * 12,
        "é x\x00 " * 30,
    ]
    for seed in range(40):
        repeated_text = (
            f"{generate_text(-seed, rng.choice([1, 2, 8, 9, 40, 100]))}\r\n"
            * rng.randint(2, 13)
        )
        texts.append(
            f"{generate_text(seed, rng.randint(0, 70))}\t{repeated_text}{generate_text(seed + 99, rng.randint(0, 9))}"
        )
    rows = [*enumerate(texts), *(row for row in make_edge_case_rows() if row[0] != 906)]
    expected = []
    for doc_id, text, *_ in rows:
        runs = reference_runs(words := words_of(text))
        expected.append(
            (
                doc_id,
                len(words),
                len(words)
                - len(collapsed_words := reference_collapse_runs(words, runs)),
                runs,
                collapsed_words,
            )
        )
    result_rows = find_runs(documents(spark, rows)).collect()
    actual = [
        (*row[:3], list(map(tuple, row.runs)), words_of(row.text))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_very_long_texts_are_scanned_without_truncation(spark):
    pattern = " ".join(f"w{n}" for n in range(70_000))
    rows = [
        (1, "same " * 300_000),
        (2, f"once {pattern} {pattern} {pattern} w0 end"),
        (3, f"{pattern} {pattern}"),
    ]
    runs_df = find_runs(documents(spark, rows)).selectExpr(
        "doc_id", "inline_outer(runs)"
    )
    assert_rows(
        runs_df, [(1, 0, 300_000, 1), (2, 1, 210_001, 70_000), (3, None, None, None)]
    )


def test_most_repeated_run_returns_first_on_tie(spark):
    rows = [
        (1, "x y " * 24 + "z " * 24),
        (2, "x y " * 24 + "x " + "z " * 25),
        (3, "no run"),
    ]
    top_runs_df = find_runs(documents(spark, rows)).select(
        "doc_id", most_repeated_run("runs").alias("top")
    )
    assert_rows(
        top_runs_df.select("doc_id", "top.*"),
        [(1, 0, 48, 2), (2, 49, 25, 1), (3, None, None, None)],
    )


def test_collapse_runs_preserves_whitespace_columns_and_nulls(spark):
    docs = documents(
        spark,
        [(1, "Title\n\n" + "buy  now\n" * 20 + "\tthe end\n"), (2, None), (3, " ")],
    )
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.columns == docs.columns
    assert_rows(
        collapsed_df.select("doc_id", "text"),
        [(1, "Title\n\nbuy  now\n\tthe end\n"), (2, None), (3, " ")],
    )


def test_find_runs_handles_empty_input_and_does_not_shuffle(spark, capsys):
    assert find_runs(documents(spark, [])).collect() == []
    find_runs(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        RunThresholds(min_repeats=1)

"""Test per-source targets, sampled word counts and curriculum ordering."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words_of
from tripline.llm.mixing import allocate_capped_shares, mix_documents, plan_mix
from tripline.llm.queries import rotating_curriculum


def crossing(sources):
    """Return linear weight schedules: 1 to 0 for the first source and 0 to 1 for the second."""
    return [((0, 1), (1, 0)), ((0, 0), (1, 1))]


def test_redistributes_excess_until_all_shares_are_within_caps():
    shares = allocate_capped_shares(
        100, np.array([5.0, 2, 1, 0]), np.array([20, 50, 1000, 1000])
    )
    assert shares.tolist() == pytest.approx([20, 50, 30, 0])
    assert allocate_capped_shares(
        100, np.array([1.0, 1]), np.array([10, 20])
    ).tolist() == [10, 20]


def test_source_totals_are_within_half_a_document_of_target(spark):
    sizes = {"a": 10, "b": 60, "c": 60, None: 30}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(n, generate_text(n, 10), None, source) for n, source in enumerate(sources)]
    plan = plan_mix(documents(spark, rows), rotating_curriculum).collect()
    # The budget is 2400 words: "a" and null are capped at twice their size, so "b" and "c" split the remaining 1600 at 2:1.
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"a": 200, "b": 3200 / 3, "c": 1600 / 3, None: 600}
    )
    for source, size in sizes.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {10 * size}
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 5
    assert all(
        row.taken == row.size * len(row.positions) <= 2 * row.size for row in plan
    )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    rows = [
        (n, generate_text(n, 5), None, "early" if n < 400 else "late")
        for n in range(800)
    ]
    plan = plan_mix(documents(spark, rows), crossing, budget=1.0).collect()
    late_positions = sorted(
        row.positions[0] / 4000 for row in plan if row.source == "late"
    )
    # With a linearly increasing weight, the fraction of the source consumed is progress squared.
    assert late_positions == pytest.approx(
        np.sqrt((np.arange(400) + 0.5) / 400), abs=0.005
    )


def test_plan_matches_sequential_allocation(spark):
    rows = [(n, generate_text(n, 1 + n % 17), None, f"s{n % 3}") for n in range(150)]
    plan = plan_mix(
        documents(spark, rows), lambda sources: [((0, weight),) for weight in (5, 2, 1)]
    ).collect()
    word_budget = 1.5 * sum(row.size for row in plan)
    for source in ("s0", "s1", "s2"):
        source_rows, allocated = (
            sorted(
                (row for row in plan if row.source == source), key=lambda row: row.key
            ),
            0,
        )
        expected = {row.doc_id: [] for row in source_rows}
        for row in 2 * source_rows:
            if allocated + row.size / 2 < row.target:
                expected[row.doc_id].append(
                    pytest.approx(word_budget * (allocated + row.size / 2) / row.target)
                )
            allocated += row.size
        assert {row.doc_id: row.positions for row in source_rows} == expected


def test_output_is_ordered_by_position_regardless_of_partitioning(spark):
    docs = documents(
        spark, [(n, generate_text(n, 5 + n % 7), None, f"s{n % 2}") for n in range(120)]
    )
    occurrences = sorted(
        (pos, row.doc_id)
        for row in plan_mix(docs, crossing).collect()
        for pos in row.positions
    )
    mixed_df = mix_documents(docs.repartition(7), crossing)
    assert mixed_df.columns == docs.columns
    positions_by_doc = {
        doc_id: [pos for pos, other_id in occurrences if other_id == doc_id]
        for _, doc_id in occurrences
    }
    assert [positions_by_doc[row.doc_id].pop(0) for row in mixed_df.collect()] == [
        pos for pos, _ in occurrences
    ]


def test_hot_key_is_split_across_tasks_without_changing_output(spark):
    rows = [(n, generate_text(n, 5 + n % 7), None, f"s{n % 2}") for n in range(120)] + [
        (7, "again and again", None, "s0")
    ] * 60
    docs = documents(spark, rows)
    split_df = mix_documents(docs, crossing, uses_per_task=8)
    assert "share" in split_df._jdf.queryExecution().optimizedPlan().toString()
    assert split_df.collect() == mix_documents(docs, crossing).collect()


def test_handles_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    plan = plan_mix(docs, rotating_curriculum).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words_of(row[1]))) for row in make_edge_case_rows()
    )
    assert all(row.positions == [] for row in plan if row.size == 0)
    expected_counts = Counter(row.doc_id for row in plan for _ in row.positions)
    assert (
        Counter(
            row.doc_id
            for row in mix_documents(docs, rotating_curriculum)
            .select("doc_id")
            .collect()
        )
        == expected_counts
    )


def test_handles_empty_input_and_empty_text(spark):
    assert mix_documents(documents(spark, []), rotating_curriculum).collect() == []
    (row,) = plan_mix(documents(spark, [(1, "")]), rotating_curriculum).collect()
    assert (row.target, row.taken) == (0, 0)


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weights of 0 or more"):
        plan_mix(documents(spark, [(1, "word")]), lambda sources: [((0, -1),)])

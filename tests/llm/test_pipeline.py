"""End-to-end tests of the five-stage pipeline on a corpus with injected bad records."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tripline.llm.mixing import plan_mix
from tripline.llm.queries import rotating_curriculum
from tripline.operators.frames import create_local_df
from tripline.session import using_settings

LEAKED_TEXT = generate_text(777, 20, "bb")


def write_datasets(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(
        spark, [(1, LEAKED_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(["aa", "bb"] * 50)
    ]
    injected_rows = [
        (200, generate_text(200, 100, "untaught"), None, "s0"),
        (201, clean_rows[4][1], "aa", "s1"),
        (202, replace_random_words(clean_rows[5][1], 1, 1), "bb", "s2"),
        (203, f"{generate_text(203, 60, 'bb')} {LEAKED_TEXT}", "bb", "s3"),
        (204, generate_text(204, 200_000, "bb"), "bb", "s0"),
    ]
    data_dir = write_datasets(
        spark,
        tmp_path_factory.mktemp("corpus"),
        clean_rows + injected_rows + make_edge_case_rows()[:8],
    )
    outputs = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        coalesce_conf = {
            "spark.sql.adaptive.coalescePartitions.enabled": str(
                name != "mixing"
            ).lower()
        }
        with using_settings(spark, coalesce_conf):
            stage(spark, list(outputs.values())[-1], data_dir).write.parquet(
                f"{data_dir}/{name}"
            )
        outputs[name] = spark.read.parquet(f"{data_dir}/{name}")
    return outputs


def ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_filter_stage_removes_only_expected_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["language_id"]) == Counter(
        [200, 900, 901, 902, None]
    )
    assert ids(outputs["language_id"]) - ids(outputs["near_duplicates"]) == Counter(
        [201, 202, 903]
    )
    assert ids(outputs["near_duplicates"]) - ids(outputs["decontamination"]) == Counter(
        [203]
    )


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        docs.dtypes == outputs["input"].dtypes for docs in list(outputs.values())[:-1]
    )


def test_token_output_follows_curriculum_order(outputs):
    plan = plan_mix(outputs["decontamination"], rotating_curriculum).collect()
    occurrences = sorted(
        (position, row.key, row.doc_id) for row in plan for position in row.positions
    )
    assert [
        row.doc_id for row in outputs["token_output"].orderBy("start").collect()
    ] == [occurrence[2] for occurrence in occurrences]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_datasets(spark, tmp_path, [])).collect() == []
    )

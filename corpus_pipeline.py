"""Five-stage pipeline that turns raw documents into training-ready token files.

Each stage takes the Spark session, the previous stage's output, and the dataset directory.
All stages except the last preserve the input schema. See the operator each stage calls for
how it handles nulls, empty text, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.llm.decontamination import drop_contaminated
from tripline.llm.jaccard_join import drop_near_duplicates
from tripline.llm.mixing import mix_documents
from tripline.llm.queries import (
    END_TOKEN_ID,
    TOKENIZER,
    train_language_model,
    rotating_curriculum,
)
from tripline.llm.token_files import TokenStore, file_order_columns
from tripline.llm.tokenizing import get_tokenizer_path
from tripline.session import new_scratch_dir
from tripline.sources.datasets import read_dataset


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages learned from the ``lang`` labels."""
    return train_language_model(docs).keep_accepted(docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet per-source targets, and sort them into training order."""
    return mix_documents(docs, rotating_curriculum)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write documents as packed token IDs in file order, and return each document's location and checksum."""
    return TokenStore.write(
        docs,
        new_scratch_dir(spark),
        get_tokenizer_path(TOKENIZER),
        END_TOKEN_ID,
        file_order_columns(),
    ).checksums()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    scratch_dir = new_scratch_dir(spark)
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

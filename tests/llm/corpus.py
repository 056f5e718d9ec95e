"""Synthetic test documents, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripline.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Syllables for three synthetic languages, plus a fourth that is never used for training.
SYLLABLES = {
    "aa": ("ka", "ri", "to", "mu", "ne", "sa", "lo", "pi"),
    "bb": ("sch", "ein", "ung", "ber", "keit", "ö", "ach", "zu"),
    "cc": ("да", "не", "ст", "ов", "ли", "ка", "ро", "ми"),
    "untaught": ("qx", "wy", "jv", "fh", "gg", "xw", "yq", "vj"),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "size",
    "score",
    "host",
    "kept",
    "start",
    "count",
    "group",
    "document",
    "position",
    "text_key",
    "n_words",
    "class_id",
    "language",
    "learned",
    "rule",
    "path",
    "shard",
    "sketch",
    "at",
    "line",
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate a single line of ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def words_of(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = False
) -> list[str]:
    """Tokenize text into words with a regular expression, optionally lowercasing ASCII letters first."""
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def make_edge_case_rows() -> list[tuple]:
    """Return document rows covering nulls in each column, empty and very long text, and duplicate IDs and rows."""
    duplicate_row = (903, generate_text(903, 60), "aa", "web")
    return [
        (900, None, "aa", "web"),
        (901, "", None, None),
        (902, " \n\t\r\n ", "aa", "web"),
        duplicate_row,
        duplicate_row,
        (903, generate_text(904, 30), "aa", None),
        (None, generate_text(905, 40), "aa", "web"),
        (None, None, None, None),
        (906, generate_text(906, 200_000), "aa", "books"),
        (907, "x" * 70_000, None, "books"),
        (
            908,
            "Ünï\u00a0CODE \x00 nul\x0bvertical\u2028tab 😀 <b>#1</b>\r\nit's\r\nit's\r\n",
            None,
            "\U0001f600",
        ),
        (909, "12345 !!! ???", "aa", "\uffff"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.selectExpr(
        "*",
        *(
            f"'theirs' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition documents DataFrame with conflicting columns, padding short rows with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)
    )

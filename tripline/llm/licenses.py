"""License detection using a paragraph classifier and template matching.

A multinomial logistic regression over unigrams and bigrams scores each paragraph for every license
family and for "unknown". It is trained on real notices and as many hard negatives that mention a license
without granting it, so a license name alone is not enough. A predicted family is reported only if the
paragraph also contains most of the bigrams of one of its templates, which filters out high-confidence
false positives.

The model is fitted once, in memory, on a bounded training set. Scanning uses only built-in DataFrame
functions: n-grams are joined with the weights and summed, so no Python runs on the executors.
A regex prefilter first drops paragraphs that cannot match any template.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract_all,
    split,
    struct,
    transform,
    zip_with,
)

from tripline.llm import license_notices as notices
from tripline.llm.license_notices import PROPRIETARY, UNKNOWN
from tripline.llm.literals import create_literal_df
from tripline.operators.frames import checkpoint

MAX_EXAMPLES = 20_000
MAX_FEATURES = 50_000
# Sentinel n-gram added to every paragraph; its weights are the intercepts.
_INTERCEPT = ""
_DESCENT_STEPS = 200
_L2_PENALTY = 5e-5
# Matches a line without words, or a newline that follows the end of a sentence. Other newlines count as line wraps.
PARAGRAPH_BREAK = r"\n(?:(?:[^\p{L}\p{N}\n]*+\n)++|(?<=[.!?]\n|[.!?][\r ]\n))"
_WORD_PATTERN = r"\p{L}++|\p{N}++"
_LINE_BOUNDARY_PATTERNS = {
    "^": rf"(?m)^[^\p{{L}}\p{{N}}\n]*+({_WORD_PATTERN})",
    "$": rf"(?m)({_WORD_PATTERN})(?=[^\p{{L}}\p{{N}}\n]*+$)|{_WORD_PATTERN}",
}


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(rf"{_WORD_PATTERN}|\?"), 0)


def _extract_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, array_size(words))
    return array_compact(
        zip_with(
            words, next_words, lambda first, second: concat(first, lit(" "), second)
        )
    )


def _extract_ngrams(text: Column) -> Column:
    """Return the distinct lowercase unigrams, bigrams, and tagged words at the start or end of a line."""

    def extract_boundary_words(anchor: str) -> Column:
        matches = array_remove(
            regexp_extract_all(lower(text), lit(_LINE_BOUNDARY_PATTERNS[anchor]), 1), ""
        )
        return transform(matches, lambda word: concat(lit(anchor), word))

    ngrams = transform(
        array(_tokenize(text)), lambda words: concat(words, _extract_bigrams(words))
    )[0]
    return array_distinct(
        concat(ngrams, *map(extract_boundary_words, _LINE_BOUNDARY_PATTERNS))
    )


def _select_template_ngrams(ngrams: Sequence[str]) -> list[str]:
    """Return the n-grams used for matching: a template's bigrams, or its unigram if it has only one word."""
    return [ngram for ngram in ngrams if " " in ngram] or list(ngrams[:1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _TrainingMatrix:
    """A sparse feature matrix of examples by n-grams, with a class label for each example."""

    def __init__(
        self, features: Sequence[Sequence[int]], labels: Sequence[int]
    ) -> None:
        row_lengths = [len(row) for row in features]
        self.starts = np.cumsum(row_lengths) - row_lengths
        self.columns = np.concatenate(features)
        column_order = np.argsort(self.columns, kind="stable")
        self.used, self.column_starts = np.unique(
            self.columns[column_order], return_index=True
        )
        self.rows_by_column = np.repeat(np.arange(len(row_lengths)), row_lengths)[
            column_order
        ]
        self.truth = np.arange(len(row_lengths)), np.array(labels)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights.take(self.columns, axis=0), self.starts)

    def fit(self, shape: tuple[int, int]) -> np.ndarray:
        """Minimize the L2-regularized log loss using gradient descent with momentum."""
        weights, velocity, gradient = np.zeros((3, *shape), np.float32)
        for _ in range(_DESCENT_STEPS):
            errors = _softmax(self.logits(weights))
            errors[self.truth] -= 1
            gradient[self.used] = np.add.reduceat(
                errors.take(self.rows_by_column, axis=0), self.column_starts
            )
            velocity = 0.95 * velocity - 2 * (
                gradient / len(errors) + _L2_PENALTY * weights
            )
            weights += velocity
        return weights


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated n-gram weights per license family, plus the templates as (family, n-grams) pairs."""

    families: list[str]
    weights: dict[str, list[float]]
    templates: list[tuple[str, list[str]]]


def fit_licenses(
    spark: SparkSession,
    examples: Sequence[tuple[str, str]] | None = None,
    templates: Sequence[tuple[str, str]] | None = None,
) -> LicenseModel:
    """Fit the classifier on at most ``MAX_EXAMPLES`` (family, text) pairs, defaulting to the built-in examples.

    One fifth of the examples is first held out to calibrate the probabilities, including that of
    "unknown", by temperature scaling. The final weights are fitted on all examples.
    """
    examples, templates = (
        examples or notices.build_training_examples(),
        templates or notices.templates(),
    )
    if not 5 <= len(examples) <= MAX_EXAMPLES:
        raise ValueError(f"between 5 and {MAX_EXAMPLES} examples are needed")
    texts_df = create_literal_df(
        spark, [*examples, *templates], "family string, text string"
    )
    rows = [
        tuple(row)
        for row in texts_df.select(
            "family", _extract_ngrams(coalesce("text", lit("")))
        ).collect()
    ]
    families = sorted({family for family, _ in rows} | {UNKNOWN})
    vocabulary = {
        ngram: index
        for index, ngram in enumerate(
            sorted({_INTERCEPT}.union(*(ngrams for _, ngrams in rows)))
        )
    }
    if len(vocabulary) > MAX_FEATURES:
        raise ValueError(f"the examples have more than {MAX_FEATURES} n-grams")

    def build_matrix(labeled_rows: Sequence[tuple[str, list[str]]]) -> _TrainingMatrix:
        features = [
            [vocabulary[ngram] for ngram in (_INTERCEPT, *ngrams)]
            for _, ngrams in labeled_rows
        ]
        return _TrainingMatrix(
            features, [families.index(family) for family, _ in labeled_rows]
        )

    shape = (len(vocabulary), len(families))
    training_rows = rows[: len(examples)]
    shuffled = [
        training_rows[index]
        for index in np.random.default_rng(0).permutation(len(training_rows))
    ]
    holdout = build_matrix(shuffled[::5])
    logits = holdout.logits(
        build_matrix([row for index, row in enumerate(shuffled) if index % 5]).fit(
            shape
        )
    )
    temperature = max(
        np.geomspace(0.5, 4, 13),
        key=lambda t: np.log(_softmax(logits / t)[holdout.truth]).sum(),
    )
    weights = build_matrix(training_rows).fit(shape).astype(float) / temperature
    template_ngrams = [
        (family, _select_template_ngrams(ngrams))
        for family, ngrams in rows[len(examples) :]
        if ngrams
    ]
    return LicenseModel(
        families, dict(zip(vocabulary, weights.round(5).tolist())), template_ngrams
    )


def _build_prefilter_pattern(model: LicenseModel, min_similarity: float) -> str:
    """Build a regex that matches every lowercase paragraph that reaches ``min_similarity`` for any template.

    A paragraph missing at most ``k`` of a template's n-grams must contain one of any ``k + 1`` of them.
    The longest n-grams are used because they are the most selective.
    """
    filter_ngrams = set()
    for _, ngrams in model.templates:
        min_matches = math.ceil(round(min_similarity * len(ngrams), 9))
        if min_matches <= 0:
            return ""
        filter_ngrams.update(
            sorted(ngrams, key=lambda ngram: (-len(ngram), ngram))[
                : len(ngrams) - min_matches + 1
            ]
        )
    suffixes_by_char: dict[str, list[str]] = {}
    for filter_ngram in sorted(filter_ngrams):
        suffixes_by_char.setdefault(filter_ngram[0], []).append(
            filter_ngram[1:].replace(" ", r"[^\p{L}\p{N}]*+")
        )
    # Group alternatives by first character and never start a match mid-word, to keep the search fast.
    branches = "|".join(
        f"{first_char}(?:{'|'.join(suffixes)})"
        for first_char, suffixes in suffixes_by_char.items()
    )
    return f"(?=[{''.join(suffixes_by_char)}])(?<![a-z](?=[a-z]))(?:{branches})"


def _classify(paragraphs_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the ``probability`` of each family that outscores "unknown", with the paragraph's ``known`` n-grams."""
    weights_df = create_literal_df(
        paragraphs_df.sparkSession,
        model.weights.items(),
        "gram string, weights array<double>",
    )
    logits = array(
        *(F.sum(col("weights")[index]) for index in range(len(model.families)))
    )
    ngrams = array_append(_extract_ngrams(col("text")), _INTERCEPT)
    return (
        paragraphs_df.select("row", "paragraph", explode(ngrams).alias("gram"))
        .join(broadcast(weights_df), "gram")
        .groupBy("row", "paragraph")
        .agg(logits.alias("logits"), collect_list("gram").alias("known"))
        .withColumn(
            "odds", expr("transform(logits, logit -> exp(logit - array_max(logits)))")
        )
        .withColumn("total", expr("aggregate(odds, 0D, (total, each) -> total + each)"))
        .withColumn("against", col("odds")[model.families.index(UNKNOWN)])
        .select("*", explode(map_from_arrays(lit(model.families), "odds")))
        .where("value > against")
        .selectExpr(
            "row", "paragraph", "known", "key AS family", "value / total AS probability"
        )
    )


def _build_template_df(spark: SparkSession, model: LicenseModel) -> DataFrame:
    """Return each template with its ``longer`` supersets from other families, which suppress it when fully matched."""
    rows = [
        (
            family,
            ngrams,
            [
                other_ngrams
                for other_family, other_ngrams in model.templates
                if other_family != family and set(ngrams) < set(other_ngrams)
            ],
        )
        for family, ngrams in model.templates
    ]
    return create_literal_df(
        spark, rows, "family string, grams array<string>, longer array<array<string>>"
    )


def scan_licenses(
    docs_df: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.3,
    min_similarity: float = 0.8,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Detect the licenses declared in any paragraph of each document.

    Returns ``doc_id``, the primary ``license`` or "unknown", all ``licenses`` sorted by name, and
    ``findings``: the zero-based ``paragraph`` index, the ``family``, its ``probability`` and the
    ``similarity``, which is the fraction of the closest template's bigrams found in the paragraph.
    The primary license has the highest sum of probabilities, each divided by its paragraph's one-based position,
    because a license names itself before it mentions others. Any grant takes precedence over a proprietary notice.

    Null or empty text has no licenses. Text is never truncated. Ties between families are broken
    by name. Duplicate rows get identical results, and empty input produces empty output.
    """
    prefilter_pattern = _build_prefilter_pattern(model, min_similarity)
    indexed_paragraphs = transform(
        split(lower("text"), paragraph_break),
        lambda text, index: struct(index.alias("paragraph"), text.alias("text")),
    )
    candidates = F.filter(
        indexed_paragraphs, lambda paragraph: paragraph["text"].rlike(prefilter_pattern)
    )
    candidates_df = checkpoint(
        docs_df.select(
            "doc_id",
            candidates.alias("cued"),
            monotonically_increasing_id().alias("row"),
        )
    )
    findings_df = (
        _classify(candidates_df.select("row", inline("cued")), model)
        .where(col("probability") >= min_probability)
        .join(broadcast(_build_template_df(docs_df.sparkSession, model)), "family")
        .where(
            "NOT exists(longer, other -> array_size(array_except(other, known)) = 0)"
        )
        .groupBy("row", "paragraph", "family", "probability")
        .agg(
            expr(
                "max(array_size(array_intersect(grams, known)) / array_size(grams)) AS similarity"
            )
        )
        .where(col("similarity") >= min_similarity)
        .groupBy("row", "family")
        .agg(
            expr("round(sum(probability / (paragraph + 1)), 9) AS evidence"),
            expr(
                "collect_list(struct(paragraph, family, probability, similarity)) AS findings"
            ),
        )
        .groupBy("row")
        .agg(
            expr(
                f"min_by(family, struct(family = '{PROPRIETARY}', -evidence, family)) AS license"
            ),
            expr("sort_array(collect_list(family)) AS licenses"),
            expr("sort_array(flatten(collect_list(findings))) AS findings"),
        )
    )
    return (
        candidates_df.drop("cued")
        .join(findings_df, "row", "left")
        .select(
            "doc_id",
            coalesce("license", lit(UNKNOWN)).alias("license"),
            coalesce("licenses", array()).alias("licenses"),
            coalesce("findings", array()).alias("findings"),
        )
    )

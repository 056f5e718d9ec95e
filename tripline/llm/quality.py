"""Rule-based document quality checks and host-level blocking.

If most of a host's documents fail the rules, even those that pass are likely to be low quality.
Small samples are unreliable, though, so each host's failure rate is shrunk towards the mean across
hosts using a beta prior fitted to the hosts themselves (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, expr, lit, when

from tripline.llm.arrays import (
    span_mask,
    distinct,
    mix64,
    offsets_to_row_indices,
    row_sums,
    to_struct,
)
from tripline.llm.texts import (
    NON_SPACE_TABLE,
    WORD_PATTERN,
    Words,
    build_byte_class_table,
    text_udf,
)
from tripline.operators.frames import checkpoint
from tripline.operators.joins import lookup_join

REPEAT_WINDOW = 8
# Failure conditions, as SQL predicates over a document's metrics.
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
_SYMBOLS = build_byte_class_table(r"[#*$%&|<>]")
_CONTINUATION_BYTES = build_byte_class_table(r"[\x80-\xBF]")
_PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


class BetaPrior(NamedTuple):
    """Failure and pass pseudo-counts added to each host's observed counts."""

    failures: float
    passes: float


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts.cast(pa.binary()), b"\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    first_indices, _ = distinct(text_indices << 32 | line_ids)
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        text_indices[first_indices], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by ``REPEAT_WINDOW``-word n-grams that repeat within that text."""
    starts, offsets = words.runs(REPEAT_WINDOW)
    _, ngram_ids = distinct(
        words.span_hashes(starts, starts + REPEAT_WINDOW)
        + mix64(offsets_to_row_indices(offsets).astype(np.uint64))
    )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return row_sums(
        span_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.hashes)),
        words.offsets,
    )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    return to_struct(
        n_words=np.diff(words.offsets),
        word_chars=row_sums(
            words.matching(NON_SPACE_TABLE) & ~words.matching(_CONTINUATION_BYTES),
            words.text_bounds,
        ),
        n_symbols=row_sums(words.matching(_SYMBOLS), words.text_bounds),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host failure rates (``failures / documents``) by the method of moments.

    Hosts are weighted equally so that a large host cannot dominate the fit. The prior's strength
    is estimated from overdispersion: the variance in rates beyond what sampling noise explains.
    """
    mean, variance, mean_inverse_size = host_stats.selectExpr(
        "avg(failures / documents)",
        "var_pop(failures / documents)",
        "avg(1 / documents)",
    ).first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    bernoulli_var = mean * (1 - mean)
    correlation = (
        (variance / bernoulli_var - mean_inverse_size) / (1 - mean_inverse_size)
        if bernoulli_var > 0 and mean_inverse_size < 1
        else 0.0
    )
    strength = float(np.clip(1 / max(correlation, 1e-9) - 1, *_PRIOR_STRENGTH_RANGE))
    return BetaPrior(mean * strength, (1 - mean) * strength)


def judge_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.6,
) -> DataFrame:
    """Compute quality metrics, apply the rules, and join each host's failure rate back to its documents.

    Returns ``doc_id``, ``host``, the metrics, ``failed_rules``, the smoothed
    ``host_failure_rate``, ``host_blocked`` (that rate exceeds ``max_host_rate``) and ``kept``
    (the document passed every rule and its host is not blocked).

    Null text has no words and fails as too short. Documents with a null host are evaluated on the
    rules alone. Duplicate rows each count towards their host's rate. Texts are never truncated.
    Empty input gives empty output.
    """
    failure_labels = [when(expr(condition), name) for name, condition in rules.items()]
    host = col(host) if isinstance(host, str) else host
    doc_metrics = checkpoint(
        docs.select(
            "doc_id",
            host.alias("host"),
            text_udf(_compute_metrics, _METRICS_SCHEMA)("text").alias("measures"),
        )
        .select("doc_id", "host", "measures.*")
        .withColumn(
            "failed_rules", array_compact(array(*failure_labels)).cast("array<string>")
        )
    )
    host_stats = checkpoint(
        doc_metrics.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            expr("count(*) AS documents"),
            expr("count_if(array_size(failed_rules) > 0) AS failures"),
        )
    )
    prior = fit_prior(host_stats)
    smoothed_rate = (col("failures") + prior.failures) / (col("documents") + sum(prior))
    return (
        lookup_join(
            doc_metrics,
            host_stats.select("host", smoothed_rate.alias("host_failure_rate")),
            ["host"],
        )
        .withColumn(
            "host_blocked",
            coalesce(col("host_failure_rate") > max_host_rate, lit(False)),
        )
        .withColumn("kept", expr("array_size(failed_rules) = 0 AND NOT host_blocked"))
    )

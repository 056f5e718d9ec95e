"""Language identification with one interpolated Kneser-Ney character model per language.

Each text is assigned the language with the lowest per-character cross-entropy. The prediction is
rejected if that value exceeds the language's median by more than a margin calibrated on held-out
texts, which filters out unknown languages and noise.

Input is lowercased, and each run of ASCII non-letters is collapsed to a single space.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tripline.llm.arrays import (
    distinct,
    from_blobs,
    hash_rows,
    lookup_sorted,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    to_lists,
    to_struct,
)
from tripline.llm.memory import Batches, releasing
from tripline.llm.texts import text_slices, text_udf
from tripline.operators.frames import checkpoint, collect_bounded, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
# All models back off to the same uniform distribution, so unseen characters favour no language.
_ALPHABET_SIZE = 1 << 16
# Below roughly this many characters, sampling noise affects cross-entropy more than content does.
_STABLE_ENTROPY_LENGTH = 300

# Model parameters for one n-gram order: sorted n-gram hashes with their discounted probabilities,
# and sorted context hashes with their backoff weights.
_NgramLevel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CalibrationSettings:
    """Settings for calibrating rejection margins on at most ``texts`` held-out texts per language.

    Each margin targets a rejection rate of ``false_rejections``, with a minimum of ``least_margin_bits``.
    Without that minimum, very homogeneous training data would cause any change of topic to be rejected.
    """

    false_rejections: float = 0.001
    texts: int = 2000
    least_margin_bits: float = 1.0


def _extract_char_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract character n-grams from normalized texts.

    Returns the distinct n-grams as rows of code points, the index of the n-gram ending at each
    character, and the text offsets.
    """
    padded = pc.binary_join_element_wise(
        " " * (order - 1), pc.utf8_lower(texts), " ", ""
    )
    letters = from_blobs(padded)[0].tobytes().translate(_LETTERS_ONLY)
    code_points = np.frombuffer(letters.decode().encode("utf-32-le"), "<u4")
    offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
    keep_mask[concat_ranges(offsets[:-1], np.full(len(texts), order - 1))] = True
    code_points = code_points[keep_mask]
    lengths = row_sums(keep_mask, offsets)

    counts = lengths - (order - 1)
    starts = concat_ranges(counts_to_offsets(lengths)[:-1], counts)
    hashes = np.zeros(max(len(code_points) - order + 1, 0), np.uint64)
    for shift in range(order):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    first_indices, inverse = distinct(hashes[starts])
    return (
        code_points[starts[first_indices, None] + np.arange(order)],
        inverse,
        counts_to_offsets(counts),
    )


def _fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> list[_NgramLevel]:
    """Fit a Kneser-Ney model and return its levels, lowest order first. Lower orders use continuation counts."""
    ngrams = ngrams[counts > 0]
    counts = counts[counts > 0]
    levels = []
    while ngrams.shape[1]:
        n_singletons = (counts == 1).sum()
        n_doubletons = (counts == 2).sum()
        discount = (
            n_singletons / (n_singletons + 2 * n_doubletons)
            if n_singletons and n_doubletons
            else 0.75
        )
        contexts, context_ids = np.unique(
            hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        hashes = hash_rows(ngrams)
        sort_indices = np.argsort(hashes)
        probs = ((counts - discount) / totals[context_ids])[sort_indices]
        weights = discount * np.bincount(context_ids) / totals
        levels.append(
            (
                hashes[sort_indices],
                probs.astype(np.float32),
                contexts,
                weights.astype(np.float32),
            )
        )
        first_indices, suffix_ids = distinct(hash_rows(ngrams[:, 1:]))
        ngrams = ngrams[first_indices, 1:]
        counts = np.bincount(suffix_ids)
    return levels[::-1]


def _cross_entropies(
    texts: pa.Array, order: int, models: list[list[_NgramLevel]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy under each model, in bits per character, and the text lengths."""
    ngrams, inverse, offsets = _extract_char_ngrams(texts, order)
    hashes = [
        (hash_rows(ngrams[:, -n:]), hash_rows(ngrams[:, order - n : -1]))
        for n in range(1, order + 1)
    ]
    bits = np.zeros((len(texts), len(models)))
    for model_index, levels in enumerate(models):
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for (ngram, context), (known_ngrams, probs, contexts, weights) in zip(
            hashes, levels
        ):
            probability = (
                lookup_sorted(known_ngrams, probs, ngram, 0)
                + lookup_sorted(contexts, weights, context, 1) * probability
            )
        bits[:, model_index] = row_sums(
            -np.log2(probability)[inverse], offsets, np.float64
        )
    lengths = np.diff(offsets)
    return bits / lengths.clip(min=1)[:, None], lengths


def _relative_entropy_spread(lengths: np.ndarray) -> np.ndarray:
    """Estimate the spread of cross-entropy at each text length, relative to that of long texts."""
    return np.sqrt(1 + _STABLE_ENTROPY_LENGTH / lengths.clip(min=1))


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    odds = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * lengths[:, None]
        / temperature
    )
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier holding the n-gram model, median cross-entropy and rejection margin of each language."""

    order: int
    languages: list[str]
    models: list[list[_NgramLevel]]
    usual_bits: np.ndarray
    margins: np.ndarray
    temperature: float = 1.0

    def _predict(self, texts: pa.Array) -> pa.Array:
        entropies, lengths = _cross_entropies(texts, self.order, self.models)
        if not self.languages:
            entropies = np.zeros((len(texts), 1))
        best = entropies.argmin(axis=1)
        bits = entropies.min(axis=1)
        scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        rejected = ~scorable
        rejected[scorable] = (bits[scorable] - self.usual_bits[best[scorable]]) > (
            self.margins[best[scorable]] * _relative_entropy_spread(lengths[scorable])
        )
        return to_struct(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(
                np.where(scorable, best, len(self.languages))
            ),
            score=_posteriors(entropies, lengths, self.temperature).max(axis=1)
            * scorable,
            cross_entropy=pa.array(bits, mask=~scorable),
            rejected=rejected,
        )

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct column of ``lang_pred``, its posterior ``score``, ``cross_entropy`` and ``rejected``.

        Null texts and texts without letters are labelled ``und`` with score 0 and rejected, as are all
        texts if the model has no languages. Ties go to the language that sorts first. Texts are never
        truncated.
        """
        return_type = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return text_udf(self._predict, return_type)(make_valid_utf8(text))

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected documents, preserving all columns and duplicate rows.

        Null and empty texts are dropped. Empty input returns an empty DataFrame. Raises ``ValueError``
        if the model has no languages and the input is not empty, since every document would be rejected.
        """
        if not self.languages and not docs.isEmpty():
            raise ValueError(
                "no language was learned, since no training row had both a lang and a letter"
            )
        predictions = docs.select(
            struct("*").alias("document"), self.predict().alias("language")
        )
        return predictions.where("NOT language.rejected").select("document.*")


def _sample_training_texts(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample about ``sample_bytes`` of distinct, untruncated texts per language, flagging a fifth as ``held_back``."""
    texts = labelled.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string").alias("lang"),
        make_valid_utf8("text").alias("text"),
        (shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)).alias("draw"),
    )
    # Always include the lowest draw so that every language has at least one sampled text.
    rates = texts.groupBy("lang").agg(
        expr(f"greatest({sample_bytes} / sum(octet_length(text)), min(draw))")
    )
    rates = collect_bounded(rates, "languages", MAX_LANGUAGES)
    rates = create_local_df(labelled.sparkSession, rates, "lang string, rate double")
    return checkpoint(
        texts.join(broadcast(rates), "lang")
        .where("draw <= rate")
        .selectExpr("lang", "text", "pmod(hash(text), 5) = 0 AS held_back")
        .distinct()
    )


def _count_ngrams(sample: DataFrame, order: int) -> pa.Table:
    """Count n-grams per language in the full sample (``whole``) and in its training split (``fitted``)."""

    @releasing
    def count_partition_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for rows, texts in text_slices(lang_batch["text"]):
                    ngrams, inverse, offsets = _extract_char_ngrams(texts, order)
                    is_train = np.repeat(
                        ~lang_batch["held_back"][rows].to_numpy(zero_copy_only=False),
                        np.diff(offsets),
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": to_lists(
                                ngrams.ravel().astype(np.int32),
                                order * np.arange(len(ngrams) + 1),
                            ),
                            "whole": np.bincount(inverse, minlength=len(ngrams)),
                            "fitted": np.bincount(
                                inverse[is_train], minlength=len(ngrams)
                            ),
                        }
                    )

    return (
        sample.mapInArrow(
            count_partition_ngrams,
            "lang string, gram array<int>, whole long, fitted long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("whole").alias("whole"), F.sum("fitted").alias("fitted"))
        .toArrow()
    )


def _calibrate(
    model: LanguageModel,
    calibration_models: list[list[_NgramLevel]],
    sample: DataFrame,
    settings: CalibrationSettings,
) -> LanguageModel:
    """Calibrate margins and temperature by scoring held-out texts with models fitted on the training split only."""
    order = model.order
    n_langs = len(calibration_models)

    def score(texts: pa.Array) -> pa.Array:
        entropies, lengths = _cross_entropies(texts, order, calibration_models)
        return to_struct(
            bits=to_lists(entropies.ravel(), n_langs * np.arange(len(texts) + 1)),
            length=lengths,
        )

    scored = (
        sample.where("held_back")
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("lang").orderBy(xxhash64(lit(1), "text"))
            ),
        )
        .where(col("rank") <= settings.texts)
        .select(
            "lang",
            text_udf(score, "bits array<double>, length long")("text").alias("scored"),
        )
        .select("lang", "scored.*")
        .toArrow()
    )
    if not len(scored):
        return model
    labels = pc.index_in(scored["lang"], pa.array(model.languages)).to_numpy()
    entropies = pc.list_flatten(scored["bits"]).to_numpy().reshape(-1, n_langs)
    lengths = scored["length"].to_numpy()
    rows = np.arange(len(scored))

    median_bits = model.usual_bits.copy()
    margins = model.margins.copy()
    for language in np.unique(labels):
        bits = entropies[labels == language, language]
        spread = _relative_entropy_spread(lengths[labels == language])
        median_bits[language] = np.median(bits)
        excess = np.quantile(
            (bits - median_bits[language]) / spread, 1 - settings.false_rejections
        )
        margins[language] = max(excess, settings.least_margin_bits)

    def log_loss(temperature: float) -> float:
        return -np.log(
            _posteriors(entropies, lengths, temperature)[rows, labels] + 1e-6
        ).sum()

    return replace(
        model,
        usual_bits=median_bits,
        margins=margins,
        temperature=min(2.0 ** np.arange(7), key=log_loss),
    )


def fit_languages(
    labelled: DataFrame,
    order: int = 4,
    sample_bytes: int = 4_000_000,
    calibration: CalibrationSettings = CalibrationSettings(),
) -> LanguageModel:
    """Fit a language classifier on the ``text`` and ``lang`` columns, sampling about ``sample_bytes`` per language.

    N-grams are not pruned, so ``sample_bytes`` is the only bound on the model's memory use per task.
    A language with too few texts for a held-out set never rejects a text. Rows with no label or no letters
    are ignored, and texts are deduplicated. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    sample = _sample_training_texts(labelled, sample_bytes)
    counts = _count_ngrams(sample, order)
    languages = sorted(counts["lang"].unique().to_pylist())
    models, calibration_models = [], []
    for language in languages:
        lang_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams = pc.list_flatten(lang_counts["gram"]).to_numpy().reshape(-1, order)
        models.append(_fit_kneser_ney(ngrams, lang_counts["whole"].to_numpy()))
        calibration_models.append(
            _fit_kneser_ney(ngrams, lang_counts["fitted"].to_numpy())
        )
    model = LanguageModel(
        order,
        languages,
        models,
        np.zeros(len(languages)),
        np.full(len(languages), np.inf),
    )
    return _calibrate(model, calibration_models, sample, calibration)

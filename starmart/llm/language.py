"""Language identification that models each text as a mixture of languages.

Each language is a distribution over hashed character n-grams. Texts are split into chunks of a few
words, each assumed to be monolingual. Expectation-maximisation (EM) estimates the mixture weights,
and a language is selected only if it improves the text's log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.packed import (
    LETTER,
    PackedTexts,
    change_mask,
    get_char_classes,
    lower_case,
    offsets,
    offsets_to_group_ids,
)
from starmart.llm.rows import coalesce_empty, temp_column_name
from starmart.llm.workers import iter_block_slices, map_batches, per_text

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BIN_BITS = 17
_SMOOTHING = 0.01
_CHUNK_CHARACTERS = 40
_MAX_EM_STEPS, _EM_TOLERANCE = 50, 1e-3
_RESULT_SCHEMA = (
    "lang string, score double, mixture array<struct<lang: string, share: double>>"
)


def _normalize_texts(texts: Sequence[str]) -> PackedTexts:
    """Lowercase and pack texts, keeping only letters and a single 0 before and after each word."""
    packed = PackedTexts.of_characters([text + " " for text in texts])
    is_letter = (get_char_classes(packed.units) & LETTER).view(bool)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[packed.breaks[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return PackedTexts(
        (lower_case(packed.units) * is_letter)[positions], packed.bounds(positions)
    )


def _ngram_bins(normalized: PackedTexts) -> Iterator[np.ndarray]:
    """Yield per-position hash bins for each n-gram length, using bin 0 across text boundaries."""
    size = len(normalized.units)
    padded = np.concatenate([normalized.units, np.zeros(_MAX_NGRAM_LENGTH, np.uint32)])
    hashes = np.ones(size, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes += padded[shift : shift + size]
        hashes *= np.uint32(0x9E3779B1)
        bins = (hashes >> np.uint32(32 - _BIN_BITS)).astype(np.intp)
        for distance in range(1, shift + 1):
            bins[np.maximum(normalized.breaks[1:] - distance, 0)] = 0
        yield bins


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << _BIN_BITS, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block in iter_block_slices(texts):
                for bins in _ngram_bins(_normalize_texts(texts[block].to_pylist())):
                    counts[language.as_py()] += np.bincount(
                        bins, minlength=1 << _BIN_BITS
                    )
    for language, bin_counts in counts.items():
        seen_bins = np.flatnonzero(bin_counts)
        yield {
            "lang": [language] * len(seen_bins),
            "bin": seen_bins,
            "count": bin_counts[seen_bins],
        }


@dataclass(frozen=True)
class ChunkLikelihoods:
    """Likelihoods by language (rows) and chunk (columns), with each text's chunk offsets."""

    likelihoods: np.ndarray
    bounds: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> ChunkLikelihoods:
        sizes = np.diff(self.bounds)
        columns = np.flatnonzero(np.repeat(text_mask, sizes))
        return ChunkLikelihoods(
            self.likelihoods.take(columns, axis=1), offsets(sizes[text_mask])
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1], axis=-1)

    def joint(self, weights: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(weights, np.diff(self.bounds), axis=1)

    def log_likelihood(self, weights: np.ndarray) -> np.ndarray:
        return self.per_text(np.log(self.joint(weights).sum(axis=0)))

    def fit_shares(self, language_mask: np.ndarray) -> np.ndarray:
        """Fit mixture weights over the allowed languages with EM, checking convergence per text."""
        weights = language_mask / language_mask.sum(axis=0)
        active, chunks = np.arange(weights.shape[1]), self
        for _ in range(_MAX_EM_STEPS):
            joint = chunks.joint(weights[:, active])
            updated = chunks.per_text(joint / joint.sum(axis=0)) / np.diff(
                chunks.bounds
            )
            unconverged = (
                np.abs(updated - weights[:, active]).max(axis=0) > _EM_TOLERANCE
            )
            weights[:, active] = updated
            if not unconverged.any():
                break
            active = active[unconverged]
            chunks = chunks.of_texts(unconverged)
        return weights

    def select_shares(self, penalties: np.ndarray) -> np.ndarray:
        """Return mixture weights for the languages chosen by greedy forward selection.

        Start from each text's most likely language and add more while the log-likelihood gain
        exceeds that text's penalty.
        """
        monolingual_ll = self.per_text(np.log(self.likelihoods))
        weights = np.eye(len(monolingual_ll))[:, monolingual_ll.argmax(axis=0)]
        best_ll = monolingual_ll.max(axis=0)
        priority = self.fit_shares(np.ones_like(weights)) + weights
        ranks = np.argsort(np.argsort(-priority, axis=0, kind="stable"), axis=0)
        active, chunks = np.arange(len(best_ll)), self
        for n_languages in range(2, len(monolingual_ll) + 1):
            trial_weights = chunks.fit_shares(ranks[:, active] < n_languages)
            trial_ll = chunks.log_likelihood(trial_weights)
            improved = trial_ll - best_ll[active] > penalties[active]
            if not improved.any():
                break
            active = active[improved]
            chunks = chunks.of_texts(improved)
            weights[:, active], best_ll[active] = (
                trial_weights[:, improved],
                trial_ll[improved],
            )
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model with log-probabilities by language (rows) and hash bin (columns).

    For a text of ``n`` characters, each additional language incurs a log-likelihood penalty of
    ``penalty * log(n)``.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float = 2.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        max_languages: int = 256,
    ) -> LanguageModel:
        """Fit the model on rows with non-null text and a language label other than "und".

        The model uses half a megabyte per language regardless of corpus size. Raises
        ``ValueError`` if there are more than ``max_languages`` distinct labels.
        """
        labelled = documents.select(
            F.col(lang_col).alias("lang"), F.make_valid_utf8(text_col).alias("text")
        ).filter(F.col("lang") != UNDETERMINED)
        if labelled.select("lang").distinct().count() > max_languages:
            raise ValueError(f"{lang_col} holds more than {max_languages} languages.")
        ngram_counts = (
            map_batches(
                labelled.dropna(), _count_ngrams, "lang string, bin int, count long"
            )
            .groupBy("lang", "bin")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = ngram_counts["lang"].unique().sort()
        counts = np.zeros((len(languages), 1 << _BIN_BITS))
        rows = pc.index_in(ngram_counts["lang"], languages).to_numpy()
        counts[rows, ngram_counts["bin"].to_numpy()] = ngram_counts["count"].to_numpy()
        # Smooth with a shared uniform distribution so that unseen n-grams favour no language.
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        log_probs = np.log(
            (1 - _SMOOTHING) * frequencies + _SMOOTHING / counts.shape[1]
        )
        log_probs[:, 0] = 0
        return cls(tuple(languages.to_pylist()), log_probs.astype(np.float32))

    def identify(
        self, documents: DataFrame, text_col: str = "text", output: str = "language"
    ) -> DataFrame:
        """Add or replace the struct column ``output`` with language predictions, without a shuffle.

        ``mixture`` lists the selected languages by descending share, with ties broken
        alphabetically. ``lang`` is the top language and ``score`` is its share, discounted when an
        unselected language fits its chunks nearly as well. Null texts and texts without letters
        get "und" with score 0, as do all texts if the model has no languages.
        Each row is scored independently on its full text, so duplicate rows get identical results.
        """
        prediction = per_text(
            documents.sparkSession,
            self._identify,
            _RESULT_SCHEMA,
            coalesce_empty(text_col),
        )
        return documents.withColumn(output, prediction)

    def drop_unidentified(
        self, documents: DataFrame, text_col: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Drop rows identified as "und" or scored below ``min_score``; others are unchanged."""
        temp_col = temp_column_name()
        is_identified = (F.col(temp_col)["lang"] != UNDETERMINED) & (
            F.col(temp_col)["score"] >= min_score
        )
        return (
            self.identify(documents, text_col, temp_col)
            .filter(is_identified)
            .drop(temp_col)
        )

    def _stretches(self, normalized: PackedTexts) -> ChunkLikelihoods:
        """Split texts into chunks and compute each chunk's likelihood under each language.

        Splits occur at the first word boundary at or after each multiple of the chunk length.
        """
        separators = np.flatnonzero(normalized.units == 0)
        text_ids = offsets_to_group_ids(normalized.bounds(separators))
        precedes_word = separators < normalized.breaks[text_ids + 1] - 1
        separators = separators[precedes_word]
        text_ids = text_ids[precedes_word]
        chunk_ids = (separators - normalized.breaks[text_ids]) // _CHUNK_CHARACTERS
        starts = separators[change_mask(text_ids) | change_mask(chunk_ids)]
        log_likelihoods = np.zeros((len(self.languages), len(starts)))
        for bins in _ngram_bins(normalized):
            for language_ll, log_probs in zip(log_likelihoods, self.log_probabilities):
                language_ll += np.add.reduceat(log_probs.take(bins), starts)
        # Scale down because overlapping n-grams count the same evidence repeatedly. Clipping
        # prevents a single chunk from ruling out a language.
        log_likelihoods = (
            log_likelihoods - log_likelihoods.max(axis=0)
        ) / _MAX_NGRAM_LENGTH
        return ChunkLikelihoods(
            np.exp(np.maximum(log_likelihoods, -200)), normalized.bounds(starts)
        )

    def _identify(self, texts: Sequence[str]) -> dict:
        result = {
            "lang": [UNDETERMINED] * len(texts),
            "score": np.zeros(len(texts)),
            "mixture": [[] for _ in texts],
        }
        rows = [row for row, text in enumerate(texts) if any(map(str.isalpha, text))]
        if not rows or not self.languages:
            return result
        normalized = _normalize_texts([texts[row] for row in rows])
        chunks = self._stretches(normalized)
        weights = chunks.select_shares(
            self.penalty * np.log(np.diff(normalized.breaks))
        )

        top_language = weights.argmax(axis=0)
        text_ids = offsets_to_group_ids(chunks.bounds)
        is_top_language = chunks.joint(weights).argmax(axis=0) == top_language[text_ids]
        log_likelihoods = chunks.per_text(np.log(chunks.likelihoods) * is_top_language)
        margins = log_likelihoods[top_language, np.arange(len(rows))] - log_likelihoods
        unselected_odds = (np.exp(-np.maximum(margins, 0)) * (weights == 0)).sum(axis=0)
        result["score"][rows] = np.minimum(weights.max(axis=0), 1) / (
            1 + unselected_odds
        )
        for row, text_weights in zip(rows, weights.T.tolist()):
            selected = [
                pair for pair in zip(self.languages, text_weights) if pair[1] > 0
            ]
            result["mixture"][row] = sorted(selected, key=lambda pair: -pair[1])
            result["lang"][row] = result["mixture"][row][0][0]
        return result

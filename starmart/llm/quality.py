"""Text quality scoring with an additive model over language-independent features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.additive_model import AdditiveModel, BoostingConfig
from starmart.llm.packed import (
    DIGIT,
    LETTER,
    SPACE,
    UPPER,
    PackedTexts,
    RangeHashes,
    change_mask,
    get_char_classes,
    offsets_to_group_ids,
    find_true_runs,
)
from starmart.llm.rows import coalesce_empty
from starmart.llm.training import collect_examples, labelled_sample
from starmart.llm.workers import per_text

# Sentence-ending punctuation, and other punctuation expected in prose.
SENTENCE_TERMINATORS = ".?!…。"
PROSE_PUNCTUATION = ",;:'\"()-’“”«»¿¡、"


def _char_mask(code_points: np.ndarray, chars: str) -> np.ndarray:
    return np.isin(code_points, [ord(char) for char in chars])


def _repetition_stats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate count (excluding first occurrences) and top hash frequency."""
    shift = np.uint64(40)
    keys = np.sort(
        text_ids.astype(np.uint64) << shift | hashes >> (np.uint64(64) - shift)
    )
    run_starts = np.flatnonzero(change_mask(keys))
    run_text_ids = (keys[run_starts] >> shift).view(np.int64)
    counts = np.diff(run_starts, append=len(keys))
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_ids, counts)
    return np.bincount(run_text_ids, counts - 1, n_texts), max_counts


def compute_quality_features(texts: Sequence[str]) -> dict[str, np.ndarray]:
    """Return per-text feature arrays, keyed by name. All features are 0 for an empty text."""
    packed = PackedTexts.of_characters(texts)
    n_texts = len(texts)
    chars = packed.units
    classes = get_char_classes(packed.units)
    hashes = RangeHashes(packed.units)

    def count(positions: np.ndarray) -> np.ndarray:
        return np.diff(packed.bounds(positions))

    def count_chars(flag: int) -> np.ndarray:
        return (
            np.add.reduceat((classes & flag)[:-1], packed.breaks[:-1], dtype=np.int64)
            // flag
        )

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    starts, ends = find_true_runs(classes & SPACE == 0)
    line_starts, line_ends = find_true_runs(chars != ord("\n"))
    punct_indices = np.flatnonzero(classes == 0)
    n_chars = np.diff(packed.breaks) - 1
    n_words = count(starts)
    n_lines = count(line_starts)
    n_letters = count_chars(LETTER)

    word_hashes = hashes.between(starts, ends)
    text_ids = offsets_to_group_ids(packed.bounds(starts))
    repeated_words, max_word_count = _repetition_stats(word_hashes, text_ids, n_texts)
    trigram_indices = np.flatnonzero(text_ids[2:] == text_ids[:-2])
    trigram_hashes = hashes.between(starts[trigram_indices], ends[trigram_indices + 2])
    repeated_trigrams, _ = _repetition_stats(
        trigram_hashes, text_ids[trigram_indices], n_texts
    )
    line_hashes = hashes.between(line_starts, line_ends)
    repeated_lines, _ = _repetition_stats(
        line_hashes, offsets_to_group_ids(packed.bounds(line_starts)), n_texts
    )
    terminated_lines = line_starts[
        _char_mask(chars[line_ends - 1], SENTENCE_TERMINATORS)
    ]
    symbol_indices = punct_indices[
        ~_char_mask(chars[punct_indices], SENTENCE_TERMINATORS + PROSE_PUNCTUATION)
    ]

    return {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(
            safe_divide(np.bincount(text_ids, ends - starts, n_texts), n_words)
        ),
        "log_words_per_line": np.log1p(safe_divide(n_words, n_lines)),
        "letters": safe_divide(n_letters, n_chars),
        "capitals": safe_divide(count_chars(UPPER), n_letters),
        "digits": safe_divide(count_chars(DIGIT), n_chars),
        "symbols": safe_divide(count(symbol_indices), n_chars),
        "doubled_marks": safe_divide(
            count(punct_indices[chars[punct_indices] == chars[punct_indices - 1]]),
            n_chars,
        ),
        "sentence_ends": safe_divide(
            count(starts[_char_mask(chars[ends - 1], SENTENCE_TERMINATORS)]), n_words
        ),
        "finished_lines": safe_divide(count(terminated_lines), n_lines),
        "short_words": safe_divide(count(starts[ends - starts <= 3]), n_words),
        "non_words": safe_divide(count(starts[classes[starts] & LETTER == 0]), n_words),
        "stutters": safe_divide(
            count(starts[~change_mask(word_hashes) & ~change_mask(text_ids)]), n_words
        ),
        "commonest_word": safe_divide(max_word_count, n_words),
        "repeated_words": safe_divide(repeated_words, n_words),
        "repeated_phrases": safe_divide(repeated_trigrams, n_words),
        "repeated_lines": safe_divide(repeated_lines, n_lines),
    }


def _build_feature_matrix(texts: Sequence[str]) -> np.ndarray:
    return np.column_stack(list(compute_quality_features(texts).values()))


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        id_col: str = "doc_id",
        text_col: str = "text",
        max_rows: int = 100_000,
        config: BoostingConfig = BoostingConfig(),
    ) -> QualityClassifier:
        """Train on at most ``max_rows`` labelled documents, selected by ``labelled_sample``.

        Features are computed on the executors, so the texts are never collected to the driver.
        With no training examples, every text scores 0.5.
        """
        sample_df = labelled_sample(
            documents, labels, [label_col], id_col, text_col, max_rows
        )
        feature_struct = per_text(
            documents.sparkSession,
            lambda texts: {"features": list(_build_feature_matrix(texts))},
            "features array<double>",
            sample_df["text"],
        )
        features, targets = collect_examples(
            sample_df, feature_struct["features"], max_rows
        )
        matrix = (
            features.flatten()
            .to_numpy()
            .reshape(len(targets), len(compute_quality_features([""])))
        )
        return cls(AdditiveModel.fit(np.asfortranarray(matrix), targets, config))

    def score(
        self, documents: DataFrame, text_col: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add or replace the column ``output`` with the probability of label 1.

        The score depends only on the full text, so duplicate rows get the same score. A null text
        is scored as an empty string. No shuffle is needed, and empty input gives empty output.
        """
        score_struct = per_text(
            documents.sparkSession,
            lambda texts: {
                "score": self.model.probabilities(_build_feature_matrix(texts))
            },
            "score double",
            coalesce_empty(text_col),
        )
        return documents.withColumn(output, score_struct["score"])

    def explain(self, text: str) -> dict[str, float]:
        """Return the log-odds contribution of each feature and feature pair, in ascending order."""
        feature_names = list(compute_quality_features([text]))
        terms = (
            " & ".join(feature_names[i] for i in term.features)
            for term in self.model.terms
        )
        contributions = self.model.contributions(_build_feature_matrix([text]))[
            :, 0
        ].tolist()
        return dict(sorted(zip(terms, contributions), key=lambda pair: pair[1]))

"""Multi-label toxicity scoring with a classifier chain over bag-of-words features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.chain import ClassifierChain, SparseFeatures, TrainingConfig
from starmart.llm.packed import (
    DIGIT,
    LETTER,
    PackedTexts,
    RangeHashes,
    change_mask,
    get_char_classes,
    lower_case,
    offsets,
    find_true_runs,
)
from starmart.llm.rows import coalesce_empty, materialize_to_scratch
from starmart.llm.training import collect_examples, labelled_sample
from starmart.llm.workers import per_text

# Critical value of the G-test at p = 0.01.
_MIN_G_STATISTIC = 6.63

# A term must be this many times as frequent with a label as without it. Common words of a language
# or topic with more abuse are also significant, but they are weak predictors and make rows dense.
_MIN_LIFT = 3

# Word prefixes of these lengths serve as stems, so the model generalizes across inflected forms.
_STEM_LENGTHS = (4, 6)


def _extract_terms(hashes: np.ndarray) -> np.ndarray:
    """Return a text's distinct words and stems, plus an extra term per stem that words share."""
    hashes = hashes[np.argsort(hashes[:, 0])]
    words, stems = np.split(hashes[change_mask(hashes[:, 0])], [1], axis=1)
    stems = np.sort(stems[stems != words])
    terms = np.sort(np.concatenate([words.ravel(), stems, ~stems[~change_mask(stems)]]))
    return terms[change_mask(terms)]


def _hash_terms(texts: Sequence[str]) -> pa.ListArray:
    """Return the case-insensitive hashes of each text's terms."""
    packed = PackedTexts.of_characters(texts)
    starts, ends = find_true_runs(
        get_char_classes(packed.units) & (LETTER | DIGIT) != 0
    )
    term_ends = np.column_stack(
        [ends, *(np.minimum(ends, starts + length) for length in _STEM_LENGTHS)]
    )
    hashes = (
        RangeHashes(lower_case(packed.units))
        .between(starts[:, None], term_ends)
        .view(np.int64)
    )
    terms_per_text = [
        _extract_terms(hashes[start:end])
        for start, end in pairwise(packed.bounds(starts))
    ]
    return pa.ListArray.from_arrays(
        offsets(list(map(len, terms_per_text))), np.concatenate(terms_per_text)
    )


@dataclass(frozen=True)
class Lexicon:
    """Predictive terms. Lower ``evidence`` scales a feature down, so it is regularized more."""

    words: pa.Array
    evidence: np.ndarray

    def find(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the lexicon indices of each text's distinct terms, skipping unknown terms."""
        terms = _hash_terms(texts)
        indices = pc.index_in(terms.values, self.words)
        match_offsets = offsets(indices.is_valid().to_numpy(False))
        return pa.ListArray.from_arrays(
            match_offsets[terms.offsets.to_numpy()], indices.drop_null()
        )

    def features(self, term_indices: pa.ListArray) -> SparseFeatures:
        rows = pc.list_parent_indices(term_indices).to_numpy()
        columns = term_indices.flatten().to_numpy().astype(np.intp)
        return SparseFeatures(
            rows, columns, self.evidence[columns], (len(term_indices), len(self.words))
        )


def _g_statistic(n_both: Column, n_term: Column, n_label: int, total: int) -> Column:
    """Compute the G statistic for term-label independence, or null if lift is below the minimum."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

    cells = sum_xlogx(
        n_both, n_term - n_both, n_label - n_both, total - n_label - n_term + n_both
    )
    marginals = sum_xlogx(
        n_term, total - n_term, F.lit(n_label), F.lit(total - n_label)
    )
    has_min_lift = n_both * (total - n_label) >= _MIN_LIFT * (n_term - n_both) * n_label
    return F.when(has_min_lift, 2 * (cells - marginals + sum_xlogx(F.lit(total))))


def _build_lexicon(sample: DataFrame, n_categories: int) -> Lexicon:
    """Select all terms associated with at least one label, using counts over the whole sample."""
    label_sums = [
        F.sum(F.col("labels")[i]).alias(f"with_{i}") for i in range(n_categories)
    ]
    total, *label_counts = sample.agg(F.count("*"), *label_sums).first()
    terms = per_text(
        sample.sparkSession,
        lambda texts: {"words": _hash_terms(texts)},
        "words array<long>",
        sample["text"],
    )
    statistics = [
        _g_statistic(F.col(f"with_{i}"), F.col("texts"), label_count or 0, total)
        for i, label_count in enumerate(label_counts)
    ]
    selected_terms = (
        sample.select(F.explode_outer(terms["words"]).alias("word"), "labels")
        .groupBy("word")
        .agg(F.count("*").alias("texts"), *label_sums)
        .select("word", F.array_max(F.array(*statistics)).alias("statistic"))
        .filter(F.col("word").isNotNull() & (F.col("statistic") >= _MIN_G_STATISTIC))
        .toArrow()
        .sort_by([("statistic", "descending"), ("word", "ascending")])
    )
    g_scores = selected_terms["statistic"].to_numpy()
    return Lexicon(
        selected_terms["word"].combine_chunks(),
        np.sqrt(g_scores / g_scores.max(initial=1)),
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    categories: tuple[str, ...]
    lexicon: Lexicon
    chain: ClassifierChain

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        id_col: str = "doc_id",
        text_col: str = "text",
        max_rows: int = 50_000,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityClassifier:
        """Train on the label columns ``categories`` in order; list specific ones before general.

        Uses at most ``max_rows`` labelled documents, chosen by ``labelled_sample``. Feature
        selection runs in Spark, and only occurrences of the selected terms are collected.
        Without labelled documents, every probability is 0.5.
        """
        sample = materialize_to_scratch(
            labelled_sample(documents, labels, categories, id_col, text_col, max_rows)
        )
        lexicon = _build_lexicon(sample, len(categories))
        matches = per_text(
            documents.sparkSession,
            lambda texts: {"known": lexicon.find(texts)},
            "known array<int>",
            sample["text"],
        )
        term_indices, targets = collect_examples(sample, matches["known"], max_rows)
        chain = ClassifierChain.fit(
            lexicon.features(term_indices), targets.reshape(-1, len(categories)), config
        )
        return cls(tuple(categories), lexicon, chain)

    def score(
        self, documents: DataFrame, text_col: str = "text", output: str = "toxicity"
    ) -> DataFrame:
        """Add or replace the ``output`` column, a struct with a probability for each category.

        The odds already include the false-negative cost, so use 0.5 as the decision threshold.

        Scores depend only on the full text, so duplicate rows score the same, and a toxic term has
        the same weight regardless of text length. Null or empty text is scored as having no lexicon
        terms. No shuffle is needed, and empty input produces empty output.
        """
        schema = ", ".join(f"`{category}` double" for category in self.categories)
        scores = per_text(
            documents.sparkSession, self._score, schema, coalesce_empty(text_col)
        )
        return documents.withColumn(output, scores)

    def _score(self, texts: Sequence[str]) -> dict:
        features = self.lexicon.features(self.lexicon.find(texts))
        return dict(zip(self.categories, self.chain.probabilities(features)))

"""Word shingling, MinHash signatures, and near-duplicate verification within small groups."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np

from starmart.llm.packed import (
    PackedTexts,
    RangeHashes,
    change_mask,
    mix64,
    offsets,
    offsets_to_group_ids,
    find_true_runs,
)

# Skip the exact comparison when estimated similarity is over this many standard errors below
# the threshold.
_SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash locality-sensitive hashing (LSH) with a configurable Jaccard threshold and banding.

    Texts are tokenized on ASCII whitespace, and only A-Z are lowercased. A text shorter than a
    shingle yields one shingle. A pair with similarity ``s`` shares no band with probability
    ``(1 - s ** rows_per_band) ** bands``. With the defaults, this false negative rate is 5 in a
    million at the threshold, and under 1 in ten million at 0.8 or above.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 4
    seed: int = 0

    def hashed_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        packed = PackedTexts.of_bytes([text.lower() for text in texts])
        starts, ends = find_true_runs(
            (packed.units != 0x20) & ((packed.units < 9) | (packed.units > 13))
        )
        word_hashes = RangeHashes(packed.units).between(starts, ends)
        word_bounds = packed.bounds(starts)
        n_words = np.diff(word_bounds)
        widths = np.minimum(n_words, self.shingle_words)
        bounds = offsets(np.where(n_words > 0, n_words - widths + 1, 0))
        text_ids = offsets_to_group_ids(bounds)
        shingle_starts = np.arange(bounds[-1]) + (word_bounds - bounds)[text_ids]
        shingles = RangeHashes(word_hashes).between(
            shingle_starts, shingle_starts + widths[text_ids]
        )
        sorted_hashes = (
            np.sort(shingles[start:end]) for start, end in pairwise(bounds)
        )
        return [hashes[change_mask(hashes)] for hashes in sorted_hashes]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per set using multiply-add-shift hash functions."""
        n_hashes = self.bands * self.rows_per_band
        hash_params = np.random.PCG64(self.seed).random_raw((n_hashes, 2))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        starts = offsets(sizes)[non_empty]
        keys = np.concatenate(shingle_sets) >> np.uint64(32)
        min_hashes = np.zeros((n_hashes, len(shingle_sets)), np.uint64)
        hashed = np.empty_like(keys)
        for row, (multiplier, addend) in zip(min_hashes, hash_params):
            np.multiply(keys, multiplier, out=hashed)
            hashed += addend
            row[non_empty] = np.minimum.reduceat(hashed, starts)
        return (min_hashes.T >> np.uint64(32)).astype(np.uint32, order="C")

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return LSH bucket keys, with one row per signature and one column per band."""
        keys = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.rows_per_band):
            keys = mix64(keys + signatures[:, row :: self.rows_per_band])
        return keys.view(np.int64)

    def shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        width = min(len(words), self.shingle_words)
        return set(zip(*(words[shift:] for shift in range(width))))

    def spanning_links(
        self, labels: Sequence[int], signatures: np.ndarray, texts: Sequence[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield label pairs that form a spanning forest of the near-duplicate graph.

        Texts with the same label are already connected. Other pairs are prefiltered by signature
        agreement, then verified using the exact Jaccard similarity of their shingle sets.
        """
        n_hashes = signatures.shape[1]
        threshold = Fraction(str(self.threshold))
        std_dev = math.sqrt(n_hashes * self.threshold * (1 - self.threshold))
        min_matches = n_hashes * self.threshold - _SIGNATURE_MARGIN * std_dev
        get_shingles = cache(lambda index: self.shingle_set(texts[index]))

        def is_near_duplicate(left: int, right: int) -> bool:
            intersection = len(get_shingles(left) & get_shingles(right))
            union = len(get_shingles(left)) + len(get_shingles(right)) - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        roots = np.array(labels)
        for index in range(1, len(roots)):
            candidates = np.flatnonzero(roots[:index] != roots[index])
            match_counts = (signatures[candidates] == signatures[index]).sum(axis=1)
            candidates = candidates[match_counts >= min_matches]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if is_near_duplicate(index, candidate):
                    low, high = sorted((int(roots[index]), int(roots[candidate])))
                    yield low, high
                    roots[roots == high] = low
                    candidates = candidates[roots[candidates] != low]

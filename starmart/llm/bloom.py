"""A size-bounded Bloom filter, built with Spark and probed by tasks before they emit rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MB. Above roughly ten million hashes, false positives increase; false negatives never occur.
MAX_WORDS = 1 << 21

# The low bits of a hash select a word, and the six bits at each of these offsets select a bit in it.
_SHIFTS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        """Build a filter from a single column of uniformly distributed 64-bit hashes."""
        num_words = min(MAX_WORDS, 4 << hashes.count().bit_length())
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(value, {shift}) & 63))" for shift in _SHIFTS
        )
        nonzero_words = (
            hashes.toDF("value")
            .groupBy(F.col("value").bitwiseAND(num_words - 1).alias("word"))
            .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        hashes = hashes.view(np.int64)
        words = self.words[hashes & (len(self.words) - 1)]
        candidates = np.flatnonzero(words)
        for shift in _SHIFTS:
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates

"""Pack batches of texts into a single array for vectorized splitting and hashing with NumPy."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

# Character class bit flags.
LETTER, UPPER, DIGIT, SPACE = 1, 2, 4, 8

_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 19


@dataclass(frozen=True)
class PackedTexts:
    """Concatenated texts, with a newline before each text and after the last.

    Text ``i`` is ``units[breaks[i] + 1 : breaks[i + 1]]``.
    """

    units: np.ndarray
    breaks: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> PackedTexts:
        joined = b"\n".join([b"", *texts, b""])
        return cls(
            np.frombuffer(joined, np.uint8), offsets([len(text) + 1 for text in texts])
        )

    @classmethod
    def of_characters(cls, texts: Sequence[str]) -> PackedTexts:
        joined = "\n".join(["", *texts, ""]).encode("utf-32-le")
        code_points = np.frombuffer(joined, "<u4").astype(np.intp)
        return cls(code_points, offsets([len(text) + 1 for text in texts]))

    def bounds(self, positions: np.ndarray) -> np.ndarray:
        """Return per-text offsets into ``positions``, which must be sorted in ascending order.

        Text ``i`` contains ``positions[bounds[i] : bounds[i + 1]]``.
        """
        return np.searchsorted(positions, self.breaks)


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Expand group offsets into one group id per element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of True runs. The mask must start and end with False."""
    transitions = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return transitions[::2], transitions[1::2]


@cache
def _char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    table = np.zeros(len(characters), np.uint8)
    table[np.char.isalpha(characters)] |= LETTER
    table[np.char.isupper(characters)] |= UPPER
    table[np.char.isdecimal(characters)] |= DIGIT
    table[np.char.isspace(characters)] |= SPACE
    # Treat combining marks (accents, vowel signs) as letters so they do not split words.
    table[
        [code for code in range(0x3100) if unicodedata.category(chr(code))[0] == "M"]
    ] |= LETTER
    return table


@cache
def _lower_case_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in np.flatnonzero(_char_class_table() & UPPER):
        table[code] = ord(chr(code).lower()[0])
    return table


def get_char_classes(code_points: np.ndarray) -> np.ndarray:
    return _char_class_table().take(code_points)


def lower_case(code_points: np.ndarray) -> np.ndarray:
    return _lower_case_table().take(code_points)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _make_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(count, _HASH_BASE, np.uint64)) * np.uint64(_HASH_BASE)
    return powers, np.cumprod(np.full(count, pow(_HASH_BASE, -1, 1 << 64), np.uint64))


_get_cached_powers = cache(lambda: _make_powers(_CACHED_POWERS))


class RangeHashes:
    """Polynomial rolling hashes of array ranges. Equal contents hash the same at any offset."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values)
        powers, self._falling = (
            _get_cached_powers() if size < _CACHED_POWERS else _make_powers(size + 1)
        )
        self._sums = np.zeros(size + 1, np.uint64)
        terms = self._sums[1:]
        terms[:] = values
        terms += np.uint64(1)
        terms *= powers[:size]
        np.cumsum(terms, out=terms)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._falling[starts])

    def sliding(self, window_size: int) -> np.ndarray:
        """Hash every sliding window of the given size. Only the high bits are well mixed."""
        hashes = self._sums[window_size:] - self._sums[:-window_size]
        hashes *= self._falling[: len(hashes)]
        return hashes

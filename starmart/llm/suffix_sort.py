"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), within one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.packed import change_mask, offsets, offsets_to_group_ids

_QGRAM_BYTES = 8

# Buckets are refined in chunks of about this many suffixes.
_CHUNK_SIZE = 1 << 14


def _unresolved_suffix_mask(is_bucket_start: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes whose bucket contains more than one suffix."""
    return ~(is_bucket_start & np.append(is_bucket_start[1:], True))


def sort_suffixes(data: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Suffixes are first bucketed by their leading q-gram, and each points to its bucket. A bucket
    whose suffixes share ``offset`` bytes is split by sorting on the pointers ``offset`` bytes
    later. Pointers are updated in place, so each refinement benefits from earlier splits.
    """
    size = len(data)
    padded = data + bytes(_QGRAM_BYTES)
    qgrams = np.ndarray(size, ">u8", padded, strides=1).astype(np.uint64)
    suffixes = np.argsort(qgrams)
    is_bucket_start = change_mask(qgrams[suffixes])
    # A pointer is the 1-based rank of its bucket's first suffix, or 0 past the end of the data.
    pointers = np.zeros(size + depth, np.int64)
    pointers[suffixes] = np.maximum.accumulate(np.arange(1, size + 1) * is_bucket_start)
    unsorted = np.flatnonzero(_unresolved_suffix_mask(is_bucket_start))

    offset = _QGRAM_BYTES
    while offset < depth and len(unsorted):
        bucket_starts = np.flatnonzero(is_bucket_start[unsorted])
        for start, end in pairwise(
            [*bucket_starts[change_mask(bucket_starts // _CHUNK_SIZE)], len(unsorted)]
        ):
            ranks = unsorted[start:end]
            chunk = suffixes[ranks]
            keys = pointers[chunk] << 32 | pointers[chunk + offset]
            order = np.argsort(keys, kind="stable")
            chunk = chunk[order]
            splits = change_mask(keys[order])
            suffixes[ranks], is_bucket_start[ranks] = chunk, splits
            pointers[chunk] = np.maximum.accumulate((ranks + 1) * splits)
        unsorted = unsorted[_unresolved_suffix_mask(is_bucket_start[unsorted])]
        offset *= 2
    return suffixes


def find_repeated_ranges(
    segments: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of repeated ``length``-byte substrings.

    Identical substrings are adjacent in the suffix array, where they are compared byte by byte.
    """
    data = b"".join(segments)
    bounds = offsets([len(segment) for segment in segments])
    segment_ids = offsets_to_group_ids(bounds)
    in_bounds = np.arange(len(data)) + length <= bounds[1:][segment_ids]
    suffixes = sort_suffixes(data, length)
    suffixes = suffixes[in_bounds[suffixes]]

    windows = sliding_window_view(np.frombuffer(data + bytes(length), np.uint8), length)
    is_repeated = np.zeros(len(data), bool)
    for start in range(0, len(suffixes), _CHUNK_SIZE):
        chunk = suffixes[start : start + _CHUNK_SIZE + 1]
        contents = windows[chunk]
        equals_next = (contents[1:] == contents[:-1]).all(axis=1)
        is_repeated[chunk[1:][equals_next]] = is_repeated[chunk[:-1][equals_next]] = (
            True
        )

    positions = np.flatnonzero(is_repeated)
    is_run_start = change_mask(positions - np.arange(len(positions))) | change_mask(
        segment_ids[positions]
    )
    run_starts = positions[is_run_start]
    run_ends = positions[np.roll(is_run_start, -1)]
    segment_starts = bounds[segment_ids[run_starts]]
    return (
        segment_ids[run_starts],
        run_starts - segment_starts,
        run_ends - segment_starts + length,
    )

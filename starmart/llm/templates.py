"""Text templates: token sequences with typed placeholders for numbers, units and names."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from starmart.llm.packed import (
    DIGIT,
    LETTER,
    UPPER,
    PackedTexts,
    RangeHashes,
    get_char_classes,
    lower_case,
    mix64,
    offsets,
    offsets_to_group_ids,
)

# Token types. Each view masks every type up to and including its own value.
NUMBER, UNIT, NAME, WORD = 1, 2, 3, 4
VERBATIM = 0
VIEWS = (VERBATIM, UNIT, NAME)

# English numerals, units of measure, and words that are capitalised only at the start of a sentence.
NUMERALS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
    ninety hundred thousand million billion dozen"""
UNITS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres cup cups gallon gallons
    s second seconds min minute minutes h hour hours day days week weeks month months year years
    mph kph degree degrees percent cent cents dollar dollars euro euros yen rupee rupees"""
SENTENCE_STARTERS = """a after all an and as at before but by calculate compute does each every find for from
    given he her his how i if in is it its of on she so suppose that the their then there these they
    this to we what when where which while who why with you"""
UNIT_SIGNS = "$%¢£¥°€₹"

_SIGN = 8

# Code points from here on are treated as scripts without word spacing: each character is a token.
_FIRST_IDEOGRAPH = 0x2E80


def _token_ranges(
    code_points: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, end and kind of each run of letters, each number and each unit sign."""
    kinds = classes & (LETTER | DIGIT)
    symbols = np.flatnonzero(classes == 0)
    kinds[
        symbols[np.isin(code_points[symbols], [ord(sign) for sign in UNIT_SIGNS])]
    ] = _SIGN
    separators = symbols[(kinds[symbols - 1] == DIGIT) & (kinds[symbols + 1] == DIGIT)]
    kinds[separators[np.isin(code_points[separators], [ord("."), ord(",")])]] = DIGIT
    boundaries = (
        np.flatnonzero(
            (kinds[1:] != kinds[:-1]) | (code_points[1:] >= _FIRST_IDEOGRAPH)
        )
        + 1
    )
    token_runs = np.flatnonzero(kinds[boundaries])
    return (
        boundaries[token_runs],
        boundaries[token_runs + 1],
        kinds[boundaries[token_runs]],
    )


@cache
def _build_lexicon(words: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and a prefilter on their top 16 bits that rejects most other words."""
    packed = PackedTexts.of_characters(words.split())
    hashes = RangeHashes(packed.units).between(
        packed.breaks[:-1] + 1, packed.breaks[1:]
    )
    return hashes, np.isin(np.arange(1 << 16), hashes >> np.uint64(48))


def _is_in_lexicon(hashes: np.ndarray, words: str) -> np.ndarray:
    lexicon_hashes, prefilter = _build_lexicon(words)
    is_match = prefilter[(hashes >> np.uint64(48)).view(np.int64)]
    is_match[is_match] = np.isin(hashes[is_match], lexicon_hashes)
    return is_match


@dataclass(frozen=True)
class Windows:
    """Token windows for one view: start positions, hashes, and which tokens are masked."""

    starts: np.ndarray
    hashes: np.ndarray
    hidden: np.ndarray


class Tokens:
    """Typed tokens for a batch of texts. Token values ignore case, punctuation and whitespace."""

    def __init__(self, texts: Sequence[str]) -> None:
        packed = PackedTexts.of_characters(texts)
        classes = get_char_classes(packed.units)
        starts, ends, kinds = _token_ranges(packed.units, classes)
        self.values = RangeHashes(lower_case(packed.units)).between(starts, ends)
        self.bounds = packed.bounds(starts)
        self.text = offsets_to_group_ids(self.bounds)

        is_capitalised = (classes[starts] == LETTER | UPPER) & (
            classes[starts + 1] == LETTER
        )
        is_number = (kinds == DIGIT) | _is_in_lexicon(self.values, NUMERALS)
        after_number = np.roll(is_number, 1) & (
            np.arange(len(starts)) > self.bounds[self.text]
        )
        self.is_opener = _is_in_lexicon(self.values, SENTENCE_STARTERS)
        self.types = np.full(len(starts), WORD, np.uint8)
        self.types[is_capitalised & ~self.is_opener] = NAME
        self.types[
            (kinds == _SIGN) | after_number & _is_in_lexicon(self.values, UNITS)
        ] = UNIT
        self.types[is_number] = NUMBER

    def windows(self, width: int, *, sought: bool) -> Iterator[Windows]:
        """Yield the windows of each view. ``sought`` is true for queries, false for corpus texts.

        A window of mostly placeholders would match any numeric table, so its hash includes the
        surrounding words. Other windows are emitted only if they differ from the previous view.
        """
        if len(self.values) < width:
            return
        in_one_text = self.text[: len(self.text) - width + 1] == self.text[width - 1 :]
        prev_n_masked = -1
        for view in VIEWS:
            is_masked = self.types <= view
            prefix_sums = offsets(is_masked)
            n_masked = prefix_sums[width:] - prefix_sums[:-width]
            is_mostly_masked = 2 * n_masked > width
            template = RangeHashes(np.where(is_masked, self.types, self.values))
            starts = np.flatnonzero(
                in_one_text & (n_masked > prev_n_masked) & ~is_mostly_masked
            )
            yield Windows(starts, mix64(template.sliding(width)[starts]), is_masked)
            mostly_masked_starts = np.flatnonzero(in_one_text & is_mostly_masked)
            for starts, context_starts, context_ends in self._contexts(
                mostly_masked_starts, width, view, sought
            ):
                position_key = ((starts - context_starts) << 32 | width).astype(
                    np.uint64
                )
                yield Windows(
                    starts,
                    mix64(
                        template.between(context_starts, context_ends) + position_key
                    ),
                    is_masked,
                )
            prev_n_masked = n_masked

    def _contexts(
        self, starts: np.ndarray, width: int, view: int, sought: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield window starts and context ranges for each expansion to half a window of words.

        A span shared by two texts thus matches in full if it has that many unmasked words, in any
        position. A query (``sought``) with fewer is matched on all the words it has, which is why
        corpus texts also yield the narrower ranges.
        """
        if not len(starts):
            return
        word_positions = np.flatnonzero(self.types > view)
        text_ids = self.text[starts]
        word_bounds = np.searchsorted(word_positions, self.bounds)
        low = word_bounds[text_ids]
        high = word_bounds[text_ids + 1]
        word_start, word_end = np.searchsorted(word_positions, [starts, starts + width])
        target_words = (width + 1) // 2
        min_words = np.clip(high - low, 1, target_words) if sought else 1
        if sought and view == NAME:
            # Masking title-case text leaves only words like "the" or "of", which match any heading.
            texts_with_content_words = self.text[(self.types == WORD) & ~self.is_opener]
            min_words[~np.isin(text_ids, texts_with_content_words)] = target_words
        for n_before in range(target_words + 1):
            for n_after in range(target_words + 1 - n_before):
                left = word_start - n_before
                right = word_end + n_after
                n_words = right - left
                is_valid = (
                    (left >= low)
                    & (right <= high)
                    & (n_words >= min_words)
                    & (n_words <= target_words)
                )
                valid_starts = starts[is_valid]
                context_starts = (
                    word_positions[left[is_valid]] if n_before else valid_starts
                )
                yield valid_starts, context_starts, (
                    word_positions[right[is_valid] - 1] + 1
                    if n_after
                    else valid_starts + width
                )

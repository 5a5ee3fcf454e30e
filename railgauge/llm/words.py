"""Vectorized character classification, word tokenization and hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railgauge.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    mix64,
)

SPACE, PUNCTUATION, SYMBOL, DIGIT, MARK, LOWER, UPPER = range(7)
_CATEGORY_TO_KIND = {"L": LOWER, "M": MARK, "N": DIGIT, "P": PUNCTUATION}

# The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS_LENGTH = 1 << 20


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset into them."""
    data, _ = from_binary_array(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


class CharacterTable:
    """A lazily populated lookup table that caches a per-character function by code point."""

    def __init__(self, function, dtype: type):
        self._function = function
        self._values = np.full(sys.maxunicode + 1, -1, dtype)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        values = self._values.take(points)
        if values.min(initial=0) >= 0:
            return values
        uncached = np.unique(points[values < 0])
        self._values[uncached] = [self._function(chr(point)) for point in uncached]
        return self._values.take(points)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return UPPER
    return SPACE if character.isspace() else _CATEGORY_TO_KIND.get(category[0], SYMBOL)


_kind_table = CharacterTable(_classify_character, np.int8)
_lowercase_table = CharacterTable(lambda character: ord(character.lower()[0]), np.int32)


def _hash_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(length + 1, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@cache
def _cached_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _hash_powers(_CACHED_POWERS_LENGTH)


class Words:
    """A batch of texts tokenized into words: maximal runs of characters with ``kind >= least``.

    By default, words consist of letters, marks and digits. ``MARK`` excludes digits, and ``PUNCTUATION`` splits on
    whitespace only. Hashes are case-insensitive.

    Attributes:
        points, kinds: the code point and kind of each character.
        text_offsets: the start offset of each text in the character arrays.
        starts, ends, hashes, owners: the character span, hash and source text index of each word.
        counts, offsets: the word count of each text and its start offset in the word arrays.
    """

    def __init__(self, texts: pa.Array, least: int = DIGIT):
        self.points, self.text_offsets = to_code_points(texts)
        self.kinds = _kind_table(self.points)
        is_word_char = self.kinds >= least
        continues_word = np.zeros(len(is_word_char) + 1, bool)
        continues_word[1:-1] = is_word_char[1:] & is_word_char[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = lengths_to_row_indices(self.counts)

        length = len(self.points)
        powers, self._inverse_powers = (
            _cached_hash_powers()
            if length <= _CACHED_POWERS_LENGTH
            else _hash_powers(length)
        )
        self._prefix_sums = np.zeros(length + 1, np.uint64)
        np.cumsum(
            _lowercase_table(self.points).view(np.uint32) * powers[:length],
            out=self._prefix_sums[1:],
        )
        self.hashes = self.span_hashes(self.starts, self.ends)

    def span_hashes(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Compute the polynomial rolling hash of each character span in constant time using prefix sums."""
        polynomial = (
            self._prefix_sums[ends] - self._prefix_sums[starts]
        ) * self._inverse_powers[starts]
        return mix64(polynomial + np.uint64(seed << 32))

    def grams(self, positions: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each n-gram formed by the relative ``positions`` within a text."""
        num_windows = max(0, len(self.hashes) - positions[-1])
        gram_hashes = np.full(
            num_windows, sum(1 << position for position in positions), np.uint64
        )
        for position in positions:
            gram_hashes *= np.uint64(_HASH_BASE)
            gram_hashes += self.hashes[position : position + num_windows]
        start_indices = np.flatnonzero(
            self.owners[:num_windows] == self.owners[positions[-1] :]
        )
        return mix64(gram_hashes[start_indices]), start_indices

"""Vectorized tokenization of text batches into 64-bit word and n-gram hashes.

A word is a sequence of letters, marks and digits, compared in lowercase. Chinese and
Japanese are written without spaces, so each of their characters is treated as a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from hearthbook.llm.arrays import lengths_to_bounds, expand_ranges, mix64

# All letters and digits are in the first four Unicode planes.
_NUM_CODE_POINTS = 0x40000
# Start and end code points of the kana and Han ideograph blocks.
_CJK_RANGES = np.array(
    [0x3040, 0x3100, 0x3400, 0xA000, 0xF900, 0xFB00, 0x20000, 0x40000]
)
_HASH_BASE = 0x9E3779B97F4A7C15
_ROW_BITS = 12


def to_lowercase_code_points(
    texts: Sequence[str], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts, and the bounds of each text.

    Characters outside the Unicode major ``categories`` map to 0, and each text is
    padded with a 0 at both ends.
    """
    encoded = "".join(f" {text} " for text in texts).encode("utf-32-le", "replace")
    code_points = _build_lowercase_table(categories).take(
        np.frombuffer(encoded, "<u4"), mode="clip"
    )
    return code_points, lengths_to_bounds([len(text) + 2 for text in texts])


class TokenizedTexts:
    """The flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[str]):
        code_points, text_bounds = to_lowercase_code_points(texts, "LMN")
        self._starts, self._ends = _find_word_spans(code_points)
        self.bounds = np.searchsorted(self._starts, text_bounds)
        self.counts = np.diff(self.bounds)
        self._characters = _SpanHasher(code_points)
        self.hashes = self._characters.of(self._starts, self._ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``length``, and hashes of their prefixes."""
        indices = np.flatnonzero(self._ends - self._starts > length)
        return indices, ~self._characters.of(
            self._starts[indices], self._starts[indices] + length
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-gram hashes of all texts, and the bounds of each text.

        A text with fewer than ``n`` words produces a single n-gram of all its words.
        """
        counts = np.maximum(self.counts - n + 1, 1)
        text_indices, starts = expand_ranges(
            self.bounds[:-1], self.bounds[:-1] + counts
        )
        ends = np.minimum(starts + n, self.bounds[1:][text_indices])
        return _SpanHasher(self.hashes).of(starts, ends), lengths_to_bounds(counts)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive word hashes."""
    count = max(len(hashes) - n + 1, 0)
    result = np.zeros(count, np.uint64)
    for offset in range(n):
        result = result * np.uint64(_HASH_BASE) + hashes[offset : offset + count]
    return result


class _SpanHasher:
    """Computes polynomial hashes of arbitrary array spans using prefix sums.

    The array is stored as a matrix, so each power is a product from two small lookup tables.
    """

    def __init__(self, values: np.ndarray):
        matrix = np.zeros(((len(values) >> _ROW_BITS) + 1, 1 << _ROW_BITS), np.uint64)
        self._sums = matrix.ravel()
        self._sums[1 : len(values) + 1] = values
        row_powers, column_powers = _build_power_tables(_HASH_BASE, len(matrix))
        matrix *= row_powers[:, None]
        matrix *= column_powers
        np.cumsum(self._sums, out=self._sums)
        self._inverses = _build_power_tables(pow(_HASH_BASE, -1, 2**64), len(matrix))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        row_powers, column_powers = self._inverses
        inverses = (
            row_powers[starts >> _ROW_BITS]
            * column_powers[starts & (len(column_powers) - 1)]
        )
        return mix64((self._sums[ends] - self._sums[starts]) * inverses)


def _find_word_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = code_points != 0
    is_joinable = in_word.copy()
    cjk_candidates = np.flatnonzero(code_points >= _CJK_RANGES[0])
    is_joinable[cjk_candidates] = (
        np.searchsorted(_CJK_RANGES, code_points[cjk_candidates], "right") % 2 == 0
    )
    is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
    return (
        np.flatnonzero(is_boundary & in_word[1:]) + 1,
        np.flatnonzero(is_boundary & in_word[:-1]) + 1,
    )


@cache
def _build_lowercase_table(categories: str) -> np.ndarray:
    characters = map(chr, range(_NUM_CODE_POINTS))
    lowercase_code_points = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
        for character in characters
    ]
    return np.array(lowercase_code_points, np.uint32)


def _build_power_tables(base: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    row_base = pow(base, 1 << _ROW_BITS, 2**64)
    return (
        np.cumprod(np.full(n_rows, row_base, np.uint64)),
        np.cumprod(np.full(1 << _ROW_BITS, base, np.uint64)),
    )

"""Shingle sets, MinHash signatures, and pairwise similarity checks within a single task.

The pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from hearthbook.llm.arrays import lengths_to_bounds, unique_counts, run_bounds, mix64
from hearthbook.llm.words import TokenizedTexts

SIGNATURE_DTYPE = np.dtype("<u2")
_BITS_AT_ONCE = 2**25
_WORDS_AT_ONCE = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold for linking texts, and the MinHash LSH search parameters.

    ``tolerance`` bounds both the probability that a pair at the threshold shares no band,
    and the posterior probability that a pruned pair reaches the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 128
    hashes_per_step: int = 16
    tolerance: float = 1e-7

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self._miss_chance(1) > self.tolerance:
            raise ValueError(
                "The threshold must be in (0, 1], with enough hashes to find it."
            )

    @cached_property
    def band_width(self) -> int:
        """The maximum hashes per band within the tolerance, which minimizes candidate pairs."""
        widths = range(1, self.n_hashes + 1)
        return max(
            width for width in widths if self._miss_chance(width) <= self.tolerance
        )

    @property
    def n_bands(self) -> int:
        """The number of LSH bands per signature."""
        return self.n_hashes // self.band_width

    def posterior(self, matches: int, n_compared: int) -> float:
        """Return the probability that a pair reaches the threshold, given its hash matches.

        Under a uniform prior the similarity is Beta(matches + 1, mismatches + 1), whose upper
        tail equals the binomial lower tail computed here.
        """
        n, t = n_compared + 1, self.threshold
        return sum(
            math.comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(matches + 1)
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches to pass each pruning step, keyed by the number of hashes compared."""
        steps = [
            *range(self.hashes_per_step, self.n_hashes, self.hashes_per_step),
            self.n_hashes,
        ]
        return {
            n: next((m for m in range(n) if self.posterior(m, n) >= self.tolerance), n)
            for n in steps
        }

    def shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's sorted distinct shingles. A text without words is a single shingle."""
        words = TokenizedTexts(texts)
        shingles, bounds = words.ngrams(self.shingle_words)
        for index in np.flatnonzero(words.counts == 0):
            shingles[bounds[index]] = xxhash.xxh3_64_intdigest(
                texts[index].strip().encode()
            )
        return [
            unique_counts(shingles[start:end])[0]
            for start, end in zip(bounds, bounds[1:])
        ]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature per set: the low bits of its minimum hash under each permutation."""
        shingles = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = lengths_to_bounds([len(shingle_set) for shingle_set in shingle_sets])[
            :-1
        ]
        permuted = np.empty_like(shingles)
        min_hashes = [
            np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
            for factor in self._factors.astype(np.uint32)
        ]
        return np.stack(min_hashes, axis=1).astype(SIGNATURE_DTYPE)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature."""
        bands = signatures[:, : self.n_bands * self.band_width].reshape(
            -1, self.band_width
        )
        return (bands @ self._factors[: self.band_width]).reshape(-1, self.n_bands)

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that may still reach the threshold after all pruning steps."""
        matches = np.zeros(len(left), np.int64)
        n_compared = 0
        for end, min_matches in self.least_matches.items():
            step_hashes = signatures[:, n_compared:end]
            matches += (step_hashes[left] == step_hashes[right]).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            n_compared = end
            if not len(left):
                break
        return left, right

    @cached_property
    def _factors(self) -> np.ndarray:
        # Multiplying by an odd number permutes the integers modulo a power of two.
        return mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def _miss_chance(self, width: int) -> float:
        return (1 - self.threshold**width) ** (self.n_hashes // width)


def exact_jaccard(
    shingle_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of the given pairs, using bitsets of the shared shingles."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    counts = np.diff(run_bounds(shingles[order]))
    set_ids = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)[order]
    set_ids = set_ids[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    bounds = lengths_to_bounds(counts)

    intersection_sizes = np.zeros(len(left), np.int64)
    block_width = max(_BITS_AT_ONCE // len(shingle_sets), 64)
    for block_start in range(0, len(counts), block_width):
        block_counts = counts[block_start : block_start + block_width]
        membership = np.zeros(
            (len(shingle_sets), -(-len(block_counts) // 64) * 64), bool
        )
        rows = set_ids[bounds[block_start] : bounds[block_start + len(block_counts)]]
        membership[rows, np.repeat(np.arange(len(block_counts)), block_counts)] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        batch_size = max(_WORDS_AT_ONCE // bitsets.shape[1], 1)
        for start in range(0, len(left), batch_size):
            pairs = slice(start, start + batch_size)
            intersection = bitsets[left[pairs]] & bitsets[right[pairs]]
            intersection_sizes[pairs] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def least_connected(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the minimum node id in its connected component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots

"""A BM25 inverted index for batched threshold queries using block-max WAND.

Follows Ding and Suel (2011), with blocks that cover fixed ranges of document IDs.
This makes a query's cursors independent across blocks, so the search is vectorized in
NumPy over all queries and blocks, advancing one pivot per step.
"""

from __future__ import annotations

import numpy as np

from hearthbook.llm.arrays import (
    unique_counts,
    expand_ranges,
    find_in_sorted,
    run_bounds,
    segmented_cumsum,
)

_K1, _B = 1.2, 0.75
_FILTER_SLOTS_PER_TERM = 32
_CURSORS_AT_ONCE = 2**20
_ROUNDING_TOLERANCE = 1e-9


class Bm25Index:
    """An index over the documents ``terms[bounds[i]:bounds[i + 1]]`` for a fixed ``threshold``.

    A score is a document's BM25 score for a query's distinct terms, normalized by the
    document's score for its own terms. A query that contains the document scores 1.

    With ``sure_hits``, the threshold for document ``i`` is lowered so that any query matching
    ``sure_hits[i]`` of its terms reaches it. A term counts once per occurrence in the document.
    """

    def __init__(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        threshold: float,
        block_size: int = 8,
        sure_hits: np.ndarray | None = None,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be in (0, 1].")
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._vocabulary, term_ids = np.unique(terms, return_inverse=True)
        n_slots = _FILTER_SLOTS_PER_TERM * len(self._vocabulary)
        self._filter = np.zeros(1 << n_slots.bit_length(), bool)
        self._filter[self._filter_places(self._vocabulary)] = True

        lengths = np.diff(bounds)
        term, doc, term_freq = build_postings(term_ids, lengths)
        doc_freq = np.bincount(term)[term]
        weight = bm25_weights(
            term_freq, lengths[doc], doc_freq, len(lengths), len(terms)
        )
        self_scores = np.bincount(doc, weight, len(lengths))
        # Lower a document's effective threshold by scaling up its impacts proportionally.
        self._scales = np.ones(len(lengths))
        if sure_hits is not None:
            # Subtract half a hit so the minimum score has a margin for rounding errors.
            min_scores = (sure_hits[doc] - 0.5) * weight / term_freq / self_scores[doc]
            np.minimum.at(self._scales, doc, min_scores / threshold)
        self_scores = self_scores * self._scales
        # Sort documents by total weight to keep the block-max upper bounds tight.
        self._entries = np.argsort(self_scores, kind="stable")
        rank = np.argsort(self._entries)[doc]
        order = np.lexsort((rank, term))
        term, self._ranks = term[order], rank[order]
        self._impacts = (weight / self_scores[doc])[order]

        self._n_blocks = len(self_scores) // block_size + 1
        keys = term * self._n_blocks + self._ranks // block_size
        self._block_bounds = run_bounds(keys)
        starts = self._block_bounds[:-1]
        self._block_keys = keys[starts]
        self._block_max = np.maximum.reduceat(self._impacts, starts)

        rare_max = np.maximum.reduceat(self._impacts * self._is_rare(term), starts)
        rare_terms, self._rare_blocks = np.divmod(
            self._block_keys[rare_max > 0], self._n_blocks
        )
        self._rare_max = rare_max[rare_max > 0]
        self._rare_bounds = np.searchsorted(
            rare_terms, np.arange(len(self._vocabulary) + 1)
        )

    def search(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query IDs, document IDs and scores of matches at or above the threshold.

        Query ``i`` is ``terms[starts[i]:ends[i]]``; queries may overlap.
        """
        candidate_idx = np.flatnonzero(self._filter[self._filter_places(terms)])
        match_idx, term_ids = find_in_sorted(terms[candidate_idx], self._vocabulary)
        in_vocab_idx = candidate_idx[match_idx]
        query, positions = expand_ranges(
            np.searchsorted(in_vocab_idx, starts), np.searchsorted(in_vocab_idx, ends)
        )
        pairs = unique_counts(query << 32 | term_ids[positions])[0]
        query, term = pairs >> 32, pairs & 0xFFFFFFFF

        bounds = run_bounds(query)
        cumulative_cost = np.cumsum(
            self._rare_bounds[term + 1] - self._rare_bounds[term]
        )[bounds[:-1]]
        batch_bounds = bounds[run_bounds(cumulative_cost // _CURSORS_AT_ONCE)]
        hits = [(query[:0], query[:0], np.zeros(0))]
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            hits += self._search_blocks(query[start:end], term[start:end])
        queries, docs, scores = map(np.concatenate, zip(*hits))
        return queries, docs, scores * self._scales[docs]

    def _search_blocks(self, query: np.ndarray, term: np.ndarray) -> list[tuple]:
        """Search only the blocks where a query's rare terms can contribute half the threshold."""
        range_ids, positions = expand_ranges(
            self._rare_bounds[term], self._rare_bounds[term + 1]
        )
        lanes, lane_idx = np.unique(
            query[range_ids] * self._n_blocks + self._rare_blocks[positions],
            return_inverse=True,
        )
        lanes = lanes[
            np.bincount(lane_idx, self._rare_max[positions]) >= self._threshold / 2
        ]
        queries, blocks = np.divmod(lanes, self._n_blocks)
        starts = np.searchsorted(query, queries)
        ends = np.searchsorted(query, queries, "right")
        batch_bounds = run_bounds(np.cumsum(ends - starts) // _CURSORS_AT_ONCE)
        hits = []
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            lane, positions = expand_ranges(starts[start:end], ends[start:end])
            lane += start
            match_idx, block = find_in_sorted(
                term[positions] * self._n_blocks + blocks[lane], self._block_keys
            )
            hits += [
                (queries[hit_lanes], self._entries[ranks], scores)
                for hit_lanes, ranks, scores in self._wand(lane[match_idx], block)
            ]
        return hits

    def _wand(self, lane: np.ndarray, block: np.ndarray):
        """Run WAND on each lane (a query-block pair), with one cursor per term."""
        cursors = self._block_bounds[block]
        while len(lane):
            is_active = (
                np.bincount(lane, self._block_max[block])[lane] >= self._threshold
            )
            order = np.flatnonzero(is_active)[
                np.argsort((lane << 32 | self._ranks[cursors])[is_active])
            ]
            lane = lane[order]
            block = block[order]
            cursors = cursors[order]
            ranks = self._ranks[cursors]
            bounds = run_bounds(lane)
            starts, sizes = bounds[:-1], np.diff(bounds)

            # The pivot is the first document where the cumulative block maxima reach the threshold.
            below_threshold = (
                segmented_cumsum(self._block_max[block], bounds) < self._threshold
            )
            pivots = ranks[
                starts + np.minimum(np.add.reduceat(below_threshold, starts), sizes - 1)
            ]
            is_aligned = ranks[starts] == pivots
            on_pivot = ranks == np.repeat(pivots, sizes)
            scores = np.add.reduceat(self._impacts[cursors] * on_pivot, starts)
            is_hit = is_aligned & (scores >= self._threshold)
            yield lane[starts][is_hit], pivots[is_hit], scores[is_hit]

            # Advance cursors past the pivot if it was scored, otherwise up to the pivot.
            targets = np.repeat(pivots + is_aligned, sizes)
            ends = self._block_bounds[block + 1]
            lagging = np.flatnonzero(ranks < targets)
            while len(lagging):
                cursors[lagging] += 1
                lagging = lagging[cursors[lagging] < ends[lagging]]
                lagging = lagging[self._ranks[cursors[lagging]] < targets[lagging]]
            lane = lane[cursors < ends]
            block = block[cursors < ends]
            cursors = cursors[cursors < ends]

    def _is_rare(self, term: np.ndarray) -> np.ndarray:
        """Flag all postings except each document's most common, summing to under threshold / 2."""
        order = np.lexsort((-np.bincount(term)[term], self._ranks))
        cumulative_impacts = segmented_cumsum(
            self._impacts[order], run_bounds(self._ranks[order])
        )
        is_rare = np.empty(len(term), bool)
        is_rare[order] = cumulative_impacts >= self._threshold / 2
        return is_rare

    def _filter_places(self, terms: np.ndarray) -> np.ndarray:
        return terms.view(np.int64) & (len(self._filter) - 1)


def build_postings(term_ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the term ID, document ID and term frequency of each distinct term-document pair."""
    doc_ids = np.repeat(np.arange(len(lengths)), lengths)
    pairs, term_freq = unique_counts(term_ids << 32 | doc_ids)
    return pairs >> 32, pairs & 0xFFFFFFFF, term_freq


def bm25_weights(
    term_freq: np.ndarray,
    length: np.ndarray,
    spread: np.ndarray,
    n_docs: int,
    n_terms: int,
) -> np.ndarray:
    """Compute each posting's BM25 weight, where ``spread`` is its term's document frequency."""
    idf = np.log1p((n_docs - spread + 0.5) / (spread + 0.5))
    length_norm = _K1 * (1 - _B + _B * length * n_docs / max(n_terms, 1))
    return idf * term_freq * (_K1 + 1) / (term_freq + length_norm)

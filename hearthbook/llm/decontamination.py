"""Detect benchmark contamination in training documents using retrieval and verification.

Word n-grams from the benchmark items are indexed with BM25. Each document queries the index, and
every item that reaches its score threshold is verified against the document word by word.
Thresholds never exceed the minimum score of a true match, so retrieval has no false negatives.
The corpus is never shuffled: executors build the index in size-bounded shards and write them
to the shared scratch folder, and each task loads one shard at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hearthbook.llm.arrays import (
    lengths_to_bounds,
    expand_ranges,
    find_in_sorted,
    run_bounds,
)
from hearthbook.llm.bm25 import Bm25Index, bm25_weights, build_postings
from hearthbook.llm.files import create, create_output_folder, open_file, chunk_by_size
from hearthbook.llm.tasks import map_text_stream
from hearthbook.llm.words import TokenizedTexts, hash_ngrams
from hearthbook.session import distribute_library
from hearthbook.sources.scratch import materialize, new_scratch_location, scratch_scope

SHARD_CHARACTERS = 2**23
_MIN_ITEM_CHARACTERS = 64
# Number of document words a task buffers before each pass over the index shards.
_PORTION_WORDS = 2**22
_MIN_TEXT_WORDS = 64

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "bm25_share": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
            "leaked": pa.string(),
        }
    )
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for candidate retrieval and leak verification.

    An item is retrieved when the n-grams it shares with a document reach ``min_bm25_share`` of
    its BM25 self-score, or the minimum score of a true match if that is lower. This setting
    therefore never causes a false negative.

    Matches are scored per passage using unigrams. Passages are ``passage_words`` words long with
    50% overlap. Long items are scored in parts of half that length, so each part of a quoted
    item is fully contained in at least one passage.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    ``run_words`` that occur in both the item and the document. A match requires ``min_overlap``
    in either field and ``min_words`` covered words in total (the whole item if it is shorter).
    Otherwise, ``excerpt_words`` consecutive words from the item also count as a match.
    """

    passage_words: int = 128
    min_bm25_share: float = 0.35
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 10
    excerpt_words: int = 13

    def __post_init__(self):
        if min(self.run_words, self.min_words) < 1:
            raise ValueError("run_words and min_words must be at least 1.")


def split_items(items_df: DataFrame) -> DataFrame:
    """Split each item's ``text`` and return ``item_id``, ``question`` and ``answer`` columns.

    In order of precedence, the answer starts at the last ``Answer:`` label, after the last
    non-trailing question mark, or at the last sentence. A single sentence gets an empty answer.
    """
    patterns = (
        r"(?is)\A(.*)(\banswer\s*:.*)",
        r"(?s)\A(.*\?)(\s+\S.*)",
        r"(?s)\A(.*[.!])(\s+\S.*)",
    )
    question, answer = F.col("text"), F.lit("")
    for pattern in reversed(patterns):
        is_match = F.col("text").rlike(pattern)
        question = F.when(is_match, F.regexp_extract("text", pattern, 1)).otherwise(
            question
        )
        answer = F.when(is_match, F.regexp_extract("text", pattern, 2)).otherwise(
            answer
        )
    return items_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items_df: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_characters: int = SHARD_CHARACTERS,
) -> DataFrame:
    """Return one row per document and leaked item (``item_id``, ``question``, ``answer``).

    Output columns are ``doc_id``, ``item_id``, the best passage's ``bm25_share``,
    ``question_overlap``, ``answer_overlap`` (null for a field with no words) and ``leaked``
    (``question``, ``answer``, ``both`` or ``excerpt``). Matching ignores case, punctuation
    and whitespace.

    Null or empty texts and items with no words never match. Items are deduplicated, but
    identical items with different ids each match. Rows of ``documents`` are evaluated
    independently, regardless of id. Other columns are ignored. The result is empty if either
    input is empty.
    """
    matches = _build_matches_column(items_df, rules, shard_characters).alias("matches")
    return documents.select("doc_id", matches).select("doc_id", F.inline("matches"))


def drop_contaminated(
    documents: DataFrame, items_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Filter out the documents that ``find_leaks`` would flag, preserving all columns."""
    return documents.where(
        F.size(_build_matches_column(items_df, rules, SHARD_CHARACTERS)) == 0
    )


def _build_matches_column(
    items_df: DataFrame, rules: LeakRules, shard_characters: int
) -> Column:
    shards = _store_index(items_df, rules, shard_characters)
    return map_text_stream(
        partial(_match_texts, shards), from_arrow_type(_MATCHES_TYPE)
    )


def _match_texts(
    shards: Sequence[str], chunks: Iterator[list[str]]
) -> Iterator[pa.Array]:
    def get_chunk_size(chunk: tuple[np.ndarray, np.ndarray]) -> int:
        return int(np.maximum(np.diff(chunk[1]), _MIN_TEXT_WORDS).sum())

    hashed_chunks = (
        (words.hashes, words.bounds) for words in map(TokenizedTexts, chunks)
    )
    for batch in map(
        list, chunk_by_size(hashed_chunks, get_chunk_size, _PORTION_WORDS)
    ):
        batch_matches = [[[] for _ in bounds[1:]] for _, bounds in batch]
        for location in shards:
            with open_file(location) as stream:
                shard_index = pickle.load(stream)
            for chunk, chunk_matches in zip(batch, batch_matches):
                for matches, shard_matches in zip(
                    chunk_matches, shard_index.matches(*chunk)
                ):
                    matches += shard_matches
            del shard_index
        batch.clear()
        yield from (
            pa.array(chunk_matches, _MATCHES_TYPE) for chunk_matches in batch_matches
        )


def _store_index(
    items_df: DataFrame, rules: LeakRules, shard_characters: int
) -> list[str]:
    """Write a sharded item index using global term statistics and return the shard locations."""
    spark = items_df.sparkSession
    distribute_library(spark.sparkContext)
    folder = create_output_folder(spark, new_scratch_location(spark)).location

    def decode_sorted_items(shard: pa.Table) -> list[tuple]:
        columns = ("item_id", "question", "answer")
        sorted_shard = shard.sort_by([(name, "ascending") for name in columns])
        rows = zip(*(sorted_shard[name].to_pylist() for name in columns))
        return [
            (row[0], *(text.decode(errors="replace") for text in row[1:]))
            for row in rows
        ]

    def compute_shard_stats(shard: pa.Table) -> pa.Table:
        parts = _ItemParts(
            TokenizedTexts(
                [text for item in decode_sorted_items(shard) for text in item[1:]]
            ),
            rules,
        )
        totals = {
            "shard": shard["shard"][0].as_py(),
            "n_parts": len(parts.lengths),
            "n_words": parts.lengths.sum(),
        }
        term_columns = {
            "term": parts.vocabulary.view(np.int64),
            "spread": parts.spreads,
        }
        total_columns = {
            name: np.full_like(parts.spreads, total) for name, total in totals.items()
        }
        return pa.table(term_columns | total_columns)

    def write_shard(shard: pa.Table, terms: pa.Table) -> pa.Table:
        shard_index = _BenchmarkIndex(decode_sorted_items(shard), rules)
        order = np.argsort(terms["term"].to_numpy().view(np.uint64))
        shard_index.parts.weigh(
            terms["spread"].to_numpy()[order], n_parts or 0, n_words or 0
        )
        location = f"{folder}/shard-{shard['shard'][0].as_py():06d}"
        with create(location) as stream:
            pickle.dump(shard_index, stream, pickle.HIGHEST_PROTOCOL)
        return pa.table({"location": [location]})

    with scratch_scope():
        sharded_df, n_shards = _assign_shards(items_df, shard_characters)
        by_shard = sharded_df.repartition(n_shards, "shard").groupBy("shard")
        stats_schema = "term long, spread long, shard long, n_parts long, n_words long"
        stats_df = materialize(by_shard.applyInArrow(compute_shard_stats, stats_schema))
        sizes_df = stats_df.select("shard", "n_parts", "n_words").distinct()
        n_parts, n_words = sizes_df.agg(F.sum("n_parts"), F.sum("n_words")).first()
        doc_freqs_df = stats_df.groupBy("term").agg(F.sum("spread").alias("spread"))
        terms_df = (
            stats_df.select("shard", "term")
            .join(doc_freqs_df, "term")
            .repartition(n_shards, "shard")
        )
        locations_df = by_shard.cogroup(terms_df.groupBy("shard")).applyInArrow(
            write_shard, "location string"
        )
        return sorted(location for (location,) in locations_df.collect())


def _assign_shards(items_df: DataFrame, shard_characters: int) -> tuple[DataFrame, int]:
    """Return deduplicated items with binary text and a ``shard`` id, plus the shard count."""
    distinct_df = materialize(
        items_df.selectExpr(
            "bigint(item_id) AS item_id",
            "coalesce(question, '') AS question",
            "coalesce(answer, '') AS answer",
        ).distinct()
    )
    item_size = F.greatest(
        F.length("question") + F.length("answer"), F.lit(_MIN_ITEM_CHARACTERS)
    )
    n_shards = 1
    while True:
        shard = F.pmod(F.xxhash64(*distinct_df.columns), F.lit(n_shards))
        # Items cannot be split, so exclude each shard's largest item from the size limit.
        sizes_df = distinct_df.groupBy(shard).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_shard_size = sizes_df.agg(F.max("size")).first()[0] or 0
        if max_shard_size <= shard_characters:
            break
        n_shards = n_shards * max_shard_size // shard_characters + 1
    binary_columns = (F.col(name).cast("binary") for name in ("question", "answer"))
    return (
        distinct_df.select("item_id", *binary_columns, shard.alias("shard")),
        n_shards,
    )


class _ItemParts:
    """Tokenized benchmark items, split into parts for scoring against document passages."""

    def __init__(self, words: TokenizedTexts, rules: LeakRules):
        self.stride = max(rules.passage_words // 2, 1)
        item_lengths = np.diff(words.bounds[::2])
        part_counts = -(-item_lengths // self.stride)
        item_indices, part_offsets = expand_ranges(
            np.zeros_like(part_counts), part_counts
        )
        self.lengths = (item_lengths[item_indices] + part_offsets) // part_counts[
            item_indices
        ]
        self._item_bounds = lengths_to_bounds(part_counts)

        self.vocabulary, token_ids = np.unique(words.hashes, return_inverse=True)
        term_ids, part_ids, term_freqs = build_postings(token_ids, self.lengths)
        order = np.argsort(part_ids, kind="stable")
        self._term = term_ids[order]
        self._part = part_ids[order]
        self._frequency = term_freqs[order]
        self._bounds = run_bounds(self._part)
        self.spreads = np.bincount(term_ids)
        self.weigh(self.spreads, len(self.lengths), len(words.hashes))

    def weigh(self, doc_freqs: np.ndarray, n_parts: int, n_words: int) -> None:
        """Set normalized BM25 weights from each term's document frequency across all parts."""
        lengths = self.lengths[self._part]
        weights = bm25_weights(
            self._frequency, lengths, doc_freqs[self._term], n_parts, n_words
        )
        self._shares = weights / np.bincount(self._part, weights)[self._part]

    def best_share(self, item_idx: int, passages: _PassageIndex) -> float:
        """Return the best passage score of any part of the item, normalized by its self-score."""
        best_score = 0.0
        for part_id in range(*self._item_bounds[item_idx : item_idx + 2]):
            postings = slice(*self._bounds[part_id : part_id + 2])
            score = passages.best_sum(
                self.vocabulary[self._term[postings]], self._shares[postings]
            )
            best_score = max(best_score, round(score, 9))
            if best_score == 1:
                break
        return best_score


class _BenchmarkIndex:
    """BM25 index over a shard of benchmark items, with their word hashes for verification."""

    def __init__(self, items: Sequence[tuple[int | None, str, str]], rules: LeakRules):
        self._rules = rules
        self._ids = [item[0] for item in items]
        words = TokenizedTexts([text for item in items for text in item[1:]])
        self._hashes = words.hashes
        self._bounds = words.bounds
        self.parts = _ItemParts(words, rules)

        # An item shorter than the n-gram size is indexed as a single n-gram of its own length.
        starts = words.bounds[:-1:2]
        item_lengths = np.diff(words.bounds[::2])
        ngram_lengths = np.minimum(item_lengths, rules.run_words)
        self._indexes: list[tuple[int, np.ndarray, Bm25Index]] = []
        for length in np.unique(ngram_lengths[item_lengths > 0]).tolist():
            item_indices = np.flatnonzero(ngram_lengths == length)
            ngram_counts = item_lengths[item_indices] - length + 1
            positions = expand_ranges(
                starts[item_indices], starts[item_indices] + ngram_counts
            )[1]
            ngrams = hash_ngrams(words.hashes, length)[positions]
            # Minimum number of n-grams needed to cover the words that a match requires.
            min_hits = -(
                -np.minimum(item_lengths[item_indices], rules.min_words) // length
            )
            index = Bm25Index(
                ngrams,
                lengths_to_bounds(ngram_counts),
                rules.min_bm25_share,
                sure_hits=min_hits,
            )
            self._indexes.append((length, item_indices, index))

    def matches(self, hashes: np.ndarray, bounds: np.ndarray) -> list[list[dict]]:
        """Return the matches per text, where text ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""
        # Matching n-grams can occur anywhere in a text, so use the whole text as one query.
        candidates_by_text: dict[int, list[int]] = {}
        for length, item_indices, index in self._indexes:
            ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
            text_indices, entries, _ = index.search(
                hash_ngrams(hashes, length), bounds[:-1], ends
            )
            for text_idx, item_idx in zip(text_indices, item_indices[entries]):
                candidates_by_text.setdefault(text_idx, []).append(item_idx)

        result: list[list[dict]] = [[] for _ in bounds[1:]]
        for text_idx, candidates in candidates_by_text.items():
            words = hashes[bounds[text_idx] : bounds[text_idx + 1]]
            doc_ngrams, passages = _NgramIndex(words), None
            for item_idx in candidates:
                if overlap := self._verify(item_idx, doc_ngrams):
                    passages = passages or _PassageIndex(words, self.parts.stride)
                    score = self.parts.best_share(item_idx, passages)
                    result[text_idx].append(
                        {"item_id": self._ids[item_idx], "bm25_share": score} | overlap
                    )
        return result

    def _verify(self, item_idx: int, doc_ngrams: _NgramIndex) -> dict | None:
        start, answer_start, end = self._bounds[2 * item_idx : 2 * item_idx + 3]
        words = self._hashes[start:end]
        covered = doc_ngrams.cover(words, min(self._rules.run_words, len(words)))
        if covered.sum() < min(self._rules.min_words, len(covered)):
            return None
        masks = {
            "question": covered[: answer_start - start],
            "answer": covered[answer_start - start :],
        }
        ratios = {name: float(mask.mean()) for name, mask in masks.items() if len(mask)}
        leaked = [
            name for name, ratio in ratios.items() if ratio >= self._rules.min_overlap
        ]
        if not leaked and not doc_ngrams.cover(words, self._rules.excerpt_words).any():
            return None
        overlaps = {f"{name}_overlap": ratio for name, ratio in ratios.items()}
        return {
            **overlaps,
            "leaked": "both" if len(leaked) == 2 else next(iter(leaked), "excerpt"),
        }


class _PassageIndex:
    """Inverted index from a document's words to the passages that contain them."""

    def __init__(self, words: np.ndarray, stride: int):
        last_passage = max(-(-len(words) // stride) - 2, 0)
        stride_ids = np.arange(len(words)) // stride
        words = np.tile(words, 2)
        passages = np.concatenate([stride_ids - 1, stride_ids]).clip(0, last_passage)
        order = np.lexsort((passages, words))
        unique_indices = order[run_bounds(words[order], passages[order])[:-1]]
        self._words = words[unique_indices]
        self._passages = passages[unique_indices]

    def best_sum(self, terms: np.ndarray, weights: np.ndarray) -> float:
        """Return the maximum total weight of the given distinct terms in any one passage."""
        ranges = (
            np.searchsorted(self._words, terms, side) for side in ("left", "right")
        )
        term_indices, positions = expand_ranges(*ranges)
        return float(
            np.bincount(self._passages[positions], weights[term_indices]).max(initial=0)
        )


class _NgramIndex:
    """A document's sorted n-gram hashes, computed lazily and cached per n-gram length."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._sorted: dict[int, np.ndarray] = {}

    def cover(self, item_words: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of ``item_words`` covered by ``length``-grams shared with the document."""
        if length not in self._sorted:
            self._sorted[length] = np.sort(hash_ngrams(self._words, length))
        starts = find_in_sorted(hash_ngrams(item_words, length), self._sorted[length])[
            0
        ]
        covered = np.zeros(len(item_words), bool)
        covered[starts[:, None] + np.arange(length)] = True
        return covered

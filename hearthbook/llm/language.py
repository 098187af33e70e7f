"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. An n-gram's vector is the product of its
letters' vectors, each rotated by its position. A text's vector is the sum over its n-grams,
and a language's prototype is the sum over its texts. The predicted language is the one whose
prototype has the highest cosine similarity to the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.arrays import unique_counts, run_bounds, mix64
from hearthbook.llm.tasks import Batches, map_batches, map_texts, text_chunks
from hearthbook.llm.words import to_lowercase_code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_CODE_BITS = 18
_NGRAMS_AT_ONCE, _TEXTS_AT_ONCE = 512, 64
# An n-gram's vector is computed once per chunk, so larger chunks amortize that cost.
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class Hypervectors:
    """Text-to-hypervector encoder. Letter vectors are derived from the seed and never stored."""

    dimensions: int = 4096
    ngram: int = 3
    seed: int = 1

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64 or not 1 <= self.ngram <= 3:
            raise ValueError(
                "Dimensions must be a multiple of 64, and n-grams 1 to 3 letters."
            )

    def bundle(
        self, texts: Sequence[str], groups: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one vector per text, or per group of texts if ``groups`` is given.

        Consecutive non-letters collapse to one space. An n-gram that occurs ``k`` times in a
        text has weight ``1 + floor(log2(k))``, so that a repeated line cannot dominate.
        """
        groups = np.arange(len(texts)) if groups is None else groups
        ngrams, ngram_ids, text_ids, counts = self._count_ngrams(texts)
        weights = np.frexp(counts)[1]
        vectors = np.zeros((groups.max() + 1, self.dimensions), np.float32)
        bounds = run_bounds(ngram_ids // _NGRAMS_AT_ONCE)
        for start, end in zip(bounds, bounds[1:]):
            ngram_batch = ngrams[ngram_ids[start] : ngram_ids[end - 1] + 1]
            rows, row_indices = np.unique(
                groups[text_ids[start:end]], return_inverse=True
            )
            flat_indices = (
                row_indices * len(ngram_batch) + ngram_ids[start:end] - ngram_ids[start]
            )
            weight_sums = np.bincount(
                flat_indices, weights[start:end], len(rows) * len(ngram_batch)
            )
            vectors[rows] += weight_sums.reshape(len(rows), -1).astype(
                np.float32
            ) @ self._bind(ngram_batch)
        return vectors

    def letter_bits(self, codes: np.ndarray) -> np.ndarray:
        """Return the vectors of code points as packed bits, where a set bit encodes -1."""
        seeds = mix64(codes.astype(np.uint64) + np.uint64(self.seed << _CODE_BITS))
        word_indices = np.arange(1, self.dimensions // 64 + 1, dtype=np.uint64)
        return mix64(seeds[:, None] + mix64(word_indices)).view(np.uint8)

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        # On packed bits, rotation is a roll by whole bytes and multiplication is XOR.
        bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position in range(self.ngram):
            codes = ngrams >> (_CODE_BITS * position) & (2**_CODE_BITS - 1)
            letters, letter_indices = np.unique(codes, return_inverse=True)
            bits ^= np.roll(self.letter_bits(letters), position, axis=1)[letter_indices]
        return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)

    def _count_ngrams(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the distinct n-grams, then n-gram id, text id and count arrays in that sort order."""
        codes, bounds = to_lowercase_code_points(texts, "LM")
        keep_mask = codes != 0
        keep_mask[1:] |= codes[:-1] != 0
        keep_mask[bounds[:-1]] = True
        text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))[
            keep_mask
        ]
        codes = codes[keep_mask]
        n_windows = max(len(codes) - self.ngram + 1, 0)
        packed = np.zeros(n_windows, np.int64)
        for position in range(self.ngram):
            packed = packed << _CODE_BITS | codes[position : position + n_windows]
        is_valid = (text_ids[:n_windows] == text_ids[self.ngram - 1 :]) & (packed != 0)
        encoded = pa.array(packed[is_valid]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        pairs, counts = unique_counts(ngram_ids << 32 | text_ids[:n_windows][is_valid])
        return encoded.dictionary.to_numpy(), pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class LanguageProfiles:
    """A unit-length prototype for each language, sorted by language name."""

    vectors: Hypervectors
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and its cosine similarity to that prototype, clipped at 0."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        chunks = np.array_split(
            self.vectors.bundle(texts), len(texts) // _TEXTS_AT_ONCE + 1
        )
        cosines = np.concatenate(
            [_normalize_rows(chunk) @ self.prototypes.T for chunk in chunks]
        ).round(9)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(self.languages)[cosines.argmax(axis=1)]
        scores = cosines.max(axis=1).clip(0, 1)
        return np.where(has_letter, predictions, UNDETERMINED), scores * has_letter


def learn_profiles(
    documents: DataFrame, vectors: Hypervectors = Hypervectors()
) -> LanguageProfiles:
    """Build one prototype per language from the ``text`` of all rows with a ``lang``.

    Duplicate rows are each counted, and a language whose texts contain no letters is
    skipped. Each task emits one partial sum per language, regardless of language skew.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = defaultdict(lambda: np.zeros(vectors.dimensions, np.int64))
        for batch in batches:
            languages = iter(batch["lang"].to_pylist())
            for texts in text_chunks(batch["text"], _CHUNK_BYTES):
                names, groups = np.unique(
                    [next(languages) for _ in texts], return_inverse=True
                )
                for name, vector in zip(names.tolist(), vectors.bundle(texts, groups)):
                    sums[name] += vector.astype(np.int64)
                _check_language_count(len(sums))
        for name, total in sums.items():
            yield pa.record_batch({"lang": [name], "total": [total]})

    labelled = documents.selectExpr("string(lang) AS lang", "text").dropna()
    totals = (
        map_batches(labelled, compute_partial_sums, "lang string, total array<long>")
        .select("lang", F.posexplode("total"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(pos, value))).value AS total"))
        .filter("exists(total, value -> value != 0)")
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    _check_language_count(len(totals))
    sums = (
        totals["total"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.dimensions)
    )
    return LanguageProfiles(
        vectors, tuple(totals["lang"].to_pylist()), _normalize_rows(sums)
    )


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (0 to 1), using only each row's full ``text``.

    The result is ``und`` and 0 if the text is null or has no letters, or if ``profiles`` is
    empty. Ties go to the language whose name sorts first. All rows and columns are kept.
    """
    return (
        documents.drop("lang_pred", "score")
        .select(
            F.struct("*").alias("document"),
            _predict_language(profiles).alias("prediction"),
        )
        .select("document.*", "prediction.*")
    )


def keep_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.05,
) -> DataFrame:
    """Filter to rows in one of ``languages``, which defaults to all learned languages.

    The default ``min_score`` is about three times the cosine similarity of two unrelated
    vectors of the default size, so it rejects only texts that resemble no language. If
    ``profiles`` is empty there is nothing to compare with, and only texts without letters
    are dropped.
    """
    if not profiles.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    allowed_languages = [
        name for name in languages or profiles.languages if name != UNDETERMINED
    ]
    return (
        documents.select(
            F.struct("*").alias("document"), _predict_language(profiles).alias("found")
        )
        .filter(
            F.col("found.lang_pred").isin(allowed_languages)
            & (F.col("found.score") >= min_score)
        )
        .select("document.*")
    )


def _predict_language(profiles: LanguageProfiles) -> Column:
    broadcast_profiles = SparkSession.active().sparkContext.broadcast(profiles)

    def predict(texts: list[str]) -> pa.Array:
        return pa.StructArray.from_arrays(
            broadcast_profiles.value.predict(texts), ["lang_pred", "score"]
        )

    return map_texts(
        predict, "struct<lang_pred string, score double>", "text", _CHUNK_BYTES
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize integer-valued rows, leaving all-zero rows unchanged."""
    vectors_f64 = vectors.astype(np.float64)
    return vectors_f64 / np.maximum(
        np.linalg.norm(vectors_f64, axis=1, keepdims=True), 1
    )


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column holds over {MAX_LANGUAGES} different values."
        )

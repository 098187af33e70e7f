"""Tests for the Jaccard similarity join against a brute-force reference."""

import itertools

import numpy as np
import pytest

from hearthbook.llm import minhash
from hearthbook.llm.jaccard import STRIPE_SHINGLES, drop_near_duplicates, jaccard_join
from hearthbook.llm.minhash import SimilarityConfig
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import collect_sorted_rows

SEQUENTIAL_WORDS = [f"w{i}" for i in range(400)]
TEXTS = [
    *(
        apply_random_edits(generate_text("crowd", 150), seed, seed % 5)
        for seed in range(60)
    ),
    *(" ".join(SEQUENTIAL_WORDS[start : start + 100]) for start in range(0, 200, 8)),
    *(
        f"{generate_text('shared', 60)} {generate_text(seed, 4 * seed)}"
        for seed in range(20)
    ),
    *(
        apply_random_edits(generate_text("long", 30_000), seed, 200)
        for seed in range(2)
    ),
    # 8, 10 and 11 shingles: similarity exactly at the threshold (8/10) and just below it (8/11).
    *(" ".join(SEQUENTIAL_WORDS[350 : 350 + length]) for length in (12, 14, 15)),
    *(None, "", " \n", "?!", "?!", "...", "Two words", "two, WORDS!", "words two"),
]


def brute_force_clusters(texts):
    def build_shingles(text):
        words = tokenize_words(text) or [(text or "").strip()]
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingle_sets = list(map(build_shingles, texts))
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for left, right in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            min_id, max_id = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, degrees))


@pytest.mark.parametrize("stripe_shingles", [STRIPE_SHINGLES, 4000])
def test_clusters_and_degrees_match_brute_force(spark, stripe_shingles):
    rows = [*enumerate(TEXTS), *[(3, TEXTS[3])] * 3, (None, TEXTS[0])]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(
        jaccard_join(docs_df, stripe_shingles=stripe_shingles)
    ) == brute_force_clusters(TEXTS)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 1, 1)),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, "alone"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (9, "same id"), (9, "other text")])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text_hash") == [
        (n, "text_hash") for n in (None, 2, 7, 9)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**24 * (1 - grid) ** 8
    expected = density[grid >= 0.8].sum() / density.sum()
    assert SimilarityConfig().posterior(24, 32) == pytest.approx(expected, rel=1e-3)


def test_pruning_drops_dissimilar_pairs_without_false_negatives():
    config = SimilarityConfig()
    base_text = generate_text("base", 400)
    shingle_sets = config.shingle_sets(
        [base_text, *(apply_random_edits(base_text, n, n % 60) for n in range(600))]
    )
    left = np.zeros(600, int)
    right = np.arange(1, 601)
    similarities = minhash.exact_jaccard(shingle_sets, left, right)
    is_candidate = np.isin(
        right, config.prune(config.signatures(shingle_sets), left, right)[1]
    )
    assert is_candidate[similarities >= 0.8].all() and (similarities >= 0.8).sum() > 50
    assert is_candidate[similarities < 0.5].mean() < 0.05


def test_exact_jaccard_is_independent_of_batch_size(monkeypatch):
    rng = np.random.default_rng(1)
    shingle_sets = [np.unique(rng.integers(0, 500, 300, np.uint64)) for _ in range(9)]
    left, right = np.triu_indices(9, 1)
    monkeypatch.setattr(minhash, "_BITS_AT_ONCE", 1000)
    monkeypatch.setattr(minhash, "_WORDS_AT_ONCE", 10)
    assert minhash.exact_jaccard(shingle_sets, left, right).tolist() == [
        len(np.intersect1d(shingle_sets[a], shingle_sets[b]))
        / len(np.union1d(shingle_sets[a], shingle_sets[b]))
        for a, b in zip(left, right)
    ]

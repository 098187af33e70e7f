"""Tests for maximum inner-product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hearthbook.llm.dimension_scan import TopKScan, SearchSpace
from hearthbook.llm.neighbours import build_index, measure_recall, nearest_neighbours
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_sorted_rows


def embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def every(embeddings_df, step=1):
    return embeddings_df.filter(f"vec_id % {step} = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )


def generate_vectors(distribution, n_rows=2000, dimensions=48):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((n_rows, dimensions))
    if distribution != "even":
        vectors += (
            2 * rng.standard_normal((20, dimensions))[rng.integers(0, 20, n_rows)]
        )
        vectors *= rng.lognormal(0, 0.5, (n_rows, 1))
    if distribution == "copies":
        vectors[::3] = vectors[0] * 3
    return vectors.astype(np.float32).astype(np.float64)


def brute_force_knn(vectors, step, k):
    for query_id in range(0, len(vectors), step):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


@pytest.mark.parametrize("shape", ["even", "clustered", "copies"])
def test_recall_across_multiple_shards_and_query_blocks(spark, shape):
    vectors = generate_vectors(shape)
    embeddings_df = embeddings(spark, enumerate(vectors))
    index = build_index(
        embeddings_df, sample_rows=1000, shard_values=48 * 300, block_columns=16
    )
    neighbours_df = nearest_neighbours(
        index, every(embeddings_df, 20), block_values=48 * 30
    )
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(vectors, 20, 20)
    }
    recall = len(
        expected
        & set(collect_sorted_rows(neighbours_df, "query_id", "vec_id", "score"))
    ) / len(expected)
    assert recall >= 0.9

    ids_by_shard = collect_sorted_rows(
        index.segments.groupBy("shard").agg({"ids": "collect_list"})
    )
    shard_sizes = [sum(map(len, id_buffers)) // 8 for _, id_buffers in ids_by_shard]
    assert sum(shard_sizes) == len(vectors) and max(shard_sizes) < 650
    if shape == "even":
        assert measure_recall(
            index, every(embeddings_df, 20), neighbours_df
        ) == pytest.approx(recall)


def test_finds_high_norm_outliers_outside_training_sample(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((20, 48))[rng.integers(0, 20, 6000)]
    vectors += 0.3 * rng.standard_normal(vectors.shape)
    ids_by_hash = collect_sorted_rows(
        spark.range(len(vectors)).selectExpr("xxhash64(id, 1)", "id")
    )
    unsampled_ids = [vec_id for _, vec_id in ids_by_hash[-30:]]
    vectors[unsampled_ids] = 50 * rng.standard_normal((30, 48))
    vectors = vectors.astype(np.float32).astype(np.float64)
    embeddings_df = embeddings(spark, enumerate(vectors))
    neighbours_df = nearest_neighbours(
        build_index(embeddings_df, sample_rows=2000), every(embeddings_df, 15)
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, 15, 20)
    }
    recall = len(
        expected & set(collect_sorted_rows(neighbours_df, "query_id", "vec_id"))
    ) / len(expected)
    assert recall >= 0.95


def test_exact_search_breaks_ties_by_id(spark):
    vectors = generate_vectors("copies", 300)
    embeddings_df = embeddings(spark, enumerate(vectors))
    index = build_index(embeddings_df, shard_values=48 * 40)
    neighbours_df = nearest_neighbours(
        index, every(embeddings_df, 10), recall=1, epsilon=math.inf
    )
    assert collect_sorted_rows(neighbours_df) == list(brute_force_knn(vectors, 10, 20))


def test_early_abandoning_prunes_most_candidates_and_preserves_recall():
    vectors = generate_vectors("clustered", dimensions=255)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    space = SearchSpace.random(255, 1.0, seed=1)
    ids = np.arange(len(vectors))
    scan = TopKScan(space, ids[::50], vectors[::50], k=5, epsilon=2.1)
    for batch_ids in np.array_split(ids, 20):
        blocks = np.array_split(space.stored_points(vectors[batch_ids]), 8, axis=1)
        scan.visit(np.arange(40), batch_ids, blocks, vectors[batch_ids])
    assert scan.n_abandoned > 0.8 * 40 * len(vectors)
    expected_ids = np.reshape(
        [row[2] for row in brute_force_knn(vectors, 50, 5)], (40, 5)
    )
    assert (
        np.mean([np.isin(*pair) for pair in zip(expected_ids, scan.best_ids)]) >= 0.98
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2]),
        (3, [-1, 5]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 4),
    ]
    embeddings_df = with_conflicting_columns(embeddings(spark, rows))
    assert collect_sorted_rows(
        nearest_neighbours(build_index(embeddings_df), every(embeddings_df))
    ) == [
        (1, 1, 2, 2),
        (1, 2, 3, -1),
        (2, 1, 1, 2),
        (2, 2, 3, -2),
        (3, 1, 1, -1),
        (3, 2, 2, -2),
    ]
    assert nearest_neighbours(
        build_index(embeddings(spark, [])), every(embeddings_df)
    ).isEmpty()

"""Approximate maximum inner product search over inverted lists of rotated column blocks.

Vectors are clustered by direction into inverted lists, which are assigned to size-bounded shards.
Queries are routed in size-bounded blocks to only the shards whose lists they probe, and
``dimension_scan`` searches each shard. Only a few calibration queries are ever broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.llm.arrays import lengths_to_bounds, expand_ranges, run_bounds, mix64
from hearthbook.llm.dimension_scan import TopKScan, SearchSpace, normalize_rows
from hearthbook.llm.tasks import Batches, map_batches
from hearthbook.operators.skew import lookup_join
from hearthbook.session import distribute_library, task_count
from hearthbook.sources.scratch import materialize

SAMPLE_ROWS = 40_000
SHARD_VALUES = 2**21
QUERY_BLOCK_VALUES = 2**19
BLOCK_COLUMNS = 32
EPSILON = 2.1

_SAMPLE_VALUES = 2**24
_SAMPLE_ROWS_PER_LIST = 16
_SEGMENT_PER_MEAN_LIST = 1.5
_KMEANS_ITERATIONS = 8
_CALIBRATION_QUERIES = 300
_ROWS_PER_CHUNK = 1024


@dataclass(frozen=True)
class _InvertedLists:
    """Inverted list centroids and layout. List ``i`` spans segments ``bounds[i]:bounds[i + 1]``.

    ``largest_norms[i]`` is an upper bound on the vector norms in list ``i``, and ``radius`` is an
    upper bound on the distance between any normalized vector and its centroid.
    """

    centres: np.ndarray
    bounds: np.ndarray
    shard_of_segment: np.ndarray
    largest_norms: np.ndarray | float = 1.0
    radius: float = 2.0

    def lists_of(self, segments: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, segments, "right") - 1

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all lists for each query by inner product upper bound, in descending order."""
        upper_bounds = (
            normalize_rows(vectors) @ self.centres.T + self.radius
        ) * self.largest_norms
        return np.argsort(-upper_bounds, axis=1, kind="stable")

    def segments_of(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        list_ids = _nearest_centroids(vectors, self.centres)
        salts = (mix64(ids.view(np.uint64)) >> 1).view(np.int64)
        return self.bounds[list_ids] + salts % np.diff(self.bounds)[list_ids]

    def probes(
        self, vectors: np.ndarray, n_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (query index, segment) pairs to probe, as two parallel arrays."""
        lists = np.sort(self.ranked(vectors)[:, :n_probes], axis=1)
        probe_idx, segments = expand_ranges(
            self.bounds[lists.ravel()], self.bounds[lists.ravel() + 1]
        )
        return probe_idx // lists.shape[1], segments


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors as materialized ``segments``, plus the metadata for query routing."""

    segments: DataFrame
    space: SearchSpace
    lists: _InvertedLists

    def probes_for(self, queries: DataFrame, recall: float, k: int) -> int:
        """Return the minimum number of lists to probe to reach the target top-``k`` recall.

        Calibrated by brute-force search over all indexed vectors, using a hash-based sample of
        ``queries`` (``id``, ``embedding``). For queries outside the sample it is an estimate.
        """
        sample = (
            queries.orderBy(F.xxhash64("id", F.lit("trial")))
            .limit(_CALIBRATION_QUERIES)
            .toArrow()
        )
        if not len(sample):
            return len(self.lists.centres)
        vectors = _to_matrix(
            sample["embedding"].combine_chunks(), self.space.dimensions
        )
        search = partial(_partition_top_k, sample["id"].to_numpy(), vectors, k)
        segments = self.segments.select("segment", "ids", "vectors")
        candidates = map_batches(
            segments, search, "trial long, segment long, score double"
        )
        rank_window = Window.partitionBy("trial").orderBy(F.desc("score"), "segment")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        top_k = ranked.filter(F.col("rank") <= k).toArrow()
        if not len(top_k):
            return len(self.lists.centres)
        list_ranks = np.argsort(self.lists.ranked(vectors), axis=1)
        probe_ranks = list_ranks[
            top_k["trial"].to_numpy(), self.lists.lists_of(top_k["segment"].to_numpy())
        ]
        return int(np.quantile(probe_ranks, recall, method="higher")) + 1


def build_index(
    embeddings: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    shard_values: int = SHARD_VALUES,
    block_columns: int = BLOCK_COLUMNS,
    seed: int = 1,
) -> VectorIndex:
    """Build an index over the valid rows of ``embeddings`` (``vec_id``, ``embedding``).

    The inverted lists are fitted on at most ``sample_rows`` rows, capped at 128 MiB. A list is
    split into independently distributed segments if it is far above the mean size (for example,
    due to many identical vectors) or too large for a shard of ``shard_values`` values.

    Rows are dropped if the id is null, or if the vector is null, zero or contains a null or
    non-finite value. Duplicate ids keep the lexicographically smallest vector. Shorter vectors
    are zero-padded, other columns are ignored, and empty input produces an empty index.
    """
    spark = embeddings.sparkSession
    vectors = materialize(_filter_valid_embeddings(embeddings, "vec_id"))
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    n_rows, dimensions, largest_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    space = SearchSpace.random(dimensions or 1, largest_norm or 1.0, seed)
    sample_size = min(sample_rows, _SAMPLE_VALUES // space.dimensions)
    sample_table = (
        vectors.orderBy(F.xxhash64("id", F.lit(seed))).limit(sample_size).toArrow()
    )
    sample = _to_matrix(sample_table["embedding"].combine_chunks(), space.dimensions)
    lists = _fit_inverted_lists(
        sample, n_rows, max(shard_values // space.dimensions, 1)
    )
    broadcast_metadata = spark.sparkContext.broadcast((space, lists))

    def assign_segments(batches: Batches) -> Batches:
        space, lists = broadcast_metadata.value
        for batch in batches:
            matrix = _to_matrix(batch["embedding"], space.dimensions)
            segments = lists.segments_of(batch["id"].to_numpy(), matrix)
            yield batch.append_column("segment", pa.array(segments))

    def serialize_segments(batches: Batches) -> Batches:
        space, lists = broadcast_metadata.value
        n_blocks = math.ceil((space.dimensions + 1) / block_columns)
        for batch in batches:
            segments = batch["segment"].to_numpy()
            bounds = run_bounds(segments)
            for start, end in zip(bounds, bounds[1:]):
                matrix = _to_matrix(batch["embedding"][start:end], space.dimensions)
                blocks = np.array_split(space.stored_points(matrix), n_blocks, axis=1)
                centroid = lists.centres[lists.lists_of(segments[start])]
                yield pa.record_batch(
                    {
                        "shard": [lists.shard_of_segment[segments[start]]],
                        "segment": [segments[start]],
                        "ids": [batch["id"][start:end].to_numpy().tobytes()],
                        "blocks": [[block.tobytes() for block in blocks]],
                        "vectors": [matrix.tobytes()],
                        "norm": [np.linalg.norm(matrix, axis=1).max()],
                        "radius": [
                            np.linalg.norm(
                                normalize_rows(matrix) - centroid, axis=1
                            ).max()
                        ],
                    }
                )

    assigned = map_batches(
        vectors, assign_segments, "id long, embedding array<double>, segment long"
    )
    partitioned = assigned.repartition(task_count(spark), "segment")
    ordered = partitioned.sortWithinPartitions("segment", "id")
    schema = (
        "shard long, segment long, ids binary, blocks array<binary>, vectors binary"
    )
    segments = materialize(
        map_batches(
            ordered, serialize_segments, f"{schema}, norm double, radius double"
        )
    )
    return VectorIndex(
        segments.drop("norm", "radius"), space, _with_list_statistics(lists, segments)
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    epsilon: float = EPSILON,
    block_values: int = QUERY_BLOCK_VALUES,
) -> DataFrame:
    """Return the approximate top ``k`` by inner product per query (``query_id``, ``embedding``).

    Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, which is exact in
    double precision. Ties go to the smaller ``vec_id``, and the vector with the query's own id is
    excluded. Queries are cleaned as in ``build_index``; invalid queries produce no rows.

    Enough lists are probed to approximately reach ``recall``. The search is exact when
    ``recall`` is 1 and ``epsilon`` is infinite.
    """
    spark = queries.sparkSession
    valid_queries = materialize(_filter_valid_embeddings(queries, "query_id"))
    n_probes = (
        index.probes_for(valid_queries, recall, k)
        if recall < 1
        else len(index.lists.centres)
    )
    broadcast_metadata = spark.sparkContext.broadcast((index.space, index.lists))

    def route_queries(batches: Batches) -> Batches:
        space, lists = broadcast_metadata.value
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                chunk = batch.slice(start, _ROWS_PER_CHUNK)
                vectors = _to_matrix(chunk["embedding"], space.dimensions)
                query_idx, segments = lists.probes(vectors, n_probes)
                shards = lists.shard_of_segment[segments]
                bounds = run_bounds(query_idx, shards)
                probed = pa.ListArray.from_arrays(bounds.astype(np.int32), segments)
                requests = chunk.take(query_idx[bounds[:-1]]).append_column(
                    "probed", probed
                )
                yield requests.append_column("shard", pa.array(shards[bounds[:-1]]))

    def search(requests: pa.Table, segments: pa.Table) -> pa.Table:
        return _search_shard(
            broadcast_metadata.value[0], requests, segments, k, epsilon
        )

    schema = "id long, embedding array<double>, probed array<long>, shard long"
    requests = materialize(map_batches(valid_queries, route_queries, schema))
    block_rows = max(block_values // index.space.dimensions, 1)
    block_counts = requests.groupBy("shard").agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )

    def group_by_shard_block(df: DataFrame, block_expr: str):
        salted = lookup_join(df, block_counts, ["shard"], "inner").withColumn(
            "block", F.expr(block_expr)
        )
        partitioned = salted.drop("n_blocks").repartition(
            task_count(spark), "shard", "block"
        )
        return partitioned.groupBy("shard", "block")

    distribute_library(spark.sparkContext)
    candidates = (
        group_by_shard_block(requests, "pmod(xxhash64(id), n_blocks)")
        .cogroup(
            group_by_shard_block(index.segments, "explode(sequence(0L, n_blocks - 1))")
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def measure_recall(
    index: VectorIndex, queries: DataFrame, results: DataFrame, k: int = 20
) -> float:
    """Return recall@k of ``results`` against an exact search, or 1 if that search is empty."""
    exact = nearest_neighbours(index, queries, k, recall=1, epsilon=math.inf)
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    n_hits, n_true = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_true if n_true else 1.0


def _with_list_statistics(lists: _InvertedLists, segments: DataFrame) -> _InvertedLists:
    """Return a copy of ``lists`` with the largest norms and radius computed from ``segments``."""
    stats = segments.groupBy("segment").agg(F.max("norm"), F.max("radius")).toArrow()
    segment_ids, norms, radii = (column.to_numpy() for column in stats)
    largest_norms = np.zeros(len(lists.centres))
    np.maximum.at(largest_norms, lists.lists_of(segment_ids), norms)
    return replace(lists, largest_norms=largest_norms, radius=radii.max(initial=0))


def _partition_top_k(
    query_ids: np.ndarray, vectors: np.ndarray, k: int, batches: Batches
) -> Batches:
    """Yield each query's top ``k`` inner products in this partition, with their segment ids."""
    top_scores = np.full((len(vectors), k), -np.inf)
    top_segments = np.zeros(top_scores.shape, np.int64)
    for row in (row for batch in batches for row in batch.to_pylist()):
        ids = np.frombuffer(row["ids"], np.int64)
        segment_vectors = np.frombuffer(row["vectors"], np.float64).reshape(
            len(ids), -1
        )
        for start in range(0, len(ids), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            scores = np.where(
                query_ids[:, None] == ids[chunk],
                -np.inf,
                vectors @ segment_vectors[chunk].T,
            )
            top_scores = np.hstack([top_scores, scores])
            top_segments = np.hstack(
                [top_segments, np.full(scores.shape, row["segment"])]
            )
            top_idx = np.argpartition(-top_scores, k - 1, axis=1)[:, :k]
            top_scores, top_segments = (
                np.take_along_axis(arr, top_idx, axis=1)
                for arr in (top_scores, top_segments)
            )
    is_valid = top_scores > -np.inf
    yield pa.record_batch(
        {
            "trial": np.nonzero(is_valid)[0],
            "segment": top_segments[is_valid],
            "score": top_scores[is_valid],
        }
    )


def _search_shard(
    space: SearchSpace, requests: pa.Table, segments: pa.Table, k: int, epsilon: float
) -> pa.Table:
    query_ids = requests["id"].to_numpy()
    vectors = _to_matrix(requests["embedding"].combine_chunks(), space.dimensions)
    scan = TopKScan(space, query_ids, vectors, k, epsilon)
    probed = requests["probed"].combine_chunks()
    probed_segments = probed.flatten().to_numpy()
    query_idx = np.repeat(np.arange(len(requests)), probed.value_lengths().to_numpy())
    for row in segments.sort_by(
        [("segment", "ascending"), ("ids", "ascending")]
    ).to_pylist():
        ids = np.frombuffer(row["ids"], np.int64)
        blocks = [
            np.frombuffer(block, np.float32).reshape(len(ids), -1)
            for block in row["blocks"]
        ]
        segment_vectors = np.frombuffer(row["vectors"], np.float64).reshape(
            len(ids), -1
        )
        scan.visit(
            query_idx[probed_segments == row["segment"]], ids, blocks, segment_vectors
        )
    is_valid = scan.best_scores > -np.inf
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(is_valid)[0]],
            "vec_id": scan.best_ids[is_valid],
            "score": scan.best_scores[is_valid],
        }
    )


def _filter_valid_embeddings(df: DataFrame, id_column: str) -> DataFrame:
    return (
        df.selectExpr(f"bigint({id_column}) AS id", "CAST(embedding AS array<double>)")
        .filter("""id IS NOT NULL AND exists(embedding, x -> x != 0)
            AND forall(embedding, x -> abs(x) < double('infinity'))""")
        .groupBy("id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each row to ``dimensions``.

    Truncating a query is safe because its extra values would only be multiplied by zero padding.
    """
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    values = vectors.flatten().to_numpy()
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    rows, columns = expand_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(lengths), dimensions))
    in_bounds = columns < dimensions
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // _ROWS_PER_CHUNK + 1)
    return np.concatenate(
        [(normalize_rows(chunk) @ centroids.T).argmax(axis=1) for chunk in chunks]
    )


def _fit_inverted_lists(
    sample: np.ndarray, n_rows: int, shard_rows: int
) -> _InvertedLists:
    """Fit spherical k-means on half the sample, then lay out shards by estimated list size."""
    if not len(sample):
        return _InvertedLists(
            np.zeros((1, sample.shape[1])), np.arange(2), np.zeros(1, np.int64)
        )
    points = normalize_rows(sample[::2])
    n_lists = max(min(math.isqrt(n_rows), len(points) // _SAMPLE_ROWS_PER_LIST), 1)
    unique_idx = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[unique_idx[:n_lists]]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids), points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )

    fractions = np.bincount(
        _nearest_centroids(sample, centroids), minlength=len(centroids)
    ) / len(sample)
    max_segment_rows = min(shard_rows, _SEGMENT_PER_MEAN_LIST * n_rows / len(centroids))
    n_segments = np.maximum(np.ceil(fractions * n_rows / max_segment_rows), 1).astype(
        np.int64
    )
    segment_rows = np.repeat(
        np.ceil(fractions * n_rows / n_segments).astype(np.int64), n_segments
    )
    return _InvertedLists(
        centroids,
        lengths_to_bounds(n_segments),
        lengths_to_bounds(segment_rows)[:-1] // shard_rows,
    )

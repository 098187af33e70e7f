"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match on a MinHash band share an LSH bucket, and large buckets are
   split into tiles. Each candidate pair is assigned to its first matching band.
3. Each tile compares signatures incrementally and prunes pairs unlikely to reach the
   threshold. Candidates are emitted as one bitmask per document, never as pairs.
4. Texts are joined only for the remaining candidates, to compute exact similarity. A task
   emits each document's link count and one edge, which is enough to build the classes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.minhash import (
    SIGNATURE_DTYPE,
    SimilarityConfig,
    exact_jaccard,
    least_connected,
)
from hearthbook.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    text_chunks,
    rebatch_by_group,
)
from hearthbook.operators.graph import connected_components
from hearthbook.operators.skew import lookup_join, salted_lookup_join
from hearthbook.session import task_count
from hearthbook.sources.scratch import materialize, new_scratch_location, scratch_scope

STRIPE_SHINGLES = 1_000_000
# Minimum document size for tiling, which bounds a tile's pair count as well as its bytes.
_MIN_SHINGLES = 1000


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    stripe_shingles: int = STRIPE_SHINGLES,
) -> DataFrame:
    """Return one row per ``doc_id``, with its ``class_id`` and ``n_links``.

    Two documents are linked if their similarity is at least the threshold, and ``n_links``
    counts a document's links, including exact duplicates. A class is a connected component,
    identified by its minimum ``doc_id``.

    A text shorter than a shingle is one shingle. Null, empty and blank texts are duplicates
    of each other. Rows with the same ``doc_id`` are one document, represented by the text with
    the smallest hash. Rows with a null id are excluded, other columns are ignored, and empty
    input returns no rows. ``stripe_shingles`` sets the tile size and never affects the result.
    """
    return _compute_classes(documents, similarity, stripe_shingles).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``jaccard_join`` class: the minimum ``doc_id``, with all columns.

    Rows with a null id belong to no class and are always kept.
    """
    join_keys = ["doc_id", "text_hash"]
    representatives = _compute_classes(documents, similarity, STRIPE_SHINGLES).filter(
        "doc_id = class_id"
    )
    deduplicated = (
        documents.select(*_document_key_columns(), F.struct("*").alias("document"))
        .join(representatives.hint("shuffle_hash"), join_keys, "semi")
        .dropDuplicates(join_keys)
    )
    return deduplicated.select("document.*").union(documents.filter("doc_id IS NULL"))


def _document_key_columns() -> list:
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def _compute_classes(
    documents: DataFrame, similarity: SimilarityConfig, stripe_shingles: int
) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.filter("doc_id IS NOT NULL").select(
        *_document_key_columns(), "text"
    )
    output_path = new_scratch_location(spark)
    with scratch_scope():
        sketches = materialize(_compute_sketches(texts, similarity))
        distinct_sketches = materialize(
            sketches.groupBy("fingerprint")
            .agg(
                F.min(F.struct("doc_id", "text_hash", "size", "signature")).alias(
                    "first"
                ),
                F.count("*").alias("copies"),
            )
            .select("fingerprint", "first.*", "copies")
        )
        candidates = map_batches(
            _build_tiles(distinct_sketches, similarity, stripe_shingles),
            partial(_prune_tiles, similarity),
            "doc_id long, anchor long, tile long, band long, partners binary",
        )
        links = materialize(
            map_batches(
                _join_texts(candidates, distinct_sketches, texts),
                partial(_verify_groups, similarity),
                "doc_id long, root long, n_links long",
            )
        )
        classes = _assign_classes(sketches, distinct_sketches, links)
        classes.write.parquet(output_path)
    return spark.read.schema(classes.schema).parquet(output_path)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: list[str]) -> pa.Array:
        shingle_sets = similarity.shingle_sets(chunk)
        columns = {
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "size": [len(shingles) for shingles in shingle_sets],
            "signature": [row.tobytes() for row in similarity.signatures(shingle_sets)],
        }
        return pa.record_batch(columns).to_struct_array()

    sketch_col = map_texts(
        sketch_chunk, "struct<fingerprint binary, size long, signature binary>"
    )
    return (
        texts.select("doc_id", "text_hash", sketch_col.alias("sketch"))
        .groupBy("doc_id")
        .agg(F.min(F.struct("text_hash", "sketch")).alias("least"))
        .select("doc_id", "least.text_hash", "least.sketch.*")
    )


def _build_tiles(
    distinct_sketches: DataFrame, similarity: SimilarityConfig, stripe_shingles: int
) -> DataFrame:
    """Return the members of shared buckets, sorted by tile. A tile pairs two stripes of a bucket."""
    band_bytes = similarity.band_width * SIGNATURE_DTYPE.itemsize
    bands = distinct_sketches.selectExpr(
        "doc_id",
        "size",
        "signature",
        f"explode(sequence(0, {similarity.n_bands - 1})) AS band",
    ).withColumn(
        "key",
        F.expr(
            f"xxhash64(substring(signature, band * {band_bytes} + 1, {band_bytes}))"
        ),
    )
    size_ratio_expr = f"sum(greatest(size, {_MIN_SHINGLES})) / {stripe_shingles}"
    # Power-of-two stripe counts keep a near-duplicate cluster's stripes aligned across bands.
    stripes_expr = (
        f"bigint(pow(2, greatest(ceil(log2({size_ratio_expr})), 0))) AS stripes"
    )
    shared_buckets = (
        bands.groupBy("band", "key")
        .agg(F.expr(stripes_expr), F.count("*").alias("members"))
        .filter("members > 1")
    )
    partition_keys = ["band", "key", "tile"]
    return (
        lookup_join(
            bands.select("doc_id", "band", "key"),
            shared_buckets,
            ["band", "key"],
            "inner",
        )
        .join(distinct_sketches.select("doc_id", "signature"), "doc_id")
        .withColumn("stripe", F.expr("pmod(xxhash64(doc_id), stripes)"))
        .withColumn("other", F.expr("explode(sequence(0L, stripes - 1))"))
        .selectExpr(
            "band",
            "key",
            "(stripes + least(stripe, other)) * stripes + greatest(stripe, other) AS tile",
            "int(sign(stripe - other)) AS side",
            "doc_id",
            "signature",
        )
        .repartition(task_count(distinct_sketches.sparkSession), *partition_keys)
        .sortWithinPartitions(*partition_keys, "doc_id")
    )


def _prune_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield a row for each document in a tile that still has a candidate pair after pruning.

    ``partners`` is a bitmask over those documents in id order, and ``anchor`` is their
    minimum id. A near-duplicate cluster usually has the same anchor in many bands.
    """
    for batch, bounds in rebatch_by_group(batches, "band", "key", "tile"):
        ids, bands, tiles, sides = (
            batch[c].to_numpy() for c in ("doc_id", "band", "tile", "side")
        )
        signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), SIGNATURE_DTYPE
        )
        signatures = signatures.reshape(len(batch), -1)
        band_keys = similarity.band_keys(signatures)
        records = []
        for start, end in zip(bounds, bounds[1:]):
            left, right = _first_band_pairs(
                band_keys[start:end], bands[start], sides[start:end]
            )
            left, right = similarity.prune(signatures[start:end], left, right)
            if len(left):
                adjacency = np.zeros((end - start, end - start), bool)
                adjacency[left, right] = True
                members = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
                masks = np.packbits(adjacency[members][:, members], axis=1)
                member_ids = ids[start:end][members].tolist()
                tile_key = (member_ids[0], int(tiles[start]), int(bands[start]))
                records += [
                    (doc_id, *tile_key, mask.tobytes())
                    for doc_id, mask in zip(member_ids, masks)
                ]
        if records:
            column_names = ["doc_id", "anchor", "tile", "band", "partners"]
            yield pa.record_batch(list(map(pa.array, zip(*records))), column_names)


def _first_band_pairs(
    band_keys: np.ndarray, band: int, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs across a tile's two stripes whose first matching band is ``band``."""
    left_rows = np.flatnonzero(sides <= 0)
    right_rows = np.flatnonzero(sides >= 0)
    by_band = band_keys[:, : band + 1].T
    matches = (
        by_band.take(left_rows, axis=1)[:, :, None]
        == by_band.take(right_rows, axis=1)[:, None, :]
    )
    left, right = np.nonzero(matches[-1] & ~matches[:-1].any(axis=0))
    left, right = left_rows[left], right_rows[right]
    is_canonical = (left < right) | (sides[left] != 0)
    return left[is_canonical], right[is_canonical]


def _join_texts(
    candidates: DataFrame, distinct_sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Shuffle a candidate's text once per (anchor, tile) group, which has at most one tile per band."""
    join_keys = ["doc_id", "text_hash"]
    partition_keys = ["anchor", "tile"]
    tile_assignments = (
        candidates.join(distinct_sketches.select(*join_keys, "copies"), "doc_id")
        .groupBy(*join_keys, "copies", *partition_keys)
        .agg(F.collect_list(F.struct("band", "partners")).alias("masks"))
        .groupBy(*join_keys, "copies")
        .agg(F.collect_list(F.struct(*partition_keys, "masks")).alias("errands"))
    )
    return (
        texts.join(tile_assignments.hint("shuffle_hash"), join_keys)
        .dropDuplicates(join_keys)
        .select("doc_id", "copies", "text", F.inline("errands"))
        .repartition(task_count(texts.sparkSession), *partition_keys)
        .sortWithinPartitions(*partition_keys, "doc_id")
    )


def _verify_groups(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch, bounds in rebatch_by_group(batches, "anchor", "tile"):
        ids = batch["doc_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        chunks = text_chunks(batch["text"])
        shingle_sets = (
            shingles for chunk in chunks for shingles in similarity.shingle_sets(chunk)
        )
        roots = ids.copy()
        n_links = np.zeros(len(batch), np.int64)
        for start, end in zip(bounds, bounds[1:]):
            left, right = _masks_to_pairs(batch["masks"][start:end].to_pylist())
            group_sets = [next(shingle_sets) for _ in range(start, end)]
            is_linked = exact_jaccard(group_sets, left, right) >= similarity.threshold
            left, right = left[is_linked], right[is_linked]
            roots[start:end] = ids[start + least_connected(end - start, left, right)]
            np.add.at(n_links, start + left, copies[start + right])
            np.add.at(n_links, start + right, copies[start + left])
        result = pa.record_batch({"doc_id": ids, "root": roots, "n_links": n_links})
        yield result.filter(n_links > 0)


def _masks_to_pairs(masks: list[list[dict]]) -> tuple[np.ndarray, np.ndarray]:
    """Decode the bitmasks of one (anchor, tile) group into pairs of row indices."""
    by_band: dict[int, dict[int, bytes]] = {}
    for row, row_masks in enumerate(masks):
        for mask in row_masks:
            by_band.setdefault(mask["band"], {})[row] = mask["partners"]
    pairs = []
    for band_masks in by_band.values():
        packed = np.frombuffer(b"".join(band_masks.values()), np.uint8).reshape(
            len(band_masks), -1
        )
        pair_indices = np.array(np.nonzero(np.unpackbits(packed, axis=1)))
        pairs.append(np.array(list(band_masks), np.int32)[pair_indices])
    return tuple(np.concatenate(pairs, axis=1))


def _assign_classes(
    sketches: DataFrame, distinct_sketches: DataFrame, links: DataFrame
) -> DataFrame:
    edges = (
        links.filter("root != doc_id").selectExpr("root AS a", "doc_id AS b").distinct()
    )
    components = connected_components(edges).selectExpr("node AS doc_id", "component")
    link_counts = (
        links.groupBy("doc_id")
        .agg(F.sum("n_links").alias("near"))
        .join(components, "doc_id")
    )
    class_lookup = (
        distinct_sketches.join(link_counts, "doc_id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(component, doc_id) AS class_id",
            "copies - 1 + coalesce(near, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    fingerprints = sketches.select("doc_id", "text_hash", "fingerprint")
    return salted_lookup_join(
        fingerprints, class_lookup, ["fingerprint"], "doc_id"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )

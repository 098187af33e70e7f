"""Tokenized corpus storage in seekable Zstandard shards, with full scans and document lookups.

A store is a directory of shards (see ``token_shard``) and a Parquet ``manifest`` with
one row per shard. The manifest is written last, so it serves as the commit marker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm import files
from hearthbook.llm.arrays import expand_ranges, run_bounds
from hearthbook.llm.tasks import Batches, map_batches, text_chunks
from hearthbook.llm.token_shard import Shard, write_shard
from hearthbook.llm.tokens import ENCODE_CHUNK_BYTES, ID_BYTES, Encoding
from hearthbook.operators.ordered import with_running_aggregates, sum_before
from hearthbook.session import task_count
from hearthbook.sources.folder import Folder
from hearthbook.sources.scratch import materialize, scratch_scope

SHARD_TOKENS = 2**27
_MIN_DOCUMENT_TOKENS = 64
_READ_TOKENS = 2**21
_SHARDS_PER_LOOKUP = 1_000_000

_SHARD_STATS_SCHEMA = pa.schema(
    [("shard", pa.string())]
    + [
        (name, pa.int64())
        for name in ("first_id", "last_id", "n_documents", "n_tokens")
    ]
)
_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, token_ids binary, shard string"
)


def write_token_store(
    documents: DataFrame,
    location: str,
    encoding: Encoding,
    shard_tokens: int = SHARD_TOKENS,
    level: int = 1,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) into a new store and return its manifest.

    Documents are sorted by ascending ``doc_id``, nulls first. Rows with duplicate ids are all
    stored, ordered by text hash. Null or empty text is stored as just the end token, long text
    spans multiple frames, and empty input produces a store with no shards. Token ids use
    two bytes if the vocabulary allows. Other columns are ignored.
    """
    spark = documents.sparkSession
    root = files.create_output_folder(spark, location).location

    def tokenize_documents(batches: Batches) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            chunks = text_chunks(batch["text"], ENCODE_CHUNK_BYTES)
            token_ids = (ids for chunk in chunks for ids in encoding.encode(chunk))
            yield from zip(batch["doc_id"].to_pylist(), token_ids)

    def write_partition(batches: Batches) -> Batches:
        for file_idx, chunk in enumerate(
            files.chunk_by_size(
                tokenize_documents(batches), _effective_token_count, shard_tokens
            )
        ):
            name = files.task_file_name(file_idx, ".tokens.zst")
            with files.create(f"{root}/{name}") as stream:
                id_bytes = 2 if encoding.largest_id() < 2**16 else 4
                index = write_shard(stream, chunk, id_bytes, level)
            ids = index["doc_id"][index["has_id"]].tolist() or [None]
            row = (name, ids[0], ids[-1], len(index), int(index["tokens"].sum()))
            yield pa.record_batch([[value] for value in row], _SHARD_STATS_SCHEMA)

    sort_keys = ["doc_id", F.xxhash64("text")]
    ordered = (
        documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        .repartitionByRange(task_count(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = (
        "shard string, first_id long, last_id long, n_documents long, n_tokens long"
    )
    with scratch_scope():
        shards = materialize(map_batches(ordered, write_partition, schema))
        running_totals = {"shard_no": sum_before("1"), "start": sum_before("n_tokens")}
        with_running_aggregates(shards, [], ["shard"], running_totals).write.parquet(
            f"{root}/manifest"
        )
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per ``shard``, with its id range, counts and ``start`` token offset."""
    return spark.read.parquet(f"{location}/manifest")


def read_token_store(spark: SparkSession, location: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start``, ``n_tokens``, ``token_ids`` and ``shard``.

    ``start`` is the document's token offset within the whole store. A frame checksum
    mismatch raises ``CorruptShardError``.
    """
    root = Folder(spark, location).location

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(root, shard["shard"], shard["start"])

    shards = read_manifest(spark, root).repartitionByRange(
        task_count(spark), "shard_no"
    )
    return map_batches(shards, read_partition, _DOCUMENTS_SCHEMA)


def read_documents(requested_ids: DataFrame, location: str) -> DataFrame:
    """Like ``read_token_store``, but limited to the ``doc_id`` values in ``requested_ids``.

    Only those documents' frames are fetched and decompressed. Requested ids are
    deduplicated, and null or unknown ids produce no rows.
    """
    spark = requested_ids.sparkSession
    root = Folder(spark, location).location
    manifest = read_manifest(spark, root)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            bounds = run_bounds(batch["shard_no"].to_numpy())
            for start, end in zip(bounds, bounds[1:]):
                name = batch["shard"][start].as_py()
                token_offset = batch["start"][start].as_py()
                yield from _read_shard(
                    root, name, token_offset, batch["doc_id"][start:end].to_numpy()
                )

    ids = requested_ids.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    routed = _route_to_shards(ids, manifest, 0)
    for first_shard in range(_SHARDS_PER_LOOKUP, manifest.count(), _SHARDS_PER_LOOKUP):
        routed = routed.union(_route_to_shards(ids, manifest, first_shard))
    requests = routed.join(manifest.select("shard_no", "shard", "start"), "shard_no")
    grouped = requests.hint("rebalance", "shard_no").sortWithinPartitions("shard_no")
    return map_batches(grouped, read_partition, _DOCUMENTS_SCHEMA)


def _route_to_shards(
    ids: DataFrame, manifest: DataFrame, first_shard: int
) -> DataFrame:
    """Range-join ids to at most ``_SHARDS_PER_LOOKUP`` shards, starting at ``first_shard``."""
    last_shard = first_shard + _SHARDS_PER_LOOKUP - 1
    shards = manifest.filter(F.col("shard_no").between(first_shard, last_shard))
    ranges = (
        shards.select("shard_no", "first_id", "last_id")
        .dropna()
        .toArrow()
        .sort_by("shard_no")
    )
    broadcast_ranges = ids.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in ranges]
    )

    def route_ids(batches: Batches) -> Batches:
        shard_numbers, first_ids, last_ids = broadcast_ranges.value
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            doc_idx, shard_idx = expand_ranges(
                np.searchsorted(last_ids, doc_ids),
                np.searchsorted(first_ids, doc_ids, "right"),
            )
            yield pa.record_batch(
                {"doc_id": doc_ids[doc_idx], "shard_no": shard_numbers[shard_idx]}
            )

    return map_batches(ids, route_ids, "doc_id long, shard_no long")


def _read_shard(
    root: str, name: str, start: int, doc_ids: np.ndarray | None = None
) -> Batches:
    with files.open_file(f"{root}/{name}") as file:
        shard = Shard(file)
        selected = np.arange(len(shard.index))
        if doc_ids is not None:
            selected = selected[
                shard.index["has_id"] & np.isin(shard.index["doc_id"], doc_ids)
            ]
        bounds = run_bounds(np.cumsum(shard.index["tokens"][selected]) // _READ_TOKENS)
        for batch_start, batch_end in zip(bounds, bounds[1:]):
            positions = selected[batch_start:batch_end]
            index = shard.index[positions]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                    "start": start + shard.starts[positions],
                    "n_tokens": index["tokens"].copy(),
                    "token_ids": pa.array(map(shard.token_ids, positions), pa.binary()),
                    "shard": pa.repeat(name, len(positions)),
                }
            )


def _effective_token_count(document: tuple[int | None, bytes]) -> int:
    """Return the token count, clamped to a minimum to bound the index size for tiny documents."""
    return max(len(document[1]) // ID_BYTES, _MIN_DOCUMENT_TOKENS)

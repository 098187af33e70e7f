"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split according to the binary representation of its length, and each piece
becomes a separate training sequence. Sequences are bucketed by length and batched within each
bucket, so no padding is needed and no sequence crosses a document boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tokens import ID_BYTES, Encoding
from hearthbook.operators.ordered import with_running_aggregates, sum_before
from hearthbook.sources.scratch import materialize

MAX_LENGTH = 2048
BATCH_TOKENS = 2**19


def decompose(
    documents: DataFrame, encoding: Encoding, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Split documents (``doc_id``, ``text``) into pieces whose token lengths are powers of two.

    Pieces of ``max_length`` come first, then one for each set bit of the remainder, longest
    first. Output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids``.
    Null or empty text produces one piece containing only the end token. Every row is processed,
    including those with a null or duplicate ``doc_id``. Other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two.")
    remainder_lengths = [
        f"{1 << bit}L" for bit in reversed(range(max_length.bit_length() - 1))
    ]
    full_length_expr = f"""transform(
        array_repeat({max_length}L, int(doc_tokens div {max_length})),
        (length, place) -> struct(place * length AS start, length AS length))"""
    remainder_expr = f"""transform(
        filter(array({", ".join([*remainder_lengths, "0L"])}), length -> (doc_tokens & length) > 0),
        length -> struct(doc_tokens - doc_tokens % (2 * length) AS start, length AS length))"""
    return (
        documents.select("doc_id", encoding.token_ids("text").alias("ids"))
        .selectExpr("doc_id", "ids", f"length(ids) div {ID_BYTES} AS doc_tokens")
        .selectExpr(
            "doc_id",
            "doc_tokens",
            # Bind the ids to a lambda variable so they are copied once per document, not per piece.
            f"""inline(transform(array(ids), whole -> transform(concat({full_length_expr}, {remainder_expr}), cut ->
                struct(cut.start AS start, cut.length AS length, substring(
                    whole, int({ID_BYTES} * cut.start + 1), int({ID_BYTES} * cut.length)
                ) AS token_ids)))[0])""",
        )
        .select("doc_id", "start", "length", "doc_tokens", "token_ids")
    )


def bucket_by_length(pieces: DataFrame, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign each piece a sequence id and group sequences of equal length into batches.

    Adds or replaces ``sequence_id`` (contiguous from 0, longest first), ``offset`` (always 0),
    ``bucket`` (log2 of the length) and ``batch``. Each batch within a bucket contains
    ``batch_tokens`` tokens, except for the bucket's first and last batch.

    Each partition numbers its pieces locally by ``doc_id`` and ``start``, breaking ties
    arbitrarily, so only counts per partition and length are shuffled, not the pieces. Partitions
    are ordered by minimum ``doc_id``, so input range-partitioned on it is numbered in that order.
    Empty input produces empty output.
    """
    group_keys = ["length", "task"]
    numbered = materialize(
        pieces.drop("sequence_id", "offset", "bucket", "batch")
        .sortWithinPartitions("length", "doc_id", "start")
        .select(
            F.struct("*").alias("piece"),
            "length",
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    group_stats = numbered.groupBy(*group_keys).agg(
        F.expr("min(piece.doc_id) AS doc_id"),
        F.expr("min(place) AS first"),
        F.expr("count(*) AS n"),
    )
    running_counts = with_running_aggregates(
        group_stats, [], [F.desc("length"), "doc_id", "task"], {"id": sum_before("n")}
    )
    # Materialize the offsets so Spark knows their size when deciding whether to broadcast them.
    id_offsets = materialize(
        running_counts.selectExpr(*group_keys, "id - first AS shift").hint("rebalance")
    )
    return numbered.join(id_offsets, group_keys).selectExpr(
        "piece.*",
        "place + shift AS sequence_id",
        "0L AS offset",
        "bit_count(length - 1) AS bucket",
        f"(place + shift) div greatest({batch_tokens} div length, 1) AS batch",
    )


def write_buckets(sequences: DataFrame, location: str) -> None:
    """Write sequences to a new Parquet dataset partitioned by ``length``."""
    sequences.sortWithinPartitions("length", "sequence_id").write.parquet(
        location, partitionBy="length"
    )

"""Tests that power-of-two packing assigns every token to exactly one unpadded sequence."""

from collections import Counter

import pytest

from hearthbook.llm.packing import bucket_by_length, decompose, write_buckets
from hearthbook.llm.queries import VOCABULARY, checksummed_pieces
from hearthbook.llm.tokens import Encoding
from tests.llm.corpus import (
    documents,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, collect_rows


def split_greedily(token_ids, max_length):
    start, length = 0, max_length
    while start < len(token_ids):
        while start + length > len(token_ids):
            length //= 2
        yield start, length, len(token_ids), tuple(token_ids[start : start + length])
        start += length


@pytest.mark.parametrize("max_length, n_words", [(2048, 60_000), (1, 3)])
def test_decompose_matches_greedy_power_of_two_split(
    spark, plain_ids, max_length, n_words
):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, n_words)),
        (4, "twice"),
        (4, "twice"),
        (None, "é 😀"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    chunks = collect_rows(
        decompose(docs_df, Encoding(VOCABULARY, end_id=1), max_length)
    )
    assert Counter(
        (*chunk[:4], tuple(unpack_token_ids(chunk[4]))) for chunk in chunks
    ) == Counter(
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in split_greedily([*plain_ids(text), 1], max_length)
    )


def test_sequences_are_numbered_and_batched_by_length(spark, tmp_path, tokenizer_dir):
    rows = [(i % 50, generate_text(i % 50, i % 50)) for i in range(60)]
    partitioned_df = documents(spark, rows).repartitionByRange(5, "doc_id")
    chunks_df = decompose(partitioned_df, Encoding(VOCABULARY, end_id=1), max_length=16)
    write_buckets(
        bucket_by_length(chunks_df.selectExpr("*", "9 AS offset", "9 AS task"), 64),
        str(tmp_path / "out"),
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))

    sequences = collect_sorted_rows(
        output_df, "sequence_id", "length", "doc_id", "start", "offset", "bucket"
    )
    assert [row[0] for row in sequences] == list(range(chunks_df.count()))
    assert sequences == sorted(sequences, key=lambda row: (-row[1], row[2], row[3]))
    assert all(
        offset == 0 and length == 2**bucket
        for _, length, _, _, offset, bucket in sequences
    )
    batches = collect_rows(output_df.groupBy("bucket", "batch").sum("length"))
    assert max(n_tokens for *_, n_tokens in batches) == 64
    assert (
        max(
            Counter(bucket for bucket, _, n_tokens in batches if n_tokens < 64).values()
        )
        <= 2
    )


def test_empty_input_returns_no_sequences(spark, tokenizer_dir):
    assert bucket_by_length(checksummed_pieces(documents(spark, []))).isEmpty()


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose(documents(spark, []), Encoding(VOCABULARY, end_id=1), 1000)

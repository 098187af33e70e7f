"""Tests for token store round trips, the Zstandard seekable format and corruption detection."""

import io
import struct

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.errors import PythonException

from hearthbook.llm import token_store
from hearthbook.llm.queries import VOCABULARY
from hearthbook.llm.token_shard import (
    MAX_FRAME_BYTES,
    CorruptShardError,
    Shard,
    write_shard,
)
from hearthbook.llm.tokens import Encoding
from tests.llm.corpus import (
    documents,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def serialize_shard(doc_tokens, id_bytes=2):
    stream = pa.BufferOutputStream()
    records = [
        (doc_id, np.array(ids, "<u4").tobytes())
        for doc_id, ids in enumerate(doc_tokens)
    ]
    write_shard(stream, records, id_bytes, level=1)
    return stream.getvalue().to_pybytes()


def test_store_round_trips_in_order_and_by_doc_id(
    spark, tmp_path, plain_ids, monkeypatch
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, generate_text(1, 30_000)),
        *[(2, "again")] * 9,
    ]
    rows += [(doc_id, generate_text(doc_id, 20)) for doc_id in range(3, 60, 2)]
    store_path = str(tmp_path / "a store %20")
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    manifest_df = token_store.write_token_store(
        docs_df, store_path, Encoding(VOCABULARY, 0), 200
    )
    assert manifest_df.count() > 8

    expected, start = [], 0
    for doc_id, text in rows:
        expected.append((start, doc_id, [*plain_ids(text), 0]))
        start += len(expected[-1][2])

    def collect_token_rows(df):
        packed_rows = collect_sorted_rows(df, "start", "doc_id", "token_ids")
        return [
            (start, doc_id, unpack_token_ids(ids)) for start, doc_id, ids in packed_rows
        ]

    assert (
        collect_token_rows(token_store.read_token_store(spark, store_path)) == expected
    )
    monkeypatch.setattr(token_store, "_SHARDS_PER_LOOKUP", 7)
    lookup_df = documents(
        spark, [(doc_id, "") for doc_id in (0, 2, 4, 59, 59, 99, None)]
    )
    expected_matches = [row for row in expected if row[1] in (0, 2, 59)]
    assert (
        collect_token_rows(token_store.read_documents(lookup_df, store_path))
        == expected_matches
    )


def test_corrupt_frame_affects_only_its_document(spark, tmp_path, tokenizer_dir):
    rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(12)]
    token_store.write_token_store(
        documents(spark, rows), str(tmp_path), Encoding(VOCABULARY, 0)
    )
    # Deliberately corrupt one byte in the first document's frame.
    data = bytearray((first_shard_path := min(tmp_path.glob("*.zst"))).read_bytes())
    data[100] ^= 0x10
    first_shard_path.write_bytes(data)

    assert (
        token_store.read_documents(documents(spark, rows[1:]), str(tmp_path)).count()
        == 11
    )
    with pytest.raises(PythonException, match="CorruptShardError"):
        token_store.read_token_store(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        token_store.write_token_store(
            documents(spark, rows), str(tmp_path), Encoding(VOCABULARY, 0)
        )


def test_empty_input_writes_empty_store(spark, tmp_path):
    token_store.write_token_store(
        documents(spark, []), str(tmp_path), Encoding(VOCABULARY, 0)
    )
    assert token_store.read_token_store(spark, str(tmp_path)).isEmpty()
    assert token_store.read_documents(
        documents(spark, [(1, "")]), str(tmp_path)
    ).isEmpty()


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_shard_follows_zstandard_seekable_format(id_bytes):
    doc_tokens = [[1, 2, 256**id_bytes - 1], [7] * MAX_FRAME_BYTES, [0]]
    data = serialize_shard(doc_tokens, id_bytes)
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(data), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), f"<u{id_bytes}").tolist() == sum(doc_tokens, [])

    n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
    assert (n_frames, flags, magic) == (3 + id_bytes, 0x80, 0x8F92EAB1)
    compressed_size, decompressed_size, checksum = struct.unpack_from(
        "<III", data, len(data) - 9 - 12 * n_frames
    )
    first_frame = zstandard.decompress(data[:compressed_size])
    assert (len(first_frame), xxhash.xxh64_intdigest(first_frame) % 2**32) == (
        decompressed_size,
        checksum,
    )
    shard = Shard(pa.BufferReader(data))
    assert [
        unpack_token_ids(shard.token_ids(doc_idx)) for doc_idx in range(3)
    ] == doc_tokens


def test_single_byte_corruption_never_returns_wrong_token_ids():
    doc_tokens = [[5, 6, 7, 8], [9] * 50]
    data = serialize_shard(doc_tokens)
    for offset in range(len(data)):
        corrupted = data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset + 1 :]
        try:
            shard = Shard(pa.BufferReader(corrupted))
            actual = [
                unpack_token_ids(shard.token_ids(doc_id))
                for doc_id in shard.index["doc_id"]
            ]
        except CorruptShardError:
            continue
        assert actual == doc_tokens

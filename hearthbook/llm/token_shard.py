"""Reader and writer for a single file of token ids in the Zstandard seekable format.

    frames      independent Zstandard frames, each containing ids from a single document
    index       skippable frame: the id width, then each document's id, token count and frame count
    seek table  skippable frame: per-frame compressed size, raw size and checksum, then a footer

Any Zstandard decoder can decompress the file into a flat sequence of little-endian ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from hearthbook.llm.arrays import lengths_to_bounds

MAX_FRAME_BYTES = 2**20

# Magic numbers and checksum flag of the seekable format.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEAD = struct.Struct("<II")
_INDEX_HEAD = struct.Struct("<IB")
_FOOTER = struct.Struct("<IBI")
_FRAME = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<i8"), ("frames", "<u4")]
)


class CorruptShardError(ValueError):
    """Raised when a shard's contents are inconsistent with its index or seek table."""


def write_shard(
    stream: pa.NativeFile,
    documents: Iterable[tuple[int | None, bytes]],
    id_bytes: int,
    level: int,
) -> np.ndarray:
    """Write (doc_id, 32-bit token ids) pairs using ``id_bytes`` per token and return the index."""
    compressor = zstandard.ZstdCompressor(level=level)
    seek_table, index = bytearray(), bytearray()
    for doc_id, ids in documents:
        data = np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes()
        frame_starts = range(0, len(data), MAX_FRAME_BYTES)
        for start in frame_starts:
            chunk = data[start : start + MAX_FRAME_BYTES]
            bytes_written = stream.write(compressor.compress(chunk))
            seek_table += struct.pack(
                "<III", bytes_written, len(chunk), _checksum(chunk)
            )
        n_tokens = len(data) // id_bytes
        index += struct.pack(
            "<q?qI", doc_id or 0, doc_id is not None, n_tokens, len(frame_starts)
        )

    header = _INDEX_HEAD.pack(_checksum(index, id_bytes), id_bytes)
    bytes_written = stream.write(_pack_skippable_frame(_INDEX_MAGIC, header + index))
    seek_table += struct.pack("<III", bytes_written, 0, _checksum(b""))
    footer = _FOOTER.pack(
        len(seek_table) // _FRAME.itemsize, _HAS_CHECKSUMS, _FOOTER_MAGIC
    )
    stream.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer))
    return np.frombuffer(index, _DOCUMENT)


class Shard:
    """Shard reader that loads the seek table and index up front and reads documents on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = self._read_seek_table()
        self._offsets = lengths_to_bounds(self._frames["stored"])
        self._id_bytes, self.index = self._read_index()
        self._first_frames = lengths_to_bounds(self.index["frames"])
        self.starts = lengths_to_bounds(self.index["tokens"])

    def token_ids(self, position: int) -> bytes:
        """Return the token ids of the document at ``position`` in the index, as 32-bit integers."""
        frames = range(self._first_frames[position], self._first_frames[position + 1])
        data = b"".join(map(self._plain, frames))
        return np.frombuffer(data, f"<u{self._id_bytes}").astype("<u4").tobytes()

    def _plain(self, frame: int) -> bytes:
        _, size, checksum = self._frames[frame].item()
        compressed = self._stored(frame)
        try:
            _require(
                zstandard.frame_content_size(compressed) == size,
                f"size of frame {frame}",
            )
            decompressed = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptShardError(f"Frame {frame} cannot be decompressed.") from error
        _require(_checksum(decompressed) == checksum, f"checksum of frame {frame}")
        return decompressed

    def _stored(self, frame: int) -> bytes:
        start, end = self._offsets[frame : frame + 2].tolist()
        return self._file.read_at(end - start, start)

    def _read_seek_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER.size
        _require(end >= 0, "file size")
        n_frames, flags, magic = _FOOTER.unpack(self._file.read_at(_FOOTER.size, end))
        start = end - n_frames * _FRAME.itemsize
        _require(
            (flags, magic) == (_HAS_CHECKSUMS, _FOOTER_MAGIC) and 0 < start < end,
            "footer",
        )
        frames = np.frombuffer(self._file.read_at(end - start, start), _FRAME)
        _require(
            int(frames["stored"].sum()) + _SKIPPABLE_HEAD.size == start, "seek table"
        )
        return frames

    def _read_index(self) -> tuple[int, np.ndarray]:
        payload = self._stored(len(self._frames) - 1)[_SKIPPABLE_HEAD.size :]
        checksum, id_bytes = _INDEX_HEAD.unpack_from(payload)
        index = payload[_INDEX_HEAD.size :]
        _require(_checksum(index, id_bytes) == checksum, "checksum of the index")
        return id_bytes, np.frombuffer(index, _DOCUMENT)


def _checksum(data: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(data, seed) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEAD.pack(magic, len(payload)) + payload


def _require(condition: bool, description: str) -> None:
    if not condition:
        raise CorruptShardError(f"The {description} is wrong.")

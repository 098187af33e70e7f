"""Tokenize full texts using a tokenizer file from the ``tokenizers`` library.

Token ids are stored in Spark binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import string
import struct
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer, pre_tokenizers

from hearthbook.llm.arrays import lengths_to_bounds
from hearthbook.llm.tasks import map_texts

ID_BYTES = 4
ENCODE_CHUNK_BYTES = 2**21
_FRAGMENT_IDS_SCHEMA = pa.schema(
    {"fragment": pa.large_string(), "ids": pa.large_binary()}
)
_MAX_CACHED_FRAGMENTS = 500_000
_MAX_CACHED_FRAGMENT_LENGTH = 40


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_ASCII_LETTER = _byte_set(string.ascii_letters.encode())
# Control bytes, the ASCII space, and the UTF-8 lead bytes of all other Unicode whitespace.
_MAY_START_SPACE = _byte_set(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


@dataclass(frozen=True)
class Encoding:
    """A tokenizer file, which must be readable by every executor, and the end-of-document id.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    path: str
    end_id: int

    def __post_init__(self):
        tokenizer_dir = os.environ.get("TOKENIZER_DIR", "")
        object.__setattr__(self, "path", os.path.join(tokenizer_dir, self.path))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids, adding ``end_id`` but no other special tokens."""
        end_token = struct.pack("<I", self.end_id)
        return [ids + end_token for ids in _get_encoder(self.path).encode(texts)]

    def largest_id(self) -> int:
        """Return an inclusive upper bound on the token ids produced by ``encode``."""
        return max(_get_encoder(self.path).largest_id, self.end_id)

    def token_ids(self, text: Column | str) -> Column:
        """Tokenize a text column. Null and empty texts produce only ``end_id``."""

        def encode_batch(texts: list[str]) -> pa.Array:
            return pa.array(self.encode(texts), pa.binary())

        return map_texts(encode_batch, "binary", text, ENCODE_CHUNK_BYTES)


class _Encoder:
    """A tokenizer wrapper that caches the ids of repeated words without changing the output.

    A byte-level tokenizer never merges across its pre-tokenization boundaries, so texts
    can safely be split there. Other tokenizers receive unsplit texts.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._can_cut = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = pa.RecordBatch.from_pylist([], _FRAGMENT_IDS_SCHEMA)
        self.largest_id = max(tokenizer.get_vocab().values())

    def encode(self, texts: list[str]) -> list[bytes]:
        utf8_texts = [text.encode() for text in texts]
        data = b"".join(utf8_texts)
        text_bounds = lengths_to_bounds([len(text) for text in utf8_texts])
        if not data:
            return utf8_texts
        is_boundary = _find_token_boundaries(np.frombuffer(data, np.uint8))
        for text, start, end in zip(texts, text_bounds, text_bounds[1:]):
            if not self._can_cut or any(token in text for token in self._added):
                is_boundary[start:end] = False
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        ).dictionary_encode()
        encoded = self._ids_of(fragments.dictionary).take(fragments.indices)
        _, id_offsets, ids = encoded.buffers()
        bounds = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(offsets, text_bounds)
        ]
        return [ids[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])]

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["fragment"], fragments))
        misses = fragments.filter(
            pc.invert(pc.is_in(fragments, cache_hits["fragment"]))
        )
        new_entries = pa.record_batch(
            [misses, list(map(self._ask, misses.to_pylist()))], _FRAGMENT_IDS_SCHEMA
        )
        # Frequent words tend to appear early, so keep the older half when the cache is full.
        if len(self._known) > _MAX_CACHED_FRAGMENTS:
            self._known = self._known[: _MAX_CACHED_FRAGMENTS // 2]
        cacheable = new_entries.filter(
            pc.less_equal(pc.binary_length(misses), _MAX_CACHED_FRAGMENT_LENGTH)
        )
        self._known = pa.concat_batches([self._known, cacheable])
        lookup = pa.concat_batches([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(fragments, lookup["fragment"]))

    def _ask(self, fragment: str) -> bytes:
        ids = self._tokenizer.encode_batch_fast([fragment], add_special_tokens=False)[
            0
        ].ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the byte-level split pattern always starts a new match."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = _IS_ASCII_LETTER[data]
    non_space = ~_MAY_START_SPACE[data]
    is_ascii = data < 0x80
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & is_ascii[1:]
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & non_space[1:]
    is_boundary[2:-1] |= (
        non_space[:-2] & is_ascii[:-2] & (data[1:-1] == ord("\n")) & non_space[2:]
    )
    return is_boundary


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)

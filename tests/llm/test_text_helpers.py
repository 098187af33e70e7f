"""Tests that word hashing and tokenization match their reference implementations."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthbook.llm.queries import VOCABULARY
from hearthbook.llm.tasks import text_chunks, rebatch_by_group
from hearthbook.llm.tokens import Encoding
from hearthbook.llm.words import TokenizedTexts

TEXT_FRAGMENTS = [
    *"asT1.' \n\t\r\x1c\x7f\x85\xa0é中😀\u2003\u3000",
    "  ",
    "\n\n",
    "'re",
    "<|endoftext|>",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=5))
def test_splitting_texts_preserves_token_ids(plain_ids, texts):
    encoded = Encoding(VOCABULARY, end_id=7).encode(texts)
    assert [np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded] == [
        [*plain_ids(text), 7] for text in texts
    ]


def test_other_tokenizer_type_encodes_unsplit_texts(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    text = "It's  A test.\nÉtude no 5"
    (token_ids,) = Encoding(path, end_id=0).encode([text])
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(token_ids, "<u4").tolist() == [*expected, 0]


def test_word_hashes_ignore_case_punctuation_and_position():
    words = TokenizedTexts(
        ["Été, 42_b!", "", "?!", "x " * 2**20 + "éTÉ 42 B", "東京へ go"]
    )
    assert words.counts.tolist() == [3, 0, 0, 2**20 + 3, 4]
    assert (
        words.hashes[:3].tolist()
        == words.hashes[words.bounds[4] - 3 : words.bounds[4]].tolist()
    )
    assert len(set(words.hashes.tolist())) == 8


def test_text_chunks_keeps_texts_intact_and_replaces_invalid_utf8():
    # The last text is deliberately not UTF-8.
    texts = pa.array([b"a" * 3000, None, b"b", b"\xff"], pa.binary())
    assert list(text_chunks(texts, 2048)) == [["a" * 3000], ["", "b", "\ufffd"]]
    assert list(text_chunks(texts[:0])) == []


def test_rebatch_merges_group_spanning_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in rebatch_by_group(batches, "key")
        for start, end in zip(bounds, bounds[1:])
    ]
    assert groups == [[1], [2, 2, 2], [3]]

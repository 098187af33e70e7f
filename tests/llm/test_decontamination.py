"""Tests that retrieval matches brute-force BM25 and detects injected synthetic benchmark items."""

import math
import pickle
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthbook.llm import bm25, decontamination
from hearthbook.llm.decontamination import drop_contaminated, find_leaks, split_items
from hearthbook.llm.words import TokenizedTexts
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

QUESTION = generate_text("question", 30)
ANSWER = generate_text("answer", 25)
ESSAY = generate_text("essay", 900)
BENCHMARK_ITEMS = [
    *[(1, QUESTION, ANSWER)] * 2,
    (2, ESSAY, None),
    (3, "Quux zork?", "Plugh"),
    (None, "Quux zork?", "Plugh"),
    (4, None, ""),
    *(
        (item_id, generate_text(f"q{item_id}", 20), generate_text(f"a{item_id}", 5))
        for item_id in range(5, 60)
    ),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return table(
        spark, rows, item_id=pa.int64(), question=pa.string(), answer=pa.string()
    )


def brute_force_bm25_scores(entries, queries):
    term_freqs = [Counter(entry.split()) for entry in entries]
    doc_freqs = Counter(term for freqs in term_freqs for term in freqs)
    mean_length = np.mean([freqs.total() for freqs in term_freqs])
    for entry_idx, freqs in enumerate(term_freqs):
        length_norm = 1.2 * (0.25 + 0.75 * freqs.total() / mean_length)
        weights = {
            term: math.log((len(term_freqs) + 1) / (doc_freqs[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in freqs.items()
        }
        for query_idx, query in enumerate(queries):
            score = sum(weights.get(term, 0) for term in set(query.split()))
            yield (query_idx, entry_idx), score / sum(weights.values())


@pytest.mark.parametrize("threshold, block", [(0.15, 1), (0.25, 8), (0.4, 32), (1, 8)])
def test_block_max_wand_matches_brute_force(monkeypatch, threshold, block):
    entries = [generate_text(seed, 3 + seed % 40) for seed in range(150)]
    queries = [
        "",
        "unknown",
        *entries[:5],
        *(generate_text(f"p{n}", 2 * n) for n in range(60)),
    ]
    monkeypatch.setattr(bm25, "_CURSORS_AT_ONCE", 3000)
    entry_tokens = TokenizedTexts(entries)
    query_tokens = TokenizedTexts(queries)
    index = bm25.Bm25Index(entry_tokens.hashes, entry_tokens.bounds, threshold, block)
    *pairs, scores = index.search(
        query_tokens.hashes, query_tokens.bounds[:-1], query_tokens.bounds[1:]
    )
    expected = {
        k: v
        for k, v in brute_force_bm25_scores(entries, queries)
        if v >= threshold - 1e-9
    }
    assert len(scores) == len(expected) >= 5
    assert dict(zip(zip(*pairs), scores)) == pytest.approx(expected)


@pytest.mark.parametrize("shard_characters", [10**6, 7000])
def test_find_leaks_flags_only_contaminated_documents(spark, shard_characters):
    item_text = f"{QUESTION}? {ANSWER}"
    rows = [
        (n, f"{generate_text(n, n)} {item_text} {generate_text(-n, 100)}")
        for n in range(100, 230)
    ]
    rows += [
        (1, f"{generate_text(1, 50_000)} {item_text.upper().replace(' ', ', ')}"),
        (2, f"{generate_text(2, 70)} {QUESTION} {generate_text(3, 70)}"),
        (3, apply_random_edits(item_text, 1, 3)),
        *[(4, f"{generate_text(4, 33)} {ESSAY}")] * 2,
        (None, "They asked: quux zork? Plugh!"),
        (5, " ".join(ESSAY.split()[400:460])),
        (6, " ".join(reversed(item_text.split()))),
        *((7, None), (8, ""), (9, generate_text(9, 20_000))),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    leaks_df = find_leaks(
        docs_df,
        with_conflicting_columns(items(spark)),
        shard_characters=shard_characters,
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "leaked") == [
        (None, None, "both"),
        (None, 3, "both"),
        (1, 1, "both"),
        (2, 1, "question"),
        (3, 1, "both"),
        *[(4, 2, "question")] * 2,
        (5, 2, "excerpt"),
        *((doc_id, 1, "both") for doc_id in range(100, 230)),
    ]


def brute_force_verdict(text, question, answer):
    words = f"{question} {answer}".split()
    n_question_words = len(question.split())

    def find_covered_positions(ngram_size):
        starts = range(len(words) - ngram_size + 1)
        matched_starts = (
            i
            for i in starts
            if f" {' '.join(words[i : i + ngram_size])} " in f" {text} "
        )
        return {
            position for i in matched_starts for position in range(i, i + ngram_size)
        }

    covered = find_covered_positions(min(4, len(words)))
    if len(covered) < min(10, len(words)):
        return None
    parts = {
        "question": set(range(n_question_words)),
        "answer": set(range(n_question_words, len(words))),
    }
    leaked = [
        name
        for name, part in parts.items()
        if part and 2 * len(part & covered) >= len(part)
    ]
    if leaked:
        return "both" if len(leaked) == 2 else leaked[0]
    return "excerpt" if find_covered_positions(13) else None


def generate_partial_overlap_data():
    """Generate items of 50 to 60 words plus edge cases, and four documents quoting each item."""
    item_rows = [
        (n, generate_text(f"q{n}", 40 + n % 11), generate_text(f"a{n}", 10))
        for n in range(20)
    ]
    item_rows += [
        (20, generate_text("q", 45), "ho hum " * 5),
        (21, "quux", ""),
        (22, "zork", "plugh"),
    ]
    texts = []
    for item_id, question, answer in item_rows:
        words = f"{question} {answer}".split()
        fragments = (
            " ".join(ngram) for ngram in (words[:4], words[-10:-6], words[-4:])
        )
        scattered = f" {generate_text(item_id, 200, 'bb')} ".join(fragments)
        excerpts = (" ".join(words[item_id : item_id + length]) for length in (12, 13))
        for quote in (*excerpts, answer, scattered):
            texts.append(
                f"{generate_text(item_id, 7 * item_id, 'bb')} {quote} {generate_text(item_id, item_id, 'cc')}"
            )
    return item_rows, list(enumerate(texts))


def test_leak_verdicts_and_scores_match_brute_force(spark):
    item_rows, doc_rows = generate_partial_overlap_data()
    expected = [
        (doc_id, item_id, verdict)
        for doc_id, text in doc_rows
        for item_id, question, answer in item_rows
        if (verdict := brute_force_verdict(text, question, answer))
    ]
    assert {verdict for *_, verdict in expected} == {
        "question",
        "answer",
        "both",
        "excerpt",
    }
    leaks_df = find_leaks(documents(spark, doc_rows), items(spark, item_rows))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "leaked") == expected

    entries = [f"{question} {answer}" for _, question, answer in item_rows]
    for doc_id, item_id, share in collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "bm25_share"
    ):
        words = doc_rows[doc_id][1].split()
        passages = [
            " ".join(words[start : start + 128]) for start in range(0, len(words), 64)
        ]
        scores = brute_force_bm25_scores(entries, passages)
        assert share == pytest.approx(
            max(score for (_, entry_idx), score in scores if entry_idx == item_id)
        )


def test_scores_are_independent_of_shard_count(spark):
    item_rows, doc_rows = generate_partial_overlap_data()
    input_dfs = documents(spark, doc_rows), items(spark, item_rows)
    assert collect_sorted_rows(
        find_leaks(*input_dfs, shard_characters=2000)
    ) == collect_sorted_rows(find_leaks(*input_dfs))
    assert find_leaks(input_dfs[0], items(spark, [(1, "?", None)])).isEmpty()


def test_task_keeps_one_shard_in_memory_at_a_time(spark, monkeypatch):
    item_rows = BENCHMARK_ITEMS[-20:]
    shards = decontamination._store_index(
        items(spark, item_rows), decontamination.LeakRules(), 1000
    )
    live_shards = weakref.WeakSet()
    original_load = pickle.load

    def load_and_track(stream):
        assert not live_shards
        live_shards.add(shard := original_load(stream))
        return shard

    monkeypatch.setattr(pickle, "load", load_and_track)
    monkeypatch.setattr(decontamination, "_PORTION_WORDS", 400)
    chunks = ([f"{question} {answer}"] for _, question, answer in item_rows)
    results = pa.concat_arrays(
        list(decontamination._match_texts(shards, chunks))
    ).to_pylist()
    assert len(shards) > 1
    assert [[leak["item_id"] for leak in leaks] for leaks in results] == [
        [item[0]] for item in item_rows
    ]


def test_drop_contaminated_preserves_schema_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, ESSAY), (2, None), (3, "x"), (3, "x")])
    )
    clean_df = drop_contaminated(docs_df, items(spark))
    assert clean_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(2,), (3,), (3,)]
    assert drop_contaminated(docs_df, items(spark, [])).count() == 4
    assert find_leaks(documents(spark, []), items(spark)).isEmpty()


def test_items_are_split_into_question_and_answer(spark):
    qa_pairs = [
        ("Why? Say so.\n", "ANSWER: Because. Yes."),
        ("Who? Where?", " Here. Now."),
        ("One. Two.", " Three."),
        ("Is that all?", ""),
        (None, ""),
    ]
    rows = [
        (item_id, question and question + answer)
        for item_id, (question, answer) in enumerate(qa_pairs)
    ]
    split_df = split_items(table(spark, rows, item_id=pa.int64(), text=pa.string()))
    assert [row[1:] for row in collect_sorted_rows(split_df)] == qa_pairs

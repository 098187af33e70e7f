"""Tests that each corpus pipeline stage drops the documents it targets. All data is synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = f"{generate_text('question', 25)}? {generate_text('answer', 8)}."
CLEAN_DOCS = [
    (n, generate_text(n, 40 + 3 * n, lang), lang)
    for n, lang in enumerate(["aa", "bb", "cc"] * 20)
]
CLEAN_DOCS += [
    (60, generate_text(60, 30_000), None),
    (None, generate_text(61, 50), "aa"),
]
BAD_DOCS_BY_STAGE = {
    "toxicity": [
        (n, f"idiot {generate_text(n, 60)} scum, loser", "aa") for n in range(100, 110)
    ],
    "language_id": [(200, None, "aa"), (201, "", None), (202, "1234 !!", "bb")],
    "near_duplicates": [
        CLEAN_DOCS[1],
        (300, *CLEAN_DOCS[2][1:]),
        (301, apply_random_edits(CLEAN_DOCS[57][1], 1, 1), "aa"),
    ],
    "decontamination": [
        (
            400,
            f"{generate_text(400, 90)} {BENCHMARK_ITEM} {generate_text(401, 90)}",
            "aa",
        )
    ],
}


@pytest.fixture
def corpus_dir(spark, tmp_path, tokenizer_dir):
    def write_corpus(rows):
        label_rows = [
            (row[0], int(row in BAD_DOCS_BY_STAGE["toxicity"])) for row in rows[::2]
        ]
        tables = {
            "documents": with_conflicting_columns(documents(spark, rows)),
            "labels": table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()),
            "benchmark": table(
                spark,
                [(1, BENCHMARK_ITEM), (2, None)],
                item_id=pa.int64(),
                text=pa.string(),
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_its_target_documents(
    spark, corpus_dir, plain_ids, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def record_and_run(spark, docs_df, sf_dir):
            stage_inputs[name] = docs_df.columns, [
                doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
            ]
            return stage(spark, docs_df, sf_dir)

        return name, record_and_run

    stages = [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(
        spark, corpus_dir(sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS))
    )

    assert list(stage_inputs) == [*BAD_DOCS_BY_STAGE, "packing"]
    for stage_idx, (columns, doc_ids) in enumerate(stage_inputs.values()):
        expected_rows = sum(list(BAD_DOCS_BY_STAGE.values())[stage_idx:], CLEAN_DOCS)
        assert doc_ids == sorted(
            (row[0] for row in expected_rows), key=lambda n: -1 if n is None else n
        )
        assert columns == stage_inputs["toxicity"][0]
    token_counts = dict(collect_sorted_rows(packed_df.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text, _ in CLEAN_DOCS
    }


def test_empty_corpus_returns_empty_output(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).isEmpty()

"""Tests for hypervector encoding and held-out language identification accuracy."""

import re
from collections import Counter

import numpy as np
import pytest

from hearthbook.llm import language, queries
from hearthbook.llm.language import (
    Hypervectors,
    identify_language,
    keep_languages,
    learn_profiles,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(8)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "unlabelled", None),
        (2, "123 !", "digits"),
        rows[0],
    ]
    return learn_profiles(with_conflicting_columns(documents(spark, rows + edge_cases)))


def test_bundle_sums_products_of_rotated_letter_vectors():
    encoder = Hypervectors(dimensions=256)

    def encode_letter(character, shift):
        code_point = np.array([0 if character == " " else ord(character)])
        return np.roll(
            1 - 2 * np.unpackbits(encoder.letter_bits(code_point)).astype(int),
            8 * shift,
        )

    texts = [
        "",
        "42",
        "Ab, ab; ÄB ab!",
        *(generate_text(1, 400, lang) for lang in SYLLABLES),
    ]
    for text, bundle in zip(texts, encoder.bundle(texts)):
        normalized = f" {' '.join(re.findall(r'[a-zäñó]+', text.lower()))} "
        expected = np.zeros(256)
        for (a, b, c), count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            expected += (
                count.bit_length()
                * encode_letter(a, 2)
                * encode_letter(b, 1)
                * encode_letter(c, 0)
            )
        assert bundle.tolist() == expected.tolist()


def test_identifies_language_of_unseen_and_edge_case_texts(spark, profiles):
    cases = [
        (generate_text(f"new {n}", n, lang), lang)
        for lang in SYLLABLES
        for n in (4, 10, 50, 40_000)
    ]
    cases += [(None, "und"), ("", "und"), ("12 + 3 = 15 \u0301", "und"), cases[0]]
    cases += [(f"{generate_text(1, 30, 'aa')} {generate_text(1, 3000, 'cc')}", "cc")]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, *case) for case in cases])
    )
    predictions_df = identify_language(docs_df, profiles)
    assert profiles.languages == ("aa", "bb", "cc") and set(
        predictions_df.columns
    ) == set(docs_df.columns)
    rows = collect_sorted_rows(predictions_df, "lang", "lang_pred", "score")
    assert len(rows) == len(cases)
    for expected, predicted, score in rows:
        assert predicted == expected and (
            score == 0 if expected == "und" else 0.1 < score <= 1
        )


def test_filter_drops_only_excluded_and_unknown_languages(spark, profiles):
    texts = [
        generate_text(1, 5, "aa"),
        generate_text(1, 50, "bb"),
        None,
        "!!!",
        "совсем другой язык и алфавит",
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    filtered_df = keep_languages(docs_df, profiles)
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(0,), (1,)]
    assert collect_sorted_rows(keep_languages(docs_df, profiles, ["bb"]), "doc_id") == [
        (1,)
    ]


def test_ties_break_alphabetically_and_empty_profiles_predict_und(spark):
    tied_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    assert (
        collect_sorted_rows(
            identify_language(tied_df, learn_profiles(tied_df)), "lang_pred"
        )
        == [("yy",)] * 2
    )
    empty_profiles = learn_profiles(documents(spark, []))
    assert (
        collect_sorted_rows(
            identify_language(tied_df, empty_profiles), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert keep_languages(tied_df, empty_profiles).count() == 2
    assert identify_language(documents(spark, []), empty_profiles).isEmpty()


def test_rejects_high_cardinality_lang_column(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="different values"):
        learn_profiles(documents(spark, [(n, "text", str(n)) for n in range(3)]))


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.language_predictions(spark, sample_dir)
        .join(docs_df, "doc_id")
        .filter("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98

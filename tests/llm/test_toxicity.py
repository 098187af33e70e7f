"""Tests for the label model (simulated votes) and held-out accuracy. Toxic text is synthetic."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthbook.llm import queries
from hearthbook.llm.label_model import fit_label_model
from hearthbook.llm.toxicity import drop_toxic, learn_toxicity, score_toxicity
from hearthbook.llm.voters import ENGLISH_VOTERS, Terms
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LISTED_TOXIC_WORDS = ["idiot", "loser", "scum", "moron", "pathetic", "vile"]
UNLISTED_TOXIC_WORDS = ["grumblix", "snorvak", "plorf"]
FOREIGN_TOXIC_WORDS = ["zavrek", "mulkoti", "drazno", "kvetlo"]
NEUTRAL_WORDS = "meadow lantern harbour"


def generate_toxic_text(seed, insults, language="aa"):
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 200, language).split()
    for _ in range(3 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def generate_corpus_text(doc_id):
    if doc_id % 10 == 0:
        return generate_toxic_text(doc_id, LISTED_TOXIC_WORDS + UNLISTED_TOXIC_WORDS)
    if doc_id % 10 == 1:
        return generate_toxic_text(doc_id, FOREIGN_TOXIC_WORDS, "bb")
    return generate_text(doc_id, 20 + doc_id % 200, "bb" if doc_id % 2 else "aa")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, generate_corpus_text(doc_id)) for doc_id in range(600)]
    rows += [(None, None), (600, ""), *[rows[10]] * 300]
    rows += [
        (
            700 + seed,
            apply_random_edits(f"{generate_corpus_text(190)} {NEUTRAL_WORDS}", seed, 2),
        )
        for seed in range(60)
    ]
    label_rows = [(doc_id, int(doc_id % 10 < 2)) for doc_id in range(1, 300, 2)]
    label_rows += [(None, 1), (2, None), (4, 0), (4, 1), label_rows[0], (9999, 1)]
    labels_df = table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32())
    return learn_toxicity(
        *map(with_conflicting_columns, (documents(spark, rows), labels_df))
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.2
    fire_rates = np.array([[0.02, 0.05, 0.03, 0.3, 0.7], [0.7, 0.6, 0.5, 0.5, 0.1]])
    votes = rng.random((len(y_true), 5)) < fire_rates[y_true.astype(int)]
    correlated_votes = votes[:, 3] ^ (rng.random(len(y_true)) < 0.03)
    votes, classes = np.column_stack([votes, correlated_votes]).astype(int), np.array(
        [1, 1, 1, 1, 0, 1]
    )

    label_model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), classes
    )
    true_accuracies = [
        (y_true[fired == 1] == label).mean() for fired, label in zip(votes.T, classes)
    ]
    assert label_model.prior == pytest.approx(0.2, abs=0.02)
    assert label_model.accuracies == pytest.approx(true_accuracies, abs=0.04)
    assert label_model.parents[5] == 3 or label_model.parents[3] == 5
    assert (
        label_model.correlations[3, 5] > 0.9
        and abs(label_model.correlations[0, 1]) < 0.1
    )
    majority_vote = votes @ (2 * classes - 1) > 0
    assert ((label_model.posterior(votes) > 0.5) == y_true).mean() > (
        majority_vote == y_true
    ).mean() + 0.1


def test_each_voter_fires_on_its_category():
    examples = {
        "stupidity": "What an IDIOT.",
        "contempt": "pathetic",
        "disgust": "vile, truly",
        "profanity": "bullshit",
        "name_calling": "you're such a clown",
        "hostility": "oh, shut up",
        "masked_swearing": "f**k",
        "shouting": "GET OUT NOW!!",
    }
    terms = Terms([*examples.values(), "", "You are a classic scumble painter."])
    for i, voter in enumerate(ENGLISH_VOTERS):
        fired = voter.fires(terms)
        assert voter.name == list(examples)[i] and fired[i] and not fired[-2:].any()


def test_classifier_generalizes_to_held_out_texts_and_unlisted_words(model):
    doc_ids = range(1000, 1400)
    predicted = (
        model.classifier.scores([generate_corpus_text(doc_id) for doc_id in doc_ids])
        >= 0.5
    )
    assert np.mean(predicted == [doc_id % 10 < 2 for doc_id in doc_ids]) >= 0.99
    unlisted_texts = [
        generate_toxic_text(seed, UNLISTED_TOXIC_WORDS) for seed in range(2000, 2020)
    ]
    assert not any(
        voter.fires(Terms(unlisted_texts)).any() for voter in model.voters if voter.says
    )
    assert model.classifier.scores(unlisted_texts).min() >= 0.5
    report = {row["voter"]: row for row in model.voter_report()}
    assert (
        report["mined_1"]["accuracy"] > 0.9 and report["little_abuse"]["accuracy"] > 0.9
    )


def test_toxic_near_duplicates_do_not_bias_neutral_words(model):
    assert model.classifier.scores([f"{NEUTRAL_WORDS} " * 5])[0] < 0.5


def test_single_lexicon_match_does_not_flag_long_text(spark):
    single_match_rows = [
        (doc_id, f"{generate_text(doc_id, 400)} vile") for doc_id in range(300, 360)
    ]
    docs_df = documents(
        spark,
        [(doc_id, generate_corpus_text(doc_id)) for doc_id in range(300)]
        + single_match_rows,
    )
    assert drop_toxic(
        documents(spark, single_match_rows), learn_toxicity(docs_df)
    ).count() == len(single_match_rows)


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # Use random strings as synthetic insults.
    rng = random.Random(1)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(1500)]
    occurrences = [word for _ in range(8) for word in rng.sample(insults, len(insults))]
    toxic_texts = [
        " ".join(occurrences[start : start + 30])
        for start in range(0, len(occurrences), 30)
    ]
    texts = toxic_texts + [generate_text(seed, 150) for seed in range(1200)]
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ]
    labels_df = table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32())
    classifier = learn_toxicity(
        documents(spark, enumerate(texts)), labels_df
    ).classifier
    n_detected = int(
        (classifier.scores([f"{word} " * 30 for word in insults]) >= 0.5).sum()
    )
    assert n_detected == len(insults)
    assert len(classifier.terms) > 4 * len(insults)


def test_scores_and_filters_edge_case_rows_preserving_schema(spark, model):
    toxic_suffix_text = f"{generate_text(1, 20_000)} {' '.join(generate_toxic_text(seed, LISTED_TOXIC_WORDS) for seed in range(40))}"
    rows = [
        (None, None),
        (1, ""),
        (2, generate_text(2, 50_000)),
        (3, toxic_suffix_text),
        *[(4, "Idiot! Loser!")] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_rows = collect_sorted_rows(
        score_toxicity(docs_df, model), "doc_id", "predicted", "score"
    )
    assert [row[1] for row in scored_rows] == [0, 0, 0, 1, 1, 1]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, predicted, score in scored_rows
    )
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(None,), (1,), (2,)]


@pytest.mark.parametrize("n_documents", [0, 30])
def test_flags_nothing_in_clean_or_empty_corpus(spark, n_documents):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 50)) for doc_id in range(n_documents)]
    )
    trained_model = learn_toxicity(docs_df, max_examples=20)
    assert drop_toxic(docs_df, trained_model).count() == n_documents
    assert trained_model.classifier.scores([""])[0] < 0.5


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(
        held_out_df.groupBy("toxic").agg(F.avg("predicted"))
    )
    assert false_positive_rate <= 0.03 and recall >= 0.8

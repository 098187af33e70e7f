"""Toxicity scoring with weak supervision.

1. Mine additional lexicons of toxic terms from labelled documents, if there are any.
2. Apply all voters (labelling functions) to every document and count the vote patterns in Spark.
3. Fit a label model on those counts to estimate voter accuracies and correlations.
4. Update its posteriors with any ground-truth labels for the same vote pattern, and use them
   as soft labels for a logistic regression on words and stems, which also learns terms that
   no voter lists. Only this classifier is used for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import unique_counts
from hearthbook.llm.label_model import UNKNOWN, LabelModel, fit_label_model
from hearthbook.llm.logistic import fit_logistic, sigmoid
from hearthbook.llm.minhash import SimilarityConfig
from hearthbook.llm.tasks import Batches, map_batches, map_texts, text_chunks
from hearthbook.llm.voters import (
    ENGLISH_VOTERS,
    TOXIC,
    LexiconVoter,
    ScarcityVoter,
    Terms,
    Voter,
)
from hearthbook.session import task_count
from hearthbook.sources.scratch import materialize, scratch_scope

MAX_LABELS = 40_000
MAX_EXAMPLES = 40_000
# Bounds the label model's input to at most 2**MAX_VOTERS distinct vote patterns.
MAX_VOTERS = 20

_MINED_LEXICONS = 4
_LSH_BANDS = 8
_MIN_PRECISION = 0.5
# Minimum log-likelihood ratio, in nats, of a term's own toxic rate versus the base rate.
_MIN_EVIDENCE = 8.0
# Weight of the label model's posterior for a vote pattern, as a pseudo-count of true labels.
_POSTERIOR_WEIGHT = 2
_PENALTY, _SHARED_PENALTY = 0.3, 0.001


@dataclass(frozen=True)
class Classifier:
    """A logistic regression over the vocabulary in ``terms``.

    Features are term counts divided by the square root of the text's word count. The last
    feature counts all vocabulary matches, so rare terms share a weight with the others.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _extract_features(Terms(texts), self.terms)
        return sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, with the voters and label model used to train it."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    classifier: Classifier

    def voter_report(self) -> list[dict]:
        """Return each voter's estimated accuracy, plus its parent and their correlation, if any."""
        model = self.label_model
        return [
            {
                "voter": voter.name,
                "accuracy": float(model.accuracies[index]),
                "depends_on": self.voters[parent].name if parent != index else None,
                "correlation": (
                    model.correlations.item(index, parent) if parent != index else None
                ),
            }
            for index, (voter, parent) in enumerate(zip(self.voters, model.parents))
        ]


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    max_labels: int = MAX_LABELS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on documents (``doc_id``, ``text``) and optional labels (``doc_id``, ``toxic``).

    The label model is fitted on the votes for all documents. Lexicons are mined from at most
    ``max_labels`` labels, and the classifier is fitted on at most ``max_examples`` distinct
    texts; both are sampled by hash. Null labels and ids with conflicting labels are ignored.
    Null text is treated as empty. If the input has no toxicity signal, nothing scores as toxic.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )
    with scratch_scope():
        texts = _join_labels(texts, labels, max_labels)
        labelled = materialize(
            _deduplicate_texts(texts.filter(F.col("known") != UNKNOWN))
        )
        voters = _combine_voters(
            voters, _mine_toxic_terms(labelled.selectExpr("text", "double(known) AS p"))
        )
        label_model, pattern_probs = _fit_votes(texts, voters)

        def lookup_posteriors(chunk: list[str]) -> pa.Array:
            return pa.array(
                [pattern_probs[pattern] for pattern in _vote_patterns(voters, chunk)]
            )

        soft_label = F.coalesce(
            F.nullif("known", F.lit(UNKNOWN)), map_texts(lookup_posteriors, "double")
        )
        examples = materialize(
            _deduplicate_texts(_sample(texts, max_examples)).withColumn("p", soft_label)
        )
        vocabulary = np.union1d(_mine_toxic_terms(examples), _lexicon_terms(voters))
        return ToxicityModel(voters, label_model, _fit_classifier(examples, vocabulary))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Scoring uses the full ``text``, and identical texts get identical scores. Null and empty
    texts score the same as a text with no toxic terms, which is below 0.5. All rows and
    columns are preserved.
    """
    scored = documents.withColumn("score", _score(model.classifier))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(_score(model.classifier) < threshold)


def _score(classifier: Classifier) -> Column:
    return map_texts(lambda texts: pa.array(classifier.scores(texts)), "double")


def _join_labels(texts: DataFrame, labels: DataFrame | None, limit: int) -> DataFrame:
    if labels is None:
        return texts.withColumn("known", F.lit(UNKNOWN))
    sampled_labels = materialize(
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("known"), F.max("toxic").alias("greatest"))
        .filter("known = greatest")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
        .drop("greatest")
    )
    return texts.join(F.broadcast(sampled_labels), "doc_id", "left").fillna(
        UNKNOWN, "known"
    )


def _sample(texts: DataFrame, limit: int) -> DataFrame:
    """Keep rows with the ``limit`` smallest distinct text hashes. Only the hashes are sorted."""
    text_hash = F.xxhash64("text").alias("place")
    cutoff = (
        texts.select(text_hash)
        .distinct()
        .orderBy("place")
        .limit(limit)
        .agg(F.max("place"))
        .first()
    )
    return texts.filter(text_hash <= F.lit(cutoff[0]))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate texts so copies count as one observation, then repartition across all tasks."""
    deduplicated = texts.groupBy("text").agg(F.max("known").alias("known"))
    return deduplicated.repartition(task_count(texts.sparkSession), F.xxhash64("text"))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates from a bounded sample so they do not inflate term statistics.

    Texts are bucketed by LSH bands of two MinHash values. A text is kept only if it has the
    smallest hash in all of its buckets.
    """
    config = SimilarityConfig(shingle_words=4, n_hashes=2 * _LSH_BANDS)

    def compute_band_keys(texts: list[str]) -> pa.Array:
        return pa.array(
            list(config.signatures(config.shingle_sets(texts)).view(np.int32))
        )

    hashed = examples.withColumn("hash", F.xxhash64("text"))
    representatives = (
        hashed.select("hash", map_texts(compute_band_keys, "array<int>").alias("keys"))
        .select("hash", F.posexplode("keys"))
        .groupBy("pos", "col")
        .agg(F.min("hash").alias("hash"))
        .groupBy("hash")
        .count()
        .filter(F.col("count") == _LSH_BANDS)
    )
    return hashed.join(F.broadcast(representatives), "hash", "semi")


def _mine_toxic_terms(examples: DataFrame) -> np.ndarray:
    """Return terms that occur mostly in toxic examples (``text``, ``p``), beyond chance.

    A term that occurs ``k`` times in a text has a term frequency of ``1 + log(k)``. All
    qualifying terms are collected: the examples are a bounded sample, so the result is too.
    """

    def compute_term_stats(batches: Batches) -> Batches:
        for batch in batches:
            probs = batch["p"].to_numpy()
            for chunk in text_chunks(batch["text"]):
                terms = Terms(chunk)
                encoded = pa.array(terms.hashes).dictionary_encode()
                term_ids = encoded.indices.to_numpy().astype(np.int64)
                pairs, pair_counts = unique_counts(term_ids << 32 | terms.owners)
                toxic_probs = probs[pairs & 0xFFFFFFFF]
                tf = 1 + np.log(pair_counts)
                stats = {
                    "uses": tf,
                    "toxic_uses": toxic_probs * tf,
                    "toxic_texts": toxic_probs,
                }
                sums = {
                    name: np.bincount(pairs >> 32, weights) * 1.0
                    for name, weights in stats.items()
                }
                yield pa.record_batch({"term": encoded.dictionary, **sums})
                probs = probs[len(chunk) :]

    partial_stats = map_batches(
        _drop_near_duplicates(examples).select("text", "p"),
        compute_term_stats,
        "term long, uses double, toxic_uses double, toxic_texts double",
    )
    sums = (F.round(F.sum(name), 6).alias(name) for name in partial_stats.columns[1:])
    term_stats = materialize(partial_stats.groupBy("term").agg(*sums))
    base_rate = term_stats.agg(
        F.try_divide(F.sum("toxic_uses"), F.sum("uses"))
    ).first()[0]
    if not base_rate or base_rate >= 1:
        return np.zeros(0, np.int64)
    rate = F.least(F.col("toxic_uses") / F.col("uses"), F.lit(1 - 1e-9))
    log_likelihood_ratio = F.col("uses") * (
        rate * F.log(rate / base_rate)
        + (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    )
    is_predictive = (rate >= max(_MIN_PRECISION, base_rate**0.5)) & (
        log_likelihood_ratio >= _MIN_EVIDENCE
    )
    toxic_terms = term_stats.filter(is_predictive & (F.round("toxic_texts") > 1))
    return np.sort(toxic_terms.select("term").toArrow()["term"].to_numpy())


def _lexicon_terms(voters: Sequence[Voter]) -> np.ndarray:
    lexicons = [
        voter.terms
        for voter in voters
        if isinstance(voter, LexiconVoter) and voter.says == TOXIC
    ]
    return np.unique(np.concatenate([np.zeros(0, np.int64), *lexicons]))


def _combine_voters(
    base_voters: Sequence[Voter], mined_terms: np.ndarray
) -> tuple[Voter, ...]:
    voters = list(base_voters) + [
        LexiconVoter(f"mined_{index + 1}", mined_terms[index::_MINED_LEXICONS])
        for index in range(min(_MINED_LEXICONS, len(mined_terms)))
    ]
    lexicon = _lexicon_terms(voters)
    voters.append(LexiconVoter("repeated_abuse", lexicon, min_hits=2, min_share=0.005))
    voters.append(ScarcityVoter("little_abuse", lexicon))
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"There can be {MAX_VOTERS} voters, the derived ones included."
        )
    return tuple(voters)


def _vote_patterns(voters: Sequence[Voter], texts: Sequence[str]) -> np.ndarray:
    """Return a bitmask per text, with one bit set for each voter that fires."""
    terms = Terms(texts)
    return sum(
        voter.fires(terms).astype(np.int64) << bit for bit, voter in enumerate(voters)
    )


def _fit_votes(
    texts: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, dict[int, float]]:
    """Fit the label model and return it with each observed vote pattern's toxic probability."""
    pattern = map_texts(lambda chunk: pa.array(_vote_patterns(voters, chunk)), "long")
    pattern_counts = (
        texts.select(pattern.alias("pattern"), "known")
        .groupBy("pattern", "known")
        .count()
    )
    table = pattern_counts.toArrow().sort_by(
        [("pattern", "ascending"), ("known", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in table)
    votes = patterns[:, None] >> np.arange(len(voters)) & 1
    model = fit_label_model(
        votes, counts, np.array([voter.says for voter in voters]), labels
    )

    unique_patterns, first_indices, inverse = np.unique(
        patterns, return_index=True, return_inverse=True
    )
    n_toxic = np.bincount(inverse, counts * (labels == TOXIC))
    n_labelled = np.bincount(inverse, counts * (labels != UNKNOWN))
    pseudo_counts = _POSTERIOR_WEIGHT * model.posterior(votes[first_indices])
    probs = (n_toxic + pseudo_counts) / (n_labelled + _POSTERIOR_WEIGHT)
    return model, dict(zip(unique_patterns.tolist(), probs.tolist()))


def _extract_features(
    terms: Terms, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format (rows, columns, values), one row per text."""
    positions, columns = terms.find(vocabulary)
    hits = terms.hits(vocabulary)
    shared_coords = np.repeat(np.arange(len(hits)), hits) << 32 | len(vocabulary)
    coords, counts = unique_counts(
        np.concatenate([terms.owners[positions] << 32 | columns, shared_coords])
    )
    rows = coords >> 32
    return rows, coords & 0xFFFFFFFF, counts / np.sqrt(terms.n_words[rows])


def _fit_classifier(examples: DataFrame, vocabulary: np.ndarray) -> Classifier:
    def vectorize(chunk: list[str]) -> pa.Array:
        rows, columns, values = _extract_features(Terms(chunk), vocabulary)
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
        entries = pa.StructArray.from_arrays([columns, values], ["place", "value"])
        return pa.ListArray.from_arrays(offsets, entries)

    features = map_texts(vectorize, "array<struct<place long, value double>>").alias(
        "features"
    )
    hashed = examples.select(F.xxhash64("text").alias("hash"), "p", features)
    table = hashed.toArrow().sort_by("hash")
    vectors = table["features"].combine_chunks()
    rows = np.repeat(np.arange(len(table)), vectors.value_lengths().to_numpy())
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())

    # Add an empty, non-toxic example so the bias stays negative even with no other examples.
    targets = np.append(table["p"].to_numpy(), 0)
    all_rows = np.arange(len(targets))
    coefficients = fit_logistic(
        np.concatenate([rows, all_rows]),
        np.concatenate([columns, np.full(len(all_rows), len(vocabulary) + 1)]),
        np.concatenate([values, np.ones(len(all_rows))]),
        targets,
        np.append(np.full(len(vocabulary), _PENALTY), [_SHARED_PENALTY] * 2),
    )
    return Classifier(vocabulary, coefficients[:-1], float(min(coefficients[-1], -1)))

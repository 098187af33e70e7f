"""A naive Bayes classifier whose model is a table of counts.

The vocabulary of merchant tokens grows with the data, so the model stays distributed
and is applied with a join. Counts also allow exact leave-one-out scoring without
refitting: a labelled example's own counts are subtracted from the model.

Input is in long format: one row per ``example`` and distinct ``feature``, with the
example's ``label`` or null. Every example must include ``BIAS_FEATURE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.operators.skew import lookup_join
from hearthbook.sources.scratch import materialize

BIAS_FEATURE = ""

# Pseudo-count added to each feature, distributed across labels by their priors.
_SMOOTHING = 2.0


def explode_features(*feature_arrays: Column) -> Column:
    """Explode the arrays into one row per distinct feature, including ``BIAS_FEATURE``."""
    features = F.flatten(
        F.array_compact(F.array(F.array(F.lit(BIAS_FEATURE)), *feature_arrays))
    )
    return F.explode(F.array_distinct(F.array_compact(features))).alias("feature")


def fit(examples: DataFrame, weight: str = "1") -> DataFrame:
    """Count the labelled examples per feature and label, weighted by ``weight``."""
    labelled = examples.filter("label IS NOT NULL")
    grouped = labelled.groupBy("feature", F.col("label").alias("guess"))
    return materialize(grouped.agg(F.expr(f"sum({weight}) AS n")))


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the ``predicted`` label and ``confidence`` for each example that can be scored.

    Labelled examples are scored leave-one-out, so the model must have counted each exactly once.
    """
    priors = model.filter(F.col("feature") == BIAS_FEATURE).selectExpr(
        "guess", "n AS n_guess"
    )
    n_examples = priors.agg(F.sum("n_guess")).first()[0] or 0
    feature_counts = (
        model.join(priors, "guess")
        .groupBy("feature")
        .agg(F.expr("collect_list(struct(guess, n, n_guess)) AS votes"))
    )
    held_out_count = "int(guess <=> label)"
    # Unseen feature-label pairs score 0, so only observed pairs need a row.
    # Sum scores as decimals so the result does not depend on row order.
    log_score = (
        f"if(feature = '{BIAS_FEATURE}', ln(prior), log1p(n / ({_SMOOTHING}D * prior)))"
    )
    scores = (
        lookup_join(examples, feature_counts, ["feature"], "inner")
        .repartition("example")
        .selectExpr("example", "label", "feature", "inline(votes)")
        .filter(f"n > {held_out_count}")
        .selectExpr(
            "example",
            "feature",
            "guess",
            f"n - {held_out_count} AS n",
            f"(n_guess - {held_out_count}) / ({n_examples} - nvl2(label, 1, 0)) AS prior",
        )
        .groupBy("example", "guess")
        .agg(F.expr(f"sum(CAST({log_score} AS decimal(8,5))) AS score"))
    )
    return (
        scores.withColumn("best", F.max("score").over(Window.partitionBy("example")))
        .groupBy("example")
        .agg(
            F.expr("min(guess) FILTER (WHERE score = best) AS predicted"),
            F.expr(
                "1 / double(sum(CAST(exp(score - best) AS decimal(8,7)))) AS confidence"
            ),
        )
    )

"""Household segmentation by spending profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.functions.money import MONEY_TOTAL, share
from hearthbook.operators.ledger import filter_outflows
from hearthbook.operators.ordered import number_rows
from hearthbook.operators.skew import lookup_join
from hearthbook.sources.scratch import materialize, new_scratch_location


def segment_households(
    transactions: DataFrame, merchants: DataFrame, n_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster households with k-means on their share of spend per category.

    A merchant's category (``kind``) is its manual category, falling back to the provider's.
    ``distance`` is the squared distance from a household to its segment's centroid.
    """
    categories = merchants.selectExpr(
        "merchant_id AS tx_merchant",
        "coalesce(nullif(category, ''), nullif(gpt_category, '')) AS kind",
    )
    category_spend = materialize(
        filter_outflows(transactions)
        # Pre-aggregate to limit join skew: a popular merchant has only one row per household.
        .groupBy("household_id", "tx_merchant")
        .agg(F.expr("sum(spend) AS spend"))
        .join(categories.filter("kind IS NOT NULL"), "tx_merchant")
        .groupBy("household_id", "kind")
        .agg(F.expr("sum(spend) AS kind_spend"))
    )
    households = category_spend.groupBy("household_id").agg(
        F.expr(f"CAST(sum(kind_spend) AS {MONEY_TOTAL}) AS spend"),
        F.expr("min(struct(-kind_spend, kind)).kind AS top_kind"),
    )
    profiles = lookup_join(category_spend, households, ["household_id"])
    profiles = profiles.withColumn("share", share("kind_spend", "spend"))
    profiles = materialize(
        profiles.join(_cluster_profiles(profiles, n_segments, seed), "household_id")
    )

    segment_sizes = profiles.filter("kind = top_kind").groupBy("segment").count()
    centroids = (
        profiles.groupBy("segment", "kind")
        .agg(F.expr("sum(share) AS total"))
        .join(segment_sizes, "segment")
        .selectExpr("segment", "kind", "total / count AS mean")
    )
    # The centroid's squared norm accounts for categories in which a household has no spend.
    squared_norms = centroids.groupBy("segment").agg(
        F.expr("sum(mean * mean) AS mean_square")
    )
    return (
        lookup_join(profiles, centroids, ["segment", "kind"])
        .groupBy("household_id", "spend", "top_kind", "segment")
        .agg(F.expr("sum(share * (share - 2 * mean)) AS own_part"))
        .join(squared_norms, "segment")
        .selectExpr(
            *households.columns,
            "segment",
            "greatest(own_part + mean_square, 0D) AS distance",
        )
    )


def _cluster_profiles(profiles: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Assign each household a ``segment`` using sparse vectors with one dimension per category."""
    category_index, n_categories = number_rows(
        profiles.select("kind").distinct().orderBy("kind"), "dimension"
    )
    if not n_categories:
        return profiles.selectExpr("household_id", "0 AS segment")
    # Match the Parquet layout of a sparse vector so it reads back as one without a Python UDF.
    vector_expr = f"struct(0Y AS type, {n_categories} AS size, cells.place AS indices, cells.share AS values)"
    location = new_scratch_location(profiles.sparkSession)
    (
        lookup_join(profiles, category_index, ["kind"])
        .groupBy("household_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(int(dimension) AS place, share))) AS cells"
            )
        )
        .selectExpr("household_id", f"{vector_expr} AS features")
        .sortWithinPartitions("household_id")
        .write.parquet(location)
    )
    schema = StructType().add("household_id", "long").add("features", VectorUDT())
    vectors = profiles.sparkSession.read.schema(schema).parquet(location)
    # The block solver fails when there are fewer distinct profiles than segments.
    k_means = KMeans(
        k=n_segments, seed=seed, maxIter=30, solver="row", predictionCol="segment"
    )
    return k_means.fit(vectors).transform(vectors).select("household_id", "segment")

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The
four filter stages preserve all columns of ``docs``, including extra ones. Empty input produces
empty output, and each stage's docstring describes how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.llm import (
    decontamination,
    jaccard,
    language,
    packing,
    queries,
    toxicity,
)
from hearthbook.sources.scratch import new_scratch_location, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null or empty texts and duplicates are kept."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no corpus language.

    Documents with a null or incorrect ``lang`` label are kept, as are duplicates.
    """
    return language.keep_languages(docs, queries.language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster. Rows with a null ID are kept."""
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item. Null or empty texts and duplicates are kept."""
    return decontamination.drop_contaminated(
        docs, queries.benchmark_items(spark, sf_dir)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token sequences of power-of-two length, treating null text as empty."""
    return packing.bucket_by_length(queries.checksummed_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        location = new_scratch_location(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs

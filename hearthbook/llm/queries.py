"""Queries that run each corpus operator with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm import (
    decontamination,
    jaccard,
    language,
    main_text,
    neighbours,
    packing,
    token_store,
    toxicity,
    url_filter,
    warc,
)
from hearthbook.llm.tokens import Encoding
from hearthbook.sources.scratch import new_scratch_location

VOCABULARY = "byte_bpe_50k.json"

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split. Null ids are always held out."""
    return F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true) AS held_out")


def language_profiles(documents: DataFrame) -> language.LanguageProfiles:
    """Train language profiles on the documents outside the holdout split."""
    return language.learn_profiles(documents.filter(~held_out()))


def toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the votes for all documents and the non-holdout labels."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.learn_toxicity(documents, labels.filter(~held_out()))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split each into a question and an answer."""
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces of up to 2048 tokens, each with a CRC32 of its token ids."""
    pieces = packing.decompose(documents, Encoding(VOCABULARY, end_id=1))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing assignment and token id checksum of every document piece."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"))
    return packing.bucket_by_length(pieces.drop("token_ids"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and index the records the fault-tolerant reader returns."""
    location = new_scratch_location(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), location)
    return warc.build_capture_index(warc.read_archives(spark, location))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count.

    Uses a Jaccard similarity threshold of 0.8 over five-word shingles.
    """
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document leaks the item."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.find_leaks(documents, benchmark_items(spark, data_dir))


def seekable_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a token store and return their offsets and checksums."""
    location = new_scratch_location(spark)
    documents = read_table(spark, data_dir, "documents")
    token_store.write_token_store(documents, location, Encoding(VOCABULARY, end_id=0))
    return token_store.read_token_store(spark, location).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, scored by cosine similarity to the language prototype."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(
        documents.select("doc_id", "text"), language_profiles(documents)
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL and return the verdict and the matching rule."""
    values = ", ".join(map(repr, URL_RULES))
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, rules).drop("url")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    extracted = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), queries, k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(documents, data_dir))
    return scored.select("doc_id", held_out(), "score", "predicted")

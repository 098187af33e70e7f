"""Fuzzy matching of merchant names by trigram Jaccard similarity.

Names are compared only within small buckets, and each candidate pair is verified:

1. Names with identical trigram sets are deduplicated by a digest, the ``form`` column.
2. MinHash LSH banding (Broder 1997) puts a pair at the threshold in the same bucket
   with 98% probability. The probability is higher for more similar pairs.
3. Oversized buckets, caused by common words, are split by their members' rarest
   trigrams. This is prefix filtering (Xiao et al. 2008), which has no false negatives.
4. Pair counts are quadratic in bucket size, so a bitmap filter (Sandes et al. 2020)
   prunes pairs within the bucket join. It also has no false negatives, and only pairs
   near or above the threshold are shuffled for verification.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.binding import with_columns_no_pushdown
from hearthbook.functions.text import normalize_name
from hearthbook.operators.skew import lookup_join, skew_join
from hearthbook.session import task_count
from hearthbook.sources.scratch import materialize

MAX_BUCKET_SIZE = 32
_HASHES_PER_BAND = 5
_FALSE_NEGATIVE_RATE = 0.02
_BITMAP_COLUMNS = ("low_bits", "high_bits")
_COUNTING_SCANS = 4
_EPSILON = 1e-9


def find_similar_names(
    merchants: DataFrame, threshold: float = 0.7, full_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find merchant pairs with name similarity of at least ``threshold``, with exact scores."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    names = materialize(_with_trigrams(merchants))
    trigram_sets = materialize(
        _with_sketches(_sort_trigrams_by_frequency(names), threshold)
    )
    candidates = _candidates(
        *_assign_buckets(trigram_sets, threshold, full_bucket), threshold
    )

    overlap = "size(array_intersect(trigrams_a, trigrams_b))"
    fuzzy_matches = (
        candidates.join(_suffix_columns(trigram_sets, "a"), "number_a")
        .join(_suffix_columns(trigram_sets, "b"), "number_b")
        .selectExpr(
            "form_a",
            "form_b",
            f"{overlap} / (size(trigrams_a) + size(trigrams_b) - {overlap}) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )
    exact_matches = (
        names.groupBy("form")
        .count()
        .filter("count > 1")
        .selectExpr("form", "form", "1D")
    )

    name_lookup = names.selectExpr("form", "merchant_id AS name")
    pairs_with_name_a = fuzzy_matches.union(exact_matches).join(
        _suffix_columns(name_lookup, "a"), "form_a"
    )
    return (
        skew_join(pairs_with_name_a, _suffix_columns(name_lookup, "b"), ["form_b"])
        .filter("form_a != form_b OR name_a < name_b")
        .selectExpr(
            "least(name_a, name_b) AS merchant_a",
            "greatest(name_a, name_b) AS merchant_b",
            "similarity",
        )
    )


def _with_trigrams(merchants: DataFrame) -> DataFrame:
    """Return each name with its sorted ``trigrams`` and their digest, ``form``."""
    trigrams = F.regexp_extract_all(
        normalize_name("merchant_id"), F.lit("(?s)(?=(...))."), 1
    )
    n_tasks = task_count(merchants.sparkSession)
    repartitioned = merchants.select("merchant_id").repartition(n_tasks, "merchant_id")
    return (
        with_columns_no_pushdown(
            repartitioned, trigrams=F.sort_array(F.array_distinct(trigrams))
        )
        .filter("size(trigrams) > 0")
        .selectExpr("*", "unhex(sha2(array_join(trigrams, ''), 224)) AS form")
    )


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Deduplicate trigram sets and sort each by trigram frequency across names, rarest first."""
    trigram_counts = materialize(
        names.selectExpr("explode(trigrams) AS trigram").groupBy("trigram").count()
    )
    exploded = (
        names.select("form", "trigrams")
        .repartition(task_count(names.sparkSession), "form")
        .distinct()
        .selectExpr("form", "explode(trigrams) AS trigram")
    )
    return (
        lookup_join(exploded, trigram_counts, ["trigram"], "inner")
        .groupBy("form")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(count, trigram))).trigram AS trigrams"
            )
        )
    )


def _with_sketches(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Add LSH ``bands``, plus the ID (``number``), ``size`` and bitmap used in bucket joins.

    Each trigram flips one bit of the bitmap. The IDs are stable only once materialised.
    """
    n_bands = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log(1 - threshold**_HASHES_PER_BAND)
    )
    seeds = range(n_bands * _HASHES_PER_BAND)
    minhashes = [
        f"array_min(transform(codes, code -> xxhash64({seed}, code)))" for seed in seeds
    ]
    bands = ", ".join(
        f"xxhash64({', '.join(minhashes[band::n_bands])})" for band in range(n_bands)
    )
    bitmap_exprs = [
        f"aggregate(filter(codes, code -> pmod(shiftright(code, 6), {len(_BITMAP_COLUMNS)}) = {index}), "
        f"0L, (bits, code) -> bits ^ shiftleft(1L, int(code & 63))) AS {column}"
        for index, column in enumerate(_BITMAP_COLUMNS)
    ]
    trigram_hashes = F.expr("transform(trigrams, text -> xxhash64(text))")
    return with_columns_no_pushdown(trigram_sets, codes=trigram_hashes).selectExpr(
        *trigram_sets.columns,
        "monotonically_increasing_id() AS number",
        "size(trigrams) AS size",
        *bitmap_exprs,
        f"array({bands}) AS bands",
    )


def _assign_buckets(
    trigram_sets: DataFrame, threshold: float, full_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return the assignments to unsplit buckets and to the sub-buckets of oversized ones."""
    # Prefix filter: if two sets meet the threshold, at least these fractions of the larger
    # and the smaller set sort at or after their rarest common trigram.
    larger_ratio = threshold - _EPSILON
    smaller_ratio = 2 * threshold / (1 + threshold) - _EPSILON
    prefix_expr = f"filter(trigrams, (text, place) -> size - place >= {larger_ratio}D * size) AS rarest"
    sketch_cols = ("number", "size", *_BITMAP_COLUMNS)
    banded = trigram_sets.selectExpr("*", prefix_expr).selectExpr(
        *sketch_cols, "rarest", "explode(bands) AS bucket"
    )
    oversized = materialize(_find_oversized_buckets(banded, full_bucket))
    split = materialize(
        banded.join(oversized, "bucket", "semi")
        .selectExpr("bucket", *sketch_cols, "posexplode(rarest) AS (place, trigram)")
        .selectExpr(
            "xxhash64(bucket, trigram) AS bucket",
            *sketch_cols,
            f"size - place >= {smaller_ratio}D * size AS may_be_smaller",
        )
    )
    return (
        banded.join(oversized, "bucket", "anti").select("bucket", *sketch_cols),
        split,
    )


def _find_oversized_buckets(banded: DataFrame, full_bucket: int) -> DataFrame:
    # Most buckets occur once, so counting them all in a single scan would spill to disk.
    shard = F.pmod("bucket", F.lit(_COUNTING_SCANS))
    scans = reduce(
        DataFrame.union, (banded.filter(shard == n) for n in range(_COUNTING_SCANS))
    )
    return (
        scans.groupBy("bucket")
        .count()
        .filter(f"count > {full_bucket}")
        .select("bucket")
    )


def _candidates(whole: DataFrame, split: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that share a bucket and pass the size and bitmap filters."""
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast
    # these rows. Both sides of the join reuse the same shuffle.
    unsplit_pairs = _suffix_columns(whole, "a", "bucket").join(
        _suffix_columns(whole, "b", "bucket").hint("merge"), "bucket"
    )
    smaller_sets = _suffix_columns(split.filter("may_be_smaller"), "a", "bucket")
    split_pairs = skew_join(
        smaller_sets, _suffix_columns(split, "b", "bucket"), ["bucket"]
    )

    # Each differing bit implies at least one trigram that is in only one of the two sets.
    hamming_distance = " + ".join(
        f"bit_count({column}_a ^ {column}_b)" for column in _BITMAP_COLUMNS
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold) + _EPSILON
    return (
        unsplit_pairs.union(split_pairs.select(*unsplit_pairs.columns))
        .filter(f"{hamming_distance} <= {max_diff_ratio}D * (size_a + size_b)")
        .filter("size_a < size_b OR size_a = size_b AND number_a < number_b")
        .filter(f"size_a >= {threshold - _EPSILON}D * size_b")
        .select("number_a", "number_b")
        .distinct()
    )


def _suffix_columns(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )

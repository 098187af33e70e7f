"""An approximate membership filter for stored fingerprints, with no false negatives.

Each fingerprint is hashed to a bucket and a three-byte code, and each bucket stores
its codes concatenated. The filter is a regular table, so Spark can build and probe
it at any scale. Unlike a Bloom filter, it has no fixed capacity: it uses three bytes
per fingerprint as it grows, and after growing 1000x its false positive rate is
still only about 1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.duplicates import FINGERPRINT_KEY

_CODE_BYTES = 3
_CODES_PER_BUCKET = 64
_MIN_BUCKETS = 4096


def choose_bucket_count(n_rows: int) -> int:
    """Return the bucket count for a filter that initially holds ``n_rows`` rows."""
    return max(_MIN_BUCKETS, n_rows // _CODES_PER_BUCKET)


def merge_into_buckets(
    membership_filter: DataFrame, df: DataFrame, n_buckets: int
) -> DataFrame:
    """Return the buckets that ``df`` hashes to, with new codes merged into the existing ones."""
    new_codes = (
        df.select(_bucket(n_buckets), _fingerprint_code())
        .distinct()
        .groupBy("bucket")
        .agg(F.expr("sort_array(collect_list(code)) AS added"))
    )
    merge_expr = """aggregate(added, coalesce(codes, X''),
        (known, code) -> if(contains(known, code), known, concat(known, code))) AS codes"""
    return new_codes.join(membership_filter, "bucket", "left").selectExpr(
        "bucket", merge_expr
    )


def with_maybe_seen(
    df: DataFrame, membership_filter: DataFrame, n_buckets: int
) -> DataFrame:
    """Add ``maybe_seen``, which is false only if the row's fingerprint is not in the filter."""
    return (
        df.select("*", _bucket(n_buckets), _fingerprint_code())
        .join(membership_filter, "bucket", "left")
        .selectExpr(*df.columns, "contains(codes, code) IS TRUE AS maybe_seen")
    )


def _bucket(n_buckets: int) -> Column:
    return F.expr(
        f"pmod(xxhash64('bucket', {', '.join(FINGERPRINT_KEY)}), {n_buckets}) AS bucket"
    )


def _fingerprint_code() -> Column:
    hex_digest = f"lpad(hex(xxhash64('code', {', '.join(FINGERPRINT_KEY)})), 16, '0')"
    return F.expr(f"unhex(left({hex_digest}, {2 * _CODE_BYTES})) AS code")

"""Duplicate detection. Duplicate rows are tagged and retained, never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.fingerprint import (
    fingerprint,
    serialize_amount,
    serialize_timestamp,
    serialize_text,
)
from hearthbook.functions.text import clean_text
from hearthbook.operators.skew import lookup_join, salted_lookup_join
from hearthbook.session import task_count
from hearthbook.sources.layouts import MAIN_CARD
from hearthbook.sources.scratch import materialize, materialize_and_measure

DUPLICATE = "duplicate"
IS_LIVE = f"(tags IS NULL OR tags != '{DUPLICATE}')"
ACCOUNT_KEY = ["household_id", "account"]
FINGERPRINT_KEY = [*ACCOUNT_KEY, "unique_hash"]


def tag_repeats(
    rows: DataFrame, stored: DataFrame, counted: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Add ``seen_before`` and ``tags`` to incoming rows, using ``row_id`` as the arrival order.

    A row is a duplicate if, within its household and account, its fingerprint is in ``stored``
    (which must be distinct) or on an earlier incoming row matching the SQL predicate ``counted``.
    Returns the tagged rows and the distinct fingerprints that are not yet stored.
    """
    incoming = (
        rows.filter(counted)
        .groupBy(*FINGERPRINT_KEY)
        .agg(F.expr("count(*) AS n_copies"), F.expr("min(row_id) AS first_row_id"))
    )
    existing = stored.selectExpr(*FINGERPRINT_KEY, "true AS is_stored")
    fingerprints, metrics = materialize_and_measure(
        incoming.join(existing, FINGERPRINT_KEY, "left"),
        F.expr("nvl(max(n_copies) / sum(n_copies), 0) AS largest_share"),
    )
    duplicates = fingerprints.filter("n_copies > 1 OR is_stored")
    if metrics["largest_share"] * task_count(rows.sparkSession) > 1:
        joined = salted_lookup_join(rows, duplicates, FINGERPRINT_KEY, by="row_id")
    else:
        joined = lookup_join(rows, duplicates, FINGERPRINT_KEY)
    tagged = joined.selectExpr(
        "* EXCEPT (n_copies, first_row_id, is_stored)",
        "coalesce(is_stored, false) AS seen_before",
        f"if(is_stored OR row_id > first_row_id, '{DUPLICATE}', '') AS tags",
    )
    return tagged, fingerprints.filter("is_stored IS NULL").select(*FINGERPRINT_KEY)


def drop_ignored(rows: DataFrame, specs: DataFrame, among: str = "true") -> DataFrame:
    """Drop rows that are on their account's ignore list and match the SQL predicate ``among``."""
    ignore_list = specs.selectExpr(
        "account AS listed_account", "explode(ignore_hashes) AS listed_hash"
    )
    is_ignored = F.expr(
        f"account = listed_account AND unique_hash = listed_hash AND {among}"
    )
    return rows.join(ignore_list, is_ignored, "anti")


def repair_card_names(card_rows: DataFrame) -> DataFrame:
    """Clean the main card's merchant names and tag duplicates hidden by inconsistent whitespace.

    Returns all card rows with a ``was_cleaned`` column. Cleaned rows are rehashed. Of the
    live rows that then share a cleaned row's fingerprint, only the oldest stays live.
    """
    is_main_card = F.col("account") == MAIN_CARD
    clean_description = clean_text("description")
    fingerprint_fields = F.array(
        serialize_timestamp(F.col("tx_date")),
        *map(
            serialize_text,
            (clean_description, F.col("card_member"), F.col("account_no")),
        ),
        serialize_amount(F.col("amount")),
    )
    was_cleaned = F.col("was_cleaned")
    cleaned = card_rows.withColumn(
        "was_cleaned",
        is_main_card & ~clean_description.eqNullSafe(F.col("description")),
    ).withColumns(
        {
            name: F.when(was_cleaned, new_value).otherwise(F.col(name))
            for name, new_value in [
                ("description", clean_description),
                ("unique_hash", fingerprint("account", fingerprint_fields)),
            ]
        }
    )
    new_duplicates = (
        cleaned.filter(is_main_card)
        .groupBy(*FINGERPRINT_KEY)
        .agg(
            F.expr(f"bool_or(was_cleaned) AND count_if({IS_LIVE}) > 1 AS has_repeats"),
            F.expr(f"min(row_id) FILTER (WHERE {IS_LIVE}) AS first_row_id"),
        )
        .filter("has_repeats")
    )
    return (
        salted_lookup_join(
            cleaned, materialize(new_duplicates), FINGERPRINT_KEY, by="row_id"
        )
        .withColumn("tags", F.expr(f"if(row_id > first_row_id, '{DUPLICATE}', tags)"))
        .select(*cleaned.columns)
    )

"""Merchant table maintenance: new merchants, name deduplication and stale categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.binding import bind
from hearthbook.functions.text import clean_text
from hearthbook.sources.tables import MERCHANT_COLUMNS


def observed_categories(transactions: DataFrame) -> DataFrame:
    """Return each merchant with the sorted, distinct ``categories`` of its transactions."""
    return (
        transactions.filter("tx_merchant IS NOT NULL")
        .selectExpr("tx_merchant AS merchant_id", "tx_category")
        .distinct()
        .groupBy("merchant_id")
        .agg(F.expr("sort_array(collect_list(tx_category)) AS categories"))
    )


def find_new_merchants(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return rows for merchants missing from the table, with their observed categories.

    Unenriched transactions suffice: ledger joins never change an unknown merchant's category.
    """
    exprs = {
        "merchant_id": "merchant_id",
        "tx_category": "if(size(categories) > 0, array_join(categories, ','), NULL)",
    }
    return (
        observed_categories(transactions)
        .join(merchants, "merchant_id", "anti")
        .selectExpr(
            *(
                f"{exprs.get(name, 'string(NULL)')} AS {name}"
                for name in MERCHANT_COLUMNS
            )
        )
    )


def find_stale_categories(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return merchants with no manual category whose stored list lacks an observed category."""
    is_listed = "contains(concat(',', tx_category, ','), concat(',', seen, ','))"
    return (
        merchants.filter("category IS NULL")
        .join(
            observed_categories(transactions.filter("tx_category != ''")), "merchant_id"
        )
        .selectExpr(
            "merchant_id",
            "tx_category",
            f"filter(categories, seen -> {is_listed} IS NOT TRUE) AS missing_categories",
            "size(categories) AS n_observed",
        )
        .filter("size(missing_categories) > 0")
    )


def categorized_by_rules(
    merchants: DataFrame, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Categorise merchants with no manual category by rule, returning only those that match.

    Rules match a case-insensitive substring of the name. The first match takes precedence.
    """
    if not rules:
        return merchants.limit(0)
    patterns = F.array(*(F.lower(F.lit(pattern)) for pattern, _ in rules))
    matches = bind(
        F.lower("merchant_id"),
        lambda name: F.transform(patterns, lambda p: name.contains(p)),
    )
    categories = F.lit([category for _, category in rules])
    return (
        merchants.filter("nvl(category, '') = ''")
        .withColumn(
            "category",
            F.get(categories, F.array_position(matches, True).cast("int") - 1),
        )
        .filter("category IS NOT NULL")
    )


def build_merchant_id_mapping(merchants: DataFrame) -> DataFrame:
    """Map each ``old_merchant_id`` to the ``merchant_id`` assigned by ``merge_spellings``."""
    old_names = merchants.selectExpr("merchant_id AS old_merchant_id")
    return old_names.withColumn("merchant_id", clean_text("old_merchant_id"))


def merge_spellings(merchants: DataFrame) -> DataFrame:
    """Merge merchants whose names differ only in whitespace, and count ``n_spellings``.

    Each column takes the first non-empty value, preferring the row with the normalised name.
    """
    first_expr = "min(nvl2({0}, struct({0} = '', merchant_id != tidy, merchant_id, {0}), NULL)).{0}"
    aggregates = [
        F.expr(f"{first_expr.format(name)} AS {name}") for name in MERCHANT_COLUMNS[1:]
    ]
    return (
        merchants.withColumn("tidy", clean_text("merchant_id"))
        .groupBy("tidy")
        .agg(
            *aggregates,
            F.expr("max(answer) AS answer"),
            F.expr("count(*) AS n_spellings"),
        )
        .withColumnRenamed("tidy", "merchant_id")
    )

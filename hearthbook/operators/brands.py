"""Parse raw merchant text into brand, store number and location without external reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.text import clean_text
from hearthbook.operators.duplicates import IS_LIVE
from hearthbook.operators.skew import lookup_join
from hearthbook.sources.scratch import materialize

# Match a payment processor prefix, such as "ZQ *", and a trailing store number.
_PROCESSOR_PATTERN = r"^([A-Z0-9]{2,4}) ?\* ?(?=\p{L})"
_STORE_NUMBER_PATTERN = r" (?:#|(?=\d{3}))0*(\d+)$"
_ONLINE_PATTERN = " ONLINE$"

# Card networks truncate merchant text to this length, often partway through the location.
_TRUNCATION_WIDTH = 22
_MIN_LOCATION_LETTERS = 3


def parse_brand_names(merchants: DataFrame, aggregator_rows: DataFrame) -> DataFrame:
    """Extract each merchant's ``brand``, ``store_number``, ``city``, ``region`` and ``processor``.

    Locations are matched against the cities of already enriched merchants. Brands use
    the aggregator's most frequent spelling, falling back to title case. Text with none
    of these components, such as a product name, is left intact.
    """
    upper_name = F.upper("tidy")
    names = merchants.select(
        "merchant_id", clean_text("merchant_id").alias("tidy")
    ).withColumns(
        {
            "processor": F.nullif(
                F.regexp_extract(upper_name, _PROCESSOR_PATTERN, 1), F.lit("")
            ),
            "is_online": upper_name.rlike(_ONLINE_PATTERN),
            "body": F.regexp_replace(
                upper_name, f"{_PROCESSOR_PATTERN}|{_ONLINE_PATTERN}", ""
            ),
        }
    )
    names = materialize(names)
    store_name = F.expr("left(body, length(body) - coalesce(place.length + 1, 0))")
    parsed = names.join(
        _match_locations(names, _build_gazetteer(merchants)), "merchant_id", "left"
    ).withColumns(
        {
            "stem": F.regexp_replace(store_name, _STORE_NUMBER_PATTERN, ""),
            "store_number": F.nullif(
                F.regexp_extract(store_name, _STORE_NUMBER_PATTERN, 1), F.lit("")
            ),
        }
    )
    preserve_case = "stem = upper(tidy) AND stem != tidy"
    return lookup_join(
        parsed, _preferred_spellings(aggregator_rows), ["stem"]
    ).selectExpr(
        "merchant_id",
        f"coalesce(spelling, if({preserve_case}, tidy, initcap(stem))) AS brand",
        "store_number",
        "place.city",
        "place.region",
        "processor",
        "is_online",
    )


def _build_gazetteer(merchants: DataFrame) -> DataFrame:
    """Build a lookup of full and truncated "CITY REGION" strings that identify exactly one city."""
    locations = (
        merchants.select(
            clean_text("city").alias("city"), clean_text("region").alias("region")
        )
        .filter(f"length(city) >= {_MIN_LOCATION_LETTERS}")
        .distinct()
        .selectExpr("city", "nullif(region, '') AS region")
        .selectExpr("*", "upper(concat_ws(' ', city, region)) AS written")
    )
    return (
        locations.selectExpr(
            "*", f"explode(sequence({_MIN_LOCATION_LETTERS}, length(written))) AS n"
        )
        .groupBy(F.expr("left(written, n) AS ending"))
        .agg(
            F.expr("max(city) AS city"),
            F.expr("if(min(region) = max(region), min(region), NULL) AS region"),
            F.expr("bool_or(n IN (length(city), length(written))) AS is_whole"),
            F.expr("min(upper(city)) = max(upper(city)) AS is_clear"),
        )
        .filter("is_clear")
    )


def _match_locations(names: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find the longest sequence of trailing words in each name that matches a known location."""
    suffixes = names.selectExpr(
        "merchant_id", "explode(regexp_extract_all(body, ' (?=(.+))', 1)) AS ending"
    )
    return (
        lookup_join(suffixes, gazetteer, ["ending"], "inner")
        .filter(f"is_whole OR length(merchant_id) = {_TRUNCATION_WIDTH}")
        .groupBy("merchant_id")
        .agg(F.expr("max(struct(length(ending) AS length, city, region)) AS place"))
    )


def _preferred_spellings(aggregator_rows: DataFrame) -> DataFrame:
    return (
        aggregator_rows.filter(f"{IS_LIVE} AND description != upper(description)")
        .groupBy(clean_text("description").alias("spelling"))
        .count()
        .groupBy(F.expr("upper(spelling) AS stem"))
        .agg(F.expr("min(struct(-count, spelling)).spelling AS spelling"))
    )

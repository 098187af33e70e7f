"""Graph clustering of merchant aliases and of people linked by payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.text import normalize_name
from hearthbook.operators.accounts import filter_live_rows
from hearthbook.operators.graph import (
    connected_components,
    find_nearest_sources,
    build_star_edges,
)
from hearthbook.sources.layouts import PEER_WALLET
from hearthbook.sources.scratch import materialize


def cluster_aliases(merchants: DataFrame) -> DataFrame:
    """Cluster merchants that are transitively linked by a shared name, phone number or URL."""
    components = connected_components(build_star_edges(_extract_link_keys(merchants)))
    return (
        merchants.selectExpr("merchant_id AS node")
        .join(components, "node", "left")
        .selectExpr(
            "node AS merchant_id",
            "coalesce(component, node) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def propagate_categories(merchants: DataFrame) -> DataFrame:
    """Assign each merchant the manual category of its nearest labelled alias."""
    labelled = merchants.filter("category != ''").selectExpr(
        "merchant_id AS source", "category"
    )
    return (
        find_nearest_sources(
            _extract_link_keys(merchants), labelled.selectExpr("source AS node")
        )
        .join(labelled, "source")
        .selectExpr(
            "node AS merchant_id", "category", "source AS from_merchant_id", "hops"
        )
    )


def cluster_payment_parties(wallet_rows: DataFrame) -> DataFrame:
    """Cluster people who are transitively linked by wallet payments, across households."""
    edges = materialize(
        filter_live_rows(wallet_rows, PEER_WALLET)
        .filter("from_name != '' AND to_name != ''")
        .selectExpr(
            "least(from_name, to_name) AS a", "greatest(from_name, to_name) AS b"
        )
        .distinct()
    )
    parties = (
        edges.selectExpr("explode(array(a, b)) AS node", "a != b AS is_partner")
        .groupBy("node")
        .agg(F.expr("count_if(is_partner) AS n_partners"))
    )
    return parties.join(connected_components(edges), "node").selectExpr(
        "node AS party", "component AS circle_id", "size AS circle_size", "n_partners"
    )


def _extract_link_keys(merchants: DataFrame) -> DataFrame:
    """Return each merchant's link keys, prefixed by type so that different types never collide."""
    link_values = F.array(
        normalize_name("merchant_id"),
        F.regexp_replace("phone_number", "[^0-9]+", ""),
        F.lower("url"),
    )
    return (
        merchants.select(
            "merchant_id", F.posexplode(link_values).alias("kind", "value")
        )
        .filter("value != ''")
        .selectExpr("merchant_id AS node", "concat(kind, ':', value) AS link")
    )

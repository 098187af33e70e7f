"""Queries that match or cluster related rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.jobs.reading import cash_rows, view_rows
from hearthbook.operators import matching, order_matching
from hearthbook.operators.aliases import cluster_payment_parties
from hearthbook.operators.ledger import cash_ledger, reconcile_credits
from hearthbook.sources.tables import CARD_ROWS, MERCHANTS, ORDER_ROWS, WALLET_ROWS
from hearthbook.sources.warehouse import Warehouse

MARKETPLACE_NAME = "ZORVANA"
MARKETPLACE_DESCRIPTION = f"{MARKETPLACE_NAME} MARKETPLACE NA"


def opposite_sign_reconciliation(
    spark: SparkSession, data_dir: str, description: str = MARKETPLACE_DESCRIPTION
) -> DataFrame:
    """Join card rows matching ``description`` to same-day order items with the opposite amount."""
    warehouse = Warehouse(spark, data_dir)
    cards, orders = view_rows(warehouse, CARD_ROWS, ORDER_ROWS).values()
    return reconcile_credits(cards, orders, warehouse.read(MERCHANTS), description)


def reconciliation_sample(
    spark: SparkSession,
    data_dir: str,
    description: str = MARKETPLACE_DESCRIPTION,
    limit: int = 10,
) -> DataFrame:
    """Return the first ``limit`` reconciliation rows, ordered by card row and order item."""
    reconciled = opposite_sign_reconciliation(spark, data_dir, description)
    return reconciled.orderBy("row_id", "order_row_id").limit(limit)


def card_order_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match charges to order items one-to-one, keeping unmatched items in the result."""
    read = Warehouse(spark, data_dir).read
    return order_matching.pair_items_with_charges(read(CARD_ROWS), read(ORDER_ROWS))


def order_total_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match order totals to card charges made within the next few days."""
    warehouse = Warehouse(spark, data_dir)
    return order_matching.match_order_totals(
        _read_card_ledger(warehouse), warehouse.read(ORDER_ROWS)
    )


def split_shipment_matching(
    spark: SparkSession, data_dir: str, marketplace: str = MARKETPLACE_NAME
) -> DataFrame:
    """Match subsets of an order's items to the card charges that paid for them."""
    warehouse = Warehouse(spark, data_dir)
    orders = warehouse.read(ORDER_ROWS)
    return order_matching.match_split_shipments(
        _read_card_ledger(warehouse), orders, marketplace
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each card refund to the most recent prior charge that it reverses."""
    return matching.match_refunds(_read_card_ledger(Warehouse(spark, data_dir)))


def double_charge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeated card charges with the same amount and merchant within three days."""
    return matching.find_double_charges(_read_card_ledger(Warehouse(spark, data_dir)))


def transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the debit and credit of each transfer between a household's own accounts."""
    return matching.match_transfers(cash_ledger(cash_rows(Warehouse(spark, data_dir))))


def aggregator_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aggregator rows that duplicate a directly loaded transaction."""
    transactions = cash_ledger(cash_rows(Warehouse(spark, data_dir)))
    return matching.find_aggregator_duplicates(transactions)


def wallet_payment_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people into connected components of the wallet payment graph."""
    return cluster_payment_parties(Warehouse(spark, data_dir).read(WALLET_ROWS))


def _read_card_ledger(warehouse: Warehouse) -> DataFrame:
    return cash_ledger(view_rows(warehouse, CARD_ROWS))

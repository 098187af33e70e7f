"""Streaming jobs over account rows: running totals, balances and card-to-order pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthbook.functions.money import negative_total, positive_total
from hearthbook.jobs.households import HouseholdBuckets
from hearthbook.operators.accounts import AccountRows
from hearthbook.operators.duplicates import IS_LIVE
from hearthbook.operators.ledger import (
    MATCH_KEY,
    cash_ledger,
    charges_with_match_key,
    items_with_match_key,
)
from hearthbook.operators.skew import TILE_ROWS, skew_join
from hearthbook.sources.scratch import materialize_and_measure
from hearthbook.sources.tables import (
    CARD_ORDER_PAIRS,
    LATEST_BALANCES,
    MONTHLY_TOTALS,
    PAIR_CANDIDATES,
)
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.runner import start, start_upserts

_PAIRS_BATCH = "card_order_pairs_batch"


def start_monthly_totals(
    warehouse: Warehouse, account_rows: AccountRows, *, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly inflow and outflow totals per account, however late the rows arrive."""
    totals_df = (
        cash_ledger(account_rows)
        .dropna(subset=["tx_date", "tx_amount"])
        .groupBy(
            "household_id",
            "source_account",
            F.expr("trunc(tx_date, 'month') AS month_start"),
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            positive_total("tx_amount").alias("money_in"),
            negative_total("tx_amount").alias("money_out"),
        )
    )
    return start_upserts(warehouse, MONTHLY_TOTALS, totals_df, every=every)


def start_latest_balances(
    warehouse: Warehouse, bank_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each bank account's latest and lowest statement balance, in any arrival order."""
    balances_df = (
        bank_df.filter(f"{IS_LIVE} AND tx_date IS NOT NULL AND balance IS NOT NULL")
        .groupBy("household_id", "account")
        .agg(
            F.expr("max(struct(tx_date, row_id, balance)) AS newest"),
            F.expr("min(balance) AS lowest_balance"),
        )
        .select("household_id", "account", "newest.*", "lowest_balance")
    )
    return start_upserts(warehouse, LATEST_BALANCES, balances_df, every=every)


def start_card_order_pairs(
    warehouse: Warehouse,
    cards_df: DataFrame,
    orders_df: DataFrame,
    *,
    tile_rows: int = TILE_ROWS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each matching pair of primary-card charge and order item once both have arrived.

    Streaming state cannot be split or repartitioned, so each row is stored once in a table
    instead. A micro-batch reads only its own household buckets and date range from that
    table, and a tiled join distributes any skewed keys across the cluster.
    """
    charges_df = charges_with_match_key(cards_df).selectExpr(
        *MATCH_KEY, "true AS is_charge", "row_id", "description AS name"
    )
    items_df = items_with_match_key(orders_df).selectExpr(
        *MATCH_KEY, "false", "row_id", "product_name"
    )

    def join_pairs(charge_source_df: DataFrame, item_source_df: DataFrame) -> DataFrame:
        left_df = charge_source_df.filter("is_charge").selectExpr(
            *MATCH_KEY, "row_id AS card_row_id", "name AS description"
        )
        right_df = item_source_df.filter("NOT is_charge").selectExpr(
            *MATCH_KEY, "row_id AS order_row_id", "name AS product_name"
        )
        joined_df = skew_join(
            left_df, right_df, MATCH_KEY, tile_rows=tile_rows, count_left=True
        )
        return joined_df.select(*CARD_ORDER_PAIRS.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.mark(_PAIRS_BATCH) == batch_id:
            return
        buckets = HouseholdBuckets(warehouse)
        day_range = F.expr(
            "array(unix_date(min(utc_day)), unix_date(max(utc_day))) AS days"
        )
        new_df, metrics = materialize_and_measure(batch_df, day_range, *buckets.reach())
        date_bounds = (F.date_from_unix_date(F.lit(day)) for day in metrics["days"])
        with warehouse.batch() as batch:
            candidates_df = buckets.read(batch, PAIR_CANDIDATES, metrics).select(
                new_df.columns
            )
            old_df = candidates_df.filter(F.col("utc_day").between(*date_bounds))
            batch.append(
                CARD_ORDER_PAIRS,
                join_pairs(new_df, new_df.union(old_df)).union(
                    join_pairs(old_df, new_df)
                ),
            )
            buckets.append(batch, PAIR_CANDIDATES, new_df)
            batch.marks[_PAIRS_BATCH] = batch_id

    stream_df = charges_df.union(items_df).dropna(subset=MATCH_KEY)
    output_tables = [CARD_ORDER_PAIRS, PAIR_CANDIDATES]
    return start(
        warehouse,
        CARD_ORDER_PAIRS.name,
        stream_df,
        process_batch,
        every=every,
        writes=output_tables,
    )

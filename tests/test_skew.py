"""Tests that skew-resistant operators match their standard equivalents and split hot keys."""

import contextlib
import random
from collections import Counter
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthbook.operators.by_date import assign_by_date
from hearthbook.operators.ledger import cash_ledger
from hearthbook.operators.ordered import (
    group_sum,
    max_before,
    number_rows,
    with_running_aggregates,
    sum_before,
)
from hearthbook.operators.skew import lookup_join, skew_join, salted_lookup_join
from hearthbook.sources.tables import BANK_ROWS, MERCHANTS
from tests.support import create_dataframe, collect_sorted_rows, collect_rows


@contextlib.contextmanager
def simulate_large_tables(spark, **more):
    """Temporarily disable auto-broadcast and partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        **{f"spark.sql.adaptive.{name}": value for name, value in more.items()},
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def largest_share(df):
    partition_sizes = Counter(
        row[0] for row in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which 50% of rows have key 0 and 20% have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 < 2 THEN NULL ELSE id % 97 END AS key"
    )
    return spark.range(0, 6000, 1, 8).selectExpr(
        "id", key_expr, "nullif(id % 7, 3) AS value"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(spark, lopsided, keys):
    partition_by = f"PARTITION BY {keys[0] if keys else 1}"
    preceding_window = f"{partition_by} ORDER BY id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected = lopsided.selectExpr(
        "*",
        f"nvl(sum(value) OVER ({preceding_window}), 0) AS before",
        f"nvl(sum(value) OVER ({partition_by}), 0)",
    ).selectExpr("*", f"max(before - 2 * id) OVER ({preceding_window})")
    with simulate_large_tables(spark):
        actual = with_running_aggregates(
            lopsided,
            keys,
            [F.desc("id")],
            {"before": sum_before("value"), "total": group_sum("value")},
            {"peak": max_before("before - 2 * id")},
        )
        assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
        assert largest_share(actual) < 0.3


def test_rows_are_numbered_in_order_without_gaps(lopsided):
    numbered, n_rows = number_rows(lopsided.orderBy(F.desc("id")), "number", start=10)
    assert n_rows == 6000
    assert numbered.filter("number != 6009 - id").isEmpty()


def uses_skew_join(spark, build_join):
    size_settings = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    with simulate_large_tables(
        spark, **size_settings, **{"skewJoin.skewedPartitionFactor": "2"}
    ):
        joined = build_join()
        assert len(joined.collect()) == 6000
        return "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_aqe_splits_hot_key_in_lookup_join_but_not_standard_join(spark, lopsided):
    counts = lopsided.groupBy("key").count()
    assert uses_skew_join(spark, lambda: lookup_join(lopsided, counts, ["key"]))
    assert not uses_skew_join(spark, lambda: lopsided.join(counts, "key", "left"))


def test_aqe_splits_hot_merchant_key_in_ledger_join(spark, lopsided):
    empty_df = create_dataframe(spark, BANK_ROWS, [])
    rows = lopsided.selectExpr(
        "id AS row_id", "'psecuch' AS account", "string(key) AS description"
    )
    rows = rows.unionByName(empty_df, allowMissingColumns=True)
    merchants = create_dataframe(
        spark, MERCHANTS, [{"merchant_id": str(key)} for key in range(97)]
    )
    assert uses_skew_join(spark, lambda: cash_ledger({BANK_ROWS: rows}, merchants))


def test_lookup_join_rejects_mismatched_key_types(lopsided):
    with pytest.raises(TypeError):
        lookup_join(lopsided, lopsided.selectExpr("int(key)"), ["key"])


def test_salted_lookup_join_distributes_hot_key_across_partitions(spark, lopsided):
    counts = lopsided.groupBy("key").count()
    with simulate_large_tables(spark):
        joined = salted_lookup_join(lopsided, counts, ["key"], by="id")
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            lopsided.join(counts, "key", "left")
        )
        assert largest_share(joined) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_key_across_partitions(spark, lopsided, how):
    left = lopsided.filter("id < 300").select("key", "id")
    right = lopsided.filter("id BETWEEN 300 AND 450").selectExpr("key", "id AS other")
    with simulate_large_tables(spark):
        joined = skew_join(left, right, ["key"], how, tile_rows=20)
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            left.join(right, "key", how)
        )
        assert largest_share(joined) < 0.2


def test_assign_by_date_matches_oldest_claim_first(spark):
    rng = random.Random(5)

    def make_input(id_column):
        dates = [date(2024, 1, 1) + timedelta(rng.randrange(40)) for _ in range(300)]
        keys = rng.choices([0, 0, 0, 1, 2, 3, 4, 5], k=300)
        table = pa.table({"key": keys, "tx_date": dates, id_column: list(range(300))})
        return spark.createDataFrame(table), sorted(zip(dates, range(300), keys))

    (claims, sorted_claims), (offers, unmatched_offers) = make_input(
        "claim"
    ), make_input("offer")
    expected = []
    for day, claim, key in sorted_claims:
        candidates = [
            offer
            for offer in unmatched_offers
            if offer[2] == key and 0 <= (offer[0] - day).days <= 3
        ]
        if candidates:
            unmatched_offers.remove(candidates[0])
            expected.append((claim, candidates[0][1], candidates[0][0]))
    assigned = assign_by_date(claims, offers, ["key"], days=3)
    assert collect_sorted_rows(assigned, "claim", "offer", "offer_date") == sorted(
        expected
    )

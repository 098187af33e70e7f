"""Validate sketches against exact results and model predictions against held-out data."""

from collections import Counter

import pandas as pd
import pytest

from hearthbook.operators import screen, sketches, suggestions
from hearthbook.plans.estimates import queries
from hearthbook.sources.tables import BANK_ROWS, CARD_ROWS, MERCHANTS
from tests.support import (
    SQL,
    create_dataframe,
    collect_sorted_rows,
    run_sql,
    stored,
    collect_rows,
    write_tables,
)


def run_exact_query(data_dir, sql):
    return collect_rows(run_sql(data_dir, sql.format(**SQL)))


def gain_over_majority_baseline(labels_and_predictions):
    labelled = [
        (label, prediction) for label, prediction in labels_and_predictions if label
    ]
    majority_count = max(Counter(label for label, _ in labelled).values())
    return (
        sum(label == prediction for label, prediction in labelled) - majority_count
    ) / len(labelled)


def test_membership_filter_has_no_false_negatives(spark, sample_dir):
    sql = "SELECT file_id, record_no, seen_before FROM ({incremental_ingest})"
    expected = sorted(run_exact_query(sample_dir, sql))
    result_df = queries.seen_before_screen(spark, sample_dir)
    actual = collect_sorted_rows(result_df, "file_id", "record_no", "maybe_seen")
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    confusion_matrix = Counter(
        (exact[2], approx[2]) for exact, approx in zip(expected, actual)
    )
    assert confusion_matrix[True, True] and not confusion_matrix[True, False]
    assert confusion_matrix[False, True] <= 5


def test_membership_filter_bounds_size_and_false_positives_after_100x_growth(spark):
    def make_rows(start, end):
        return spark.range(start, end).selectExpr(
            "1L AS household_id",
            "'a' AS account",
            "sha2(string(id), 256) AS unique_hash",
        )

    buckets_df = spark.sql("SELECT 0L AS bucket, X'' AS codes").limit(0)
    for start, end in [(0, 256), (0, 25_600)]:
        buckets_df = screen.merge_into_buckets(
            buckets_df, make_rows(start, end), n_buckets=4
        )
    assert sum(len(row.codes) for row in buckets_df.collect()) <= 3 * 25_600
    assert (
        screen.with_maybe_seen(make_rows(0, 25_600), buckets_df, 4)
        .where("NOT maybe_seen")
        .isEmpty()
    )
    assert (
        screen.with_maybe_seen(make_rows(-10_000, 0), buckets_df, 4)
        .where("maybe_seen")
        .count()
        < 50
    )


def test_merchant_reach(spark, awkward_dir):
    expected = run_exact_query(
        awkward_dir,
        """SELECT tx_merchant, coalesce(tx_year::TEXT, 'all'), count(*),
                  count(DISTINCT household_id)
           FROM ({outflows}) WHERE tx_merchant IS NOT NULL AND tx_date IS NOT NULL
           GROUP BY tx_merchant, ROLLUP (tx_year)""",
    )
    assert collect_sorted_rows(
        queries.approx_merchant_reach(spark, awkward_dir)
    ) == sorted(expected)


def test_quantiles_of_large_category_are_within_rank_tolerance(spark):
    ledger_df = spark.range(1, 200_001, 1, 8).selectExpr(
        "if(id % 2 = 0, '', NULL) AS tx_category",
        "CAST(-99999999999000 - id / 10000.0 AS decimal(18,4)) AS tx_amount",
    )
    [(category, n_rows, *quantiles)] = collect_rows(
        sketches.estimate_spend_quantiles(ledger_df)
    )
    assert (category, n_rows) == ("Uncategorized", 200_000)
    for quantile, expected_rank in zip(quantiles, (100_000, 180_000, 198_000)):
        assert abs((quantile - 99999999999000) * 10_000 - expected_rank) <= 1000


def test_quantiles_of_small_categories_are_exact(spark, awkward_dir):
    expected = run_exact_query(
        awkward_dir,
        """SELECT if(tx_category != '', tx_category, 'Uncategorized'), count(*),
                  quantile_disc(spend, 0.5), quantile_disc(spend, 0.9), quantile_disc(spend, 0.99)
           FROM ({outflows}) GROUP BY 1""",
    )
    assert collect_sorted_rows(
        queries.approx_spend_quantiles(spark, awkward_dir)
    ) == sorted(expected)


def test_frequent_merchants_when_cardinality_exceeds_sketch_capacity(spark):
    merchant_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 498 = 1 THEN 'frequent'
                   WHEN id % 1002 = 2 THEN 'rare' ELSE string(id) END"""
    ledger_df = spark.range(0, 300_000, 1, 8).selectExpr(
        f"{merchant_expr} AS tx_merchant"
    )
    actual = dict(collect_rows(sketches.find_frequent_merchants(ledger_df)))
    assert actual == pytest.approx({"": 100_000, "frequent": 603}, abs=300)


def test_frequent_merchants_are_exact_at_low_cardinality(spark, awkward_dir):
    sql = "SELECT tx_merchant, count(*) FROM ({cash_ledger}) WHERE tx_merchant NOTNULL GROUP BY 1"
    counts = run_exact_query(awkward_dir, sql)
    total = sum(n for _, n in counts)
    required, allowed = (
        {row for row in counts if row[1] >= share * total} for share in (0.002, 0.001)
    )
    assert (
        required
        <= set(collect_rows(queries.approx_frequent_merchants(spark, awkward_dir)))
        <= allowed
    )


@pytest.mark.parametrize(
    "query, label, guess, least_gain",
    [
        (
            queries.learn_transaction_category,
            "actual_category",
            "predicted_category",
            0.4,
        ),
        (queries.learn_merchant_category, "label", "predicted_category", 0.3),
        (queries.learn_statement_account, "label", "predicted_account", 0.5),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, label, guess, least_gain):
    rows = collect_rows(query(spark, sample_dir), label, guess, "confidence")
    assert all(predicted and 0 < confidence <= 1 for _, predicted, confidence in rows)
    assert gain_over_majority_baseline(row[:2] for row in rows) >= least_gain


def test_merchant_category_prediction_has_no_label_leakage(spark):
    others = [
        ("RED PIZZA", "Dining"),
        ("BIG PIZZA", "Dining"),
        ("BIG FUEL", "Car"),
        ("", "Car"),
    ]

    def predict_category(own_label):
        labelled = [*others, ("BIG RED PIZZA", own_label)]
        rows = [{"merchant_id": name, "category": label} for name, label in labelled]
        predictions_df = suggestions.merchant_categories(
            create_dataframe(spark, MERCHANTS, rows)
        )
        return predictions_df.where("merchant_id = 'BIG RED PIZZA'").first()[2:]

    unlabelled_prediction = predict_category(None)
    assert unlabelled_prediction[0] == "Dining"
    assert (
        predict_category("Car")
        == predict_category("One of a kind")
        == unlabelled_prediction
    )


def test_trains_only_on_rows_before_cutoff_and_scores_null_rows(spark, tmp_path):
    train_row = {
        "tx_date": "2024-09-30T23:59:59",
        "description": "CAFE",
        "category": "Early",
    }
    test_row = train_row | {"tx_date": "2024-10-01", "category": "Late"}
    data_dir = write_tables(
        tmp_path, {CARD_ROWS: stored("chasecc", train_row, test_row, test_row, {})}
    )
    predictions_df = queries.learn_transaction_category(spark, data_dir)
    assert collect_sorted_rows(predictions_df, "row_id", "predicted_category") == [
        (n, "Early") for n in (2, 3, 4)
    ]


def test_segments_are_compact_with_correct_centroid_distances(spark, sample_dir):
    category_totals = run_exact_query(
        sample_dir,
        """SELECT household_id, coalesce(nullif(category, ''), nullif(gpt_category, '')) AS kind,
                  -sum(tx_amount)::DOUBLE
           FROM ({card_transactions}) JOIN merchants ON merchant_id = tx_merchant
           WHERE tx_amount < 0 AND kind IS NOT NULL GROUP BY ALL""",
    )
    spend = pd.DataFrame(category_totals).pivot(index=0, columns=1, values=2).fillna(0)
    profiles = spend.div(spend.sum(axis=1), axis=0)
    result_pdf = queries.household_spend_segments(spark, sample_dir).toPandas()
    result_pdf = result_pdf.set_index("household_id").sort_index()

    centroids = profiles.groupby(result_pdf["segment"]).mean()
    distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
    )
    expected_distances = [
        distances.at[segment, household]
        for household, segment in result_pdf["segment"].items()
    ]
    assert list(result_pdf["top_kind"]) == list(spend.idxmax(axis=1))
    assert list(result_pdf["distance"]) == pytest.approx(expected_distances, abs=1e-12)
    assert (distances.idxmin() == result_pdf["segment"]).mean() >= 0.9
    assert (
        sum(expected_distances)
        <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_segments_with_many_categories_and_few_households(spark, tmp_path):
    names = [f"shop {i}" for i in range(300)]
    purchases = [
        {"household_id": i % 2, "description": name, "amount": 1 + i}
        for i, name in enumerate(names)
    ]
    merchants = [{"merchant_id": name, "gpt_category": name} for name in names]
    data_dir = write_tables(
        tmp_path, {CARD_ROWS: stored("amexcc", *purchases), MERCHANTS: merchants}
    )
    first, second = collect_sorted_rows(
        queries.household_spend_segments(spark, data_dir), "segment", "distance"
    )
    assert first[0] != second[0] and max(first[1], second[1]) < 1e-12


def test_segments_that_differ_only_in_long_tail_categories(spark, tmp_path):
    # One household dominates 995 categories; 60 small ones each spend mostly on one of the other 5.
    purchases = [(0, category, 10**6) for category in range(995)]
    purchases += [
        (n, category, 1) for n in range(1, 61) for category in (n, *[995 + n % 5] * 9)
    ]
    rows = [
        {"household_id": n, "description": str(category), "amount": amount}
        for n, category, amount in purchases
    ]
    merchants = [
        {"merchant_id": str(category), "gpt_category": str(category)}
        for category in range(1000)
    ]
    data_dir = write_tables(
        tmp_path, {CARD_ROWS: stored("amexcc", *rows), MERCHANTS: merchants}
    )
    result_pdf = (
        queries.household_spend_segments(spark, data_dir)
        .toPandas()
        .set_index("household_id")
    )

    spend = pd.DataFrame(purchases).pivot_table(2, 0, 1, "sum", fill_value=0)
    profiles = spend.div(spend.sum(axis=1), axis=0)
    centroids = profiles.groupby(result_pdf["segment"]).mean()
    distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
    )
    assert (distances.idxmin() == result_pdf["segment"].sort_index()).mean() >= 0.9
    assert (
        result_pdf["distance"].sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_forecasts_outperform_mean_baseline(spark, sample_dir):
    forecasts_pdf = queries.forecast_monthly_spend(spark, sample_dir).toPandas()
    actual = forecasts_pdf["actual_spend"].astype(float)
    mae = (forecasts_pdf["forecast_spend"] - actual).abs().mean()
    assert mae <= 0.6 * (actual - actual.mean()).abs().mean()


def test_forecast_ignores_outliers_and_held_out_months(spark, tmp_path):
    monthly_spend = {6: 50, 7: 9000, 8: 50, 9: 50, 10: 777, 12: 888}
    rows = [
        {"tx_date": f"2024-{month:02}-15", "amount": -spend}
        for month, spend in monthly_spend.items()
    ]
    rows.append({"household_id": 2, "tx_date": "2024-11-15", "amount": -1})
    forecasts_df = queries.forecast_monthly_spend(
        spark, write_tables(tmp_path, {BANK_ROWS: stored("psecuch", *rows)})
    )
    assert [row[3:] for row in collect_sorted_rows(forecasts_df)] == [
        (777, 50),
        (0, 50),
        (888, 50),
    ]

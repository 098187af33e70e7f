"""Naive Bayes suggestions for transaction and merchant categories and for statement accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.text import normalize_name
from hearthbook.operators import naive_bayes
from hearthbook.operators.naive_bayes import explode_features
from hearthbook.operators.skew import lookup_join
from hearthbook.sources.layouts import CHECKING, DEPOSIT_ACCOUNTS
from hearthbook.sources.scratch import materialize


def predict_transaction_categories(
    transactions: DataFrame, teacher: str, until: datetime
) -> DataFrame:
    """Train on categorised rows of account ``teacher`` before ``until``, and predict all others.

    Features are the merchant text and a signed, log-scale amount bucket. Rows that share
    both are aggregated for training and deduplicated for prediction.
    """
    amount_bucket = "concat(signum(tx_amount), ' ', floor(log2(abs(tx_amount) + 1)))"
    examples = transactions.selectExpr(
        "*", f"struct(tx_merchant, {amount_bucket} AS size) AS example"
    )
    in_training_scope = (F.col("source_account") == teacher) & (
        F.col("tx_date") < until
    )
    is_training = F.coalesce(
        in_training_scope & F.expr("tx_category != ''"), F.lit(False)
    )
    features = explode_features(
        _words("example.tx_merchant"),
        _prefix_features("name", F.array(normalize_name("example.tx_merchant"))),
        _prefix_features("size", F.array("example.size")),
    )
    train_set = (
        examples.filter(is_training)
        .groupBy("example", F.expr("tx_category AS label"))
        .count()
    )
    model = naive_bayes.fit(train_set.select("*", features), weight="count")

    to_predict = examples.filter(~is_training)
    feature_rows = (
        to_predict.selectExpr("example", "string(NULL) AS label")
        .distinct()
        .select("*", features)
    )
    return lookup_join(
        to_predict, naive_bayes.predict(model, feature_rows), ["example"]
    ).selectExpr(
        "row_id",
        "source_account",
        "tx_merchant",
        "tx_category AS actual_category",
        "predicted AS predicted_category",
        "confidence",
    )


def merchant_categories(merchants: DataFrame) -> DataFrame:
    """Suggest a manual category for each merchant from the other merchants' labels."""
    examples = merchants.selectExpr(
        "*", "merchant_id AS example", "nullif(category, '') AS label"
    )
    features = explode_features(
        _words("merchant_id"),
        _prefix_features("seen", F.split("tx_category", ",")),
        _prefix_features("guess", F.array("gpt_category")),
    )
    feature_rows = examples.select("example", "label", features)
    predictions = naive_bayes.predict(naive_bayes.fit(feature_rows), feature_rows)
    return examples.join(predictions, "example", "left").selectExpr(
        "merchant_id", "label", "predicted AS predicted_category", "confidence"
    )


def predict_statement_accounts(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Classify each scanned statement's layout, using the other statements' folders as labels.

    Features are the file's header names and the value types found anywhere in each
    column, keyed by column count and position.
    """
    label = F.when(F.col("account").isin(*DEPOSIT_ACCOUNTS), CHECKING).otherwise(
        F.col("account")
    )
    labels = specs.select("account", label.alias("label"))
    cell_types = r"""transform(cells, (cell, i) -> concat(size(cells), '/', i, CASE
        WHEN cell RLIKE r'^\s*\d+[-/:]\d+[-/:]\d+' THEN ' date'
        WHEN cell RLIKE r'\p{L}' THEN ' text'
        WHEN cell RLIKE r'\d' THEN ' number' END))"""
    # Only header and preamble records contain no digits.
    header_names = r"if(concat_ws('', cells) RLIKE r'\d', NULL, cells)"
    features = explode_features(
        F.expr(cell_types), _prefix_features("title", F.expr(header_names))
    )
    feature_rows = materialize(
        records.select(F.expr("file_id AS example"), "account", features)
        .distinct()
        .join(labels, "account", "left")
    )
    predictions = naive_bayes.predict(naive_bayes.fit(feature_rows), feature_rows)
    return (
        feature_rows.filter(F.col("feature") == naive_bayes.BIAS_FEATURE)
        .join(predictions, "example", "left")
        .selectExpr(
            "example AS file_id",
            "account",
            "label",
            "predicted AS predicted_account",
            "confidence",
        )
    )


def _words(text_col: str) -> Column:
    return _prefix_features(
        "word", F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}{3,}"), 0)
    )


def _prefix_features(prefix: str, values: Column) -> Column:
    return F.transform(
        F.array_remove(values, ""), lambda value: F.concat(F.lit(f"{prefix}:"), value)
    )

"""Test scalar parsing and cleaning functions against hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pyarrow as pa

from hearthbook.functions.dates import local_date, parse_timestamp, format_utc_timestamp
from hearthbook.functions.fingerprint import serialize_amount
from hearthbook.functions.money import parse_amount
from hearthbook.functions.text import WHITE_SPACE, clean_text, strip_text
from tests.support import at, collect_rows


def assert_expression_results(spark, expression, expected):
    input_df = spark.createDataFrame(pa.table({"value": list(expected)}))
    assert (
        dict(collect_rows(input_df.select("value", expression.alias("result"))))
        == expected
    )


def test_parse_amount(spark):
    valid_cases = {
        "- $1,234.50": "-1234.5",
        "+ $20.00": "20",
        "(12.30)": "12.3",
        "1e5": "15",
        "1.234,56": "1.2346",
        "5.": "5",
        "-.00005": "-0.0001",
        "0" * 60 + "7." + "4" * 60: "7.4444",
        "99999999999999.99994": "99999999999999.9999",
    }
    invalid_inputs = ["12.30-", "-", ".", "1.2.3", "--1", "", "\u0661\u0662"]
    invalid_inputs += ["99999999999999.99995", "9" * 60]
    expected = {text: Decimal(amount) for text, amount in valid_cases.items()}
    assert_expression_results(
        spark, parse_amount("value"), expected | dict.fromkeys(invalid_inputs)
    )


def test_serialize_amount_strips_trailing_zeros(spark):
    expected = {
        "12.50": "12.5",
        "-20": "-20.0",
        "-0": "0.0",
        "1000": "1000.0",
        ".0001": "0.0001",
    }
    assert_expression_results(
        spark, serialize_amount(parse_amount("value")), expected | {"n/a": "None"}
    )


def test_parse_timestamp_defaults_to_month_based_utc_offset(spark):
    valid_cases = {
        "01/15/2024": "2024-01-15T05:00",
        " 2024-07-04 ": "2024-07-04T04:00",
        "3/15/2024 9:05": "2024-03-15T14:05",
        "10/31/2024 23:59:59": "2024-11-01T03:59:59",
        "1/2/99": "2099-01-02T05:00",
        "2024-03-31T23:30:00.999999": "2024-04-01T04:30",
        "2024-01-15 10:00:00Z": "2024-01-15T15:00",
        "2024-03-31T23:30:00-07:30": "2024-04-01T12:00",
        "2024-09-29T02:30:00": "2024-09-29T06:30",
        "7:05:09": "1970-01-01T12:05:09",
        "1678-01-01": "1678-01-01T05:00",
        "12/31/2261": "2261-12-31T05:00",
    }
    invalid_inputs = [
        "2/30/2024",
        "2024-1-15",
        "1/15/2024 24:00",
        "1/15/24 9:30",
        "7:05",
        "23:59:60",
        "2024-01-15\n",
        "\t2024-01-15",
        "2024-01-15T10:00:00.1234567",
        "2024-01-15T10:00:00+24:00",
        "2024-01-15Z",
        "1677-12-31",
        "1/1/2262",
        "pending",
        "",
    ]
    expected = {text: at(timestamp) for text, timestamp in valid_cases.items()}
    assert_expression_results(
        spark, parse_timestamp("value"), expected | dict.fromkeys(invalid_inputs)
    )


def test_parse_timestamp_with_iana_time_zone(spark):
    expected = {
        "3/15/2024": at("2024-03-15T04:00"),
        "2024-01-15T10:00:00Z": at("2024-01-15T10:00"),
        "2024-03-10T02:30:00": at("2024-03-10T07:30"),
        "2024-11-03T01:30:00": at("2024-11-03T05:30"),
    }
    assert_expression_results(
        spark, parse_timestamp("value", "America/New_York"), expected
    )


def test_local_dates(spark):
    expected_default = {
        at("2024-04-01T03:59"): date(2024, 3, 31),
        at("2024-11-01T04:30"): date(2024, 10, 31),
        at("1969-12-31T04:59"): date(1969, 12, 30),
    }
    assert_expression_results(spark, local_date("value"), expected_default)
    expected_new_york = {at("2024-11-01T04:30"): date(2024, 11, 1)}
    assert_expression_results(
        spark, local_date("value", "America/New_York"), expected_new_york
    )


def test_timestamps_are_formatted_in_utc(spark):
    assert_expression_results(
        spark,
        format_utc_timestamp("value"),
        {at("2024-09-29T02:30:05.7"): "20240929023005"},
    )


def test_whitespace_normalization(spark):
    texts = [f"{space}a{space * 2}b\u200b{space}" for space in WHITE_SPACE] + [
        "",
        " \n",
    ]
    assert_expression_results(
        spark, clean_text("value"), {text: " ".join(text.split()) for text in texts}
    )
    assert_expression_results(
        spark, strip_text("value"), {text: text.strip() for text in texts}
    )

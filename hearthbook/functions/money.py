"""Parsing and aggregation of monetary amounts as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"


def parse_amount(text: Column | str) -> Column:
    """Parse an amount from the digits, ``.`` and ``-`` in ``text``, or return null if invalid.

    All other characters are ignored, so ``- $1,234.50`` is -1234.5, but ``(12.30)`` is positive.
    """
    return F.regexp_replace(text, r"[^0-9.\-]+", "").try_cast(MONEY)


def positive_total(amount: str) -> Column:
    """Sum the positive amounts in a group, or return 0 if none are positive."""
    return F.expr(f"CAST(sum(greatest({amount}, 0)) AS {MONEY_TOTAL})")


def negative_total(amount: str) -> Column:
    """Sum the absolute values of a group's negative amounts, or return 0 if none are negative."""
    return positive_total(f"-{amount}")


def share(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if ``denominator`` is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )

"""Row fingerprints used to detect duplicate statement rows.

A fingerprint is the SHA-256 of the account name followed by the row's cleaned
identity values. Fingerprints are persisted with historical rows, so the
serialization of each value must never change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL expression that abbreviates a fingerprint for display. Too short to use as a join key.
SHORT_HASH = "concat(left(unique_hash, 5), '...', right(unique_hash, 4))"

# Placeholders hashed in place of null values.
_MISSING_TEXT = "nan"
_MISSING_TIMESTAMP_OR_AMOUNT = "None"


def serialize_timestamp(timestamp: Column) -> Column:
    """Serialize a timestamp for hashing, as whole seconds since the epoch."""
    return F.coalesce(
        F.unix_seconds(timestamp).cast("string"), F.lit(_MISSING_TIMESTAMP_OR_AMOUNT)
    )


def serialize_amount(amount: Column) -> Column:
    """Serialize an amount for hashing: no trailing zeros, but at least one decimal place."""
    trimmed = F.regexp_replace(amount.cast("string"), r"0{1,3}\z", "")
    return F.coalesce(trimmed, F.lit(_MISSING_TIMESTAMP_OR_AMOUNT))


def serialize_text(text: Column) -> Column:
    """Serialize text for hashing, replacing null with a placeholder."""
    return F.coalesce(text, F.lit(_MISSING_TEXT))


def fingerprint(account: Column | str, serialized_values: Column | str) -> Column:
    """Hash an account name and an array of serialized values, concatenated without separators."""
    return F.sha2(F.concat_ws("", account, serialized_values), 256)

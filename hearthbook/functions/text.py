"""Whitespace normalization for statement text and merchant names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters, plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x1c-\x1f]+"


def clean_text(text: Column | str) -> Column:
    """Trim text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, _WHITE_SPACE_RUN, " "))


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, preserving internal whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and normalize its whitespace for comparison."""
    return F.lower(clean_text(name))

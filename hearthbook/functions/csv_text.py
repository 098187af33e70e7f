"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader requires one schema for all files, cannot number records and
silently truncates records with extra fields. Statement schemas vary by file, and a
malformed file must be rejected entirely, so the regexes below are used instead. Every
repeated group is possessive, so matching takes linear time and constant stack space
on input of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.functions.binding import case_when

RECORDS_PER_BLOCK = 32

# Cell values treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
_NON_EMPTY_CELL = rf'(?:[^",\r\n]|"{_QUOTED_CONTENT}")[^,\r\n]*'
_RECORD = rf"(?:,|{_NON_EMPTY_CELL})++"
_BLANK_LINES = r"(?:[ \t]*+(?:[\r\n]|\z))*+"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark from ``text``, if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def skeleton(text: Column | str) -> Column:
    """Remove cell contents, leaving only commas, line endings and any unclosed quote."""
    return F.regexp_replace(text, _NON_EMPTY_CELL, "")


def split_blocks(text: Column | str) -> Column:
    """Split text into blocks of ``RECORDS_PER_BLOCK`` complete records; the last may have fewer."""
    block_pattern = rf"\G(?:{_BLANK_LINES}{_RECORD}){{1,{RECORDS_PER_BLOCK}}}+"
    return F.regexp_extract_all(text, F.lit(block_pattern), 0)


def split_records(text: Column | str) -> Column:
    """Split text into records, skipping lines that contain only spaces and tabs."""
    return F.regexp_extract_all(text, F.lit(rf"\G{_BLANK_LINES}({_RECORD})"), 1)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted, untrimmed cells."""
    terminated = F.concat(record, F.lit(","))
    quoted = F.regexp_extract_all(
        terminated, F.lit(rf"\G((?:{_NON_EMPTY_CELL})?+),"), 1
    )
    plain = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(quoted, _unquote)).otherwise(plain)


def nullify_missing(cell: Column) -> Column:
    """Replace cell values listed in ``NULL_MARKERS`` with null."""
    return case_when((~cell.isin(*NULL_MARKERS), cell))


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)^"({_QUOTED_CONTENT})"(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    return case_when((cell.startswith('"'), unquoted), otherwise=cell)

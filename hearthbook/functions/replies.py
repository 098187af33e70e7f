"""Prompt construction and reply parsing for the merchant metadata provider."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.functions.binding import bind
from hearthbook.functions.text import strip_text

# Maps each JSON key in a reply to its merchant table column.
REPLY_KEYS = {
    "merchant": "merchant_id",
    "city": "city",
    "region": "region",
    "country": "country",
    "phone_number": "phone_number",
    "URL": "url",
    "gpt_category": "gpt_category",
}

_INSTRUCTIONS = (
    "Each line after 'Names:' is a merchant as printed on a bank or card statement.\n"
    "Reply with a JSON array and nothing else. Give one object per line, with string values "
    f"under the keys {', '.join(REPLY_KEYS)}.\n"
    "Copy the line unchanged into merchant. Put the state or province in region and a "
    'household budget category in gpt_category. Write "" for whatever you do not know.\n'
    "Names:\n"
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def build_prompt(names: Column | str) -> Column:
    """Build the prompt requesting metadata for an array of merchant names."""
    return F.concat(F.lit(_INSTRUCTIONS), F.array_join(names, "\n"))


def is_bracketed(reply: str) -> Column:
    """Check whether a reply is enclosed in square brackets. If not, it was probably truncated."""
    return F.expr(f"startswith({reply}, '[') AND endswith({reply}, ']')")


@cache
def parse_reply(reply: str) -> Column:
    """Parse a reply column into an array of merchant structs, or null if the reply is invalid.

    A valid reply is exactly one strict JSON array of objects whose known keys
    have string values. Values are stripped, and missing keys default to ``''``.
    """
    # Variant fields distinguish strings from numbers and JSON nulls from missing keys.
    fields = ", ".join(f"{key}: variant" for key in REPLY_KEYS)
    schema = f"items array<struct<{fields}>>, corrupt string"

    # Spark ignores trailing content after the first JSON value. To reject it, require the
    # reply to parse both as an object member and as the only element of an array.
    as_member = F.concat(F.lit('{"items":'), reply, F.lit("}"))
    as_element = F.concat(F.lit("["), reply, F.lit("]"))
    is_single_array = is_bracketed(reply) & (F.json_array_length(as_element) == 1)
    return F.when(
        is_single_array,
        bind(F.from_json(as_member, schema, _STRICT_JSON), _extract_answers),
    )


def _extract_answers(parsed: Column) -> Column:
    is_valid = parsed["corrupt"].isNull() & F.forall(
        parsed["items"], _has_only_string_values
    )
    return F.when(is_valid, F.transform(parsed["items"], _to_answer_struct))


def _has_only_string_values(item: Column) -> Column:
    values = F.array(*(item[key] for key in REPLY_KEYS))
    return item.isNotNull() & F.forall(
        values, lambda value: value.isNull() | (F.schema_of_variant(value) == "STRING")
    )


def _to_answer_struct(item: Column) -> Column:
    return F.struct(
        *(
            F.coalesce(strip_text(item[key].cast("string")), F.lit("")).alias(column)
            for key, column in REPLY_KEYS.items()
        )
    )

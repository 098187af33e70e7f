"""Parsing and time zone conversion for statement dates and timestamps.

Statements use US Eastern time. By default it is converted with a *month-based offset*:
UTC-4 from April to October and UTC-5 otherwise. Stored fingerprints depend on this
approximation, so exact time zone conversion is opt-in through ``zone``.
Nothing here depends on the session time zone or the current date.
"""

from __future__ import annotations

import calendar
import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.functions.binding import bind, case_when

_HOUR = 3600
_DAY = 86400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

# Supported date formats and the valid year range for statements.
_ISO = (
    r"\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?"
)
_US = r"\d\d?/\d\d?/\d{4}(?: \d\d?:\d\d(?::\d\d)?)?"
_US_SHORT_YEAR = r"\d\d?/\d\d?/\d\d"
_TIME_ONLY = r"\d\d?:\d\d:\d\d"
_EARLIEST, _TOO_LATE = (calendar.timegm((year, 1, 1, 0, 0, 0)) for year in (1678, 2262))

_US_FIELDS = r"^(\d+)/(\d+)/(\d+)"
_ISO_SECONDS_LENGTH = len("2024-01-15T10:00:00")


def parse_timestamp(
    text: Column | str, zone: str | None = None, formats: Column | None = None
) -> Column:
    """Parse a statement date into a timestamp with second precision, or null if invalid.

    The month-based offset applies to every value, even one with an explicit offset. If
    ``zone`` is set, explicit offsets are used as is and other values are local to that zone.
    If ``formats`` is a non-empty array of Spark datetime patterns, they are tried in order
    instead of the built-in formats.
    """

    def to_utc(local_seconds: Column, offset: Column) -> Column:
        if zone is None:
            seconds = (
                local_seconds
                - F.coalesce(offset, F.lit(0))
                + _seconds_behind_utc(_epoch_seconds_to_date(local_seconds))
            )
        else:
            zone_adjusted = F.unix_seconds(
                F.to_utc_timestamp(F.timestamp_seconds(local_seconds), zone)
            )
            seconds = F.coalesce(local_seconds - offset, zone_adjusted)
        return case_when(
            (
                (local_seconds >= _EARLIEST) & (local_seconds < _TOO_LATE),
                F.timestamp_seconds(seconds),
            )
        )

    def parse(trimmed: Column) -> Column:
        local_seconds, offset = _parse_local_seconds(trimmed), _parse_utc_offset(
            trimmed
        )
        if formats is not None:
            has_formats = F.size(formats) > 0
            local_seconds = case_when(
                (has_formats, _parse_local_seconds_with_formats(trimmed, formats)),
                otherwise=local_seconds,
            )
            offset = case_when((has_formats, F.lit(None)), otherwise=offset)
        return bind(local_seconds, lambda seconds: to_utc(seconds, offset))

    return bind(F.trim(text), parse)


def check_date_format(pattern: str) -> str:
    """Return a Spark datetime pattern, rejecting time zone fields because they would be ignored."""
    if re.search("[OVXZxz]", re.sub("'[^']*'", "", pattern)):
        raise ValueError(f"The date format {pattern} must not read a time zone.")
    return pattern


@cache
def utc_day(instant: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return _epoch_seconds_to_date(F.unix_seconds(instant))


@cache
def local_date(instant: str, zone: str | None = None) -> Column:
    """Return a timestamp's date in ``zone``, defaulting to the offset for its UTC month."""
    if zone is not None:
        return _epoch_seconds_to_date(
            F.unix_seconds(F.from_utc_timestamp(instant, zone))
        )
    return _epoch_seconds_to_date(
        F.unix_seconds(instant) - _seconds_behind_utc(utc_day(instant))
    )


def month_number(date: Column | str) -> Column:
    """Return a sequential month index for computing date differences in calendar months."""
    return F.year(date) * 12 + F.month(date)


def format_utc_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` in UTC."""
    utc_ntz = F.expr(_EPOCH) + F.unix_seconds(instant).cast("interval second")
    return F.regexp_replace(utc_ntz.cast("string"), r"\D", "")


def _parse_local_seconds(text: Column) -> Column:
    """Parse ``text`` into seconds since 1970-01-01 without any time zone conversion."""

    def matches_format(pattern: str) -> Column:
        return text.rlike(rf"^{pattern}\z")

    iso_text = case_when(
        (matches_format(_US), F.regexp_replace(text, _US_FIELDS, "$3-$1-$2")),
        (matches_format(_ISO), F.substring(text, 1, _ISO_SECONDS_LENGTH)),
        (
            matches_format(_US_SHORT_YEAR),
            F.regexp_replace(text, _US_FIELDS, "20$3-$1-$2"),
        ),
        (matches_format(_TIME_ONLY), F.concat(F.lit("1970-01-01 "), text)),
    )
    return (iso_text.try_cast("timestamp_ntz") - F.expr(_EPOCH)).cast("bigint")


def _parse_local_seconds_with_formats(text: Column, formats: Column) -> Column:
    """Parse ``text`` into local seconds since 1970-01-01 using the first matching pattern.

    Appending UTC makes the result independent of the session time zone.
    """

    def try_parse(pattern: Column) -> Column:
        return F.try_to_timestamp(
            F.concat(text, F.lit(" UTC")), F.concat(pattern, F.lit(" VV"))
        )

    return F.unix_seconds(F.get(F.array_compact(F.transform(formats, try_parse)), 0))


def _parse_utc_offset(text: Column) -> Column:
    """Return the UTC offset of an ISO timestamp in seconds, or null if it has none."""
    sign = F.substring(text, -6, 1)
    hours = F.substring(text, -5, 2).try_cast("int")
    minutes = F.substring(text, -2, 2).try_cast("int")
    seconds = hours * _HOUR + minutes * 60
    offset = case_when(
        (text.endswith("Z"), 0), (sign == "+", seconds), (sign == "-", -seconds)
    )
    return case_when((F.octet_length(text) > _ISO_SECONDS_LENGTH, offset))


def _seconds_behind_utc(date: Column) -> Column:
    return case_when(
        (F.month(date).isin(*range(4, 11)), 4 * _HOUR), otherwise=5 * _HOUR
    )


def _epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / _DAY).cast("int"))

"""Parsing of dirty string columns. Malformed values become null, even in ANSI mode."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PLAIN_DECIMAL_PATTERN = r"^[0-9]{1,15}+\.?[0-9]{0,15}\z"
_PLAIN_INTEGER_PATTERN = r"^[0-9]{1,9}\z"
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def trim_whitespace(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` only strips ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def to_number(text: Column) -> Column:
    """Parse a finite decimal such as ``00037``, ``+23`` or ``1e2``.

    A plain cast would also accept ``NaN``, ``Infinity`` and ``7d``. Nearly all values are plain
    digits and take a fast path that skips trimming and the range check.
    """
    trimmed = trim_whitespace(text)
    value = trimmed.try_cast("double")
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double")).when(
        trimmed.rlike(_DECIMAL_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def to_integer(text: Column) -> Column:
    """Parse a whole number that fits in 32 bits; ``8``, ``08`` and ``8.0`` all parse as 8."""
    trimmed = trim_whitespace(text)
    value = trimmed.try_cast("double")
    return F.when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("int")).when(
        trimmed.rlike(_DECIMAL_PATTERN) & (value % 1 == 0), value.try_cast("int")
    )


def to_coordinate(text: Column) -> Column:
    """Parse a number that may use a comma as its decimal separator."""
    return to_number(F.translate(text, ",", "."))


def matches_flag(text: Column, flag: str) -> Column:
    """Return whether the text equals ``flag``, ignoring case and padding; false for null."""
    return text.isNotNull() & (
        (text == flag) | trim_whitespace(text).isin(flag.upper(), flag.lower())
    )


def to_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"^{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def to_day_first_date(text: Column) -> Column:
    """Parse a day/month/year date, with or without leading zeros."""
    trimmed = trim_whitespace(text)
    reordered = F.regexp_replace(trimmed, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.when(trimmed.rlike(_DAY_FIRST_DATE_PATTERN), reordered.try_cast("date"))


def to_timestamp_ntz(text: Column) -> Column:
    """Parse a timestamp without a time zone in strict ``yyyy-MM-ddTHH:mm`` format."""
    matches_format = text.rlike(rf"^{_ISO_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}\z")
    return F.when(matches_format, text.try_cast("timestamp_ntz"))

"""Helpers for matching, trimming, decoding and cleaning string columns."""

import re
import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

GUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

# Code points with the Unicode White_Space property.
_WHITESPACE_CODES = (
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
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODES))

ELLIPSIS = "..."


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty."""
    return null_to_empty(text) != ""


def first_non_empty(*values: Column | str, blank: str | int = "") -> Column:
    """Return the first value that is neither null nor ``blank``, falling back to the last value unchanged."""
    return F.coalesce(
        *(F.nullif(value, F.lit(blank)) for value in values[:-1]), values[-1]
    )


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_any_of(text: Column | str, values: Iterable[str]) -> Column:
    """Return whether the string equals any of ``values``, ignoring case."""
    return matches(text, "(?i)" + "|".join(map(re.escape, values)))


def mentions(text: Column | str, keywords: Iterable[str]) -> Column:
    """Return whether the string contains any of ``keywords``, ignoring case."""
    # On long strings, one search per keyword is faster than a single regex alternation.
    return reduce(
        or_, (F.rlike(text, F.lit(f"(?i){re.escape(keyword)}")) for keyword in keywords)
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def trim_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def read_int(text: Column) -> Column:
    """Parse a 32-bit integer, ignoring surrounding spaces; null if invalid."""
    return F.when(matches(text, r" *[+-]?\d+ *"), text.try_cast("int"))


def read_decimal(text: Column) -> Column:
    """Parse decimal notation as a double, ignoring surrounding spaces; otherwise null (exponents, NaN, infinity)."""
    return F.when(
        matches(text, r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *"), text.try_cast("double")
    )


def read_flag(text: Column) -> Column:
    """Parse "true"/"1" or "false"/"0" as a boolean, ignoring case and surrounding spaces; otherwise null."""
    return F.when(
        matches(text, r"(?i) *(?:true|false|1|0) *"), text.try_cast("boolean")
    )


def decode_base64(text: Column | str) -> Column:
    """Decode standard padded base64 to a string; null on invalid base64 or invalid UTF-8."""
    is_valid_base64 = matches(text, r"[A-Za-z0-9+/]*={0,2}") & (
        F.octet_length(text) % 4 == 0
    )
    return F.when(
        is_valid_base64,
        F.try_validate_utf8(F.try_to_binary(text, F.lit("base64")).cast("string")),
    )


def truncate_text(text: Column | str, limit: int) -> Column:
    """Truncate the string to ``limit`` code points, including a trailing "..." if it was shortened."""
    truncated = F.concat(F.substring(text, 1, limit - len(ELLIPSIS)), F.lit(ELLIPSIS))
    return F.coalesce(F.when(F.length(text) > limit, truncated), text)


def safe_name(name: Column | str) -> Column:
    """Sanitize a column name for log stores: ASCII letters, digits and underscores, starting with a letter."""
    sanitized = F.regexp_replace(name, "[^A-Za-z0-9_]", "_")
    return F.when(
        is_non_empty(name), F.regexp_replace(sanitized, r"\A(?![A-Za-z])", "Col_")
    ).otherwise("Unknown")

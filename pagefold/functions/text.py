"""Derive IDs, search terms and numbers from plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    sha2,
    substring_index,
    trim,
    when,
)

_DECIMAL = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def sha256_id(value: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of a UTF-8 string or binary value, or null for null input."""
    return sha2(value, 256)


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric search terms, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Return null for anything else, including ``NaN`` and ``1d``."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def media_type(content_type: Column | str) -> Column:
    """Return the lowercase content type without its parameters."""
    return lower(trim(substring_index(content_type, ";", 1)))

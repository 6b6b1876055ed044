"""Tokenisation and number parsing for raw text. Whitespace always means ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?[0-9]++"
DECIMAL_PATTERN = rf"{INTEGER}(?:\.[0-9]++)?"

# At least four decimal places, as is usual in the catalogues, plus enough for the smallest double.
DECIMAL_FORMAT = "0.0000" + "#" * 336


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` would leave tabs."""
    return F.regexp_extract(text, r"(?s)\A\s*+(.*\S)?", 1)


def tokens(line: Column) -> Column:
    """Split a line into whitespace-delimited tokens."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def after_first_token(line: Column) -> Column:
    """Return the stripped text after the first token, or an empty string if there is none."""
    return F.regexp_extract(line, r"(?s)\A\s*+\S++\s++(.*\S)", 1)


def spaced_fields(line: Column) -> Column:
    """Split a line on double spaces and strip each field. Unlike tokens, fields may be empty."""
    return F.transform(F.split(line, "  "), strip)


def integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; return null for anything else."""
    return F.when(text.rlike(rf"\A{INTEGER}\z"), text.try_cast("int"))


def plain_decimal(text: Column) -> Column:
    """Parse a decimal with no exponent as a double; anything else, including ``NaN``, is null."""
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def is_missing(field: Column) -> Column:
    """Return whether a field is null or empty."""
    return field.isNull() | (field == "")


def blank_as_zero(field: Column) -> Column:
    """Parse a field with :func:`plain_decimal`, treating null or empty values as 0."""
    return F.when(is_missing(field), 0.0).otherwise(plain_decimal(field))


def decimal_text(number: Column) -> Column:
    """Format a number to round-trip through :func:`plain_decimal`. A cast would give ``1.0E-4``."""
    return F.call_function("format_number", number, F.lit(DECIMAL_FORMAT))

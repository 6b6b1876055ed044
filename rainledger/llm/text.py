"""Column expressions for tokenizing text and parsing URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more characters other than ASCII whitespace.
TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Captures the host and path after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII input uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def url_host(url: Column | str) -> Column:
    """Extract the host with A-Z lower-cased; empty for null or a URL without ``://``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path without query or fragment; empty for null or a URL without ``://``."""
    return F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 2)

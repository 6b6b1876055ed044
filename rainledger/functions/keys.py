"""Keys derived from a station id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def country_code(station: Column) -> Column:
    """The country code with which every station id begins."""
    return F.substring(station, 1, 2)


def hash_station_year(station: Column, year: Column, seed: int = 0) -> Column:
    """A repeatable, evenly spread number below ``DRAW_RANGE`` for a station-year.

    It is the first eight hex digits of the MD5 of ``seed|station|year``. Unlike ``rand``, it does
    not depend on partitioning or task retries, and any other tool can reproduce it.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), station, year.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")

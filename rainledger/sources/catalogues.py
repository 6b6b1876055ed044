"""Parse and format the station and country catalogue text files.

Each parser takes a DataFrame with ``line_id`` and ``line`` columns, in the raw or normalised
format. Duplicate lines and duplicate ids are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions import geo, text

STATION_ENTRY_PATTERN = (
    rf"\A\s*+(\S++)\s++({text.DECIMAL_PATTERN})\s++({text.DECIMAL_PATTERN})(?!\S)"
)

# Normalised format: three spaces between fields, and a trailing space after a station's longitude.
FIELD_SEPARATOR = "   "
STATION_LINE_END = " "


def station_entries(lines: DataFrame) -> DataFrame:
    """Parse lines whose first three tokens are an id and two in-range plain decimal coordinates."""
    parsed = _parse_stations(lines).filter("is_entry")
    return parsed.drop("line", "is_entry")


def get_rejected_station_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines that are not valid station entries."""
    parsed = _parse_stations(lines.filter(~text.is_blank(F.col("line"))))
    return parsed.filter(~F.col("is_entry")).select(*lines.columns)


def parse_stations_lenient(lines: DataFrame) -> DataFrame:
    """Parse normalised station lines, filling blank coordinates with 0 and setting ``defaulted``.

    Ranges are not validated, and coordinates that are not plain decimals become null.
    """
    fields = text.spaced_fields(F.col("line"))
    station, latitude, longitude = (F.get("fields", index) for index in range(3))
    return (
        lines.withColumn("fields", fields)
        .filter(station != "")
        .select(
            "line_id",
            station.alias("station"),
            text.blank_as_zero(latitude).alias("latitude"),
            text.blank_as_zero(longitude).alias("longitude"),
            (text.is_missing(latitude) | text.is_missing(longitude)).alias("defaulted"),
        )
    )


def format_station_lines(stations: DataFrame) -> DataFrame:
    """Format each station entry as a normalised ``line``, keeping its ``line_id``."""
    latitude, longitude = (
        text.decimal_text(F.col(name)) for name in ("latitude", "longitude")
    )
    fields = F.concat_ws(FIELD_SEPARATOR, "station", latitude, longitude)
    return stations.select(
        "line_id", F.concat(fields, F.lit(STATION_LINE_END)).alias("line")
    )


def parse_country_entries(lines: DataFrame) -> DataFrame:
    """Parse lines of two or more tokens into ``code``, full ``country`` name and ``first_token``."""
    tokens = text.tokens(F.col("line"))
    return lines.filter(F.size(tokens) >= 2).select(
        F.get(tokens, 0).alias("code"),
        text.after_first_token(F.col("line")).alias("country"),
        F.get(tokens, 1).alias("first_token"),
    )


def get_rejected_country_lines(lines: DataFrame) -> DataFrame:
    """Return lines that have a country code but no name."""
    return lines.filter(F.size(text.tokens(F.col("line"))) == 1)


def format_country_lines(countries: DataFrame) -> DataFrame:
    """Format each country entry as a normalised ``line``."""
    return countries.select(
        F.concat_ws(FIELD_SEPARATOR, "code", "country").alias("line")
    )


def _parse_stations(lines: DataFrame) -> DataFrame:
    station, latitude, longitude = (
        F.regexp_extract("line", STATION_ENTRY_PATTERN, group) for group in (1, 2, 3)
    )
    fields = F.struct(
        station.alias("station"),
        latitude.try_cast("double").alias("latitude"),
        longitude.try_cast("double").alias("longitude"),
    )
    # The generator blocks predicate pushdown, which would re-parse the line per filtered field.
    parsed = lines.select("*", F.inline(F.array(fields)))
    return parsed.withColumn(
        "is_entry", geo.is_valid_position(F.col("latitude"), F.col("longitude"))
    )

"""Parsing and validation of daily reports from headerless CSV, shared by all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.functions import dates, text
from rainledger.sources.lines import read_lines
from rainledger.sources.schemas import OBSERVATION_FIELDS

REJECT_REASONS = ("blank", "no_key", "bad_date", "bad_value")
REPORTS = "observations"
QUARANTINE = "quarantine"


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read daily reports from CSV files, dropping invalid lines."""
    return select_valid_reports(validate_lines(read_lines(spark, path)))


def select_valid_reports(validated_lines: DataFrame) -> DataFrame:
    """Select the eight typed fields of the lines that passed validation."""
    return validated_lines.filter(F.col("reason").isNull()).select(*OBSERVATION_FIELDS)


def select_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Select ``file_name``, ``line`` and ``reason`` for the lines that failed validation."""
    return validated_lines.filter(F.col("reason").isNotNull()).select(
        "file_name", "line", "reason"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``line`` against the eight-column schema, in batch or streaming mode.

    Adds the typed fields, ``is_regular`` (exactly eight fields) and ``reason``: the first of
    ``REJECT_REASONS`` that applies, or null if the line is valid. Lines are split at every comma,
    without quoting or trimming. Empty and missing fields are null, and extra fields are ignored.
    """
    num_fields = len(OBSERVATION_FIELDS)
    # explode() stops the optimiser from inlining the split once per field in downstream filters.
    split_lines = lines.withColumn(
        "fields", F.explode(F.array(F.split("line", ",", num_fields + 1)))
    )
    raw_fields = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(OBSERVATION_FIELDS)
    }
    typed_fields = {
        name: text.integer(raw_fields[name]) if data_type == "int" else raw_fields[name]
        for name, data_type in OBSERVATION_FIELDS.items()
    }
    is_key_missing = raw_fields["station"].isNull() | raw_fields["element"].isNull()
    reason = (
        F.when(
            is_key_missing,
            F.when(text.is_blank(F.col("line")), "blank").otherwise("no_key"),
        )
        .when(typed_fields["date"].isNull(), "bad_date")
        .when(
            raw_fields["value"].isNotNull() & typed_fields["value"].isNull(),
            "bad_value",
        )
    )
    validation_columns = {
        "is_regular": F.size("fields") == num_fields,
        "reason": reason,
    }
    return split_lines.withColumns(typed_fields | validation_columns).drop("fields")


def route_lines(validated_lines: DataFrame) -> DataFrame:
    """Tag each line with its output ``part``, so one pass writes both reports and quarantine.

    Rows routed to ``REPORTS`` have the typed fields and the year ``yy``; rows routed to
    ``QUARANTINE`` have the raw ``line`` and the reject ``reason`` instead.
    """
    is_valid = F.col("reason").isNull()
    report_columns = {name: F.col(name) for name in OBSERVATION_FIELDS}
    report_columns["yy"] = dates.year_of(F.col("date"))
    columns = {name: F.when(is_valid, value) for name, value in report_columns.items()}
    columns["line"] = F.when(~is_valid, F.col("line"))
    columns["part"] = F.when(is_valid, REPORTS).otherwise(QUARANTINE)
    return validated_lines.withColumns(columns).drop("is_regular")

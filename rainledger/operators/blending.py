"""Merge and reconcile daily precipitation from the archive and a second supplier's deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions import dates


def blend_sources(archive_months: DataFrame, delivered_months: DataFrame) -> DataFrame:
    """Return ``prcp``, its ``source`` and both input values per ``station`` and ``day`` with data.

    Archive values take precedence; delivered values only fill gaps. The sources are joined at
    monthly grain and then exploded to days.
    """
    archive, delivery = (
        months.select("station", "month", F.col("amounts").alias(name))
        for months, name in (
            (archive_months, "archive_prcp"),
            (delivered_months, "delivery_prcp"),
        )
    )
    amounts = {
        name: F.get(name, F.col("nth") - 1)
        for name in ("archive_prcp", "delivery_prcp")
    }
    month = F.col("month")
    return (
        archive.join(delivery, ["station", "month"], "full")
        .withColumn("nth", F.explode(F.sequence(F.lit(1), dates.days_in_month(month))))
        .withColumns(amounts)
        .select(
            "station",
            dates.date_from_month_index(month, F.col("nth")).alias("day"),
            F.coalesce(*amounts).alias("prcp"),
            F.nvl2("archive_prcp", F.lit("archive"), F.lit("delivery")).alias("source"),
            *amounts,
            dates.calendar_year(month).alias("yy"),
        )
        .filter(F.col("prcp").isNotNull())
    )


def find_conflicts(blended: DataFrame) -> DataFrame:
    """Return the days on which the two sources report different amounts."""
    return blended.filter(_abs_source_difference() > 0).drop("prcp", "source", "yy")


def summarise_agreement(blended: DataFrame) -> DataFrame:
    """Summarise source coverage, agreement and mean precipitation per station and year."""
    conditions = {
        "n_archive_only": F.col("delivery_prcp").isNull(),
        "n_filled": F.col("archive_prcp").isNull(),
        "n_confirmed": _abs_source_difference() == 0,
        "n_conflicts": _abs_source_difference() > 0,
    }
    return blended.groupBy("station", "yy").agg(
        *(
            F.count_if(condition).cast("int").alias(name)
            for name, condition in conditions.items()
        ),
        F.max(_abs_source_difference()).alias("max_difference"),
        F.avg("archive_prcp").alias("archive_prcp"),
        F.avg("prcp").alias("blended_prcp"),
    )


def _abs_source_difference() -> Column:
    return F.abs(F.col("archive_prcp") - F.col("delivery_prcp"))

"""Jobs that process the station catalogue and the country list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import stations
from rainledger.session import run_concurrently
from rainledger.sources import catalogues
from rainledger.sources.inputs import Inputs
from rainledger.sources.outputs import Outputs

STATIONS = "stations"
STATION_TABLE = f"{STATIONS}/table"
COUNTRIES = "countries"


def station_catalogue_export(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    files: int = 1,
    overwrite: bool = False,
) -> DataFrame:
    """Export the raw station catalogue as a Parquet table and normalised text.

    ``source`` is the catalogue text file or an input directory. The text preserves catalogue order
    and is written to ``files`` files (one by default). Returns the entries read back from it.
    """
    lines = Inputs.around(spark, source, "station_lines").catalogue_lines(
        "station_lines"
    )
    return export_stations(
        lines, Outputs(spark, output_dir, overwrite, [STATIONS]), files
    )


def country_catalogue_export(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Export a normalised country list with each country's full name and its first word.

    ``source`` is the country text file or an input directory. Returns the entries read back from
    the exported text.
    """
    lines = Inputs.around(spark, source, "country_lines").catalogue_lines(
        "country_lines"
    )
    return export_countries(lines, Outputs(spark, output_dir, overwrite, [COUNTRIES]))


def station_catalogue_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a supplement into the stored positions and return each station's change status.

    The first run initialises the table from the catalogue. Both inputs are deduplicated by keeping
    each station's last entry.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.keyed_table("positions")
    if not table.exists():
        table.replace(stations.positions(inputs.stations()))
    old_positions = table.read()

    lines = inputs.catalogue_lines("station_supplement_lines")
    outputs.set_aside(
        "rejected_supplement", catalogues.get_rejected_station_lines(lines)
    )
    supplement = stations.positions(catalogues.station_entries(lines))
    table.upsert(supplement)
    return table.read().join(
        stations.compare_positions(old_positions, supplement), "station"
    )


def station_lenient_read(spark: SparkSession, source: str) -> DataFrame:
    """Read normalised station text, defaulting blank coordinates to zero and flagging them.

    ``source`` is the text file, or an input directory from which the supplement is read.
    """
    input_name = "station_supplement_lines"
    return catalogues.parse_stations_lenient(
        Inputs.around(spark, source, input_name).catalogue_lines(input_name)
    )


def station_numeric_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each station a unique surrogate key, for tools that only support numeric labels.

    Returns one row per station id, with the coordinates of its last entry. The key is exactly
    representable as a double; ``operators.stations.resolve_station_keys`` maps it back to the
    station.
    """
    return stations.add_surrogate_keys(
        stations.positions(Inputs(spark, input_dir).stations())
    )


def export_stations(lines: DataFrame, outputs: Outputs, files: int = 1) -> DataFrame:
    """Write ``stations/table``, ``stations/text`` and ``stations/rejected``; read the text back."""
    table, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table(STATION_TABLE, catalogues.station_entries(lines)),
        lambda: outputs.table(
            f"{STATIONS}/rejected", catalogues.get_rejected_station_lines(lines)
        ),
    )
    exported_lines = outputs.text(
        f"{STATIONS}/text", catalogues.format_station_lines(table), files
    )
    return catalogues.station_entries(exported_lines)


def export_countries(lines: DataFrame, outputs: Outputs) -> DataFrame:
    """Write ``countries/text`` and ``countries/rejected``; read the text back."""
    outputs.table(f"{COUNTRIES}/rejected", catalogues.get_rejected_country_lines(lines))
    normalised = catalogues.format_country_lines(
        catalogues.parse_country_entries(lines)
    )
    return catalogues.parse_country_entries(
        outputs.text(f"{COUNTRIES}/text", normalised)
    )

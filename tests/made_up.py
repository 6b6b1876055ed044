"""Synthetic test data. All stations, countries, observations and malformed lines are fictional."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rainledger.sources.schemas import OBSERVATIONS_SCHEMA, TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
MAX_INT32 = 2**31 - 1
FEED_START = datetime(2012, 1, 1, tzinfo=timezone.utc)

RAW_OBSERVATIONS = """\
AA000000001,20000101,PRCP,10,,,S,0700
AA000000001,20000102,PRCP,15,,X,S,
AA000000001,20000102,TMAX,300,,,S,
AA000000001,20011231,PRCP,0,,,S,
AA000000002,20000615,PRCP,40,,,S,
AA000000002,20000616,PRCP,,,,S,
BB000000001,20000301,PRCP,7,,,S,
CC000000001,20000301,PRCP,9,,,S,
CC000000001,20010301,PRCP,,,,S,
ZZ000000001,20000301,PRCP,99,,,S,
"""
RAW_STATIONS = """\
AA000000001  10.5000  -20.2500   12.0    ALPHA FIELD
AA000000002  -5.0000   30.0000    3.0    BETA

BB000000001  45.0000  100.0000  250.0    GAMMA
ID LATITUDE LONGITUDE
\tCC000000001   0.0001    0.0000    1.0    DELTA
DD000000001  80.0000 -170.0000    9.0    NEVER OBSERVED
"""
RAW_COUNTRIES = """\
AA United Alpha
BB United Beta
CC Gamma, The "Free"
DD Delta
EE
"""

# Stations with 12 years of data: a cluster, a co-located pair, both sides of the antimeridian, and a pole.
LONG_RECORD_STATIONS = {
    "AA01": (45.0, 10.0),
    "AA02": (45.1, 10.2),
    "AA03": (44.9, 9.9),
    "BB04": (45.2, 9.8),
    "BB05": (45.2, 9.8),
    "CC06": (-17.0, 179.9),
    "CC07": (-17.1, -179.8),
    "É€08": (89.9, 60.0),
    "É€09": (90.0, -120.0),
}
INCONSISTENT_ELEMENT_VALUES = {"PRCP": 0, "SNOW": 10, "TMIN": 70, "TMAX": 69}
SHORT_RECORD_STATIONS = ["aa01", "A", "", "𝔸B10", "ZZ11", "DD12", "EE13", "AA 14"]


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema, padding short rows with nulls."""
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist([dict(zip(names, row)) for row in rows], arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def observations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, OBSERVATIONS_SCHEMA, rows)


def write_tables(input_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table in the input directory."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows),
            table_dir / f"part-{index:03d}.parquet",
        )
    return str(input_dir)


def write_raw_files(raw_dir: Path) -> Path:
    contents_by_path = {
        "data/2000.csv": RAW_OBSERVATIONS,
        "station/stations": RAW_STATIONS,
        "station/countries": RAW_COUNTRIES,
    }
    for path, text in contents_by_path.items():
        (raw_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / path).write_text(text, encoding="utf-8")
    return raw_dir


def date_to_int(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def make_precipitation_rows(
    station: str, first_day: date, amounts: list[int | None]
) -> list[tuple]:
    """Build precipitation observations for consecutive days, skipping days whose amount is None."""
    return [
        (station, date_to_int(first_day + timedelta(offset)), "PRCP", amount)
        for offset, amount in enumerate(amounts)
        if amount is not None
    ]


def number_lines(lines: list[str]) -> list[tuple]:
    return list(enumerate(lines, 1))


def odd_world() -> dict[str, list[tuple]]:
    """Build small versions of all input tables, covering edge cases and data quality issues."""
    rng = random.Random(1)
    archive = _make_long_records(rng) + _make_edge_case_observations(rng)
    rng.shuffle(archive)
    return {
        "observations": archive,
        "observation_lines": _make_observation_lines(rng, archive),
        "observation_updates": _make_change_feed(rng, archive),
        "station_lines": _make_station_lines(),
        "station_supplement_lines": number_lines(
            [
                "AA01   45.00   10.0000 ",
                "AA02   1.0   2.0 ",
                "AA02   45.3   10.2 ",
                "NN20   0.00001   -0.5 ",
                "NN21   12.5 ",
                "NN22    7.0",
                "NN23   91.0   1e2   extra",
                "  NN24   1.0   1.0",
                "NN25\t  \t3.0  4.0",
                "NN26",
                "",
            ]
        ),
        "country_lines": number_lines(
            [
                "AA United  Alpha ",
                "AA United  Alpha ",
                "AA Alpha Isles",
                '\tBB\tUnited "Beta", The\\',
                "CC United  Alpha",
                "DD united  alpha",
                "EE #Empty Years ",
                "É€ Éland\x0b",
                "𝔸B null",
                "A Short",
                "aa Lower",
                "ZZ",
                " ",
            ]
        ),
        "saved_models": [
            (
                3,
                3.0,
                0.1,
                0.2,
                -0.3,
                0.4,
                1.0,
                90.0,
                1990.0,
                2050.0,
                -10.0,
                50.0,
                -100.0,
                100.0,
            ),
            (
                1,
                1.0,
                0.5,
                0.2,
                0.1,
                0.0,
                5.0,
                5.0,
                2000.0,
                2000.0,
                45.0,
                45.0,
                -180.0,
                180.0,
            ),
            (
                2,
                0.0,
                0.1,
                0.1,
                0.1,
                0.7,
                0.0,
                50.0,
                1950.0,
                2050.0,
                -90.0,
                90.0,
                -180.0,
                180.0,
            ),
        ],
        "forecast_requests": _make_requests(rng),
    }


def _make_long_records(rng: random.Random) -> list[tuple]:
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(4383)]
    rain_factors = {(day.year, day.month // 4): rng.choice([0.2, 1, 2]) for day in days}
    rows = []
    for station_index, station in enumerate([*LONG_RECORD_STATIONS, "AA15"]):
        for day in days:
            if rng.random() < 0.001 or (
                station_index == 2 and day.year == 2004 and day.month > 9
            ):
                continue
            rain_probability = 0.25 + 0.24 * math.cos(
                (day.month - 3 * station_index) * math.pi / 6
            )
            amount = int(
                rng.expovariate(1 / 120) * rain_factors[day.year, day.month // 4]
            )
            rows.append(
                (
                    station,
                    date_to_int(day),
                    "PRCP",
                    amount * (rng.random() < rain_probability),
                )
            )
            if station_index in (0, 7):
                base_temp = int(
                    150 - 50 * station_index - 120 * math.cos(day.month * math.pi / 6)
                )
                rows.append(
                    (station, date_to_int(day), "TMAX", base_temp + rng.randrange(90))
                )
                rows.append(
                    (station, date_to_int(day), "TMIN", base_temp - rng.randrange(90))
                )
    rows_to_copy = [
        row for row in rows if row[0] == "AA02" and row[1] // 100 in (200305, 200306)
    ]
    return rows + [
        (station, *row[1:]) for row in rows_to_copy for station in ("ZZ16", "ZZ17")
    ]


def _make_edge_case_observations(rng: random.Random) -> list[tuple]:
    dates = [
        20000229,
        20010229,
        20020431,
        20030100,
        20031301,
        20050505,
        20111231,
        19000229,
    ]
    dates += [16991231, 17000101, 29991231, 30000101, 0, -1, -20000101, MAX_INT32]
    random_rows = [
        (
            rng.choice([*SHORT_RECORD_STATIONS, "AA01", "CC06"]),
            rng.choice(dates),
            rng.choice(
                ["PRCP", "PRCP", "PRCP", "prcp", "PRCP ", "SNOW", "TMAX", "TMIN", ""]
            ),
            rng.choice([None, -9999, -5, 0, 12, 13, 700]),
            rng.choice([None, "T"]),
            rng.choice([None, None, "X", ""]),
            rng.choice([None, "S"]),
            rng.choice([None, "0700"]),
        )
        for _ in range(1500)
    ]
    return [
        *(row for row in random_rows if row[0] != "EE13"),
        ("EE13", 20020202, "PRCP", None),
        *[("AA03", 20060606, "PRCP", amount % 700) for amount in range(3000)],
        *make_precipitation_rows(
            "DD12", date(2001, 12, 28), [25] * 7 + [None] + [25] * 4 + [0] * 20
        ),
        *make_precipitation_rows("DD12", date(2007, 11, 1), [30, None, None, 8] * 50),
        *make_precipitation_rows("ZZ18", date(2005, 1, 28), [MAX_INT32] * 100),
        *(
            ("ZZ19", 20080229, *measurement)
            for measurement in INCONSISTENT_ELEMENT_VALUES.items()
        ),
        ("ZZ18", 20050101, "TMIN", -MAX_INT32 - 1),
    ]


def _make_observation_lines(rng: random.Random, archive: list[tuple]) -> list[tuple]:
    archive_lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in archive[:900]
    ]
    edge_case_lines = [
        "",
        " \t",
        "ID,DATE,ELEMENT,VALUE",
        "AA01;20000101;PRCP;1",
        "AA01,2000-01-01,PRCP,1",
        "AA01,,PRCP,1",
        "AA01,20000101",
        "AA01,20000101,PRCP,1\rAA01,20000102,PRCP,2",
        " ,20000101, ,",
        "AA01,+20000101,PRCP,+007,,,S,0700",
        "AA01,20000101,PRCP,-0,,,S,0700,surplus,fields",
        '"AA01,20000101,PRCP,3,",,S,0700',
        *(
            f"AA01,20000101,PRCP,{bad}"
            for bad in ["T", "12.5", " 12", "12 ", "١٢", "+", 2**31]
        ),
        "x," * 30_000,
    ]
    lines = archive_lines + archive_lines[:40] + edge_case_lines * 2
    return [
        (line_id, f"{rng.randrange(3)}.csv", line)
        for line_id, line in number_lines(lines)
    ]


def _make_change_feed(rng: random.Random, archive: list[tuple]) -> list[tuple]:
    new_keys = [
        (station, date_to_int(date(2011, 12, 25) + timedelta(offset)), "PRCP")
        for station in ("AA01", "CC06", "NN20")
        for offset in range(40)
    ]
    keys = new_keys + [row[:3] for row in archive[:60]] + [("AA01", 20120230, "PRCP")]
    changes = [
        (
            update_id,
            FEED_START + timedelta(hours=rng.randrange(0, 900, 23)),
            rng.choice(["insert"] * 8 + ["update"] * 4 + ["delete", "DELETE", "merge"]),
            *rng.choice(keys),
            rng.choice([0] * 12 + [9, 10, 5000, -1, None]),
            None,
            rng.choice([None] * 15 + ["X"]),
        )
        for update_id in range(600)
    ]
    changes += [
        (600, FEED_START, "delete", "EE13", 20020202, "PRCP"),
        (601, FEED_START - timedelta(seconds=1), "update", "AA03", 20060606, "PRCP", 1),
    ]
    changes += rng.sample(changes, 80)
    rng.shuffle(changes)
    return changes


def _make_station_lines() -> list[tuple]:
    return number_lines(
        [
            "AA01 44.0 11.0 an earlier position",
            *(
                f"{station}\t{pos[0]}  {pos[1]} 12.0 NAME"
                for station, pos in LONG_RECORD_STATIONS.items()
            ),
            "AA03 44.9 9.9",
            "  aa01 +45 -0.0",
            "A 0.00001 180",
            "𝔸B10 0.00001 -180",
            "DD12 -90 0",
            "EE13 -89.95 77",
            "FF19 45.05 10.05 never observed",
            "ID LATITUDE LONGITUDE",
            "",
            *(
                f"AA02 {lat} 10"
                for lat in ["NaN", "90.1", "45,1", "1e1", ".5", "5.", "٤٥"]
            ),
            "AA02 45.1",
        ]
    )


def _make_requests(rng: random.Random) -> list[tuple]:
    positions = [
        *LONG_RECORD_STATIONS.values(),
        (46.0, 11.5),
        (-17.0, -180.0),
        (0.0, 0.0),
        (88.5, -100.0),
    ]
    positions += [
        (math.nan, 10.0),
        (45.0, 190.0),
        (None, 10.0),
        (45.0, None),
        (math.inf, 0.0),
    ]
    requests = [
        (
            request_id,
            FEED_START + timedelta(hours=request_id),
            rng.choice([3, 3, 2, 1, 99, None]),
            rng.choice([2000, 2004, 2005, 2011, 2080, None]),
            *rng.choice(positions),
        )
        for request_id in range(200)
    ]
    return requests + rng.sample(requests, 30)

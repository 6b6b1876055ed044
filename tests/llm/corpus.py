"""Small test corpora. All words, names, numbers and addresses in them are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainledger.sources.frames import create_local_dataframe

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "ka": "ka ki ko ta to mi mo na no shi ra".split(),
    "br": "brü sch ung ver eit lich pf ach enz".split(),
    "ou": "eau oux ment qué lle oi ço è ain".split(),
}
# Column names that the pipeline steps use internally.
CONFLICTING_COLUMNS = (
    "row doc digest words place hash count found spans terms score fingerprint size copy offset "
    "host path label body frame template part turns toxic family weight"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, schema, [dict(zip(columns, row)) for row in rows]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(seed: object, n_words: int, language: str = "ka") -> str:
    """Generate pseudo-words deterministically from the arguments."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, null ids, and a duplicate row and id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, generate_text("long", 60_000)),
        (9005, "x" * 200_000),
        (9006, "İstanbul 😀 ÀB c \x00 ß"),
        (None, generate_text("unnamed", 30)),
        (None, None),
        (9007, generate_text("twice", 30)),
        (9007, generate_text("twice", 30)),
        (9007, generate_text("same id", 30)),
    ]

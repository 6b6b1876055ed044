"""From raw documents to a training mix: identify, deduplicate, decontaminate, sanitise and mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. See each step's docstring for how it handles
nulls, empty texts and duplicate rows.

When run as ``corpus_pipeline.py <input> <output>``, the pipeline persists each stage's output and
skips stages that a previous run completed on the same input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.llm import decontamination, language, privacy, simhash
from rainledger.llm.queries import standard_mix
from rainledger.llm.stages import apply_stages, run_stages
from rainledger.llm.tables import read_table
from rainledger.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no clear majority language."""
    return language.filter_by_language(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and the words that disclose them, then recompute ``n_chars``."""
    return privacy.redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and assign the document order."""
    return standard_mix(docs).apply(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materialising each result in shared storage."""
    return apply_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the stages and print their row counts and paths. The last output is the mix."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where the stages keep their tables")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    for result in run_stages(spark, STAGES, args.input, args.output, ["benchmark"]):
        status = "reused" if result.reused else "built"
        print(
            f"{result.name}: {result.rows_in} -> {result.rows_out} rows, {status} in {result.path}"
        )


if __name__ == "__main__":
    main()

"""Queries that run each corpus step on a folder of tables with the production settings.

The results are reports: long lists are summarised as counts and digests, so that two runs can be
compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.llm import decontamination, language, mixing, privacy, simhash, toxicity
from rainledger.llm.identifiers import IDENTIFIER_KINDS
from rainledger.llm.main_text import extract_main_text
from rainledger.llm.tables import in_fold, read_table
from rainledger.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    held_out = in_fold(1, 3)
    documents = read_table(spark, corpus_dir, "documents")
    model = toxicity.train(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return toxicity.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, corpus_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "template_chars")


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Locate the personal identifiers in every document and the terms that could disclose them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return privacy.find_personal_data(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block every page using the URL rules, falling back to its host's path templates."""
    return classify_urls(read_table(spark, corpus_dir, "pages"), URL_RULES)


def standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a data mix 1.5 times the size of the corpus, using each source at most twice."""
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, MIX_BUDGET, MAX_REPEATS)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    return standard_mix(read_table(spark, corpus_dir, "documents")).usage()


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark contamination and a digest of the matching items."""
    contamination = decontamination.find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents by transitively linking SimHash fingerprints within Hamming distance 2."""
    clusters = simhash.find_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify every document's language, holding out a quarter of the documents for evaluation."""
    held_out = in_fold(2, 4)
    documents = read_table(spark, corpus_dir, "documents")
    predictions = language.identify(
        documents, language.train(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        F.size("mixture").alias("n_languages"),
    )

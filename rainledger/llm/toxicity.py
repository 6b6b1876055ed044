"""Scores texts for toxicity using fuzzy matches against a lexicon of abusive terms and their context.

Every word is looked up in the lexicon with a Levenshtein automaton. A hit is down-weighted inside
quotation marks or shortly after a reported-speech cue, and up-weighted near a second-person cue. A
text is scored by its highest-scoring sliding-window passage, so false positives do not accumulate
in long texts. That passage's summed hit weights feed a logistic regression fitted to the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm import batches, frames
from rainledger.llm.batches import Words
from rainledger.llm.lexicon import Lexicon, learn_lexicon
from rainledger.sources.storage import materialise

# Words that introduce reported speech or a mention, in English, German, French and Spanish.
REPORTED_SPEECH_CUES = (
    *(
        "said",
        "says",
        "wrote",
        "called",
        "quoted",
        "shouted",
        "word",
        "term",
        "slur",
        "insult",
    ),
    *("sagte", "schrieb", "nannte", "zitiert", "wort", "begriff"),
    *("dit", "écrit", "traité", "cité", "mot", "terme"),
    *("dijo", "escribió", "llamó", "citó", "palabra", "término"),
)
# Second-person words in the same languages. German "du" is omitted as it is also a French article.
SECOND_PERSON_CUES = (
    *("you", "your", "yours", "yourself"),
    *("bist", "dich", "dir", "dein", "deine"),
    *("tu", "toi", "vous", "votre"),
    *("tú", "eres", "usted", "ustedes"),
)
QUOTATION_PATTERN = re.compile(r'"[^"\n]*+"|“[^“”\n]*+”|„[^„“”\n]*+[“”]|«[^«»\n]*+»')
# Intercept and slope without labels: one insult is borderline; two, or one targeted insult, are toxic.
PRIOR_COEFFICIENTS = (-4.5, 6.0)
PRIOR_PRECISION = 0.5
EVIDENCE_SCHEMA = "evidence double, n_hits long, n_quoted long"


@dataclass(frozen=True)
class ContextRules:
    """Weight multipliers for quoted, reported and addressed hits, in that order of precedence.

    Cues apply within ``window`` words. Hits are summed over a sliding window of ``passage`` words.
    """

    window: int = 4
    passage: int = 600
    quoted: float = 0.15
    reported: float = 0.3
    addressed: float = 1.75
    reporting_words: tuple[str, ...] = REPORTED_SPEECH_CUES
    addressing_words: tuple[str, ...] = SECOND_PERSON_CUES


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the context rules, and the logistic intercept and slope on ``log(1 + evidence)``."""

    lexicon: Lexicon
    context: ContextRules = ContextRules()
    curve: tuple[float, float] = PRIOR_COEFFICIENTS


def train(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    context: ContextRules = ContextRules(),
    examples_per_class: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit the lexicon and the coefficients on the documents that ``labels`` marks ``toxic`` 0 or 1.

    Up to ``examples_per_class`` ids are sampled from each class by hash. Null ids and labels are
    ignored, and an id with conflicting labels is toxic. Exact duplicates and most near-duplicates
    count once. The model keeps the ``max_terms`` strongest terms, or only the ``known_terms`` if
    either class has no examples.
    """
    examples = materialise(
        _sample_training_examples(documents, labels, examples_per_class)
    )
    lexicon = learn_lexicon(examples, known_terms, max_terms)
    log_evidence = F.round(F.log1p(_compute_evidence(lexicon, context)["evidence"]), 2)
    bins = examples.select(log_evidence.alias("strength"), "toxic").groupBy("strength")
    histogram = bins.agg(F.count_if("toxic"), F.count("*")).collect()
    return ToxicityModel(
        lexicon,
        context,
        _fit_logistic_regression(np.reshape(sorted(histogram), (-1, 3))),
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, ``evidence``, ``n_hits`` and ``n_quoted``.

    ``n_quoted`` counts the hits that are quoted or reported. Null and empty texts have no hits, so
    they get the lowest score. Duplicate rows are preserved and get identical results.
    """
    intercept, slope = model.curve
    evidence = _compute_evidence(model.lexicon, model.context)
    probability = 1 / (1 + F.exp(-intercept - slope * F.log1p("found.evidence")))
    with_evidence = documents.select("doc_id", evidence.alias("found"))
    return with_evidence.select("doc_id", probability.alias("score"), "found.*")


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    toxic, clean = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for label in (True, False)
    )
    sample = frames.broadcast_if_small(toxic.union(clean), 2 * per_class)
    labelled = documents.select("doc_id", "text").join(sample, "doc_id")
    texts = labelled.select("toxic", batches.to_valid_utf8("text").alias("text"))
    minhash = batches.chunked_udf(_families, "long")("text")
    duplicate_groups = texts.withColumn("family", minhash).groupBy("family", "toxic")
    return duplicate_groups.agg(F.min("text").alias("text")).drop("family")


def _families(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over word trigrams, which near-duplicates usually share."""
    tokens = Words.of(texts.to_pylist())
    token_indices = np.arange(len(tokens.rows))
    trigram_hashes = tokens.hashes
    for offset in (1, 2):
        trigram_hashes = batches.mix_hash64(trigram_hashes) + tokens.neighbours(
            token_indices, offset
        )
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        minhashes, tokens.rows, batches.mix_hash64(trigram_hashes).view(np.int64)
    )
    return pa.array(minhashes)


def _compute_evidence(lexicon: Lexicon, context: ContextRules) -> Column:
    reporting_hashes = Words.of(context.reporting_words).hashes
    addressing_hashes = Words.of(context.addressing_words).hashes
    offsets_before = range(-context.window, 0)
    offsets_around = range(-context.window, context.window + 1)

    def score_hits(texts: pa.Array) -> pa.Array:
        tokens = Words.of(texts.to_pylist())
        weights = lexicon.weigh(tokens)
        hits = np.flatnonzero(weights)

        def has_cue(cues: np.ndarray, offsets: range) -> np.ndarray:
            neighbours = tokens.neighbours(hits[:, None], np.array(offsets, np.int64))
            return np.isin(neighbours, cues).any(axis=1)

        quoted = _is_quoted(tokens, hits)
        reported = has_cue(reporting_hashes, offsets_before)
        factor = np.select(
            [quoted, reported, has_cue(addressing_hashes, offsets_around)],
            [context.quoted, context.reported, context.addressed],
            default=1.0,
        )
        rows = tokens.rows[hits]
        return batches.struct_array(
            evidence=_max_passage_scores(
                tokens, hits, weights[hits] * factor, context.passage
            ),
            n_hits=np.bincount(rows, minlength=len(texts)),
            n_quoted=np.bincount(rows[quoted | reported], minlength=len(texts)),
        )

    return batches.chunked_udf(score_hits, EVIDENCE_SCHEMA)(
        batches.to_valid_utf8("text")
    )


def _max_passage_scores(
    tokens: Words, hits: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return each text's maximum sum of hit weights over a sliding window of ``length`` words."""
    rows = tokens.rows[hits]
    prefix_sums = np.cumsum(np.append(0.0, weights))
    ends = np.minimum(hits + length, np.cumsum(tokens.counts)[rows])
    max_scores = np.zeros(len(tokens.origins))
    np.maximum.at(
        max_scores, rows, prefix_sums[np.searchsorted(hits, ends)] - prefix_sums[:-1]
    )
    # Round off floating-point error in the prefix sums, which depends on the other texts in the chunk.
    return max_scores.round(6)


def _is_quoted(tokens: Words, hits: np.ndarray) -> np.ndarray:
    """Return whether each hit is inside a pair of quotation marks on the same line."""
    boundaries = [
        offset
        for match in QUOTATION_PATTERN.finditer(tokens.text)
        for offset in match.span()
    ]
    return np.searchsorted(boundaries, tokens.starts[hits], side="right") % 2 == 1


def _fit_logistic_regression(histogram: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope to (log evidence, toxic count, total count) rows with a Gaussian prior."""
    log_evidence, n_toxic, n_total = histogram.T
    design = np.column_stack([np.ones(len(log_evidence)), log_evidence])

    def loss(coeffs: np.ndarray) -> float:
        logit = design @ coeffs
        log_loss = n_total @ np.logaddexp(0, logit) - n_toxic @ logit
        return (
            log_loss + PRIOR_PRECISION * np.sum((coeffs - PRIOR_COEFFICIENTS) ** 2) / 2
        )

    coeffs, step = np.array(PRIOR_COEFFICIENTS), np.ones(2)
    while np.abs(step).max() > 1e-6:
        probability = np.exp(-np.logaddexp(0, -design @ coeffs))
        gradient = design.T @ (n_total * probability - n_toxic) + PRIOR_PRECISION * (
            coeffs - PRIOR_COEFFICIENTS
        )
        hessian = (design.T * n_total * probability * (1 - probability)) @ design
        step = np.linalg.solve(hessian + PRIOR_PRECISION * np.eye(2), gradient)
        while loss(coeffs - step) > loss(coeffs):
            step /= 2
        coeffs = coeffs - step
    return float(coeffs[0]), float(coeffs[1])

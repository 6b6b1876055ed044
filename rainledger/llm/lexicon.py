"""Learns a lexicon of abusive terms and their fuzzy-match confidence from labelled texts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm import batches
from rainledger.llm.batches import Words
from rainledger.llm.edit_automaton import MAX_TERM_LETTERS, Trie
from rainledger.sources.storage import materialise

# Prior odds that a word is abusive, and how much more likely such a word is in a toxic text.
PRIOR_ODDS = 1 / 2000
LIFT = 50.0
MIN_WEIGHT = 0.25
# Prior multiplier on a term's weight at edit distance 0, 1 and 2; refined by the training data.
PRIOR_MATCH_CONFIDENCE = (1.0, 0.9, 0.7)
CONTEXT_BITS = 63
WORD_COUNTS_SCHEMA = "word string, toxic long, clean long, contexts long"


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms, sorted by descending weight.

    ``weights`` is indexed by term and edit distance. ``innocent`` is an allowlist of hashes of
    benign words that would otherwise fuzzy-match a term.
    """

    terms: tuple[str, ...]
    trie: Trie
    weights: np.ndarray
    innocent: np.ndarray

    @classmethod
    def of(
        cls,
        weights: Mapping[str, float],
        innocent: Iterable[str] = (),
        match_confidence: Mapping[tuple[str, int], float] | None = None,
    ) -> Lexicon:
        """Build a lexicon from single words and their weights, where 1 means certainly abusive."""
        if not all(term.isalnum() and term == term.lower() for term in weights):
            raise ValueError("A term must be one word of lower-case letters and digits")
        terms = tuple(sorted(weights, key=lambda term: (-weights[term], term)))
        table = [
            weights[term] * (match_confidence or {}).get((term, edits), prior)
            for term in terms
            for edits, prior in enumerate(PRIOR_MATCH_CONFIDENCE)
        ]
        table = np.array(table, float).reshape(len(terms), len(PRIOR_MATCH_CONFIDENCE))
        return cls(terms, Trie.of(terms), table, Words.of(list(innocent)).hashes)

    def weigh(self, words: Words) -> np.ndarray:
        """Return the weight of every word, looking up each distinct word only once."""
        unique_idx, inverse_idx = batches.distinct(words.hashes)
        starts = words.starts[unique_idx]
        term_idx, edits = self.trie.nearest(
            words.letters, starts, words.ends[unique_idx] - starts
        )
        matches = np.flatnonzero(term_idx >= 0)
        matches = matches[~np.isin(words.hashes[unique_idx[matches]], self.innocent)]
        weights = np.zeros(len(unique_idx))
        weights[matches] = self.weights[term_idx[matches], edits[matches]]
        return weights[inverse_idx]


def learn_lexicon(
    examples: DataFrame, known_terms: Iterable[str], max_terms: int
) -> Lexicon:
    """Learn a lexicon from ``text`` and boolean ``toxic``, adding ``known_terms`` with weight 1.

    Keeps the top ``max_terms`` learned terms and allowlists up to ten times as many fuzzy matches.
    """
    partial_counts_df = examples.mapInArrow(_count_words, WORD_COUNTS_SCHEMA)
    counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.bit_count(F.bit_or("contexts")).alias("contexts"),
    )
    counts_df = materialise(counts_df)
    n_toxic, n_clean = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    weights = dict.fromkeys((term.lower() for term in known_terms), 1.0)
    if not n_toxic or not n_clean:
        return Lexicon.of(weights)

    weights = (
        _score_abusive_words(counts_df, n_toxic / (n_toxic + n_clean), max_terms)
        | weights
    )
    matches_df = materialise(_find_fuzzy_matches(counts_df, Lexicon.of(weights)))
    benign_df = matches_df.filter(F.col("clean") > 0).orderBy(F.desc("clean"), "word")
    allowlist = [row.word for row in benign_df.limit(10 * max_terms).collect()]
    return Lexicon.of(
        weights, allowlist, _estimate_match_confidence(matches_df, n_toxic / n_clean)
    )


def _count_words(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document counts, and a bitmask of its toxic contexts."""
    for chunk in batches.iter_text_chunks(parts):
        words = Words.of(chunk["text"].to_pylist())
        unique_idx, inverse_idx = batches.distinct(words.hashes)
        doc_word_idx, _ = batches.distinct(words.rows * len(unique_idx) + inverse_idx)
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[
            words.rows[doc_word_idx]
        ]
        toxic_idx = doc_word_idx[is_toxic]
        context = batches.mix_hash64(
            words.neighbours(toxic_idx, -1)
        ) + words.neighbours(toxic_idx, 1)
        context_masks = np.zeros(len(unique_idx), np.int64)
        np.bitwise_or.at(
            context_masks,
            inverse_idx[toxic_idx],
            1 << (context % CONTEXT_BITS).view(np.int64),
        )
        yield pa.record_batch(
            {
                "word": pa.array(words.spelled(unique_idx), pa.string()),
                "toxic": np.bincount(inverse_idx[toxic_idx], minlength=len(unique_idx)),
                "clean": np.bincount(
                    inverse_idx[doc_word_idx[~is_toxic]], minlength=len(unique_idx)
                ),
                "contexts": context_masks,
            }
        )


def _score_abusive_words(
    counts_df: DataFrame, toxic_share: float, max_terms: int
) -> dict[str, float]:
    """Return the top-scoring words with their posterior probability of being abusive.

    A word that always has the same neighbours comes from a duplicated passage, so its toxic count
    is capped at its number of distinct contexts, estimated from the bitmask by linear counting.
    """
    unset_ratio = 1 - F.col("contexts") / CONTEXT_BITS
    capped_count = F.least(
        "toxic", F.when(unset_ratio > 0, -CONTEXT_BITS * F.log(unset_ratio))
    )
    log_norm = -math.log(LIFT * toxic_share + 1 - toxic_share)
    loglik_ratio = (
        capped_count * (math.log(LIFT) + log_norm) + F.col("clean") * log_norm
    )
    scored_df = counts_df.select(
        "word", (loglik_ratio + math.log(PRIOR_ODDS)).alias("log_odds")
    )
    weight = 1 / (1 + F.exp(-F.col("log_odds")))
    candidates_df = scored_df.filter(
        (weight >= MIN_WEIGHT) & (F.length("word") <= MAX_TERM_LETTERS)
    )
    top_terms_df = candidates_df.orderBy(F.desc("log_odds"), "word").limit(max_terms)
    return dict(top_terms_df.select("word", weight).collect())


def _find_fuzzy_matches(counts_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return words that match a term inexactly, with that ``term`` and the number of ``edits``."""
    trie = lexicon.trie
    terms = pa.array(lexicon.terms, pa.string())

    def find_nearest_terms(words: pa.Array) -> pa.Array:
        word_list = words.to_pylist()
        lengths = np.array([len(word) for word in word_list], np.int64)
        letters = batches.code_points("".join(word_list))
        term_idx, edits = trie.nearest(
            letters, batches.lengths_to_offsets(lengths)[:-1], lengths
        )
        return batches.struct_array(
            term=terms.take(pa.array(term_idx, mask=term_idx < 0)), edits=edits
        )

    match_udf = batches.chunked_udf(
        find_nearest_terms, "term string, edits long"
    ).asNondeterministic()
    matches_df = counts_df.withColumn("near", match_udf("word")).select(
        "word", "toxic", "clean", "near.*"
    )
    return matches_df.filter(F.col("term").isNotNull() & (F.col("edits") > 0))


def _estimate_match_confidence(
    matches_df: DataFrame, toxic_odds: float
) -> dict[tuple[str, int], float]:
    """Estimate the probability that an unseen fuzzy match is a misspelling of its term.

    Words seen exactly once are a proxy for unseen words. Benign words occur in toxic texts at the
    base rate, so only the excess is counted as misspelt abuse.
    """
    singletons_df = matches_df.filter(F.col("toxic") + F.col("clean") == 1)
    totals_df = singletons_df.groupBy("term", "edits").agg(
        F.sum("toxic"), F.sum("clean")
    )
    return {
        (term, edits): (
            max(0.0, n_toxic - n_clean * toxic_odds) + PRIOR_MATCH_CONFIDENCE[edits]
        )
        / (n_toxic + n_clean + 1)
        for term, edits, n_toxic, n_clean in totals_df.collect()
    }

"""Language identification for documents that may mix several languages.

A document is modelled as a bag of words, each drawn from one of its languages. A word's likelihood
in a language is computed from its character n-grams. Expectation-maximisation (EM) estimates the
mixture weights, and a language is selected only if it improves the log-likelihood by more than a
penalty (following Lui, Lau and Baldwin, TACL 2014).
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm import batches
from rainledger.llm.batches import Words

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
SMOOTHING = 0.01
# Floor on a word's relative likelihood, which limits the influence of names and loanwords.
WORD_FLOOR = 1e-3
TOLERANCE = 1e-3
RESULT_SCHEMA = (
    "language string, score double, n_words long, "
    "mixture array<struct<language: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, using 1 MB per language regardless of corpus size.

    ``table`` has one column per language, plus a final column that is 1 for n-grams unseen in
    training. Its last row is all zeros and is used for padding.
    """

    languages: tuple[str, ...]
    table: np.ndarray


@dataclass(frozen=True)
class LanguagePenalty:
    """Log-likelihood gain required to add another language to a document's mixture."""

    fixed: float = 8.0
    per_word: float = 0.05


def train(documents: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train an n-gram model on the ``text`` of rows with a non-null ``lang``.

    To bound the model size, raises ``ValueError`` for more than ``max_languages`` distinct labels.
    """
    labelled_df = documents.filter(F.col("lang").isNotNull())
    label_rows = (
        labelled_df.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(label_rows) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} different values"
        )
    languages = tuple(sorted(row.lang for row in label_rows))

    def count_ngrams(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * (NUM_BUCKETS + 1), np.int64)
        for chunk in batches.iter_text_chunks(record_batches):
            words = Words.of(chunk["text"].to_pylist(), str.isalpha)
            labels = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()[
                words.rows
            ]
            unique_idx, inverse_idx = batches.distinct(
                words.hashes + labels.astype(np.uint64)
            )
            ngrams, widths = _hash_ngrams(words, unique_idx)
            offsets = np.repeat(
                labels[unique_idx].astype(np.int64) * (NUM_BUCKETS + 1), widths
            )
            occurrences = np.repeat(np.bincount(inverse_idx), widths)
            for buckets in ngrams:
                np.add.at(counts, offsets + buckets, occurrences)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    texts_df = labelled_df.select("lang", batches.to_valid_utf8("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_ngrams, "cell long, n long")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), NUM_BUCKETS + 1), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return _model_from_counts(languages, counts[:, :NUM_BUCKETS])


def identify(
    documents: DataFrame,
    model: LanguageModel,
    penalty: LanguagePenalty = LanguagePenalty(),
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``score``, ``n_words`` and ``mixture`` for each row.

    ``mixture`` lists the selected languages by descending share of words, and ``language`` is the
    first of them. ``score`` is its share, reduced if an unselected language fits about as well or
    if the text contains n-grams unseen in training. The result is ``und`` with score 0 if the text
    has no letters or the model has no languages. Ties are broken by language in code point order.
    Duplicate rows are preserved and get identical results.
    """
    prediction = _make_language_udf(documents, model, penalty)(
        batches.to_valid_utf8("text")
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows with a ``score`` of at least ``min_score``, restricted to ``languages`` if given.

    Rows without letters are always dropped. ``min_score`` is ignored if the model has no languages.
    """
    # Mark as nondeterministic so Spark does not inline the UDF into the filter and run it twice.
    language_udf = _make_language_udf(
        documents, model, LanguagePenalty()
    ).asNondeterministic()
    scored_df = documents.select(
        F.struct("*").alias("row"),
        language_udf(batches.to_valid_utf8("text")).alias("found"),
    )
    condition = F.col("found.n_words") > 0
    if model.languages:
        condition &= F.col("found.score") >= min_score
    if languages is not None:
        condition &= F.col("found.language").isin(list(languages))
    return scored_df.filter(condition).select("row.*")


def _model_from_counts(languages: tuple[str, ...], counts: np.ndarray) -> LanguageModel:
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    table = np.zeros((NUM_BUCKETS + 1, len(languages) + 1), np.float32)
    table[:-1, :-1] = np.log((1 - SMOOTHING) * frequencies + SMOOTHING / NUM_BUCKETS).T
    table[:-1, -1] = ~counts.any(axis=0)
    return LanguageModel(languages, table)


def _make_language_udf(
    documents: DataFrame, model: LanguageModel, penalty: LanguagePenalty
):
    table_bc = documents.sparkSession.sparkContext.broadcast(model.table)
    labels = pa.array([*model.languages, UNDETERMINED])

    def identify_languages(texts: pa.Array) -> pa.Array:
        words = Words.of(texts.to_pylist(), str.isalpha)
        word_counts = words.counts
        scorable = (word_counts > 0) & (len(labels) > 1)
        shares = np.zeros((len(labels), len(texts)))
        score = np.zeros(len(texts))
        if scorable.any():
            shares[:-1, scorable], score[scorable] = _infer_mixtures(
                words, table_bc.value, penalty
            )
        language, row = np.nonzero(shares)
        order = np.lexsort((language, -shares[language, row], row))
        language, row = language[order], row[order]
        entries = batches.struct_array(
            language=labels.take(language), share=shares[language, row]
        )
        return batches.struct_array(
            language=labels.take(
                np.where(scorable, shares.argmax(axis=0), len(labels) - 1)
            ),
            score=score,
            n_words=word_counts,
            mixture=batches.list_array(row, len(texts), entries),
        )

    # Intermediate arrays have one row per language, so use smaller chunks for more languages.
    max_chunk_bytes = batches.CHUNK_BYTES // (1 + len(model.languages) // 8)
    return batches.chunked_udf(identify_languages, RESULT_SCHEMA, max_chunk_bytes)


def _hash_ngrams(
    words: Words, indices: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram hash bucket at every position for each n, and the positions per word.

    Each word is padded with a boundary on both sides. N-grams that extend past the padding map to
    ``NUM_BUCKETS``.
    """
    widths = words.ends[indices] - words.starts[indices] + 2
    positions = batches.concat_ranges(words.starts[indices] - 1, widths)
    letters = words.letters[positions].astype(np.uint64)
    remaining = np.repeat(words.ends[indices] + 1, widths) - positions
    ngrams = []
    rolling_hash = np.zeros(len(positions), np.uint64)
    for n in range(1, MAX_NGRAM_LENGTH + 1):
        rolling_hash = (
            rolling_hash + np.roll(letters, 1 - n) + np.uint64(1)
        ) * batches.MULTIPLIER
        buckets = (rolling_hash >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        ngrams.append(
            np.where(letters != 0 if n == 1 else remaining >= n, buckets, NUM_BUCKETS)
        )
    return ngrams, widths


def _infer_mixtures(
    words: Words, table: np.ndarray, penalty: LanguagePenalty
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shares, shaped (languages, texts), and scores of texts with at least one word."""
    unique_idx, inverse_idx = batches.distinct(words.hashes)
    ngrams, widths = _hash_ngrams(words, unique_idx)
    word_starts = batches.lengths_to_offsets(widths)[:-1]
    sums = np.add.reduceat(
        sum(table.take(buckets, axis=0) for buckets in ngrams), word_starts
    )
    ngram_counts = np.add.reduceat(
        sum(buckets < NUM_BUCKETS for buckets in ngrams), word_starts
    )
    unseen_ratio = sums[:, -1] / ngram_counts
    # N-grams of different lengths cover the same letters, so average their log-probabilities.
    log_probs = np.ascontiguousarray(sums[:, :-1].T, np.float64) / MAX_NGRAM_LENGTH
    likelihood = (np.exp(log_probs - log_probs.max(axis=0)) + WORD_FLOOR).take(
        inverse_idx, axis=1
    )

    word_counts = words.counts[words.counts > 0]
    text_starts = batches.lengths_to_offsets(word_counts)[:-1]
    mono_loglik = np.add.reduceat(np.log(likelihood), text_starts, axis=1)
    shares = _select_languages(likelihood, word_counts, mono_loglik, penalty)

    top_idx = shares.argmax(axis=0), np.arange(len(word_counts))
    unselected_odds = np.exp(
        np.minimum(mono_loglik - mono_loglik[top_idx], 0),
        where=shares == 0,
        out=np.zeros_like(mono_loglik),
    )
    coverage = 1 - np.add.reduceat(unseen_ratio[inverse_idx], text_starts) / word_counts
    return shares, np.clip(
        shares[top_idx] * coverage / (1 + unselected_odds.sum(axis=0)), 0, 1
    )


def _select_languages(
    likelihood: np.ndarray,
    word_counts: np.ndarray,
    mono_loglik: np.ndarray,
    penalty: LanguagePenalty,
) -> np.ndarray:
    """Greedily add languages by share in the full mixture, while the gain exceeds the penalty."""
    text_idx = np.arange(len(word_counts))
    full_shares, _ = fit_mixture_weights(
        likelihood, word_counts, np.full(mono_loglik.shape, 1 / len(mono_loglik))
    )
    ranking = np.argsort(-full_shares, axis=0, kind="stable")
    selected = np.zeros(mono_loglik.shape, bool)
    selected[ranking[0], text_idx] = True
    shares = selected.astype(float)
    best_loglik = mono_loglik[ranking[0], text_idx]

    active = np.ones(len(word_counts), bool)
    for candidate in ranking[1:]:
        if not active.any():
            break
        selected[candidate, text_idx] = True
        active_likelihood = likelihood.compress(np.repeat(active, word_counts), axis=1)
        trial_shares, loglik = fit_mixture_weights(
            active_likelihood, word_counts[active], (full_shares * selected)[:, active]
        )
        accepted = (
            loglik - best_loglik[active]
            > penalty.fixed + penalty.per_word * word_counts[active]
        )
        active[np.flatnonzero(active)[~accepted]] = False
        shares[:, active], best_loglik[active] = (
            trial_shares[:, accepted],
            loglik[accepted],
        )
    return shares


def fit_mixture_weights(
    likelihood: np.ndarray, word_counts: np.ndarray, initial_shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of texts and return their language shares and log-likelihoods.

    ``likelihood`` has shape (languages, words), with ``word_counts`` words per text. Languages that
    are zero in ``initial_shares`` stay excluded. Convergence is checked per text, so results do not
    depend on batching.
    """
    shares = initial_shares / initial_shares.sum(axis=0)
    active = np.arange(len(word_counts))
    active_likelihood = likelihood
    while len(active):
        counts = word_counts[active]
        joint = np.repeat(shares[:, active], counts, axis=1) * active_likelihood
        joint /= joint.sum(axis=0)
        updated = (
            np.add.reduceat(joint, batches.lengths_to_offsets(counts)[:-1], axis=1)
            / counts
        )
        unconverged = np.abs(updated - shares[:, active]).max(axis=0) > TOLERANCE
        shares[:, active] = updated
        if not unconverged.all():
            active = active[unconverged]
            active_likelihood = active_likelihood.compress(
                np.repeat(unconverged, counts), axis=1
            )
    marginal = (np.repeat(shares, word_counts, axis=1) * likelihood).sum(axis=0)
    return shares, np.add.reduceat(
        np.log(marginal), batches.lengths_to_offsets(word_counts)[:-1]
    )

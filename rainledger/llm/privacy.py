"""Redacts personal data (PII) and the terms that could be used to re-identify it.

Every e-mail address, IP address, card number, phone number and listed name is a protected entity.
Its information content is ``IC(e) = -log P(e)``, of which a term discloses ``PMI(e, w) = log P(e | w)
/ P(e)``, with both probabilities estimated over the whole corpus. A term that discloses nearly all
of it is as identifying as the entity itself (Sánchez and Batet, JASIST 2016), and is generalised or
removed in the documents that mention the entity.

Duplicate texts count once. Documents without an entity are never changed, and their texts are
shuffled only if the set of duplicated text hashes is too large to broadcast. Terms that never
co-occur with an entity, or are too frequent to disclose one, are filtered out before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm import batches, frames
from rainledger.llm.batches import Words
from rainledger.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    sort_by_start,
    find_identifiers,
)
from rainledger.operators import sieve
from rainledger.operators.lookups import lookup_join
from rainledger.sources.storage import materialise

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
CONTENTS_SCHEMA = "entities array<string>, terms array<long>"
CONTENTS_ARROW_TYPE = pa.struct(
    {"entities": pa.list_(pa.string()), "terms": pa.list_(pa.int64())}
)
# Loosens the pruning bound so that rounding never drops a term the exact test would flag as risky.
ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for detecting and redacting personal data.

    A term is risky if it discloses at least the fraction ``disclosure`` of an entity's information.
    It co-occurs with an entity if both are in the same document. Every such pair is evaluated,
    however rare: ``P(e | w)`` is smoothed towards ``P(e)`` as if the term appeared in ``smoothing``
    extra random documents. ``names`` are protected in addition to the built-in kinds. Risky terms
    are replaced with a class placeholder, such as ``[NAME]``, or removed.
    """

    disclosure: float = 0.9
    smoothing: float = 0.1
    names: tuple[str, ...] = ()
    generalise: bool = True


class _AnnotatedText(NamedTuple):
    """A text with its entity spans and the offsets and hashes of the tokens outside them."""

    text: str
    spans: list[Span]
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def find_personal_data(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``spans`` of ``kind``, ``start`` and ``end``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by kind: email,
    ip, card, phone, name, and term for a risky word. Spans of different kinds may overlap. Null and
    empty texts have no spans. Duplicate rows are preserved and get identical results.
    """
    clean, annotated = _annotate_documents(documents.select("doc_id", "text"), policy)
    return clean.union(annotated).select("row.doc_id", "spans")


def redact_personal_data(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return every row with the spans in its ``text`` replaced by placeholders such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. A null text stays null.
    """

    def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), _to_span_lists(spans))
        return pa.array(
            [
                _redact_spans(text, row_spans, policy.generalise)
                for text, row_spans in rows
            ],
            pa.string(),
        )

    clean, annotated = _annotate_documents(documents, policy)
    masked_text = batches.chunked_udf(mask_spans, "string")(
        batches.to_valid_utf8("row.text"), "spans"
    )
    redacted = annotated.withColumn("row", F.col("row").withField("text", masked_text))
    return clean.union(redacted).select("row.*")


def _annotate_documents(
    documents: DataFrame, policy: RedactionPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the documents without and with entities, each as a ``row`` struct plus its ``spans``."""
    scanned = documents.select(
        F.struct("*").alias("row"),
        frames.document_key(documents).alias("doc"),
        _find_entity_spans(policy.names).alias("spans"),
    )
    entity_docs = materialise(scanned.filter(F.size("spans") > 0))
    risky_terms = materialise(_find_risky_terms(documents, entity_docs, policy))

    add_terms = batches.chunked_udf(_add_term_spans, SPANS_SCHEMA)
    text_if_risky = batches.to_valid_utf8(
        F.when(F.col("terms").isNotNull(), F.col("row.text"))
    )
    annotated = entity_docs.join(risky_terms, "doc", "left").select(
        "row", add_terms(text_if_risky, "spans", "terms").alias("spans")
    )
    # Materialise so that a downstream Python step does not need a second worker in the same task.
    return scanned.filter(F.size("spans") == 0).drop("doc"), materialise(annotated)


def _find_entity_spans(names: Sequence[str]) -> Column:
    alternation = "|".join(
        re.escape(name) for name in sorted(names, key=len, reverse=True) if name
    )
    name_regex = (
        re.compile(rf"(?<!\w)(?:{alternation})(?!\w)", re.IGNORECASE)
        if alternation
        else None
    )

    def find_spans(text: str) -> list[Span]:
        name_spans = (
            [Span("name", *match.span()) for match in name_regex.finditer(text)]
            if name_regex
            else []
        )
        return sort_by_start(find_identifiers(text) + name_spans)

    def find_entities(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text) if text else [] for text in texts.to_pylist()],
            SPANS_ARROW_TYPE,
        )

    candidate_text = (
        F.col("text")
        if name_regex
        else F.when(F.col("text").rlike(PREFILTER_PATTERN), F.col("text"))
    )
    # Mark the UDF nondeterministic so that Spark does not inline it into a filter and run it twice.
    entities_udf = batches.chunked_udf(find_entities, SPANS_SCHEMA).asNondeterministic()
    return entities_udf(batches.to_valid_utf8(candidate_text))


def _find_risky_terms(
    documents: DataFrame, entity_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return, per ``doc``, the hashed ``terms`` that are a disclosure risk for one of its entities."""
    digest_counts = materialise(
        documents.groupBy(F.xxhash64("text").alias("digest")).count()
    )
    n_texts = digest_counts.count()
    contents = materialise(_extract_entities_and_terms(entity_docs))
    mentions = materialise(_entity_mentions(contents))
    candidates = materialise(_find_candidate_terms(contents, mentions, n_texts, policy))
    frequencies = _document_frequencies(documents, digest_counts, candidates).join(
        candidates, "term"
    )
    rare_terms = materialise(
        frequencies.filter(F.col("with_term") <= F.col("limit")).drop("limit")
    )
    terms = contents.select("digest", F.explode("terms").alias("term"))
    terms, _ = sieve.split(terms, rare_terms, "term")
    terms = lookup_join(materialise(terms), rare_terms, "term")

    # A pair's co-occurrence count is bounded by the smaller of its two document frequencies. Pairs
    # that would not be risky even at that bound are pruned before counting.
    max_cooccurrences = F.least("with_entity", "with_term")
    cooccurrences = terms.join(mentions, "digest")
    cooccurrences = materialise(
        cooccurrences.filter(_is_disclosure_risk(max_cooccurrences, n_texts, policy))
    )
    pair_counts = cooccurrences.groupBy(
        "entity", "term", "with_entity", "with_term"
    ).count()
    risky_pairs = pair_counts.filter(
        _is_disclosure_risk(F.col("count"), n_texts, policy)
    )
    matches = lookup_join(
        cooccurrences,
        materialise(risky_pairs.select("entity", "term")),
        ["entity", "term"],
    )
    terms_by_digest = materialise(
        matches.groupBy("digest").agg(F.collect_set("term").alias("terms"))
    )
    doc_keys = entity_docs.select("doc", "doc.digest").distinct()
    return lookup_join(doc_keys, terms_by_digest, "digest").drop("digest")


def _is_disclosure_risk(
    joint_count: Column, n_texts: int, policy: RedactionPolicy
) -> Column:
    """Return whether a term's smoothed PMI with an entity reaches the disclosure threshold."""
    prior = F.col("with_entity") / n_texts
    posterior = (joint_count + policy.smoothing * prior) / (
        F.col("with_term") + policy.smoothing
    )
    information = -F.log(prior)
    return (information > 0) & (
        information + F.log(posterior) >= policy.disclosure * information
    )


def _find_candidate_terms(
    contents: DataFrame, mentions: DataFrame, n_texts: int, policy: RedactionPolicy
) -> DataFrame:
    """Return each ``term`` that may be risky if its document frequency is at most ``limit``.

    The limit is :func:`_is_disclosure_risk` solved for ``with_term``, assuming the term appears in
    every text that mentions its most frequent co-occurring entity. Terms that already exceed the
    limit within ``contents`` are dropped.
    """
    prior = F.max("with_entity") / n_texts
    smoothed = (n_texts + policy.smoothing) * prior**policy.disclosure
    limit = F.floor(smoothed * ROUNDING_MARGIN - policy.smoothing)
    limits = mentions.groupBy("digest").agg(limit.alias("limit"))
    return (
        contents.join(materialise(limits), "digest")
        .select(F.explode("terms").alias("term"), "limit")
        .groupBy("term")
        .agg(F.count("*").alias("at_least"), F.max("limit").alias("limit"))
        .filter(F.col("at_least") <= F.col("limit"))
        .drop("at_least")
    )


def _extract_entities_and_terms(entity_docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its ``digest`` and unique ``entities`` and ``terms``."""

    def extract_contents(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [
            (
                sorted({_normalise_entity(doc.text, span) for span in doc.spans}),
                np.unique(doc.hashes),
            )
            for doc in _iter_annotated_texts(texts, spans)
        ]
        return pa.array(rows, CONTENTS_ARROW_TYPE)

    contents = batches.chunked_udf(extract_contents, CONTENTS_SCHEMA)(
        batches.to_valid_utf8("text"), "spans"
    )
    keyed = entity_docs.select("doc.digest", "row.text", "spans")
    duplicate_digests = keyed.groupBy("digest").count().filter(F.col("count") > 1)
    duplicated, unique = (
        subset.select("digest", contents.alias("found")).select("digest", "found.*")
        for subset in sieve.split(keyed, duplicate_digests, "digest")
    )
    return duplicated.distinct().union(unique)


def _entity_mentions(contents: DataFrame) -> DataFrame:
    """Return one row per ``digest`` and ``entity``, with the document frequency ``with_entity``.

    Entities that occur in exactly the same texts are disclosed by the same terms. Each is therefore
    keyed by a hash of its texts, so that a list of one-off addresses is evaluated only once.
    """
    mentions = contents.select("digest", F.explode("entities").alias("written"))
    entities = mentions.groupBy("written").agg(
        F.bit_xor("digest").alias("entity"), F.count("*").alias("with_entity")
    )
    return (
        lookup_join(mentions, materialise(entities), "written")
        .drop("written")
        .distinct()
    )


def _document_frequencies(
    documents: DataFrame, digest_counts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count the distinct texts containing each candidate ``term``; other terms may also be returned.

    ``digest_counts`` holds each ``digest`` and its row ``count``.
    """

    def count_terms(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_text_chunks(record_batches):
            tokens = Words.of(chunk["text"].to_pylist())
            unique_indices, term_ids = batches.distinct(tokens.hashes)
            doc_term_indices, _ = batches.distinct(
                tokens.rows * len(unique_indices) + term_ids
            )
            terms = tokens.hashes[unique_indices].view(np.int64)
            weights = 1 / chunk["count"].to_numpy()[tokens.rows[doc_term_indices]]
            counts = pa.array(
                np.bincount(term_ids[doc_term_indices], weights), pa.float64()
            )
            yield pa.record_batch({"term": terms, "n": counts})

    # Keep doc_id so that the lookup join can spread duplicates of one text across tasks.
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    duplicate_digests = digest_counts.filter(F.col("count") > 1)
    if frames.can_broadcast(documents.sparkSession, duplicate_digests.count()):
        texts = texts.join(F.broadcast(duplicate_digests), "digest", "left")
    else:
        texts = lookup_join(texts, duplicate_digests, "digest", "left")
    texts = texts.select(batches.to_valid_utf8("text").alias("text"), "count").fillna(
        {"count": 1}
    )
    partial_counts, _ = sieve.split(
        texts.mapInArrow(count_terms, "term long, n double"), candidates, "term"
    )
    return partial_counts.groupBy("term").agg(
        F.round(F.sum("n")).cast("long").alias("with_term")
    )


def _add_term_spans(texts: pa.Array, spans: pa.Array, terms: pa.Array) -> pa.Array:
    rows = []
    for doc, risky_terms in zip(_iter_annotated_texts(texts, spans), terms.to_pylist()):
        risky_indices = (
            np.flatnonzero(np.isin(doc.hashes, risky_terms)) if risky_terms else []
        )
        term_spans = [
            Span("term", int(doc.starts[i]), int(doc.ends[i])) for i in risky_indices
        ]
        rows.append(sort_by_start(doc.spans + term_spans))
    return pa.array(rows, SPANS_ARROW_TYPE)


def _iter_annotated_texts(texts: pa.Array, spans: pa.Array) -> Iterator[_AnnotatedText]:
    text_list = texts.to_pylist()
    tokens = Words.of(text_list)
    offsets = batches.lengths_to_offsets(tokens.counts)
    for row, (text, row_spans) in enumerate(zip(text_list, _to_span_lists(spans))):
        row_slice = slice(offsets[row], offsets[row + 1])
        starts = tokens.starts[row_slice] - tokens.origins[row]
        ends = tokens.ends[row_slice] - tokens.origins[row]
        outside_spans = np.ones(len(starts), bool)
        for _, start, end in row_spans:
            outside_spans[
                np.searchsorted(ends, start, side="right") : np.searchsorted(
                    starts, end
                )
            ] = False
        hashes = tokens.hashes[row_slice].view(np.int64)
        yield _AnnotatedText(
            text,
            row_spans,
            starts[outside_spans],
            ends[outside_spans],
            hashes[outside_spans],
        )


def _to_span_lists(spans: pa.Array) -> list[list[Span]]:
    return [[Span(**span) for span in row_spans] for row_spans in spans.to_pylist()]


def _normalise_entity(text: str, span: Span) -> str:
    """Return a canonical key for an entity, ignoring case and card or phone number formatting."""
    mention = text[span.start : span.end].lower()
    is_number = span.kind in ("card", "phone")
    return (
        span.kind
        + ":"
        + ("".join(filter(str.isdigit, mention)) if is_number else mention)
    )


def _redact_spans(text: str, spans: list[Span], generalise: bool) -> str:
    pieces, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            pieces.append(text[cursor:start])
            if kind != "term":
                pieces.append(f"[{kind.upper()}]")
            elif generalise:
                pieces.append(_word_placeholder(text[start:end]))
        cursor = max(cursor, end)
    return "".join(pieces) + text[cursor:]


def _word_placeholder(word: str) -> str:
    if not word.isalpha():
        return "[NUMBER]" if word.isdigit() else "[CODE]"
    return "[NAME]" if word[0].isupper() else "[WORD]"

"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment
differs by at most one bit. Every segment is indexed unchanged and with each bit in turn as a
wildcard. An equi-join on those signatures finds all similar pairs, which are verified by distance.
Segments are much longer than the ``d + 1`` segments of an exact-match index, so false positives are rare.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm import frames, text
from rainledger.operators.components import connected_components
from rainledger.operators.lookups import lookup_join
from rainledger.sources.storage import materialise

FINGERPRINT_BITS = 64
SEGMENT_BITS = FINGERPRINT_BITS // 2


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the smallest id in
    the connected component (null if all are null). Texts without words have fingerprint zero and are
    linked like any other. Duplicate rows are preserved and get identical results.
    """
    clustered = _cluster_documents(documents, shingle_words, max_distance)
    rows = clustered.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select(
        "doc.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, also dropping its exact duplicates."""
    clustered = _cluster_documents(documents, shingle_words, max_distance)
    is_canonical = F.col("doc") == F.col("keeper")
    duplicates = materialise(clustered.filter(~is_canonical | (F.col("copies") > 1)))
    unique_docs = frames.anti_join_keys(documents, duplicates)
    canonical_duplicates = duplicates.filter(is_canonical)
    if canonical_duplicates.isEmpty():
        return unique_docs
    rows = frames.semi_join_keys(documents, canonical_duplicates)
    deduplicated = rows.groupBy(frames.document_key(rows)).agg(
        F.any_value(F.struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each distinct document's key ``doc``, ``fingerprint`` and number of ``copies``.

    A bit is set if it is set in more than half of the XXH64 hashes of the space-joined shingles.
    Text is split on ASCII whitespace with A-Z lower-cased. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = text.extract_matches(
        text.ascii_lower(text.null_to_empty("text")), text.TOKEN_PATTERN
    )
    tokenized = documents.select(
        frames.document_key(documents).alias("doc"), words.alias("words")
    )
    positions = F.sequence(
        F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0))
    )
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("place") + i) for i in range(shingle_words))
    )
    hashes = tokenized.select(
        "doc.*", "words", F.explode(positions).alias("place")
    ).withColumn("hash", F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0))
    # Each sum packs two bit counters, one in each half of a long.
    votes = [
        F.sum(F.shiftright("hash", bit).bitwiseAND(_bitmask([0, SEGMENT_BITS]))).alias(
            f"votes{bit}"
        )
        for bit in range(SEGMENT_BITS)
    ]
    vote_counts = hashes.groupBy("doc_id", "digest").agg(
        F.count("*").alias("shingles"),
        F.count_if(F.col("place") == 0).alias("copies"),
        *votes,
    )

    def majority_bit(bit: int) -> Column:
        half, column = divmod(bit, SEGMENT_BITS)
        count = F.shiftright(f"votes{column}", half * SEGMENT_BITS).bitwiseAND(
            _bitmask(range(SEGMENT_BITS))
        )
        return F.shiftleft((count * 2 > F.col("shingles")).cast("long"), bit)

    fingerprint = reduce(Column.bitwiseOR, map(majority_bit, range(FINGERPRINT_BITS)))
    key = F.struct("doc_id", "digest")
    return vote_counts.select(
        key.alias("doc"), fingerprint.alias("fingerprint"), "copies"
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, skew_threshold: int = 1024
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    When more than ``skew_threshold`` fingerprints share a segment, they are recursively indexed on
    their remaining bits instead of being compared pairwise. This does not lose any pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    entries = fingerprints.select(
        "fingerprint", _bitmask([]).alias("signature"), _bitmask([]).alias("wild")
    )
    pair_dfs = _search(entries, range(FINGERPRINT_BITS), max_distance, skew_threshold)
    return reduce(DataFrame.union, pair_dfs).distinct()


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the fingerprints with ``keeper``, the key of their cluster's canonical document."""
    fingerprints = materialise(compute_fingerprints(documents, shingle_words))
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc")
    # Deduplicate so that the pair search and the graph process each fingerprint once.
    vertices = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(find_similar_pairs(vertices, max_distance)).toDF(
        "fingerprint", "root"
    )
    canonical_by_root = (
        vertices.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("linked"))
    )
    components = lookup_join(roots, materialise(canonical_by_root), "root")
    canonical_keys = vertices.join(components, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked", "first")["doc"].alias("keeper")
    )
    return lookup_join(fingerprints, materialise(canonical_keys), "fingerprint")


def _search(
    entries: DataFrame, bits: Sequence[int], max_distance: int, skew_threshold: int
) -> Iterator[DataFrame]:
    """Yield the similar pairs among entries sharing a signature, for each segment of ``bits``."""
    n_segments = max_distance // 2 + 1
    for start, end in pairwise(
        len(bits) * i // n_segments for i in range(n_segments + 1)
    ):
        segment = bits[start:end]
        remaining_bits = [*bits[:start], *bits[end:]]
        variants = _wildcard_variants(entries, segment)
        if (
            len(remaining_bits) >= n_segments
            and 2 ** len(remaining_bits) > skew_threshold
        ):
            skewed_signatures = materialise(
                _find_skewed_signatures(entries, segment, skew_threshold)
            )
            if not skewed_signatures.isEmpty():
                skewed_variants = materialise(
                    lookup_join(variants, skewed_signatures, "signature", "left_semi")
                )
                yield from _search(
                    skewed_variants, remaining_bits, max_distance, skew_threshold
                )
                variants = lookup_join(
                    variants, skewed_signatures, "signature", "left_anti"
                )
        yield _verified_pairs(variants, max_distance)


def _wildcard_variants(entries: DataFrame, segment: Sequence[int]) -> DataFrame:
    """Explode each entry into an exact variant of its segment plus one wildcard variant per bit."""
    wildcards = F.array(_bitmask([]), *(_bitmask([bit]) for bit in segment))
    fixed_bits = F.col("fingerprint").bitwiseAND(
        _bitmask(segment).bitwiseXOR(F.col("wildcard"))
    )
    return entries.withColumn("wildcard", F.explode(wildcards)).select(
        F.xxhash64("signature", "wildcard", fixed_bits).alias("signature"),
        "fingerprint",
        F.col("wild").bitwiseOR(F.col("wildcard")).alias("wild"),
    )


def _find_skewed_signatures(
    entries: DataFrame, segment: Sequence[int], skew_threshold: int
) -> DataFrame:
    segment_value = (
        F.col("fingerprint").bitwiseAND(_bitmask(segment)).alias("fingerprint")
    )
    hot_keys = (
        entries.groupBy("signature", "wild", segment_value)
        .count()
        .filter(F.col("count") > skew_threshold)
    )
    return _wildcard_variants(hot_keys, segment).select("signature").distinct()


def _verified_pairs(variants: DataFrame, max_distance: int) -> DataFrame:
    """Join variants with equal signatures and complementary wildcard bits, then verify the distance.

    Equal segments therefore match only once, on the exact variant, and each wildcard variant goes
    to only one side of the join.
    """
    wildcard_bits = F.col("fingerprint").bitwiseAND(F.col("wild"))
    flipped_bits = wildcard_bits.bitwiseXOR(F.col("wild"))
    left = variants.filter(wildcard_bits <= flipped_bits).select(
        F.xxhash64("signature", wildcard_bits), "fingerprint"
    )
    right = variants.filter(wildcard_bits >= flipped_bits).select(
        F.xxhash64("signature", flipped_bits), "fingerprint"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast all variants.
    candidates = left.toDF("key", "a").join(right.toDF("key", "b").hint("merge"), "key")
    verified = candidates.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    )
    return verified.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _bitmask(bits: Sequence[int]) -> Column:
    """Return a signed long literal with the given bits set."""
    unsigned = sum(1 << bit for bit in bits)
    return F.lit(
        unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
    ).cast("long")

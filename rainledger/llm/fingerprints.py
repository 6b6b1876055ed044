"""Document and span fingerprints, and similarity metrics between versions of a text.

All comparisons use hashes rather than individual characters. Null texts are treated as empty.
Rows are processed independently, so duplicates get identical results and no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm import batches
from rainledger.llm.prefix_hashes import PrefixHashes

# A mid-text match, at any offset, needs PASSAGE_LENGTH code points to count as a shared passage.
PASSAGE_BITS = 5
PASSAGE_LENGTH = 1 << PASSAGE_BITS
COMPARISON_SCHEMA = (
    "left_fingerprint string, right_fingerprint string, common_prefix long, common_suffix long, "
    "longest_passage long, likeness double"
)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_chars`` and ``fingerprint`` (equal for identical texts)."""
    text = batches.to_valid_utf8("text")
    full_span = F.array(F.struct(F.lit(0).alias("start"), F.length(text).alias("end")))
    fingerprint = span_fingerprints("text", full_span)[0].alias("fingerprint")
    return documents.select(
        "doc_id", F.length(text).cast("long").alias("n_chars"), fingerprint
    )


def span_fingerprints(text: Column | str, spans: Column) -> Column:
    """Fingerprint each code point span (``start``, ``end``) as a standalone text.

    Any two spans in a corpus can therefore be compared by fingerprint. Spans are clipped to the
    text bounds. A null list is treated as empty, and a null bound as 0.
    """
    bounds = F.coalesce(spans.cast("array<struct<start: long, end: long>>"), F.array())
    return batches.chunked_udf(_fingerprint_spans, "array<string>")(
        batches.to_valid_utf8(text), bounds
    )


def compare_versions(
    df: DataFrame, original_col: str, version_cols: dict[str, str]
) -> DataFrame:
    """Compare the text in ``original_col`` with other text columns.

    ``version_cols`` maps output column names to the columns to compare. Each output replaces any
    column of the same name and is a struct of both fingerprints, the ``common_prefix``,
    ``common_suffix`` and ``longest_passage`` lengths, and the similarity score ``likeness``.
    The score is the length covered by shared passages, on the side with less coverage, divided by
    the longer text's length: 1 for identical texts, including empty ones, and near 0 if unrelated.
    """
    compare_udf = batches.chunked_udf(_compare_texts, COMPARISON_SCHEMA)
    left = batches.to_valid_utf8(original_col)
    return df.withColumns(
        {
            name: compare_udf(left, batches.to_valid_utf8(column))
            for name, column in version_cols.items()
        }
    )


def _fingerprint_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    hashes = PrefixHashes(texts.to_pylist())
    row_ids = np.repeat(np.arange(len(texts)), pc.list_value_length(spans))
    start, end = (
        np.clip(bound.fill_null(0).to_numpy(), 0, hashes.lengths[row_ids])
        for bound in spans.flatten().flatten()
    )
    digests = hashes.digests(hashes.starts[row_ids] + start, np.maximum(end - start, 0))
    return batches.list_array(row_ids, len(texts), pa.array(digests, pa.string()))


def _compare_texts(left: pa.Array, right: pa.Array) -> pa.Array:
    n_pairs = len(left)
    hashes = PrefixHashes(left.to_pylist() + right.to_pylist())
    text_starts = hashes.starts.reshape(2, n_pairs)
    lengths = hashes.lengths.reshape(2, n_pairs)
    text_ends = text_starts + lengths

    prefix_len = hashes.common_extension(*text_starts, lengths.min(axis=0))
    suffix_len = hashes.common_extension(
        *text_ends, lengths.min(axis=0), backwards=True
    )
    text_ids, starts, ends = _find_shared_runs(hashes, n_pairs)
    longest_len = _longest_common_substring_lengths(
        hashes, text_ids, starts, ends, np.maximum(prefix_len, suffix_len)
    )

    starts = np.concatenate([starts, *text_starts, *(text_ends - suffix_len)])
    ends = np.concatenate([ends, *(text_starts + prefix_len), *text_ends])
    text_ids = np.concatenate([text_ids, np.tile(np.arange(2 * n_pairs), 2)])
    covered_len = (
        _span_union_lengths(starts, ends, text_ids, 2 * n_pairs)
        .reshape(2, n_pairs)
        .min(axis=0)
    )
    max_len = lengths.max(axis=0)
    digests = pa.array(hashes.digests(hashes.starts, hashes.lengths), pa.string())
    return batches.struct_array(
        left_fingerprint=digests[:n_pairs],
        right_fingerprint=digests[n_pairs:],
        common_prefix=prefix_len,
        common_suffix=suffix_len,
        longest_passage=longest_len,
        likeness=np.divide(
            covered_len, max_len, where=max_len > 0, out=np.ones(n_pairs)
        ),
    )


def _find_shared_runs(hashes: PrefixHashes, n_pairs: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each run of n-grams shared with the paired text."""
    text_ids = np.repeat(np.arange(2 * n_pairs), hashes.lengths)
    # Pack the pair index above the 21 code point bits so spans only match within their own pair.
    pair_salts = np.tile(np.arange(n_pairs, dtype=np.uint64) << np.uint64(21), 2)
    keys = (np.repeat(pair_salts, hashes.lengths) + hashes.codes) * batches.MULTIPLIER
    for half_width in (1 << bit for bit in range(PASSAGE_BITS)):
        keys = (
            keys[:-half_width]
            * np.uint64(pow(int(batches.MULTIPLIER), half_width, 1 << 64))
            + keys[half_width:]
        )

    positions = np.flatnonzero(text_ids[: len(keys)] == text_ids[PASSAGE_LENGTH - 1 :])
    left, right = np.split(
        keys[positions], [np.searchsorted(positions, hashes.lengths[:n_pairs].sum())]
    )
    left_matched = _isin_hashes(left, right)
    positions = positions[
        np.concatenate([left_matched, _isin_hashes(right, left[left_matched])])
    ]
    first = positions[np.diff(positions, prepend=-2) != 1]
    last = positions[np.diff(positions, append=-2) != 1]
    return text_ids[first], first, last + PASSAGE_LENGTH


def _longest_common_substring_lengths(
    hashes: PrefixHashes,
    text_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    lower_bound: np.ndarray,
) -> np.ndarray:
    """Return the length of each pair's longest shared passage, or ``lower_bound`` if greater.

    A run may combine passages that are not contiguous in the other text, so its length is only an
    upper bound. That bound is tried first, with binary search as the fallback.
    """
    n_pairs = len(lower_bound)
    max_run_lengths = np.zeros(2 * n_pairs, np.int64)
    np.maximum.at(max_run_lengths, text_ids, ends - starts)
    low = lower_bound
    high = max_run_lengths.reshape(2, n_pairs).min(axis=0)
    probe_len, pair_ids = high, text_ids % n_pairs
    while (is_active := low < high).any():
        n_positions = (
            np.maximum(ends - starts - probe_len[pair_ids] + 1, 0) * is_active[pair_ids]
        )
        positions = batches.concat_ranges(starts, n_positions)
        probe_pair_ids = np.repeat(pair_ids, n_positions)
        keys = probe_pair_ids.astype(np.uint64)
        for hash_array in hashes.arrays[:2]:
            keys = (
                keys * batches.MULTIPLIER
                + hash_array.span(positions, probe_len[probe_pair_ids])
            ) * batches.MULTIPLIER
        n_left = n_positions[text_ids < n_pairs].sum()
        has_match = (
            np.bincount(
                probe_pair_ids[:n_left][_isin_hashes(keys[:n_left], keys[n_left:])],
                minlength=n_pairs,
            )
            > 0
        )
        low = np.where(has_match, probe_len, low)
        high = np.where(has_match, high, probe_len - 1)
        probe_len = (low + high + 1) // 2
    return low


def _isin_hashes(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the ``keys`` in ``lookup_keys``, prefiltering cheaply on leading bits."""
    prefix_bits = len(lookup_keys).bit_length() + 3
    shift = np.uint64(64 - prefix_bits)
    is_occupied = np.zeros(1 << prefix_bits, bool)
    is_occupied[(lookup_keys >> shift).view(np.int64)] = True
    mask = is_occupied[(keys >> shift).view(np.int64)]
    mask[mask] = pc.is_in(keys[mask], pa.array(lookup_keys)).to_numpy(
        zero_copy_only=False
    )
    return mask


def _span_union_lengths(
    starts: np.ndarray, ends: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the length of each text's span union. Spans of different texts must not overlap."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    prev_max_end = np.concatenate([[0], np.maximum.accumulate(ends)[:-1]])
    return np.bincount(
        text_ids[order], np.maximum(ends - np.maximum(starts, prev_max_end), 0), n_texts
    )

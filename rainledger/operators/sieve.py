"""Bloom filter pre-filtering: separate rows that cannot match a small key set, without a shuffle.

The keys are stored in a size-capped Bloom filter, which is broadcast. Exceeding its capacity only
raises the false positive rate; there are no false negatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.sources.storage import materialise

# These settings affect performance only, not results. The maximum filter size is 16 MiB.
BITS_PER_KEY = 16
HASHES_PER_KEY = 4
WORDS_PER_BLOCK = 64
MOST_LINES = 2**15

LINE = "sieve_line"
WORDS = "sieve_words"
MAY_MATCH = "sieve_may_match"


def split(
    df: DataFrame, keys: DataFrame, *on: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``keys``, compared by ``on``.

    Matching is null-safe. ``on`` must have the same types on both sides. Each output rescans
    ``df``, so pass a materialised table or a cheap view of one.
    """
    flagged = flag_possible_matches(df, keys, *on)
    may_match = F.col(MAY_MATCH)
    return flagged.filter(may_match).drop(MAY_MATCH), flagged.filter(~may_match).drop(
        MAY_MATCH
    )


def flag_possible_matches(
    df: DataFrame, keys: DataFrame, *on: Column | str
) -> DataFrame:
    """Add a ``MAY_MATCH`` flag to ``df``, as a single-scan alternative to :func:`split`."""
    row_types, key_types = (
        [dtype for _, dtype in side.select(*on).dtypes] for side in (df, keys)
    )
    if row_types != key_types:
        raise ValueError(
            "Rows and keys must have the same types to be compared by their hashes"
        )
    key_hash = F.xxhash64(*on)
    key_hashes = materialise(keys.select(key_hash.alias("digest")).distinct())
    num_blocks = min(
        MOST_LINES, 1 + key_hashes.count() * BITS_PER_KEY // (64 * WORDS_PER_BLOCK)
    )

    block_index, word_index, bitmask = _locate_bits(key_hash, num_blocks)
    probed = df.join(
        F.broadcast(_build_bloom_filter(key_hashes, num_blocks)),
        block_index == F.col(LINE),
        "left",
    )
    may_match = F.get(WORDS, word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.withColumn(MAY_MATCH, may_match).drop(LINE, WORDS)


def _build_bloom_filter(key_hashes: DataFrame, num_blocks: int) -> DataFrame:
    """Build one row per non-empty block, with its word array. Words with no bits set are null."""
    block_index, word_index, bitmask = _locate_bits(F.col("digest"), num_blocks)
    words = key_hashes.groupBy(block_index.alias(LINE), word_index.alias("word")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    word_map = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "by_word"
    )
    word_indices = F.sequence(F.lit(0), F.lit(WORDS_PER_BLOCK - 1))
    word_array = F.transform(
        word_indices, lambda index: F.try_element_at("by_word", index)
    )
    return materialise(
        words.groupBy(LINE).agg(word_map).select(LINE, word_array.alias(WORDS))
    )


def _locate_bits(key_hash: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Return the block index, word index within the block, and bitmask for a hash."""
    bit_offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(HASHES_PER_KEY)
    )
    bitmasks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), n.cast("int"))
        for n in bit_offsets
    )
    high_bits = F.shiftrightunsigned(key_hash, 6 * HASHES_PER_KEY)
    block_index = F.floor(high_bits / WORDS_PER_BLOCK) % num_blocks
    return (
        block_index,
        (high_bits % WORDS_PER_BLOCK).cast("int"),
        reduce(Column.bitwiseOR, bitmasks),
    )

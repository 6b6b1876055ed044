import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainledger.llm import batches, frames
from rainledger.llm.batches import Words
from tests.llm.corpus import to_multiset, table


@settings(database=None, deadline=None)
@given(st.lists(st.text("abAB1 ,\né😀ß", max_size=30), max_size=6))
def test_tokens_match_word_regex_and_hash_consistently(texts):
    batch = Words.of(texts)
    expected = [
        (row_index, *match.span(), match[0].lower())
        for row_index, text in enumerate(texts)
        for match in re.finditer(r"\w+", text)
    ]
    tokens = batch.spelled(np.arange(len(batch.rows)))
    offsets = batch.origins[batch.rows]
    assert (
        list(zip(batch.rows, batch.starts - offsets, batch.ends - offsets, tokens))
        == expected
    )
    assert (
        len(set(zip(tokens, batch.hashes)))
        == len(set(tokens))
        == len(set(batch.hashes))
    )


def test_chunks_cover_all_rows_and_exceed_limit_by_at_most_one_row():
    sizes = np.array([0, 4, 4, 4, 100, 0, 0, 9, 1, 1])
    chunks = [
        sizes[chunk_slice] for chunk_slice in batches.iter_chunk_slices(sizes, 10)
    ]
    assert np.concatenate(chunks).tolist() == sizes.tolist()
    assert all(chunk[:-1].sum() < 10 for chunk in chunks)


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic bytes that are deliberately invalid UTF-8.
    invalid_utf8 = F.unhex(F.lit("61ff62")).cast("string")
    assert (
        spark.range(1).select(batches.to_valid_utf8(invalid_utf8)).first()[0] == "a�b"
    )


def test_offsets_accumulate_across_buckets_within_group(spark):
    rows = [(group, n // 7, n, n % 5) for group in (1, 2) for n in range(40 * group)]
    input_df = table(spark, "lane int, bucket int, n int, size long", rows)
    result = frames.with_offsets(input_df, "lane", "bucket", ["n"], F.col("size"))
    assert to_multiset(result) == to_multiset(
        (*row, sum(n % 5 for n in range(row[2]))) for row in rows
    )

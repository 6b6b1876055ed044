import random
from difflib import SequenceMatcher
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainledger.llm import fingerprints
from rainledger.llm.prefix_hashes import BLOCK_SIZE, MODULI_AND_BASES, PrefixHashes
from tests.llm.corpus import (
    TEXT_SCHEMA,
    to_multiset,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)

PAIR_SCHEMA = "n int, old string, new string"


def plain_fingerprint(text):
    parts = [len(text)]
    for modulus, base in MODULI_AND_BASES:
        hash_value = 0
        for char in reversed(text):
            hash_value = (hash_value * base + ord(char) + 1) % modulus
        parts.append(hash_value)
    return "".join(f"{part:08x}" for part in parts)


def compare_pairs(spark, pairs):
    pairs_df = with_conflicting_columns(
        table(spark, PAIR_SCHEMA, [(n, *pair) for n, pair in enumerate(pairs)])
    )
    result = fingerprints.compare_versions(pairs_df, "old", {"found": "new"})
    return [row.found for row in result.orderBy("n").collect()]


def test_span_hash_matches_substring_hash_across_block_boundaries():
    text = "\U0010ffff" * (2 * BLOCK_SIZE) + generate_text(1, 900)
    boundaries = [
        0,
        1,
        BLOCK_SIZE - 1,
        BLOCK_SIZE,
        BLOCK_SIZE + 1,
        2 * BLOCK_SIZE,
        len(text),
    ]
    starts, ends = np.array(
        [(a, b) for a in boundaries for b in boundaries if a <= b]
    ).T
    expected = [plain_fingerprint(text[a:b]) for a, b in zip(starts, ends)]
    assert PrefixHashes([text]).digests(starts, ends - starts) == expected


@settings(database=None, deadline=None)
@given(st.text("a\0😀", min_size=1, max_size=20))
def test_common_extension_matches_brute_force(text):
    a, b = np.indices((len(text) + 1, len(text) + 1)).reshape(2, -1)
    hashes = PrefixHashes([text])
    prefix_lengths = hashes.common_extension(a, b, len(text) - np.maximum(a, b))
    suffix_lengths = hashes.common_extension(a, b, np.minimum(a, b), backwards=True)
    for i, j, prefix_length, suffix_length in zip(a, b, prefix_lengths, suffix_lengths):
        assert prefix_length == len(commonprefix([text[i:], text[j:]]))
        assert suffix_length == len(commonprefix([text[:i][::-1], text[:j][::-1]]))


def test_document_and_span_fingerprints_match_reference(spark):
    documents = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, make_edge_case_texts())
    )
    expected = [
        (doc_id, len(text or ""), plain_fingerprint(text or ""))
        for doc_id, text in make_edge_case_texts()
    ]
    assert to_multiset(fingerprints.fingerprint_documents(documents)) == to_multiset(
        expected
    )
    assert fingerprints.fingerprint_documents(table(spark, TEXT_SCHEMA)).collect() == []

    rows = [
        ("é abc abc", [(2, 5), (6, 99), (5, 2), (None, 1)]),
        ("abc", None),
        (None, [(0, 3)]),
    ]
    spans_df = table(
        spark, "text string, spans array<struct<start: int, end: int>>", rows
    )
    result = spans_df.select(
        fingerprints.span_fingerprints("text", F.col("spans"))
    ).collect()
    span_texts = [["abc", "abc", "", "é"], [], [""]]
    assert [row[0] for row in result] == [
        list(map(plain_fingerprint, texts)) for texts in span_texts
    ]


def test_similarity_is_fraction_covered_by_shared_passages(spark):
    a, b, c = (
        generate_text(lang, 400, lang)[:1000].replace(" ", lang[0])
        for lang in ("ka", "br", "ou")
    )
    long_text = generate_text("long", 100_000)
    cases = {
        (a, a): 1.0,
        (None, ""): 1.0,
        (a, None): 0.0,
        (a, c): 0.0,
        (a + b, a + c): 0.5,
        (a, a + b + c): 1 / 3,
        (f"<{a}|{b}>", f"[{c}{b}]"): 1000 / 2003,
        ("x" * 300, "x" * 900): 1 / 3,
        ("abcd", "abXd"): 0.75,
        (long_text, f"{long_text[:5000]}!{long_text[5001:]}"): 1 - 1 / len(long_text),
    }
    for ((old, new), expected_similarity), result in zip(
        cases.items(), compare_pairs(spark, cases)
    ):
        old, new = old or "", new or ""
        assert result.likeness == pytest.approx(expected_similarity)
        assert result.common_prefix == len(commonprefix([old, new]))
        assert result.common_suffix == len(commonprefix([old[::-1], new[::-1]]))
        assert (result.left_fingerprint == result.right_fingerprint) == (old == new)
    assert compare_pairs(spark, [(f"<{a}|{b}>", f"[{b}]")])[0].longest_passage == 1000
    assert compare_pairs(spark, [("", "")])[0].likeness == 1.0


def test_finds_shared_passages_regardless_of_content(spark):
    passages = [generate_text(n, 20)[:32] for n in range(100)] + [
        f"{word} " * 500 for word in "abcdef"
    ]
    pairs = [(f"<{passage}>", f"[{passage}]") for passage in passages]
    for passage, result in zip(passages, compare_pairs(spark, pairs)):
        assert result.longest_passage == len(passage)
        assert result.likeness == pytest.approx(len(passage) / (len(passage) + 2))


def test_repeated_and_reordered_passages_match_brute_force(spark):
    def count_shared_chars(text, other):
        starts = (i for i in range(len(text) - 31) if text[i : i + 32] in other)
        return len({i + offset for i in starts for offset in range(32)})

    rng = random.Random(1)
    fragments = [generate_text(1, 9), generate_text(2, 4), "ab" * 12, "a" * 20, "😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(300)]
    pairs = [(f"<{old}>", f"[{new}]") for old, new in zip(texts[::2], texts[1::2])]
    for (old, new), result in zip(pairs, compare_pairs(spark, pairs)):
        longest = (
            SequenceMatcher(None, old, new, autojunk=False).find_longest_match().size
        )
        n_shared = min(count_shared_chars(old, new), count_shared_chars(new, old))
        assert result.longest_passage == (longest if longest >= 32 else 0)
        assert result.likeness == pytest.approx(n_shared / max(len(old), len(new)))

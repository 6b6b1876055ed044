import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rainledger.llm import queries, simhash
from rainledger.llm.tables import read_table
from tests.executions import traffic
from tests.llm.corpus import (
    TEXT_SCHEMA,
    to_multiset,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows):
    """Return each row's ID, unsigned fingerprint and connected component's minimum ID by brute force."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in docs_with_id if other in components[value]),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def rows():
    original = generate_text("original", 1500).split()
    variants = [" ".join(original[: 1500 - 3 * n]) for n in range(25)]
    texts = [
        *variants,
        variants[0].upper(),
        "one",
        "One\ttwo",
        "one two",
        "É é",
        "é é",
        generate_text(1, 50),
    ]
    return [*enumerate(texts, 5), (None, variants[3]), *make_edge_case_texts()]


def test_groups_match_brute_force_reference(spark, rows, operators_in):
    result = simhash.find_near_duplicates(
        with_conflicting_columns(table(spark, TEXT_SCHEMA, rows))
    )
    expected = reference_groups(rows)
    assert to_multiset(result) == to_multiset(
        (doc_id, signed(value), group_id) for doc_id, value, group_id in expected
    )
    assert len({value for _, value, group_id in expected if group_id == 5}) > 2
    assert not re.search("Cartesian|NestedLoop", operators_in(result))


def test_deduplication_keeps_one_row_per_group(spark, rows, without_broadcasts):
    documents = with_conflicting_columns(table(spark, TEXT_SCHEMA, rows))
    deduplicated_df = simhash.drop_near_duplicates(documents)
    expected = {
        row
        for row, (doc_id, _, group_id) in zip(rows, reference_groups(rows))
        if doc_id == group_id
    }
    assert deduplicated_df.columns == documents.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "crowd"), [(1, 1024), (2, 1024), (2, 60), (5, 1024)]
)
def test_finds_all_similar_pairs_even_in_oversized_buckets(spark, distance, crowd):
    rng = random.Random(7)
    centres = [rng.getrandbits(64), 0, 1 << 63]
    bit_flips = [rng.sample(range(64), rng.randint(0, 4)) for _ in range(150)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in bits)
        for centre in centres
        for bits in bit_flips
    }
    fingerprints |= {
        centres[0] ^ (1 << a) ^ (1 << b)
        for a in range(0, 16, 2)
        for b in range(16, 32, 2)
    }
    fingerprints_df = table(
        spark, "fingerprint long", [(signed(value),) for value in fingerprints]
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    expected = to_multiset(sorted(map(signed, pair)) for pair in similar_pairs)
    assert (
        expected
        and to_multiset(simhash.find_similar_pairs(fingerprints_df, distance, crowd))
        == expected
    )


def test_does_not_broadcast_fingerprint_variants(spark):
    fingerprints_df = spark.range(500).selectExpr(
        "xxhash64(id div 2) ^ (id % 2) AS fingerprint"
    )
    with traffic(spark) as metrics:
        assert len(simhash.find_similar_pairs(fingerprints_df).collect()) == 250
    assert metrics.shuffles and not metrics.broadcasts


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(table(spark, TEXT_SCHEMA)).collect() == []


def test_groups_match_reference_on_sample_corpus(spark, sample_tables):
    folder = sample_tables / "sf0.01"
    expected = reference_groups(
        read_table(spark, folder, "documents")["doc_id", "text"].collect()
    )
    result = queries.near_duplicate_groups(spark, folder)
    assert to_multiset(result) == to_multiset(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )

import re
from collections import Counter

import pytest

from rainledger.llm import mixing, queries
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"
ROWS = [
    *((n, generate_text(n, 20 + n % 50), "web") for n in range(300)),
    *((n, generate_text(n, 40), "Books") for n in range(300, 320)),
    *((n, generate_text(n, 35), "code") for n in range(320, 500)),
    *(
        (n, f"  {generate_text(n, 15)}\n\t{generate_text(-n, 15)} ", None)
        for n in range(500, 700)
    ),
    (700, None, "hollow"),
]


def reference_targets(sizes, weights, budget):
    """Allocate the budget by weight, cap sources at twice their size and redistribute the excess."""
    targets = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        uncapped = {name: weights[name] for name in sizes if name not in targets}
        allocations = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if allocations[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | allocations
        targets |= capped


def assert_standard_mix(usage):
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_targets(
        sizes, {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted_sources)}, 1.5
    )
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size


def test_mix_meets_source_targets_and_is_deterministic(spark, operators_in):
    rows = ROWS + [(*row, "odd") for row in make_edge_case_texts()]
    documents = with_conflicting_columns(table(spark, SOURCE_TEXT_SCHEMA, rows))
    usage = queries.standard_mix(documents).usage()
    usage_rows = usage.collect()
    assert_standard_mix(usage_rows)
    expected_sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    ]
    assert to_multiset(row[:2] for row in usage_rows) == to_multiset(expected_sizes)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", operators_in(usage)
    )
    assert to_multiset(
        queries.standard_mix(documents.repartition(5)).usage()
    ) == to_multiset(usage_rows)


def test_blocks_have_equal_size_and_every_prefix_matches_weights(
    spark, without_broadcasts
):
    weights = table(
        spark, WEIGHT_SCHEMA, [("web", 4.0), ("web", 1.0), ("code", 2.0), (None, 1.0)]
    )
    mix = mixing.plan_mix(
        table(spark, SOURCE_TEXT_SCHEMA, ROWS), weights, block_words=4
    )
    slots = (
        mix.pieces.groupBy("slot", "doc.source")
        .sum("n_words")
        .orderBy("slot")
        .collect()
    )
    assert len({slot for slot, _, _ in slots}) == len(slots) > 2**mixing.BUCKET_BITS
    assert sum(word_count != 4 for _, _, word_count in slots) <= 3
    block_counts = Counter()
    for count, (_, source, _) in enumerate(slots, 1):
        block_counts[source] += 1
        for name, fraction in {
            "web": 5 / 8,
            "code": 2 / 8,
            None: 1 / 8,
            "Books": 0,
        }.items():
            assert abs(block_counts[name] - fraction * count) < 5


def test_ranks_and_allocates_many_sources_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents = spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id * id % 97)) AS text",
        "if(id % 7 = 0, NULL, concat('host', id)) AS source",
    )
    mix = queries.standard_mix(documents)
    assert_standard_mix(mix.usage().collect())
    block_ranges = sorted(mix.sources.where("blocks > 0")["start", "blocks"].collect())
    assert len(block_ranges) > 2**mixing.BUCKET_BITS
    assert [start for start, _ in block_ranges] == [0, *map(sum, block_ranges[:-1])]


def test_oversized_budget_caps_weighted_sources_at_max_repeats(spark):
    weights = table(spark, WEIGHT_SCHEMA, [("Books", 0.1), ("code", 0.7), ("web", 0.0)])
    mix = mixing.plan_mix(
        table(spark, SOURCE_TEXT_SCHEMA, ROWS), weights, budget=50, max_repeats=1.5
    )
    targets = {"Books": 1200, "code": 9450, "web": 0, None: 0, "hollow": 0}
    assert dict(mix.sources["source", "target"].collect()) == targets


def test_mixed_texts_match_sampled_word_counts(spark):
    rows = [*ROWS, ROWS[310], (None, "without an id", "Books")]
    documents = with_conflicting_columns(table(spark, SOURCE_TEXT_SCHEMA, rows))
    mix = queries.standard_mix(documents)
    mixed = mix.apply(documents)
    assert mixed.columns == [*documents.columns, "epoch", "taken", "slot", "position"]
    mixed, originals, sampled_words = (
        mixed.collect(),
        {row[0]: row[1] for row in rows},
        Counter(),
    )
    for row in mixed:
        assert (
            originals[row.doc_id].startswith(row.text)
            and len(row.text.split()) == row.taken
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == {
        row.source: row.quota for row in mix.sources.collect() if row.quota
    }
    assert len({(row.slot, row.position) for row in mixed}) == len(mixed)
    doc_counts = Counter(row.doc_id for row in mixed)
    assert (doc_counts[311], doc_counts[310], doc_counts[None], doc_counts[700]) == (
        2,
        4,
        2,
        0,
    )


def test_handles_empty_input_and_blank_text(spark):
    empty_df = table(spark, SOURCE_TEXT_SCHEMA)
    assert queries.standard_mix(empty_df).apply(empty_df).collect() == []
    blank_mix = queries.standard_mix(table(spark, SOURCE_TEXT_SCHEMA, [(1, " ", None)]))
    assert blank_mix.usage().collect() == [(1, 0, 0, 0.0, 0, None)]


def test_mix_matches_reference_on_sample_corpus(spark, sample_tables):
    assert_standard_mix(queries.source_mix(spark, sample_tables / "sf0.01").collect())

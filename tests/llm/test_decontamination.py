import re
from collections import defaultdict
from hashlib import sha256

import pytest

from rainledger.llm import decontamination, queries
from rainledger.llm.tables import read_table
from tests.llm.corpus import (
    TEXT_SCHEMA,
    to_multiset,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowered))


def reference_overlap(rows, items, ngram_size=13):
    """Yield (id, word count, hit positions, item ids, contaminated) per row by matching n-grams."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), frozenset(hit_positions), tuple(
            sorted(matched_ids)
        ), contaminated


def collect_overlap(result):
    for row in result.collect():
        hit_positions = frozenset(
            position for span in row.spans for position in range(*span)
        )
        assert len(hit_positions) == row.n_hit
        yield row.doc_id, row.n_words, hit_positions, tuple(
            row.item_ids
        ), row.contaminated


QUESTION = generate_text("question", 40, "br").split()
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[20:]) + " " + generate_text("sequel", 10, "br")),
    (3, "Quux"),
    (4, "quux, Élan!"),
    (5, "one two three four five six"),
    (6, "la " * 15),
    (6, "la " * 15),
    (None, "an item without a number"),
    (7, None),
    (8, "?!"),
]
CORPUS = [
    *enumerate(
        [
            f"{generate_text(1, 30)} {' '.join(QUESTION)} {generate_text(2, 30)}",
            ", ".join(QUESTION[5:18]).replace("s", "S"),
            " ".join(QUESTION[5:17]),
            " ".join([*QUESTION[:12], "gap", *QUESTION[12:24]]),
            " ".join(QUESTION[:13]) + " " + generate_text(3, 247),
            " ".join(QUESTION[:13]) + " " + generate_text(3, 248),
            " ".join([*QUESTION[10:20], *QUESTION[:14], *QUESTION[:14]]),
            "QUUX Élan quux élan",
            "one two three four five",
            "two three four five six one two three four five six",
            "la " * 500,
            "la " * 12,
            "An item without a number.",
            "quux",
        ]
    ),
    (None, " ".join(QUESTION)),
    (13, "quux"),
    *make_edge_case_texts(),
]


@pytest.mark.parametrize("size", [13, 3])
def test_overlap_matches_sliding_window_reference(spark, size, operators_in):
    documents = with_conflicting_columns(table(spark, TEXT_SCHEMA, CORPUS))
    benchmark = with_conflicting_columns(table(spark, ITEM_SCHEMA, BENCHMARK))
    result = decontamination.find_contamination(documents, benchmark, size)
    assert to_multiset(collect_overlap(result)) == to_multiset(
        reference_overlap(CORPUS, BENCHMARK, size)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", operators_in(result)
    )


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "FILTER_ROWS", 1)
    documents = table(spark, TEXT_SCHEMA, CORPUS)
    benchmark = table(spark, ITEM_SCHEMA, BENCHMARK)
    result = decontamination.find_contamination(documents, benchmark)
    assert to_multiset(collect_overlap(result)) == to_multiset(
        reference_overlap(CORPUS, BENCHMARK)
    )


def test_lists_all_items_that_share_an_instruction(spark, without_broadcasts):
    prefix = generate_text("opening", 60, "ou")
    suffix = generate_text("ending", 20, "ou")
    items = [
        (n, f"{prefix} {generate_text(n, 20, 'br')} {suffix * (n % 2)}")
        for n in range(200)
    ]
    texts = [
        f"{prefix} " * 30,
        suffix,
        generate_text(8, 20, "br"),
        f"{generate_text(8, 20, 'br')} {suffix}",
    ]
    rows = list(enumerate(texts))
    documents = table(spark, TEXT_SCHEMA, rows)
    benchmark = table(spark, ITEM_SCHEMA, items)
    expected = list(reference_overlap(rows, items))
    assert [len(overlap[3]) for overlap in expected] == [200, 100, 1, 101]
    result = decontamination.find_contamination(documents, benchmark)
    assert to_multiset(collect_overlap(result)) == to_multiset(expected)


def test_drops_only_contaminated_rows_with_shuffle_join(spark, without_broadcasts):
    documents = with_conflicting_columns(table(spark, TEXT_SCHEMA, CORPUS))
    clean_df = decontamination.drop_contaminated(
        documents, table(spark, ITEM_SCHEMA, BENCHMARK)
    )
    expected = [
        row
        for row, overlap in zip(CORPUS, reference_overlap(CORPUS, BENCHMARK))
        if not overlap[-1]
    ]
    assert CORPUS[5] in expected and CORPUS[4] not in expected
    assert clean_df.columns == documents.columns and to_multiset(
        clean_df["doc_id", "text"]
    ) == to_multiset(expected)


def test_handles_empty_tables(spark):
    find = decontamination.find_contamination
    assert (
        find(table(spark, TEXT_SCHEMA), table(spark, ITEM_SCHEMA, BENCHMARK)).collect()
        == []
    )
    result = find(
        table(spark, TEXT_SCHEMA, [(1, "two words")]), table(spark, ITEM_SCHEMA)
    )
    assert result.collect() == [(1, 2, 0, [], [], False)]


def test_overlap_matches_reference_on_sample_corpus(spark, sample_tables):
    input_dir = sample_tables / "sf0.01"
    rows = read_table(spark, input_dir, "documents")["doc_id", "text"].collect()
    expected = []
    for doc_id, n_words, hit_positions, item_ids, contaminated in reference_overlap(
        rows, read_table(spark, input_dir, "benchmark").collect()
    ):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, len(hit_positions), len(item_ids), digest, contaminated)
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, input_dir)) == to_multiset(
        expected
    )

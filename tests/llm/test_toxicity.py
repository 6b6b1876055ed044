"""All insults and surrounding sentences in these tests are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainledger.llm import queries, toxicity
from rainledger.llm.batches import Words
from rainledger.llm.edit_automaton import Trie
from rainledger.llm.lexicon import Lexicon
from rainledger.llm.tables import in_fold, read_table
from tests.llm.corpus import (
    TEXT_SCHEMA,
    to_multiset,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grubwit", "snollygoster", "flarp"]
LEXICON_MODEL = toxicity.ToxicityModel(
    Lexicon.of(dict.fromkeys(INSULTS, 1.0), innocent=["flare"])
)


def edit_distance(a, b):
    rows = [list(range(len(b) + 1))]
    for i, char_a in enumerate(a):
        prev_row, row = rows[i], [i + 1]
        for j, char_b in enumerate(b):
            costs = [prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1]
            if i and j and (a[i - 1], char_a) == (char_b, b[j - 1]):
                costs.append(rows[i - 1][j - 1] + 1)
            row.append(min(costs))
        rows.append(row)
    return rows[-1][-1]


def score_texts(spark, model, texts):
    result = toxicity.score(table(spark, TEXT_SCHEMA, enumerate(texts)), model)
    return [row.score for row in sorted(result.collect())]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("aé", min_size=1, max_size=11), max_size=12, unique=True),
    st.lists(st.text("aaééz", min_size=1, max_size=14), max_size=12),
)
def test_automaton_matches_brute_force_reference(terms, spellings):
    batch = Words.of(spellings)
    term_ids, edit_counts = Trie.of(terms).nearest(
        batch.letters, batch.starts, batch.ends - batch.starts
    )
    for word, term_id, edit_count in zip(spellings, term_ids, edit_counts):
        candidates = [
            (distance, index)
            for index, term in enumerate(terms)
            if (distance := edit_distance(word, term))
            <= min(len(word) // 4, len(term) // 4, 2)
        ]
        assert (edit_count, term_id) == min(candidates) if candidates else term_id == -1


def test_max_length_term_matches_longer_word():
    batch = Words.of(["ab" * 31, "ab" * 32])
    assert Lexicon.of({"ab" * 30: 1.0}).weigh(batch).tolist() == [0.7, 0.0]


def test_adjacent_transposition_counts_as_one_edit():
    batch = Words.of(["lfarp falrp flapr lfapr parlf snolylgostre"])
    assert LEXICON_MODEL.lexicon.weigh(batch).tolist() == [0.9, 0.9, 0.9, 0.0, 0.0, 0.7]


def test_matches_misspellings_but_not_similar_benign_words(spark):
    texts = [
        "Grubwit, snollygoster!",
        "grubw1t snolygostr flarrp",
        "a flare, a flare and a grub",
    ]
    exact_score, misspelt_score, benign_score = score_texts(spark, LEXICON_MODEL, texts)
    assert exact_score > 0.7 and misspelt_score > 0.7 and benign_score < 0.05


def test_context_separates_quotation_from_abuse(spark):
    targeted_score, untargeted_score, *mention_scores = score_texts(
        spark,
        LEXICON_MODEL,
        [
            "You are a grubwit.",
            'The 5" nail.\nSuch a grubwit. The 6" nail.',
            'The note read "you grubwit, you snollygoster" in red.',
            "Sur le mur : « grubwit, snollygoster ».",
            "Someone called them a grubwit.",
        ],
    )
    assert targeted_score > 0.7 > untargeted_score > 0.3 and max(mention_scores) < 0.1


def test_matches_accumulate_only_within_a_passage(spark):
    near_text, far_text = (
        f"grubwit {generate_text(0, gap)} flarp" for gap in (598, 599)
    )
    near_score, far_score, single_score = score_texts(
        spark, LEXICON_MODEL, [near_text, far_text, "flarp"]
    )
    assert near_score > 0.7 > far_score == single_score


def test_training_learns_insults_and_ignores_heavily_duplicated_text(spark):
    def make_toxic_text(n):
        return f"{generate_text(n, 30)} {INSULTS[n % 3]} {generate_text(-n, 30)} {INSULTS[(n + 1) % 3]} {n}"

    duplicated_text = f"{generate_text('copied', 60, 'ou')} grubwit flarp"
    toxic_texts = [
        *map(make_toxic_text, range(40)),
        *(f"{duplicated_text} {generate_text(n, 20)}" for n in range(200)),
    ]
    clean_texts = [f"{generate_text((n, 'clean'), 60)} flare" for n in range(300)]
    rows = [*enumerate(toxic_texts + clean_texts), *make_edge_case_texts()]
    documents = with_conflicting_columns(table(spark, TEXT_SCHEMA, rows))
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    labels += [
        (0, 0),
        (None, 1),
        (9001, 0),
        (9002, 1),
        (9004, None),
        (9005, 0),
        (12345, 1),
    ]
    model = toxicity.train(documents, table(spark, LABEL_SCHEMA, labels))
    assert set(model.lexicon.terms) == set(INSULTS)
    unseen_texts = [
        make_toxic_text(77),
        make_toxic_text(78).replace("wit", "witt"),
        "flare " * 5,
        duplicated_text[:200],
    ]
    assert [score >= 0.7 for score in score_texts(spark, model, unseen_texts)] == [
        True,
        True,
        False,
        False,
    ]


def test_scores_edge_case_rows_and_insult_at_end_of_long_text(spark):
    rows = [
        *make_edge_case_texts(),
        (1, generate_text("long", 60_000) + " you grubwit"),
    ]
    result = toxicity.score(
        with_conflicting_columns(table(spark, TEXT_SCHEMA, rows)), LEXICON_MODEL
    ).collect()
    assert to_multiset([row.doc_id] for row in result) == to_multiset(
        row[:1] for row in rows
    )
    assert all(
        row.score > 0.7 if row.doc_id == 1 else 0 < row.score < 0.05 for row in result
    )


def test_training_without_labels_uses_only_known_terms(spark):
    model = toxicity.train(
        table(spark, TEXT_SCHEMA), table(spark, LABEL_SCHEMA), known_terms=["Grubwit"]
    )
    assert (
        model.lexicon.terms == ("grubwit",)
        and model.curve == toxicity.PRIOR_COEFFICIENTS
    )
    assert toxicity.score(table(spark, TEXT_SCHEMA), model).collect() == []
    assert (
        score_texts(spark, toxicity.ToxicityModel(Lexicon.of({})), ["you grubwit"])[0]
        < 0.05
    )


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, sample_tables, tmp_path
):
    folder = sample_tables / "sf0.1"
    labels = read_table(spark, folder, "labels")
    corrupted_label = F.when(in_fold(1, 3), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", corrupted_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    result = (
        queries.toxicity_scores(spark, tmp_path)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    predicted, actual = np.array(result["predicted", "toxic"].collect()).T
    assert predicted[actual == 1].mean() > 0.9
    assert predicted[actual == 0].mean() == pytest.approx(0, abs=0.01)

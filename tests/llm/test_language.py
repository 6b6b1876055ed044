import numpy as np
import pytest
from pyspark.sql import functions as F

from rainledger.llm import language, queries
from rainledger.llm.tables import in_fold, read_table
from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    to_multiset,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(n, 300, lang), lang) for lang in SYLLABLES for n in range(8)]
    rows += [(None, "ka"), ("", "br"), (generate_text(0, 300, "ou"), None)]
    return language.train(with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows)))


def identify_languages(spark, model, texts):
    return sorted(
        language.identify(table(spark, TEXT_SCHEMA, enumerate(texts)), model).collect()
    )


def test_identifies_languages_and_proportions_in_multilingual_documents(spark, model):
    bilingual = f"{generate_text('a', 140, 'br')}\n{generate_text('b', 60, 'ou')}"
    trilingual = f"{generate_text('a', 50, 'ka')} {generate_text('b', 150, 'ou')} {generate_text('c', 100, 'br')}"
    first, second = identify_languages(spark, model, [bilingual, trilingual])
    assert dict(first.mixture) == pytest.approx({"br": 0.7, "ou": 0.3}, abs=0.02)
    assert [component.language for component in second.mixture] == ["ou", "br", "ka"]
    assert (second.language, second.score) == ("ou", pytest.approx(0.5, abs=0.02))


def test_a_few_foreign_words_do_not_add_a_second_language(spark, model):
    (row,) = identify_languages(
        spark,
        model,
        [f"{generate_text('a', 400, 'ka').upper()} {generate_text('b', 3, 'ou')}"],
    )
    assert dict(row.mixture) == {"ka": 1.0} and row.score > 0.99


def test_mixture_weights_maximise_likelihood():
    likelihood = np.random.default_rng(1).random((2, 90)) ** 4
    sizes = np.array([60, 30])
    _, log_likelihoods = language.fit_mixture_weights(
        likelihood, sizes, np.ones((2, 2))
    )
    for log_likelihood, (first, second) in zip(
        log_likelihoods, np.split(likelihood, [60], axis=1)
    ):
        grid_scores = [
            np.log(p * first + (1 - p) * second).sum() for p in np.linspace(0, 1, 2001)
        ]
        assert log_likelihood == pytest.approx(max(grid_scores), abs=1e-2)


def test_handles_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_texts(),
        (1, "12 + 34 = 46 !"),
        (2, "完全に知らない文字です"),
    ]
    result = language.identify(
        with_conflicting_columns(table(spark, TEXT_SCHEMA, rows)), model
    ).collect()
    assert to_multiset([row.doc_id] for row in result) == to_multiset(
        row[:1] for row in rows
    )
    by_id = {row.doc_id: row for row in result}
    assert {(by_id[n].language, by_id[n].score) for n in (1, 9001, 9002, 9003)} == {
        ("und", 0.0)
    }
    assert by_id[9004].language == "ka"
    assert by_id[2].language in SYLLABLES and by_id[2].score < 0.2


def test_filter_drops_unidentified_documents_and_preserves_the_rest(spark, model):
    multilingual = " ".join(generate_text("x", 50, lang) for lang in SYLLABLES)
    texts = [
        generate_text(1, 40, "ka"),
        generate_text(2, 40, "br"),
        multilingual,
        "1234",
        None,
        "совсем чужие буквы",
    ]
    documents = with_conflicting_columns(table(spark, TEXT_SCHEMA, enumerate(texts)))
    assert to_multiset(language.filter_by_language(documents, model)) == to_multiset(
        documents.where("doc_id < 2")
    )
    br_documents = language.filter_by_language(documents, model, languages=["br"])
    assert to_multiset(br_documents) == to_multiset(documents.where("doc_id = 1"))


def test_empty_model_identifies_no_language_and_keeps_all_prose(spark):
    empty_model = language.train(table(spark, LABELLED_SCHEMA))
    documents = table(spark, TEXT_SCHEMA, [(1, "some words"), (2, "123")])
    assert {
        row.language for row in language.identify(documents, empty_model).collect()
    } == {"und"}
    assert to_multiset(
        language.filter_by_language(documents, empty_model)
    ) == to_multiset([(1, "some words")])
    assert language.identify(table(spark, TEXT_SCHEMA), empty_model).collect() == []


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language.train(
            table(spark, LABELLED_SCHEMA, [("a", lang) for lang in "xyz"]),
            max_languages=2,
        )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    documents = read_table(spark, sample_tables / "sf0.01", "documents")
    corrupted_label = F.when(in_fold(2, 4), "xx").otherwise(F.col("lang"))
    documents.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = (
        queries.document_languages(spark, tmp_path).join(documents, "doc_id").toPandas()
    )
    held_out = result[result.held_out]
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.99
    assert "xx" not in set(result.lang_pred) and result.score.between(0, 1).all()

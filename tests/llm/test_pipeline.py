import pytest

import corpus_pipeline
from rainledger.sources.storage import materialise
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 30, "br")


def write_tables(spark, folder, documents):
    documents.write.parquet(f"{folder}/documents.parquet")
    benchmark = table(spark, "item_id long, text string", [(1, QUESTION), (2, None)])
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    languages = list(SYLLABLES)
    clean_rows = [
        (n, generate_text(n, 200, languages[n % 3]), languages[n % 3], f"s{n % 4}")
        for n in range(40)
    ]
    dirty_rows = [
        (100, "12345 67890", "ka", "s0"),
        (101, clean_rows[0][1], "ka", "s1"),
        (102, clean_rows[3][1].title().replace(" ", "\n"), None, "s1"),
        (103, f"{generate_text(103, 50, 'br')} {QUESTION}", "br", "s2"),
        # The email address is synthetic.
        (104, f"{generate_text(104, 50)} mika@post.example", "ka", None),
    ]
    edge_case_rows = [
        (doc_id, text, None, None) for doc_id, text in make_edge_case_texts()
    ]
    rows = [
        (*row, row[1] and len(row[1]) or None)
        for row in clean_rows + dirty_rows + edge_case_rows
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    folder = write_tables(spark, tmp_path, docs)
    columns = docs.columns

    expected_ids = {row[0] for row in rows}
    dropped_ids_by_stage = [
        {100, 9001, 9002, 9003, 9005, 9006},
        {101, 102},
        {103},
        set(),
    ]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = materialise(stage(spark, docs, folder))
        expected_ids -= dropped_ids
        assert docs.columns == columns
        assert {row.doc_id for row in docs.select("doc_id").collect()} == expected_ids

    retained_rows = docs.collect()
    texts = {row.doc_id: row.text for row in retained_rows}
    assert [texts[n] for n in range(40)] == [row[1] for row in clean_rows]
    assert texts[104] == f"{generate_text(104, 50)} [EMAIL]"
    assert all(
        row.n_chars == len(row.text) and row.spans == "spans" for row in retained_rows
    )
    assert sum(row.doc_id == 9007 for row in retained_rows) == 2

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    retained_words, mixed_words = (
        sum(len(row.text.split()) for row in output)
        for output in (retained_rows, mixed_rows)
    )
    assert mixed_words == pytest.approx(1.5 * retained_words, abs=3)


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, table(spark, DOCUMENT_SCHEMA))
    )
    assert result.collect() == [] and result.columns[:2] == ["doc_id", "text"]

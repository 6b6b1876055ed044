import pytest
from pyspark.errors import SparkRuntimeException

from rainledger.llm.stages import apply_stages, run_stages
from rainledger.sources import storage
from tests.llm.corpus import TEXT_SCHEMA, table


def keep_even(spark, docs, folder):
    return docs.filter("doc_id % 2 = 0")


def double(spark, docs, folder):
    return docs.union(docs)


def fail_while_writing(spark, docs, folder):
    return docs.filter("assert_true(doc_id < 0) IS NULL")


def test_keeps_only_latest_result_in_shared_folder(spark, tmp_path):
    def list_tables():
        return set(storage.glob_paths(spark, storage.get_shared_folder(spark)))

    def materialise_and_double(spark, docs, folder):
        table_counts.append(len(list_tables() - initial_tables))
        return storage.materialise(docs).union(docs)

    table(spark, TEXT_SCHEMA, [(1, "text")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    initial_tables, table_counts = list_tables(), []
    result = apply_stages(
        spark, [("double", materialise_and_double)] * 4, str(tmp_path)
    )
    assert table_counts == [0, 1, 1, 1] and len(list_tables() - initial_tables) == 1
    assert result.count() == 16
    assert spark.read.parquet(f"{tmp_path}/documents.parquet").count() == 1


def test_resumes_failed_run_and_recomputes_on_new_input(spark, tmp_path):
    def append_input(table_name, ids):
        df = table(spark, TEXT_SCHEMA, [(n, "text") for n in ids])
        df.write.parquet(f"{tmp_path}/in/{table_name}.parquet", mode="append")

    def run_pipeline(second_stage):
        stages = [("even", keep_even), ("second", second_stage)]
        results = run_stages(
            spark, stages, f"{tmp_path}/in", f"{tmp_path}/out", ["benchmark"]
        )
        return [(result.rows_in, result.rows_out, result.reused) for result in results]

    append_input("documents", range(5))
    append_input("benchmark", [0])
    with pytest.raises(SparkRuntimeException):
        run_pipeline(fail_while_writing)
    assert run_pipeline(double) == [(5, 3, True), (3, 6, False)]
    assert run_pipeline(fail_while_writing) == [(5, 3, True), (3, 6, True)]

    append_input("benchmark", [1])
    assert run_pipeline(double) == [(5, 3, False), (3, 6, False)]
    append_input("documents", [6])
    assert run_pipeline(double) == [(6, 4, False), (4, 8, False)]

import pytest

from rainledger.sources import storage


def get_table_directory(df):
    return df.inputFiles()[0].rpartition("/")[0]


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark, tmp_path):
    existing_df = storage.materialise(spark.range(3))
    with storage.scratch(spark):
        outer_df = storage.materialise(existing_df)
        with storage.scratch(spark):
            inner_dir = get_table_directory(storage.materialise(outer_df))
        assert not storage.exists(spark, inner_dir)
        named_df = storage.materialise(outer_df, f"{tmp_path}/named")
    assert not storage.exists(spark, get_table_directory(outer_df))
    assert existing_df.count() == named_df.count() == 3


def test_scratch_scope_cleans_up_on_error_and_preserves_later_tables(spark):
    with pytest.raises(RuntimeError), storage.scratch(spark):
        table_dir = get_table_directory(storage.materialise(spark.range(3)))
        raise RuntimeError("stopped")
    later_df = storage.materialise(spark.range(3))
    with storage.scratch(spark):
        assert not storage.exists(spark, table_dir)
    assert later_df.count() == 3

import pytest

from rainledger.operators import sieve


def make_join_inputs(spark, n_keys):
    df, keys_df = (
        spark.range(n).selectExpr("nullif(id, 0) AS key") for n in (20_000, n_keys)
    )
    candidates, unmatched = (
        [row.key for row in split_df.collect()]
        for split_df in sieve.split(df, keys_df, "key")
    )
    assert len(candidates + unmatched) == len({*candidates, *unmatched}) == 20_000
    assert {key or None for key in range(n_keys)} <= set(candidates)
    return candidates, unmatched


@pytest.mark.parametrize("n_keys", [0, 1, 3000])
def test_filter_has_few_false_positives(spark, n_keys):
    candidates, _ = make_join_inputs(spark, n_keys)
    assert len(candidates) <= 1.1 * n_keys


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MOST_LINES", 1)
    candidates, unmatched = make_join_inputs(spark, 3000)
    assert len(candidates) > len(unmatched)


def test_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        sieve.split(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")

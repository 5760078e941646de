"""Small computed tables."""

from zonegap.session import small_table


def test_small_tables_start_no_workers(spark):
    rows = [("a", 1, 0.5), ("b", None, float("nan")), (None, 3, None)]
    df = small_table(spark, rows, "name string, n bigint, value double")
    assert "Python" not in df._jdf.queryExecution().toRdd().toDebugString()
    assert str([tuple(r) for r in df.collect()]) == str(rows)
    assert small_table(spark, [], "n int, value double").dtypes == [("n", "int"), ("value", "double")]
    assert small_table(spark, [], "n int, value double").count() == 0

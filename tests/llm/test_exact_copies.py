import os

import duckdb
import pytest

from zonegap.llm.exact_copies import DOCUMENT_EXACT_COPIES_SQL, DigestIndex, document_exact_copies, settle_copies

SCHEMA = "doc_id long, text string, digest string"


def settled(frame):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in frame.collect()}


def test_equals_plain_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    found = document_exact_copies(spark, folder)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(con.sql(DOCUMENT_EXACT_COPIES_SQL).fetchall())


def test_case_nulls_ties_and_clashing_columns(spark):
    docs = spark.createDataFrame(
        [(1, "Één Text", "x"), (2, "één Text", "x"), (3, "Één tEXT", "x"), (4, None, "x"), (5, "", None), (None, "", "x"), (6, "a", "x"), (6, "a", "x"), (None, "b", "x")],
        SCHEMA,
    )
    rows = sorted(map(tuple, settle_copies(docs).drop("text_sha256").collect()), key=str)
    assert rows == sorted(
        [(1, 3, 2, False), (3, 3, 2, True), (2, 2, 1, True), (4, 5, 3, False), (5, 5, 3, True), (None, 5, 3, False), (6, 6, 2, True), (6, 6, 2, False), (None, None, 1, True)],
        key=str,
    )
    assert settle_copies(docs.limit(0)).count() == 0


def test_frequent_texts_meet_no_single_task(spark):
    docs = spark.range(0, 3000, 1, 8).selectExpr("id AS doc_id", "if(id % 3 = 0, 'Copied', concat('text ', id div 2)) AS text")
    rows = {r.doc_id: r for r in settle_copies(docs).collect()}
    assert len(rows) == 3000
    assert all(r.keep_id == 2997 and r.group_size == 1000 and r.kept == (i == 2997) for i, r in rows.items() if i % 3 == 0)
    assert rows[4].keep_id == 5 and rows[7].kept


def test_later_batches_meet_the_stored_index(spark, tmp_path):
    path = str(tmp_path / "index")
    DigestIndex.create(spark, path, buckets=4)
    first = spark.createDataFrame([(1, "one", ""), (2, "two", ""), (3, "TWO", "")], SCHEMA)
    assert settled(settle_copies(first, path)) == {(1, 1, 1, True), (2, 3, 2, False), (3, 3, 2, True)}
    spark.sql(f"DROP TABLE {DigestIndex(spark, path).name}")  # as in a new session: only the folder is left
    second = spark.createDataFrame([(8, "two", ""), (9, "new", "")], SCHEMA)
    assert settled(settle_copies(second, path)) == {(8, 3, 1, False), (9, 9, 1, True)}
    assert settled(settle_copies(first, path)) == {(1, 1, 1, True), (2, 3, 2, False), (3, 3, 2, True)}
    assert DigestIndex.open(spark, path).table().count() == 3


def test_index_side_is_not_shuffled(spark, tmp_path):
    index = DigestIndex.create(spark, str(tmp_path / "index"), buckets=4)
    batch = spark.range(10).selectExpr("unhex(sha2(string(id), 256)) AS digest", "id AS keep_id")
    plan = batch.join(index.table().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("text", ["x" * 3_000_000, "é" * 1_000_000])
def test_very_long_texts(spark, text):
    rows = settle_copies(spark.createDataFrame([(1, text, ""), (2, text.upper() if text.isascii() else text, "")], SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id) for r in rows} == {(1, 2), (2, 2)}

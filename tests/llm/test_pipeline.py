import os

import corpus_pipeline


def test_stages_narrow_the_corpus_and_keep_its_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder).checkpoint()
        assert result.columns == docs.columns + ["token_ids"] * (number == 4)
        assert 0 < result.count() <= rows
        docs, rows = result, result.count()
    assert corpus_pipeline.run(spark, folder).count() == rows

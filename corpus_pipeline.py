"""Corpus preparation in five stages: from raw documents to token ids of clean, distinct text.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame. ``run`` writes every stage's
result as Parquet and reads it again for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.llm.byte_bpe import encode_documents
from zonegap.llm.contamination import remove_contaminated
from zonegap.llm.fertility import keep_good_texts
from zonegap.llm.simhash import one_per_group
from zonegap.llm.substrings import remove_repeated_passages
from zonegap.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike prose to a public vocabulary."""
    return keep_good_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; documents stay, ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs).withColumn("text", F.when(F.col("text").isNotNull(), F.col("repeats.text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts; the result has the documents' columns and ``token_ids``."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark texts", benchmark_texts),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the last stage's table."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

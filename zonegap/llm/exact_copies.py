"""Exact copies by a persistent digest index: new texts are settled against all texts seen before.

The index is a table of text digests, bucketed and sorted by digest. A batch of documents is reduced to one
row per digest, met with the index by a sort-merge anti-join that moves only the batch, and its new digests are
appended. Every document then learns from the index which one of its text stays. Digests that hold more than
a fixed share of the batch are joined by broadcast: there can only be a fixed number of them, and no task gets
all copies of one text. Everything is a DataFrame or SQL operation.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.session import run_folder

#: Digests of one bucket of a new index, about.
ROWS_PER_BUCKET = 4_000_000
#: A text is frequent if it has more than this share of a batch's rows; fewer than 1 / FREQUENT_SHARE texts can.
FREQUENT_SHARE = 1 / 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """The text with A-Z as a-z and all other characters as they are; null as empty."""
    text = F.coalesce(text, F.lit(""))
    # Plain lower-casing is much faster, and does the same where all characters are ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


@dataclass(frozen=True)
class DigestIndex:
    """Digests of the texts seen so far, each with the id of the document that stays."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        """Name in the session's catalog; the data stay at the path when the session ends."""
        return f"digest_index_{hashlib.sha1(self.path.encode()).hexdigest()[:16]}"

    @classmethod
    def create(cls, spark: SparkSession, path: str, buckets: int, id_type: str = "bigint") -> DigestIndex:
        """A new, empty index in a folder that all executors share."""
        spark.range(1).select(F.lit(buckets).alias("buckets"), F.lit(id_type).alias("id_type")).write.parquet(f"{path}/layout")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> DigestIndex:
        """An index that this or an earlier session has created."""
        index, layout = cls(spark, path), spark.read.parquet(f"{path}/layout").first()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {index.name} (digest BINARY, keep_id {layout.id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {layout.buckets} BUCKETS LOCATION '{path}/digests'"
        )
        return index

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, texts: DataFrame) -> None:
        """Add the digests that the index lacks. ``texts`` has digest and keep_id, one row per digest."""
        fresh = texts.select("digest", "keep_id").join(self.table().hint("merge"), "digest", "left_anti")
        fresh.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, SHA-256 of the folded text, and a number that tells rows with equal ids apart."""
    digest = F.unhex(F.sha2(fold_ascii(F.col(text_col)).cast("binary"), 256))
    return docs.select(F.col(id_col).alias("id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row"))


def settle_copies(docs: DataFrame, index_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id (``id_col``), keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of equal texts in a
    batch the row with the largest id stays (a null id comes last, one of several rows with that id stays).
    Texts that the index at ``index_path`` knows from an earlier batch are dropped in favour of the document named
    there. A document that comes again under the id that stays is kept again, so that a batch can be repeated
    after a failure. ``group_size`` counts the batch's rows. Without a path, the batch gets an index of its own.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "exact-copies")
    text_digests(docs, id_col, text_col).write.parquet(f"{folder}/rows")  # long texts are read once
    rows = spark.read.parquet(f"{folder}/rows")
    newest = F.max(F.struct("id", "row"))
    texts = rows.groupBy("digest").agg(newest.alias("newest"), F.count(F.lit(1)).alias("group_size"))
    texts.select("digest", F.col("newest.id").alias("keep_id"), F.col("newest.row").alias("keep_row"), "group_size").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    if index_path is None:
        buckets = max(8, -(-texts.count() // ROWS_PER_BUCKET))
        index = DigestIndex.create(spark, f"{folder}/index", buckets, rows.schema["id"].dataType.simpleString())
    else:
        index = DigestIndex.open(spark, index_path)
    index.append(texts)

    known = index.table().select("digest", F.col("keep_id").alias("known_id"))
    settled = texts.join(known.hint("merge"), "digest").select(
        "digest", "group_size", F.col("known_id").alias("keep_id"),
        F.when(F.col("keep_id").eqNullSafe(F.col("known_id")), F.col("keep_row")).alias("keep_row"),
    )
    many = F.col("group_size") > rows.count() * FREQUENT_SHARE + 100
    frequent = F.broadcast(settled.where(many))
    named = rows.join(frequent, "digest").unionByName(
        rows.join(F.broadcast(texts.where(many).select("digest")), "digest", "left_anti").join(settled.where(~many), "digest")
    )
    return named.select(
        F.col("id").alias(id_col), "keep_id", F.col("group_size").cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return settle_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))


#: The same in plain SQL over a table ``documents``.
DOCUMENT_EXACT_COPIES_SQL = """
WITH folded AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM folded
WINDOW same AS (PARTITION BY text_sha256)
"""

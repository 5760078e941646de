"""Token-id files: ids of whole corpora in bit planes, compressed plane by plane, with a chunk index.

Ids are cut into blocks of fixed size. A block is transposed into bit planes (all lowest bits, then all
second bits, and so on), planes that no id uses are left out, and each plane is compressed with zstandard:
high planes of a vocabulary are nearly constant and shrink to almost nothing. A file row is a chunk of
whole documents: the chunk index (shard, position of its first id in the shard, documents and their
lengths) beside the planes of its blocks. Any chunk can be read alone. The rows are Parquet, so writes
are committed by Spark and survive lost executors, on any store that Spark can write to.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonegap.session import run_folder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
#: Words and their stems remembered per worker; a stem costs a call of the tokenizer, a word only a lookup.
MAX_CACHED_WORDS = 300_000
MAX_CACHED_STEMS = 800_000
#: ASCII marks that always end a run of letters; the apostrophe can begin a contraction and is left out.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

CHUNK_SCHEMA = "shard int, first_id long, doc_ids array<long>, lengths array<long>, blocks array<struct<n_ids: int, planes: array<binary>>>"


def pack_block(ids: np.ndarray) -> list[bytes]:
    """Compressed bit planes of a block of unsigned 32-bit ids, lowest bit first."""
    width = int(ids.max(initial=0)).bit_length()
    bits = np.unpackbits(np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(plane.tobytes()) for plane in np.packbits(np.ascontiguousarray(bits[:, :width].T), axis=1, bitorder="little")]


def unpack_block(n_ids: int, planes: list[bytes]) -> np.ndarray:
    """Ids of a block, from its planes."""
    expand = zstandard.ZstdDecompressor().decompress
    bits = np.zeros((32, n_ids), np.uint8)
    for at, plane in enumerate(planes):
        bits[at] = np.unpackbits(np.frombuffer(expand(plane), np.uint8), count=n_ids, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u4").ravel()


class WordEncoder:
    """Ids of whole texts for a lower-case vocabulary that drops white space, so that each word is encoded on its own.

    Words seen before are looked up. A batch's new words go to the tokenizer together, without their closing marks.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    @staticmethod
    def _cut(word: str) -> tuple[str, str]:
        """A word without its closing marks, and the marks; a run of letters always ends before them."""
        stem = word.rstrip(MARKS)
        if len(stem) < len(word) and (stem if stem.isascii() else normalize("NFC", stem.lower()))[-1:].isalpha():
            return stem, word[len(stem) :]
        return word, ""

    def _learn(self, pieces: list[str]) -> None:
        """Encode new stems and marks. Plain words, of which each ends in one word-end token, share calls."""
        plain, other = [], []
        for piece in pieces:
            (plain if piece.isalpha() and max(piece) < "\u0250" and piece.lower().isalpha() else other).append(piece)
        groups = [plain[at : at + 200] for at in range(0, len(plain), 200)]
        for group, e in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(e.ids, np.uint32)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) != len(group):
                other += group
                continue
            packed = ids.tobytes()
            self.stems.update((piece, packed[4 * at : 4 * end]) for piece, at, end in zip(group, [0, *ends[:-1]], ends, strict=True))
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.stems.update((piece, np.array(e.ids, np.uint32).tobytes()) for piece, e in zip(other, found, strict=True))

    def _words(self, text: str) -> list[str] | None:
        """The text's words with ASCII capitals folded; None for texts that may hold an added token, which is matched unfolded."""
        folded = text.encode().lower().decode()
        if any(token in folded for token in self.added):
            return None
        return folded.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self._words(text) for text in texts]
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        if len(self.stems) > MAX_CACHED_STEMS:
            self.stems.clear()
        parts = {word: self._cut(word) for word in set().union(*(words for words in split if words)).difference(self.known)}
        self._learn(list({part for pair in parts.values() for part in pair}.difference(self.stems)))
        known, stems = self.known, self.stems
        known.update([(word, stems[stem] + stems[tail]) for word, (stem, tail) in parts.items()])
        return [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            if words is None
            else np.frombuffer(b"".join([known[word] for word in words]), np.uint32)
            for text, words in zip(texts, split, strict=True)
        ]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def _chunk(shard: int, first_id: int, doc_ids: list, arrays: list[np.ndarray]) -> dict:
    ids = np.concatenate(arrays)
    blocks = [ids[at : at + BLOCK_IDS] for at in range(0, len(ids), BLOCK_IDS)]
    return {
        "shard": shard,
        "first_id": first_id,
        "doc_ids": doc_ids,
        "lengths": [len(a) for a in arrays],
        "blocks": [{"n_ids": len(b), "planes": pack_block(b)} for b in blocks],
    }


def _write_chunks(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer_json), TaskContext.get().partitionId()
        doc_ids, arrays, held, written = [], [], 0, 0
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), texts, strict=True):
                    doc_ids.append(doc_id)
                    arrays.append(np.append(ids, end))
                    held += len(ids) + 1
                    if held >= CHUNK_IDS:
                        yield pa.RecordBatch.from_pylist([_chunk(shard, written, doc_ids, arrays)], _ARROW)
                        written, doc_ids, arrays, held = written + held, [], [], 0
        if arrays:
            yield pa.RecordBatch.from_pylist([_chunk(shard, written, doc_ids, arrays)], _ARROW)

    return run


_ARROW = pa.schema(
    [
        ("shard", pa.int32()),
        ("first_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))]))),
    ]
)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all whole texts in ascending id order, each document closed by ``end_id``.

    Null and empty texts give the end id alone. Rows without an id come first; rows with equal ids keep
    any order among themselves. Overwrites ``path``. Special tokens are not added.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    ordered = docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(_write_chunks(tokenizer_json, end_id), CHUNK_SCHEMA).write.mode("overwrite").option("compression", "none").parquet(path)


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            chunk = batch.slice(row, 1).to_pylist()[0]
            ids = np.concatenate([unpack_block(b["n_ids"], b["planes"]) for b in chunk["blocks"]])
            lengths = np.array(chunk["lengths"], np.int64)
            ends = np.cumsum(lengths)
            for at in range(0, len(lengths), 256):
                some = slice(at, at + 256)
                first = ends[at] - lengths[at]
                last = ends[some][-1]
                offsets = np.concatenate([[0], ends[some] - first]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([chunk["shard"]] * (len(offsets) - 1), pa.int32()),
                        pa.array(chunk["doc_ids"][some], pa.int64()),
                        pa.array(chunk["first_id"] + ends[some] - lengths[some]),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[first:last].astype(np.int64))),
                    ],
                    ["shard", "doc_id", "start", "ids"],
                )


def _with_global_start(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Turn positions within a shard into positions within all files; there is one row of totals per shard."""
    totals = spark.read.parquet(path).select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    shards = totals.groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "shard").withColumn("start", F.col("start") + F.col("base")).drop("shard", "base")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token-id files: doc_id, start (ids before it in all files) and ids (array of long)."""
    return _with_global_start(spark, path, spark.read.parquet(path).mapInArrow(_read_chunks, "shard int, doc_id long, start long, ids array<long>"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read_chunks(batches):
        lists = batch.column(3)
        values, offsets = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())], ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and the CRC-32 of its ids as little-endian 32-bit integers."""
    return _with_global_start(spark, path, spark.read.parquet(path).mapInArrow(_checksums, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to token-id files of this run, read them back and return their digests."""
    path = run_folder(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer)
    return token_file_digests(spark, path)

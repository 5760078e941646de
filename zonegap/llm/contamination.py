"""Benchmark texts inside training documents, found through a distributed positional inverted index.

The index is a table of segments. A segment holds the postings of a few hundred documents: its distinct
terms and, for each term, the sorted word positions at which it occurs. It is split by documents, so building
it moves no text between machines and no frequent term gathers in one place. A phrase is looked up in each
segment from its rarest term: that term's positions, shifted to the phrase's start, are intersected with
the shifted lists of the other terms, next rarest first. Nearly all phrases end at a term that the segment
lacks. Test items are packed into blocks of bounded size, one pass over the index each.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from zonegap.llm.words import ALPHANUMERIC, block_words, text_blocks, word_hashes
from zonegap.session import run_folder

WINDOW = 13
SEGMENT_BYTES = 1 << 21
BLOCK_WORDS = 2_000_000
#: Positions left free between documents, so that no phrase and no neighbourhood spans two of them.
GAP = 64

INDEX_SCHEMA = "segment string, doc_ids array<string>, n_words array<long>, terms binary, counts binary, positions binary"
_INDEX_NAMES = ["segment", "doc_ids", "n_words", "terms", "counts", "positions"]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for row, block, bounds in text_blocks(batch.column(1), SEGMENT_BYTES):
            _, _, hashes, first = block_words(block, bounds, ALPHANUMERIC, fold=True)
            words = np.diff(first)
            positions = np.arange(len(hashes)) + np.repeat(np.arange(len(words)) * GAP, words)
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes, return_counts=True)
            packed = [terms.tobytes(), counts.astype(np.int32).tobytes(), positions[order].astype(np.int32).tobytes()]
            doc_ids = pa.array([ids.slice(row, len(words)).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), doc_ids, pa.array([words]), *(pa.array([p]) for p in packed)], _INDEX_NAMES)


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the positional index of all whole texts (runs of ASCII letters, digits and non-ASCII characters; A-Z folded).

    Null and empty texts are listed without words. Overwrites ``path``; other columns are ignored.
    """
    docs.select(F.col(id_col).cast("string"), text_col).mapInArrow(_segments, INDEX_SCHEMA).write.mode("overwrite").parquet(path)


def _item_blocks(items: Iterable[Row]) -> Iterator[tuple[list[str], dict[int, tuple[np.ndarray, np.ndarray]]]]:
    """Blocks of items: their ids, and by phrase length the phrases' terms and the number of each phrase's item."""
    ids: list[str] = []
    phrases: dict[int, tuple[list, list]] = {}
    held = 0
    for item_id, text in items:
        _, _, hashes = word_hashes(np.frombuffer((text or "").encode(), np.uint8), ALPHANUMERIC, fold=True)
        if not len(hashes):
            continue
        size = min(WINDOW, len(hashes))
        terms, numbers = phrases.setdefault(size, ([], []))
        terms.append(np.lib.stride_tricks.sliding_window_view(hashes, size))
        numbers.append(np.full(len(terms[-1]), len(ids)))
        ids.append(item_id)
        held += len(hashes)
        if held >= BLOCK_WORDS:
            yield ids, {n: (np.concatenate(t), np.concatenate(i)) for n, (t, i) in phrases.items()}
            ids, phrases, held = [], {}, 0
    if ids:
        yield ids, {n: (np.concatenate(t), np.concatenate(i)) for n, (t, i) in phrases.items()}


class Segment:
    """Postings of one segment, with membership tests for many (term, position) pairs at once."""

    def __init__(self, terms: bytes, counts: bytes, positions: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        self.counts = np.frombuffer(counts, np.int32).astype(np.int64)
        self.positions = np.frombuffer(positions, np.int32).astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.span = int(self.positions.max(initial=0)) + GAP + 1
        self.keys = np.repeat(np.arange(len(self.terms)), self.counts) * self.span + self.positions

    def _within(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether a term has a posting from low to high."""
        at = np.searchsorted(self.keys, term * self.span + np.maximum(low, 0))
        return (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] <= term * self.span + high)

    def find(self, phrases: np.ndarray, near: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Matches of phrases (rows of terms): number of the phrase, and its first position.

        With ``near``, the terms may come in any order within so many words of the phrase's rarest term,
        and the position is that term's.
        """
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.terms):
            return nothing
        at = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        phrase = np.flatnonzero((self.terms[at] == phrases).all(axis=1))
        if not len(phrase):
            return nothing
        terms = at[phrase]
        order = np.argsort(self.counts[terms], axis=1, kind="stable")  # offsets in the phrase, rarest term first
        rarest = np.take_along_axis(terms, order[:, :1], 1)[:, 0]
        n = self.counts[rarest]
        row = np.repeat(np.arange(len(phrase)), n)
        posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[rarest], n)
        place = self.positions[posting] - (order[row, 0] if near is None else 0)
        for step in range(1, phrases.shape[1]):
            offset = order[row, step]
            term = terms[row, offset]
            low, high = (place + offset, place + offset) if near is None else (place - near, place + near)
            keep = self._within(term, low, high)
            row, place = row[keep], place[keep]
        return phrase[row], place


def _matches(block, near: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, phrases = block.value
        for batch in batches:
            for record in batch.to_pylist():
                segment = Segment(record["terms"], record["counts"], record["positions"])
                words = np.array(record["n_words"], np.int64)
                first = np.cumsum(words) - words + np.arange(len(words)) * GAP
                found = set()
                for size, (terms, items) in phrases.items():
                    phrase, place = segment.find(terms, near)
                    doc = np.searchsorted(first, place, "right") - 1
                    # Empty documents share no position with others, since each has a gap of its own.
                    found.update(zip(doc.tolist(), items[phrase].tolist(), (place - first[doc]).tolist(), [size if near is None else 1] * len(doc), strict=True))
                if found:
                    doc, item, start, size = zip(*sorted(found), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([record["segment"]] * len(doc)), pa.array(doc, pa.int32()), pa.array([ids[i] for i in item], pa.string()), pa.array(start, pa.int64()), pa.array(np.add(start, size), pa.int64())],
                        ["segment", "doc", "item_id", "start", "end"],
                    )

    return run


def find_items(index: DataFrame, items: DataFrame, near: int | None = None) -> DataFrame:
    """Places where 13 consecutive words of an item occur: segment, doc (number in it), item_id, start and end word.

    ``items`` has an id and a text. Shorter items count as one phrase; items without an id or without words
    never match. ``near`` (at most 63) asks for proximity instead of phrases: all words of the window occur
    within so many words of its rarest one, whose place is returned.
    """
    if near is not None and not 0 < near < GAP:
        raise ValueError(f"near must lie between 1 and {GAP - 1}")
    spark = index.sparkSession
    rows = items.toDF("item_id", "text").select(F.col("item_id").cast("string"), "text").dropna()
    schema = "segment string, doc int, item_id string, start long, end long"
    passes = [index.mapInArrow(_matches(spark.sparkContext.broadcast(block), near), schema) for block in _item_blocks(rows.toLocalIterator())]
    return reduce(DataFrame.union, passes) if passes else spark.createDataFrame([], schema)


def contamination(index: DataFrame, items: DataFrame) -> DataFrame:
    """One row per indexed document: doc_id (string), n_words, n_hit, item_ids (sorted) and contaminated.

    A word is hit if any occurrence of an item's 13-word window covers it. A document is contaminated if
    at least one word in twenty is hit.
    """
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        spans, none, lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"))
    )
    hits = find_items(index, items).groupBy("segment", "doc").agg(covered["n"].alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    docs = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "d"))
    joined = docs.join(hits, ["segment", "doc"], "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        F.col("d.doc_ids").alias("doc_id"),
        F.col("d.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("d.n_words"))).alias("contaminated"),
    )


def _judged(docs: DataFrame, items: DataFrame) -> DataFrame:
    path = run_folder(docs.sparkSession, "word-index")
    write_index(docs, path)
    return contamination(docs.sparkSession.read.parquet(path), items)


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text worth mention, columns unchanged. Rows with a null doc_id stay."""
    bad = _judged(docs, items).where("contaminated").select(F.col("doc_id").cast("long").alias("_bad_id"))
    return docs.join(bad, docs["doc_id"] == bad["_bad_id"], "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    judged = _judged(spark.read.parquet(f"{data_dir}/documents.parquet"), items)
    return judged.select(
        F.col("doc_id").cast("long"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )

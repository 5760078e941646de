"""Repeated passages across a corpus, found by comparing hashes of fixed windows of words.

A passage repeats if a window of ``min_words`` words occurs twice. Comparing all windows would shuffle a row for
every word, so most are settled before:

1. Every window holds a phrase of eight words that is lowest by hash; these phrases (one word in twelve) stand
   for all windows. If a phrase occurs once, no window around it repeats, and it is dropped.
2. A phrase whose whole surroundings repeat is settled at once: all windows around it repeat.
3. Only for the rest, at the borders of repeats, are the windows themselves filed by a hash of all their words and
   sorted; equal neighbours are repeats.

Groups are read in sorted order, one row at a time, so their size doesn't matter for memory. A phrase that
is frequent within a batch is settled there, and one row stands for it in the shuffle, so passages that a large
part of the corpus shares don't gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.llm.words import block_words, span_hashes, text_blocks, window_hashes

MIN_WORDS = 35
PHRASE_WORDS = 8

WHOLE, OPEN = 1, 2


def _phrases(hashes: np.ndarray, first: np.ndarray, min_words: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows within one text, each window's phrase, and the hashes of all phrases."""
    phrases = window_hashes(hashes, size)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.arange(max(0, len(hashes) - min_words + 1))
    starts = starts[row[starts] == row[starts + min_words - 1]]
    if not len(starts):
        return starts, starts, phrases
    lowest = np.lib.stride_tricks.sliding_window_view(phrases, min_words - size + 1)[starts].argmin(axis=1)
    return starts, starts + lowest, phrases


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], list(columns))


def _first_of(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows with composite keys: whether a row is the first with its key, and how many rows have the key."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    starts = np.flatnonzero(new)
    counts = np.repeat(np.diff(np.append(starts, len(order))), np.diff(np.append(starts, len(order))))
    first, times = np.zeros(len(order), bool), np.zeros(len(order), np.int64)
    first[order[starts]] = True
    times[order] = counts
    return first, times


def _list_phrases(text_col: str, min_words: int, size: int):
    """Documents to one row per phrase that stands for windows: group, around, key, mark.

    ``mark`` holds the phrase's position times four, plus flags for what the batch already settled. Phrases
    met twice in the batch are known to repeat. They are grouped by their surroundings, which spreads them,
    and one row without a position tells the phrase's own group that it repeats. That row's surroundings equal
    no others, so the group's rows stay open and meet the windows that were grouped elsewhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column("_key").to_numpy(), []
            for row, block, bounds in text_blocks(batch.column(text_col)):
                _, _, hashes, first = block_words(block, bounds)
                _, owners, phrases = _phrases(hashes, first, min_words, size)
                at = np.unique(owners)
                text = np.searchsorted(first, at, "right") - 1
                low, high = np.maximum(at - (min_words - size), first[text]), np.minimum(at + min_words, first[text + 1])
                around = span_hashes(hashes, low, high) ^ (at - low).astype(np.uint64)
                found.append((phrases[at], around, keys[row + text], at - first[text]))
            if not found:
                continue
            phrase, around, key, at = (np.concatenate(x) for x in zip(*found, strict=True))
            if not len(phrase):
                continue
            first_phrase, times = _first_of(phrase)
            first_around, alike = _first_of(phrase, around)
            known = times > 1
            # Equal surroundings within the batch: all rows but one are settled here and need no partner.
            settled = (alike > 1) & ~first_around
            mark = at * 4 + np.where(alike > 1, WHOLE, 0)
            group = np.where(known, around, phrase)
            witness = known & first_phrase
            mark = np.where(known & ~settled, mark + OPEN, mark)
            yield _batch(
                group=np.concatenate([group[~settled], phrase[witness]]),
                around=np.concatenate([around[~settled], np.zeros(witness.sum(), np.uint64)]),
                key=np.concatenate([key[~settled], key[witness]]),
                mark=np.concatenate([mark[~settled], np.full(witness.sum(), -1)]),
            )
            if settled.any():  # a group of their own each, spread by document
                yield _batch(group=key[settled], around=around[settled], key=key[settled], mark=-2 - mark[settled])

    return run


Neighbours = Callable[[list[np.ndarray], np.ndarray, np.ndarray], pa.RecordBatch | None]


def _with_neighbours(n_keys: int, use: Neighbours):
    """Stream sorted rows and tell for each on how many leading key columns it agrees with the row before and after."""

    def agree(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        same, out = np.ones(len(a[0]), bool), np.zeros(len(a[0]), np.int64)
        for x, y in zip(a[:n_keys], b[:n_keys], strict=True):
            same &= x == y
            out += same
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, before = None, 0

        def finish(after: int) -> pa.RecordBatch | None:
            inner = agree([c[1:] for c in rows], [c[:-1] for c in rows])
            return use(rows, np.append(before, inner), np.append(inner, after))

        for batch in batches:
            if not len(batch):
                continue
            new = [c.to_numpy() for c in batch.columns]
            if rows is not None:
                link = int(agree([c[:1] for c in new], [c[-1:] for c in rows])[0])
                if (out := finish(link)) is not None:
                    yield out
                before = link
            rows = new
        if rows is not None and (out := finish(0)) is not None:
            yield out

    return run


def _settle_phrases(rows: list[np.ndarray], before: np.ndarray, after: np.ndarray) -> pa.RecordBatch | None:
    """Keep phrases that repeat: WHOLE if their surroundings do too, OPEN if their windows must be compared.

    Of equal surroundings at least one row stays open, to be met by windows of other surroundings.
    """
    _, _, key, mark = rows
    passed = mark < -1
    mark = np.where(passed, -2 - mark, mark)
    flags = np.where(mark >= 0, mark & 3, 0)
    whole = (flags & WHOLE > 0) | (~passed & ((before == 2) | (after == 2)))
    border = (before == 1) | (after == 1)
    opened = ~passed & (border | ((flags & OPEN > 0) & (before < 2)))
    keep = (mark >= 0) & (whole | opened)
    return _batch(key=key[keep], mark=(mark[keep] >> 2) * 4 + whole[keep] * WHOLE + opened[keep] * OPEN) if keep.any() else None


def _list_suffixes(text_col: str, min_words: int, size: int):
    """Documents with marks to one row per window of an open phrase: two halves of its words, key, position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lists, found = batch.column("_key").to_numpy(), batch.column("_marks"), []
            for row, block, bounds in text_blocks(batch.column(text_col)):
                _, _, hashes, first = block_words(block, bounds)
                marks = lists.slice(row, len(bounds) - 1)
                values = marks.flatten().to_numpy()
                text = np.repeat(np.arange(len(marks)), np.diff(marks.offsets.to_numpy()))
                opened = np.zeros(len(hashes), bool)
                opened[(first[text] + (values >> 2))[values & OPEN > 0]] = True
                starts, owners, _ = _phrases(hashes, first, min_words, size)
                starts = starts[opened[owners]]
                text = np.searchsorted(first, starts, "right") - 1
                half = min_words // 2
                found.append((span_hashes(hashes, starts, starts + half), span_hashes(hashes, starts + half, starts + min_words), keys[row + text], starts - first[text]))
            if not found:
                continue
            head, tail, key, at = (np.concatenate(x) for x in zip(*found, strict=True))
            first, alike = _first_of(head, tail)
            # A window met twice in the batch repeats: one row stands for it, the others only carry their place.
            extra = (alike > 1) & ~first
            yield _batch(head=np.where(extra, key.view(np.uint64), head), tail=tail, key=key, at=np.where(alike > 1, -1 - at, at))

    return run


def _deep_nodes(rows: list[np.ndarray], before: np.ndarray, after: np.ndarray) -> pa.RecordBatch | None:
    """Windows that equal a neighbour in sorted order, or were known to repeat."""
    _, _, key, at = rows
    keep = (before == 2) | (after == 2) | (at < 0)
    return _batch(key=key[keep], at=np.where(at < 0, -1 - at, at)[keep]) if keep.any() else None


def _repeats(keyed: DataFrame, text_col: str, min_words: int) -> DataFrame:
    """Per ``_key``: ``_places``, starts of repeated windows, and as -1 - position phrases with repeated surroundings.

    Each use of ``keyed`` reads all its columns, so that Spark shuffles the texts once and reuses the result.
    """
    size = min(PHRASE_WORDS, min_words)
    phrases = keyed.mapInArrow(_list_phrases(text_col, min_words, size), "group long, around long, key long, mark long")
    settled = phrases.repartition("group").sortWithinPartitions("group", "around").mapInArrow(_with_neighbours(2, _settle_phrases), "key long, mark long")
    opened = settled.groupBy(F.col("key").alias("_key")).agg(F.collect_list("mark").alias("_marks"))
    suffixes = keyed.join(opened.hint("shuffle_hash"), "_key").mapInArrow(_list_suffixes(text_col, min_words, size), "head long, tail long, key long, at long")
    nodes = suffixes.repartition("head", "tail").sortWithinPartitions("head", "tail").mapInArrow(_with_neighbours(2, _deep_nodes), "key long, at long")
    whole = settled.where(F.col("mark").bitwiseAND(WHOLE) > 0).select("key", (-1 - F.shiftright("mark", 2)).alias("at"))
    return whole.union(nodes).groupBy(F.col("key").alias("_key")).agg(F.collect_list("at").alias("_places"))


def _without_repeats(text_col: str, min_words: int, joined: bool):
    """Struct column of a text without its repeated words; ``joined`` puts one space between the words left."""
    size = min(PHRASE_WORDS, min_words)

    @F.arrow_udf("n_words long, n_removed long, text string")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        counts, removed, left = [], [], []
        for row, block, bounds in text_blocks(texts):
            starts, ends, _, first = block_words(block, bounds)
            lists = places.slice(row, len(bounds) - 1)
            values = lists.flatten().to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
            low = np.where(values < 0, -1 - values - (min_words - size), values) + first[text]
            high = np.where(values < 0, -1 - values + min_words, values + min_words) + first[text]
            covered = np.zeros(len(starts) + 1, np.int64)
            np.add.at(covered, np.maximum(low, first[text]), 1)
            np.add.at(covered, np.minimum(high, first[text + 1]), -1)
            gone = np.cumsum(covered[:-1]) > 0
            keep = np.zeros(len(block) + 1, np.int8)
            if joined:
                words = np.flatnonzero(~gone)
                keep[starts[words]] += 1
                keep[ends[words] + 1] -= 1  # with the byte behind the word, which becomes the space
                block[ends[words]] = 0x20
                owner = np.searchsorted(first, words, "right") - 1
                last = words[np.append(owner[1:] != owner[:-1], True)] if len(words) else words
            else:
                # A removed word goes with the white space behind it.
                keep[bounds[:-1]] += 1
                keep[bounds[1:] - 1] -= 1
                row_end = np.repeat(bounds[1:] - 1, np.diff(first))
                behind = np.minimum(np.append(starts[1:], len(block)), row_end)
                np.add.at(keep, starts[gone], -1)
                np.add.at(keep, behind[gone], 1)
                last = starts[:0]
            mask = np.cumsum(keep[:-1], dtype=np.int64) > 0
            mask[ends[last]] = False
            sizes = np.concatenate([[0], np.cumsum(mask)])[bounds]
            data = pa.py_buffer(block[mask].tobytes())
            left.append(pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(sizes.astype(np.int64).tobytes()), data).cast(pa.string()))
            counts.append(np.diff(first))
            removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[first]))
        if not counts:
            return pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))
        columns = [pa.array(np.concatenate(counts)), pa.array(np.concatenate(removed)), pa.concat_arrays(left)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])

    return cut(F.col(text_col), F.col("_places"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, joined: bool = False) -> DataFrame:
    """The table with a struct ``repeats``: n_words, n_removed and the text without repeated passages.

    A word goes if it lies in a window of ``min_words`` words (runs of characters other than ASCII white
    space) whose words also occur in a row anywhere else, in the same or another document; overlapping
    occurrences count. All occurrences go, the first included. Windows are judged on the input. The text left keeps
    its white space, or has one space between words if ``joined``. Null texts count as empty. A row that
    occurs twice repeats itself. An input column ``repeats`` is replaced. Words and windows are compared
    by 64-bit hashes.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    keyed = docs.withColumn("_key", F.xxhash64(id_col, text_col)).repartition("_key")
    found = keyed.join(_repeats(keyed, text_col, min_words).hint("shuffle_hash"), "_key", "left")
    return found.withColumn("repeats", _without_repeats(text_col, min_words, joined)).drop("_key", "_places")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them lie in repeated passages, and a digest of the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_passages(docs, joined=True)
    return cut.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.text", 256).alias("kept_sha256"))

"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

A stated set of anchors meets all rows in blocks. Each block first hands on its best positives per anchor. Once
an anchor's positives are known, each block hands on only the negatives that some positive could take. These
scored pairs are keyed by (anchor, descending score, kind, id) and sorted by the shuffle itself; an iterator then
reads each anchor's pairs in order, opens a window at every positive and hands out the negatives that fall into
it. No task holds an anchor's pairs, and an anchor costs a few rows per block, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonegap.session import run_folder

#: Anchors whose vectors and positives are sent to all tasks together; more anchors take more passes.
ANCHORS_PER_PASS = 4_000
#: Anchors scored against a batch of rows at once; this bounds a worker's memory.
ANCHORS_PER_BLOCK = 256

PAIRS = "anchor_id long, score long, negative boolean, row_id long"
TRIPLES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_EXACT = 2.0**53


def whole_vectors(vectors: pa.ListArray, scale: float, width: int | None = None) -> np.ndarray:
    """Vectors as rows of whole numbers floor(scale * x), cut or filled with zeros to ``width``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out, inside = np.zeros((len(lengths), width)), place < width
    out[row[inside], place[inside]] = flat[inside]
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows; a product beyond 64 bits raises."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < _EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return (whole(a) @ whole(b).T).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, ties by smaller id."""
    if len(scores) > 4 * n:
        near = np.flatnonzero(scores >= -np.partition(-scores, n - 1)[n - 1])
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))[:n]


def _block_scorer(anchors: list, scale: float, pick: Callable) -> Callable:
    """Task function over batches of (id, label, vector); ``pick`` chooses the places to hand on for an anchor."""
    anchor_ids = np.array([a.id for a in anchors], np.int64)
    anchor_labels = np.array([a.label for a in anchors], np.int64)
    width = max((len(a.vector) for a in anchors), default=0)
    matrix = whole_vectors(pa.array([a.vector for a in anchors], pa.list_(pa.float64())), scale, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows = whole_vectors(batch.column(2), scale, width)
            for at in range(0, len(anchors), ANCHORS_PER_BLOCK):
                scores = inner_products(matrix[at : at + ANCHORS_PER_BLOCK], rows)
                same = anchor_labels[at : at + ANCHORS_PER_BLOCK, None] == labels
                found = [pick(at + i, anchor_ids[at + i], scores[i], same[i], ids) for i in range(len(scores))]
                places = np.concatenate(found)
                anchor = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor_ids[at + anchor]), pa.array(scores[anchor, places]), pa.array(~same[anchor, places]), pa.array(ids[places])],
                    names=["anchor_id", "score", "negative", "row_id"],
                )

    return run


def open_windows(pairs: Iterable[tuple], negatives: int, low: int, high: int) -> Iterator[tuple]:
    """Triples from pairs (anchor, -score, negative, id) in order, with only the current anchor's positives in memory."""
    current, windows = None, []
    for anchor, below, negative, row in pairs:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row, -below, 0])
            continue
        for window in windows:
            if window[2] < negatives and low * window[1] <= high * -below:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], -below


def _mine(anchors: list, rows: DataFrame, positives: int, negatives: int, low: int, high: int, scale: float) -> DataFrame:
    spark = rows.sparkSession

    def best_positives(_: int, anchor: int, scores: np.ndarray, same: np.ndarray, ids: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(same & (ids != anchor))
        return places[_best(scores[places], ids[places], positives)]

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")
    matches = rows.mapInArrow(_block_scorer(anchors, scale, best_positives), PAIRS)
    matches = matches.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place").collect()
    limits: dict[int, list[int]] = {}
    for match in matches:
        limits.setdefault(match.anchor_id, []).append(match.score)
    wanted = [sorted(set(limits.get(a.id, []))) for a in anchors]

    def fitting_negatives(at: int, _: int, scores: np.ndarray, same: np.ndarray, ids: np.ndarray) -> np.ndarray:
        places, found = np.flatnonzero(~same & (scores <= max(wanted[at], default=0))), []
        for top in wanted[at]:
            under = scores[places]
            inside = places[(under <= top) & (under >= -(-low * top // high))]
            found.append(inside[_best(scores[inside], ids[inside], negatives)])
        return np.unique(np.concatenate(found)) if found else places[:0]

    near = rows.mapInArrow(_block_scorer(anchors, scale, fitting_negatives), PAIRS)
    pairs = near.unionByName(spark.createDataFrame(matches, PAIRS)).rdd
    keyed = pairs.map(lambda p: ((p.anchor_id, -p.score, p.negative, p.row_id), None))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionAndSortWithinPartitions(parts, lambda key: portable_hash(key[0]))
    return spark.createDataFrame(ordered.mapPartitions(lambda part: open_windows((key for key, _ in part), negatives, low, high)), TRIPLES)


def mine_hard_negatives(
    table: DataFrame, is_anchor: Column | str, id_col: str = "id", vector_col: str = "vector", label_col: str = "label",
    positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: float = 256.0,
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    A row's score is its inner product with the anchor, over components taken as floor(scale * x); higher scores
    come first, ties by smaller id. An anchor's positives are its first ``positives`` other rows of the same label.
    Each takes the first ``negatives`` rows of other labels whose score is at most its own and at least low / high
    of it. A positive that no row fits has no rows in the result.

    Ids and labels are whole numbers. Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part. Missing components of shorter vectors count as zero, and those beyond the longest
    anchor's do not count. Rows that repeat an id count each; an anchor that is repeated is taken once. Other
    columns are ignored.
    """
    spark = table.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"), (F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.label", "r.vector").orderBy("id")
    folder, waiting, paths = run_folder(spark, "hard-negatives"), anchors.toLocalIterator(), []
    while some := list(islice(waiting, ANCHORS_PER_PASS)):
        paths.append(f"{folder}/{len(paths)}")
        _mine(some, rows.drop("anchor"), positives, negatives, low, high, scale).write.parquet(paths[-1])
    return spark.read.schema(TRIPLES).parquet(*paths) if paths else spark.createDataFrame([], TRIPLES)

"""Near-duplicate documents by SimHash: fingerprints, links within a bit distance, connected groups.

Two fingerprints within ``max_bits`` are found through their popcount embedding. Each fingerprint maps to
the number of set bits in each of its 32 two-bit segments. The Manhattan distance of two such vectors is
never more than the bit distance, so a pair within 4 bits is within 2 in the lower or in the upper 16
segments, and then some grid point of that half lies within 1 of both. Every distinct fingerprint is
therefore filed under the grid points next to it (about 50), fingerprints that meet at a point are
compared bit by bit, and only exact matches count. Copies of one text share one fingerprint and are
joined once, so a large group of copies costs no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.session import ensure_checkpoint_dir

HASH_SEED = 42
_LOW_BITS = np.uint64(0x5555555555555555)
_BLOCK = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text's UTF-8 bytes: bit b is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        part = hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(column: str, shingle_words: int = 4):
    """Column of 64-bit SimHash fingerprints of whole texts; null and wordless texts give 0."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = (text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return compute(F.col(column))


def _grid_points(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points near each fingerprint: (point, index of the fingerprint). Bit 32 of a point tells the half."""
    if max_bits > 5:
        raise ValueError("the grid covers distances of up to 5 bits")
    counts = values - ((values >> np.uint64(1)) & _LOW_BITS)  # two-bit fields with values 0 to 2
    index, points, own = np.arange(len(values)), [], []
    for half in (0, 1):
        cell = ((counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)) | np.uint64(half << 32)
        points.append(cell)
        own.append(index)
        for segment in range(16):
            field = (cell >> np.uint64(2 * segment)) & np.uint64(3)
            step = np.uint64(1 << (2 * segment))
            for keep, moved in ((field < 2, cell + step), (field > 0, cell - step)):
                points.append(moved[keep])
                own.append(index[keep])
    return np.concatenate(points), np.concatenate(own)


def _place(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), _BLOCK):
                part = values[at : at + _BLOCK]
                points, own = _grid_points(part, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(points.view(np.int64)), pa.array(part[own].view(np.int64))], ["point", "fp"])

    return run


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) reduced to one link from each member of a connected group to its smallest member."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[root[moved]], nodes[moved]


def _near(points: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact links among fingerprints that share a grid point; rows are sorted by point."""
    found_a, found_b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    ends = np.searchsorted(points, points, "right")
    left = np.flatnonzero(np.arange(1, len(points) + 1) < ends)
    step = 1
    while len(left):
        near = left[np.bitwise_count(values[left] ^ values[left + step]) <= max_bits]
        found_a.append(values[near])
        found_b.append(values[near + step])
        if len(found_a) % 64 == 0:
            a, b = _forest(np.concatenate(found_a), np.concatenate(found_b))
            found_a, found_b = [a], [b]
        step += 1
        left = left[left + step < ends[left]]
    return _forest(np.concatenate(found_a), np.concatenate(found_b))


def _compare(max_bits: int):
    """Reads rows sorted by point; the last point of a batch waits for the next batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(upto: int) -> pa.RecordBatch:
            a, b = _near(points[:upto], values[:upto], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            points = np.concatenate([points, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            if len(points) >= 4 * _BLOCK and points[0] != points[-1]:
                cut = int(np.searchsorted(points, points[-1]))
                yield links(cut)
                points, values = points[cut:], values[cut:]
        if len(points):
            yield links(len(points))

    return run


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect the same groups as all pairs of distinct fingerprints within max_bits.

    ``fingerprints`` has one long column; nulls are ignored. A group of near fingerprints gives a spanning
    set of links, each of which was verified bit by bit or follows from links that were.
    """
    distinct = fingerprints.toDF("fp").where("fp is not null").distinct()
    placed = distinct.mapInArrow(_place(max_bits), "point long, fp long")
    return placed.repartition("point").sortWithinPartitions("point").mapInArrow(_compare(max_bits), "a long, b long")


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest member of each member's connected group: (member, root), for members that have a link.

    Every round, each member takes the smallest root among its neighbours' roots and then its root's own
    root, so chains shorten by half. A round's table is checkpointed in the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("u").alias("member")).agg(F.least(F.min("v"), F.first("u")).alias("root")).checkpoint()
    while True:
        seen = both.join(roots.toDF("v", "near"), "v").groupBy(F.col("u").alias("member")).agg(F.min("near").alias("near"))
        taken = roots.join(seen, "member").select("member", "root", F.least("root", "near").alias("low"))
        jump = roots.toDF("low", "next")
        new = taken.join(jump, "low", "left").select("member", F.col("root").alias("old"), F.least("low", "next").alias("root")).checkpoint()
        roots = new.select("member", "root")
        if new.where("old <> root").isEmpty():
            return roots


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at most ``max_bits`` differing
    bits. Texts without words, null included, have fingerprint zero and link like any other. Repeated rows
    give repeated rows; rows with a null id take part but never name a group that has another id. An empty
    table gives an empty result. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("fp")).checkpoint()
    smallest = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = connected_groups(fingerprint_links(marked.select("fp"), max_bits))
    rooted = smallest.join(groups.withColumnRenamed("member", "fp"), "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fp", "component_id")
    return marked.join(named, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: exactly one row of each group stays, columns unchanged.

    It is the one with the smallest id; rows without an id stay only where no other row of the group has one.
    Rows that share the id are told apart by their text, and of rows with equal id and text any one stays.
    Id and text are compared by a 64-bit hash.
    """
    keyed = docs.withColumn("_row_key", F.xxhash64(id_col, text_col))
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_row_key").alias("key"))
    groups = near_duplicate_groups(keyed.select(order.alias("_row"), text_col), "_row", text_col, shingle_words, max_bits)
    kept = groups.select(F.col("component_id.key").alias("_row_key")).distinct()
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (four-word shingles, at most 4 differing bits)."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))

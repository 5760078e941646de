"""Phrases whose words belong together, per language, found by best-first branch and bound.

A phrase is scored by how often it occurs against how often its two parts do, at its weakest cut. A phrase never
occurs more often than any part of it, so the counts of a phrase and of its outer words bound the score of
everything that it can grow into. All two-word phrases are counted first. Then those with the highest bounds are
opened: one pass over the corpus counts all phrases that are one word longer on either side. This raises the
score that a phrase needs to be reported, and is repeated until no unopened phrase can reach that score, ties
included. Texts are read anew in each pass; what is open travels as a bitmap of fixed size, in which a false hit
only costs a needless count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonegap.llm.words import cut_ranges, spread, text_blocks, word_hashes
from zonegap.session import run_folder

LONGEST = 4
#: Highest possible score; a phrase has it if its parts occur nowhere else.
SCALE = 2_000_000
#: Occurrences that a task gathers before it adds equal ones up.
TALLY_ROWS = 1_000_000
#: Text whose phrases are added up together in memory, about.
BUCKET_BYTES = 8 << 20
#: Bits of the map of open phrases (8 MB), and of one row that it is collected in.
MAP_BITS, ROW_BITS = 1 << 26, 1 << 15

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD_BYTES = ~_BREAKS
_WORD_BYTES[[0x20, 0x09]] = False
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20


def _turned(code: np.ndarray, place: int) -> np.ndarray:
    return code if place == 0 else (code << np.uint64(17 * place)) | (code >> np.uint64(64 - 17 * place))


def _position(phrase: Column) -> Column:
    """Bit of a phrase (an array of up to three word codes) in the map; the tasks compute the same."""
    turned = lambda w, i: F.shiftleft(w, i * 17).bitwiseOR(F.shiftrightunsigned(w, 64 - i * 17))
    code = reduce(lambda a, b: a.bitwiseXOR(b), [F.coalesce(turned(F.get(phrase, i), i) if i else phrase[0], F.lit(0)) for i in range(LONGEST - 1)])
    return code.bitwiseAND(F.lit(MAP_BITS - 1))


class PhraseMap:
    """Fixed-size set of phrases for the tasks; it may say yes by mistake, never no."""

    def __init__(self, phrases: DataFrame):
        bit = _position(F.col("phrase"))
        rows = phrases.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / ROW_BITS).alias("row"))
        self.bits = np.zeros(MAP_BITS // 8, np.uint8)
        for row in rows.agg(F.bitmap_construct_agg(F.col("bit") % ROW_BITS).alias("bits")).collect():  # at most MAP_BITS in all
            self.bits[row.row * ROW_BITS // 8 :][: ROW_BITS // 8] = np.frombuffer(row.bits, np.uint8)

    def holds(self, words: np.ndarray, size: int) -> np.ndarray:
        """For each place, whether the ``size`` words from there on are in the map."""
        n = max(0, len(words) - size + 1)
        code = reduce(np.bitwise_xor, [_turned(words[i : i + n], i) for i in range(size)])
        bit = code & np.uint64(MAP_BITS - 1)
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _added_up(columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows with their counts (the last column) added over equal rows, sorted by a hash, which comes first."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns[:-1]:
        key = spread(key + column.view(np.uint64))
    order = np.argsort(key)
    key, columns = key[order], [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns[:-1]], axis=0)
    starts = np.flatnonzero(new)
    return key[starts], [c[starts] for c in columns[:-1]] + [np.add.reduceat(columns[-1], starts)]


class _Tally:
    """Occurrences of word sequences in one task, added up now and then and handed on in packed buckets."""

    def __init__(self, width: int, bucket_bits: int):
        self.width, self.shift, self.parts, self.rows = width, np.uint64(64 - bucket_bits), [], 0

    def add(self, language: np.ndarray, words: list[np.ndarray], counts: np.ndarray | None = None) -> None:
        filled = [w.view(np.int64) for w in words] + [np.zeros(len(language), np.int64)] * (self.width - len(words))
        self.parts.append([language, *filled, np.ones(len(language), np.int64) if counts is None else counts])
        self.rows += len(language)

    def batches(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """What is ready to go: nothing before enough has been gathered, or all of it at the end."""
        if not self.rows or not last and self.rows < TALLY_ROWS:
            return
        columns, self.parts = [np.concatenate(c) for c in zip(*self.parts, strict=True)], []
        key, columns = _added_up(columns)
        if not last and len(key) < TALLY_ROWS // 2:
            self.parts, self.rows = [columns], len(key)
            return
        self.rows = 0
        bucket = (key >> self.shift).astype(np.int32)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        packed = [np.stack([c[a:b] for c in columns]).tobytes() for a, b in zip(starts, [*starts[1:], len(key)], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array(packed, pa.binary())], names=["bucket", "rows"])


def _sentences(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of a batch's texts: bytes, and per word its start, end, code, piece and language."""
    language = batch.column(0).to_numpy(zero_copy_only=False)
    for row, block, bounds in text_blocks(batch.column(1)):
        for at, end in cut_ranges(block, ~_BREAKS):
            data = block[at:end]
            starts, ends, words = word_hashes(data, _WORD_BYTES, fold=True)
            text = np.searchsorted(bounds, starts + at, "right") - 1
            yield data, starts, ends, words, np.cumsum(_BREAKS[data], dtype=np.int32)[starts], language[row + text]


def count_phrases(texts: DataFrame, least: int, bucket_bits: int, opened: PhraseMap | None = None) -> DataFrame:
    """Counts f, ``least`` or more, of (language, phrase) over all texts; a phrase is an array of word codes.

    Without ``opened``: all single words, all phrases of two words, and each language's total as an empty phrase.
    Else: all phrases that are one word longer, on either side, than one in the map. The counts meet in
    2 ** ``bucket_bits`` buckets, each of which is added up in memory.
    """
    width = 2 if opened is None else LONGEST

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally(width, bucket_bits)
        for batch in batches:
            for _, _, _, words, piece, language in _sentences(batch):
                if opened is None:
                    present, counts = np.unique(language, return_counts=True)
                    tally.add(present, [], counts)
                    tally.add(language, [words])
                for size in [2] if opened is None else [3, 4]:
                    n = max(0, len(words) - size + 1)
                    inside = piece[:n] == piece[size - 1 :][:n]
                    if opened is not None and n:
                        known = opened.holds(words, size - 1)
                        inside &= known[:n] | known[1 : n + 1]
                    at = np.flatnonzero(inside)
                    tally.add(language[at], [words[at + i] for i in range(size)])
                yield from tally.batches()
        yield from tally.batches(last=True)

    names = ["language", *[f"w{i + 1}" for i in range(width)], "f"]

    def add_up(bucket: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(r.as_buffer(), np.int64).reshape(len(names), -1) for r in bucket.column("rows")], axis=1)
        _, columns = _added_up(list(rows))
        kept = (columns[-1] >= least) | (columns[1] == 0)
        return pa.table([pa.array(c[kept]) for c in columns], names=names)

    packed = texts.mapInArrow(gather, "bucket int, rows binary")
    counts = packed.groupBy("bucket").applyInArrow(add_up, ", ".join(f"{n} long" for n in names))
    return counts.select("language", F.filter(F.array(*names[1:-1]), lambda w: w != 0).alias("phrase"), "f")


def _exact(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def _rated(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut (score, k, l, r), the bound of what it can grow into, and its longer rival.

    ``weakest`` is null while a part has not been counted; such a phrase cannot reach the score needed.
    """
    cuts = phrases.select("language", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("phrase", 1, F.col("k")), "right": F.slice("phrase", F.col("k") + 1, LONGEST)})
    cuts = cuts.join(counts.select("language", F.col("phrase").alias("left"), F.col("f").alias("l")), ["language", "left"], "left")
    cuts = cuts.join(counts.select("language", F.col("phrase").alias("right"), F.col("f").alias("r")), ["language", "right"], "left")
    score = F.expr(f"cast({SCALE} as decimal(7,0)) * cast(a as decimal(20,0)) div cast(l + r as decimal(20,0))")
    outer = F.least(F.min(F.when(F.size("left") == 1, F.col("l"))), F.min(F.when(F.size("right") == 1, F.col("r"))))
    rated = cuts.withColumn("score", score).groupBy("language", "phrase", "a").agg(
        F.when(F.count("score") == F.count(F.lit(1)), F.min(F.struct("score", "k", "l", "r"))).alias("weakest"), outer.alias("outer")
    )
    bound = F.expr(f"cast({SCALE} as decimal(7,0)) * cast(a as decimal(20,0)) div cast(outer + a as decimal(20,0))")
    parts = F.array(F.slice("phrase", 1, F.size("phrase") - 1), F.slice("phrase", 2, LONGEST))
    longer = phrases.where(F.size("phrase") > 2).select("language", F.explode(parts).alias("phrase"), "f")
    longer = longer.groupBy("language", "phrase").agg(F.max("f").alias("longer"))
    return rated.withColumn("bound", bound).join(longer, ["language", "phrase"], "left")


def _nth_highest(rows: DataFrame, value: str, n: int) -> DataFrame:
    """(language, least): the n-th highest value of each language that has so many rows, by a histogram of whole numbers."""
    levels = rows.groupBy("language", F.col(value).alias("least")).count()
    above = F.sum("count").over(Window.partitionBy("language").orderBy(F.desc("least")))
    return levels.withColumn("above", above).where(F.col("above") >= n).groupBy("language").agg(F.max("least").alias("least"))


def _word_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(word, text) of the wanted word codes."""
    wanted_map = PhraseMap(wanted.select(F.array("word").alias("phrase")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for data, starts, ends, words, _, _ in _sentences(batch):
                at = np.flatnonzero(wanted_map.holds(words, 1))
                codes, first = np.unique(words[at], return_index=True)
                new = [(int(c), at[i]) for c, i in zip(codes.view(np.int64), first, strict=True) if int(c) not in seen]
                seen.update(c for c, _ in new)
                found = [_FOLD[data[starts[i] : ends[i]]].tobytes().decode("utf-8", "replace") for _, i in new]
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in new], pa.int64()), pa.array(found, pa.string())], names=["word", "text"])

    return texts.mapInArrow(run, "word long, text string").groupBy("word").agg(F.min("text").alias("text")).join(wanted, "word", "left_semi")


def mine_collocations(docs: DataFrame, limit: int = 2000, least_count: int = 30, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The first ``limit`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z), split into pieces at ``.,;:!?`` and line ends, and those into words at spaces and
    tabs. Candidates are phrases of 2 to 4 words of one piece that occur ``least_count`` times or more (a, overlaps
    included). Cutting one in two, its parts occur l and r times and it scores floor(2000000 a / (l + r)); its
    lowest-scoring cut counts, the earliest of several. A candidate is left out if one that contains it occurs at
    least 0.8 times as often. Order: score, then a, both descending, then the phrase by its UTF-8 bytes. n is the
    language's number of words.

    A null language counts as ``und``, a null text as empty. Repeated rows count each time; other columns are
    ignored. Words are told apart by 64-bit hashes.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "collocations")
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("language"), F.col(text_col).alias("text"))
    languages = docs.select(lang.alias("lang")).distinct().withColumn("language", F.xxhash64("lang"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max(2, (text_bytes // BUCKET_BYTES).bit_length())
    size = F.size("phrase")
    count_phrases(texts, least_count, bucket_bits).write.parquet(f"{folder}/counts/0")
    spark.createDataFrame([], "language long, phrase array<long>").write.parquet(f"{folder}/opened/0")

    turn, needed = 0, None
    while True:
        counts = spark.read.parquet(*[f"{folder}/counts/{i}" for i in range(turn + 1)]).dropDuplicates(["language", "phrase"])
        opened = spark.read.parquet(*[f"{folder}/opened/{i}" for i in range(turn + 1)]).withColumn("opened", F.lit(True))
        rated = _rated(counts.where(size > 1), counts.where(size > 0)).join(opened, ["language", "phrase"], "left")
        rated.write.parquet(f"{folder}/rated/{turn}")
        rated = spark.read.parquet(f"{folder}/rated/{turn}")
        dropped = F.coalesce(_exact(F.col("longer")) * 100 >= _exact(F.col("a")) * 80, F.lit(False))
        settled = rated.where(F.col("weakest").isNotNull() & (F.col("opened") | (size == LONGEST)) & ~dropped)
        settled = settled.select("language", "phrase", "a", "weakest.*")
        needed = _nth_highest(settled, "score", limit)
        waiting = rated.where(F.col("opened").isNull() & (size < LONGEST)).join(needed, "language", "left")
        waiting = waiting.where(F.col("least").isNull() | (F.col("bound") >= F.col("least"))).drop("least")
        # A language that lacks phrases opens its best ones, more each time; the others open all that can still get in.
        best = _nth_highest(waiting.join(needed, "language", "left_anti"), "bound", 4 * limit << turn)
        chosen = waiting.join(best, "language", "left").where(F.col("least").isNull() | (F.col("bound") >= F.col("least")))
        turn += 1
        chosen.select("language", "phrase").write.parquet(f"{folder}/opened/{turn}")
        chosen = spark.read.parquet(f"{folder}/opened/{turn}")
        if chosen.isEmpty():
            break
        count_phrases(texts, least_count, bucket_bits, PhraseMap(chosen)).write.parquet(f"{folder}/counts/{turn}")

    reported = settled.join(needed, "language", "left").where(F.col("least").isNull() | (F.col("score") >= F.col("least")))
    words = reported.select("language", "phrase", F.posexplode("phrase").alias("place", "word"))
    names = words.join(_word_texts(texts, words.select("word").distinct()), "word").groupBy("language", "phrase").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda w: w["text"]), " ").alias("text")
    )
    totals = counts.where(size == 0).select("language", F.col("f").alias("n"))
    named = reported.join(names, ["language", "phrase"]).join(totals, "language").withColumn("part", F.crc32("text") % 64)
    # Many phrases can tie, so each part of a language is cut to the limit before they meet.
    order = [F.desc("score"), F.desc("a"), "text"]
    first = named.withColumn("rank", F.row_number().over(Window.partitionBy("language", "part").orderBy(*order))).where(F.col("rank") <= limit)
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order))).where(F.col("rank") <= limit)
    return first.join(languages, "language").select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))

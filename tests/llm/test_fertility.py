import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from zonegap.llm.fertility import judge_quality, keep_good_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, quality string"


def brute(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_brute_force(spark):
    rng = random.Random(8)
    pool = ["a", "b", "é|x", "日本", "#", "word", "\x1c"]
    texts = ["".join(rng.choice(pool) + rng.choice([" ", " ", "\n", "\t", "  ", "\r\n"]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "\n\n", "line one\nline one \nline one", "one two three " * 90_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    for row in judge_quality(docs, MODEL).collect():
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == brute(texts[row.doc_id]), repr(texts[row.doc_id])
        assert not (q.kept and q.base_failed)


PROSE = (
    "The river rose slowly during the night, and by morning the lower fields were under water. Farmers moved their "
    "animals to the hill, while the children watched boats drift past the old mill. Nobody could remember a spring "
    "like this one, though the oldest people in the village spoke of a flood before the war."
)


def test_prose_stays_and_symbol_runs_go(spark):
    rng = random.Random(1)
    noisy = " ".join(word + rng.choice(["$$$", "***", "%%%"]) for word in PROSE.split() * 3 if rng.random() < 0.9)
    hexes = " ".join(f"{rng.getrandbits(128):032x}" for _ in range(40))
    russian = "Река медленно поднималась всю ночь, и к утру нижние поля оказались под водой. Дети смотрели на лодки у старой мельницы."
    docs = spark.createDataFrame([(1, PROSE, None), (2, noisy, None), (3, None, "x"), (4, russian, "y"), (5, hexes, "z")], SCHEMA)
    kept = keep_good_texts(docs, MODEL)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]
    assert keep_good_texts(docs.limit(0), MODEL).count() == 0


def test_texts_without_letters_go(spark):
    rng = random.Random(2)
    signs = ["0123456789", "0123456789#$%&*+-=/", "-=_~", "→•—│", "😀😁😂🚀"]
    texts = [" ".join("".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(400)) for pool in signs]
    docs = spark.createDataFrame([*enumerate(texts), (9, PROSE + " → 1984 😀")], "doc_id long, text string")
    judged = {r.doc_id: (r.quality.script, r.quality.kept) for r in judge_quality(docs, MODEL).collect()}
    assert judged == {i: ("none", False) for i in range(len(texts))} | {9: ("latin", True)}


def test_labelled_texts_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", F.col("quality").alias("good"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")
    judged = judge_quality(docs, MODEL).where("not quality.base_failed")
    kept = {r.good: (r.kept, r.n) for r in judged.groupBy("good").agg(F.count_if("quality.kept").alias("kept"), F.count("*").alias("n")).collect()}
    assert kept[1][0] == kept[1][1]
    assert 50 * kept[0][0] <= docs.where("good = 0").count()

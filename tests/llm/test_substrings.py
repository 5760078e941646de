import random
import re
from collections import Counter

import pytest

from zonegap.llm.substrings import remove_repeated_passages

SCHEMA = "doc_id long, text string, repeats string"


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def brute(texts, size):
    split = [words(t) for t in texts]
    times = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    gone = [{i + k for i in range(len(w) - size + 1) if times[tuple(w[i : i + size])] > 1 for k in range(size)} for w in split]
    return [(len(w), len(g), " ".join(x for i, x in enumerate(w) if i not in g)) for w, g in zip(split, gone, strict=True)]


def corpus(rng, size):
    pool = [f"w{i}" for i in range(400)] + ["é", "日本", "\x1c"]
    common = [rng.choices(pool, k=n) for n in (size - 1, size, size + 1, 2 * size, 3 * size)]
    texts = []
    for _ in range(120):
        parts = rng.choices(pool, k=rng.randint(0, 2 * size))
        for piece in rng.sample(common, rng.randint(0, 3)):
            at, low = rng.randint(0, len(parts)), rng.randint(0, size // 2)
            parts[at:at] = piece[low:] if rng.random() < 0.5 else piece
        texts.append("".join(p + rng.choice([" ", " ", "\n", "\t ", "  "]) for p in parts))
    near = texts[5].split(" ")
    for _ in range(30):  # near copies: one changed word each
        copy = list(near)
        copy[rng.randrange(len(copy))] = f"x{rng.random()}"
        texts.append(" ".join(copy))
    return texts + [None, "", " \n", texts[0], "ab " * (3 * size), "ab " * size, "a b c " * size, "end " * (size - 1)]


@pytest.mark.parametrize(("size", "batch"), [(35, 10_000), (35, 7), (12, 10_000), (5, 3), (2, 10_000)])
def test_removed_words_equal_brute_force(spark, size, batch):
    texts = corpus(random.Random(size + batch), size)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = {r.doc_id: r.repeats for r in remove_repeated_passages(docs, min_words=size, joined=True).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i, expected in enumerate(brute(texts, size)):
        assert tuple(got[i]) == expected, (i, texts[i])


def test_copies_in_other_batches_meet_phrases_that_are_frequent_in_one(spark):
    rng, texts = random.Random(3), []
    for case in range(60):  # a text with a common line, the line in another text, and a copy of the first
        line = [f"line{case}x{i}" for i in range(30)]
        first, other = ([f"{name}{case}x{i}" for i in range(12)] for name in ("first", "other"))
        texts += [" ".join(first[:6] + line + first[6:]), " ".join(other[:6] + line + other[6:]), " ".join(first[:6] + line + first[6:])]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = {r.doc_id: r.repeats for r in remove_repeated_passages(docs, joined=True).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [tuple(got[i]) for i in range(len(texts))] == brute(texts, 35)


def test_kept_text_keeps_its_white_space(spark):
    shared = " ".join(f"s{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"One\n two\t{shared}\n\nthree  "), (2, f"{shared} end"), (3, "  alone "), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r.repeats.text for r in remove_repeated_passages(docs).collect()}
    assert got == {1: "One\n two\tthree  ", 2: "end", 3: "  alone ", 4: ""}


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " x")], "doc_id long, text string")
    assert sorted(r.repeats.n_removed for r in remove_repeated_passages(docs).collect()) == [50, 50, 50]
    assert remove_repeated_passages(docs.limit(0)).count() == 0

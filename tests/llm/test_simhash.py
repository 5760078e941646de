import random
import re

import xxhash
from pyspark.sql import functions as F

from zonegap.llm.simhash import connected_groups, fingerprint_links, near_duplicate_groups, one_per_group

SPACE = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, point string"


def brute_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = SPACE.findall(lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), seed=42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    root = {k: k for k in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in keys}


def test_groups_equal_brute_force_on_copies_edits_and_odd_texts(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "γάμμα", "delta", "ÉTÉ", "x", "longerword", "ÀB"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    for base in texts[:8]:
        parts = base.split(" ")
        for _ in range(4):
            copy = list(parts)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("  ".join(copy))
    texts += [texts[0], texts[0].upper(), None, "", " \n\t", "a b c\x1cd", "one two"]
    rows = [(i + 3, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: brute_fingerprint(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == brute_groups(prints)


def test_links_find_every_pair_within_the_distance(spark):
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(300)]
    for v in values[:200]:
        for b in rng.sample(range(64), rng.randint(1, 5)):
            v ^= 1 << b
        values.append(v)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = fingerprint_links(spark.createDataFrame(signed, "f long"))
    got = {r.member: r.root for r in connected_groups(links).collect()}
    expected = brute_groups({s[0]: v for s, v in zip(signed, values, strict=True)})
    assert {s[0]: got.get(s[0], s[0]) for s in signed} == expected


def test_one_document_of_each_group_stays_with_all_columns(spark):
    rows = [(1, "same text here now", "p"), (2, "same text here now", "q"), (3, "another thing altogether then", None), (4, None, "r"), (5, "", "s")]
    kept = one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[3]]
    assert one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_stays_of_repeated_rows_and_of_rows_without_an_id(spark):
    same, other, third = "same text here now", "another thing altogether then", "nothing like the rest of them"
    rows = [(7, same, "p"), (7, same, "p"), (None, same, "p"), (None, other, "q"), (None, other, "q"), (7, third, "r"), (8, third, "r"), (None, third, "r")]
    kept = one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert sorted(kept.collect(), key=lambda r: r.point) == [rows[0], rows[3], rows[5]]


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "same text here now", "p"), (7, "same text here now", "q"), (7, "same text here now", "q")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).groupBy("doc_id", "component_id").agg(F.count("*").alias("n")).collect()
    assert sorted((str(r.doc_id), r.component_id, r.n) for r in got) == [("7", 7, 2), ("None", 7, 1)]

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonegap.llm import collocations
from zonegap.llm.collocations import PhraseMap, mine_collocations

SCHEMA = "lang string, text string, phrase string"


def brute_force(rows, limit, least):
    counts, total = defaultdict(Counter), Counter()
    for lang, text, _ in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        rivals = Counter()
        for p, a in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}:
                rivals[part] = max(rivals[part], a)
        scored = []
        for p, a in candidates.items():
            if 100 * rivals[p] < 80 * a:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:limit])]
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(30)] + ["É", "ß,", "end.", "New", "York", "\n"]
    lines = [" ".join(rng.choices(words, k=5)) for _ in range(12)]  # repeated lines give phrases of every length
    texts = [" ".join(rng.choice([*lines, *words * 2]) for _ in range(40)) for _ in range(120)]
    return [(rng.choice(["en", "en", "fr", None]), t, "clash") for t in texts] + [("xx", None, None), ("xx", "", None), ("en", "a\ta  a a.a", None)]


@pytest.mark.parametrize(("seed", "limit", "least"), [(1, 5, 3), (2, 40, 4), (3, 2000, 2)])
def test_equals_brute_force(spark, seed, limit, least, monkeypatch):
    monkeypatch.setattr(collocations, "TALLY_ROWS", 500)
    rows = corpus(seed)
    found = mine_collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), limit, least)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, limit, least)


def test_only_promising_phrases_are_opened(spark, monkeypatch):
    opened = []
    monkeypatch.setattr(collocations, "PhraseMap", lambda phrases: opened.append(phrases.count()) or PhraseMap(phrases))
    docs = spark.createDataFrame(corpus(4), SCHEMA)
    sizes = {}
    for limit in (3, 10**6):
        opened.clear()
        mine_collocations(docs, limit, 3).count()
        sizes[limit] = sum(opened[:-1])  # the last map holds the words to be named
    assert 0 < sizes[3] < 0.7 * sizes[10**6]


def test_map_agrees_with_the_tasks(spark):
    words = np.random.default_rng(5).integers(-(2**63), 2**63, 4000)
    phrases = [words[i : i + 3].tolist() for i in range(0, 3000, 3)]
    held = PhraseMap(spark.createDataFrame([(p,) for p in phrases], "phrase array<long>")).holds(words.view(np.uint64), 3)
    assert held[:3000:3].all()
    assert held[3000:].mean() < 0.01


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_collocations(spark.range(3).select(F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("text"))).count() == 0

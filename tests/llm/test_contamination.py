import random
import re

import pytest

from zonegap.llm import contamination as module
from zonegap.llm.contamination import contamination, find_items, remove_contaminated, write_index


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        tokens = words(item)
        size = min(13, len(tokens))
        for w in {tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)} if size and item_id else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) == w:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


@pytest.fixture
def tables(spark):
    rng = random.Random(6)
    pool = ["the", "of", "Cat", "dög", "x1", "日本"]
    item_rows = [(f"i{n}", " ".join(rng.choices(pool, k=k))) for n, k in enumerate([40, 20, 13, 5, 2, 30])]
    item_rows += [("i0", "another text under the same id " * 3), ("empty", ""), ("null", None), (None, "the of")]
    texts = []
    for _ in range(150):
        text = rng.choices(pool, k=rng.randint(0, 80))
        if rng.random() < 0.5:
            piece = re.split(" ", rng.choice(item_rows[:6])[1])
            at = rng.randint(0, len(piece))
            text += piece[at:] + piece[:at]
        texts.append(rng.choice([" ", "; ", "\n"]).join(text).upper() if rng.random() < 0.3 else "-".join(text))
    texts += [None, "", "...", texts[3], "The of" * 3, "filler " * 100_000 + item_rows[0][1]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, segment string")
    return docs, texts, spark.createDataFrame(item_rows, "item_id string, text string"), item_rows


@pytest.mark.parametrize("block_words", [2_000_000, 30])
def test_hits_equal_brute_force(spark, tables, tmp_path, monkeypatch, block_words):
    monkeypatch.setattr(module, "BLOCK_WORDS", block_words)
    docs, texts, items, item_rows = tables
    write_index(docs, str(tmp_path / "index"))
    got = {int(r.doc_id): (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(spark.read.parquet(str(tmp_path / "index")), items).collect()}
    assert got == {i: brute(t, item_rows) for i, t in enumerate(texts)}


def test_near_matches_allow_any_order_within_the_distance(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a gap b gap c"), (2, "c b a"), (3, "a b" + " gap" * 9 + " c"), (4, "a b"), (5, "c")], "doc_id long, text string")
    write_index(docs, str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    items = spark.createDataFrame([("q", "a b c")], "item_id string, text string")
    by_doc = index.selectExpr("segment", "posexplode(doc_ids) as (doc, doc_id)")
    near = find_items(index, items, near=4).join(by_doc, ["segment", "doc"]).select("doc_id").distinct()
    assert sorted(r.doc_id for r in near.collect()) == ["1", "2"]


def test_contaminated_documents_go(spark, tables):
    docs, texts, items, item_rows = tables
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in enumerate(texts) if not brute(t, item_rows)[3]]
    assert remove_contaminated(docs, items.limit(0)).count() == len(texts)
    assert remove_contaminated(docs.limit(0), items).count() == 0

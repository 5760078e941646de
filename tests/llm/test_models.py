import os
import random

import pytest
from pyspark.sql import functions as F

from zonegap.llm.language import document_languages, identify_language, train_language_model
from zonegap.llm.quality import document_quality_scores, quality_score, train_quality_model
from zonegap.llm.toxicity import document_toxicity, toxicity_score, train_toxicity_model

ODD_TEXTS = [None, "", " \n", "...", "a", "é" * 50_000, "12 34"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out_rates(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted").alias("rate")).collect()
    return {r[label]: r.rate for r in rows}


def test_quality_on_held_out_labels(spark, folder):
    rates = held_out_rates(document_quality_scores(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), "quality")
    assert rates[1] > 0.98
    assert rates[0] < 0.1


def test_toxicity_on_held_out_labels(spark, folder):
    rates = held_out_rates(document_toxicity(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), "toxic")
    assert rates[1] > 0.8
    assert rates[0] < 0.03


def test_language_on_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_odd_texts_have_defined_results(spark):
    rng = random.Random(1)
    words = {0: ["river", "house", "green", "paper"], 1: ["awful", "horrid", "nasty", "vile"]}  # made up for the test
    texts = [(" ".join(rng.choices(words[0], k=20) + rng.choices(words[label], k=2)), label) for label in (0, 1) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score string")
    toxic = docs.withColumn("score", toxicity_score("text", train_toxicity_model(texts))).collect()
    assert [r.score for r in toxic[:3]] == [0.0, 0.0, 0.0]
    assert all(0 <= r.score <= 1 for r in toxic)
    good = docs.withColumn("score", quality_score("text", train_quality_model(texts, epochs=1))).collect()
    assert good[0].score == good[1].score
    assert all(0 <= r.score <= 1 for r in good)
    model = train_language_model([(t, str(label)) for t, label in texts])
    found = identify_language(docs, model).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "und", *[r.lang_pred for r in found[4:6]], "und"]
    assert found[4].lang_pred in ("0", "1")
    assert identify_language(docs.limit(0), model).count() == 0


def test_misspelt_insults_are_caught(spark):
    rng = random.Random(2)
    clean = ["river", "house", "green", "paper", "window", "garden", "morning", "letter"]
    insults = ["worthless", "disgusting", "pathetic"]  # made up for the test
    texts = [(" ".join(rng.choices(clean, k=60) + ([rng.choice(insults)] if label else [])), label) for label in (0, 1) for _ in range(150)]
    model = train_toxicity_model(texts)
    cases = spark.createDataFrame([("a pathettic letter",), ("worthles garden",), ("green garden letter",)], "text string")
    scores = [r[0] for r in cases.select(toxicity_score("text", model)).collect()]
    assert scores[0] > 0.5
    assert scores[1] > 0.5
    assert scores[2] < 0.5


def test_models_learn_from_few_or_no_labels():
    assert train_language_model([]).languages == []
    for train in (train_toxicity_model, train_quality_model):
        assert train([]) is not None
        assert train([("text", 1)]) is not None


@pytest.mark.parametrize("seed", range(4))
def test_clean_neighbours_hide_no_insult(spark, seed):
    rng = random.Random(seed)
    clean = ["river", "house", "green", "paper", "window", "garden"]
    texts = [(" ".join(rng.choices(clean, k=60) + ["worthless"] * label), label) for label in (0, 1) for _ in range(150)]  # made up for the test
    model = train_toxicity_model(texts, seed=seed)
    cases = spark.createDataFrame([("garden worthles river",), ("worthles",), ("garden river",)], "text string")
    scores = [r[0] for r in cases.select(toxicity_score("text", model)).collect()]
    assert min(scores[:2]) > 0.5 > scores[2]

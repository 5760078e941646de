"""Toxicity of whole texts: subword bags averaged into a linear softmax, so that misspellings share vectors.

A few insults in a long text vanish in its average. The model therefore averages over single words and short
runs of words, and judges a text by the worst of them, so that clean neighbours hide nothing. It first learns from whole texts, then from the run that it finds worst
in each, and repeats that, so that the runs that make a text toxic are found without labels of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.llm.subwords import SubwordModel, gram_buckets, in_fold, labelled_texts, text_bag
from zonegap.llm.words import text_blocks, word_spans

SIZES = (3, 4, 5)
RUN_WORDS = 2
#: Most documents that a model learns from.
TRAINING_DOCUMENTS = 4000


@dataclass
class ToxicityModel:
    """Toxic minus clean score by bucket, and the scaling of a text's worst run to a chance."""

    table: np.ndarray
    slope: float
    offset: float


def _run_scores(block: np.ndarray, bounds: np.ndarray, table: np.ndarray, shortest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a block the worst mean score of the runs that begin there, that run's start and end, and where each text's words begin."""
    starts, ends = word_spans(block)
    first = np.searchsorted(starts, bounds)
    sums, counts = np.zeros(len(starts)), np.zeros(len(starts))
    padded = np.concatenate([[0x0A], block]).astype(np.uint8)
    for size in SIZES:
        buckets, at = gram_buckets(padded, size)  # starts one byte earlier, at the space before a word
        word = np.searchsorted(ends, at, "right")  # the word that a gram begins in, or before
        ok = word < len(ends)
        sums += np.bincount(word[ok], table[buckets[ok]], len(starts))
        counts += np.bincount(word[ok], minlength=len(starts))
    total, number = np.concatenate([[0], np.cumsum(sums)]), np.concatenate([[0], np.cumsum(counts)])
    row_end = np.repeat(first[1:], np.diff(first))
    here, worst, worst_last = np.arange(len(starts)), np.full(len(starts), -np.inf), np.arange(len(starts))
    for words in range(shortest, RUN_WORDS + 1):
        last = np.minimum(here + words, row_end)
        score = (total[last] - total[:-1]) / np.maximum(number[last] - number[:-1], 1)
        worse = score > worst
        worst[worse], worst_last[worse] = score[worse], last[worse]
    return worst, starts, ends[worst_last - 1], first


def _worst_runs(block: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Score of the worst run of each text in a block; minus infinity for texts without words."""
    score, _, _, first = _run_scores(block, bounds, table)
    filled = np.flatnonzero(np.diff(first))
    worst = np.full(len(bounds) - 1, -np.inf)
    if len(filled):
        worst[filled] = np.maximum.reduceat(score, first[filled])
    return worst


def _worst_run(text: np.ndarray, table: np.ndarray, shortest: int = 1) -> tuple[float, bytes]:
    """Score and bytes of one text's worst run."""
    score, starts, ends, _ = _run_scores(text, np.array([0, len(text)]), table, shortest)
    if not len(score):
        return -np.inf, b""
    at = int(np.argmax(score))
    return float(score[at]), text[starts[at] : ends[at]].tobytes()


def train_toxicity_model(texts: list[tuple[str, int]], rounds: int = 3, seed: int = 0) -> ToxicityModel:
    """Learn from (text, label) pairs, label 1 for toxic."""
    data = [np.frombuffer(text.encode() + b"\n", np.uint8) for text, _ in texts]
    labels = np.array([label for _, label in texts], int)
    model = SubwordModel.new(2, seed=seed)
    bags = [text_bag(d.tobytes(), SIZES) for d in data]
    scores = np.zeros(len(data))
    for turn in range(rounds + 1 if len(set(labels.tolist())) == 2 else 0):
        model.train(bags, labels, epochs=3, rate=0.3, seed=seed + turn)
        scored = model.table()
        table = scored[:, 1] - scored[:, 0]
        scores = np.array([_worst_run(d, table)[0] for d in data])
        # A word is learned with its neighbour: single words would be too few n-grams to generalise from.
        bags = [text_bag(_worst_run(d, table, RUN_WORDS)[1], SIZES) for d in data]
    if not len(scores) or len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(model.table().shape[0]), 0.0, 20.0 if len(labels) and labels.all() else -20.0)
    ok = np.isfinite(scores)
    slope, offset = _fit_chance(scores[ok], labels[ok])
    return ToxicityModel(table, slope, offset)


def _fit_chance(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on one score, by Newton steps with a slight penalty."""
    mean, spread = scores.mean(), scores.std() + 1e-9
    x = np.stack([(scores - mean) / spread, np.ones(len(scores))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - labels) + 0.1 * w)
    return float(w[0] / spread), float(w[1] - w[0] * mean / spread)


def toxicity_score(column: str, model: ToxicityModel):
    """Column of the chance (0 to 1) that a whole text is toxic; null and wordless texts get 0."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            worst = [_worst_runs(block, bounds, model.table) for _, block, bounds in text_blocks(texts)]
            worst = np.concatenate(worst) if worst else np.empty(0)
            chance = 1 / (1 + np.exp(-np.clip(model.slope * np.where(np.isfinite(worst), worst, 0) + model.offset, -30, 30)))
            yield pa.array(np.where(np.isfinite(worst), chance, 0.0))

    return score(F.col(column))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~in_fold(F.col("doc_id"), 5, 0)).select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity_model(labelled_texts(docs, labels, TRAINING_DOCUMENTS))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

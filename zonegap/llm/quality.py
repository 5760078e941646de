"""Quality of whole texts by attention-based multiple-instance learning.

A label belongs to a document, yet what makes it good or bad may sit in a few of its passages. Every passage
is encoded; gated attention, learned from the document labels alone, weighs the passages; and the weighted
mean of their codes is scored. The encoder reads which kinds of characters follow each other in the passage
and how much of it repeats other parts of the text, so it learns form, not topics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.llm.subwords import in_fold, labelled_texts
from zonegap.llm.words import block_words, repeated_in_row, text_blocks, window_hashes

PASSAGE_WORDS = 64
REPEAT_WINDOWS = (1, 3, 8)
#: Most documents that a model learns from.
TRAINING_DOCUMENTS = 4000

#: Kinds of bytes: white space, line feed, lower case, capitals, digits, sentence marks, ``!``, brackets and
#: quotes, each common symbol of markup, other ASCII, first and further bytes of other characters.
_KINDS = [b" \t\r\v\f", b"\n", bytes(range(0x61, 0x7B)), bytes(range(0x41, 0x5B)), b"0123456789", b".,;:?", b"!", b"()[]{}\"'`", b"|", b"*#", b"$%&", b"<>=/\\_+~^@"]
_KIND = np.full(256, len(_KINDS), np.int64)
_KIND[0xC0:] = len(_KINDS) + 1
_KIND[0x80:0xC0] = len(_KINDS) + 2
for _number, _members in enumerate(_KINDS):
    _KIND[list(_members)] = _number
N_KINDS = len(_KINDS) + 3
N_FEATURES = N_KINDS * N_KINDS + len(REPEAT_WINDOWS)


def passages(block: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a block's texts, and how many passages each text has (at least one)."""
    starts, _, hashes, first = block_words(block, bounds)
    words = np.diff(first)
    rows = np.arange(len(words))
    counts = np.maximum(1, -(-words // PASSAGE_WORDS))
    offset = np.cumsum(counts) - counts
    word_row = np.repeat(rows, words)
    word_passage = offset[word_row] + (np.arange(len(hashes)) - first[word_row]) // PASSAGE_WORDS
    n = int(counts.sum())

    # A byte belongs to the passage of the last word that began at or before it in its text.
    owner = np.repeat(offset, np.diff(bounds))
    begun = np.searchsorted(starts, np.arange(len(block)), "right") - 1
    inside = begun >= np.repeat(first[:-1], np.diff(bounds))
    owner[inside] = word_passage[begun[inside]]
    kinds = _KIND[block]
    own = np.ones(len(block), bool)
    own[bounds[1:] - 1] = False  # no pair reaches into the next text
    own = np.flatnonzero(own)
    pairs = np.bincount(owner[own] * N_KINDS**2 + kinds[own] * N_KINDS + kinds[own + 1], minlength=n * N_KINDS**2).reshape(n, -1)
    pairs = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))

    repeats = np.zeros((n, len(REPEAT_WINDOWS)))
    in_passage = np.maximum(np.bincount(word_passage, minlength=n), 1)
    for k, size in enumerate(REPEAT_WINDOWS):
        windows = window_hashes(hashes, size)
        at = np.flatnonzero(word_row[: len(windows)] == word_row[size - 1 :][: len(windows)])
        again = at[repeated_in_row(windows[at], word_row[at])]
        repeats[:, k] = np.bincount(word_passage[again], minlength=n) / in_passage
    return np.concatenate([pairs, repeats], axis=1).astype(np.float32), counts


@dataclass
class QualityModel:
    """Passage encoder, gated attention and classifier."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """All steps from passage features to document scores; documents are runs of passages."""
        w, at = self.weights, np.cumsum(counts) - counts
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(code @ w["look"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        raw = (look * gate) @ w["attend"]
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, at), counts))
        attention = e / np.repeat(np.add.reduceat(e, at), counts)
        mean = np.add.reduceat(attention[:, None] * code, at)
        score = 1 / (1 + np.exp(-np.clip(mean @ w["score"] + w["bias"][0], -30, 30)))
        return {"code": code, "look": look, "gate": gate, "attention": attention, "mean": mean, "score": score}

    def gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss."""
        w, f = self.weights, self.forward(x, counts)
        error = (f["score"] - labels) * importance / len(labels)
        at = np.cumsum(counts) - counts
        d_mean = np.repeat(error[:, None] * w["score"], counts, axis=0)
        pull = (d_mean * f["code"]).sum(axis=1)
        d_raw = f["attention"] * (pull - np.repeat(np.add.reduceat(f["attention"] * pull, at), counts))
        d_both = d_raw[:, None] * w["attend"]
        d_look = d_both * f["gate"] * (1 - f["look"] ** 2)
        d_gate = d_both * f["look"] * f["gate"] * (1 - f["gate"])
        d_code = (f["attention"][:, None] * d_mean + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - f["code"] ** 2)
        return {
            "encode": x.T @ d_code,
            "encode_bias": d_code.sum(axis=0),
            "look": f["code"].T @ d_look,
            "gate": f["code"].T @ d_gate,
            "attend": (f["look"] * f["gate"]).T @ d_raw,
            "score": f["mean"].T @ error,
            "bias": np.array([error.sum()]),
        }


def train_quality_model(texts: list[tuple[str, int]], epochs: int = 30, dim: int = 24, seed: int = 0) -> QualityModel:
    """Learn from (text, label) pairs, label 1 for good texts. Both labels weigh half of the loss each."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (N_FEATURES, dim), "encode_bias": (dim,), "look": (dim, 8), "gate": (dim, 8), "attend": (8,), "score": (dim,), "bias": (1,)}
    model = QualityModel({k: rng.normal(0, 0.0 if "bias" in k else shape[0] ** -0.5, shape) for k, shape in shapes.items()})
    labels = np.array([label for _, label in texts], float)
    if len(set(labels.tolist())) < 2:
        model.weights["score"][:] = 0
        model.weights["bias"][:] = 4.0 if len(labels) == 0 or labels[0] == 1 else -4.0
        return model
    parts = [passages(block, bounds) for _, block, bounds in text_blocks(pa.array([text for text, _ in texts], pa.large_string()))]
    features, counts = np.concatenate([x for x, _ in parts]), np.concatenate([c for _, c in parts])
    first = np.cumsum(counts) - counts
    importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    moments = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 64):
            some = order[at : at + 64]
            rows = np.concatenate([np.arange(first[i], first[i] + counts[i]) for i in some])
            step += 1
            for k, g in model.gradients(features[rows], counts[some], labels[some], importance[some]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                model.weights[k] -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def quality_score(column: str, model: QualityModel):
    """Column of the chance (0 to 1) that a whole text is good; null texts are scored as empty ones."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [model.forward(*passages(block, bounds))["score"] for _, block, bounds in text_blocks(texts)]
            yield pa.array(np.concatenate(scores) if scores else np.empty(0), pa.float64())

    return score(F.col(column))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~in_fold(F.col("doc_id"), 4, 2)).select("doc_id", F.col("quality").alias("label"))
    model = train_quality_model(labelled_texts(docs, labels, TRAINING_DOCUMENTS))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))

"""Character n-grams as hashed embeddings with a linear softmax, trained by stochastic gradient descent in NumPy.

A bag of n-grams is the mean of their embedding rows. Since the classifier on top is linear, its scores for
a bag are the mean of per-bucket scores, so a trained model is one small table and scoring a text is a table
lookup and a sum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16

#: A-Z read as a-z, white space as one kind of space, digits as one digit.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_FOLD[0x09:0x0E] = 0x20
_FOLD[0x30:0x3A] = 0x30


def gram_buckets(block: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and start of each n-gram of ``size`` bytes that lies in one word, with the spaces beside it."""
    folded = _FOLD[block]
    n = len(folded) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    code = np.full(n, size, np.uint32)
    for at in range(size):
        code = (code * np.uint32(0x01000193)) ^ folded[at : at + n]
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    space = folded == 0x20
    inner = np.zeros(n, bool)
    for at in range(1, size - 1):
        inner |= space[at : at + n]
    at = np.flatnonzero(~inner & ~(space[:n] & space[size - 1 :]))
    return (code[at] >> np.uint32(16)).astype(np.int64), at


def text_bag(text: str | bytes, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a whole text with their share of its n-grams."""
    data = b" " + (text.encode() if isinstance(text, str) else text) + b" "
    found = np.concatenate([gram_buckets(np.frombuffer(data, np.uint8), size)[0] for size in sizes])
    counts = np.bincount(found, minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, (counts[buckets] / max(1, len(found))).astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class SubwordModel:
    """Embeddings of all buckets and the softmax weights on top, trained jointly."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, n_classes: int, dim: int = 16, seed: int = 0) -> SubwordModel:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32), rng.normal(0, 0.3, (dim, n_classes)).astype(np.float32), np.zeros(n_classes, np.float32))

    def train(self, bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int, rate: float, seed: int = 0) -> SubwordModel:
        """One gradient step per bag; the rate falls linearly to zero."""
        rng = np.random.default_rng(seed)
        done, total = 0, epochs * len(bags)
        for _ in range(epochs):
            for i in rng.permutation(len(bags)):
                buckets, shares = bags[i]
                step = rate * (1 - done / total)
                done += 1
                if not len(buckets):
                    continue
                mean = shares @ self.embeddings[buckets]
                error = softmax(mean @ self.weights + self.bias)
                error[labels[i]] -= 1
                back = self.weights @ error
                self.weights -= step * np.outer(mean, error)
                self.bias -= 0.1 * step * error
                self.embeddings[buckets] -= step * np.outer(shares / np.sqrt((shares**2).sum()), back)
        return self

    def table(self) -> np.ndarray:
        """Scores of each bucket; a bag's scores are their mean plus the bias."""
        return self.embeddings @ self.weights


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id's decimal text has this remainder."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> list[tuple[str, object]]:
    """Whole texts and labels of at most ``limit`` labelled documents, chosen by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and label. Only the chosen documents reach the driver.
    """
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id"), "label").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").collect()
    rows.sort(key=lambda r: (r.doc_id, r.label))
    return [(r.text, r.label) for r in rows]

"""Language of whole texts: mean of hashed subword embeddings, linear softmax, calibrated rejection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.llm.subwords import SubwordModel, gram_buckets, in_fold, labelled_texts, softmax, text_bag
from zonegap.llm.words import text_blocks

SIZES = (2, 3, 4)
#: Most documents that a model learns from. More add little: the languages differ in their commonest n-grams.
TRAINING_DOCUMENTS = 3000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Scores by bucket, a temperature that makes scores match held-out accuracy, and the score to accept from."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    min_score: float


def train_language_model(texts: list[tuple[str, str]], target_precision: float = 0.99, seed: int = 0) -> LanguageModel:
    """Learn from (text, language) pairs; a fifth of them calibrates the temperature and the rejection score.

    The rejection score is the lowest at which the accepted calibration texts reach the target precision.
    """
    languages = sorted({label for _, label in texts})
    bags = [text_bag(text, SIZES) for text, _ in texts]
    labels = np.array([languages.index(label) for _, label in texts], int)
    order = np.random.default_rng(seed).permutation(len(bags))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    model = SubwordModel.new(max(1, len(languages)), seed=seed)
    model.train([bags[i] for i in used], labels[used], epochs=4, rate=0.3, seed=seed)
    table = model.table()
    temperature, min_score = 1.0, 0.0
    if len(held):
        scores = np.stack([bags[i][1] @ table[bags[i][0]] + model.bias for i in held])
        right = labels[held]
        grid = np.geomspace(0.001, 20, 100)
        losses = [-np.log(softmax(scores / t)[np.arange(len(held)), right] + 1e-9).mean() for t in grid]
        temperature = float(grid[int(np.argmin(losses))])
        chances = softmax(scores / temperature)
        best = chances.max(axis=1)
        falling = np.argsort(-best)
        precision = np.cumsum(chances.argmax(axis=1)[falling] == right[falling]) / np.arange(1, len(held) + 1)
        good = np.flatnonzero(precision >= target_precision)
        min_score = float(best[falling[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, table, model.bias, temperature, min_score)


def _score(model: LanguageModel):
    @F.arrow_udf("label string, score double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chances = []
            for _, block, bounds in text_blocks(texts):
                total, grams = np.zeros((len(bounds) - 1, len(model.languages))), np.zeros(len(bounds) - 1)
                block = np.concatenate([[0x0A], block]).astype(np.uint8)  # the first text also begins after a space
                for size in SIZES:
                    buckets, at = gram_buckets(block, size)
                    cuts = np.searchsorted(at, bounds)
                    for k in range(len(model.languages)):
                        sums = np.concatenate([[0], np.cumsum(model.table[:, k].astype(np.float64)[buckets])])
                        total[:, k] += np.diff(sums[cuts])
                    grams += np.diff(cuts)
                chances.append(softmax((total / np.maximum(grams, 1)[:, None] + model.bias) / model.temperature))
            chances = np.concatenate(chances) if chances else np.zeros((0, len(model.languages)))
            names = np.array(model.languages, object)[chances.argmax(axis=1)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chances.max(axis=1))], ["label", "score"])

    return score


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The table with columns lang_pred, score and accepted (input columns of these names are replaced).

    Texts that are null or have no letter get ``und`` with score 0. ``accepted`` is false below the model's
    calibrated rejection score; callers that want no doubtful labels read those as undetermined.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "accepted": F.lit(False)})
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumns({"_lettered": lettered, "_found": _score(model)(F.col(text_col))})
    return found.withColumns(
        {
            "lang_pred": F.when(F.col("_lettered"), F.col("_found.label")).otherwise(UNDETERMINED),
            "score": F.when(F.col("_lettered"), F.col("_found.score")).otherwise(0.0),
            "accepted": F.col("_lettered") & (F.col("_found.score") >= model.min_score),
        }
    ).drop("_lettered", "_found")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    model = train_language_model(labelled_texts(docs, labels, TRAINING_DOCUMENTS))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")

"""Quality rules on whole texts: counts of words, symbols and repetition, and how a public vocabulary takes the text.

A vocabulary learned from ordinary prose spends few tokens on ordinary prose. Text that is not prose (runs of
symbols, shouting, markup debris, broken encodings) is cut into many short tokens, into single bytes, or into
the same few tokens over and over. Three measures show it: characters per token, the share of byte-fallback
tokens, and the entropy of the text's tokens. Each script has its own bands, because a vocabulary covers
scripts unevenly. Texts without letters are no prose in any script.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.llm.words import NOT_SPACE, block_words, repeated_in_row, text_blocks, window_hashes

MAX_CACHED_WORDS = 300_000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80
REPEAT_WINDOW = 5

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)


@dataclass(frozen=True)
class Band:
    """Limits a text of one script must keep. Those of characters and entropy (in bits) hold for long texts.

    Symbols don't count as characters here: tied to ordinary words, they would hide how many tokens they cost.
    """

    min_chars_per_token: float
    max_byte_share: float
    min_entropy: float


#: Bands by the script most of a text's letters belong to; ``other`` holds for scripts without their own.
#: Scripts that the vocabulary covers poorly are cut into bytes and need wide bands. Texts without letters have
#: the script ``none``, which has no band, so they are never kept.
BANDS = {
    "latin": Band(1.6, 0.10, 5.5),
    "greek": Band(0.8, 0.20, 4.0),
    "cyrillic": Band(1.0, 0.10, 5.0),
    "arabic": Band(0.7, 0.30, 4.0),
    "cjk": Band(0.4, 0.70, 4.0),
    "other": Band(0.25, 1.00, 3.0),
}
#: A text of n tokens may fall short of its entropy limit by this over the root of n, the spread of the estimate.
ENTROPY_SLACK = 6.0
#: Likewise for characters per token, as a share of the text's own value.
CHARS_SLACK = 2.0
#: Lead bytes of UTF-8 sequences by script (ASCII letters count as Latin).
_SCRIPT_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "arabic": [0xD8, 0xD9, 0xDA, 0xDB],
    "cjk": [*range(0xE3, 0xEE)],
    "other": [0xCC, 0xCD, 0xD4, 0xD5, 0xD6, 0xD7, *range(0xDC, 0xE3), 0xEE, 0xEF, *range(0xF0, 0xF5)],
}
_SCRIPTS = [*_SCRIPT_BYTES, "none"]
_SCRIPT_OF = np.full(256, len(_SCRIPTS) - 1, np.uint8)
for _number, _lead in enumerate(_SCRIPT_BYTES.values()):
    _SCRIPT_OF[_lead] = _number
#: Lead bytes that letters share with punctuation, arrows, boxes and emoji: the second bytes that mean these.
_SIGN_BYTES = {0xE2: (0x80, 0xB0), 0xE3: (0x80, 0x81), 0xF0: (0x9F, 0xA0)}


def _main_scripts(block: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of the script that most letters of each text belong to; the last one for texts without letters."""
    scripts = _SCRIPT_OF[block]
    for lead, (low, high) in _SIGN_BYTES.items():
        at = np.flatnonzero(block[:-1] == lead)
        second = block[at + 1]
        scripts[at[(second >= low) & (second < high)]] = len(_SCRIPTS) - 1
    letters = np.stack([_per_row(scripts == n, bounds) for n in range(len(_SCRIPTS) - 1)])
    return np.where(letters.sum(axis=0) > 0, letters.argmax(axis=0), len(_SCRIPTS) - 1)


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of flags between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[bounds])


def _base_counts(block: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text in a block."""
    rows = np.arange(len(bounds) - 1)
    _, _, hashes, first_word = block_words(block, bounds)
    word_row = np.repeat(rows, np.diff(first_word))

    covered = np.zeros(len(hashes) + 1, np.int64)
    windows = window_hashes(hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(word_row[: len(windows)] == word_row[REPEAT_WINDOW - 1 :][: len(windows)])
    again = inside[repeated_in_row(windows[inside], word_row[inside])]
    np.add.at(covered, again, 1)
    np.add.at(covered, again + REPEAT_WINDOW, -1)

    starts, ends, line_hashes, first_line = block_words(block, bounds, np.arange(256) != 0x0A)
    filled = np.concatenate([[0], np.cumsum(NOT_SPACE[block])])
    worded = filled[ends] > filled[starts]
    line_row = np.repeat(rows, np.diff(first_line))[worded]
    lines = np.unique(np.stack([line_row.astype(np.uint64), line_hashes[worded]]), axis=1)[0].astype(np.int64)

    return [
        np.diff(first_word),
        _per_row(NOT_SPACE[block] & _FIRST_BYTES[block], bounds),
        _per_row(SYMBOLS[block], bounds),
        np.bincount(line_row, minlength=len(rows)) - np.bincount(lines, minlength=len(rows)),
        _per_row(np.cumsum(covered[:-1]) > 0, first_word),
    ]


class Vocabulary:
    """Tokens of whole texts under a sentencepiece model, word by word; frequent words are looked up."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.known: dict[str, bytes] = {}

    def tokens(self, texts: list[str]) -> list[np.ndarray]:
        split = [text.split() for text in texts]
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        ids = self.model.encode(new, num_threads=1)
        self.known.update((word, np.array(i, np.uint32).tobytes()) for word, i in zip(new, ids, strict=True))
        known = self.known
        return [np.frombuffer(b"".join([known[word] for word in words]), np.uint32) for words in split]

    def measure(self, text_tokens: np.ndarray) -> tuple[int, float, float]:
        """Number of tokens, share of byte tokens, and the text's collision entropy in bits.

        Collision entropy is -log2 of the chance that two tokens of the text are equal. Unlike Shannon's it
        has an estimate that doesn't depend on the text's length. Texts without equal tokens get the most
        that their length can show.
        """
        n = len(text_tokens)
        if n < 2:
            return n, float(self.is_byte[text_tokens].mean()) if n else 0.0, 0.0
        counts = np.bincount(text_tokens).astype(np.float64)
        equal = max((counts * (counts - 1)).sum(), 1.0) / (n * (n - 1.0))
        return n, float(self.is_byte[text_tokens].mean()), float(-np.log2(equal))


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def text_measures(column: str, model: bytes):
    """Struct column of all counts and vocabulary measures of whole texts; a null text counts as empty."""

    @F.arrow_udf(MEASURES)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(model)
        for texts in batches:
            parts = []
            for row, block, bounds in text_blocks(texts):
                base = _base_counts(block, bounds)
                script = _main_scripts(block, bounds)
                tokens = vocabulary.tokens([t or "" for t in texts.slice(row, len(bounds) - 1).to_pylist()])
                n, bytes_share, entropy = (np.array(x) for x in zip(*map(vocabulary.measure, tokens), strict=True))
                ratio = base[1] / np.maximum(n, 1)
                parts.append([*base, np.array(_SCRIPTS)[script], n, ratio, bytes_share, entropy])
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[]] * 10
            fields = [f.split(" ") for f in MEASURES.split(", ")]
            kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
            yield pa.StructArray.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])

    return measure(F.col(column))


def judge_quality(docs: DataFrame, model_path: str, text_col: str = "text", bands: dict[str, Band] | None = None) -> DataFrame:
    """The table with a struct ``quality``: counts, vocabulary measures, ``base_failed`` and ``kept``.

    A text fails the base rules with under 10 words, or if more than 20 % of its words lie in five-word
    windows that occur twice or more. It is kept if it passes them and stays within its script's band;
    scripts without a band are not kept.
    Null and empty texts have no words and fail. An input column named ``quality`` is replaced.
    """
    with open(model_path, "rb") as file:
        measured = docs.withColumn("quality", text_measures(text_col, file.read()))
    q = {name.split(" ")[0]: F.col("quality." + name.split(" ")[0]) for name in MEASURES.split(", ")}
    failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    spread = 1 / F.sqrt(F.greatest(q["n_tokens"], F.lit(1)))
    plain_chars = (q["word_chars"] - q["n_symbols"]) / F.greatest(q["n_tokens"], F.lit(1))
    within = F.lit(False)
    for script, band in (bands or BANDS).items():
        within = within | (
            (q["script"] == script)
            & (plain_chars * (1 + CHARS_SLACK * spread) >= band.min_chars_per_token)
            & (q["byte_share"] <= band.max_byte_share)
            & (q["token_entropy"] + ENTROPY_SLACK * spread >= band.min_entropy)
        )
    return measured.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), (~failed & within).alias("kept")))


def keep_good_texts(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """The documents that the rules keep, columns unchanged."""
    column = "_judged_quality"
    judged = judge_quality(docs.select("*", F.col(text_col).alias(column)).select(F.struct(*docs.columns).alias("row"), column), model_path, column)
    return judged.where("quality.kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts, vocabulary measures and verdict for every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), model).select("doc_id", "quality.*")

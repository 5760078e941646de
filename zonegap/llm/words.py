"""Words of whole texts as NumPy arrays: boundaries and 64-bit hashes, computed over the bytes of an Arrow column.

Texts are handled as UTF-8 bytes. A word is a run of bytes of one class, so a word never depends on how
a text was batched. Long texts are hashed in pieces cut between words, which bounds the working memory by
the longest word, not by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18

#: Byte classes: everything but ASCII white space; and ASCII letters and digits with all non-ASCII bytes.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_FOLD = np.arange(256)
_FOLD[0x41:0x5B] += 0x20
_SEEDS = np.random.default_rng(20240229).integers(1, 2**63, 257, dtype=np.uint64)
_BYTE_CODES = _SEEDS[:256] | np.uint64(1)
_BASE = int(_SEEDS[256]) * 8 + 5


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2^64, and of its inverse."""
    out = []
    for base in (_BASE % 2**64, pow(_BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def spread(h: np.ndarray) -> np.ndarray:
    """Mix all bits, so that any of them can serve as a bucket number."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent polynomial hash of values[start:end] for each pair."""
    size = 1 << max(16, int(len(values)).bit_length())
    up, down = _powers(size)
    total = np.empty(len(values) + 1, np.uint64)
    total[0] = 0
    np.cumsum(values * up[: len(values)], out=total[1:])
    return spread((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in one text's bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def cut_ranges(data: np.ndarray, word_bytes: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that end between words."""
    at = 0
    while at < len(data):
        end = at + size
        while end < len(data) and len(gap := np.flatnonzero(~word_bytes[data[end : end + 4096]])) == 0:
            end += 4096
        end = min(len(data), end + int(gap[0])) if end < len(data) else len(data)
        yield at, end
        at = end


def word_hashes(data: np.ndarray, word_bytes: np.ndarray = NOT_SPACE, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in data; ``fold`` reads A-Z as a-z."""
    codes = _BYTE_CODES[_FOLD] if fold else _BYTE_CODES
    found = []
    for at, end in cut_ranges(data, word_bytes):
        piece = data[at:end]
        starts, ends = word_spans(piece, word_bytes)
        found.append((starts + at, ends + at, span_hashes(codes[piece], starts, ends)))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if len(found) > 1 else found[0]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    starts = np.arange(n)
    return span_hashes(hashes, starts, starts + size)


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts of about ``block_bytes``: first row, bytes, offsets of the rows within the bytes.

    A null text counts as empty. Rows are separated by one added line feed, so no word crosses texts.
    """
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        texts = pa.array(chunk.fill_null("")).cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
            lengths = np.diff(offsets[row : last + 1])
            bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
            block = np.full(bounds[-1], 0x0A, np.uint8)
            if last == row + 1:
                block[:-1] = data[offsets[row] : offsets[last]]
            else:
                keep = np.ones(len(block), bool)
                keep[bounds[1:] - 1] = False
                block[keep] = data[offsets[row] : offsets[last]]
            yield row, block, bounds
            row = last


def block_words(block: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = NOT_SPACE, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block of texts: starts, ends, hashes, and where each row's words begin (one entry more than rows)."""
    starts, ends, hashes = word_hashes(block, word_bytes, fold)
    return starts, ends, hashes, np.searchsorted(starts, bounds)


def repeated_in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each hash occurs again in its own row."""
    key = spread(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    out = np.zeros(len(key), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out

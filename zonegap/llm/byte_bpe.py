"""Byte-level BPE as a transducer: whole texts to token ids and back.

A token sequence is the BPE encoding of its bytes exactly if each neighbouring pair of tokens is stable,
that is, encodes to itself. The encoder is therefore a transducer that reads one byte at a time. Its state
holds every way to go on: the token completed last, the bytes read since, and tokens not yet certain. The
part that all ways agree on is emitted at once, so the lookahead never exceeds the longest token. States and
transitions are determinised when a text first needs them and are kept per worker within fixed bounds.

Decoding joins the tokens' bytes and passes them through an incremental UTF-8 state machine, which holds
back an unfinished character until its remaining bytes arrive.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Published split pattern of the 50k byte-level vocabularies, with Unicode white space spelt out.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space between white space on both sides; only there does cutting before a space change the split.
_INNER_SPACE = regex.compile(r"\p{White_Space} (?:\p{White_Space}|$)")

#: Bytes that the transducer's states, the pairs it has compared, and the remembered words may take, about.
STATE_BYTES, PAIR_BYTES, WORD_BYTES = 224 << 20, 48 << 20, 96 << 20
#: States are compared by the tokens still open to them when these are at most so many.
MAX_COMPARED = 12
#: Texts whose results are handed on together; a worker holds no more of its output than that.
BLOCK_ROWS = 500
#: First bytes of a piece whose moves are remembered as one.
HEAD = 4
_NEVER = 1 << 62


def read_ranks(path: str) -> bytes:
    """Content of a rank file (base64 token and rank per line); it is small and travels with the job."""
    with open(path, "rb") as file:
        return file.read()


class _Known(dict):
    """Results by key; a missing one is made when it is first asked for."""

    __slots__ = ("make",)

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, key):
        return self.make(key)


class Transducer:
    """Lazily determinised BPE encoder over one vocabulary of byte strings with merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longer: dict[bytes, list[int]] = {}  # tokens that begin with, and are longer than, each prefix
        for token, rank in ranks.items():
            for n in range(1, len(token) + 1):
                self.longer.setdefault(token[:n], []).extend([rank] * (n < len(token)))
        self._alike: dict[tuple, int | None] = {}
        self._parts: dict[int, tuple[int, int] | None] = {}
        self._stable: dict[int, bool] = {}
        self._edges: tuple[dict, dict] = ({}, {})
        self._reset()

    def _reset(self) -> None:
        start = ((-1, b"", ()),)
        self._numbers, self._states = {start: 0}, [start]
        self._moves = _Known(self._step)  # by state and byte: next state, and tokens now certain
        self._heads: dict[bytes, tuple[int, list[int]]] = {}  # where the first bytes of a piece lead
        self.held = 0  # bytes of states and moves, by the measured size of their parts
        self._alike.clear()

    def _merge(self, token: bytes, limit: int) -> list[bytes]:
        """Plain BPE of a short byte string, using only merges below a rank."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if rank >= limit:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _split(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for single bytes and tokens no merge reaches."""
        if rank not in self._parts:
            parts = self._merge(self.tokens[rank], rank)
            self._parts[rank] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._parts[rank]

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, int]]:
        """Tokens that lie at one edge of a token while it is merged, each with the rank that ends it."""
        known = self._edges[side].get(rank)
        if known is None:
            known, until, inner = [], _NEVER, rank
            while True:
                known.append((self.tokens[inner], until))
                split = self._split(inner)
                if split is None:
                    break
                until, inner = inner, split[side]
            self._edges[side][rank] = known
        return known

    def stable(self, left: int, right: int) -> bool:
        """Whether BPE keeps this pair: no merge across the border comes before the merges on both sides."""
        key = left << 32 | right
        known = self._stable.get(key)
        if known is None:
            if 100 * len(self._stable) > PAIR_BYTES:
                self._stable.clear()
            known = self._stable[key] = self._keeps_border(left, right)
        return known

    def _keeps_border(self, left: int, right: int) -> bool:
        rank_of, heads = self.ranks.get, self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in heads:
                rank = rank_of(a + b)
                # At equal rank the leftmost pair merges first, so a tie goes to the left token.
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _after(self, last: int, partial: bytes, longer: list[int]) -> int | None:
        """A token that leaves the same continuations of ``partial`` open as ``last`` does; None if none is open."""
        if not longer:
            return None
        if len(longer) > MAX_COMPARED:
            return last
        key = (partial, tuple(t for t in longer if self.stable(last, t))) if last >= 0 else (partial, tuple(longer))
        return self._alike.setdefault(key, last) if key[1] else None

    def _step(self, move: int) -> tuple[int, tuple[int, ...]]:
        """Determinise one transition: next state and the tokens that became certain."""
        ways, added = [], bytes([move & 255])
        for last, partial, pending in self._states[move >> 8]:
            grown = partial + added
            longer = self.longer.get(grown)
            if longer is None:
                continue
            after = self._after(last, grown, longer)
            if after is not None:
                ways.append((after, grown, pending))
            token = self.ranks.get(grown)
            if token is not None and (last < 0 or self.stable(last, token)):
                ways.append((token, b"", (*pending, token)))
        certain = os.path.commonprefix([pending for _, _, pending in ways])
        key = tuple(sorted(((last, partial, pending[len(certain) :]) for last, partial, pending in ways), key=lambda w: (len(w[1]), w[1])))
        number = self._numbers.get(key)
        if number is None:
            number = self._numbers[key] = len(self._states)
            self._states.append(key)
            self.held += 250 + 200 * len(key)
        self.held += 200
        self._moves[move] = found = number << 8, tuple(certain)
        return found

    def _run(self, at: int, data: bytes, out: list[int]) -> tuple[int, list[int]]:
        """Follow the moves from a state; tokens that become certain are added to ``out``."""
        moves = self._moves
        for byte in data:
            at, certain = moves[at | byte]
            if certain:
                out += certain
        return at, out

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None and (len(piece) == 1 or self._split(whole)):
            return [whole]
        if self.held > STATE_BYTES:
            self._reset()
        head = self._heads.get(piece[:HEAD])
        if head is None:
            self.held += 200
            head = self._heads[piece[:HEAD]] = self._run(0, piece[:HEAD], [])
        out: list[int] = [*head[1]]
        at = self._run(head[0], piece[HEAD:], out)[0]
        out += self._states[at >> 8][0][2]  # the way that ends here has no partial token and sorts first
        return out


class TextEncoder:
    """Splits texts into pieces and encodes each; frequent pieces are remembered within a bound."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.transducer = Transducer({base64.b64decode(token): int(rank) for token, rank in lines})
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces: dict[str, bytes] = {}
        self.words = _Known(self._word)
        self.held = 0

    def _remember(self, known: dict[str, bytes], text: str, ids: bytes) -> None:
        if len(text) > 64:
            return
        self.held += 200 + len(text) + len(ids)
        if self.held > WORD_BYTES:
            self.pieces.clear()
            self.words.clear()
            self.held = 0
        known[text] = ids

    def _exact(self, text: str) -> bytes:
        """Packed ids of a text, piece by piece."""
        found = self.split(text)
        if len(found) == 1:  # a word of one piece is remembered as a word
            return array("i", self.transducer.encode(text.encode())).tobytes()
        out = []
        for piece in found:
            ids = self.pieces.get(piece)
            if ids is None:
                ids = array("i", self.transducer.encode(piece.encode())).tobytes()
                self._remember(self.pieces, piece, ids)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers.

        No piece crosses the border before a single space, so the text is cut there and repeated words are
        looked up. Texts with runs of white space around a space are split as a whole.
        """
        if _INNER_SPACE.search(text):
            return self._exact(text)
        first, *rest = text.split(" ")
        return self._exact(first) + b"".join(map(self.words.__getitem__, rest))

    def _word(self, word: str) -> bytes:
        """Packed ids of a word with the space before it."""
        if word.isascii() and word.isalpha():  # ASCII letters are always one piece
            ids = array("i", self.transducer.encode(b" " + word.encode())).tobytes()
        else:
            ids = self._exact(" " + word)
        self._remember(self.words, word, ids)
        return ids


class Utf8Stream:
    """Incremental UTF-8 decoder: feed bytes in any cuts, get text; ``finish`` ends the stream."""

    def __init__(self) -> None:
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # a lead byte: is its character complete?
                needs = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                cut -= back if back < needs else 0
                break
            if byte < 0x80:
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def finish(self) -> str:
        held, self.held = self.held, b""
        return held.decode("utf-8", "replace")


class IdTable:
    """Bytes that stand for each id, joined for a whole block of ids by one table lookup."""

    def __init__(self, tokens: dict[int, bytes]):
        self.lengths = np.zeros(max(tokens) + 1, np.int64)
        self.lengths[list(tokens)] = [len(token) for token in tokens.values()]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.table = np.frombuffer(b"".join(tokens[rank] for rank in sorted(tokens)), np.uint8)

    def to_bytes(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        source = np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.table[source].tobytes()


class TokenDecoder(IdTable):
    """Bytes and text of token ids."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        super().__init__({int(rank): base64.b64decode(token) for token, rank in lines})

    def to_text(self, ids: np.ndarray, block: int = 1 << 15) -> str:
        stream = Utf8Stream()
        parts = [stream.feed(self.to_bytes(ids[at : at + block])) for at in range(0, len(ids), block)]
        return "".join(parts) + stream.finish()


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> TextEncoder:
    encoder = TextEncoder(rank_file)
    gc.freeze()  # the vocabulary stays for good, so the collector need not walk through it
    return encoder


@lru_cache(maxsize=2)
def _decoder(rank_file: bytes) -> TokenDecoder:
    return TokenDecoder(rank_file)


@lru_cache(maxsize=2)
def _numerals(rank_file: bytes) -> IdTable:
    """Turns ids into their decimal numbers, each with a space after it."""
    return IdTable({rank: b"%d " % rank for rank in range(len(_decoder(rank_file).lengths))})


def _blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for at in range(0, max(1, len(batch)), BLOCK_ROWS):
            yield batch.slice(at, BLOCK_ROWS)


def _lists(arrays: Iterable[bytes]) -> pa.Array:
    arrays = list(arrays)
    offsets = np.concatenate([[0], np.cumsum([len(a) // 4 for a in arrays], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(arrays), np.int32)))


def token_ids(column: str, rank_file: bytes):
    """Column of token ids (array of int) of whole texts; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(rank_file)
        for texts in _blocks(batches):
            yield _lists(encoder.encode(t.as_py() or "") for t in texts)

    return encode(F.col(column))


def tokens_text(column: str, rank_file: bytes):
    """Column of the text that arrays of token ids stand for; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(rank_file)
        for lists in _blocks(batches):
            yield pa.array([decoder.to_text(np.asarray(ids.values) if ids.is_valid else np.empty(0, np.int32)) for ids in lists], pa.string())

    return decode(F.col(column))


def encode_documents(docs: DataFrame, rank_path: str, text_col: str = "text") -> DataFrame:
    """The table with a column ``token_ids``: each whole text's ids, special tokens read as plain text.

    Null and empty texts have no ids. An input column of that name is replaced; all others stay.
    """
    return docs.withColumn("token_ids", token_ids(text_col, read_ranks(rank_path)))


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """The table with a column ``decoded_text`` made from ``token_ids``; an input column of that name is replaced."""
    return encoded.withColumn("decoded_text", tokens_text("token_ids", read_ranks(rank_path)))


def token_digests(column: str, rank_file: bytes, block: int = 1 << 15):
    """Column of a round trip's digests: n_tokens, ids_sha256 and decoded_sha256 of whole texts, all in one step."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder, numerals = _encoder(rank_file), _decoder(rank_file), _numerals(rank_file)
        for batch in batches:
            rows = []
            for text in batch:
                ids = np.frombuffer(encoder.encode(text.as_py() or ""), np.int32)
                listed, decoded, stream = hashlib.sha256(), hashlib.sha256(), Utf8Stream()
                for at in range(0, len(ids), block):
                    part = ids[at : at + block]
                    listed.update(numerals.to_bytes(part)[: None if at + block < len(ids) else -1])
                    decoded.update(stream.feed(decoder.to_bytes(part)).encode())
                decoded.update(stream.finish().encode())
                rows.append((len(ids), listed.hexdigest(), decoded.hexdigest()))
            n, listed, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(F.col(column))


def round_trip_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 of the ids (decimal, space between) and of the decoded bytes."""
    return docs.select("doc_id", token_digests("text", read_ranks(rank_path)).alias("found")).select("doc_id", "found.*")


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary; one row of digests each."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.tiktoken"))

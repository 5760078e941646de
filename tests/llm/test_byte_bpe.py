import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from zonegap.llm.byte_bpe import TextEncoder, TokenDecoder, Utf8Stream, encode_documents, read_ranks, round_trip_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    letters = "aaeeiinntthhssoo rr  ldcuméèßñöД日本語🎉́\x1c\x85 　\t\n'.,!*01"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(rng.choices("etaoinshrdluETAOIN", k=rng.randint(1, 40))) for _ in range(3000)]
    return texts + ["a  b", "a   b", " \n ", "x \n y", "it's we'll 'S", "  ", "a ", "<|endoftext|>", "=" * 500, "é" * 300, "a" * 5000]


def test_ids_equal_the_reference_library(reference):
    encoder = TextEncoder(read_ranks(PATH))
    decoder = TokenDecoder(read_ranks(PATH))
    for text in odd_texts():
        ids = np.frombuffer(encoder.encode(text), np.int32)
        assert ids.tolist() == reference.encode_ordinary(text), repr(text)
        assert decoder.to_text(ids, block=3) == text


def test_stream_decoder_equals_whole_decoding_for_any_cuts():
    rng = random.Random(4)
    data = "aé日🎉\x00z".encode() * 20 + b"\xff\xe6\x97" + "é".encode() + b"\xf0\x9f"  # made up: broken bytes for the test
    for _ in range(200):
        stream, at, out = Utf8Stream(), 0, ""
        while at < len(data):
            step = rng.randint(1, 7)
            out += stream.feed(data[at : at + step])
            at += step
        assert out + stream.finish() == data.decode("utf-8", "replace")


def test_table_digests_and_odd_rows(spark, reference):
    texts = ["Hello world, it's fine.\n", None, "", "x" * 2000, "Hello world, it's fine.\n"]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, token_ids array<int>")
    got = {r.doc_id: r for r in round_trip_digests(docs, PATH).collect()}
    for i, text in enumerate(texts):
        ids = reference.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(docs, PATH).columns == ["doc_id", "text", "token_ids"]
    assert round_trip_digests(docs.limit(0), PATH).count() == 0

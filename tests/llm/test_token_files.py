import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from zonegap.llm import token_files
from zonegap.llm.token_files import WordEncoder, pack_block, read_token_files, token_file_digests, unpack_block, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_blocks_come_back_exactly():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 50_000, 65_536), rng.integers(0, 2**32, 1001), np.zeros(9), np.array([2**32 - 1]), np.empty(0)):
        ids = ids.astype(np.uint32)
        planes = pack_block(ids)
        assert len(planes) == (int(ids.max()).bit_length() if len(ids) else 0)
        assert np.array_equal(unpack_block(len(ids), planes), ids)


def test_words_encode_as_the_whole_text_does():
    rng = random.Random(2)
    letters = "aabcdeEGIstSTvrelm''..,*!1 2\n\té́İΣß日<>|\x1c\x85 　"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(4000)]
    texts += ["it's we'll THEY'RE done's!", "a <|endoftext|> b", "A <|ENDOFTEXT|> b<|startoftext|>.", "word.'s x.'t", "é. É!", "x" * 3000, "  ", "a.b.c, d..."]
    tokenizer = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    for at in range(0, len(texts), 700):
        for text, ids in zip(texts[at : at + 700], encoder.encode(texts[at : at + 700]), strict=True):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    rows = [(i * 7 % 101, None if i % 10 == 0 else "some Words here, " * (i % 13), "c") for i in range(101)] + [(None, "no id", "c"), (500, "z" * 200_000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    path = str(tmp_path / "ids")
    write_token_files(docs, path, PATH)
    tokenizer = Tokenizer.from_file(PATH)
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, ids))
        start += len(ids)
    assert [(r.doc_id, r.start, r.ids) for r in read_token_files(spark, path).orderBy("start").collect()] == expected
    sums = [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in token_file_digests(spark, path).orderBy("start").collect()]
    assert sums == [(d, s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for d, s, ids in expected]


def test_empty_table_gives_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), PATH)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert token_files.token_file_digests(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("size", [1, 65_535, 65_537])
def test_long_documents_span_blocks(spark, tmp_path, size):
    docs = spark.createDataFrame([(1, "a " * size)], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "long"), PATH)
    assert len(read_token_files(spark, str(tmp_path / "long")).first().ids) == size + 1

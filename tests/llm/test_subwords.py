"""Tokens equal the sentencepiece library's, and decode to the same text."""

import os
import random
import struct

import pytest
import sentencepiece

from panelkit.llm import queries, subwords

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made up for the test: blanks, rare letters and control characters in odd places.
ODD = [None, "", " ", "  a", "▁x ▁", "\x00a", "a\tb\r\n", "<s>hi</s> <0x41>", "😀é", "a" * 700, " " * 45 + "x" + " " * 37, "日本語 漢字", "ab" * 300]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def _random_texts(n):
    rng = random.Random(5)
    parts = ["▁", " ", "a", "e", "t", "h", "er", " the", " San", "West", "ght", "1", ".", "é", "日", "😀", "\n"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(n)]


def test_tokens_and_texts_equal_the_library(spark, library):
    texts = ODD + _random_texts(500)
    docs = spark.createDataFrame([(i, t, {"k": 1}) for i, t in enumerate(texts)], "doc_id long, text string, `a.b ``c` map<string,int>")
    rows = subwords.decode_tokens(subwords.encode_texts(docs, MODEL), MODEL).orderBy("doc_id").collect()
    assert len(rows) == len(texts) and rows[0]["a.b `c"] == {"k": 1}
    for row, text in zip(rows, texts):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert list(struct.unpack(f"<{len(want)}I", row.tokens)) == want, text
        assert row.decoded == library.decode(want), text


def test_decoding_broken_bytes(spark, library):
    rng = random.Random(2)
    ids = [[rng.choice([0, rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(rng.randint(0, 8))] for _ in range(300)]
    packed = [(i, bytearray(struct.pack(f"<{len(x)}I", *x))) for i, x in enumerate(ids)] + [(len(ids), None)]
    rows = subwords.decode_tokens(spark.createDataFrame(packed, "n int, tokens binary"), MODEL).orderBy("n").collect()
    assert [r.decoded for r in rows] == [library.decode(x) for x in ids] + [""]


def test_no_documents(spark):
    assert subwords.encode_texts(spark.createDataFrame([], "text string"), MODEL).collect() == []


def test_query_covers_every_document(spark, data_dir, library):
    folder = f"{data_dir}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.subword_tokens(spark, folder).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "")) + 2 for i, t in texts.items()}

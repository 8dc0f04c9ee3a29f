"""Ids and texts equal those of the sentencepiece library, odd texts included."""

from __future__ import annotations

import os
import random

import pytest

from sweepledger.llm.pieces import decode_ids, encode_texts


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list:
    letters = [" ", " ", "  ", "\n", "\n\n", "\t", "▁", "a", "b", "The", "ing", "é", "ß", "ﬁ", "你", "\U0001f600", "\0", "　", "<s>", "<0x0A>", "12", "."]
    r = random.Random(4)
    made = ["".join(r.choices(letters, k=r.randrange(1, 30))) for _ in range(1500)]
    return [None, "", " ", "   ", "\n", "a ", " a", "a  b", "\n a", "▁", "x" * 20_000, "word " * 50_000, *made, *made[:50]]


@pytest.mark.parametrize("words", [0, 40, 250_000])
def test_equals_the_library(spark, model_file, texts, words):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    table = spark.createDataFrame([(k, t, "a", 1) for k, t in enumerate(texts)], "doc_id long, text string, ids string, word int")
    rows = {r.doc_id: r for r in decode_ids(encode_texts(table, model_file, words), model_file).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        ids = model.encode(text or "")
        assert rows[k].ids == ids, repr(text)[:80]
        assert rows[k].text == model.decode(ids)


def test_no_documents_and_null_ids(spark, model_file):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), model_file).count() == 0
    assert encode_texts(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), model_file).first().doc_id is None
    assert decode_ids(spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>"), model_file).select("text").distinct().collect() == [("",)]

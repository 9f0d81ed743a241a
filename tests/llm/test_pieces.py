"""Ids from the table of last tokens against the SentencePiece library."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from postlytics.llm import pieces
from postlytics.llm.pieces import PieceEncoder, encode_pieces

ODD = ["", " ", "   a  b ", "a\n\nb\t c", "🦙🦙 x", "日本語 テスト", "▁ a▁", "<s> </s> <0x41> <unk>", " " * 40 + "x" + " " * 33, "\0a\0", "a" * 5000, "é x",
       "al.de, (x)... 'tis don't", "word " * 20_000]


@pytest.fixture
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library(spark, sf001, model):
    documents = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    rows = list(enumerate([None, *ODD, *documents, *ODD]))
    own = SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([(i, text, 0) for i, text in rows], "doc_id long, text string, ids int").repartition(3)
    got = {r.doc_id: r for r in encode_pieces(docs, model).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        ids = own.encode(text or "") + [own.eos_id()]
        assert got[i].ids == ids, repr(text)[:80]
        assert got[i].text == own.decode(ids)
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_random_texts(model, monkeypatch):
    """Made-up texts of characters that join in many ways, with little memory for words and pairs."""
    monkeypatch.setattr(pieces, "_HELD", 500)
    monkeypatch.setattr(pieces, "_PAIRS", 3000)
    with open(model, "rb") as file:
        encoder = PieceEncoder(file.read())
    pick = random.Random(8)
    texts = ["".join(pick.choices("ab eththeing  \n▁é日🦙zqssaaoo..--==(){},;!?#$%12", k=pick.randint(1, 40))) for _ in range(6000)]
    for at in range(0, len(texts), 700):
        for text, ids in zip(texts[at:at + 700], encoder(texts[at:at + 700])):
            assert np.frombuffer(ids, np.int32).tolist() == encoder.processor.encode(text), repr(text)

"""Round trips through the token files, against the tokenizers library on whole texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from postlytics.llm import token_files
from postlytics.llm.token_files import Encoder, compress, expand, read_document, read_tokens, write_tokens

FILE = "byte_bpe_50k.json"


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


@pytest.fixture
def texts(spark, sf001):
    odd = [None, "", " ", "  ", "a  b   c", "x \n y", "\n ", "end ", "é ß  x", "<|endoftext|> a <|endoftext|>", "it's we'll 12 a1.", "¹² a² b.",
           "\t tab", "the " * 3000, "a.\nB, c", " x y   z", "日本 語。"]
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    return rows + [(-1 - i, t) for i, t in enumerate(odd)]


def test_files_hold_the_ids_of_whole_texts(spark, texts, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 200_000)
    monkeypatch.setattr(token_files, "BLOCK_TEXT", 50_000)
    path = f"{scratch}/tokens"
    write_tokens(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), tokenizer(), path)
    got = {r.doc_id: r for r in read_tokens(spark, path).collect()}
    own, start = Tokenizer.from_file(tokenizer()), 0
    assert len(got) == len(texts)
    for i, text in sorted(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[i].ids == ids, repr(text)[:80]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    block = spark.read.parquet(path).first().asDict()
    assert read_document(block, 2).tolist() == got[block["doc_ids"][2]].ids


def test_files_can_keep_the_order_of_the_rows(spark, scratch):
    rows = [((i * 7) % 100, f"text {i}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    write_tokens(docs, tokenizer(), f"{scratch}/own-order", by_id=False)
    assert [r.doc_id for r in read_tokens(spark, f"{scratch}/own-order").orderBy("start").collect()] == [i for i, _ in rows]


def test_grammar_shortens_and_restores():
    pick = np.random.default_rng(4)
    ids = np.concatenate([np.tile([7, 7, 7, 1, 2], 4000), pick.integers(0, 40, 30_000)]).astype(np.int32)
    size = np.array([20_000, 1, 29_999])
    symbols, first, rules, base = compress(ids, size)
    assert len(symbols) < len(ids) / 1.5 and first.sum() == len(symbols)
    lengths = token_files._lengths(rules, base)
    assert (expand(symbols, rules, lengths, base) == ids).all()
    assert (expand(symbols[:first[0]], rules, lengths, base) == ids[:20_000]).all()


def test_no_documents(spark, scratch):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer(), f"{scratch}/none")
    assert read_tokens(spark, f"{scratch}/none").count() == 0


def test_words_encoded_together_equal_whole_texts():
    """Made-up texts with blanks, marks, digits and control strings at the edges of words."""
    with open(tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    texts = ["", " ", "a", " a", "a ", "a  b", "\n x", "x \ny", "x\n\n y \n", "é ü  þÿ z.", "</s>x <unk>", "don't we'll I'M", "日本 語。", "a\tb \tc",
             "12ab, 3.4", "　 a", "word " * 100 + "end"]
    for _ in range(2):  # the second time, all words are known
        found = encoder(texts)
        for text, ids in zip(texts, found):
            assert np.frombuffer(ids, np.int32).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_encoder_forgets_words_but_stays_right(monkeypatch):
    """Made-up words, more than an encoder remembers, with line breaks and marks inside."""
    monkeypatch.setattr(token_files, "_HELD", 500)
    with open(tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for start in range(0, 3000, 300):
        texts = [" ".join(f"w{i * i}x.\nY{i}" for i in range(start + j, start + j + 200)) + mark for j, mark in enumerate(("", "\n", "\n\nend", " \nz", " l'été"))]
        for text, ids in zip(texts, encoder(texts)):
            assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.words) <= 1000 and len(encoder.words) == len(encoder.sizes) and len(encoder.ids) == encoder.sizes.sum()

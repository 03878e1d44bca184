"""Token counts against the tokenizer's own library, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tiffin.llm import token_counts
from tiffin.llm.token_counts import count_tokens, document_token_counts, model_file

ODD = [None, "", " ", "  two  spaces   three ", "\n\n\t\r\n", "<s> [INST] </s>", "▁▁a▁", "x\0y", "Ünï çödé ﬁ 　x",
       "中文字符测试" * 90, "🙂👍" * 100, " " * 15, " " * 16, " " * 1000, "a" * 5000, "ab" * 3000, "tttttt" * 100 + "he" * 301]


def texts(count: int = 1500) -> list[str | None]:
    rng = random.Random(1)
    letters = "abcdeht rnis ▁ \néü中文字的一是不🙂"
    mixed = ["".join(rng.choices(letters, k=rng.randint(1, 700))) for _ in range(count)]
    return [*ODD, *ODD, *mixed, "".join(rng.choices(letters, k=20 * count))]


@pytest.mark.parametrize("chunk", [7, 128])
def test_counts_equal_the_library(monkeypatch, chunk):
    """Short chunks make the maps between states meet in the middle of words."""
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    monkeypatch.setattr(token_counts, "WARM_UP", min(chunk, 12))
    model, transducer = SentencePieceProcessor(model_file=model_file()), token_counts.TokenTransducer(model_file())
    for text in texts(200):
        data = (text or "").encode()
        got = transducer.count(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        assert got.tolist() == [len(model.encode(text or ""))]


def test_counts_of_a_column(spark):
    table = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    model = SentencePieceProcessor(model_file=model_file())
    got = {r.doc_id: r.n for r in table.select("doc_id", count_tokens(table.text).alias("n")).collect()}
    assert got == {k: len(model.encode(text or "")) for k, text in enumerate(texts())}
    assert table.limit(0).select(count_tokens(table.text)).collect() == []


def test_documents_table(spark, sf):
    model = SentencePieceProcessor(model_file=model_file())
    table = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    for r in document_token_counts(spark, sf).collect():
        text = table.pop(r.doc_id)
        n = len(model.encode(text))
        assert tuple(r)[1:] == (len(text.encode()), n, n > 4096)
    assert not table

"""Encoding and decoding against the sentencepiece library."""

import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from sessionlens.llm import sentence_pieces

PARTS = ["a", "b", "the", "ing", " ", "  ", "    ", "▁", "\n", "\t", "\r", "\0", "é", "é", "漢", "🙂", "﻿", "T", "he", "10", "00", "==", "<s>", "<0x0A>", ".", ",", "ſ", "Straße"]


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.read_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def texts(n, longest):
    r = random.Random(n)
    return ["".join(r.choices(PARTS, k=r.randint(0, longest))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(library):
    encoder, decoder = sentence_pieces.Encoder(library), sentence_pieces.Decoder(library)
    for text in [*texts(5000, 12), *texts(20, 3000), "x" * 50_000, "ab " * 20_000, "漢字" * 5000]:
        want = library.encode(text, add_bos=True, add_eos=True)
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == want
        assert decoder.decode(packed) == library.decode(want)


def test_forgotten_stretches_are_encoded_again(library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 5)
    encoder = sentence_pieces.Encoder(library)
    for text in texts(300, 12):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_frequent_keys_stay_remembered(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 10)
    asked = []
    remembered = sentence_pieces.Remembered(lambda key: asked.append(key) or key.upper())
    for i in range(100):
        assert remembered["often"] == "OFTEN" and remembered[f"once {i}"] == f"ONCE {i}"
        assert len(remembered) + len(remembered.older) <= 10
    assert asked.count("often") == 1


def test_documents_get_ids_and_their_text(spark, model, library):
    rows = [(1, "Some words.\n Others", "x"), (1, "Some words.\n Others", "x"), (None, "é", None), (3, None, "x"), (4, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sentence_pieces.tokenized(documents, model).collect()
    assert [(r["doc_id"], r["text"], r["decoded"]) for r in got] == [(i, text, text or "") for i, text, _ in rows]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == [library.encode(text or "", add_bos=True, add_eos=True) for _, text, _ in rows]
    assert sentence_pieces.tokenized(documents.where(F.lit(False)), model).count() == 0

"""SentencePiece encoding against the library, and the round trip."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluice.llm import sentence_pieces, tables
from tests.llm.conftest import ODD_TEXTS

MODEL = tables.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return sentence_pieces.PieceEncoder(file.read())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def ids_of(encoder, texts):
    return [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode(texts)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abcthes ▁_.,\n\t\x0019é漢😀²'\"()", max_size=80), max_size=5))
def test_ids_equal_the_librarys(encoder, library, texts):
    assert ids_of(encoder, texts) == library.encode(texts)


def test_agendas_agree_without_the_check(encoder, library):
    """Both agendas give the library's ids by themselves."""
    chunks = ["▁internationalisation", "▁the", "▁▁▁▁▁", "tokenization", "▁été", "日本日本", "▁" + "ab" * 15]
    rows = [np.frombuffer(ids, "<i4").tolist() for ids in encoder.join_rows(chunks, 32)]
    assert rows == [[i for piece in encoder.join_by_heap(chunk) for i in encoder.ids(piece)] for chunk in chunks]
    lone = [chunk for chunk in chunks if chunk[0] == "▁"]
    assert [ids for chunk, ids in zip(chunks, rows) if chunk in lone] == library.encode([chunk[1:] for chunk in lone])


def test_odd_texts_and_full_memory(encoder, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KEPT_UNITS", 3)
    texts = [text or "" for text in ODD_TEXTS] + ["a b c d e f", "a b c d e f"]
    for _ in range(2):
        assert ids_of(encoder, texts) == library.encode(texts)


def test_texts_stay_whole_where_pieces_reach_across_words(encoder, library, monkeypatch):
    monkeypatch.setattr(encoder, "can_cut", False)
    texts = ["one two  three ", " x", "▁", "a" * 50 + " b."]
    assert ids_of(encoder, texts) == library.encode(texts)


def test_columns_with_nulls_and_an_end_id(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    ids = rows.select("text", sentence_pieces.encode(F.col("text"), MODEL, end=True).alias("ids"))
    back = ids.select("text", "ids", sentence_pieces.decode(F.col("ids"), MODEL).alias("back")).collect()
    assert [(row.text, row.ids[-1], row.back) for row in back] == [(None, 2, ""), ("", 2, ""), ("a b", 2, "a b")]
    assert ids.limit(0).collect() == []
    assert rows.select(sentence_pieces.decode(F.lit(None).cast("array<int>"), MODEL)).first()[0] == ""


def test_whole_documents_table(spark, tables_dir, library):
    docs = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text").collect()
    want = {}
    for row in docs:
        ids = [*library.encode(row.text or ""), library.eos_id()]
        texts = (" ".join(map(str, ids)), library.decode(ids))
        want[row.doc_id] = (len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts))
    got = {row.doc_id: tuple(row)[1:] for row in tables.sentence_piece_round_trip(spark, tables_dir).collect()}
    assert got == want


def test_the_words_of_a_batch_are_cut_together(encoder, library, monkeypatch):
    cut = []
    monkeypatch.setattr(encoder, "cut", lambda text, own=encoder.cut: cut.append(text) or own(text))
    texts = [" ".join(f"w{i}.{i + j}" for i in range(100)) for j in range(10)]
    assert ids_of(encoder, texts) == library.encode(texts)
    assert len(cut) == 1

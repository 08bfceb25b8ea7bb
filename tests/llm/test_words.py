"""Token ids by way of remembered pieces, against the libraries that encode whole texts."""

import random

import numpy as np
import pytest

from sluice.llm import token_shards
from sluice.llm.tables import tokenizer_file
from sluice.llm.words import PieceMemory
from tests.llm.conftest import ODD_TEXTS


def word_encoder(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        return token_shards.WordEncoder(file.read())


def made_up_texts():
    """Random texts, made up to hold every kind of space, mark and letter side by side."""
    rng = random.Random(7)
    parts = [" ", " ", " ", "  ", "\n", "\t", " ", "　", "'s", "'", ".", "ab", "cde", "É", "漢", "🙂", "12", "²", "\x1c", "Ċ", "-"]
    return [text or "" for text in ODD_TEXTS] + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("kept", [500_000, 3])
def test_ids_equal_those_of_whole_texts(monkeypatch, name, kept):
    monkeypatch.setattr(token_shards, "KEPT_PIECES", kept)
    encoder, texts = word_encoder(name), made_up_texts()
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    got = [ids for at in range(0, len(texts), 500) for ids in encoder.encode(texts[at : at + 500])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [x.ids for x in whole]


def test_the_tokenizer_gets_each_piece_once(monkeypatch):
    encoder, sent = word_encoder("byte_bpe_50k.json"), []
    monkeypatch.setattr(encoder, "_ids", lambda texts, ids=encoder._ids: sent.extend(texts) or ids(texts))
    names = [f"{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    # 20 * 400 different words of 400 names.
    for i in range(20):
        encoder.encode([" ".join(f"{name},{other}" for name, other in zip(names, names[i:] + names[:i]))])
    assert sum(map(len, sent)) < 400 * 2 * 5


def test_pieces_are_learned_once_and_words_cut_once():
    cut, learned = [], []

    def pieces(text):
        cut.append(text)
        return text.replace(" ", "| ").replace(".", "|.").strip("|").split("|")

    def ids_of(new):
        learned.extend(new)
        return [np.array([len(piece)], "<i4").tobytes() for piece in new]

    memory = PieceMemory(" ", pieces, ids_of)
    found = memory.encode_words(["a bb. a", None, "bb. a", "a"])
    assert [np.frombuffer(ids, "<i4").tolist() for ids in found] == [[2, 3, 1, 2], [], [3, 1, 2], [2]]
    assert cut == [" a bb."] and learned == [" a", " bb", "."]
    assert memory.encode_words([None]) == [b""] and memory.encode([]) == []

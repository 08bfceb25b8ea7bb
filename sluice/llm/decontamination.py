"""Benchmark phrases in training text, found with an FM-index per shard of the corpus.

Each shard (texts of bounded size together) becomes a suffix-sorted index over words.  All
phrases are searched backwards, word by word, through the ranks of a wavelet
matrix; sampled suffix positions then tell where they stand.  Overlapping
occurrences merge into spans that can be cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.long_texts import between, let, text_blocks
from sluice.llm.wavelet import BitPlane, WaveletMatrix

WINDOW = 10
# Every so many text positions the index keeps where its suffix stands.
SAMPLED = 8
# Phrases travel to the tasks in blocks of at most so many words.
BLOCK_WORDS = 4_000_000
# A shard ends with the text that brings it to so many characters.
SHARD_CHARS = 1_000_000

# Words are runs of 0-9, a-z and everything beyond ASCII, after lower-casing A-Z.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")

HITS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", _SPANS)])


def words(text: str | None) -> list[bytes]:
    return text.encode().translate(_TO_WORDS).split() if text else []


@dataclass
class Phrases:
    """Distinct phrases as word numbers (from 1), right-aligned, with the items that hold each."""

    numbers: dict[bytes, int]
    table: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases(items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> Iterator[Phrases]:
    """All windows of ``window`` words of the items, in blocks; a shorter item is one window, one without words none."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    size = 0
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            phrase = tuple(own[at : at + window])
            size += len(phrase) if phrase not in found else 0
            found.setdefault(phrase, set()).add(str(item))
        if size >= BLOCK_WORDS:
            yield _block(found, window)
            found, size = {}, 0
    if found:
        yield _block(found, window)


def _block(found: dict[tuple[bytes, ...], set[str]], window: int) -> Phrases:
    numbers = {word: i for i, word in enumerate(sorted({w for phrase in found for w in phrase}), 1)}
    table = np.zeros((len(found), window), np.int64)
    for row, phrase in enumerate(found):
        table[row, window - len(phrase) :] = [numbers[word] for word in phrase]
    lengths = np.array([len(phrase) for phrase in found])
    return Phrases(numbers, table, lengths, [sorted(items) for items in found.values()])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank[order] = new
        length *= 2
        if new[-1] == len(text) - 1 or length >= len(text):
            return order


class FmIndex:
    """Searchable index of a sequence of word numbers; 0 stands between texts."""

    def __init__(self, text: np.ndarray):
        # A smallest symbol that occurs once, at the end, makes every step back exact.
        text = np.append(text + 1, 0)
        order = suffix_order(text)
        self.bwt = WaveletMatrix.of(text[order - 1], max(1, int(text.max()).bit_length()))
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
        kept = order % SAMPLED == 0
        self.sampled, self.positions = BitPlane.of(kept), order[kept]

    def search(self, table: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last row of the suffixes that begin with each phrase."""
        table = table + 1
        low = np.zeros(len(table), np.int64)
        high = np.full(len(table), self.bwt.length)
        known = (table < len(self.smaller) - 1).all(axis=1)
        for step in range(1, table.shape[1] + 1):
            open_ = np.flatnonzero(known & (lengths >= step) & (low < high))
            if not len(open_):
                break
            word = table[open_, -step]
            ranks = self.bwt.rank(np.tile(word, 2), np.concatenate((low[open_], high[open_])))
            low[open_] = self.smaller[word] + ranks[: len(open_)]
            high[open_] = self.smaller[word] + ranks[len(open_) :]
        return low, np.where(known, np.maximum(low, high), low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk back to a sampled one and add the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while True:
            kept = self.sampled.rank(rows[open_] + 1) > self.sampled.rank(rows[open_])
            open_ = open_[~kept]
            if not len(open_):
                return self.positions[self.sampled.rank(rows)] + steps
            word = self.bwt.access(rows[open_])
            rows[open_] = self.smaller[word] + self.bwt.rank(word, rows[open_])
            steps[open_] += 1


def _matches(codes: np.ndarray, block: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and phrase numbers of all occurrences in one shard.

    A word that no phrase holds ends every match, so only runs of known words
    that are long enough for the shortest phrase enter the index.
    """
    edges = np.flatnonzero(np.diff(np.concatenate(([0], codes != 0, [0]))))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= block.lengths.min()
    starts, ends = starts[long], ends[long]
    none = np.zeros(0, np.int64)
    if not len(starts):
        return none, none
    # Each kept run is followed by one 0.
    sizes = ends - starts + 1
    offsets = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
    text = codes[np.minimum(places, len(codes) - 1)]
    text[offsets + sizes - 1] = 0
    index = FmIndex(text)
    low, high = index.search(block.table, block.lengths)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
    return places[index.locate(rows)], phrase


def _cut_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans from the first to the last word of each run of hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).tolist()
    at = [word.span() for word in _WORD.finditer(text)]
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def search_shard(texts: list[str | None], blocks: list[Phrases]) -> list[dict]:
    """``HITS`` of each text."""
    own = [words(text) for text in texts]
    ends = np.cumsum([len(x) + 1 for x in own])
    starts = ends - [len(x) + 1 for x in own]
    hit = np.zeros(ends[-1] + 1 if len(ends) else 1, np.int64)
    items: dict[int, set[str]] = {}
    for block in blocks:
        codes = np.zeros(len(hit) - 1, np.int64)
        for start, text in zip(starts, own):
            codes[start : start + len(text)] = np.fromiter(map(block.numbers.get, text, repeat(0)), np.int64, len(text))
        at, phrase = _matches(codes, block)
        np.add.at(hit, at, 1)
        np.add.at(hit, at + block.lengths[phrase], -1)
        pairs = np.unique(np.stack((np.searchsorted(ends, at, side="right"), phrase)), axis=1)
        for doc, number in pairs.T.tolist():
            items.setdefault(doc, set()).update(block.items[number])
    covered = np.cumsum(hit) > 0
    out = []
    for i, (text, start) in enumerate(zip(own, starts)):
        row = {"n_words": len(text), "n_hit": 0, "items": [], "spans": []}
        if i in items:
            inside = covered[start : start + len(text)]
            row |= {"n_hit": int(inside.sum()), "items": sorted(items[i]), "spans": _cut_spans(texts[i], inside)}
        out.append(row)
    return out


def shards(texts: pa.Array, chars: int = SHARD_CHARS) -> Iterator[list[str | None]]:
    """The texts in order, in runs that end once they hold ``chars`` characters."""
    held: list[str | None] = []
    size = 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def find(text: Column, benchmark: DataFrame, item: str = "item_id", body: str = "text", window: int = WINDOW) -> Column:
    """``HITS`` of a text column: words, words inside benchmark phrases, items met and spans to cut.

    Spans are in code points, the end exclusive.  A null text has no words.
    The benchmark is a set of test items that is small beside any corpus; its
    phrases travel to the tasks in blocks.
    """
    rows = benchmark.select(item, body).toLocalIterator()
    blocks = [benchmark.sparkSession.sparkContext.broadcast(block) for block in phrases(rows, window)]

    @F.arrow_udf(HITS)
    def search(texts: pa.Array) -> pa.Array:
        own = [block.value for block in blocks]
        return pa.array([row for shard in shards(texts) for row in search_shard(shard, own)], _HITS)

    return search(text)


def cut(text: Column, spans: Column) -> Column:
    """``text`` without the spans; a line break stands where each was."""

    def kept(blocks: Column) -> Column:
        def before(span: Column, i: Column) -> Column:
            return between(blocks, F.coalesce(F.get(spans, i - 1)["end"], F.lit(0).cast("bigint")), span["start"])

        rest = between(blocks, F.get(spans, F.size(spans) - 1)["end"], F.length(text).cast("bigint"))
        return F.concat(F.array_join(F.transform(spans, before), "\n"), F.lit("\n"), rest)

    return F.when(F.size(spans) > 0, let(text_blocks(text), kept)).otherwise(text)

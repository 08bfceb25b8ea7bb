"""Byte-level BPE by a lazily built finite-state transducer, and its streaming inverse.

A text is cut into pieces by the vocabulary's split pattern.  Each piece runs
through a transducer that reads one byte at a time and emits a token as soon as
no later byte can change it.  Its states are made when first reached, so only
the part of the (very large) machine that the corpus needs exists.  Pieces are
remembered up to a fixed number, as natural text repeats them, and new short
ones run side by side.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.llm.byte_lockstep import Lockstep

# The split pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The same pattern with the characters of each class spelled out.
SPELLED_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
    "|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
)
KEPT_PIECES = 200_000
KEPT_STATES = 120_000
# Pieces of at most this many bytes go through the transducer side by side.
SHORT_PIECE = 32
# Characters of text that are cut into pieces at once; a longer text goes alone.
CHARS_AT_ONCE = 1_000_000
NEVER = 1 << 62


def merge_by_rank(piece: bytes, ranks: dict[bytes, int], below: int = NEVER) -> list[bytes]:
    """Plain BPE: join the adjacent pair of lowest rank, leftmost first, while that rank is under ``below``."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        known = [(ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        rank, i = min(known)
        if rank >= below:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Transducer:
    """Maps the bytes of one piece to token ids.

    The tokens of a prefix are those of a shorter prefix plus one token, and
    two tokens may stand side by side exactly when merging their joined bytes
    gives the two back.  A state therefore keeps, for each earlier position
    from which a longer token may still start, the bytes read since then (as a
    node of the vocabulary's trie), the token before it and the tokens not yet emitted.  What all positions agree
    on is emitted.  The longest token bounds the lookahead.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self._grow_trie()
        self.side_by_side: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, ...]] = {}
        self._reset()

    def _grow_trie(self) -> None:
        """Number the beginnings of all tokens; 0 is the empty one."""
        self.child: dict[int, int] = {}
        self.token_at = [-1]
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                node = self.child.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = rank
        self.goes_on = bytearray(len(self.token_at))
        for edge in self.child:
            self.goes_on[edge >> 8] = 1

    def _reset(self) -> None:
        start = ((0, -1, ()),)
        self.states = [start]
        self.number_of = {start: 0}
        # By state and byte: the next state, and the tokens emitted on the way, if any.
        self.steps: dict[int, int] = {}
        self.emitted: dict[int, tuple[int, ...]] = {}

    def _halves(self, token: int) -> tuple[int, ...]:
        """The two tokens that the last merge joined; none for a single byte."""
        known = self.halves.get(token)
        if known is None:
            own = self.bytes_of[token]
            parts = merge_by_rank(own, self.ranks, below=token) if len(own) > 1 else []
            known = self.halves[token] = tuple(self.ranks[part] for part in parts)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the two back.

        Merges are undone from the last to the first.  The tokens that then
        touch at the border must not have a merge of their own that comes
        before the one just undone.
        """
        undone = NEVER
        while self.ranks.get(self.bytes_of[left] + self.bytes_of[right], NEVER) >= undone:
            # Of equal merges the left one came first, so the right one is undone first.
            last = max(left, right)
            halves = self._halves(last)
            if not halves:
                return True
            if len(halves) != 2:
                return False
            if left > right:
                undone, left = last, halves[1]
            else:
                undone, right = last + 1, halves[0]
        return False

    def _fits(self, left: int, right: int) -> bool:
        """``_stay_apart``, remembered."""
        if len(self.side_by_side) >= 4 * KEPT_STATES:
            self.side_by_side.clear()
        self.side_by_side[left, right] = known = self._stay_apart(left, right)
        return known

    def _step(self, state: int, byte: int) -> int:
        live, end = [], None
        for node, before, pending in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            if end is None and (token := self.token_at[node]) >= 0:
                fits = before < 0 or self.side_by_side.get((before, token))
                if fits or fits is None and self._fits(before, token):
                    end = (0, token, (*pending, token))
            if self.goes_on[node]:
                live.append((node, before, pending))
        live.append(end)
        agreed: tuple[int, ...] = ()
        if live[0][2]:
            agreed = tuple(os.path.commonprefix([pending for _, _, pending in live]))
            live = [(node, before, pending[len(agreed) :]) for node, before, pending in live]
        after = tuple(live)
        number = self.number_of.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.steps[state << 8 | byte] = number
        if agreed:
            self.emitted[state << 8 | byte] = agreed
        return number

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) > KEPT_STATES:
            self._reset()
        out: list[int] = []
        state = 0
        for byte in piece:
            edge = state << 8 | byte
            state = self.steps.get(edge) or self._step(state, byte)
            if edge in self.emitted:
                out += self.emitted[edge]
        out += self.states[state][-1][2]
        return out


def splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """Cuts a text into pieces.

    Python's own expressions are some three times as fast as those that know
    classes such as ``\\p{L}``.  They take the usual pattern over texts within
    Unicode's first 65,536 characters, with the classes spelled out.
    """
    any_text = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return any_text
    # Surrogates are no characters of a text.
    known = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def spelled(kind: str) -> str:
        return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{kind}+", known))

    first_plane = re.compile(
        SPELLED_PATTERN.format(letters=spelled(r"\p{L}"), numbers=spelled(r"\p{N}"), spaces=spelled(r"\s"))
    ).findall

    def split(text: str) -> list[str]:
        within = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        return first_plane(text) if within else any_text(text)

    return split


class Codec:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.split = splitter(pattern)
        self.transducer = Transducer(self.ranks)
        self.lockstep = Lockstep(self.transducer)
        self.bytes_of = self.transducer.bytes_of
        self.pieces: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers.

        Pieces that are new among all texts are encoded together.  When the
        memory for pieces is full, its entries become the old ones.  An old
        entry that is met again comes back, so frequent pieces stay however
        many rare ones pass.
        """
        cut = [self.split(text) for text in texts]
        if len(self.pieces) >= KEPT_PIECES:
            self.old, self.pieces = self.pieces, {}
        new = set().union(*cut).difference(self.pieces)
        self.pieces.update((piece, self.old[piece]) for piece in new if piece in self.old)
        rest = [(piece, piece.encode()) for piece in new.difference(self.pieces)]
        short = [(piece, read) for piece, read in rest if len(read) <= SHORT_PIECE]
        self.pieces.update(zip((piece for piece, _ in short), self.lockstep.encode([read for _, read in short])))
        long = {piece: array("i", self.transducer.encode(read)).tobytes() for piece, read in rest if len(read) > SHORT_PIECE}
        self.pieces.update(long)
        found = [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]
        for piece in long:
            del self.pieces[piece]
        return found

    def decode(self, ids) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return "".join(self.decode_stream([ids]))

    def decode_stream(self, chunks):
        """Text as it becomes certain, for ids that arrive in chunks.

        A code point whose bytes are split over tokens or chunks is held back
        by the UTF-8 decoder's state until its last byte arrives.
        """
        reader = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in chunks:
            if text := reader.decode(b"".join(map(self.bytes_of.__getitem__, ids))):
                yield text
        if text := reader.decode(b"", final=True):
            yield text


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Codec:
    """One codec per Python worker and vocabulary."""
    return Codec(rank_file, pattern)


def _read(rank_path: str) -> bytes:
    with open(rank_path, "rb") as file:
        return file.read()


def encode(text: Column, rank_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as array<int>; null counts as empty and gives no ids.

    Strings that look like special tokens are ordinary text.  ``rank_path`` is
    read where the plan is built and travels with it (a few megabytes).
    """
    rank_file = _read(rank_path)

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        own = codec(rank_file, pattern)
        ids, ends = bytearray(), [0]
        held: list[str] = []
        size = 0
        for at, text in enumerate(texts, 1):
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= CHARS_AT_ONCE or at == len(texts):
                for found in own.encode_all(held):
                    ids += found
                    ends.append(len(ids) // 4)
                held, size = [], 0
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, "<i4")))

    return to_ids(text)


def decode(ids: Column, rank_path: str) -> Column:
    """The text of a column of token ids; null gives an empty text."""
    rank_file = _read(rank_path)

    @F.arrow_udf("string")
    def to_text(column: pa.Array) -> pa.Array:
        own = codec(rank_file, SPLIT_PATTERN)
        ends = np.concatenate(([0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        values = column.flatten().to_numpy(zero_copy_only=False)
        return pa.array([own.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return to_text(ids)

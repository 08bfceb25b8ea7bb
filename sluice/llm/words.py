"""Token ids of many texts at once, by way of the pieces that no token reaches across.

Natural text repeats its words and pieces.  Each distinct word of some texts is
cut into pieces once, and a piece that was met before keeps its ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _runs(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after the other."""
    ends = np.cumsum(size)
    return values[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def _split(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """``ids`` as bytes, cut into parts of these sizes."""
    stored, ends = ids.tobytes(), (np.cumsum(sizes) * 4).tolist()
    return [stored[a:b] for a, b in zip([0, *ends], ends)]


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over groups of so many neighbours each."""
    before = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return before[ends] - before[ends - counts]


class _Numbers(dict):
    """Numbers pieces in the order in which they are first met."""

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


class PieceMemory:
    """Encodes texts piece by piece and remembers the ids of the pieces.

    ``cut`` parts a text into pieces, and ``ids_of`` gives the ids of new ones as
    32-bit integers.  A piece may begin with ``space`` but not hold it after
    another character.
    """

    def __init__(self, space: str, cut: Callable[[str], list[str]], ids_of: Callable[[list[str]], list[bytes]]):
        self.space, self.cut, self.ids_of = space, cut, ids_of
        self.numbers = _Numbers()
        # By number: whether the piece begins with a space, and where its ids are.
        self.leads, self.start, self.size = np.zeros(0, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<i4")

    def make_room(self, kept: int) -> None:
        """Forget the earlier half of more than ``kept`` pieces; its frequent ones are soon met again."""
        if len(self.numbers) <= kept:
            return
        pieces = list(self.numbers)[len(self.numbers) // 2 :]
        self.numbers = _Numbers(zip(pieces, range(len(pieces))))
        self.leads, self.start, self.size = (x[-len(pieces) :] for x in (self.leads, self.start, self.size))
        self.ids, self.start = self.ids[self.start[0] :].copy(), self.start - self.start[0]

    def _look_up(self, pieces: list[str]) -> np.ndarray:
        """Numbers of pieces; new ones are encoded."""
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
        if len(self.numbers) > known:
            new = list(self.numbers)[known:]
            ids = self.ids_of(new)
            size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            self.leads = np.append(self.leads, [piece.startswith(self.space) for piece in new])
            self.start = np.append(self.start, len(self.ids) + np.cumsum(size) - size)
            self.size = np.append(self.size, size)
            self.ids = np.append(self.ids, np.frombuffer(b"".join(ids), "<i4"))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        cut = [self.cut(text) for text in texts]
        found = self._look_up([piece for pieces in cut for piece in pieces])
        sizes = _sums(self.size[found], np.fromiter(map(len, cut), np.int64, len(cut)))
        return _split(_runs(self.ids, self.start[found], self.size[found]), sizes)

    def encode_words(self, texts: list[str | None]) -> list[bytes]:
        """Ids of texts whose words are parted by single spaces, with a space before the first word too.

        No word may be empty, and its pieces must not depend on the words
        beside it.  None has no ids.
        """
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = pc.dictionary_encode(words.flatten())
        if not len(coded):
            return [b""] * len(texts)
        distinct = type(words).from_arrays([0, len(coded.dictionary)], coded.dictionary)
        found = self._look_up(self.cut(self.space + pc.binary_join(distinct, pa.scalar(self.space, distinct.type.value_type))[0].as_py()))
        first = np.flatnonzero(self.leads[found])
        size = _sums(self.size[found], np.diff(first, append=len(found)))
        ids = _runs(self.ids, self.start[found], self.size[found])
        word = coded.indices.to_numpy()
        counts = pc.fill_null(pc.list_value_length(words), 0).to_numpy()
        return _split(_runs(ids, (np.cumsum(size) - size)[word], size[word]), _sums(size[word], counts))

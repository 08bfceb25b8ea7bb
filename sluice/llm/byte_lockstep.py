"""The byte-level BPE transducer for many short pieces at once.

All pieces advance by one byte together, so a step is a few array operations
instead of a Python loop over bytes.  States are still made when first reached.
"""

from __future__ import annotations

import numpy as np

# States kept between batches, and steps remembered (a power of two).
KEPT_STATES = 250_000
STEP_BITS = 20
# A live position is one number: the token before it plus one, then its node of the trie.
NODE_BITS = 20
_NODE = (1 << NODE_BITS) - 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_NO_MERGE = 1 << 40
_UNKNOWN, _BYTE, _NOT_MERGED = -3, -2, -1


def _extended(store: np.ndarray, size: int, new: np.ndarray) -> np.ndarray:
    """``store`` with ``new`` behind its first ``size`` entries; room is doubled when it runs out."""
    if size + len(new) > len(store):
        store = np.resize(store, 2 * (size + len(new)))
    store[size : size + len(new)] = new
    return store


class _Lookup:
    """A fixed map from whole numbers to whole numbers."""

    def __init__(self, entries: dict[int, int], default: int):
        keys = np.fromiter(entries.keys(), np.int64, len(entries))
        order = np.argsort(keys)
        self.keys, self.default = keys[order], default
        self.values = np.fromiter(entries.values(), np.int64, len(entries))[order]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.default)


class Lockstep:
    """Encodes batches of short pieces with the trie and merges of a :class:`~sluice.llm.byte_bpe.Transducer`.

    A state lists the positions from which a longer token may still start, each
    with the token before it; the last one is the end of what was read.  Its
    token is the last one of the prefix, so a piece's tokens follow from its
    states, from the end to the start.
    """

    def __init__(self, transducer):
        self.halves_of = transducer._halves
        self.child = _Lookup(transducer.child, -1)
        self.token_at = np.array(transducer.token_at, np.int64)
        self.goes_on = np.frombuffer(transducer.goes_on, np.uint8).astype(bool)
        ranks = transducer.ranks
        merges = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    merges[left << NODE_BITS | right] = rank
        self.merged = _Lookup(merges or {-1: 0}, _NO_MERGE)
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.length[rank] = len(token)
        self.halves = np.full((len(self.length), 2), _UNKNOWN, np.int64)
        self._reset()

    def _reset(self) -> None:
        """Only the start state: nothing read, no token before it."""
        self.positions, self.first = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.first[1] = 1
        self.number_of = {self.positions[:1].tobytes(): 0}
        self.edges = np.full(1 << STEP_BITS, -1, np.int64)
        self.after = np.zeros(1 << STEP_BITS, np.int64)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of tokens, whether merging their joined bytes gives the two back."""
        apart = np.zeros(len(left), bool)
        pair, undone = np.arange(len(left)), np.full(len(left), _NO_MERGE)
        while len(pair):
            open_ = self.merged[left << NODE_BITS | right] >= undone
            pair, left, right = pair[open_], left[open_], right[open_]
            last = np.maximum(left, right)
            for token in np.unique(last[self.halves[last, 0] == _UNKNOWN]).tolist():
                halves = self.halves_of(token)
                self.halves[token] = halves if len(halves) == 2 else _NOT_MERGED if halves else _BYTE
            halves = self.halves[last]
            apart[pair[halves[:, 0] == _BYTE]] = True
            # Of equal merges the left one came first, so the right one is undone first.
            on_left = left > right
            undone = np.where(on_left, last, last + 1)
            left, right = np.where(on_left, halves[:, 1], left), np.where(on_left, right, halves[:, 0])
            more = halves[:, 0] >= 0
            pair, left, right, undone = pair[more], left[more], right[more], undone[more]
        return apart

    def _make(self, edges: np.ndarray) -> np.ndarray:
        """The states that distinct ``edges`` (state and byte) lead to."""
        start, end = self.first[edges >> 8], self.first[(edges >> 8) + 1]
        edge = np.repeat(np.arange(len(edges)), end - start)
        before_edge = np.cumsum(end - start) - (end - start)
        position = self.positions[np.arange(len(edge)) + (start - before_edge)[edge]]
        node = self.child[(position & _NODE) << 8 | edges[edge] & 255]
        alive = node >= 0
        edge, node, before = edge[alive], node[alive], position[alive] >> NODE_BITS
        token = self.token_at[node]
        whole = np.flatnonzero(token >= 0)
        fits = before[whole] == 0
        fits[~fits] = self._stay_apart(before[whole[~fits]] - 1, token[whole[~fits]])
        whole = whole[fits]
        _, one = np.unique(edge[whole], return_index=True)
        live = self.goes_on[node]
        owner = np.concatenate((edge[live], np.arange(len(edges))))
        found = np.concatenate((before[live] << NODE_BITS | node[live], token[whole[one]] + 1 << NODE_BITS))
        order = np.argsort(owner, kind="stable")
        return self._numbered(found[order], np.bincount(owner, minlength=len(edges)))

    def _numbered(self, positions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Numbers of states given by their positions; new ones are stored."""
        stored = positions.tobytes()
        ends = np.cumsum(counts)
        size, number_of = len(self.number_of), self.number_of
        numbers = np.array(
            [number_of.setdefault(stored[a:b], len(number_of)) for a, b in zip(((ends - counts) * 8).tolist(), (ends * 8).tolist())]
        )
        added, place = np.unique(numbers, return_index=True)
        place = place[added >= size]
        new = np.isin(np.repeat(np.arange(len(counts)), counts), place)
        if len(place):
            used = self.first[size]
            # New states are numbered in the order in which they come.
            self.positions = _extended(self.positions, used, positions[new])
            self.first = _extended(self.first, size + 1, used + np.cumsum(counts[place]))
        return numbers

    def _step(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        edges = states << 8 | read
        slot = (edges.astype(np.uint64) * _SPREAD >> np.uint64(64 - STEP_BITS)).astype(np.int64)
        after = self.after[slot]
        missing = np.flatnonzero(self.edges[slot] != edges)
        if len(missing):
            new, one, place = np.unique(edges[missing], return_index=True, return_inverse=True)
            made = self._make(new)
            after[missing] = made[place]
            slot = slot[missing[one]]
            self.edges[slot], self.after[slot] = new, made
        return after

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece (none may be empty) as little-endian 32-bit integers."""
        if not pieces:
            return []
        if len(self.number_of) > KEPT_STATES:
            self._reset()
        raw = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        starts, sorted_lengths = starts[order], lengths[order]
        reading = np.searchsorted(-sorted_lengths, -np.arange(sorted_lengths[0]))
        # By bytes read and piece, the last token of that prefix.
        last = np.zeros((len(reading) + 1, len(pieces)), np.int32)
        states = np.zeros(len(pieces), np.int64)
        for at, count in enumerate(reading.tolist()):
            states = self._step(states[:count], raw[starts[:count] + at])
            last[at + 1, :count] = (self.positions[self.first[states + 1] - 1] >> NODE_BITS) - 1
        found, ends, rows = [], sorted_lengths.copy(), np.arange(len(pieces))
        while len(rows):
            tokens = last[ends[rows], rows]
            found.append((order[rows], tokens))
            ends[rows] -= self.length[tokens]
            rows = rows[ends[rows] > 0]
        owner, tokens = (np.concatenate(part[::-1]) for part in zip(*found))
        ids = tokens[np.argsort(owner, kind="stable")].astype("<i4").tobytes()
        ends = np.cumsum(np.bincount(owner, minlength=len(pieces))) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

"""A vocabulary as a minimal acyclic transducer: each term leads to its place in sorted order.

Terms that share a beginning share its path, and terms that share an ending
share the states that accept it.  Each edge knows how many terms sort before
the ones behind it, so the edges of a term add up to its ordinal.
"""

from __future__ import annotations

import io
import os

import numpy as np

# Bytes of text walked together; bounds the arrays that a walk needs.
_BYTES_AT_ONCE = 1 << 20
SPACE = 32


def _minimal_states(terms: list[bytes]) -> tuple[list[tuple], list[int]]:
    """States of the smallest automaton for sorted terms, and how many terms each accepts.

    A state is ``(accepts, ((byte, next state), ...))``.  Terms come in order,
    so the states after the point where a term leaves the one before are
    complete, and an equal one that exists already takes their place.  The
    start is the last state.
    """
    known: dict[tuple, int] = {}
    accepted: list[int] = []
    path: list[list] = [[0, []]]
    before = b""

    def complete(length: int) -> None:
        while len(path) > length + 1:
            accepts, edges = path.pop()
            state = (accepts, tuple(edges))
            number = known.setdefault(state, len(accepted))
            if number == len(accepted):
                accepted.append(accepts + sum(accepted[target] for _, target in edges))
            path[-1][1].append((before[len(path) - 1], number))

    for term in terms:
        shared = len(os.path.commonprefix([before, term]))
        complete(shared)
        path.extend([0, []] for _ in term[shared:])
        path[-1][0] = 1
        before = term
    complete(0)
    start = (path[0][0], tuple(path[0][1]))
    return [*known, start], [*accepted, start[0] + sum(accepted[target] for _, target in start[1])]


class Lexicon:
    """The transducer in flat arrays, walked by many words at a time.

    A state marks the bytes it knows in four 64-bit words; the marks before a
    byte count up to its edge.
    """

    _ARRAYS = ("marks", "edges_before", "accepts", "target", "terms_before")

    def __init__(self, **arrays: np.ndarray):
        self.marks, self.edges_before, self.accepts, self.target, self.terms_before = (
            arrays[name] for name in self._ARRAYS
        )

    @classmethod
    def build(cls, terms: list[bytes]) -> Lexicon:
        """Of terms in ascending order without repeats, none of them empty."""
        states, accepted = _minimal_states(terms)
        marks = np.zeros((len(states), 4), np.uint64)
        edges_before = np.zeros((len(states), 4), np.uint32)
        target, terms_before = [], []
        for number, (accepts, edges) in enumerate(states):
            words, starts, passed = [0] * 4, [len(target)] * 4, accepts
            for byte, state in edges:
                words[byte >> 6] |= 1 << (byte & 63)
                for later in range((byte >> 6) + 1, 4):
                    starts[later] += 1
                target.append(state)
                terms_before.append(passed)
                passed += accepted[state]
            marks[number], edges_before[number] = words, starts
        return cls(
            marks=marks,
            edges_before=edges_before,
            accepts=np.array([state[0] for state in states], bool),
            target=np.array(target, np.uint32),
            terms_before=np.array(terms_before, np.uint32),
        )

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self._ARRAYS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, stored: bytes) -> Lexicon:
        with np.load(io.BytesIO(stored)) as arrays:
            return cls(**{name: arrays[name] for name in cls._ARRAYS})

    def ordinals(self, text: bytes) -> np.ndarray:
        """Ordinal of each known term among the words of ``text``, which single bytes of 32 or more of them part."""
        found, start = [np.zeros(0, np.int64)], 0
        while start < len(text):
            end = text.find(b" ", start + _BYTES_AT_ONCE)
            end = len(text) if end < 0 else end
            found.append(self._walk(np.frombuffer(text, np.uint8, end - start, start)))
            start = end + 1
        return np.concatenate(found)

    def _walk(self, text: np.ndarray) -> np.ndarray:
        padded = np.concatenate(([SPACE], text, [SPACE])).astype(np.uint8)
        gaps = np.flatnonzero(padded == SPACE)
        at = gaps[:-1][np.diff(gaps) > 1] + 1
        state = np.full(len(at), len(self.accepts) - 1)
        ordinal = np.zeros(len(at), np.int64)
        found = []
        while len(at):
            byte = padded[at]
            ended = byte == SPACE
            found.append(ordinal[ended & self.accepts[state]])
            word, bit = byte >> 6, (byte & 63).astype(np.uint64)
            marks = self.marks[state, word]
            goes_on = (marks >> bit & np.uint64(1)).astype(bool) & ~ended
            state, word, bit, marks = (x[goes_on] for x in (state, word, bit, marks))
            below = np.bitwise_count(marks & ((np.uint64(1) << bit) - np.uint64(1)))
            edge = self.edges_before[state, word] + below
            ordinal = ordinal[goes_on] + self.terms_before[edge]
            state = self.target[edge]
            at = at[goes_on] + 1
        return np.concatenate(found) if found else ordinal

"""Wavelet matrix: a sequence of small integers as bit-planes that can be searched without unpacking."""

from __future__ import annotations

import numpy as np


class BitPlane:
    """Bits with constant-time rank: 64-bit words and the number of ones before each."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        self.zeros = length - int(self.before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        # One spare word, so that the end of the sequence can be asked for.
        return cls(np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view("<u8"), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.length, bitorder="little").view(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)

    def select(self, nth: np.ndarray, one: np.ndarray) -> np.ndarray:
        """Position of the nth (from 0) set bit where ``one``, else of the nth clear bit."""
        low, high = np.zeros_like(nth), np.full_like(nth, self.length)
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            ones = self.rank(middle + open_)
            enough = np.where(one, ones, middle + open_ - ones) > nth
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return low


class WaveletMatrix:
    """Planes from the highest bit down; each orders the sequence stably by its bit for the next."""

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> WaveletMatrix:
        planes = []
        for level in reversed(range(width)):
            bits = (values & values.dtype.type(1 << level)) != 0
            planes.append(BitPlane.of(bits))
            # Positions are faster than masks here, as the bits change often.
            values = np.concatenate((values[np.flatnonzero(~bits)], values[np.flatnonzero(bits)]))
        return cls(planes)

    @classmethod
    def from_bytes(cls, planes: list[bytes], length: int) -> WaveletMatrix:
        return cls([BitPlane(np.frombuffer(plane, "<u8"), length) for plane in planes])

    def to_bytes(self) -> list[bytes]:
        """The planes alone; counts for rank are made anew on reading."""
        return [plane.words.tobytes() for plane in self.planes]

    def _levels(self):
        return zip(reversed(range(len(self.planes))), self.planes)

    def access(self, at: np.ndarray) -> np.ndarray:
        """Values at the given positions."""
        value = np.zeros(len(at), np.int64)
        for level, plane in self._levels():
            ones = plane.rank(at)
            bit = plane.rank(at + 1) > ones
            value |= bit.astype(np.int64) << level
            at = np.where(bit, plane.zeros + ones, at - ones)
        return value

    def _narrow(self, value: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the value's occurrences start below the last plane, and where ``at`` lies then."""
        start = np.zeros_like(at)
        for level, plane in self._levels():
            bit = (value >> level) & 1 == 1
            ones = plane.rank(start), plane.rank(at)
            start = np.where(bit, plane.zeros + ones[0], start - ones[0])
            at = np.where(bit, plane.zeros + ones[1], at - ones[1])
        return start, at

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each value before each position."""
        start, end = self._narrow(value, at)
        return end - start

    def count(self, value: int) -> int:
        """Occurrences of a value in the whole sequence."""
        return int(self.rank(np.array([value]), np.array([self.length]))[0])

    def find(self, value: int) -> np.ndarray:
        """All positions of a value, in ascending order."""
        start, end = self._narrow(np.array([value]), np.array([self.length]))
        at = np.arange(start[0], end[0])
        for level, plane in reversed(list(self._levels())):
            one = np.full(len(at), (value >> level) & 1 == 1)
            at = plane.select(at - np.where(one, plane.zeros, 0), one)
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence, undoing one plane's ordering at a time."""
        dtype = np.uint16 if len(self.planes) <= 16 else np.uint32
        below = np.zeros(self.length, dtype)
        for level, plane in reversed(list(self._levels())):
            bits = plane.bits()
            values = np.empty(self.length, dtype)
            values[np.flatnonzero(~bits)] = below[: plane.zeros]
            values[np.flatnonzero(bits)] = below[plane.zeros :] | dtype(1 << level)
            below = values
        return below

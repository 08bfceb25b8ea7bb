"""SentencePiece BPE encoding by an agenda of adjacent symbol pairs, and decoding.

Encoding starts from single characters and always joins the adjacent pair whose
joined piece has the highest score, leftmost first, until no joined pair is a
piece.  What is no piece in the end becomes byte tokens.

Texts are first cut where no piece reaches across, and a worker remembers the
chunks it has met.  Many short chunks are worked on together: each is a row of an
array that holds its agenda, and every round joins the best pair of each row.
Long chunks have a heap of their own.  The new chunks of each Arrow batch are
checked against the ``sentencepiece`` library, whose ids count should the two differ.

A null or empty text has no tokens but the end id, if one is asked for.
"""

from __future__ import annotations

import heapq
import re
from array import array
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluice.llm.words import PieceMemory

SPACE = "▁"
# Letters and digits apart from other characters, each with the spaces before them.
# Superscript digits go with the others.
CHUNKS = rf"{SPACE}*[^\W_¹²³]+|{SPACE}*(?:[^\w{SPACE}]|[_¹²³])+|{SPACE}+"

# Chunks up to these lengths share an array; longer ones have a heap.
ROW_LENGTHS = (6, 10, 16, 32)
TEXTS_AT_ONCE = 1024
KEPT_UNITS = 500_000
NEVER = np.iinfo(np.int64).max


class PieceEncoder:
    """Encoder for one BPE model with byte fallback that leaves texts as they are but for spaces."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        self.id_of = {self.library.id_to_piece(i): i for i in ids if not any(is_special(i) for is_special in special)}
        self.byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        # Higher scores come first, and equal scores have equal places.
        scores = sorted({-self.library.get_score(i) for i in self.id_of.values()})
        place = {score: i for i, score in enumerate(scores)}
        self.place_of = {piece: place[-self.library.get_score(i)] for piece, i in self.id_of.items()}
        cut = re.compile(CHUNKS).findall
        # Other models may have pieces that reach across; their texts stay whole.
        self.can_cut = all(len(cut(piece)) == 1 for piece in self.id_of)
        self.cut = cut
        self._list_pairs()
        self.memory = PieceMemory(SPACE, self._chunks, self._ids_of_chunks)

    def _list_pairs(self) -> None:
        """Number all symbols that can be joined, and note for each pair of them its place and the joined symbol."""
        self.symbols = sorted(self.id_of.keys() | {char for piece in self.id_of for char in piece})
        self.number_of = {symbol: i for i, symbol in enumerate(self.symbols, 1)}
        pairs = sorted(
            (left << 32 | right, self.place_of[piece], self.number_of[piece])
            for piece in self.id_of
            for at in range(1, len(piece))
            if (left := self.number_of.get(piece[:at])) and (right := self.number_of.get(piece[at:]))
        )
        self.pair, place, joined = np.array([*pairs, (NEVER, 0, 0)]).T
        # One number orders pairs by their place and names the joined symbol.
        self.entry = place << 32 | joined
        self.token_of = np.array([-1, *(self.id_of.get(symbol, -1) for symbol in self.symbols)], "<i4")
        self.char_numbers = np.zeros(0x110000, np.int64)
        for symbol, number in self.number_of.items():
            if symbol in self.id_of and len(symbol) == 1:
                self.char_numbers[ord(symbol)] = number

    def ids(self, symbol: str) -> list[int]:
        known = self.id_of.get(symbol)
        return [known] if known is not None else [self.byte_ids[byte] for byte in symbol.encode()]

    def join_by_heap(self, chunk: str) -> list[str]:
        """The pieces of a chunk.  The agenda is a heap; entries whose symbols have changed since are passed over."""
        symbols = list(chunk)
        before, after = list(range(-1, len(chunk) - 1)), list(range(1, len(chunk) + 1))
        agenda: list[tuple[int, int, str]] = []

        def note(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                joined = symbols[left] + symbols[right]
                if joined in self.place_of:
                    heapq.heappush(agenda, (self.place_of[joined], left, joined))

        for left, right in enumerate(after):
            note(left, right)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            if right == len(symbols) or not symbols[left] or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            note(before[left], left)
            note(left, after[left])
        return [symbol for symbol in symbols if symbol]

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pair, pair)
        return np.where(self.pair[at] == pair, self.entry[at], NEVER)

    def join_rows(self, chunks: list[str], width: int) -> list[bytes | None]:
        """Ids of many chunks of at most ``width`` characters; None for a chunk with a character that is no piece.

        Column i of a row's agenda is the entry for its symbols i and i + 1.
        """
        padded = "".join([chunk.ljust(width, "\0") for chunk in chunks])
        codes = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(-1, width)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        symbols = np.where(np.arange(width) < lengths[:, None], self.char_numbers[codes], 0)
        found: list[bytes | None] = [None] * len(chunks)
        row = np.flatnonzero((symbols > 0).sum(axis=1) == lengths)
        symbols = symbols[row]
        agenda = self._entries(symbols[:, :-1], symbols[:, 1:])
        while len(row):
            at = np.arange(len(row))
            best = agenda.argmin(axis=1)
            entry = agenda[at, best]
            joins = entry != NEVER
            ids = self.token_of[symbols[~joins]]
            for i, own, size in zip(row[~joins].tolist(), ids, (ids >= 0).sum(axis=1).tolist()):
                found[i] = own[:size].tobytes()
            row, best, entry, symbols, agenda = (x[joins] for x in (row, best, entry, symbols, agenda))
            # What stands after the joined pair moves up by one, and a free column fills the end.
            at = np.arange(len(row))
            columns = np.arange(width)
            take = np.minimum(columns + (columns > best[:, None]), width - 1)
            symbols = np.take_along_axis(symbols, take, 1)
            agenda = np.take_along_axis(agenda, np.minimum(take[:, :-1], width - 2), 1)
            symbols[:, -1], agenda[:, -1] = 0, NEVER
            symbols[at, best] = entry & 0xFFFFFFFF
            for left, there in ((best - 1, best > 0), (best, best < width - 1)):
                i, j = at[there], left[there]
                agenda[i, j] = self._entries(symbols[i, j], symbols[i, j + 1])
        return found

    def _ids_of_chunks(self, chunks: list[str]) -> list[bytes]:
        """Encode chunks and check them."""
        order = sorted(range(len(chunks)), key=lambda i: len(chunks[i]))
        by_length = [chunks[i] for i in order]
        found: list[bytes | None] = []
        for width in ROW_LENGTHS:
            end = bisect_right(by_length, width, key=len)
            if end > len(found):
                found += self.join_rows(by_length[len(found) : end], width)
        found += [None] * (len(chunks) - len(found))
        ids = [b""] * len(chunks)
        for i, own in zip(order, found):
            ids[i] = own or _packed(token for piece in self.join_by_heap(chunks[i]) for token in self.ids(piece))
        # The library puts a space before each text, so that it can take these chunks alone.
        alone = [i for i, chunk in enumerate(chunks) if chunk[0] == SPACE and len(chunk) > 1]
        for i, known in zip(alone, self.library.encode([chunks[i][1:] for i in alone], num_threads=1)):
            ids[i] = _packed(known)
        return ids

    def _chunks(self, text: str) -> list[str]:
        return self.cut(text) if self.can_cut else [text]

    def _has_single_spaces(self, text: str) -> bool:
        return text[0] != " " and text[-1] != " " and "  " not in text and SPACE not in text

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        self.memory.make_room(KEPT_UNITS)
        by_word = [text if text and self.can_cut and self._has_single_spaces(text) else None for text in texts]
        whole = [text and not words for text, words in zip(texts, by_word)]
        others = iter(self.memory.encode([SPACE + text.replace(" ", SPACE) for text, own in zip(texts, whole) if own]))
        return [next(others) if own else ids for own, ids in zip(whole, self.memory.encode_words(by_word))]


def _packed(ids) -> bytes:
    return array("i", ids).tobytes()


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker and model."""
    return PieceEncoder(model)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, model_path: str, end: bool = False) -> Column:
    """Token ids of a text column as array<int>, with the model's end id last if ``end``.

    ``model_path`` is read where the plan is built and travels with it (half a megabyte).
    """
    model = _read(model_path)

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        own = encoder(model)
        last = np.array([own.library.eos_id()] if end else [], "<i4").tobytes()
        ids, ends = bytearray(), [0]
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            for encoded in own.encode(texts.slice(at, TEXTS_AT_ONCE).to_pylist()):
                ids += encoded + last
                ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, "<i4")))

    return to_ids(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text of a column of token ids, as the library decodes them; null gives an empty text."""
    model = _read(model_path)

    @F.arrow_udf("string")
    def to_text(column: pa.Array) -> pa.Array:
        library = encoder(model).library
        ends = np.concatenate(([0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        values = column.flatten().to_numpy(zero_copy_only=False)
        return pa.array([library.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return to_text(ids)

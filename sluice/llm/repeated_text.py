"""Long passages that occur more than once in a corpus, found by sorting suffixes.

Sorting every suffix of a large corpus is wasteful, as nearly all of them are
unlike any other.  Each stretch of ``LENGTH`` bytes therefore chooses one of
its short byte sequences, its anchor, by smallest hash.  Equal stretches choose
equal anchors, so only anchors that occur again need their surroundings
compared.  These are sorted outwards from the anchor in both directions:
multikey quicksort orders them to a shallow depth, and blind tries order the
groups that still agree.  Common prefix lengths of neighbours then tell exactly
which stretches are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import new_run_folder

LENGTH = 200
ANCHOR = 50
# Text is looked at in segments of this many bytes; positions in one fit 26 bits.
SEGMENT = 1 << 22
_PLACE = np.uint64((1 << 26) - 1)
SHALLOW_WORDS = 2
# Runs whose bytes are compared together; a single anchor may have more.
COMPARED_RUNS = 20_000

_BASE = 0x5851F42D4C957F2D
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class _Powers:
    """Powers of the rolling hash's base and of its inverse, as far as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            base, back = (np.full(count, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
            base[0] = back[0] = 1
            cls.up, cls.down = np.cumprod(base, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
        return cls.up[:count], cls.down[:count]


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(to_end[:count], from_start[width - 1 : width - 1 + count])


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of stretches with a common anchor, within each of the given segments of ``data``.

    Returns per run the first stretch's start, how many more follow it, the
    anchor's distance from it, the anchor's hash and the hash of all its bytes.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    up, down = _Powers.to(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[:-1], dtype=np.uint64)))
    grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(sums) - ANCHOR])
    keyed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_least_in_windows(keyed, LENGTH - ANCHOR + 1) & _PLACE).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    room = ends - starts >= LENGTH
    inside[starts[room]] += 1
    inside[ends[room] - LENGTH + 1] -= 1
    at = np.flatnonzero(np.cumsum(inside[: len(anchor)]))
    anchor = anchor[at]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    first, last, anchor = at[new], at[np.append(new[1:], len(at)) - 1], anchor[new]
    more, ahead = last - first, anchor - first
    body = (sums[last + LENGTH] - sums[first]) * down[first]
    whole = _mixed(body + _VALUES[ahead] * np.uint64(3) + _VALUES[more] * np.uint64(5))
    return first, more, ahead, grams[anchor].view(np.int64), whole.view(np.int64)


def _segments(keys: list[int], texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts joined up to ``SEGMENT`` bytes: the bytes, each piece's bounds, document key and place in it."""
    pieces: list[tuple[int, int, bytes]] = []
    size = 0
    for key, text in zip(keys, texts):
        body = text.encode() if text else b""
        for at in range(0, max(1, len(body) - LENGTH + 1), SEGMENT):
            piece = body[at : at + SEGMENT + LENGTH - 1]
            if pieces and size + len(piece) > SEGMENT:
                yield _joined(pieces)
                pieces, size = [], 0
            pieces.append((key, at, piece))
            size += len(piece)
    if pieces:
        yield _joined(pieces)


def _joined(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    ends = np.cumsum([len(piece) for _, _, piece in pieces])
    starts = ends - [len(piece) for _, _, piece in pieces]
    data = np.frombuffer(b"".join(piece for _, _, piece in pieces), np.uint8)
    return data, starts, ends, np.array([p[0] for p in pieces]), np.array([p[1] for p in pieces])


# One run of stretches.  ``copies`` 2 says that an equal run is known, so it is
# decided and only serves others for comparison; runs that need no comparison
# at all carry a null ``gram``.
RUN = "doc bigint, first int, more smallint, ahead smallint, gram bigint, whole bigint, copies tinyint"
_RUN = pa.schema(
    [
        ("doc", pa.int64()),
        ("first", pa.int32()),
        ("more", pa.int16()),
        ("ahead", pa.int16()),
        ("gram", pa.int64()),
        ("whole", pa.int64()),
        ("copies", pa.int8()),
    ]
)
RANGE = "doc bigint, start int, end int"


def _group_sizes(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of equal keys begins, and for every row its group's size."""
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    counts = np.diff(first, append=len(new))
    return first, np.repeat(counts, counts)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of all texts; among equal ones of a segment a single one is sent on for comparison."""
    for batch in batches:
        for data, starts, ends, docs, places in _segments(*(column.to_pylist() for column in batch.columns)):
            first, more, ahead, gram, whole = stretches(data, starts, ends)
            if not len(first):
                continue
            order = np.lexsort((whole, gram))
            first, more, ahead, gram, whole = (x[order] for x in (first, more, ahead, gram, whole))
            heads, sizes = _group_sizes(gram, whole)
            piece = np.searchsorted(ends, first, side="right")
            compared = np.zeros(len(first), bool)
            compared[heads] = True
            yield from _batches(
                docs[piece], first - starts[piece] + places[piece], more, ahead, gram, whole, np.minimum(sizes, 2), compared
            )


def _batches(doc, first, more, ahead, gram, whole, copies, compared) -> Iterator[pa.RecordBatch]:
    columns = [doc, first, more, ahead, pa.array(gram, mask=~compared), whole, copies]
    whole_batch = pa.RecordBatch.from_arrays(
        [pa.array(x, mask=None).cast(field.type) for x, field in zip(columns, _RUN)], schema=_RUN
    )
    for at in range(0, len(doc), 50_000):
        yield whole_batch.slice(at, 50_000)


def _decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop runs whose anchor occurs once, decide those with an equal run, keep the rest for comparison."""
    table = pa.Table.from_batches(list(batches), _RUN)
    anchored = table["gram"].is_valid().to_numpy()
    doc, first, more, ahead, gram, whole, copies = (
        column.fill_null(0).to_numpy() if column.null_count else column.to_numpy() for column in table.columns
    )
    order = np.lexsort((whole, gram, anchored))
    doc, first, more, ahead, gram, whole, copies, anchored = (
        x[order] for x in (doc, first, more, ahead, gram, whole, copies, anchored)
    )
    heads, same = _group_sizes(gram, whole, anchored)
    _, anchors = _group_sizes(gram, anchored)
    copies = np.where(same > 1, 2, copies)
    compared = np.zeros(len(doc), bool)
    compared[heads] = True
    # Only where other runs with this anchor differ; runs sent on without one are decided.
    compared &= anchored & (anchors > same)
    kept = compared | (copies > 1)
    yield from _batches(*(x[kept] for x in (doc, first, more, ahead, gram, whole, copies, compared)))


class BlindTrie:
    """Orders strings by the places where they part, looking at each string's bytes once.

    A way down follows single bytes without checking what lies between.  One
    comparison with the leaf reached then tells where the new string branches off.
    """

    def __init__(self, strings: list[bytes], rows: list[int]):
        self.strings = strings
        # A leaf is a row; a branch is [length shared below it, {next byte: leaf or branch}].
        self.root: list | int = rows[0]
        self.equal: dict[int, list[int]] = {rows[0]: [rows[0]]}
        for row in rows[1:]:
            self._add(row)

    def _byte(self, row: int, depth: int) -> int:
        string = self.strings[row]
        return string[depth] if depth < len(string) else -1

    def _add(self, row: int) -> None:
        node = self.root
        while isinstance(node, list):
            depth, children = node
            byte = self._byte(row, depth)
            node = children[byte] if byte in children else next(iter(children.values()))
        leaf, depth = node, common_prefix(self.strings[row], self.strings[node])
        if depth == len(self.strings[row]) == len(self.strings[leaf]):
            self.equal[leaf].append(row)
            return
        self.equal[row] = [row]
        above, node = None, self.root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][self._byte(row, node[0])]
        if isinstance(node, list) and node[0] == depth:
            node[1][self._byte(row, depth)] = row
            return
        branch = [depth, {self._byte(leaf, depth): node, self._byte(row, depth): row}]
        if above is None:
            self.root = branch
        else:
            above[1][self._byte(row, above[0])] = branch

    def ordered(self) -> Iterator[tuple[int, int]]:
        """Rows in order, each with the length it shares with the row before it (-1 for the first)."""
        stack: list[tuple[list | int, int]] = [(self.root, -1)]
        while stack:
            node, shared = stack.pop()
            if isinstance(node, list):
                first, *others = (node[1][byte] for byte in sorted(node[1]))
                stack += [(child, node[0]) for child in reversed(others)]
                stack.append((first, shared))
            else:
                for row in self.equal[node]:
                    yield row, shared
                    shared = len(self.strings[row])


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    apart = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (apart.bit_length() + 7) // 8


def deep_shallow_sort(strings: list[bytes], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings within their groups, and what each shares with the one before it.

    Multikey quicksort, eight bytes at a time and on all groups at once, orders
    to a shallow depth; blind tries order what agrees to there.  The first
    string of a group shares -1.
    """
    count = len(strings)
    depth = 8 * SHALLOW_WORDS
    heads = np.frombuffer(b"".join(s[:depth].ljust(depth, b"\0") for s in strings), ">u8").reshape(count, -1)
    lengths = np.minimum([len(s) for s in strings], depth)
    order = np.lexsort((lengths, *heads.T[::-1].astype(np.uint64), group))
    tied = np.zeros(count, bool)
    tied[1:] = group[order[1:]] == group[order[:-1]]
    shared = np.full(count, -1, np.int64)
    agree = tied.copy()
    agree[1:] &= (heads[order[1:]] == heads[order[:-1]]).all(axis=1) & (lengths[order[1:]] == lengths[order[:-1]])
    for i in np.flatnonzero(tied & ~agree).tolist():
        shared[i] = common_prefix(strings[order[i - 1]][:depth], strings[order[i]][:depth])
    edges = np.flatnonzero(np.diff(np.concatenate(([False], agree, [False])).astype(np.int8)))
    for a, b in zip((edges[::2] - 1).tolist(), edges[1::2].tolist()):
        rows, depths = zip(*BlindTrie(strings, order[a:b].tolist()).ordered())
        order[a:b] = rows
        shared[a + 1 : b] = depths[1:]
    return order, shared


def equal_stretches(
    bodies: list[bytes], ahead: np.ndarray, group: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run and stretch number of every stretch that equals one of another run of its group.

    Two stretches that begin ``back`` bytes before their anchors are equal when
    the texts agree for ``back`` bytes to the left and the rest to the right.
    """
    count = len(bodies)
    more = np.array([len(body) for body in bodies]) - LENGTH
    sides = []
    for strings in ([b[a:] for b, a in zip(bodies, ahead)], [b[:a][::-1] for b, a in zip(bodies, ahead)]):
        order, shared = deep_shallow_sort(strings, group)
        sides.append((order, shared))
    runs, places = [], []
    for back in range(int(ahead.max()) + 1):
        rows = np.flatnonzero((ahead >= back) & (ahead - back <= more))
        if len(rows) < 2:
            continue
        kinds = []
        for (order, shared), needed in zip(sides, (LENGTH - back, back)):
            kind = np.empty(count, np.int64)
            kind[order] = np.cumsum(shared < needed)
            kinds.append(kind[rows])
        both = kinds[0] * (count + 1) + kinds[1]
        _, entry, counts = np.unique(both, return_inverse=True, return_counts=True)
        again = rows[(counts[entry] > 1) & (copies[rows] < 2)]
        runs.append(again)
        places.append(ahead[again] - back)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(runs or none), np.concatenate(places or none)


FRAGMENT = "doc bigint, first int, ahead smallint, gram bigint, copies tinyint, body binary"


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the runs to compare, cut out of their texts."""
    names = ["doc", "first", "ahead", "gram", "copies", "body"]
    kinds = [pa.int64(), pa.int32(), pa.int16(), pa.int64(), pa.int8(), pa.binary()]
    for batch in batches:
        rows: list[tuple] = []
        for doc, text, runs in zip(*(column.to_pylist() for column in batch.columns)):
            body = text.encode()
            for run in runs:
                part = body[run["first"] : run["first"] + run["more"] + LENGTH]
                rows.append((doc, run["first"], run["ahead"], run["gram"], run["copies"], part))
        for at in range(0, len(rows), 20_000):
            columns = zip(*rows[at : at + 20_000])
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)


def _by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of some ``COMPARED_RUNS`` rows that hold whole anchors, from rows in the order of their anchors."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= COMPARED_RUNS:
            table = pa.Table.from_batches(held)
            gram = table["gram"].to_numpy()
            if whole := int(np.searchsorted(gram, gram[-1])):
                yield table.slice(0, whole)
                held = table.slice(whole).to_batches()
    if held := [part for part in held if part.num_rows]:
        yield pa.Table.from_batches(held)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of text covered by stretches that equal another."""
    yield from map(_equal_ranges, _by_anchor(batches))


def _equal_ranges(table: pa.Table) -> pa.RecordBatch:
    doc, first, ahead, gram, copies = (table.column(i).to_numpy().astype(np.int64) for i in range(5))
    run, place = equal_stretches(table.column(5).to_pylist(), ahead, gram, copies)
    order = np.lexsort((place, run))
    run, place = run[order], place[order]
    new = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    last = np.append(new[1:], len(run)) - 1
    start = first[run[new]] + place[new]
    end = first[run[new]] + place[last] + LENGTH
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[run[new]]), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
        ["doc", "start", "end"],
    )


KEPT = "struct<n_bytes:bigint,spans:array<struct<start:bigint,end:bigint>>,kept:binary>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_KEPT = pa.struct([("n_bytes", pa.int64()), ("spans", _SPANS), ("kept", pa.binary())])


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts.to_pylist(), ranges.to_pylist()):
        body = text.encode() if text else b""
        spans: list[dict[str, int]] = []
        for item in found or ():
            if spans and item["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], item["end"])
            else:
                spans.append(dict(item))
        at, kept = 0, []
        for span in spans:
            kept.append(body[at : span["start"]])
            at = span["end"]
        rows.append({"n_bytes": len(body), "spans": spans, "kept": b"".join((*kept, body[at:]))})
    return pa.array(rows, _KEPT)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without the bytes covered by a ``LENGTH``-byte string that starts anywhere else too.

    Texts are UTF-8 bytes and are judged as they came in, so all occurrences
    go, also those that overlap or lie in one text.  Returns the id, ``n_bytes``,
    the removed ``spans`` (bytes, the end exclusive) and the ``kept`` bytes,
    which may cut a character at a span's edge.  Null texts are empty.  Rows
    may repeat an id or lack it; a repeated row's text is a repeat.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "repeated-text")
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("id", "text"))

    runs = texts.select("doc", "text").mapInArrow(_runs, RUN)
    dealt = runs.repartition(F.coalesce("gram", F.xxhash64("doc", "first")))
    dealt.mapInArrow(_decided, RUN).write.parquet(f"{folder}/runs")
    runs = spark.read.schema(RUN).parquet(f"{folder}/runs")

    open_runs = runs.where("gram is not null").groupBy("doc").agg(
        F.collect_list(F.struct("first", "more", "ahead", "gram", "copies")).alias("runs")
    )
    fragments = texts.select("doc", "text")
    fragments = fragments.join(open_runs, "doc").mapInArrow(_fragments, FRAGMENT)
    compared = fragments.repartition("gram").sortWithinPartitions("gram").mapInArrow(_compared, RANGE)

    decided = runs.where("copies > 1").select(
        "doc", F.col("first").alias("start"), (F.col("first") + F.col("more") + LENGTH).cast("int").alias("end")
    )
    ranges = decided.unionByName(compared).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct(*(F.col(c).cast("bigint").alias(c) for c in ("start", "end"))))).alias("ranges")
    )
    kept = texts.join(ranges, "doc", "left").select("id", F.arrow_udf(_without, KEPT)("text", "ranges").alias("out"))
    return kept.select(F.col("id").alias(doc_id), "out.n_bytes", "out.spans", "out.kept")


def removed(spans: Column) -> Column:
    """Bytes in all spans."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])

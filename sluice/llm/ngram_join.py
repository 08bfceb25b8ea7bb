"""Documents whose word n-grams overlap: an exact Jaccard self-join as a blocked sparse matrix product.

Rows of the matrix are distinct texts, columns are n-grams.  Columns with one
entry cannot add to an overlap and are dropped first, and with them every row
that has too few columns left to reach the threshold.  What remains falls into
clusters that share a rare column.  Their rows are multiplied tile by tile,
overlap counts add up over blocks of columns, and pairs whose sizes or
remaining columns cannot reach the threshold are discarded on the way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.session import new_run_folder

WORDS = 5
PERCENT = 75
# Bytes of text that are hashed at once.
SLICE_BYTES = 1 << 18
# Bytes of text for each part of the matrix, which a task holds packed.
PART_BYTES = 8 << 20
# Matrix entries that are unpacked and sorted at once.
SLICE_ENTRIES = 500_000
# Packed blocks that are searched at once for the entries of a slice.
BLOCKS = 64
# Rows of one tile, its entries at most, and columns multiplied at once.
TILE_ROWS = 1024
TILE_ENTRIES = 4_000_000
COLUMN_BLOCK = 4096

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


# A 64-bit value for each byte, the same for A-Z as for a-z.
_VALUES = _mixed(_mixed(_mixed(np.arange(1, 257, dtype=np.uint64))))
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``text`` start, and a 64-bit hash of each.

    The hash is a polynomial in the bytes, so differences of one running sum
    give the hashes of all words.
    """
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * np.multiply.accumulate(np.full(len(raw), _MULTIPLIER)), out=total[1:])
    back = np.multiply.accumulate(np.full(len(raw), _INVERSE))
    return starts, _mixed((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def _windows(codes: np.ndarray, width: int) -> np.ndarray:
    """48-bit hashes of all runs of ``width`` words."""
    total = np.full(max(0, len(codes) - width + 1), width, np.uint64)
    for i in range(width):
        total = _mixed(total + codes[i : i + len(total)])
    return (total >> np.uint64(16)).astype(np.int64)


def _slice_shingles(texts: list[bytes], size: int) -> Iterator[tuple[int, np.ndarray]]:
    starts, codes = _words(b" ".join(texts))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in texts]))
    windows = _windows(codes, size)
    for a, b in zip(bounds, bounds[1:]):
        own = windows[a : b - size + 1] if b - a >= size else _windows(codes[a:b], b - a)[: b - a]
        yield xxhash.xxh3_64_intdigest(codes[a:b].tobytes()) >> 1 if a < b else 0, np.unique(own)


def shingles(texts: Iterable[str | None], size: int = WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """For each text a 64-bit key of its word sequence, and the sorted distinct 48-bit hashes of its n-grams.

    Words are separated by ASCII white space; only A-Z are lower-cased.  A
    text with fewer words is one n-gram; one without words has none, and the
    key 0.  Among two texts of a thousand n-grams, a chance match has odds
    below 1 in 10^8.
    """
    held: list[bytes] = []
    length = 0
    for text in texts:
        held.append((text or "").encode())
        length += len(held[-1])
        if length >= SLICE_BYTES:
            yield from _slice_shingles(held, size)
            held, length = [], 0
    if held:
        yield from _slice_shingles(held, size)


# Documents, row sizes, or packed matrix entries: of each row its key and number of columns, then all columns.
BLOCK = "part int, members binary, sizes binary, keys binary, counts binary, columns binary, weights binary"
MEMBER = np.dtype([("id", "<i8"), ("key", "<i8"), ("n", "<i4")])
SIZE = np.dtype([("key", "<i8"), ("n", "<i4")])
ENTRY_FIELDS = {"keys": "<i8", "counts": "<i4", "columns": "u1", "weights": "<i4"}


def _blocks(parts: np.ndarray, **stored: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Rows of :data:`BLOCK`, one for each part, from arrays and where each part starts in them; others are null."""

    def blobs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        ends = np.append(starts, len(values)) * (values.nbytes // max(1, len(values)))
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])

    names = ["members", "sizes", *ENTRY_FIELDS]
    columns = [blobs(*stored[name]) if name in stored else pa.nulls(len(parts), pa.binary()) for name in names]
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *columns], ["part", *names])


def _deal(
    parts: int, by: np.ndarray, row: np.ndarray, keys: np.ndarray, columns: np.ndarray, **weights: np.ndarray
) -> pa.RecordBatch:
    """Matrix entries (``row`` and column) dealt out to ``parts`` blocks; keys are looked up by row.

    Entries of a row must come together.
    """
    place = (by % parts).astype(np.min_scalar_type(parts))
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    new = np.append(True, place[1:] != place[:-1])
    starts = np.flatnonzero(new)
    first = np.flatnonzero(new | np.append(True, row[1:] != row[:-1]))
    row, row_starts = row[first], np.searchsorted(first, starts)
    packed = np.ascontiguousarray(columns[order].astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)[:, :6])
    return _blocks(
        place[starts],
        keys=(keys[row], row_starts),
        counts=(np.diff(first, append=len(order)).astype(np.int32), row_starts),
        columns=(packed, starts),
        **{name: (x[order].astype(np.int32), starts) for name, x in weights.items()},
    )


def _deal_sizes(parts: int, keys: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """Sizes of rows, each sent once to the part where the row's entries meet, not along with all of them."""
    rows = np.zeros(len(keys), SIZE)
    rows["key"], rows["n"] = keys, sizes
    rows = rows[np.argsort(keys % parts, kind="stable")]
    place = rows["key"] % parts
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return _blocks(place[starts], sizes=(rows, starts))


def _packed(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    """The matrix entries of a batch, still packed, some blocks at a time."""
    for at in range(0, batch.num_rows, BLOCKS):
        blocks = batch.slice(at, BLOCKS)
        yield {
            name: np.frombuffer(b"".join(blob for blob in blocks.column(name).to_pylist() if blob), kind)
            for name, kind in ENTRY_FIELDS.items()
        }


def _slices(packed: list[dict[str, np.ndarray]], by: str) -> Iterator[tuple[np.ndarray, ...]]:
    """Matrix entries (key, column and weight) in slices of bounded size.

    Entries that agree in ``by``, keys or columns, come in the same slice.
    """
    count = -(-sum(len(block["columns"]) for block in packed) // (6 * SLICE_ENTRIES))
    for number in range(count):
        found = []
        for block in packed:
            wide = np.zeros((len(block["columns"]) // 6, 8), np.uint8)
            wide[:, :6] = block["columns"].reshape(-1, 6)
            columns = wide.view("<i8").ravel()
            row = np.repeat(np.arange(len(block["keys"]), dtype=np.int32), block["counts"])
            # Shifted, as the remainder of the whole value has already chosen the part.
            turn = (columns >> 24) % count if by == "columns" else ((block["keys"] >> 24) % count)[row]
            own = np.flatnonzero(turn == number)
            row, weights = row[own], block["weights"]
            found.append((block["keys"][row], columns[own], weights[own] if len(weights) else weights))
        yield tuple(np.concatenate(x) for x in zip(*found))


def _incidence(batches: Iterator[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Entries of the matrix, dealt out by column, sizes of its rows, and a block of the documents with both.

    Repeated texts of a batch count once in the matrix.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        members = np.zeros(batch.num_rows, MEMBER)
        members["id"] = batch.column(0).to_numpy(zero_copy_only=False)
        seen, first, rows, held, entries = {0}, [], [], [], 0
        for at, (key, found) in enumerate(shingles((text.as_py() for text in batch.column(1)), size)):
            members["key"][at], members["n"][at] = key, len(found)
            if key not in seen:
                seen.add(key)
                first.append(at)
                rows.append(at)
                held.append(found)
                entries += len(found)
            if held and (entries >= SLICE_ENTRIES or at == batch.num_rows - 1):
                row, columns = np.repeat(np.array(rows, np.int32), [len(x) for x in held]), np.concatenate(held)
                yield _deal(parts, columns, row, members["key"], columns)
                rows, held, entries = [], [], 0
        if first:
            yield _deal_sizes(parts, members["key"][first], members["n"][first])
        yield _blocks(members["id"][:1] % parts, members=(members, np.zeros(1, np.int64)))


def _shared_columns(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Entries of columns that hold two rows or more, weighted by that number and dealt out by row.

    All entries of a column must be in ``batches``.
    """
    packed, shared = [], []
    for batch in batches:
        yield batch.filter(batch.column("columns").is_null())
        packed.extend(_packed(batch))
        del batch
    for keys, columns, _ in _slices(packed, "columns"):
        order = np.lexsort((keys, columns))
        keys, columns = keys[order], columns[order]
        new = (np.diff(columns, prepend=-1) != 0) | (np.diff(keys, prepend=-1) != 0)
        keys, columns = keys[new], columns[new]
        first = np.flatnonzero(np.diff(columns, prepend=-1))
        counts = np.diff(first, append=len(columns)).astype(np.int32)
        weights = np.repeat(counts, counts)
        kept = weights > 1
        shared.append((keys[kept], columns[kept], weights[kept]))
    packed.clear()
    if not shared:
        return
    keys, columns, weights = (np.concatenate(x) for x in zip(*shared))
    shared.clear()
    # A row's entries are dealt out together, so that its key is stored once.
    count = -(-len(keys) // SLICE_ENTRIES)
    turn = keys % parts * count // parts
    for number in range(count):
        own = np.flatnonzero(turn == number)
        own = own[np.argsort(keys[own], kind="stable")]
        if len(own):
            first = np.flatnonzero(np.diff(keys[own], prepend=-1))
            row = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(first, append=len(own)))
            yield _deal(parts, keys[own], row, keys[own][first], columns[own], weights=weights[own])


ROW = "id bigint, key bigint, n int, columns array<bigint>"


def _candidate_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Documents (without columns), and rows (without id) that keep enough columns, these in order from rare to frequent.

    All entries of a row, and its size, must be in ``batches``.
    """
    names, packed, known = ["id", "key", "n", "columns"], [], [np.zeros(0, SIZE)]
    for batch in batches:
        for blob in batch.column("members").drop_null():
            found = np.frombuffer(blob.as_buffer(), MEMBER)
            own = [pa.array(np.ascontiguousarray(found[name])) for name in MEMBER.names]
            yield pa.RecordBatch.from_arrays([*own, pa.nulls(len(found), pa.list_(pa.int64()))], names)
        known.extend(np.frombuffer(blob.as_buffer(), SIZE).copy() for blob in batch.column("sizes").drop_null())
        packed.extend(_packed(batch))
        del batch
    # Batches that hold the same text agree in its size.
    known = np.unique(np.concatenate(known))
    for keys, columns, weights in _slices(packed, "keys"):
        order = np.lexsort((columns, weights, keys))
        keys, columns = keys[order], columns[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.diff(first, append=len(keys))
        sizes = known["n"][np.searchsorted(known["key"], keys[first])]
        enough = counts * 100 >= sizes * percent
        kept = np.repeat(enough, counts)
        ends = np.concatenate(([0], np.cumsum(counts[enough]))).astype(np.int32)
        rows = pa.ListArray.from_arrays(pa.array(ends), pa.array(columns[kept]))
        first, sizes = first[enough], sizes[enough]
        for at in range(0, len(first), 1000):
            part = first[at : at + 1000]
            none = pa.nulls(len(part), pa.int64())
            own = [pa.array(keys[part]), pa.array(sizes[at : at + 1000])]
            yield pa.RecordBatch.from_arrays([none, *own, rows.slice(at, 1000)], names)


def linked(rows: list[np.ndarray], sizes: np.ndarray, split: int, percent: int) -> np.ndarray:
    """Which pairs of rows reach ``percent`` of Jaccard similarity, as a boolean matrix.

    With ``split`` above 0, only rows before it are compared with those from it on.
    """
    left, right = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    a, b = sizes[left].astype(np.int64)[:, None], sizes[right].astype(np.int64)[None, :]
    # 100 * overlap >= percent * union, and the union is a + b - overlap.
    needed = -(-percent * (a + b) // (100 + percent))
    open_ = np.minimum(a, b) >= needed
    overlap = np.zeros(open_.shape, np.float32)
    columns, entry, counts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    shared = counts > 1
    number = np.cumsum(shared) - 1
    kept = shared[entry]
    row, entry = row[kept], number[entry[kept]]
    order = np.argsort(entry, kind="stable")
    row, entry = row[order], entry[order]
    left_over = np.bincount(row, minlength=len(rows))
    total = int(shared.sum())
    for at in range(0, total, COLUMN_BLOCK):
        most = np.minimum(left_over[left][:, None], left_over[right][None, :])
        open_ &= overlap + most >= needed
        if not open_.any():
            break
        low, high = np.searchsorted(entry, (at, at + COLUMN_BLOCK))
        block = np.zeros((len(rows), min(COLUMN_BLOCK, total - at)), np.float32)
        block[row[low:high], entry[low:high] - at] = 1
        overlap += block[left] @ block[right].T
        left_over = left_over - np.bincount(row[low:high], minlength=len(rows))
    return open_ & (overlap >= needed)


def _forest(links: np.ndarray, split: int, count: int) -> np.ndarray:
    """For each row the least row it is connected with."""
    a, b = np.nonzero(links)
    b = b + split
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _multiply(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each unit (a pair of tiles); one link per connected row stands for all of them."""
    rows = (row for batch in batches for row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns)))
    for (_, low, high), unit in groupby(rows, key=lambda row: row[:3]):
        tile, keys, sizes, columns = zip(*(row[3:] for row in unit))
        split = tile.count(low) if low != high else 0
        if len(keys) < 2 or (low != high and split in (0, len(keys))):
            continue
        found = linked(list(columns), np.array(sizes), split, percent)
        label = _forest(found, split, len(keys))
        keys = np.array(keys)
        tied = np.flatnonzero(label != np.arange(len(keys)))
        if len(tied):
            yield pa.RecordBatch.from_arrays([pa.array(keys[tied]), pa.array(keys[label[tied]])], ["a", "b"])


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Documents with the component of near duplicates they belong to.

    Two documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.  Returns the id,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    Texts that are null or without words link with nothing.  Rows with a null
    id are left out; rows that repeat an id are each returned.

    No partner is skipped: a cluster too large for one tile is split into
    tiles, and every pair of tiles is multiplied as a task's unit of its own.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "ngram-join")
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))

    blocks = texts.mapInArrow(lambda batches: _incidence(batches, words, parts), BLOCK)
    by_row = blocks.repartitionById(parts, "part").mapInArrow(lambda batches: _shared_columns(batches, parts), BLOCK)
    candidates = by_row.repartitionById(parts, "part").mapInArrow(lambda batches: _candidate_rows(batches, percent), ROW)
    candidates.write.parquet(f"{folder}/rows")
    found = spark.read.schema(ROW).parquet(f"{folder}/rows")
    members = found.where("id is not null").select("id", "key", F.col("n").cast("bigint").alias("n"))
    rows = found.where("id is null").select("key", "n", "columns")

    links = _links(rows, percent)
    component = connected_components(links, "a", "b")
    labelled = members.join(component, members["key"] == component["node"], "left").select(
        "id", "n", F.when(F.col("n") > 0, F.coalesce("component", "key")).alias("group")
    )
    least = labelled.where("n > 0").groupBy("group").agg(F.min("id").alias("least"))
    return labelled.join(least, "group", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")
    )


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links between candidate rows, as pairs of keys ``a`` and ``b``."""
    # Two rows that reach the threshold share one of their first columns, rare ones first.
    first = F.expr(f"n - cast(ceil(n * {percent} / 100) as int) + 1 - (n - size(columns))")
    postings = rows.select("key", F.explode(F.slice("columns", 1, first)).alias("column"))
    heads = postings.groupBy("column").agg(F.min("key").alias("head"), F.count("*").alias("rows")).where("rows > 1")
    near = postings.join(heads, "column").where("key != head").select("key", "head").distinct()
    cluster = connected_components(near, "key", "head").withColumnRenamed("node", "key")

    # Rows are placed by their keys alone, so that their columns are shuffled only to join them and to deal them out.
    placed = rows.select("key", F.size("columns").alias("entries")).join(cluster, "key")
    tiles = placed.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("entries") / TILE_ENTRIES)).cast("int").alias("tiles")
    )
    tile = F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int")
    tiled = placed.join(tiles, "component").select("key", "component", "tiles", tile.alias("tile"))
    units = rows.join(tiled, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "key", "n", "columns"
    )
    dealt = units.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "tile")
    return dealt.mapInArrow(lambda batches: _multiply(batches, percent), "a bigint, b bigint")

"""Sharded record stream kept as a folder of deliveries, read as a Spark source.

A record stream has named shards; producers append records to them and
consumers read every shard in parallel.  This module keeps such a stream on a
shared file system (local, HDFS, S3, ... anything ``pyarrow.fs`` can open) and
exposes it to Spark through the Python Data Source API, for batch reads and for
Structured Streaming.

Layout of a store root::

    <root>/delivery=<n>.json
    <root>/<folder>/stream_name=<stream>/shard_id=<shard>/part-*.parquet

A *delivery* is one committed append: a folder of Parquet files partitioned by
stream and shard, written by :func:`append_delivery`, and an index file.  The
index lists the folder's files with their sizes and ranges of sequence numbers.
It is written last and makes the delivery visible, so that no folder is ever
renamed and planning a read takes one small file per delivery.  Deliveries are
numbered from 0 without gaps and never change.  A position in a stream is
therefore the number of the last delivery read, plus how many files of the next
one, and records delivered twice (re-deliveries, producer retries) are read as
often as they were delivered, whatever their sequence numbers.

Reader options (``spark.readStream.format("shardstore")``):

``streamName``
    Stream to read; required.  Other streams in the store are not read.
``startingPosition``
    ``latest`` (default): skip what the store holds when the query first starts;
    ``earliest`` / ``trim_horizon``: read every shard from its beginning.  It
    only applies when no progress is stored; shards that appear later are read
    from their beginning.
``startingSequenceNumbers``
    JSON object ``{shard_id: position}`` of stored per-shard progress, as kept by
    lease-based consumers.  A decimal position keeps that shard's records with a
    larger sequence number; ``TRIM_HORIZON`` keeps all of them; ``LATEST`` and
    ``SHARD_END`` keep none of what is stored now.  Shards not listed start at
    ``startingPosition``.
``startFile``
    Where the resolved start is kept.  A query restarted on the same file (for
    example after a crash in its first micro-batch) keeps its original start
    instead of re-resolving ``latest`` against a store that has since grown.
``maxBytesPerPartition``
    Upper bound of file bytes per read task (default 128 MiB).  Each task reads
    one shard; a shard with more new data than this is split over several tasks
    (a file larger than the bound is shared out by Parquet row groups) so a
    hot shard does not serialise a large catch-up.
``upTo``
    Position (JSON) at which a run stops; by default it reads all there is.
    :func:`next_position` gives positions that bound the bytes of a batch.
``regionName`` / ``endpointUrl``
    Region and endpoint of the service that keeps an ``s3://`` store.

The module is self-contained so that it can be shipped to Python workers by
value (see :func:`register`).
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from typing import NamedTuple
from urllib.parse import unquote, urlencode

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

FORMAT_NAME = "shardstore"

RECORD_SCHEMA = (
    "stream_name STRING, shard_id STRING, seq_no BIGINT, partition_key STRING, "
    "arrival_ts TIMESTAMP, data BINARY"
)

# Stored per-shard positions that are not sequence numbers.
TRIM_HORIZON = "TRIM_HORIZON"
LATEST = "LATEST"
SHARD_END = "SHARD_END"

_DEFAULT_MAX_BYTES = 128 * 1024 * 1024
# Rows per Arrow batch handed to Spark; payloads may be tens of kilobytes, so
# this bounds a batch to some tens of megabytes.
_BATCH_ROWS = 2048
# Sequence numbers are stored as BIGINT; a stored position at or above the
# largest one keeps nothing.
_MAX_SEQ = 2**63 - 1
_PARTITION_COLUMNS = ("stream_name", "shard_id")


# ---------------------------------------------------------------------------
# File system helpers (driver and worker side)
# ---------------------------------------------------------------------------


def _filesystem(uri: str):
    """Return ``(pyarrow FileSystem, path)`` for a URI or a local path."""
    import os

    from pyarrow import fs as pafs

    # Hadoop's names for S3 mean the same store.
    uri = re.sub("^s3[an]://", "s3://", uri)
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), os.path.abspath(uri[len("file:"):])
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def _partition_value(name: str, key: str):
    prefix = key + "="
    if not name.startswith(prefix):
        return None
    return unquote(name[len(prefix):])


def _exists(filesystem, path: str) -> bool:
    from pyarrow import fs as pafs

    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def create_file(path: str, text: str) -> bool:
    """Write a small file that appears whole or not at all; False if it exists already.

    Of several writers one wins on local file systems and HDFS.  Object stores
    do not promise that, so there only one may write at a time.
    """
    import os

    from pyarrow import fs as pafs

    filesystem, target = _filesystem(path)
    if _exists(filesystem, target):
        return False
    folder, name = posixpath.split(target)
    filesystem.create_dir(folder, recursive=True)
    scratch = posixpath.join(folder, f"_{uuid.uuid4().hex}-{name}")
    with filesystem.open_output_stream(scratch) as handle:
        handle.write(text.encode("utf-8"))
    if not isinstance(filesystem, pafs.LocalFileSystem):
        try:
            filesystem.move(scratch, target)
        except OSError:
            if not _exists(filesystem, target):
                raise
            filesystem.delete_file(scratch)
            return False
        return True
    try:
        os.link(scratch, target)
    except FileExistsError:
        return False
    finally:
        filesystem.delete_file(scratch)
    return True


def read_json(path: str):
    filesystem, target = _filesystem(path)
    with filesystem.open_input_stream(target) as handle:
        return json.loads(handle.read().decode("utf-8"))


def last_numbered(root: str, name: str, known: int = -1) -> int:
    """Highest n with a file ``<name>=<n>.json`` under ``root``, where they are numbered from 0 without gaps.

    ``known`` is a number known to exist.  Looks ahead in growing steps and then
    in shrinking ones instead of listing the folder.
    """
    filesystem, base = _filesystem(root)

    def there(number: int) -> bool:
        return _exists(filesystem, posixpath.join(base, f"{name}={number}.json"))

    last, step = known, 1
    while there(last + step):
        last, step = last + step, 2 * step
    while step > 1:
        step //= 2
        if there(last + step):
            last += step
    return last


def last_delivery(root: str, known: int = -1) -> int:
    """Number of the newest delivery; -1 for an empty store."""
    return last_numbered(root, "delivery", known)


class StoredFile(NamedTuple):
    """A file of a delivery, as its index has it; ``low`` and ``high`` bound its sequence numbers."""

    stream: str
    shard: str
    path: str
    size: int
    low: int | None
    high: int | None


def delivery_files(root: str, delivery: int, stream: str) -> list[StoredFile]:
    """Files of one stream in one delivery, from its index, by their first sequence number."""
    listed = (StoredFile(*entry) for entry in read_json(f"{root.rstrip('/')}/delivery={delivery}.json")["files"])
    return sorted((file for file in listed if file.stream == stream), key=lambda file: (file.low or 0, file.path))


def list_shards(root: str, stream: str) -> list[str]:
    """Shards of ``stream`` holding at least one file, in name order."""
    return sorted({f.shard for n in range(last_delivery(root) + 1) for f in delivery_files(root, n, stream)})


class Position(NamedTuple):
    """All deliveries up to ``delivery`` and the first ``files`` files of the one after it."""

    delivery: int
    files: int = 0

    @classmethod
    def of(cls, offset: dict) -> Position:
        return cls(offset["delivery"], offset.get("files", 0))

    def offset(self) -> dict:
        return {"delivery": self.delivery, "files": self.files} if self.files else {"delivery": self.delivery}


def next_position(root: str, stream: str, after: Position, max_bytes: int) -> Position:
    """The position up to which the stream holds at most ``max_bytes`` after ``after``, or one file if that is larger."""
    last, total = last_delivery(root, after.delivery), 0
    for number in range(after.delivery + 1, last + 1):
        for at, file in enumerate(delivery_files(root, number, stream)):
            if number == after.delivery + 1 and at < after.files:
                continue
            if total and total + file.size > max_bytes:
                return Position(number - 1, at)
            total += file.size
    return Position(last)


# ---------------------------------------------------------------------------
# Start positions
# ---------------------------------------------------------------------------


def resolve_start(options: dict, latest: int) -> dict:
    """Turn reader options into a start spec against a store whose tip is ``latest``.

    The spec holds, per shard, the last delivery to skip (``after``) and an
    optional sequence-number floor (``seq``); ``default_after`` covers shards
    not listed, including shards that appear later (their records are all in
    later deliveries, so they are read from their beginning).
    """
    options = _lower_keys(options)
    position = str(options.get("startingposition", "latest")).strip().lower()
    if position == "latest":
        default_after = latest
    elif position in ("earliest", "trim_horizon"):
        default_after = -1
    else:
        raise ValueError(f"startingPosition must be latest or earliest, not {position!r}")
    shards = {}
    stored = options.get("startingsequencenumbers")
    if stored:
        for shard, value in json.loads(stored).items():
            value = str(value).strip()
            if value.upper() == TRIM_HORIZON:
                shards[shard] = {"after": -1, "seq": None}
            elif value.upper() in (LATEST, SHARD_END):
                shards[shard] = {"after": latest, "seq": None}
            elif value.isascii() and value.isdigit():
                shards[shard] = {"after": -1, "seq": int(value)}
            else:
                raise ValueError(f"bad stored position {value!r} for shard {shard!r}")
    return {"default_after": default_after, "shards": shards}


def pin_start(root: str, options: dict, start_file: str) -> dict:
    """Resolve the start position now and keep it in ``start_file``.

    Called when a job is launched, so ``latest`` means the store's tip at
    launch rather than whenever the first micro-batch gets planned.  An
    existing file (a restart) is kept as it is.
    """
    return _load_or_save_start(start_file, lambda: resolve_start(options, last_delivery(root)))


def _load_or_save_start(path: str, make) -> dict:
    filesystem, target = _filesystem(path)
    if not _exists(filesystem, target):
        create_file(path, json.dumps(make(), sort_keys=True))
    return read_json(path)


def first_position(start_spec: dict) -> Position:
    """Where the earliest shard of a start spec begins."""
    return Position(min([start_spec["default_after"], *(shard["after"] for shard in start_spec["shards"].values())]))


# ---------------------------------------------------------------------------
# Planning and reading
# ---------------------------------------------------------------------------


class ShardSlice(InputPartition):
    """Files of one shard to read in one task, with an optional sequence floor.

    ``files`` holds ``(path, part, parts)``: the task reads the file's row
    groups whose index is ``part`` modulo ``parts`` (``0, 1`` for all of it),
    so a file larger than a task's share is read by several tasks.
    """

    def __init__(self, stream: str, shard: str, files: list[tuple[str, int, int]], seq_floor):
        super().__init__((stream, shard))
        self.stream = stream
        self.shard = shard
        self.files = files
        self.seq_floor = seq_floor


def plan_slices(root, stream, start_spec, after: Position, upto: Position, max_bytes, indexes=None):
    """Read tasks for the files of ``stream`` between two positions.

    Files are grouped per shard; a shard's files are packed into tasks of at
    most ``max_bytes`` bytes (at least one file each).  Files that hold nothing
    after a shard's stored sequence number are left out.
    """
    indexes = indexes if indexes is not None else {}
    filesystem, base = _filesystem(root)
    per_shard: dict[str, list[tuple[str, int]]] = {}
    for number in range(after.delivery + 1, upto.delivery + (2 if upto.files else 1)):
        if number not in indexes:
            indexes[number] = delivery_files(root, number, stream)
        first = after.files if number == after.delivery + 1 else 0
        end = upto.files if number == upto.delivery + 1 else None
        for file in indexes[number][first:end]:
            start = start_spec["shards"].get(file.shard, {"after": start_spec["default_after"], "seq": None})
            if number <= start["after"] or (start["seq"] is not None and (file.high or 0) <= start["seq"]):
                continue
            per_shard.setdefault(file.shard, []).append((posixpath.join(base, file.path), file.size))
    slices = []
    for shard in sorted(per_shard):
        seq_floor = start_spec["shards"].get(shard, {}).get("seq")
        chunk: list[tuple[str, int, int]] = []
        chunk_bytes = 0
        for path, size in per_shard[shard]:
            if size > max_bytes:
                parts = -(-size // max_bytes)
                slices.extend(ShardSlice(stream, shard, [(path, part, parts)], seq_floor) for part in range(parts))
                continue
            if chunk and chunk_bytes + size > max_bytes:
                slices.append(ShardSlice(stream, shard, chunk, seq_floor))
                chunk, chunk_bytes = [], 0
            chunk.append((path, 0, 1))
            chunk_bytes += size
        if chunk:
            slices.append(ShardSlice(stream, shard, chunk, seq_floor))
    return slices


def _arrow_type(data_type):
    import pyarrow as pa
    from pyspark.sql.types import (
        BinaryType,
        BooleanType,
        DoubleType,
        IntegerType,
        LongType,
        StringType,
        TimestampType,
    )

    mapping = {
        StringType: pa.string(),
        LongType: pa.int64(),
        IntegerType: pa.int32(),
        BinaryType: pa.binary(),
        BooleanType: pa.bool_(),
        DoubleType: pa.float64(),
        TimestampType: pa.timestamp("us", tz="UTC"),
    }
    for spark_type, arrow_type in mapping.items():
        if isinstance(data_type, spark_type):
            return arrow_type
    raise TypeError(f"unsupported column type {data_type}")


def read_slice(root: str, schema: StructType, part: ShardSlice):
    """Yield Arrow record batches of one read task, in the requested schema."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    filesystem, _ = _filesystem(root)
    fields = [(f.name, _arrow_type(f.dataType)) for f in schema.fields]
    target = pa.schema(fields)
    if part.seq_floor is not None and part.seq_floor >= _MAX_SEQ:
        return
    for path, share, shares in part.files:
        with filesystem.open_input_file(path) as handle:
            parquet = pq.ParquetFile(handle)
            available = set(parquet.schema_arrow.names)
            wanted = [name for name, _ in fields if name not in _PARTITION_COLUMNS and name in available]
            if part.seq_floor is not None and "seq_no" not in wanted:
                wanted.append("seq_no")
            groups = [index for index in range(parquet.num_row_groups) if index % shares == share]
            if not groups:
                continue
            for batch in parquet.iter_batches(batch_size=_BATCH_ROWS, row_groups=groups, columns=wanted):
                if part.seq_floor is not None:
                    batch = batch.filter(pc.greater(batch.column("seq_no"), pa.scalar(part.seq_floor, pa.int64())))
                rows = batch.num_rows
                if rows == 0:
                    continue
                columns = []
                for name, arrow_type in fields:
                    if name == "stream_name":
                        columns.append(pa.array([part.stream] * rows, type=arrow_type))
                    elif name == "shard_id":
                        columns.append(pa.array([part.shard] * rows, type=arrow_type))
                    elif name in available:
                        columns.append(batch.column(name).cast(arrow_type))
                    else:
                        columns.append(pa.nulls(rows, type=arrow_type))
                yield pa.RecordBatch.from_arrays(columns, schema=target)


# ---------------------------------------------------------------------------
# Data source
# ---------------------------------------------------------------------------


class ShardStoreDataSource(DataSource):
    """``spark.read`` / ``spark.readStream`` format ``shardstore``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self):
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self.options, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options, schema)


def _lower_keys(options) -> dict:
    """Option names are case-insensitive; compare them in lower case."""
    return {str(key).lower(): value for key, value in dict(options).items()}


def _common_options(options) -> tuple[str, str, int]:
    options = _lower_keys(options)
    root = options.get("path")
    stream = options.get("streamname")
    if not root or not stream:
        raise ValueError("shardstore needs a store path and the streamName option")
    service = {"region": options.get("regionname"), "endpoint_override": options.get("endpointurl")}
    given = urlencode({key: value for key, value in service.items() if value})
    if given and re.match("s3[an]?://", root):
        root += ("&" if "?" in root else "?") + given
    max_bytes = int(options.get("maxbytesperpartition", _DEFAULT_MAX_BYTES))
    return root, stream, max_bytes


class _BatchReader(DataSourceReader):
    """Reads every committed delivery of a stream, honouring stored positions."""

    def __init__(self, options, schema: StructType):
        self.root, self.stream, self.max_bytes = _common_options(options)
        self.schema = schema
        latest = last_delivery(self.root)
        spec_options = _lower_keys(options)
        spec_options.setdefault("startingposition", "earliest")
        self.start = resolve_start(spec_options, latest)
        self.latest = latest

    def partitions(self):
        return plan_slices(self.root, self.stream, self.start, Position(-1), Position(self.latest), self.max_bytes)

    def read(self, partition):
        return read_slice(self.root, self.schema, partition)


class _StreamReader(DataSourceStreamReader):
    """Micro-batch reader; an offset is a :class:`Position`."""

    def __init__(self, options, schema: StructType):
        self.options = _lower_keys(options)
        self.root, self.stream, self.max_bytes = _common_options(options)
        self.schema = schema
        self._start = None
        self._indexes: dict = {}
        self._last = -1

    def _start_spec(self) -> dict:
        if self._start is None:
            def make():
                return resolve_start(self.options, last_delivery(self.root))

            start_file = self.options.get("startfile")
            self._start = _load_or_save_start(start_file, make) if start_file else make()
        return self._start

    def initialOffset(self) -> dict:
        return first_position(self._start_spec()).offset()

    def latestOffset(self) -> dict:
        self._start_spec()
        if self.options.get("upto"):
            return json.loads(self.options["upto"])
        self._last = last_delivery(self.root, self._last)
        return Position(self._last).offset()

    def partitions(self, start: dict, end: dict):
        start, end = Position.of(start), Position.of(end)
        if end <= start:
            return []
        return plan_slices(self.root, self.stream, self._start_spec(), start, end, self.max_bytes, self._indexes)

    def read(self, partition):
        return read_slice(self.root, self.schema, partition)

    def commit(self, end: dict) -> None:
        for number in [n for n in self._indexes if n <= end["delivery"]]:
            del self._indexes[number]


def register(spark) -> None:
    """Register the ``shardstore`` format on ``spark``.

    The module is pickled by value so Python workers need not have this
    package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ShardStoreDataSource)


def append_delivery(df, root: str) -> int:
    """Append ``df`` (record columns) to the store as the next delivery and return its number.

    The write is a normal distributed Spark write partitioned by stream and
    shard, into a folder of its own.  Nothing is visible before its index is.
    """
    folder = f"data-{uuid.uuid4().hex}"
    df.write.partitionBy(*_PARTITION_COLUMNS).parquet(f"{root.rstrip('/')}/{folder}")
    return commit_delivery(df.sparkSession, root, folder)


def commit_delivery(spark, root: str, folder: str) -> int:
    """Make a complete folder of records under ``root`` the next delivery.

    Spark reads the ranges of sequence numbers (one row per file reaches the
    driver).  If another producer takes the number first, the next one is tried.
    """
    from pyspark.sql import functions as F

    from sluice.sources.text import relative_path

    root = root.rstrip("/")
    files = (
        spark.read.schema(RECORD_SCHEMA)
        .parquet(f"{root}/{folder}")
        .select(*_PARTITION_COLUMNS, "seq_no", relative_path(F.col("_metadata.file_path"), root).alias("path"), "_metadata.file_size")
        .groupBy(*_PARTITION_COLUMNS, "path", "file_size")
        .agg(F.min("seq_no"), F.max("seq_no"))
        .collect()
    )
    index = json.dumps({"files": sorted(map(list, files), key=lambda file: file[2])})
    number = last_delivery(root) + 1
    while not create_file(f"{root}/delivery={number}.json", index):
        number += 1
    return number

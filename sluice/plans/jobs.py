"""The ingestion jobs: text folder to CSV (batch) and record stream to CSV (streaming).

Both land headerless one-column CSV in epoch-millisecond stamped folders.  The
caller owns the session; paths are full URIs or local paths on a file system
every executor can reach.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.payload import USER_FIELDS, decode_utf8
from sluice.operators import users
from sluice.operators.union import union_all
from sluice.sinks.csv import write_csv_run
from sluice.sources import shard_store
from sluice.sources.text import read_lines
from sluice.streaming.archive import archive_records
from sluice.streaming.landing import STAMP, land_csv_batches, land_csv_split

# Name of the file, inside an application's progress folder, that keeps the
# start position resolved when the application first ran.
START_FILE = "shard_start.json"

# Bytes of stored records that one micro-batch of a backlog takes.
MAX_BATCH_BYTES = 8 << 30


def text_to_csv(spark: SparkSession, source: str, root: str, run_ms: int | None = None, show_schema: bool = True) -> str:
    """Batch job: land every line of the files under ``source`` as CSV.

    Prints the line table's schema (one string column, ``value``), then writes
    it to ``<root>/<run_ms>`` (the clock at start by default), failing if that
    folder exists.  Returns the folder written.
    """
    run_ms = int(time.time() * 1000) if run_ms is None else run_ms
    lines = read_lines(spark, source)
    if show_schema:
        lines.printSchema()
    return write_csv_run(lines, root, run_ms)


def progress_folder(progress_root: str, app_name: str) -> str:
    """Checkpoint folder of an application; progress is kept per name, exactly."""
    from urllib.parse import quote

    return f"{progress_root.rstrip('/')}/{quote(app_name, safe='')}"


def shard_stream(
    spark: SparkSession,
    store: str,
    stream_name: str,
    starting_position: str = "latest",
    start_file: str | None = None,
    stored_positions: dict[str, str] | None = None,
    **options,
) -> DataFrame:
    """Streaming DataFrame of every shard of ``stream_name`` in ``store``.

    Columns: stream_name, shard_id, seq_no, partition_key, arrival_ts, data.
    Shards are discovered at every trigger; each micro-batch reads its new
    data with one task per shard (more for a shard with a large backlog).
    With ``start_file`` the start position is resolved and stored right away,
    so ``latest`` means the stream's tip when this is called.
    """
    shard_store.register(spark)
    if start_file:
        start_options = {"startingPosition": starting_position}
        if stored_positions:
            start_options["startingSequenceNumbers"] = json.dumps(stored_positions, sort_keys=True)
        shard_store.pin_start(store, start_options, start_file)
    reader = (
        spark.readStream.format(shard_store.FORMAT_NAME)
        .option("streamName", stream_name)
        .option("startingPosition", starting_position)
    )
    if start_file:
        reader = reader.option("startFile", start_file)
    if stored_positions:
        reader = reader.option("startingSequenceNumbers", json.dumps(stored_positions, sort_keys=True))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load(store)


def read_shards(spark: SparkSession, store: str, stream_name: str, **options) -> DataFrame:
    """Batch read of every committed record of ``stream_name`` (all shards)."""
    shard_store.register(spark)
    reader = spark.read.format(shard_store.FORMAT_NAME).option("streamName", stream_name)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load(store)


def lease_positions(leases: DataFrame, app_name: str, stream_name: str) -> dict[str, str]:
    """Stored per-shard progress of one application on one stream.

    Names are compared exactly (case and spaces matter).  The lease table has
    one row per application and shard, so the result is as small as the
    stream's shard list.
    """
    rows = (
        leases.where((F.col("app_name") == app_name) & (F.col("stream_name") == stream_name))
        .select("shard_id", "checkpoint")
        .collect()
    )
    return {row.shard_id: row.checkpoint for row in rows}


def _positions_for(stored_positions, stream_name: str, n_streams: int):
    """Per-shard positions of one stream.

    Shard ids repeat across streams, so with several streams the positions
    must be given per stream: ``{stream: {shard: position}}``.
    """
    if not stored_positions:
        return None
    if all(isinstance(value, dict) for value in stored_positions.values()):
        return stored_positions.get(stream_name)
    if n_streams > 1:
        raise ValueError("with several streams, give stored positions as {stream: {shard: position}}")
    return stored_positions


def stream_to_csv(
    spark: SparkSession,
    store: str,
    stream_names: str | list[str],
    root: str,
    app_name: str,
    progress_root: str,
    starting_position: str = "latest",
    stored_positions: dict[str, str] | None = None,
    trigger: dict | None = None,
    layout: str = "partitioned",
    after_write=None,
    **options,
) -> StreamingQuery:
    """Streaming job: land every record of the named stream(s) as CSV per micro-batch.

    Reads all shards of each stream as one union, decodes payloads as UTF-8
    (bad bytes become U+FFFD) and writes each non-empty micro-batch to its own
    stamped folder under ``root``.  Progress is stored under ``progress_root``
    per application name; a restart continues after the last landed batch,
    and a crash before that replays the batch into the same folder.
    ``starting_position`` applies only when the application has no stored
    progress; ``stored_positions`` imports per-shard progress kept elsewhere
    (``{shard: position}``, or ``{stream: {shard: position}}`` for several
    streams).
    """
    names = [stream_names] if isinstance(stream_names, str) else list(stream_names)
    checkpoint = progress_folder(progress_root, app_name)
    streams = [
        shard_stream(
            spark,
            store,
            name,
            starting_position,
            start_file=f"{checkpoint}/{name}-{START_FILE}",
            stored_positions=_positions_for(stored_positions, name, len(names)),
            **options,
        )
        for name in names
    ]
    payloads = union_all(streams).select(decode_utf8("data").alias("value"))
    return land_csv_batches(
        payloads,
        root,
        checkpoint,
        trigger=trigger,
        layout=layout,
        query_name=None,
        after_write=after_write,
    )


def drain_in_batches(
    start: Callable[..., StreamingQuery],
    store: str,
    stream_name: str,
    app_name: str,
    progress_root: str,
    starting_position: str = "earliest",
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> int:
    """Work off what a stream holds in micro-batches of bounded size; returns their number.

    Spark takes all that a Python source offers as one micro-batch, which for a
    stream's whole history may be more than a cluster can hold.  Here each batch
    is a run of its own.  ``start(**options)`` starts the job's query with the
    given trigger and source options, for example
    ``lambda **options: stream_to_csv(spark, ..., **options)``.

    The end of a run is stored before it starts.  After a crash the last run is
    therefore repeated to the same end: nothing is left out or landed twice.
    The application can go on with its usual trigger afterwards.
    """
    checkpoint = progress_folder(progress_root, app_name)
    start_file = f"{checkpoint}/{stream_name}-{START_FILE}"
    spec = shard_store.pin_start(store, {"startingPosition": starting_position}, start_file)
    bounds = f"{checkpoint}/{stream_name}-bounds"

    def run(upto: shard_store.Position) -> None:
        query = start(trigger={"availableNow": True}, upTo=json.dumps(upto.offset()))
        query.awaitTermination()

    number = shard_store.last_numbered(bounds, "bound")
    position = shard_store.first_position(spec)
    if number >= 0:
        position = shard_store.Position.of(shard_store.read_json(f"{bounds}/bound={number}.json"))
        run(position)
    while (upto := shard_store.next_position(store, stream_name, position, max_batch_bytes)) != position:
        number += 1
        shard_store.create_file(f"{bounds}/bound={number}.json", json.dumps(upto.offset()))
        run(upto)
        position = upto
    return number + 1


def archive_stream(
    spark: SparkSession,
    store: str,
    stream_names: list[str],
    root: str,
    app_name: str,
    progress_root: str,
    starting_position: str = "earliest",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Streaming job: keep every record of the named streams once, by stream and arrival date, under ``root``."""
    checkpoint = progress_folder(progress_root, app_name)
    streams = [
        shard_stream(spark, store, name, starting_position, start_file=f"{checkpoint}/{name}-{START_FILE}")
        for name in stream_names
    ]
    return archive_records(union_all(streams), root, checkpoint, trigger)


def user_stream_to_csv(
    spark: SparkSession,
    store: str,
    stream_name: str,
    users_root: str,
    quarantine_root: str,
    app_name: str,
    progress_root: str,
    starting_position: str = "latest",
    trigger: dict | None = None,
    formatted_root: str | None = None,
    label: str | None = None,
    **options,
) -> StreamingQuery:
    """Streaming job: split each micro-batch into user records and a quarantine.

    Valid records land as four-column CSV under ``users_root``; malformed
    payloads (with data) land as one-column CSV under ``quarantine_root``,
    kept apart; with ``formatted_root`` the records' one-line text form lands
    there too.  Each root gets one ``batch_ms=<ms>`` folder per micro-batch
    that has rows for it.  The source is read once per batch.
    """
    checkpoint = progress_folder(progress_root, app_name)
    stream = shard_stream(
        spark, store, stream_name, starting_position, start_file=f"{checkpoint}/{stream_name}-{START_FILE}", **options
    )
    decoded = stream.select(decode_utf8("data").alias("value"))
    outputs = {
        users_root: lambda batch: users.parse_users(batch, keep=[STAMP]).select(*USER_FIELDS, STAMP),
        quarantine_root: lambda batch: users.quarantine_users(batch, keep=[STAMP]).select("value", STAMP),
    }
    if formatted_root:
        format_options = {"label": label} if label else {}
        outputs[formatted_root] = lambda batch: users.format_users(batch, keep=[STAMP], **format_options).select(
            "value", STAMP
        )
    return land_csv_split(decoded, outputs, checkpoint, trigger=trigger)


def landing_folder_to_csv(
    spark: SparkSession,
    folder: str,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    layout: str = "partitioned",
    **source_options,
) -> StreamingQuery:
    """Streaming form of :func:`text_to_csv`: land the lines of files as they arrive.

    Spark's file source remembers which files it has read (in ``checkpoint``),
    so each file is landed once across restarts.  ``source_options`` go to
    the file source, e.g. ``maxFilesPerTrigger`` to bound a batch.
    Files land whatever their modification time, unless ``maxFileAge`` is given.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", "100000d")
    for key, value in source_options.items():
        reader = reader.option(key, str(value))
    lines = reader.text(folder).select(F.make_valid_utf8("value").alias("value"))
    return land_csv_batches(lines, root, checkpoint, trigger=trigger, layout=layout)

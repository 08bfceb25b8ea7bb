"""Land each micro-batch of a stream as CSV in its own epoch-millisecond folder.

The folder stamp is the micro-batch's trigger time, taken from
``current_timestamp()`` on the streaming DataFrame.  Spark stores that time
with the batch's offsets and reuses it when a failed batch is replayed, so a
replay writes to the same folder instead of a second one.  Two layouts:

``partitioned`` (default)
    Spark's CSV file sink writes ``<root>/batch_ms=<ms>/``.  A batch without
    rows writes no folder.  The sink's metadata log makes the output
    exactly-once for Spark readers of ``<root>``: files of a batch that failed
    before its commit are never read.
``flat``
    ``<root>/<ms>/`` as bare stamps, written by ``foreachBatch``.  An empty
    batch writes nothing; a replayed batch replaces its own folder.  Read the
    folders back with :func:`read_landed`, which only reads folders whose
    write completed (``_SUCCESS``).

Progress (the checkpoint) must live outside the output root, otherwise readers
of the root would see checkpoint files as data.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.sinks.csv import csv_options, prepare_for_csv, read_csv

STAMP = "batch_ms"
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def stamp_batches(df: DataFrame) -> DataFrame:
    """Add ``batch_ms``: the epoch-ms trigger time of the micro-batch a row is in."""
    return df.withColumn(STAMP, F.unix_millis(F.current_timestamp()))


def _check_apart(root: str, checkpoint: str) -> None:
    root_n = root.rstrip("/") + "/"
    check_n = checkpoint.rstrip("/") + "/"
    if check_n.startswith(root_n) or root_n.startswith(check_n):
        raise ValueError("keep the checkpoint outside the output root (and vice versa)")


OWNER_FILE = "_owner.json"


def claim_root(root: str, checkpoint: str) -> None:
    """Make the progress folder ``checkpoint`` the only one that writes to ``root``.

    The first application to write to a root leaves its name there.  Another one
    is refused, as two applications may stamp a batch with the same millisecond
    and would then replace each other's folder.  Readers skip the file, whose
    name starts with an underscore.
    """
    from sluice.sources.shard_store import create_file, read_json

    owner = {"progress": checkpoint.rstrip("/")}
    if not create_file(f"{root.rstrip('/')}/{OWNER_FILE}", json.dumps(owner)):
        held_by = read_json(f"{root.rstrip('/')}/{OWNER_FILE}")
        if held_by != owner:
            raise ValueError(
                f"{root} belongs to the application with progress in {held_by['progress']};"
                " give each application a root of its own"
            )


class FlatBatchWriter:
    """``foreachBatch`` function writing a batch to ``<root>/<batch_ms>``.

    ``after_write(batch_id, batch_ms)`` runs once the folder is written and
    before Spark records the batch as done.
    """

    def __init__(self, root: str, options: dict, after_write: Callable[[int, int], None] | None = None):
        self.root = root.rstrip("/")
        self.options = options
        self.after_write = after_write

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = batch.select(STAMP).limit(1).collect()
        if not first:
            return
        stamp = first[0][0]
        batch.drop(STAMP).write.mode("overwrite").options(**self.options).csv(f"{self.root}/{stamp}")
        if self.after_write is not None:
            self.after_write(batch_id, stamp)


def land_csv_batches(
    df: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    layout: str = "partitioned",
    keep_whitespace: bool = False,
    query_name: str | None = None,
    after_write: Callable[[int, int], None] | None = None,
    **options,
) -> StreamingQuery:
    """Start a query landing every non-empty micro-batch of ``df`` as CSV.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (10-second
    processing-time batches by default; ``{"availableNow": True}`` drains what
    is there and stops).  Progress is kept in ``checkpoint``.
    """
    _check_apart(root, checkpoint)
    if layout == "partitioned":
        _check_sink_log(root, checkpoint)
    claim_root(root, checkpoint)
    stamped = stamp_batches(prepare_for_csv(df))
    writer = stamped.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if query_name:
        writer = writer.queryName(query_name)
    opts = csv_options(keep_whitespace, **options)
    if layout == "partitioned":
        if after_write is not None:
            raise ValueError("after_write needs the flat layout: Spark's own file sink has no such hook")
        return writer.format("csv").options(**opts).partitionBy(STAMP).start(root)
    if layout == "flat":
        return writer.foreachBatch(FlatBatchWriter(root, opts, after_write)).start()
    raise ValueError(f"layout must be partitioned or flat, not {layout!r}")


def _check_sink_log(root: str, checkpoint: str) -> None:
    """Refuse a root that another application's file sink wrote.

    The sink skips batch numbers its log already has, and new progress starts
    again at 0, so the batches of a second application would be lost.
    """
    from pyarrow import fs as pafs

    from sluice.sources.shard_store import _filesystem

    def exists(folder: str, name: str) -> bool:
        filesystem, base = _filesystem(folder)
        return filesystem.get_file_info(posixpath.join(base, name)).type != pafs.FileType.NotFound

    if exists(root, "_spark_metadata") and not exists(checkpoint, "metadata"):
        raise ValueError(
            f"{root} holds batches of another application; give each application a root of its own"
        )


def landed_folders(root: str) -> list[str]:
    """Complete batch folders of a root in the flat layout, by stamp."""
    from pyarrow import fs as pafs

    from sluice.sources.shard_store import _filesystem

    filesystem, base = _filesystem(root)
    folders = []
    for info in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        name = posixpath.basename(info.path)
        if info.type == pafs.FileType.Directory and name.isdigit():
            if filesystem.get_file_info(posixpath.join(info.path, "_SUCCESS")).type == pafs.FileType.File:
                folders.append(f"{root.rstrip('/')}/{name}")
    return sorted(folders, key=lambda folder: int(posixpath.basename(folder)))


def read_landed(
    spark: SparkSession,
    root: str,
    layout: str = "partitioned",
    columns: tuple[str, ...] = ("value",),
    keep_whitespace: bool = False,
    folders: list[str] | None = None,
) -> DataFrame:
    """Committed output of :func:`land_csv_batches`: ``batch_ms`` + ``columns``.

    ``folders`` limits a read of the flat layout to some of :func:`landed_folders`.
    """
    if layout == "partitioned":
        schema = ", ".join([f"`{name}` STRING" for name in columns] + [f"{STAMP} BIGINT"])
        reader = spark.read.schema(schema).option("multiLine", "true").option("lineSep", "\n")
        frame = reader.options(**csv_options(keep_whitespace)).csv(root)
        return frame.select(STAMP, *columns)
    if layout == "flat":
        folders = landed_folders(root) if folders is None else folders
        if not folders:
            schema = ", ".join([f"{STAMP} BIGINT"] + [f"`{name}` STRING" for name in columns])
            return spark.createDataFrame([], schema)
        frame = read_csv(spark, folders, columns, keep_whitespace)
        stamp = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/[^/]*$", 1).cast("bigint")
        return frame.select(stamp.alias(STAMP), *columns)
    raise ValueError(f"layout must be partitioned or flat, not {layout!r}")


def number_batches(df: DataFrame, stamp: str = STAMP, name: str = "batch_no") -> DataFrame:
    """Replace the stamp by its zero-based rank among the distinct stamps.

    The distinct stamps (one per micro-batch, found with map-side partial
    aggregation) are ranked on the driver and broadcast, their number now
    known, so the rows are numbered by a map-side join: no shuffle of rows,
    and a large batch is never gathered in one task.
    """
    stamps = sorted(row[0] for row in df.select(stamp).distinct().collect())
    ranks = df.sparkSession.createDataFrame(
        [(value, index) for index, value in enumerate(stamps)],
        f"{stamp} {df.schema[stamp].dataType.simpleString()}, {name} int",
    )
    return df.join(F.broadcast(ranks), stamp).drop(stamp)


def write_batch_metrics(
    df: DataFrame,
    metrics: Callable[[DataFrame], DataFrame],
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that stores per-micro-batch aggregates as Parquet.

    ``metrics(batch)`` maps a stamped batch (with ``batch_ms``) to aggregate
    rows grouped by ``batch_ms``; each batch replaces only its own stamp's
    partition, so a replayed batch is not counted twice.
    """
    _check_apart(root, checkpoint)
    claim_root(root, checkpoint)

    def store(batch: DataFrame, batch_id: int) -> None:
        (
            metrics(batch)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(STAMP)
            .parquet(root)
        )

    writer = stamp_batches(df).writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.foreachBatch(store).start()


class SplitBatchWriter:
    """``foreachBatch`` function landing one batch into several CSV roots.

    ``outputs`` maps a root to a function selecting that root's rows from
    the stamped batch.  The batch is persisted once so the source is read
    once however many roots it feeds.  Each root gets ``batch_ms=<ms>``
    folders; a replayed batch replaces only its own stamp's folder (dynamic
    partition overwrite), and a root with no rows for a batch gets no folder.
    """

    def __init__(self, outputs: dict[str, Callable[[DataFrame], DataFrame]], options: dict):
        self.outputs = outputs
        self.options = options

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for root, select in self.outputs.items():
                rows = prepare_for_csv(select(batch), partition_columns=(STAMP,))
                (
                    rows.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .options(**self.options)
                    .partitionBy(STAMP)
                    .csv(root)
                )
        finally:
            batch.unpersist()


def land_csv_split(
    df: DataFrame,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    checkpoint: str,
    trigger: dict | None = None,
    keep_whitespace: bool = False,
    query_name: str | None = None,
    **options,
) -> StreamingQuery:
    """Start a query landing each micro-batch of ``df`` into several roots.

    ``outputs`` maps each root to a function of the stamped batch returning
    the rows for it, which must keep the ``batch_ms`` column.  Read a root back
    with ``read_landed(spark, root)``.
    """
    for root in outputs:
        _check_apart(root, checkpoint)
        claim_root(root, checkpoint)
    writer = stamp_batches(df).writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.foreachBatch(SplitBatchWriter(outputs, csv_options(keep_whitespace, **options))).start()

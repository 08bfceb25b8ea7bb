"""Archive a record stream: every record once, with its position and untouched bytes.

The archive is a Parquet table partitioned by stream and UTC date of arrival.
A record that is delivered again, days later or after a restart, has the same
arrival time and so belongs to the same partition.  Each micro-batch is
therefore compared with the partitions it touches and nothing else: no
streaming state is kept, however long the job runs.

That comparison also makes the job safe to repeat.  A batch that failed half-way
finds the part it had written and adds the rest.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.payload import decode_utf8
from sluice.operators.user_tables import BLANKS, stream_user_records
from sluice.sources.shard_store import _filesystem, _partition_value
from sluice.streaming.landing import DEFAULT_TRIGGER, _check_apart, claim_root

RECORD_KEY = ["stream_name", "shard_id", "seq_no"]
ARCHIVE_COLUMNS = ["stream_name", "shard_id", "seq_no", "partition_key", "arrival_ts", "arrival_date", "data"]
ARCHIVE_SCHEMA = (
    "stream_name STRING, shard_id STRING, seq_no BIGINT, partition_key STRING, "
    "arrival_ts TIMESTAMP, arrival_date DATE, data BINARY"
)
_SECONDS_PER_DAY = 86_400


def utc_date(ts: Column | str) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / _SECONDS_PER_DAY).cast("int"))


def _partition_folders(root: str, touched: list) -> list[str]:
    """Existing folders of the (stream, date) partitions in ``touched``."""
    from pyarrow import fs

    filesystem, base = _filesystem(root)
    streams = {
        _partition_value(info.base_name, "stream_name"): info.base_name
        for info in filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    }
    wanted = [
        f"{streams[row.stream_name]}/arrival_date={row.arrival_date}" for row in touched if row.stream_name in streams
    ]
    found = filesystem.get_file_info([posixpath.join(base, folder) for folder in wanted])
    return [f"{root}/{folder}" for folder, info in zip(wanted, found) if info.type == fs.FileType.Directory]


class ArchiveWriter:
    """``foreachBatch`` function that adds the records of a batch that the archive does not hold yet."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("arrival_date", utc_date("arrival_ts")).select(*ARCHIVE_COLUMNS)
        batch.persist()
        try:
            # One row for each stream and day in the batch.
            touched = (
                batch.groupBy("stream_name", "arrival_date")
                .agg(F.min("seq_no").alias("low"), F.max("seq_no").alias("high"))
                .collect()
            )
            fresh = batch.dropDuplicates(RECORD_KEY)
            folders = _partition_folders(self.root, touched)
            if folders:
                held = spark.read.schema(ARCHIVE_SCHEMA).option("basePath", self.root).parquet(*folders)
                low, high = min(row.low for row in touched), max(row.high for row in touched)
                # Parquet skips row groups outside the batch's sequence numbers.
                held = held.where(F.col("seq_no").between(low, high)).select(*RECORD_KEY)
                fresh = fresh.join(held, RECORD_KEY, "left_anti")
            if touched:
                # Rebalancing writes few files and still splits a stream's busy day over several tasks.
                (
                    fresh.select(*ARCHIVE_COLUMNS)
                    .hint("rebalance", "stream_name", "arrival_date")
                    .write.mode("append")
                    .partitionBy("stream_name", "arrival_date")
                    .parquet(self.root)
                )
        finally:
            batch.unpersist()


def archive_records(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query that keeps each record of a stream in the archive under ``root`` once.

    ``records`` has the shard store's columns.  An archive belongs to one
    application, as two that write at once would not see each other's records.
    """
    _check_apart(root, checkpoint)
    claim_root(root, checkpoint)
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    return writer.foreachBatch(ArchiveWriter(root)).start()


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived records; filters on ``stream_name`` and ``arrival_date`` read only those partitions."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(root).select(*ARCHIVE_COLUMNS)


def requested_ids(requests: DataFrame) -> DataFrame:
    """Ids (digits only) of the user records in ``requests``, each once."""
    return stream_user_records(requests).select("id").where(F.col("id").rlike(r"\A[0-9]+\z")).distinct()


def without_users(archive: DataFrame, ids: DataFrame) -> DataFrame:
    """The archive's records that name none of the users in ``ids`` (column ``id``, digits only).

    A record names a user by its partition key, or by the id anywhere in its
    payload, whatever the format, with no ASCII letter, digit or full stop beside it.
    """
    runs = F.regexp_extract_all(decode_utf8("data"), F.lit(r"[A-Za-z0-9.]+"), F.lit(0))
    key = F.array(F.btrim("partition_key", F.lit(BLANKS)))
    names = F.array_distinct(F.concat(key, F.coalesce(runs, F.array().cast("array<string>"))))
    numbers = F.filter(names, lambda name: name.rlike(r"\A[0-9]+\z"))
    named = archive.select(*RECORD_KEY, F.explode(numbers).alias("id")).join(ids, "id", "left_semi")
    return archive.join(named.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_anti")


def erase_users(archive: DataFrame, ids: DataFrame, cleaned_root: str) -> None:
    """Write the archive without some users' records to a new root.

    The old archive is left as it is, so that a failed run loses nothing.  Once
    this returns, point readers and the archiving job to the new root and remove the old one.
    """
    rows = archive.dropDuplicates(RECORD_KEY).withColumn("arrival_date", utc_date("arrival_ts"))
    (
        without_users(rows, ids)
        .select(*ARCHIVE_COLUMNS)
        .hint("rebalance", "stream_name", "arrival_date")
        .write.partitionBy("stream_name", "arrival_date")
        .parquet(cleaned_root)
    )

"""Merge the landing job's many small batch folders into one table by stream and day.

A run writes the rows of all folders that no run has merged yet into a folder of
its own, and then publishes one small file that names both.  That file is the
only thing readers and later runs go by: a run that fails before has no effect,
and afterwards its folders count as merged.  Layout of a table::

    <table>/merge=<n>.json
    <table>/<folder>/stream_name=<stream>/day=<date>/part-*.parquet
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.union import union_all
from sluice.sources.shard_store import create_file, last_numbered, read_json
from sluice.streaming.archive import utc_date
from sluice.streaming.landing import STAMP, landed_folders, read_landed

COMPACTED_SCHEMA = "stream_name STRING, day DATE, value STRING"


def _merges(table: str) -> list[dict]:
    return [read_json(f"{table}/merge={number}.json") for number in range(last_numbered(table, "merge") + 1)]


def compact_batches(spark: SparkSession, roots: dict[str, str], table: str) -> list[str]:
    """Merge the new batch folders of each stream's landing root into ``table``; returns the folders merged.

    ``roots`` maps a stream's name to its root in the flat layout.  Folders still
    being written are left for a later run.  A folder's day is the UTC date of
    its stamp.  Two runs at once on one table do not merge twice: the one that
    publishes second fails.
    """
    table = table.rstrip("/")
    merges = _merges(table)
    merged = {folder for merge in merges for folder in merge["merged"]}
    new = {stream: [f for f in landed_folders(root) if f not in merged] for stream, root in roots.items()}
    found = [folder for folders in new.values() for folder in folders]
    if not found:
        return []
    rows = union_all(
        [
            read_landed(spark, roots[stream], "flat", folders=folders).withColumn("stream_name", F.lit(stream))
            for stream, folders in new.items()
            if folders
        ]
    )
    folder = f"data-{uuid.uuid4().hex}"
    (
        rows.select("stream_name", utc_date(F.timestamp_millis(STAMP)).alias("day"), "value")
        # Few files per stream and day, yet more than one task for a busy day.
        .hint("rebalance", "stream_name", "day")
        .write.partitionBy("stream_name", "day")
        .parquet(f"{table}/{folder}")
    )
    if not create_file(f"{table}/merge={len(merges)}.json", json.dumps({"folder": folder, "merged": found})):
        raise RuntimeError(f"another run has merged folders into {table}; run again for what is left")
    return found


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """Rows of all published runs: ``stream_name``, ``day`` and ``value``."""
    table = table.rstrip("/")
    reader = spark.read.schema(COMPACTED_SCHEMA)
    parts = [reader.parquet(f"{table}/{merge['folder']}") for merge in _merges(table)]
    if not parts:
        return spark.createDataFrame([], COMPACTED_SCHEMA)
    return union_all(parts).select("stream_name", "day", "value")

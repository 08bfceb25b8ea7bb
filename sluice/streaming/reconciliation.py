"""Check what the landing job wrote against the stream, and land again what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.payload import csv_safe_line_breaks, decode_utf8
from sluice.operators.user_tables import BLANKS
from sluice.sinks.csv import write_csv_run

RECORD_KEY = ["stream_name", "shard_id", "seq_no"]


def landing_differences(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Texts whose copies among the stream's records and in ``landed`` differ in number.

    ``landed`` has ``stream_name`` and ``value`` as read back.  Copies of a
    record count once, and each record's text should have landed once, in the
    form that landing gives it.  Returns ``stream_name``, ``value`` (an empty
    string if empty), ``n_records`` and ``n_landed``.
    """
    texts = records.where("data is not null").dropDuplicates(RECORD_KEY)
    due = texts.select(
        "stream_name",
        F.btrim(csv_safe_line_breaks(decode_utf8("data")), F.lit(BLANKS)).alias("value"),
        F.lit(1).alias("due"),
        F.lit(0).alias("found"),
    )
    found = landed.select(
        "stream_name", F.coalesce("value", F.lit("")).alias("value"), F.lit(0).alias("due"), F.lit(1).alias("found")
    )
    # Both sides are counted in one aggregation, which starts before the shuffle.
    counts = due.unionByName(found).groupBy("stream_name", "value")
    return counts.agg(F.sum("due").alias("n_records"), F.sum("found").alias("n_landed")).where("n_records != n_landed")


def land_missing(differences: DataFrame, stream_name: str, root: str, run_ms: int | None = None) -> str:
    """Land the missing copies of a stream's texts in a new stamped folder under ``root``; returns the folder."""
    missing = differences.where((F.col("stream_name") == stream_name) & (F.col("n_records") > F.col("n_landed")))
    copies = F.explode(F.sequence(F.lit(1), F.col("n_records") - F.col("n_landed")))
    return write_csv_run(missing.select("value", copies).select("value"), root, run_ms)

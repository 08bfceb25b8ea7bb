"""Text files read as lines.

Line rules: LF, CR LF and a lone CR each end a line (also inside quotes, since
a line table knows nothing of CSV); a leading UTF-8 byte-order mark is dropped;
a final line end adds no line; an empty file has none; blank and header lines
are ordinary lines.  Bytes are decoded as UTF-8 with each invalid sequence
replaced by U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LINE_END = r"\r\n|\r|\n"


def _root_path(root: str) -> str:
    """Path part of a folder URI or local path, without a trailing slash."""
    import os
    from urllib.parse import urlparse

    if "://" in root:
        return urlparse(root).path.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.abspath(root).rstrip("/")


def relative_path(file_uri: Column, root: str) -> Column:
    """Path of a scanned file relative to the folder ``root`` that was read."""
    # In a path, unlike in a form, a plus sign stands for itself.
    decoded = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?\Q" + _root_path(root) + r"/\E(.*)$"
    return F.regexp_extract(decoded, pattern, 1)


def read_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """One row per line of every file under ``path``: ``value`` (and ``path``).

    Uses Spark's splittable line reader, so large files are read by many
    tasks.  Sub-folders are read too; folder names are not taken as
    partition columns.  A missing path is an error.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    columns = [F.make_valid_utf8("value").alias("value")]
    if with_path:
        columns.insert(0, relative_path(F.col("_metadata.file_path"), path).alias("path"))
    return raw.select(*columns)


def split_lines(text: Column) -> Column:
    """Lines of a whole file's text as an array, by the rules above."""
    text = F.regexp_replace(text, "^\\x{FEFF}", "")
    parts = F.split(text, _LINE_END, -1)
    without_last = F.slice(parts, 1, F.size(parts) - 1)
    return (
        F.when(text == "", F.array().cast("array<string>"))
        .when(text.rlike(r"[\r\n]\z"), without_last)
        .otherwise(parts)
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``line_no`` (1-based) and ``value`` of every line under ``path``.

    Built on the same splittable line reader as :func:`read_lines`, so a file
    of any size is read by many tasks.  A split's lines are read one after
    another by one task, so a line's number is the count of lines in the
    file's earlier splits (a running sum over one small row per split) plus
    its position within its split (from ``monotonically_increasing_id``,
    which counts up through a task's rows).  No line is shuffled by value and
    no file is gathered in one task.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = raw.select(
        relative_path(F.col("_metadata.file_path"), path).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.make_valid_utf8("value").alias("value"),
    )
    splits = lines.groupBy("path", "block").agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "path", "block", "first_pos", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before")
    )
    numbered = lines.join(starts, ["path", "block"])
    line_no = F.col("lines_before") + (F.col("pos") - F.col("first_pos")) + 1
    return numbered.select("path", line_no.cast("bigint").alias("line_no"), "value")

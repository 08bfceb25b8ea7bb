"""Headerless CSV output in run-stamped folders, and reading it back.

Spark's CSV defaults define the format, except that every field is quoted
(see :data:`LANDING_FORMAT`): every column is one field, quotes are escaped
with a backslash, an empty string is written as ``""`` and reads back as null, a row
of nulls lands nothing (it is dropped before the write, so a batch of such
rows creates no folder).  By default leading and trailing characters up to U+0020 are
trimmed on write; ``keep_whitespace=True`` keeps them.  A CR LF inside a value
is stored as LF so that any reader gets the same value back.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sluice.functions.payload import csv_safe_line_breaks

KEEP_WHITESPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Every field is quoted: CSV readers drop a byte-order mark at the very start
# of a file, so an unquoted value beginning with U+FEFF would lose it when it
# happens to be the first record of a part file.
LANDING_FORMAT = {"quoteAll": "true"}


def csv_options(keep_whitespace: bool = False, **options) -> dict:
    """Writer/reader options for the landing format plus caller overrides."""
    merged = dict(LANDING_FORMAT)
    if keep_whitespace:
        merged.update(KEEP_WHITESPACE)
    merged.update({key: str(value) for key, value in options.items()})
    return merged


def prepare_for_csv(df: DataFrame, partition_columns: tuple[str, ...] = ()) -> DataFrame:
    """Drop rows that would land nothing (all written columns null) and
    normalise line breaks inside string columns (see module docs)."""
    written = [name for name in df.columns if name not in partition_columns]
    all_null = reduce(lambda a, b: a & b, [F.col(name).isNull() for name in written])
    return df.where(~all_null).select(
        *[
            csv_safe_line_breaks(field.name).alias(field.name) if isinstance(field.dataType, StringType) else F.col(field.name)
            for field in df.schema.fields
        ]
    )


def write_csv_run(
    df: DataFrame,
    root: str,
    run_ms: int | None = None,
    keep_whitespace: bool = False,
    **options,
) -> str:
    """Write ``df`` as headerless CSV to ``<root>/<run_ms>`` and return that path.

    ``run_ms`` defaults to the clock at call time (epoch milliseconds).  The
    write fails if the folder exists, and a table without rows still creates
    its folder.  Extra keyword arguments are passed to the CSV writer.
    """
    if run_ms is None:
        run_ms = int(time.time() * 1000)
    target = f"{root.rstrip('/')}/{run_ms}"
    prepare_for_csv(df).write.mode("errorifexists").options(**csv_options(keep_whitespace, **options)).csv(target)
    return target


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    columns: tuple[str, ...] = ("value",),
    keep_whitespace: bool = False,
    **options,
) -> DataFrame:
    """Read landed CSV back as string columns ``columns``.

    Quoted fields may span lines; records are separated by LF, as written.
    """
    schema = ", ".join(f"`{name}` STRING" for name in columns)
    reader = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .options(**csv_options(keep_whitespace, **options))
    )
    return reader.csv(paths)

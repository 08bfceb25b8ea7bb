"""Hash-key helpers for sharded streams.

A record's shard owns a range of 128-bit hash keys; the record's key is the
MD5 of its partition key read as an unsigned 128-bit number.  Spark has no
128-bit integers, so keys and range bounds are compared as 32-digit
lower-case hexadecimal text, whose order is the numeric order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def partition_key_hash(partition_key: Column | str) -> Column:
    """MD5 of the partition key's UTF-8 bytes as 32 lower-case hex digits."""
    column = F.col(partition_key) if isinstance(partition_key, str) else partition_key
    return F.md5(column.cast("binary"))


def _hex_digits(values: pd.Series) -> pd.Series:
    return values.map(lambda text: None if text is None else format(int(str(text).strip()), "032x"))


def decimal_to_hash_hex(decimal_text: Column | str) -> Column:
    """Decimal text of a 128-bit hash key as 32 lower-case hex digits.

    Applied to shard maps only (a few rows per shard ever opened), where the
    bounds are stored as decimal text too long for Spark's decimal type; an
    Arrow-batched pandas function does the big-integer conversion.
    """
    return F.pandas_udf(_hex_digits, "string")(decimal_text)


def _decimal_digits(values: pd.Series) -> pd.Series:
    return values.map(lambda text: None if text is None else str(int(text, 16)))


def hash_hex_to_decimal(hash_hex: Column | str) -> Column:
    """The reverse of :func:`decimal_to_hash_hex`, for as few rows."""
    return F.pandas_udf(_decimal_digits, "string")(hash_hex)

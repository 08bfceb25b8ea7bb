"""DataFrame operators over payload tables and streams: decode, parse, validate,
format and split user records.

Each operator is a projection or filter over its input, so it works on batch
and streaming DataFrames alike and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.payload import (
    USER_FIELDS,
    USER_LABEL,
    decode_utf8,
    field_count,
    format_fields,
    is_valid_user,
    user_parts,
)


def decode_payload(df: DataFrame, data: str = "data", keep: list[str] | tuple = ()) -> DataFrame:
    """Columns ``keep`` plus ``value``: the payload decoded as UTF-8 text."""
    return df.select(*keep, decode_utf8(data).alias("value"))


_PARTS = "__user_parts"


def _valid_parts(df: DataFrame, text: str, keep) -> DataFrame:
    """``keep`` + the split fields of rows holding exactly four fields.

    The fields are split once per row and indexed, rather than building and
    unpacking a struct, which keeps the per-row work to one trim and one split.
    """
    split = df.select(*keep, user_parts(text).alias(_PARTS))
    return split.where(F.size(_PARTS) == 4)


def parse_users(df: DataFrame, text: str = "value", keep: list[str] | tuple = ()) -> DataFrame:
    """Valid user records only, flattened to ``keep`` + the four user fields."""
    parts = _valid_parts(df, text, keep)
    return parts.select(*keep, *[F.get(_PARTS, i).alias(name) for i, name in enumerate(USER_FIELDS)])


def validate_users(df: DataFrame, text: str = "value", keep: list[str] | tuple = ()) -> DataFrame:
    """Every row, as ``keep`` + ``is_valid`` (never null)."""
    return df.select(*keep, is_valid_user(text).alias("is_valid"))


def format_users(
    df: DataFrame, text: str = "value", keep: list[str] | tuple = (), label: str = USER_LABEL
) -> DataFrame:
    """Valid user records rendered as labelled one-line text in ``value``."""
    parts = _valid_parts(df, text, keep)
    fields = [F.get(_PARTS, i) for i in range(len(USER_FIELDS))]
    return parts.select(*keep, format_fields(*fields, label=label).alias("value"))


def quarantine_users(df: DataFrame, text: str = "value", keep: list[str] | tuple = ()) -> DataFrame:
    """Malformed payloads: ``keep`` + the text + ``n_fields`` for inspection."""
    return df.where(~is_valid_user(text)).select(*keep, F.col(text).alias("value"), field_count(text).alias("n_fields"))


def split_users(df: DataFrame, text: str = "value", keep: list[str] | tuple = ()) -> tuple[DataFrame, DataFrame]:
    """``(valid records, quarantine)``: every input row lands in exactly one."""
    return parse_users(df, text, keep), quarantine_users(df, text, keep)

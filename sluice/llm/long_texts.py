"""Column expressions whose time stays near linear on texts with very many spans.

Appending to an array copies it, and finding a position in a text reads the
text up to there.  Both are done within blocks of bounded size here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Array elements per block, and characters per block of text.
BLOCK = 256
CHARS = 4096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array<bigint>, all up to it combined; ``combine`` is associative and 0 changes nothing."""

    def within(block: Column) -> Column:
        start = F.array().cast("array<bigint>")
        return F.aggregate(
            block, start, lambda acc, v: F.concat(acc, F.array(combine(F.coalesce(F.get(acc, F.size(acc) - 1), _zero()), v)))
        )

    def joined(blocks: Column) -> Column:
        lasts = within(F.transform(blocks, lambda block: F.get(block, F.size(block) - 1)))
        return let(
            lasts,
            lambda ends: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.transform(block, lambda v: combine(F.coalesce(F.get(ends, i - 1), _zero()), v)),
                )
            ),
        )

    def cut(whole: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(whole) - 1, F.lit(BLOCK))
        blocks = F.transform(
            firsts,
            lambda at: within(
                F.transform(F.sequence(at, F.least(at + BLOCK, F.size(whole)) - 1), lambda i: F.get(whole, i))
            ),
        )
        return F.when(F.size(whole) > 0, let(blocks, joined)).otherwise(whole)

    return let(values, cut)


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def text_blocks(text: Column) -> Column:
    """``text`` in blocks of ``CHARS`` code points, for :func:`between`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHARS}}}"), F.lit(0))


def between(blocks: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` up to ``end`` (exclusive) of a text in blocks; nothing if the end comes first."""

    def part(number: Column) -> Column:
        low = F.greatest(start - number * CHARS, _zero())
        return F.substr(F.get(blocks, number.cast("int")), (low + 1).cast("int"), (end - number * CHARS - low).cast("int"))

    numbers = F.sequence(F.floor(start / CHARS), F.floor((end - 1) / CHARS))
    return F.when(end > start, F.array_join(F.transform(numbers, part), "")).otherwise("")

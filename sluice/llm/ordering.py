"""Number the rows of a table in a global order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import new_run_folder

# monotonically_increasing_id keeps the task's number above this many bits.
_TASK_BITS = 33


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: each row's place from 0 on in ``order``.

    Rows are dealt to tasks by ranges of the order and sorted there, so a
    row's place is its place in its task after the sizes of the tasks before.
    Those sizes, one number a task, are all that passes through the driver.
    The order should tell rows apart: rows that tie are numbered in any order,
    and very many of them would meet in one task.  ``df`` is read twice, once
    to find the ranges; the result is a written table.
    """
    folder = new_run_folder(df.sparkSession, "numbered")
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(name, F.monotonically_increasing_id())
        .write.parquet(folder)
    )
    rows = df.sparkSession.read.schema(df.withColumn(name, F.lit(0).cast("bigint")).schema).parquet(folder)
    task = F.shiftright(name, _TASK_BITS)
    before, starts = 0, {}
    for number, size in sorted(rows.groupBy(task).count().collect()):
        starts[number] = before
        before += size
    if not starts:
        return rows
    known = F.lit([starts.get(number, 0) for number in range(max(starts) + 1)]).cast("array<bigint>")
    place = F.col(name) - F.shiftleft(task, _TASK_BITS) + F.get(known, task.cast("int"))
    return rows.withColumn(name, place)

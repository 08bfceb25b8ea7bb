"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import new_run_folder


def _towards_least(links: DataFrame) -> DataFrame:
    """Tie every node's neighbours (``b``) and the node (``a``) to the least of them.

    The least neighbour is found by a partial aggregation, so a node with very
    many links never has them in one place.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def _is_settled(links: DataFrame) -> bool:
    """Whether every node ``a`` has one link only, to a node that is nobody's ``a``."""
    ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    ties = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ties.where("up + down > 1 and up > 0").isEmpty()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node that has a link.

    Alternates two steps until every node is tied to its least one alone:
    larger neighbours are tied to a node's least neighbour, then smaller ones
    are.  Rounds grow with the logarithm of the longest path; links that form
    stars around their least node need none.  Each round is written to the
    session's shared folder, so a lost executor repeats at most one.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    a, b = F.col(left), F.col(right)

    def written(pairs: DataFrame, turn: int) -> DataFrame:
        pairs.where("a != b").distinct().write.parquet(f"{folder}/{turn}")
        return spark.read.schema("a bigint, b bigint").parquet(f"{folder}/{turn}")

    current, turn = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")), 0), 0
    while not _is_settled(current):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _towards_least(large)
        tied = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))
        )
        turn += 1
        current = written(tied, turn)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

"""Exact top-k by inner product with bounds from segment statistics.

A vector is cut into segments; the mean and deviation of each segment bound an
inner product from above (the deviations' part by Cauchy-Schwarz).  Few, wide
segments rule out most candidates cheaply, finer ones more, and only the rest
get their exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Segments per vector, coarse to fine.
RESOLUTIONS = (1, 4, 16)
# Queries and candidates compared at once, and candidates that one task holds.
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 4096
GROUP_ROWS = 100_000


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment mean and deviation, scaled so that a plain product of two such rows is the bound."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = np.column_stack([part.mean(axis=1) * np.sqrt(part.shape[1]) for part in parts])
    deviations = np.column_stack([part.std(axis=1) * np.sqrt(part.shape[1]) for part in parts])
    return np.hstack((means, deviations))


class Best:
    """The k best candidates so far of each query: score descending, then id ascending."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors = ids, vectors
        self.statistics = [segment_statistics(vectors, n) for n in RESOLUTIONS]
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)
        self.slack = 1e-9 * np.linalg.norm(vectors, axis=1)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare a block of candidates; those whose bound is below a query's kth score are left out."""
        worst = self.scores[:, -1]
        norm = np.linalg.norm(vectors, axis=1)
        open_ = self.ids[:, None] != ids[None, :]
        for statistics, n in zip(self.statistics, RESOLUTIONS):
            rows, columns = open_.any(axis=1), open_.any(axis=0)
            if not rows.any():
                return
            bound = statistics[rows] @ segment_statistics(vectors[columns], n).T
            bound += self.slack[rows, None] * norm[None, columns]
            open_[np.ix_(rows, columns)] &= bound >= worst[rows, None]
        for row in np.flatnonzero(open_.any(axis=1)):
            rest = np.flatnonzero(open_[row])
            scores = np.concatenate((self.scores[row], vectors[rest] @ self.vectors[row]))
            found = np.concatenate((self.found[row], ids[rest]))
            order = np.lexsort((found, -scores))[: self.scores.shape[1]]
            self.scores[row], self.found[row] = scores[order], found[order]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def _compared(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of each group's candidates for every query that follows them.

    Rows (group, whether a query, id, vector) come by group, candidates first,
    so that one group's candidates are held and the queries pass by.
    """
    group, held = None, {}
    for batch in batches:
        groups, asks = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
        sizes = batch.column(3).value_lengths().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(2 * groups + asks, prepend=-1, append=-1))
        for low, high in zip(edges, edges[1:]):
            if groups[low] != group:
                group, held = groups[low], {}
            run = batch.slice(low, high - low)
            for size in np.unique(sizes[low:high]).tolist():
                rows = run.filter(pa.array(sizes[low:high] == size))
                ids, vectors = rows.column(2).to_numpy(), _matrix(rows.column(3))
                if not asks[low]:
                    blocks = range(0, len(ids), CANDIDATE_BLOCK)
                    held.setdefault(size, []).extend((ids[at:][:CANDIDATE_BLOCK], vectors[at:][:CANDIDATE_BLOCK]) for at in blocks)
                    continue
                for at in range(0, len(ids), QUERY_BLOCK):
                    best = Best(ids[at : at + QUERY_BLOCK], vectors[at : at + QUERY_BLOCK], k)
                    for block in held.get(size, ()):
                        best.add(*block)
                    query, place = np.nonzero(best.scores > -np.inf)
                    found = (best.ids[query], best.found[query, place], best.scores[query, place].astype(np.int64))
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each query's ``k`` candidates of highest inner product, ties to the smaller id, itself left out.

    Vectors hold whole numbers (array<double>), so that sums are exact below
    2^53.  Rows with a null id or vector, or with a null or non-finite
    component, take no part, and vectors are compared with those of equal
    length only.  An id counts once; of several vectors under it, the least.

    Candidates are dealt out in groups that a task can hold, and the (fewer)
    queries are sent to every group.  Each group returns its own best k.

    Returns ``query_id``, ``rank`` from 1, the candidate's ``vec_id`` and ``score``.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return df.where(F.col(vec_id).isNotNull() & finite & (F.size(vector) > 0)).select(
            F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")
        )

    def once(df: DataFrame) -> DataFrame:
        return usable(df).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    count = candidates.count()
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    groups = max(1, -(-count // GROUP_ROWS), min(cores, -(-count // CANDIDATE_BLOCK)))
    dealt = once(candidates).select(
        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), F.lit(False).alias("asks"), "vec_id", "vector"
    )
    sent = once(queries).select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("asks"), "vec_id", "vector"
    )
    rows = dealt.unionByName(sent).repartition(groups, "group").sortWithinPartitions("group", "asks")
    found = rows.mapInArrow(lambda batches: _compared(batches, k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

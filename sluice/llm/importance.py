"""Importance resampling: draw the documents that look most like a target collection.

Texts are compared by hashed features: all runs of one to three words.  A
bucket of features is worth the logarithm of how much more often the target
has it than the corpus, and a document's weight is the sum over its features.
Drawing the highest weights after adding Gumbel noise samples documents without
replacement in proportion to the exponential of their weights.

Words are found on the UTF-8 bytes: one table turns capitals into small letters
and everything that is no letter, digit or part of a longer character into a
space.  A run's checksum continues that of the run one word shorter, so each
feature costs one step however long it is.

A null or empty text has no features and weight 0.  Rows are ranked one by
one, so a repeated row takes part as often as it occurs.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.ordering import numbered
from sluice.session import new_run_folder

BUCKETS = 10_000
LONGEST_RUN = 3

# By byte: itself, its small letter, or a space where words end.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(text: bytes, longest: int = LONGEST_RUN) -> tuple[int, list[int]]:
    """Number of words, and the checksum of each run of up to ``longest`` words joined by single spaces."""
    words = text.translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    found = list(runs)
    spaced = [b" " + word for word in words]
    for size in range(1, longest):
        runs = list(map(crc32, spaced[size:], runs))
        found += runs
    return len(words), found


def bucket_counts(texts: DataFrame, column: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``: features of all texts per bucket, counted in each task before the shuffle."""

    def count(batches):
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                if text.is_valid:
                    total.update(map(buckets.__rmod__, features(text.as_py())[1]))
        yield pa.RecordBatch.from_pydict({"bucket": list(total), "n": list(total.values())}, COUNTS)

    counted = texts.select(column).mapInArrow(count, "bucket bigint, n bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


COUNTS = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])


def bucket_gains(target: DataFrame, corpus: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """What a feature of each bucket adds to a weight, in thousandths, from the counts of both collections.

    Every bucket counts once more than it occurs, so that none is worth infinitely much.
    """
    wanted, had = (dict(counts.select("bucket", "n").collect()) for counts in (target, corpus))
    all_wanted, all_had = sum(wanted.values()) + buckets, sum(had.values()) + buckets
    return [
        math.floor(1000 * math.log((wanted.get(b, 0) + 1) * all_had / ((had.get(b, 0) + 1) * all_wanted)))
        for b in range(buckets)
    ]


@lru_cache(maxsize=2)
def _as_array(gains: tuple[int, ...]) -> np.ndarray:
    return np.array(gains)


def weigh(text: Column, gains: list[int]) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight`` of a text under :func:`bucket_gains`."""
    gains = tuple(gains)

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weights(texts: pa.Array) -> pa.Array:
        by_bucket = _as_array(gains)
        rows = []
        for text in texts.cast(pa.binary()):
            n_words, found = features(text.as_py() or b"")
            buckets = np.fromiter(found, np.int64, len(found)) % len(by_bucket)
            rows.append((n_words, len(found), int(by_bucket[buckets].sum())))
        kinds = [pa.array(values, pa.int64()) for values in zip(*rows)] or [pa.array([], pa.int64())] * 3
        return pa.StructArray.from_arrays(kinds, ["n_words", "n_features", "weight"])

    return weights(text)


def gumbel(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that depends on the id and the seed alone, so a rerun draws the same rows."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def rank_documents(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and, if drawn, ``rank`` from 1 on.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred
    with the highest scores are drawn; ties go to the smaller id.  ``docs``
    has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are not read.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    folder = new_run_folder(spark, "weights")
    docs.select("doc_id", weigh(F.col("text"), gains).alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + gumbel(F.col("doc_id"), seed)).alias("score")
    ).write.parquet(folder)
    weighed = spark.read.parquet(folder).withColumn("eligible", F.col("n_words") >= min_words)
    drawn = percent * weighed.where("eligible").count() // 100
    placed = numbered(weighed, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")])
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns; ``options`` as for :func:`rank_documents`."""
    drawn = rank_documents(docs, target, **options).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")

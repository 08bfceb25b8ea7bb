"""Where to split each open shard so that both halves carry the most even traffic.

The best place is at the median of the shard's records by key hash.  It is found
without sorting a shard: records are counted per leading hash digits, the range
that holds the median is kept, and its next digits are counted in turn, until few
hashes are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.hashing import decimal_to_hash_hex, hash_hex_to_decimal, partition_key_hash
from sluice.session import new_run_folder

SHARD = ["stream_name", "shard_id"]
HASH_DIGITS = 32
# Each step looks at this many more digits, so at no more than 16 ** 4 ranges a shard.
DIGITS_A_STEP = 4
# Hashes of a shard that may be sorted together.
FEW_HASHES = 100_000


def key_counts(records: DataFrame, shards: DataFrame) -> DataFrame:
    """Records of each open shard per key hash (``hash``, ``n``); copies of a record count once."""
    bounds = shards.where("closed_ts is null").select(
        *SHARD, decimal_to_hash_hex("hash_key_start").alias("low"), decimal_to_hash_hex("hash_key_end").alias("high")
    )
    distinct = records.groupBy(*SHARD, "seq_no").agg(F.min(partition_key_hash("partition_key")).alias("hash"))
    return distinct.join(bounds, SHARD).where("hash between low and high").groupBy(*SHARD, "hash").agg(F.count("*").alias("n"))


def _ranges(counts: DataFrame, digits: int) -> DataFrame:
    """Counts per leading digits with ``lower``, the records before each range, and the first hash after it."""
    by_hash = Window.partitionBy(*SHARD).orderBy("start")
    ranges = counts.groupBy(*SHARD, "total", "before", "after", F.substring("hash", 1, digits).alias("start")).agg(
        F.sum("n").alias("n"), F.count("*").alias("hashes"), F.min("hash").alias("first")
    )
    return ranges.select(
        *SHARD,
        "total",
        "start",
        "n",
        "hashes",
        "first",
        (F.col("before") + F.sum("n").over(by_hash) - F.col("n")).alias("lower"),
        F.coalesce(F.lead("first").over(by_hash), F.col("after")).alias("next"),
    )


def split_plan(records: DataFrame, shards: DataFrame, few_hashes: int = FEW_HASHES) -> DataFrame:
    """One row per open shard: ``n_records``, ``split_hash`` in decimal, ``n_lower`` and ``n_upper``.

    Of the hashes that leave both halves with records, the one with the smallest
    larger half is taken, the lowest on ties.  A shard with fewer than two
    distinct hashes cannot be split: its last three columns are null.
    """
    spark = records.sparkSession
    folder = new_run_folder(spark, "split-plan")
    key_counts(records, shards).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    totals = keys.groupBy(*SHARD).agg(F.sum("n").alias("total"))
    left = keys.join(totals, SHARD).withColumns({"before": F.lit(0).cast("bigint"), "after": F.lit(None).cast("string")})

    for digits in range(DIGITS_A_STEP, HASH_DIGITS, DIGITS_A_STEP):
        most = left.groupBy(*SHARD).count().agg(F.max("count")).first()[0]
        if most is None or most <= few_hashes:
            break
        median = _ranges(left, digits).where("2 * lower <= total and 2 * (lower + n) > total")
        median = median.select(*SHARD, "start", F.col("lower").alias("before"), F.col("next").alias("after"))
        kept = left.drop("before", "after").withColumn("start", F.substring("hash", 1, digits)).join(median, [*SHARD, "start"])
        kept.drop("start").write.parquet(f"{folder}/digits={digits}")
        left = spark.read.parquet(f"{folder}/digits={digits}")

    last = _ranges(left, HASH_DIGITS)
    here = last.select(*SHARD, "total", "first", "lower")
    # The hash after the last one that is left may be the better place.
    beyond = last.select(*SHARD, "total", F.col("next").alias("first"), (F.col("lower") + F.col("n")).alias("lower"))
    places = here.unionByName(beyond).where("first is not null and lower > 0 and lower < total")
    larger = F.greatest(F.col("lower"), F.col("total") - F.col("lower"))
    best = places.groupBy(*SHARD).agg(F.min(F.struct(larger.alias("larger"), "first", "lower")).alias("best"))

    plan = shards.where("closed_ts is null").select(*SHARD).join(totals, SHARD, "left").join(best, SHARD, "left")
    return plan.select(
        *SHARD,
        F.coalesce("total", F.lit(0)).cast("bigint").alias("n_records"),
        hash_hex_to_decimal("best.first").alias("split_hash"),
        F.col("best.lower").alias("n_lower"),
        (F.col("total") - F.col("best.lower")).alias("n_upper"),
    )

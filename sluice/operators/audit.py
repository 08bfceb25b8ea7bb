"""Reports over the stream, its shard map and its consumers' stored progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.hashing import decimal_to_hash_hex, partition_key_hash
from sluice.sources.shard_store import LATEST, SHARD_END, TRIM_HORIZON

# Largest lease table broadcast to the record scan; leases grow with
# applications x shards, never with records.  Beyond it the join shuffles.
LEASE_BROADCAST_ROWS = 100_000

# Largest shard map broadcast to the record scan; it grows with shards ever
# opened, never with records.  Beyond it the join shuffles.
SHARD_MAP_BROADCAST_ROWS = 100_000


def shard_inventory(shards: DataFrame) -> DataFrame:
    """Per stream: shards listed (open and closed) and those still open."""
    return shards.groupBy("stream_name").agg(
        F.countDistinct("shard_id").alias("n_shards"),
        F.countDistinct(F.when(F.col("closed_ts").isNull(), F.col("shard_id"))).alias("n_open"),
    )


def shard_read_audit(records: DataFrame) -> DataFrame:
    """Per stream and shard: records, distinct sequence numbers, range, null and empty payloads.

    ``records`` carries ``data`` or, when only sizes were kept, ``data_bytes``
    (the payload length, null for a null payload).  Aggregates in two steps:
    first per sequence number (copies collapse map-side, and a hot shard
    spreads over many tasks), then per shard.
    """
    size = F.length("data") if "data" in records.columns else F.col("data_bytes")
    per_seq = records.groupBy("stream_name", "shard_id", "seq_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(size.isNull()).alias("n_null"),
        F.count_if(size == 0).alias("n_empty"),
    )
    return per_seq.groupBy("stream_name", "shard_id").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.count("seq_no").cast("bigint").alias("n_distinct_seq"),
        F.min("seq_no").alias("min_seq"),
        F.max("seq_no").alias("max_seq"),
        F.sum("n_null").cast("bigint").alias("n_null"),
        F.sum("n_empty").cast("bigint").alias("n_empty"),
    )


def lease_floors(leases: DataFrame) -> DataFrame:
    """Leases with what their checkpoint keeps pending.

    ``keeps_all`` for ``TRIM_HORIZON``; ``floor`` for a decimal sequence
    number (later records are pending); neither for ``LATEST``/``SHARD_END``.
    """
    checkpoint = F.trim(F.col("checkpoint"))
    is_number = checkpoint.rlike(r"^[0-9]+$")
    return leases.withColumns(
        {
            "keeps_all": checkpoint == TRIM_HORIZON,
            "keeps_none": checkpoint.isin(LATEST, SHARD_END),
            "floor": F.when(is_number, checkpoint.try_cast("decimal(38,0)")),
        }
    )


def consumer_lag(leases: DataFrame, records: DataFrame, broadcast_rows: int = LEASE_BROADCAST_ROWS) -> DataFrame:
    """Per lease row: records of its stream and shard still pending after its checkpoint.

    Each record is counted once, under the highest checkpoint of its shard that
    it lies beyond, however many applications read the shard.  A lease then
    adds up the counts at and above its own checkpoint.  The checkpoints are
    broadcast to the record scan when the lease table has at most
    ``broadcast_rows`` rows (it grows with consumers and shards, not with
    records).
    """
    shard = ["stream_name", "shard_id"]
    keys = ["app_name", *shard]
    floors = lease_floors(leases)
    active = floors.where(F.col("keeps_all") | F.col("floor").isNotNull()).select(*keys, "keeps_all", "floor")
    small = active.count() <= broadcast_rows
    per_shard = active.groupBy(*shard).agg(F.collect_set("floor").alias("floors"))
    seq_no = F.col("seq_no").cast("decimal(38,0)")
    counted = (
        records.select(*shard, "seq_no")
        .join(F.broadcast(per_shard) if small else per_shard, shard)
        .groupBy(*shard, F.array_max(F.filter("floors", lambda floor: floor < seq_no)).alias("passed"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pending = (
        counted.join(F.broadcast(active) if small else active, shard)
        .where(F.col("keeps_all") | (F.col("passed") >= F.col("floor")))
        .groupBy(*keys)
        .agg(F.sum("n").alias("n_pending"))
    )
    # At most one row per active lease, so it is as small as the lease table.
    result = floors.join(F.broadcast(pending) if small else pending, keys, "left")
    n_pending = (
        F.when(F.col("keeps_none"), F.lit(0))
        .when(F.col("keeps_all") | F.col("floor").isNotNull(), F.coalesce(F.col("n_pending"), F.lit(0)))
        .cast("bigint")
    )
    return result.select(*keys, "checkpoint", n_pending.alias("n_pending"))


def validation_counts(batch: DataFrame, is_valid: str = "is_valid", group: str = "batch_ms") -> DataFrame:
    """Valid and malformed rows per ``group`` (partial counts before the shuffle)."""
    return batch.groupBy(group).agg(
        F.count_if(F.col(is_valid)).cast("bigint").alias("n_valid"),
        F.count_if(~F.col(is_valid)).cast("bigint").alias("n_malformed"),
    )


def record_counts(batch: DataFrame, group: str = "batch_ms") -> DataFrame:
    """Rows per ``group``."""
    return batch.groupBy(group).agg(F.count(F.lit(1)).alias("n"))


def shard_routing_audit(records: DataFrame, shards: DataFrame, broadcast_rows: int = SHARD_MAP_BROADCAST_ROWS) -> DataFrame:
    """Per stream and shard: records, and how many of them the shard map says belong there.

    A record belongs to its shard when the MD5 of its partition key lies in the
    shard's hash-key range (``n_in_range``) and it arrived while the shard was
    open, ``created_ts <= arrival_ts < closed_ts`` (``n_in_time``).
    ``n_misrouted`` counts records failing either test, including records of
    shards missing from the map.  The shard map is joined by broadcast after
    its size is checked, and counts are aggregated map-side, so a hot shard
    or key costs no single task more than its share of the scan.
    """
    bounds = shards.select(
        "stream_name",
        "shard_id",
        decimal_to_hash_hex("hash_key_start").alias("key_low"),
        decimal_to_hash_hex("hash_key_end").alias("key_high"),
        "created_ts",
        "closed_ts",
    )
    if bounds.count() <= broadcast_rows:
        bounds = F.broadcast(bounds)
    key = partition_key_hash("partition_key")
    checked = records.select("stream_name", "shard_id", "arrival_ts", key.alias("key_hash")).join(
        bounds, ["stream_name", "shard_id"], "left"
    )
    in_range = F.coalesce((F.col("key_hash") >= F.col("key_low")) & (F.col("key_hash") <= F.col("key_high")), F.lit(False))
    in_time = F.coalesce(
        (F.col("arrival_ts") >= F.col("created_ts"))
        & (F.col("closed_ts").isNull() | (F.col("arrival_ts") < F.col("closed_ts"))),
        F.lit(False),
    )
    return checked.groupBy("stream_name", "shard_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(in_range).cast("bigint").alias("n_in_range"),
        F.count_if(in_time).cast("bigint").alias("n_in_time"),
        F.count_if(~(in_range & in_time)).cast("bigint").alias("n_misrouted"),
    )


def repeated_payloads(records: DataFrame) -> DataFrame:
    """Per stream: partition keys and payloads stored under several sequence numbers.

    A producer's retry looks like this, and so does a user who sends the same
    record again; the records alone cannot tell them apart.  Exact
    re-deliveries share their ``seq_no`` and do not count; null payloads are
    left out.  Columns: ``n_repeated`` pairs of key
    and payload seen under several sequence numbers, ``n_extra_seq`` the
    sequence numbers beyond the first summed over them, and
    ``max_delay_s`` the longest time between the first and last arrival of one
    such pair, in seconds.

    Payloads are grouped by their MD5 and length rather than by their bytes,
    so the shuffle carries 16-byte keys; grouping by key and payload spreads a
    hot partition key over its many different payloads, and every level
    aggregates map-side first.
    """
    signed = records.where(F.col("data").isNotNull()).select(
        "stream_name",
        "partition_key",
        F.md5("data").alias("payload_md5"),
        F.length("data").alias("payload_bytes"),
        "seq_no",
        "arrival_ts",
    )
    pair = ["stream_name", "partition_key", "payload_md5", "payload_bytes"]
    per_seq = signed.groupBy(*pair, "seq_no").agg(
        F.min("arrival_ts").alias("first_ts"), F.max("arrival_ts").alias("last_ts")
    )
    per_pair = per_seq.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n_seq"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    retried = per_pair.where(F.col("n_seq") > 1)
    delay = F.unix_micros("last_ts") - F.unix_micros("first_ts")
    return retried.groupBy("stream_name").agg(
        F.count(F.lit(1)).alias("n_repeated"),
        F.sum(F.col("n_seq") - 1).cast("bigint").alias("n_extra_seq"),
        (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_s"),
    )

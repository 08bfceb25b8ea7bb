"""Jobs over the ingestion service's tables, each a function of (spark, tables_dir).

``tables_dir`` holds one Parquet dataset per table, named ``<table>.parquet``:
``stream_records`` (record deliveries), ``stream_shards`` (shard map),
``consumer_leases`` (stored consumer progress) and ``landing_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import audit, linked_accounts, salvage, split_plan, user_tables, users
from sluice.session import configure, new_run_folder
from sluice.sinks.csv import read_csv, write_csv_run

RECORD_KEYS = ("stream_name", "shard_id", "seq_no")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _decoded_records(spark: SparkSession, tables_dir: str, keys=RECORD_KEYS) -> DataFrame:
    configure(spark)
    return users.decode_payload(read_table(spark, tables_dir, "stream_records"), keep=list(keys))


def decoded_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its payload as text (null for a null payload, nothing trimmed)."""
    return _decoded_records(spark, tables_dir)


def user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed four-field user records of every payload, with record keys."""
    return users.parse_users(_decoded_records(spark, tables_dir), keep=list(RECORD_KEYS))


def user_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record flagged ``is_valid`` as a user record or not."""
    return users.validate_users(_decoded_records(spark, tables_dir), keep=list(RECORD_KEYS))


def user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid user records rendered as labelled one-line text, with ``seq_no``."""
    return users.format_users(_decoded_records(spark, tables_dir, ("seq_no",)), keep=["seq_no"])


def user_quarantine(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split payloads into a user table and a quarantine, written as two Parquet tables.

    Returns the quarantine as read back: record keys, the payload text and its
    field count.  Valid plus quarantined rows equal the input.
    """
    out_root = out_root or new_run_folder(spark, "user-split")
    valid, quarantine = users.split_users(_decoded_records(spark, tables_dir), keep=list(RECORD_KEYS))
    valid.select("first_name", "last_name", "id", "ip").write.parquet(f"{out_root}/users")
    quarantine.write.parquet(f"{out_root}/quarantine")
    return spark.read.parquet(f"{out_root}/quarantine")


def shard_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards per stream, open and closed, from the shard map."""
    configure(spark)
    return audit.shard_inventory(read_table(spark, tables_dir, "stream_shards"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lease: stored records still pending after its checkpoint."""
    configure(spark)
    return audit.consumer_lag(
        read_table(spark, tables_dir, "consumer_leases"), read_table(spark, tables_dir, "stream_records")
    )


def shard_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and shard: records whose key hash and arrival time agree with the shard map."""
    configure(spark)
    return audit.shard_routing_audit(
        read_table(spark, tables_dir, "stream_records"), read_table(spark, tables_dir, "stream_shards")
    )


def repeated_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream: payloads stored again under new sequence numbers."""
    configure(spark)
    return audit.repeated_payloads(read_table(spark, tables_dir, "stream_records"))


def latest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest record, from the streams and the landed files together."""
    configure(spark)
    return user_tables.current_users(
        read_table(spark, tables_dir, "stream_records"), read_table(spark, tables_dir, "landing_files")
    )


def user_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's history: which name and address held from when until when."""
    configure(spark)
    return user_tables.user_history(read_table(spark, tables_dir, "stream_records"))


def shard_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per open shard: the key hash that halves its records most evenly."""
    configure(spark)
    return split_plan.split_plan(
        read_table(spark, tables_dir, "stream_records"), read_table(spark, tables_dir, "stream_shards")
    )


def salvaged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User records recovered from payloads in other formats."""
    configure(spark)
    return salvage.salvage_users(read_table(spark, tables_dir, "stream_records"))


def account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that belong together by the addresses they used."""
    configure(spark)
    return linked_accounts.linked_accounts(read_table(spark, tables_dir, "stream_records"))


def payload_csv_copy(spark: SparkSession, tables_dir: str, keep_whitespace: bool = False) -> DataFrame:
    """Land every decoded payload as one-column CSV in a run folder; read it back.

    The default trims leading and trailing white space as Spark's CSV writer
    does; ``keep_whitespace=True`` lands values as they are.
    """
    payloads = _decoded_records(spark, tables_dir, ()).where(F.col("value").isNotNull())
    landed = write_csv_run(payloads, new_run_folder(spark, "payload-csv"), keep_whitespace=keep_whitespace)
    return read_csv(spark, landed, keep_whitespace=keep_whitespace)


def payload_csv_copy_lossless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`payload_csv_copy` keeping white space, so values read back as written."""
    return payload_csv_copy(spark, tables_dir, keep_whitespace=True)


# Reference SQL (DuckDB, over the tables registered as views under their names)
# stating what some of the jobs above return; the tests compare the jobs with it.

SHARDS_PER_STREAM = """
SELECT stream_name,
       count(DISTINCT shard_id) AS n_shards,
       count(DISTINCT shard_id) FILTER (WHERE closed_ts IS NULL) AS n_open
FROM stream_shards
GROUP BY stream_name
"""

PENDING_PER_LEASE = """
SELECT l.app_name, l.stream_name, l.shard_id, l.checkpoint,
       CASE
         WHEN trim(l.checkpoint) IN ('LATEST', 'SHARD_END') THEN 0
         WHEN trim(l.checkpoint) = 'TRIM_HORIZON' THEN
           (SELECT count(*) FROM stream_records r
             WHERE r.stream_name = l.stream_name AND r.shard_id = l.shard_id)
         WHEN regexp_full_match(trim(l.checkpoint), '[0-9]+') THEN
           (SELECT count(*) FROM stream_records r
             WHERE r.stream_name = l.stream_name AND r.shard_id = l.shard_id
               AND CAST(r.seq_no AS DECIMAL(38, 0)) > TRY_CAST(trim(l.checkpoint) AS DECIMAL(38, 0)))
       END AS n_pending
FROM consumer_leases l
"""

# Commas are single bytes in UTF-8 and never part of another character, so the
# field count can be taken on the raw bytes (rendered as text with escapes).
VALIDITY_PER_RECORD = """
SELECT stream_name, shard_id, seq_no,
       coalesce(len(string_split(rtrim(CAST(data AS VARCHAR), ','), ',')) = 4, false) AS is_valid
FROM stream_records
"""

ROUTING_PER_SHARD = """
WITH bounds AS (
  SELECT stream_name, shard_id,
         lower(lpad(hex(CAST(hash_key_start AS UHUGEINT)), 32, '0')) AS key_low,
         lower(lpad(hex(CAST(hash_key_end AS UHUGEINT)), 32, '0')) AS key_high,
         created_ts, closed_ts
  FROM stream_shards),
checked AS (
  SELECT r.stream_name, r.shard_id,
         coalesce(md5(r.partition_key) BETWEEN b.key_low AND b.key_high, false) AS in_range,
         coalesce(r.arrival_ts >= b.created_ts AND (b.closed_ts IS NULL OR r.arrival_ts < b.closed_ts), false) AS in_time
  FROM stream_records r
  LEFT JOIN bounds b ON r.stream_name = b.stream_name AND r.shard_id = b.shard_id)
SELECT stream_name, shard_id, count(*) AS n_records,
       count(*) FILTER (WHERE in_range) AS n_in_range,
       count(*) FILTER (WHERE in_time) AS n_in_time,
       count(*) FILTER (WHERE NOT (in_range AND in_time)) AS n_misrouted
FROM checked
GROUP BY stream_name, shard_id
"""

REPEATS_PER_STREAM = """
WITH per_pair AS (
  SELECT stream_name, partition_key, md5(data) AS payload_md5, octet_length(data) AS payload_bytes,
         count(DISTINCT seq_no) AS n_seq, min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts
  FROM stream_records
  WHERE data IS NOT NULL
  GROUP BY stream_name, partition_key, md5(data), octet_length(data))
SELECT stream_name,
       count(*) AS n_repeated,
       sum(n_seq - 1) AS n_extra_seq,
       max(epoch_us(last_ts) - epoch_us(first_ts)) / 1000000.0 AS max_delay_s
FROM per_pair
WHERE n_seq > 1
GROUP BY stream_name
"""

SPLIT_PER_SHARD = """
WITH open_shards AS (
  SELECT stream_name, shard_id,
         lower(lpad(hex(CAST(hash_key_start AS UHUGEINT)), 32, '0')) AS key_low,
         lower(lpad(hex(CAST(hash_key_end AS UHUGEINT)), 32, '0')) AS key_high
  FROM stream_shards WHERE closed_ts IS NULL),
keys AS (
  SELECT stream_name, shard_id, min(md5(partition_key)) AS hash
  FROM stream_records GROUP BY stream_name, shard_id, seq_no),
counts AS (
  SELECT k.stream_name, k.shard_id, k.hash, count(*) AS n
  FROM keys k JOIN open_shards o ON k.stream_name = o.stream_name AND k.shard_id = o.shard_id
  WHERE k.hash BETWEEN o.key_low AND o.key_high
  GROUP BY ALL),
places AS (
  SELECT *, sum(n) OVER shard AS total, sum(n) OVER (shard ORDER BY hash) - n AS below
  FROM counts WINDOW shard AS (PARTITION BY stream_name, shard_id)),
best AS (
  SELECT * FROM places WHERE below > 0
  QUALIFY row_number() OVER (PARTITION BY stream_name, shard_id ORDER BY greatest(below, total - below), hash) = 1)
SELECT o.stream_name, o.shard_id,
       CAST(coalesce((SELECT sum(n) FROM counts c WHERE c.stream_name = o.stream_name AND c.shard_id = o.shard_id), 0) AS BIGINT) AS n_records,
       CAST(CAST('0x' || b.hash AS UHUGEINT) AS VARCHAR) AS split_hash,
       CAST(b.below AS BIGINT) AS n_lower, CAST(b.total - b.below AS BIGINT) AS n_upper
FROM open_shards o LEFT JOIN best b ON o.stream_name = b.stream_name AND o.shard_id = b.shard_id
"""

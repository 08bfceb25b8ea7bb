"""Shard inventory, read audit and consumer lag; table jobs against their reference SQL."""

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from sluice.operators import audit
from sluice.plans import tables

T0 = datetime(2025, 11, 3, tzinfo=timezone.utc)


def test_shard_inventory(spark):
    shards = spark.createDataFrame(
        [("s", "a", None), ("s", "b", T0), ("s", "c", None), ("S", "a", None)],
        "stream_name string, shard_id string, closed_ts timestamp",
    )
    got = sorted(tuple(r) for r in audit.shard_inventory(shards).collect())
    assert got == [("S", 1, 1), ("s", 3, 2)]


def test_read_audit_counts_copies_nulls_and_empties(spark):
    recs = spark.createDataFrame(
        [("s", "a", 1, b"x"), ("s", "a", 1, b"x"), ("s", "a", 4, None), ("s", "a", 2, b""), ("t", "a", 7, b"y")],
        "stream_name string, shard_id string, seq_no bigint, data binary",
    )
    got = sorted(tuple(r) for r in audit.shard_read_audit(recs).collect())
    assert got == [("s", "a", 4, 3, 1, 4, 1, 1), ("t", "a", 1, 1, 7, 7, 0, 0)]


def test_consumer_lag_by_checkpoint_kind(spark):
    recs = spark.createDataFrame(
        [("s", "a", seq) for seq in (1, 2, 3, 3)] + [("s", "b", 1)],
        "stream_name string, shard_id string, seq_no bigint",
    )
    leases = spark.createDataFrame(
        [
            ("app", "s", "a", "1"),
            ("App ", "s", "a", "TRIM_HORIZON"),
            ("app", "s", "b", "LATEST"),
            ("app", "s", "z", "TRIM_HORIZON"),
            ("other", "s", "a", "SHARD_END"),
            ("late", "s", "a", "2"),
            ("done", "s", "a", "3"),
            ("app", "gone", "a", "0"),
        ],
        "app_name string, stream_name string, shard_id string, checkpoint string",
    )
    got = sorted(tuple(r) for r in audit.consumer_lag(leases, recs).collect())
    assert got == sorted(
        [
            ("app", "s", "a", "1", 3),
            ("App ", "s", "a", "TRIM_HORIZON", 4),
            ("app", "s", "b", "LATEST", 0),
            ("app", "s", "z", "TRIM_HORIZON", 0),
            ("other", "s", "a", "SHARD_END", 0),
            ("late", "s", "a", "2", 2),
            ("done", "s", "a", "3", 0),
            ("app", "gone", "a", "0", 0),
        ]
    )
    shuffled = sorted(tuple(r) for r in audit.consumer_lag(leases, recs, broadcast_rows=0).collect())
    assert shuffled == got


def test_consumer_lag_scan_is_joined_by_broadcast(spark):
    recs = spark.createDataFrame([("s", "a", 1)], "stream_name string, shard_id string, seq_no bigint")
    leases = spark.createDataFrame([("app", "s", "a", "0")], "app_name string, stream_name string, shard_id string, checkpoint string")
    plan = audit.consumer_lag(leases, recs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_shard_routing_audit_against_brute_force(spark):
    import hashlib

    half = 2**127
    shards = spark.createDataFrame(
        [
            ("s", "low", "0", str(half - 1), T0, None),
            ("s", "high", str(half), str(2**128 - 1), T0, datetime(2025, 11, 5, tzinfo=timezone.utc)),
        ],
        "stream_name string, shard_id string, hash_key_start string, hash_key_end string,"
        " created_ts timestamp, closed_ts timestamp",
    )
    # Partition keys and hash ranges made up for the test.
    keys = [f"user-{i}" for i in range(40)] + ["user-1 "]
    arrivals = [T0, datetime(2025, 11, 6, tzinfo=timezone.utc)]
    rows = [
        ("s", shard, key, when)
        for key in keys
        for when in arrivals
        for shard in ("low", "high", "gone")
    ]
    recs = spark.createDataFrame(rows, "stream_name string, shard_id string, partition_key string, arrival_ts timestamp")
    got = {(r.shard_id): tuple(r)[2:] for r in audit.shard_routing_audit(recs, shards).collect()}

    def owner(key, when):
        value = int(hashlib.md5(key.encode("utf-8")).hexdigest(), 16)
        shard = "low" if value < half else "high"
        return shard, shard == "low" or when < datetime(2025, 11, 5, tzinfo=timezone.utc)

    for shard in ("low", "high", "gone"):
        mine = [(k, w) for _, s, k, w in rows if s == shard]
        in_range = sum(1 for k, w in mine if owner(k, w)[0] == shard)
        in_time = sum(1 for k, w in mine if shard != "gone" and (shard == "low" or w < datetime(2025, 11, 5, tzinfo=timezone.utc)))
        routed = sum(1 for k, w in mine if owner(k, w) == (shard, True))
        assert got[shard] == (len(mine), in_range, in_time, len(mine) - routed)


def test_repeated_payloads(spark):
    t1 = datetime(2025, 11, 3, 0, 0, 30, tzinfo=timezone.utc)
    t2 = datetime(2025, 11, 3, 2, 0, 0, tzinfo=timezone.utc)
    # Keys and payloads made up for the test.
    rows = [
        ("s", "a", 1, "k1", T0, b"p"),
        ("s", "a", 1, "k1", T0, b"p"),
        ("s", "a", 2, "k1", t1, b"p"),
        ("s", "a", 3, "k1", t2, b"p"),
        ("s", "a", 4, "k2", t1, b"p"),
        ("s", "b", 5, "k1", t2, b"q"),
        ("s", "b", 6, "k3", T0, None),
        ("s", "b", 7, "k3", t2, None),
        ("t", "a", 1, "k1", T0, b"p"),
    ]
    recs = spark.createDataFrame(
        rows, "stream_name string, shard_id string, seq_no bigint, partition_key string, arrival_ts timestamp, data binary"
    )
    got = sorted(tuple(r) for r in audit.repeated_payloads(recs).collect())
    assert got == [("s", 1, 2, 7200.0)]


def _duckdb(tables_dir):
    con = duckdb.connect()
    for name in ("stream_records", "stream_shards", "consumer_leases"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize(
    "job, sql",
    [
        (tables.shard_inventory, tables.SHARDS_PER_STREAM),
        (tables.consumer_lag, tables.PENDING_PER_LEASE),
        (tables.user_validity, tables.VALIDITY_PER_RECORD),
        (tables.shard_routing, tables.ROUTING_PER_SHARD),
        (tables.repeated_payload_report, tables.REPEATS_PER_STREAM),
    ],
)
def test_table_jobs_match_reference_sql(spark, tables_dir, job, sql):
    got = Counter(tuple(r) for r in job(spark, tables_dir).collect())
    want = Counter(tuple(r) for r in _duckdb(tables_dir).execute(sql).fetchall())
    assert got == want


def test_payload_scan_prunes_columns(spark, tables_dir):
    plan = tables.user_validity(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq_no:bigint,stream_name:string,shard_id:string,data:binary>" in plan
    assert "Exchange" not in plan

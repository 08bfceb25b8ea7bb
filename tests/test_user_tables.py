"""Latest users, user histories and shard splits against plain restatements of their rules."""

import hashlib
import random
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from sluice.operators import split_plan
from sluice.operators.linked_accounts import linked_accounts, nearer_groups, shared_addresses
from sluice.plans import tables
from sluice.sources.shard_store import RECORD_SCHEMA

T0 = datetime(2025, 11, 3, tzinfo=timezone.utc)
FILES = "file_id bigint, modified_ts timestamp, content binary"
SHARDS = "stream_name string, shard_id string, hash_key_start string, hash_key_end string, closed_ts timestamp"


def record(seq, minutes, text, key="k", shard="a"):
    return ("s", shard, seq, key, T0 + timedelta(minutes=minutes), None if text is None else text.encode())


@pytest.mark.parametrize("few_hashes", [1, 5, 10**6])
def test_split_halves_the_records_of_a_shard(spark, few_hashes):
    """Shards with many keys, one dominant key, a single key and no records."""
    top = str(2**128 - 1)
    keys = {"many": [f"k{i}" for i in range(200)], "hot": ["hot"] * 50 + ["x", "y"], "single": ["k"] * 5, "none": []}
    records = [record(i, 0, "x", key, shard) for shard, own in keys.items() for i, key in enumerate(own)]
    shards = [("s", shard, "0", top, None) for shard in keys] + [("s", "closed", "0", top, T0)]
    plan = split_plan.split_plan(
        spark.createDataFrame(records + records[:20], RECORD_SCHEMA), spark.createDataFrame(shards, SHARDS), few_hashes
    )
    expected = {}
    for shard, own in keys.items():
        hashes = sorted(int(hashlib.md5(key.encode()).hexdigest(), 16) for key in own)
        places = [(max(i, len(hashes) - i), h, i) for i, h in enumerate(hashes) if i and hashes[i - 1] < h]
        _, split, below = min(places, default=(None, None, None))
        expected[shard] = (len(own), split and str(split), below, below and len(own) - below)
    assert {r.shard_id: tuple(r)[2:] for r in plan.collect()} == expected


def test_split_plan_equals_its_sql(spark, tables_dir):
    connection = duckdb.connect()
    for name in ("stream_records", "stream_shards"):
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    expected = sorted(connection.execute(tables.SPLIT_PER_SHARD).fetchall())
    assert sorted(map(tuple, tables.shard_splits(spark, tables_dir).collect())) == expected


def test_accounts_are_linked_through_chains_of_addresses(spark):
    chain = [(f"u{i:02}", f"10.0.0.{i + step}") for i in range(40) for step in (0, 1)]
    busy = [(f"v{i}", "10.9.9.9") for i in range(11)]
    others = [("x1", "2001:db8::1"), ("x2", "2001:DB8:0::0:1"), ("y1", "10.0.0.01"), ("y2", "10.0.0.01"), ("z", "10.1.1.1")]
    rows = [record(i, i, f"A,B,{user},{ip}") for i, (user, ip) in enumerate(chain + busy + others)]
    found = {r.id: (r.group_id, r.n_accounts) for r in linked_accounts(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert found == {**{f"u{i:02}": ("u00", 40) for i in range(40)}, "x1": ("x1", 2), "x2": ("x1", 2)}


def test_linking_accounts_sends_no_table_to_every_task(spark):
    records = spark.createDataFrame([record(i, i, f"A,B,u{i},10.0.0.1") for i in range(3)], RECORD_SCHEMA)
    uses = spark.createDataFrame([("a", "10.0.0.1"), ("b", "10.0.0.1")], "id string, address string")
    groups = uses.select("id", F.col("id").alias("group_id"))
    for found in (shared_addresses(records), nearer_groups(uses, groups), linked_accounts(records)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan


SALVAGED = {
    '{"firstName": "A", "lastName": "B", "id": "1", "ip": ""}': ("json", "A", "B", "1", ""),
    '{"firstName": "A", "lastName": "B", "id": 1, "ip": ""}': None,
    "﻿A\tB\t1\t": ("tab", "A", "B", "1", ""),
    "A;B;1;x": ("semicolon", "A", "B", "1", "x"),
    "A;B;1": None,
    '"Lee, Ann",B,1,x': ("comma", "Lee, Ann", "B", "1", "x"),
    ' "A" ,B,1,x,more': ("comma", "A", "B", "1", "x"),
    'A "quoted" name,B,1,x': None,
    '"A,B,1,x': None,
    "A,B,1,,": ("comma", "A", "B", "1", ""),
    "A,B,,x,y": None,
    "A,B,1,x": None,
    "": None,
    None: None,
    "," * 20_000: None,
}

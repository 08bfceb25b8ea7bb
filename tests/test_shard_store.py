"""The shard store source: discovery, start positions, re-deliveries, restarts."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sluice.plans import jobs
from sluice.sources import shard_store
from sluice.sources.shard_store import Position
from sluice.streaming.landing import read_landed

SCHEMA = shard_store.RECORD_SCHEMA
T0 = datetime(2025, 11, 3, tzinfo=timezone.utc)


def records(spark, rows):
    """Rows of (stream, shard, seq, payload); keys and times are made up for the test."""
    return spark.createDataFrame(
        [(st, sh, seq, "k", T0, None if p is None else p.encode("utf-8")) for st, sh, seq, p in rows], SCHEMA
    )


def drain(df, out, check):
    query = df.writeStream.format("parquet").option("checkpointLocation", check).trigger(availableNow=True).start(out)
    query.awaitTermination(300)
    assert query.exception() is None
    return query


def collected(spark, out, cols=("shard_id", "seq_no")):
    if not os.path.exists(out):
        return []
    return sorted(tuple(r) for r in spark.read.parquet(out).select(*cols).collect())


def test_reads_every_shard_with_copies_and_nulls(spark, workdir):
    store = f"{workdir}/store"
    batch = [("s", "a", 1, "x"), ("s", "a", 1, "x"), ("s", "b", 5, None), ("s", "b", 2, ""), ("t", "a", 9, "other")]
    shard_store.append_delivery(records(spark, batch), store)
    df = jobs.shard_stream(spark, store, "s", "earliest", start_file=f"{workdir}/p/start.json")
    drain(df, f"{workdir}/out", f"{workdir}/p")
    assert collected(spark, f"{workdir}/out") == [("a", 1), ("a", 1), ("b", 2), ("b", 5)]
    assert shard_store.list_shards(store, "s") == ["a", "b"]
    batch_read = jobs.read_shards(spark, store, "t").select("seq_no").collect()
    assert [r.seq_no for r in batch_read] == [9]


def test_latest_skips_backlog_and_keeps_its_start_after_restart(spark, workdir):
    store, check, out = f"{workdir}/store", f"{workdir}/p", f"{workdir}/out"
    shard_store.append_delivery(records(spark, [("s", "a", 1, "old")]), store)
    start_file = f"{check}/start.json"
    df = jobs.shard_stream(spark, store, "s", "latest", start_file=start_file)
    drain(df, out, check)
    assert collected(spark, out) == []
    shard_store.append_delivery(records(spark, [("s", "a", 2, "new"), ("s", "c", 1, "new shard")]), store)
    df = jobs.shard_stream(spark, store, "s", "latest", start_file=start_file)
    drain(df, out, check)
    assert collected(spark, out) == [("a", 2), ("c", 1)]
    with open(start_file) as handle:
        assert json.load(handle)["default_after"] == 0


def test_new_shard_is_read_from_its_beginning_on_restart(spark, workdir):
    store, check, out = f"{workdir}/store", f"{workdir}/p", f"{workdir}/out"
    shard_store.append_delivery(records(spark, [("s", "parent", 1, "p")]), store)
    drain(jobs.shard_stream(spark, store, "s", "earliest", start_file=f"{check}/s.json"), out, check)
    shard_store.append_delivery(records(spark, [("s", "child-1", 7, "c"), ("s", "child-2", 3, "c")]), store)
    drain(jobs.shard_stream(spark, store, "s", "earliest", start_file=f"{check}/s.json"), out, check)
    assert collected(spark, out) == [("child-1", 7), ("child-2", 3), ("parent", 1)]


def test_stored_positions(spark, workdir):
    store, check, out = f"{workdir}/store", f"{workdir}/p", f"{workdir}/out"
    rows = [("s", sh, seq, "v") for sh in ("a", "b", "c", "d", "e") for seq in (1, 2, 3)]
    shard_store.append_delivery(records(spark, rows), store)
    stored = {"a": "2", "b": "TRIM_HORIZON", "c": "LATEST", "d": "SHARD_END"}
    df = jobs.shard_stream(spark, store, "s", "latest", start_file=f"{check}/s.json", stored_positions=stored)
    drain(df, out, check)
    assert collected(spark, out) == [("a", 3), ("b", 1), ("b", 2), ("b", 3)]


def test_records_are_seen_only_once_their_index_is_there(spark, workdir):
    store = f"{workdir}/store"
    shard_store.append_delivery(records(spark, [("s", "a", 1, "x")]), store)
    rows = records(spark, [("s", "a", 2, "x")])
    rows.write.partitionBy("stream_name", "shard_id").parquet(f"{store}/data-later")
    assert jobs.read_shards(spark, store, "s").count() == 1
    assert shard_store.commit_delivery(spark, store, "data-later") == 1
    assert jobs.read_shards(spark, store, "s").count() == 2


def test_number_of_a_delivery_is_given_once(spark, workdir, monkeypatch):
    """A producer that takes a number after another one looked it up does not replace its delivery."""
    store = f"{workdir}/store"
    shard_store.append_delivery(records(spark, [("s", "a", 1, "x")]), store)
    monkeypatch.setattr(shard_store, "last_delivery", lambda root, known=-1: -1)
    assert shard_store.append_delivery(records(spark, [("s", "a", 2, "x")]), store) == 1


def test_newest_number_is_found_without_a_listing(workdir):
    for count in range(12):
        assert shard_store.last_numbered(workdir, "n") == count - 1
        assert shard_store.last_numbered(workdir, "n", known=count // 2 - 1) == count - 1
        assert shard_store.create_file(f"{workdir}/n={count}.json", "{}")
        assert not shard_store.create_file(f"{workdir}/n={count}.json", "[]")


def test_resume_skips_files_below_the_stored_position(spark, workdir):
    store = f"{workdir}/store"
    for seq in (1, 2, 3):
        shard_store.append_delivery(records(spark, [("s", "a", seq, "x")]), store)
    spec = shard_store.resolve_start({"startingSequenceNumbers": '{"a": "2"}'}, -1)
    slices = shard_store.plan_slices(store, "s", spec, Position(-1), Position(2), 1 << 30)
    assert [len(part.files) for part in slices] == [1]


class Cut(Exception):
    """Stands for a crash, made up for the test."""


@pytest.mark.parametrize("crash_at", [None, 0, 2])
def test_backlog_lands_in_several_bounded_batches(spark, workdir, crash_at):
    store, root, progress = f"{workdir}/store", f"{workdir}/out", f"{workdir}/progress"
    for first in (0, 100):
        rows = [("s", f"shard-{i % 3}", first + i, f"value {first + i}") for i in range(60)]
        shard_store.append_delivery(records(spark, rows), store)
    largest = max(f.size for n in (0, 1) for f in shard_store.delivery_files(store, n, "s"))
    started = []

    def start(**options):
        started.append(options["upTo"])
        query = jobs.stream_to_csv(spark, store, "s", root, "backfill", progress, "earliest", **options)
        if len(started) - 1 == crash_at:
            # The run ends, but the loop never hears of it.
            query.awaitTermination()
            raise Cut
        return query

    def drain():
        return jobs.drain_in_batches(start, store, "s", "backfill", progress, max_batch_bytes=2 * largest)

    if crash_at is not None:
        with pytest.raises(Cut):
            drain()
    batches = drain()
    landed = read_landed(spark, root)
    assert batches > 1 and landed.select("batch_ms").distinct().count() == batches
    assert sorted(r.value for r in landed.collect()) == sorted(f"value {f + i}" for f in (0, 100) for i in range(60))
    drain()
    assert read_landed(spark, root).count() == 120


def test_one_task_per_shard_and_hot_shards_split(spark, workdir):
    store = f"{workdir}/store"
    rows = [("s", "hot", i, "x" * 50) for i in range(400)] + [("s", "cold", 1, "y")]
    shard_store.append_delivery(records(spark, rows).repartition(4), store)
    spec = shard_store.resolve_start({"startingPosition": "earliest"}, 0)
    whole = shard_store.plan_slices(store, "s", spec, Position(-1), Position(0), max_bytes=1 << 30)
    assert sorted(s.shard for s in whole) == ["cold", "hot"]
    largest = max(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(store) for f in fs if f.endswith(".parquet"))
    split = shard_store.plan_slices(store, "s", spec, Position(-1), Position(0), max_bytes=largest)
    assert sum(1 for s in split if s.shard == "hot") == 4
    df = jobs.read_shards(spark, store, "s", maxBytesPerPartition=largest)
    assert df.count() == 401
    assert df.where(F.col("shard_id") == "hot").select("seq_no").distinct().count() == 400


def test_large_file_is_shared_out_by_row_groups(spark, workdir):
    store = f"{workdir}/store"
    rows = [("s", "hot", i, f"payload-{i:05d}-" + "x" * 200) for i in range(3000)]
    frame = records(spark, rows).coalesce(1)
    frame.write.option("parquet.block.size", 64 * 1024).partitionBy("stream_name", "shard_id").parquet(f"{store}/large")
    shard_store.commit_delivery(spark, store, "large")
    spec = shard_store.resolve_start({"startingPosition": "earliest"}, 0)
    slices = shard_store.plan_slices(store, "s", spec, Position(-1), Position(0), max_bytes=64 * 1024)
    assert len(slices) > 1
    df = jobs.read_shards(spark, store, "s", maxBytesPerPartition=64 * 1024)
    got = sorted(r.seq_no for r in df.select("seq_no").collect())
    assert got == list(range(3000))
    floor = jobs.read_shards(spark, store, "s", maxBytesPerPartition=64 * 1024, startingSequenceNumbers='{"hot": "2990"}')
    assert sorted(r.seq_no for r in floor.select("seq_no").collect()) == list(range(2991, 3000))


def test_failed_append_holds_nothing_back(spark, workdir):
    store = f"{workdir}/store"
    failing = records(spark, [("s", "a", 1, "x")]).withColumn("seq_no", F.expr("bigint(raise_error('made to fail'))"))
    with pytest.raises(Exception, match="made to fail"):
        shard_store.append_delivery(failing, store)
    assert shard_store.append_delivery(records(spark, [("s", "a", 2, "y")]), store) == 0
    assert [r.seq_no for r in jobs.read_shards(spark, store, "s").collect()] == [2]


def test_hadoop_names_of_s3_are_understood(monkeypatch):
    from pyarrow import fs

    seen = []
    monkeypatch.setattr(fs, "FileSystem", type("Asked", (), {"from_uri": staticmethod(seen.append)}))
    shard_store._filesystem("s3a://bucket/streams?region=eu-west-1")
    assert seen == ["s3://bucket/streams?region=eu-west-1"]


def test_region_and_endpoint_reach_the_service():
    options = {"path": "s3a://bucket/streams", "streamName": "s", "regionName": "eu-west-1", "endpointUrl": "http://store:9000"}
    root, _, _ = shard_store._common_options(options)
    assert root == "s3a://bucket/streams?region=eu-west-1&endpoint_override=http%3A%2F%2Fstore%3A9000"
    assert shard_store._common_options(options | {"path": "/data/streams"})[0] == "/data/streams"

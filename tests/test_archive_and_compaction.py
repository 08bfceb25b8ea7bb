"""The record archive and the compacted table under repeats, crashes and restarts."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest

from sluice.plans import jobs
from sluice.sources import shard_store
from sluice.streaming import compaction
from sluice.streaming.archive import ArchiveWriter, erase_users, read_archive, requested_ids
from sluice.streaming.landing import land_csv_batches, read_landed
from sluice.streaming.reconciliation import land_missing, landing_differences

DAY = 86_400_000


def record(shard, seq, day, data=b"x", stream="s"):
    return (stream, shard, seq, " Key ", datetime(2025, 11, day, 23, 30, tzinfo=timezone.utc), data)


def table(spark, rows):
    return spark.createDataFrame(rows, shard_store.RECORD_SCHEMA)


def archived(spark, root):
    return sorted((r.stream_name, r.shard_id, r.seq_no, r.arrival_date, r.data) for r in read_archive(spark, root).collect())


def test_archive_keeps_each_record_once_across_runs(spark, workdir):
    store, root, progress = f"{workdir}/store", f"{workdir}/archive", f"{workdir}/progress"
    first = [record("a", 1, 3), record("a", 1, 3), record("a", 2, 3, None), record("b", 1, 4, b"")]
    later = [*first, record("a", 3, 3, b"\xff"), record("a", 1, 5, stream="a b/c%")]
    for rows in (first, later, later):
        shard_store.append_delivery(table(spark, rows), store)
        query = jobs.archive_stream(spark, store, ["s", "a b/c%"], root, "app", progress, trigger={"availableNow": True})
        query.awaitTermination()
    assert archived(spark, root) == [
        ("a b/c%", "a", 1, date(2025, 11, 5), b"x"),
        ("s", "a", 1, date(2025, 11, 3), b"x"),
        ("s", "a", 2, date(2025, 11, 3), None),
        ("s", "a", 3, date(2025, 11, 3), b"\xff"),
        ("s", "b", 1, date(2025, 11, 4), b""),
    ]


def test_archive_adds_the_rest_of_a_batch_that_was_written_in_part(spark, workdir):
    """The batch runs again in full after a crash that kept some of its files."""
    root = f"{workdir}/archive"
    rows = [record("a", seq, 3 + seq % 2) for seq in range(20)]
    ArchiveWriter(root)(table(spark, rows[:7]), 0)
    ArchiveWriter(root)(table(spark, rows), 0)
    ArchiveWriter(root)(table(spark, []), 1)
    assert [row[2] for row in archived(spark, root)] == list(range(20))


def land(spark, root, stamp, values):
    """A complete batch folder as the landing job writes it."""
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    rows.write.option("quoteAll", "true").csv(f"{root}/{stamp}")


def compacted(spark, where):
    return Counter((r.stream_name, r.day, r.value) for r in compaction.read_compacted(spark, where).collect())


def test_each_batch_folder_is_merged_once(spark, workdir):
    roots, where = {"s": f"{workdir}/s", "t": f"{workdir}/t"}, f"{workdir}/table"
    assert compaction.compact_batches(spark, roots, where) == []
    assert compacted(spark, where) == {}
    land(spark, roots["s"], 0, ["one", "one", ""])
    land(spark, roots["s"], DAY - 1, ["two"])
    land(spark, roots["t"], DAY, ["one"])
    assert len(compaction.compact_batches(spark, roots, where)) == 3
    land(spark, roots["s"], DAY, ["three"])
    assert compaction.compact_batches(spark, roots, where) == [f"{roots['s']}/{DAY}"]
    assert compaction.compact_batches(spark, roots, where) == []
    first, second = date(1970, 1, 1), date(1970, 1, 2)
    assert compacted(spark, where) == {
        ("s", first, "one"): 2,
        ("s", first, None): 1,
        ("s", first, "two"): 1,
        ("s", second, "three"): 1,
        ("t", second, "one"): 1,
    }


def test_a_run_that_fails_before_it_publishes_has_no_effect(spark, workdir, monkeypatch):
    roots, where = {"s": f"{workdir}/s"}, f"{workdir}/table"
    land(spark, roots["s"], 0, ["one"])
    compaction.compact_batches(spark, roots, where)
    land(spark, roots["s"], DAY, ["two"])
    before = compacted(spark, where)
    with monkeypatch.context() as patched:
        # Another run publishes first.
        patched.setattr(compaction, "create_file", lambda path, text: False)
        with pytest.raises(RuntimeError, match="another run"):
            compaction.compact_batches(spark, roots, where)
    assert compacted(spark, where) == before
    compaction.compact_batches(spark, roots, where)
    assert sum(compacted(spark, where).values()) == 2


@pytest.mark.parametrize("layout", ["partitioned", "flat"])
def test_a_root_belongs_to_one_application(spark, workdir, layout):
    """Two applications that stamp a batch with the same millisecond would replace each other's folder."""
    root = f"{workdir}/out"

    def start(app):
        lines = spark.readStream.text(f"{workdir}/in")
        return land_csv_batches(lines, root, f"{workdir}/{app}", {"availableNow": True}, layout)

    spark.createDataFrame([("x",)], "value string").write.text(f"{workdir}/in")
    for _ in range(2):
        start("first").awaitTermination()
    with pytest.raises(ValueError, match="another application|belongs to the application"):
        start("second")


def test_erased_users_are_gone_and_others_keep_their_bytes(spark, workdir):
    payloads = {1: b"A,B,17,x", 2: b"{id:17}", 3: b"A,B,170,x", 4: b"1.17", 5: b"a17", 6: b"\xff17\xff", 7: None, 8: b""}
    rows = [record("a", seq, 3, data) for seq, data in payloads.items()]
    rows.append(("s", "a", 9, " 17\t", rows[0][4], b"key"))
    ids = requested_ids(table(spark, [record("a", 1, 3, b"A,B, 17 ,x"), record("a", 2, 3, b"A,B,no number,x")]))
    for source, target in ((table(spark, rows * 2), "once"), (None, "twice")):
        archive = read_archive(spark, f"{workdir}/once") if source is None else source
        erase_users(archive, ids, f"{workdir}/{target}")
        kept = {r.seq_no: r.data for r in read_archive(spark, f"{workdir}/{target}").collect()}
        assert kept == {seq: payloads[seq] for seq in (3, 4, 5, 7, 8)}


def test_lost_texts_are_found_and_landed_again(spark, workdir):
    values = [b" a ", b"a", b"b\r\nc", b"", None, b"twice"]
    records = table(spark, [record("a", seq, 3, data) for seq, data in enumerate(values)] * 2)
    root = f"{workdir}/s"
    land(spark, root, 0, ["a", "twice", "twice"])

    def differences():
        landed = read_landed(spark, root, "flat").selectExpr("'s' as stream_name", "value")
        return landing_differences(records, landed)

    found = differences()
    assert {(r.value, r.n_records, r.n_landed) for r in found.collect()} == {
        ("a", 2, 1), ("b\nc", 1, 0), ("", 1, 0), ("twice", 1, 2)
    }
    land_missing(found, "s", root, run_ms=5)
    assert [(r.value, r.n_landed) for r in differences().collect()] == [("twice", 2)]

"""Landing micro-batches as CSV: stamped folders, empty batches, restarts, replays."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from sluice.plans import jobs
from sluice.session import configure
from sluice.sources import shard_store
from sluice.streaming.landing import land_csv_batches, number_batches, read_landed

T0 = datetime(2025, 11, 3, tzinfo=timezone.utc)


def deliver(spark, store, payloads):
    rows = [("s", "a", i, "k", T0, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    shard_store.append_delivery(spark.createDataFrame(rows, shard_store.RECORD_SCHEMA), store)


def stamped_folders(root):
    return sorted(name for name in os.listdir(root) if not name.startswith(("_", "."))) if os.path.isdir(root) else []


def run(spark, store, root, progress, layout="partitioned", after_write=None, app="app"):
    configure(spark)
    query = jobs.stream_to_csv(
        spark, store, "s", root, app, progress, "earliest",
        trigger={"availableNow": True}, layout=layout, after_write=after_write,
    )
    try:
        query.awaitTermination(300)
    except StreamingQueryException:
        pass
    return query


@pytest.mark.parametrize("layout", ["partitioned", "flat"])
def test_batches_land_in_own_folders_and_empty_ones_land_nothing(spark, workdir, layout):
    store, root, progress = f"{workdir}/store", f"{workdir}/out", f"{workdir}/progress"
    deliver(spark, store, ["a,b,c,d", "  padded  "])
    assert run(spark, store, root, progress, layout).exception() is None
    deliver(spark, store, [None])
    assert run(spark, store, root, progress, layout).exception() is None
    deliver(spark, store, ["later"])
    assert run(spark, store, root, progress, layout).exception() is None
    folders = stamped_folders(root)
    assert len(folders) == 2
    if layout == "flat":
        assert all(name.isdigit() for name in folders)
    else:
        assert all(name.startswith("batch_ms=") for name in folders)
    landed = number_batches(read_landed(spark, root, layout))
    assert sorted(tuple(r) for r in landed.select("batch_no", "value").collect()) == [
        (0, "a,b,c,d"),
        (0, "padded"),
        (1, "later"),
    ]


def test_restart_with_nothing_new_lands_nothing(spark, workdir):
    store, root, progress = f"{workdir}/store", f"{workdir}/out", f"{workdir}/progress"
    deliver(spark, store, ["x"])
    run(spark, store, root, progress)
    run(spark, store, root, progress)
    assert read_landed(spark, root).count() == 1


def test_crash_after_write_replays_into_the_same_folder(spark, workdir):
    store, root, progress = f"{workdir}/store", f"{workdir}/out", f"{workdir}/progress"
    deliver(spark, store, ["one", "two"])
    seen = []

    def crash_once(batch_id, stamp):
        seen.append(stamp)
        if len(seen) == 1:
            raise RuntimeError("made-up failure after the write")

    assert run(spark, store, root, progress, "flat", crash_once).exception() is not None
    assert run(spark, store, root, progress, "flat", crash_once).exception() is None
    assert len(seen) == 2 and seen[0] == seen[1]
    assert stamped_folders(root) == [str(seen[0])]
    assert sorted(r.value for r in read_landed(spark, root, "flat").collect()) == ["one", "two"]


def test_applications_keep_separate_progress(spark, workdir):
    store, progress = f"{workdir}/store", f"{workdir}/progress"
    deliver(spark, store, ["x", "y"])
    for app in ("landing", "audit"):
        run(spark, store, f"{workdir}/out-{app}", progress, app=app)
        assert read_landed(spark, f"{workdir}/out-{app}").count() == 2


def test_progress_inside_the_output_root_is_refused(spark, workdir):
    frame = spark.readStream.format("rate").load()
    with pytest.raises(ValueError):
        land_csv_batches(frame, f"{workdir}/out", f"{workdir}/out/checkpoint")


def test_command_line_runs_both_jobs(spark, workdir):
    from sluice.__main__ import main

    os.makedirs(f"{workdir}/in")
    with open(f"{workdir}/in/users.csv", "wb") as handle:
        handle.write(b"first_name,last_name,id,ip\n")
    assert main(["text-to-csv", f"{workdir}/in", f"{workdir}/batch"]) == 0
    assert len(stamped_folders(f"{workdir}/batch")) == 1
    deliver(spark, f"{workdir}/store", ["x", "y"])
    args = ["stream-to-csv", "app", "s", f"{workdir}/store", f"{workdir}/out", "--progress-root", f"{workdir}/p"]
    assert main(args + ["--starting-position", "earliest", "--available-now", "--region", "nowhere-1"]) == 0
    assert read_landed(spark, f"{workdir}/out").count() == 2


def _drain_query(query):
    try:
        query.awaitTermination(300)
    except StreamingQueryException:
        pass
    return query


def test_landing_folder_lands_each_file_once(spark, workdir):
    folder, root, check = f"{workdir}/in", f"{workdir}/out", f"{workdir}/progress"
    os.makedirs(f"{folder}/dt=1")
    with open(f"{folder}/dt=1/a.csv", "wb") as handle:
        handle.write(b"\xef\xbb\xbfh1,h2\r\none\r\n")
    _drain_query(jobs.landing_folder_to_csv(spark, folder, root, check, trigger={"availableNow": True}))
    _drain_query(jobs.landing_folder_to_csv(spark, folder, root, check, trigger={"availableNow": True}))
    os.makedirs(f"{folder}/dt=2")
    with open(f"{folder}/dt=2/b.csv", "wb") as handle:
        handle.write(b"two\rthree")
    with open(f"{folder}/dt=2/empty.csv", "wb"):
        pass
    _drain_query(jobs.landing_folder_to_csv(spark, folder, root, check, trigger={"availableNow": True}))
    landed = number_batches(read_landed(spark, root))
    assert sorted(tuple(r) for r in landed.select("batch_no", "value").collect()) == [
        (0, "h1,h2"),
        (0, "one"),
        (1, "three"),
        (1, "two"),
    ]


def test_user_stream_splits_records_and_quarantine(spark, workdir):
    store, progress = f"{workdir}/store", f"{workdir}/progress"
    roots = {name: f"{workdir}/{name}" for name in ("users", "quarantine", "formatted")}

    def run():
        return _drain_query(
            jobs.user_stream_to_csv(
                spark, store, "s", roots["users"], roots["quarantine"], "users", progress, "earliest",
                trigger={"availableNow": True}, formatted_root=roots["formatted"],
            )
        )

    # Payloads made up for the test.
    deliver(spark, store, ["Ada,Byron,7,10.0.0.7", "a,b,c", None, "x,y,z,w,,"])
    assert run().exception() is None
    deliver(spark, store, ["bad"])
    assert run().exception() is None
    users_back = read_landed(spark, roots["users"], columns=("first_name", "last_name", "id", "ip"))
    assert sorted(tuple(r)[1:] for r in users_back.collect()) == [("Ada", "Byron", "7", "10.0.0.7"), ("x", "y", "z", "w")]
    assert len(stamped_folders(roots["users"])) == 1
    quarantine = number_batches(read_landed(spark, roots["quarantine"]))
    assert sorted(tuple(r) for r in quarantine.select("batch_no", "value").collect()) == [(0, "a,b,c"), (1, "bad")]
    formatted = [r.value for r in read_landed(spark, roots["formatted"]).collect()]
    assert "org.example.User{firstName='Ada', lastName='Byron', id='7', ip='10.0.0.7'}" in formatted


def test_stored_positions_are_given_per_stream_when_there_are_several():
    from sluice.plans.jobs import _positions_for

    assert _positions_for({"a": "1"}, "s", 1) == {"a": "1"}
    assert _positions_for({"s": {"a": "1"}, "t": {"a": "2"}}, "t", 2) == {"a": "2"}
    assert _positions_for(None, "s", 2) is None
    with pytest.raises(ValueError):
        _positions_for({"a": "1"}, "s", 2)


def test_second_application_on_a_used_root_is_refused(spark, workdir):
    store, root = f"{workdir}/store", f"{workdir}/out"
    deliver(spark, store, ["a,b,c,d"])
    run(spark, store, root, f"{workdir}/progress", app="first")
    with pytest.raises(ValueError, match="another application"):
        run(spark, store, root, f"{workdir}/progress", app="second")
    run(spark, store, root, f"{workdir}/progress", app="first")


def test_files_with_old_modification_times_land(spark, workdir):
    folder, root, progress = f"{workdir}/in", f"{workdir}/out", f"{workdir}/progress"
    os.makedirs(folder)
    for name, age in (("new.csv", 0), ("old.csv", 30 * 86400)):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(name)
        at = datetime.now(timezone.utc).timestamp() - age
        os.utime(f"{folder}/{name}", (at, at))
        jobs.landing_folder_to_csv(spark, folder, root, progress, {"availableNow": True}).awaitTermination(300)
    assert sorted(r.value for r in read_landed(spark, root).select("value").collect()) == ["new.csv", "old.csv"]

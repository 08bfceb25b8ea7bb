"""Reading text files as lines; landing headerless CSV and reading it back."""

import glob
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.plans.jobs import text_to_csv
from sluice.sinks.csv import read_csv, write_csv_run
from sluice.sources.text import read_lines, read_numbered_lines

# File contents (some with invalid UTF-8) made up for the test.
LINES = [
    (b"\xef\xbb\xbfh1,h2\r\na,b\r\n", ["h1,h2", "a,b"]),
    (b"a\n\nc\rd\nlast", ["a", "", "c", "d", "last"]),
    (b'"x\ny",z\n', ['"x', 'y",z']),
    (b"", []),
    (b"\n", [""]),
    (b"Zo\xeb\r\r\n", ["Zo\ufffd", ""]),
]

CSV_BYTES = [
    ("plain", b'"plain"\n'),
    ("a,b,c,d", b'"a,b,c,d"\n'),
    ('say "hi"', b'"say \\"hi\\""\n'),
    ("  pad  ", b'"pad"\n'),
    ("\ttab\t", b'"tab"\n'),
    ("", b'""\n'),
    ("   ", b'""\n'),
    ("a\nb", b'"a\nb"\n'),
    ("back\\slash", b'"back\\\\slash"\n'),
    ("x,back\\slash", b'"x,back\\\\slash"\n'),
    ("#hash", b'"#hash"\n'),
    ("Zo\u00eb", b'"Zo\xc3\xab"\n'),
    ("a\r\nb", b'"a\nb"\n'),
]

def _stage(folder, files):
    for i, content in enumerate(files):
        path = os.path.join(folder, "inbound", f"dt={i}", f"part-{i}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(content)


def test_line_golden_cases(spark, workdir):
    for i, (content, lines) in enumerate(LINES):
        folder = f"{workdir}/case{i}"
        _stage(folder, [content])
        assert [r.value for r in read_lines(spark, folder).collect()] == lines
        numbered = read_numbered_lines(spark, folder).orderBy("line_no").collect()
        assert [r.value for r in numbered] == lines
        assert [r.line_no for r in numbered] == list(range(1, len(lines) + 1))
        if lines:
            assert {r.path for r in numbered} == {"inbound/dt=0/part-0.csv"}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.binary(max_size=30).map(lambda b: b.replace(b"\xef", b"e")), min_size=1, max_size=4))
def test_both_line_readers_agree(spark, contents):
    import tempfile

    folder = tempfile.mkdtemp(prefix="sluice-lines-")
    _stage(folder, contents)
    scan = sorted((r.path, r.value) for r in read_lines(spark, folder, with_path=True).collect())
    whole = sorted((r.path, r.value) for r in read_numbered_lines(spark, folder).collect())
    assert scan == whole


def test_missing_path_is_an_error(spark, workdir):
    with pytest.raises(Exception):
        read_lines(spark, f"{workdir}/nothing-here").collect()


def test_csv_bytes(spark, workdir):
    df = spark.createDataFrame([(v,) for v, _ in CSV_BYTES] + [(None,)], "value string").coalesce(1)
    folder = write_csv_run(df, workdir, run_ms=1700000000000)
    assert folder.endswith("/1700000000000")
    (part,) = glob.glob(f"{folder}/part-*")
    with open(part, "rb") as handle:
        assert handle.read() == b"".join(expected for _, expected in CSV_BYTES)


def test_csv_round_trip(spark, workdir):
    values = ["plain", "a,b", ' q"t ', "", "  ", "x\r\ny", "multi\nline", "\tkeep\t", "\ufeffbom"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    trimmed = read_csv(spark, write_csv_run(df, f"{workdir}/t"))
    assert sorted(r.value or "" for r in trimmed.collect()) == sorted(
        ["plain", "a,b", 'q"t', "", "", "x\ny", "multi\nline", "keep", "\ufeffbom"]
    )
    kept = read_csv(spark, write_csv_run(df, f"{workdir}/k", keep_whitespace=True), keep_whitespace=True)
    assert sorted(r.value or "" for r in kept.collect()) == sorted(
        ["plain", "a,b", ' q"t ', "", "  ", "x\ny", "multi\nline", "\tkeep\t", "\ufeffbom"]
    )


def test_value_starting_with_a_byte_order_mark_survives(spark, workdir):
    df = spark.createDataFrame([("\ufeffTorsti,Dalu",)], "value string").coalesce(1)
    back = read_csv(spark, write_csv_run(df, workdir))
    assert [r.value for r in back.collect()] == ["\ufeffTorsti,Dalu"]


def test_run_folder_is_never_reused_and_empty_runs_land(spark, workdir):
    empty = spark.createDataFrame([], "value string")
    folder = write_csv_run(empty, workdir, run_ms=1)
    assert os.path.isdir(folder)
    with pytest.raises(Exception):
        write_csv_run(empty, workdir, run_ms=1)


def test_text_to_csv_job(spark, workdir, capsys):
    _stage(f"{workdir}/in", [b"first_name,last_name,id,ip\n  a,b,c,d  \n\n", b"x\r\n"])
    landed = text_to_csv(spark, f"{workdir}/in", f"{workdir}/out", run_ms=5)
    assert "value: string" in capsys.readouterr().out
    assert landed.endswith("/out/5")
    assert sorted(r.value or "" for r in read_csv(spark, landed).collect()) == sorted(
        ["first_name,last_name,id,ip", "a,b,c,d", "", "x"]
    )


def test_line_numbers_hold_across_file_splits(spark, workdir):
    # A file far larger than a split, so several tasks read it.
    content = b"\xef\xbb\xbf" + b"".join(b"line %d,with,some,text\r\n" % i for i in range(500)) + b"last"
    _stage(f"{workdir}/in", [content, b"a\rb\n\nc"])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = sorted((r.path, r.line_no, r.value) for r in read_numbered_lines(spark, f"{workdir}/in").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = [f"line {i},with,some,text" for i in range(500)] + ["last"]
    want = sorted(
        [("inbound/dt=0/part-0.csv", i + 1, v) for i, v in enumerate(big)]
        + [("inbound/dt=1/part-1.csv", i + 1, v) for i, v in enumerate(["a", "b", "", "c"])]
    )
    assert got == want


def test_paths_keep_plus_percent_and_spaces(spark, workdir):
    import os

    from sluice.sources.text import read_numbered_lines

    folder = f"{workdir}/a+b %c"
    os.makedirs(folder)
    names = ["x+y.csv", "x y.csv", "x%20y.csv"]
    for name in names:
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write("one\ntwo")
    got = sorted(tuple(r) for r in read_numbered_lines(spark, folder).select("path", "line_no").collect())
    assert got == sorted((name, n) for name in names for n in (1, 2))

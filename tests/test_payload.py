"""Decoding, parsing, validating and formatting user records."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.functions.payload import decode_utf8, field_count, format_user, is_valid_user, parse_user
from sluice.operators import users

# Byte strings, some deliberately invalid UTF-8, made up for the test.
DECODING = [
    (b"Zo\xc3\xab", ["Zoë"]),
    (b"a\xffb", ["a\ufffdb"]),
    (b"a\xc3,b", ["a\ufffd,b"]),
    (b"\xc0\xaf", ["\ufffd\ufffd"]),
    (b"\xef\xbb\xbfa", ["\ufeffa"]),
    (b"\xed\xa0\x80", ["\ufffd", "\ufffd\ufffd\ufffd"]),
    (b"", [""]),
    (None, [None]),
]

PARSING = [
    ("a,b,c,d", ["a", "b", "c", "d"]),
    ("a, b, c, d", ["a", " b", " c", " d"]),
    ("a,b,c", None),
    ("a,b,c,d,e", None),
    ("a,b,c,", None),
    ("a,b,c,d,,,", ["a", "b", "c", "d"]),
    (",,,d", ["", "", "", "d"]),
    (",,,", None),
    ("", None),
    ("a,b,c, ", ["a", "b", "c", " "]),
    ('"a,x",b,c,d', None),
    ('"a,x",c,d', ['"a', 'x"', "c", "d"]),
    ("a,b,c,d\n", ["a", "b", "c", "d\n"]),
    ("a,b,c,d,\n", None),
    (None, None),
]


def java_split_count(text: str) -> int:
    """Field count of ``String.split(",")``: trailing empty fields dropped."""
    if text == "":
        return 1
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return len(parts)


def test_decoding_replaces_bad_bytes(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(DECODING)], "i int, data binary")
    got = {r.i: r.v for r in df.select("i", decode_utf8("data").alias("v")).collect()}
    for i, (_, accepted) in enumerate(DECODING):
        assert got[i] in accepted


def test_valid_utf8_round_trips(spark):
    # Made-up records for the test.
    texts = ["plain", "Zoë,Ægir,7,::1", "\ufeffbom", "tab\tand\nnewline", ""]
    df = spark.createDataFrame([(t.encode("utf-8"),) for t in texts], "data binary")
    back = [r.v for r in df.select(decode_utf8("data").alias("v")).collect()]
    assert back == texts


def test_parsing_golden_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PARSING)], "i int, value string")
    rows = df.select("i", parse_user("value").alias("u"), is_valid_user("value").alias("ok")).collect()
    for row in rows:
        want = PARSING[row.i][1]
        assert (None if row.u is None else list(row.u)) == want
        assert row.ok is (want is not None)


def test_field_count(spark):
    cases = [("", 1), (",,,", 0), ("a", 1), ("a,b,c,", 3), (",,,d", 4), (None, None)]
    df = spark.createDataFrame(cases, "value string, n int")
    for row in df.select(field_count("value").alias("got"), "n").collect():
        assert row.got == row.n


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=",ab \n\r\"", max_size=12), min_size=1, max_size=30))
def test_field_count_agrees_with_java_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    for row in df.select("i", field_count("value").alias("n"), is_valid_user("value").alias("ok")).collect():
        text = texts[row.i]
        want = 0 if text and set(text) == {","} else java_split_count(text)
        assert row.n == want
        assert row.ok == (java_split_count(text) == 4)


def test_formatting(spark):
    df = spark.createDataFrame(
        [(1, ("a", "b", "c", "d")), (2, ("", "O'Neil", None, "d")), (3, None)],
        "i int, u struct<first_name:string,last_name:string,id:string,ip:string>",
    )
    got = {r.i: r.v for r in df.select("i", format_user("u").alias("v")).collect()}
    assert got[1] == "org.example.User{firstName='a', lastName='b', id='c', ip='d'}"
    assert got[2] == "org.example.User{firstName='', lastName='O'Neil', id='null', ip='d'}"
    assert got[3] is None
    labelled = df.select(format_user("u", "100%User").alias("v")).where("v is not null").first().v
    assert labelled.startswith("100%User{")


def test_split_is_a_partition_of_the_input(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PARSING)], "i int, value string")
    valid, quarantine = users.split_users(df, keep=["i"])
    ids_valid = {r.i for r in valid.collect()}
    ids_bad = {r.i for r in quarantine.collect()}
    assert ids_valid.isdisjoint(ids_bad)
    assert ids_valid | ids_bad == set(range(len(PARSING)))
    assert ids_valid == {i for i, (_, want) in enumerate(PARSING) if want is not None}


def test_operators_work_on_streams(spark, workdir):
    src = f"{workdir}/in"
    spark.createDataFrame([("a,b,c,d",), ("x,y",)], "value string").write.parquet(src)
    stream = spark.readStream.schema("value string").parquet(src)
    query = (
        users.format_users(stream)
        .writeStream.format("memory")
        .queryName("formatted_users")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(120)
    rows = [r.value for r in spark.sql("select value from formatted_users").collect()]
    assert rows == ["org.example.User{firstName='a', lastName='b', id='c', ip='d'}"]


def test_projections_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(b"a,b,c,d",)], "data binary")
    decoded = users.decode_payload(df)
    for frame in (users.parse_users(decoded), users.validate_users(decoded), users.format_users(decoded)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan

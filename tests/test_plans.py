"""Plan shape: narrow, JVM-only plans for scans and transforms; batch equals streaming."""

import os

from pyspark.sql import functions as F

from sluice.operators import users
from sluice.sources.text import read_lines


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_narrow_jvm(df):
    plan = physical(df)
    assert "Exchange" not in plan, plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan, plan
    assert "WholeStageCodegen" in plan or "*(" in plan, plan


def test_line_scan_is_one_narrow_stage(spark, workdir):
    os.makedirs(f"{workdir}/in")
    with open(f"{workdir}/in/a.txt", "wb") as handle:
        handle.write(b"x\ny\n")
    assert_narrow_jvm(read_lines(spark, f"{workdir}/in"))


def test_payload_scan_pushes_filters_and_prunes(spark, tables_dir):
    records = spark.read.parquet(f"{tables_dir}/stream_records.parquet")
    picked = users.decode_payload(records.where(F.col("stream_name") == "profile-updates"), keep=["seq_no"])
    plan = physical(picked)
    assert "PushedFilters: [IsNotNull(stream_name), EqualTo(stream_name,profile-updates)]" in plan
    assert "ReadSchema: struct<seq_no:bigint,stream_name:string,data:binary>" in plan


def test_batch_and_streaming_give_the_same_rows(spark, workdir):
    # Payloads are made up for the test.
    payloads = ["a,b,c,d", "a,b,c,", ",,,d", "x", "", "q,w,e,r,,", None, "Zoë,Æ,1,::1"]
    src = f"{workdir}/payloads"
    spark.createDataFrame([(p,) for p in payloads], "value string").write.parquet(src)
    batch = users.format_users(spark.read.parquet(src))
    stream = users.format_users(spark.readStream.schema("value string").parquet(src))
    query = stream.writeStream.format("memory").queryName("formatted_stream").trigger(availableNow=True).start()
    query.awaitTermination(120)
    streamed = sorted(r.value for r in spark.sql("select value from formatted_stream").collect())
    assert streamed == sorted(r.value for r in batch.collect())
    assert len(streamed) == 4

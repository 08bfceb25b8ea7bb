"""CSV landing round trip: random values read back by the documented rule."""

import tempfile
from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from sluice.sinks.csv import read_csv, write_csv_run

CONTROL = "".join(chr(i) for i in range(33))


def landed(text, keep):
    text = text.replace("\r\n", "\n")
    if not keep:
        text = text.strip(CONTROL)
    return None if text == "" else text


# Values are random text over separators, quotes, escapes, line breaks,
# white space, a byte-order mark and non-ASCII, made up by the test.
@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=',"\\\n\r\t ab\ufeff\u00e9#', max_size=8), min_size=1, max_size=12), st.booleans())
def test_csv_round_trip_matches_the_rule(spark, values, keep):
    df = spark.createDataFrame([(v,) for v in values], "value string").coalesce(1)
    folder = write_csv_run(df, tempfile.mkdtemp(prefix="sluice-csv-"), keep_whitespace=keep)
    got = sorted((r.value for r in read_csv(spark, folder, keep_whitespace=keep).collect()), key=repr)
    assert got == sorted((landed(v, keep) for v in values), key=repr)

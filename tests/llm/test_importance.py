"""Importance resampling against a plain restatement of its rules."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from sluice.llm import importance, tables
from tests.llm.conftest import ODD_TEXTS

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
BUCKETS = 10_000


def plain_features(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = (" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def plain_ranks(docs, target):
    had, wanted = Counter(), Counter()
    for _, text in docs:
        had.update(plain_features(text)[1])
    for text in target:
        wanted.update(plain_features(text)[1])
    all_had, all_wanted = sum(had.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    rows = []
    for doc_id, text in docs:
        n_words, found = plain_features(text)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * all_had / ((had[b] + 1) * all_wanted))) for b in found
        )
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc_id, len(found), weight, weight + noise, n_words >= 20))
    eligible = sorted((-row[3], row[0]) for row in rows if row[4])
    ranks = {doc_id: i for i, (_, doc_id) in enumerate(eligible[: 5 * len(eligible) // 100], 1)}
    return Counter((*row[:4], ranks.get(row[0])) for row in rows)


def as_counter(df):
    return Counter(map(tuple, df.collect()))


def test_ranks_equal_the_plain_rules(spark):
    # Made-up texts: word salads of different lengths, and odd ones.
    texts = ODD_TEXTS + [" ".join(f"Wort{(i * k) % 17}-é{k % 5}" for k in range(i % 60)) for i in range(400)]
    docs = list(enumerate(texts))
    target = ["Wort3 é1 wort7", None, ""]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    got = importance.rank_documents(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert as_counter(got) == plain_ranks(docs, target)


def test_whole_documents_table(spark, tables_dir):
    docs = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text").collect()
    target = [row.text for row in tables.read_table(spark, tables_dir, "benchmark").collect()]
    assert as_counter(tables.target_resampling(spark, tables_dir)) == plain_ranks(docs, target)


def test_empty_tables_and_clashing_columns(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert importance.rank_documents(nothing, nothing).collect() == []
    text = "one two three four five six seven eight nine ten " * 3
    docs = spark.createDataFrame([(i, text, i) for i in range(40)], "doc_id bigint, text string, position bigint")
    drawn = importance.resample(docs, nothing, percent=10)
    assert drawn.columns == docs.columns
    assert drawn.count() == 4


@pytest.mark.parametrize("times", [1, 3])
def test_a_repeated_row_takes_part_as_often_as_it_occurs(spark, times):
    text = "one two three four five six seven eight nine ten " * 3
    docs = spark.createDataFrame([(i, text) for i in range(20)] * times, "doc_id bigint, text string")
    ranked = importance.rank_documents(docs, docs)
    assert ranked.where("rank is not null").count() == times

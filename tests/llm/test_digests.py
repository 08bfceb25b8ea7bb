"""The whole-table digests against plain Python over small made-up tables with odd rows."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from sluice.llm import decontamination, personal_data, tables, token_shards
from sluice.llm.long_texts import running

from .conftest import ODD_TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def base_spans(text):
    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, good) in kinds.items() for m in re.finditer(p, text) if good(m.group())]


def test_personal_data_digests_equal_plain_python(spark, workdir):
    rng = random.Random(11)
    # Made up: published test numbers among random marks.
    bits = ["a.b@c.org", "@", ".", "-", " ", "4111 1111 1111 1111", "10.0.0.1", "300", "+49 (30) 123456", "é", "🙂", "\n", "x", "7"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(300)] + ODD_TEXTS
    save(spark, workdir, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    for row in tables.personal_data_spans(spark, workdir).collect():
        expected = base_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == sha(",".join(f"{k}:{a}:{b}" for k, a, b in expected))
        assert row.n_email == sum(k == "email" for k, _, _ in expected)


def test_benchmark_digests_equal_plain_python(spark, workdir):
    rng = random.Random(12)
    names = [f"w{i}é" for i in range(6)]
    items = [" ".join(rng.choices(names, k=k)) for k in (3, 4, 5, 10, 11, 12, 14)] + [None, "", "..."]
    texts = [", ".join(rng.choices(names, k=rng.randrange(80))) for _ in range(60)]
    texts += [f"{a} {item} {b}" for a, b, item in zip(texts, texts[1:], items[3:7])] + ODD_TEXTS
    save(spark, workdir, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    save(spark, workdir, "benchmark", list(enumerate(items)), "item_id bigint, text string")

    def words(text):
        return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))

    for row in tables.benchmark_hits(spark, workdir).collect():
        own, hit, met = words(texts[row.doc_id]), set(), set()
        for number, item in enumerate(map(words, items)):
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    met.add(str(number))
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(met))
        assert row.items_sha256 == sha(",".join(sorted(met))) and row.contaminated == bool(hit)


def test_conversation_digests_equal_plain_python(spark):
    """Made-up turns, some of them control strings or pieces of such."""
    rng = random.Random(13)
    bits = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "hello", "\n", " ", "é🙂"]
    rows = [
        (conv, turn, ("user", "assistant")[turn % 2], "".join(rng.choices(bits, k=rng.randrange(9))) or None)
        for conv in range(40)
        for turn in range(rng.randrange(1, 6))
    ]
    shuffled = rng.sample(rows, len(rows))
    found = tables.conversation_digests(spark.createDataFrame(shuffled, "conv_id bigint, turn int, role string, text string"))
    for row in found.collect():
        own = [(role, text or "") for conv, _, role, text in rows if conv == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 70_000])
def test_running_totals_over_blocks(spark, size):
    values = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: i.cast("bigint")) if size else F.array().cast("array<bigint>")
    found = spark.range(1).select(running(values, lambda a, b: a + b).alias("sums")).first().sums
    assert found == [i * (i + 1) // 2 for i in range(1, size + 1)]


def test_very_many_addresses_in_one_text_take_seconds(spark):
    # Made-up addresses.
    text = "🙂 " + " and ".join(f"user{i}@mail.example" for i in range(100_000))
    docs = spark.createDataFrame([(text,)], "text string")
    started = time.monotonic()
    found = personal_data.find(docs).select(F.size("spans"), personal_data.mask(F.col("text"), F.col("spans"))).first()
    assert found[0] == 100_000 and found[1] == "🙂 " + " and ".join(["<EMAIL>"] * 100_000)
    assert time.monotonic() - started < 60


def test_cutting_many_spans_from_a_long_text(spark):
    text = "".join(f"é{i % 10}🙂" for i in range(20_000))
    spans = [(i, i + 2) for i in range(0, 60_000, 30)]
    docs = spark.createDataFrame([(text, spans)], "text string, spans array<struct<start:bigint,end:bigint>>")
    edges = [0, *(p for span in spans for p in span), len(text)]
    expected = "\n".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    assert docs.select(decontamination.cut(F.col("text"), F.col("spans"))).first()[0] == expected


def test_shard_starts_add_up_all_shards_before(spark):
    sizes = {(part, shard): 10 * part + shard + 1 for part in (0, 2, 3) for shard in range(3)}
    shards = spark.createDataFrame([(*key, n) for key, n in sizes.items()], "part int, shard int, n_tokens bigint")
    starts = {(row.part, row.shard): row.start for row in token_shards.shard_starts(shards).collect()}
    assert starts == {key: sum(n for other, n in sizes.items() if other < key) for key in sizes}

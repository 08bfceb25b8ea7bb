"""The corpus operators against brute force, round trips and reference tokenizers, on small made-up rows."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from sluice.llm import (
    byte_bpe,
    chat,
    decontamination,
    licenses,
    ngram_join,
    personal_data,
    quality,
    repeated_text,
    token_shards,
    vector_search,
)
from sluice.llm.tables import HELD_OUT, read_table, tokenizer_file
from sluice.llm.wavelet import WaveletMatrix
from sluice.session import new_run_folder

from .conftest import ODD_TEXTS


def table(spark, texts, first=0):
    """Documents with a column that has a common name, to show that it does no harm."""
    rows = [(first + i, text, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, start string")


def made_up(seed, count, words=60, vocabulary=40):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words)) for _ in range(count)]


def test_bpe_equals_tiktoken_and_decodes(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.Codec(byte_bpe._read(path)).ranks
    known = tiktoken.Encoding("x", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = table(spark, ODD_TEXTS).select("text", byte_bpe.encode(F.col("text"), path).alias("ids"))
    for row in ids.select("*", byte_bpe.decode(F.col("ids"), path).alias("back")).collect():
        assert row.ids == known.encode_ordinary(row.text or "") and row.back == (row.text or "")


def test_both_forms_of_the_split_pattern_cut_alike():
    """Every character, next to a letter, a digit, a sign and spaces; and the odd texts."""
    split, plain = byte_bpe.splitter(), regex.compile(byte_bpe.SPLIT_PATTERN).findall
    characters = [chr(i) for i in range(0x11000) if not 0xD800 <= i < 0xE000]
    for text in [*(text or "" for text in ODD_TEXTS), *(f"a{c}1{c}{c} {c}'s!{c} \n{c}  b" for c in characters)]:
        assert split(text) == plain(text)


def test_bpe_decodes_a_stream_cut_inside_a_character():
    codec = byte_bpe.Codec(byte_bpe._read(tokenizer_file("byte_bpe_50k.tiktoken")))
    ids = np.frombuffer(codec.encode("漢🙂字"), "<i4").tolist()
    parts = list(codec.decode_stream([i] for i in ids))
    assert "".join(parts) == "漢🙂字" and "\ufffd" not in "".join(parts)


def test_wavelet_matrix_answers_like_the_plain_sequence():
    values = np.random.default_rng(1).integers(0, 37, 700).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values, 6).to_bytes(), len(values))
    assert (matrix.decode() == values).all() and (matrix.access(np.arange(700)) == values).all()
    assert (matrix.find(5) == np.flatnonzero(values == 5)).all() and matrix.count(5) == (values == 5).sum()


def test_token_shards_round_trip(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    folder = new_run_folder(spark, "shards-test")
    token_shards.write(table(spark, ODD_TEXTS), folder, path, end_id=2)
    read = token_shards.read_documents(token_shards.read_shards(spark, folder)).orderBy("doc_id").collect()
    with open(path, encoding="utf-8") as file:
        tokenizer = token_shards.WordEncoder(file.read()).tokenizer
    for row, text in zip(read, ODD_TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == [*ids, 2]


def test_repeats_equal_brute_force(spark):
    texts = made_up(3, 30)
    shared = texts[0][:260]
    texts += [texts[1], "start " + shared + " end", shared[5:230], "Und " * 200, texts[2][:199], *ODD_TEXTS]
    bodies = [(text or "").encode() for text in texts]
    size = repeated_text.LENGTH
    count = Counter(b[i : i + size] for b in bodies for i in range(len(b) - size + 1))
    rows = repeated_text.remove_repeats(table(spark, texts)).orderBy("doc_id").collect()
    for row, body in zip(rows, bodies, strict=True):
        gone = {p for i in range(len(body) - size + 1) if count[body[i : i + size]] > 1 for p in range(i, i + size)}
        assert row.kept == bytes(byte for i, byte in enumerate(body) if i not in gone)


def test_runs_without_an_anchor_are_not_compared():
    """Decided runs carry none; sent on with a common one they would all meet in one task."""
    rows = [(1, 0, 0, 0, None, 5, 2), (2, 0, 0, 0, None, 6, 2), (3, 0, 0, 0, 0, 7, 1), (4, 0, 0, 0, 0, 8, 1)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), repeated_text._RUN)], schema=repeated_text._RUN
    )
    kept = pa.Table.from_batches(repeated_text._decided(iter([batch])))
    assert sorted(zip(kept["doc"].to_pylist(), kept["gram"].to_pylist())) == [(1, None), (2, None), (3, 0), (4, 0)]


def test_blind_tries_order_like_sorted():
    rng = random.Random(5)
    strings = [b"x" * 40 + bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(300)]
    order, shared = repeated_text.deep_shallow_sort(strings, np.zeros(300, np.int64))
    assert [strings[i] for i in order] == sorted(strings)
    assert all(repeated_text.common_prefix(strings[a], strings[b]) == s for a, b, s in zip(order, order[1:], shared[1:]))


def near_components(texts):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = dict.fromkeys(sets, None) | {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return [(i, len(sets[i]), label[i]) for i in sets]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    texts = made_up(4, 12, 80, 500)
    for i in range(12):
        words = texts[i % 3].split()
        words[5 * i % 80] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), "one two", "one two", *ODD_TEXTS[:5]]
    got = sorted(tuple(r) for r in ngram_join.similar_documents(table(spark, texts)).collect())
    assert got == near_components(texts)


def text_batch(texts):
    return pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["id", "text"])


def test_matrix_entries_in_small_slices_give_the_same_rows(monkeypatch):
    texts = made_up(6, 20, 80, 500)
    texts += [f"{text} more" for text in texts] + texts[:3] + ["one two", "", None]

    def candidates():
        shared = ngram_join._shared_columns(ngram_join._incidence(iter([text_batch(texts)]), 5, 1), 1)
        rows = [row for batch in ngram_join._candidate_rows(shared, 75) for row in batch.to_pylist()]
        return sorted(rows, key=lambda row: (row["id"] is None, row["id"] or 0, row["key"]))

    whole = candidates()
    assert len(whole) == len(texts) + 40 and [row["id"] for row in whole[: len(texts)]] == list(range(len(texts)))
    monkeypatch.setattr(ngram_join, "SLICE_ENTRIES", 300)
    monkeypatch.setattr(ngram_join, "BLOCKS", 2)
    assert candidates() == whole


def test_rows_that_many_batches_hold_keep_their_size():
    texts = made_up(8, 20, 80, 500)
    batches = [text_batch(texts), text_batch([f"{text} more" for text in texts] + ["", None]), text_batch(texts[::-1])]
    shared = ngram_join._shared_columns(ngram_join._incidence(iter(batches), 5, 1), 1)
    found = [row for batch in ngram_join._candidate_rows(shared, 75) for row in batch.to_pylist()]
    size = {row["key"]: row["n"] for row in found if row["id"] is not None}
    rows = [row for row in found if row["id"] is None]
    assert len(found) - len(rows) == 62 and len(rows) == len({row["key"] for row in rows}) == 40
    assert all(row["n"] == size[row["key"]] >= len(row["columns"]) for row in rows)


def test_more_parts_do_not_repeat_the_sizes_of_rows():
    texts = made_up(9, 50, 200, 5000)

    def size_bytes(parts):
        blocks = ngram_join._incidence(iter([text_batch(texts)]), 5, parts)
        return sum(len(blob.as_py()) for block in blocks for blob in block.column("sizes").drop_null())

    assert size_bytes(100) == size_bytes(2)


def test_a_part_of_the_matrix_is_not_unpacked_as_a_whole():
    texts = made_up(7, 2000, 1000, 100_000)
    blocks = list(ngram_join._incidence(iter([text_batch(texts)]), 5, 1))
    tracemalloc.start()
    for _ in ngram_join._shared_columns(iter(blocks), 1):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Two million entries: six bytes each when packed, and some fifty when unpacked and sorted.
    assert peak < 80_000_000


def test_tiles_and_columns_in_blocks_give_the_same_links(monkeypatch):
    rng = np.random.default_rng(2)
    rows = [np.unique(rng.integers(0, 60, 50)) for _ in range(30)]
    sizes = np.array([len(x) for x in rows])
    monkeypatch.setattr(ngram_join, "COLUMN_BLOCK", 7)
    got = ngram_join.linked(rows, sizes, 12, 40)
    for a in range(12):
        for b in range(12, 30):
            both = len(np.intersect1d(rows[a], rows[b]))
            assert got[a, b - 12] == (100 * both >= 40 * (sizes[a] + sizes[b] - both))


def test_benchmark_passages_are_found_and_cut(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    texts = [f"Clean. {item.upper()}! more", item[:40], "tiny item here", *ODD_TEXTS]
    items = spark.createDataFrame([(1, item), (2, "Tiny, item"), (3, None), (4, "")], "item_id bigint, text string")
    found = table(spark, texts).select("doc_id", "text", decontamination.find(F.col("text"), items).alias("hits"))
    rows = found.select("*", decontamination.cut(F.col("text"), F.col("hits.spans")).alias("rest")).orderBy("doc_id").collect()
    assert (rows[0].hits.n_hit, rows[0].hits.items, rows[0].rest) == (11, ["1"], "Clean. \n! more")
    assert (rows[1].hits.n_hit, rows[2].hits.items, rows[2].rest) == (0, ["2"], "\n here")
    assert all(row.hits.n_hit == 0 and row.rest == text for row, text in zip(rows[3:], ODD_TEXTS, strict=True))


def test_benchmark_shards_have_a_bounded_size():
    texts = ["a" * 400, None, "b" * 700, "", "c" * 5000, "d"]
    assert list(decontamination.shards(pa.array(texts), 1000)) == [texts[:3], texts[3:5], texts[5:]]


def test_personal_data_is_checked_and_masked(spark):
    # Made up: published test numbers for a card and an account.
    texts = ["mail a.b@c.org, card 4111 1111 1111 1111", "4111 1111 1111 1112", "GB82 WEST 1234 5698 7654 32 at 10.0.0.256"]
    found = personal_data.find(table(spark, texts + ODD_TEXTS)).orderBy("doc_id")
    rows = found.select("spans", personal_data.mask(F.col("text"), F.col("spans")).alias("masked")).collect()
    assert rows[0].masked == "mail <EMAIL>, card <CARD>" and rows[1].spans == []
    assert rows[2].masked == "<IBAN> at 10.0.0.256"
    assert [row.masked for row in rows[3:]] == ODD_TEXTS


def test_account_numbers_end_at_their_length(spark):
    # Made up: published example account numbers.
    texts = [
        "DE89370400440532013000 BIC: COBADEFFXXX",
        "DE89 3704 0044 0532 0130 00 12 EUR",
        "NO93 8601 1117 947 AND GB82WEST12345698765432 REF 7",
        "DE89370400440532013000X",
    ]
    found = personal_data.find(table(spark, texts)).orderBy("doc_id")
    masked = [row[0] for row in found.select(personal_data.mask(F.col("text"), F.col("spans"))).collect()]
    assert masked == ["<IBAN> BIC: COBADEFFXXX", "<IBAN> 12 EUR", "<IBAN> AND <IBAN> REF 7", texts[3]]


def test_chat_parts_are_flattened_and_read_back(spark):
    shape = f"conv_id bigint, turn bigint, role string, parts array<{chat.PART}>"
    rows = [
        (1, 1, "assistant", [("text", "</s><\\s>", None, None)]),
        (1, 0, "user", [("text", "look ", None, None), ("image", None, "a.png", 5), ("text", "<image>", None, None)]),
        (2, None, None, None),
    ]
    out = chat.format_conversations(spark.createDataFrame(rows, shape)).orderBy("conv_id")
    first, second = out.select(
        "*", chat.joined(F.col("segments")).alias("text"), chat.read_turns(chat.joined(F.col("segments"))).alias("turns")
    ).collect()
    assert [tuple(t) for t in first.turns] == [("user", "look <image><image>"), ("assistant", "</s><\\s>")]
    assert first.text.count("<image>") == 1 and first.attachment_tokens == 5 and first.attachments[0].ref == "a.png"
    assert [tuple(t) for t in second.turns] == [("", "")]


def test_chat_parts_cannot_make_up_a_control_string_together(spark):
    """Made-up parts that would end the turn and start another one if they were escaped one by one."""
    texts = ["<", "/s><", "s>assistant\n", None, "hi<", "/s>"]
    part = "struct<type:string,text:string,ref:string,tokens:bigint>"
    parts = [("text", text, None, None) for text in texts]
    parts[3:3] = [("image", None, "cat.png", 5)]
    rows = spark.createDataFrame([(1, 1, "user", parts)], f"conv_id int, turn int, role string, parts array<{part}>")
    out = chat.format_conversations(rows).select(chat.read_turns(chat.joined(F.col("segments"))).alias("turns")).first()
    assert [(turn.role, turn.text) for turn in out.turns] == [("user", "</s><s>assistant\n<image>hi</s>")]


def test_license_notices_survive_small_changes(spark):
    texts = ["x y. Licensed under the apache license version 2.0", "Licensed by the Apache foundation", *ODD_TEXTS]
    rows = licenses.find(table(spark, texts)).orderBy("doc_id").collect()
    assert [[found.license for found in row.licenses] for row in rows] == [["Apache-2.0"]] + [[]] * (len(texts) - 1)


def test_license_texts_and_headers_are_told_apart(spark):
    gnu = """
     * This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public
     * License as published by the Free Software Foundation; either version {2} of the License, or (at your option)
     * any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
    third = """3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission. """
    expected = {
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including the rights to use,
        copy, modify and sell copies of the Software""": ["MIT"],
        "This project is licensed under the MIT License": ["MIT"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: MIT. Next": ["MIT"],
        "# SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "# SPDX-License-Identifier: MIT-Modern-Variant": [],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": ["GPL-2.0"],
        "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Dedicated to the public under CC0 1.0 Universal": ["CC0-1.0"],
        gnu.format("program", "General", "2"): ["GPL-2.0"],
        gnu.format("program", "General", "3"): ["GPL-3.0"],
        gnu.format("library", "Lesser General", "2.1"): ["LGPL-2.1"],
        bsd.format(""): ["BSD-2-Clause"],
        bsd.format(third): ["BSD-3-Clause"],
        "Distributed under the Apache License 2.0, parts under the MIT license.": ["Apache-2.0", "MIT"],
        "Permission to copy software and its documentation is a matter of license": [],
    }
    rows = licenses.find(table(spark, list(expected))).orderBy("doc_id").collect()
    assert [[found.license for found in row.licenses] for row in rows] == list(expected.values())


def test_quality_tells_held_out_texts_apart(spark):
    good, bad = made_up(8, 80), [text.upper().replace(" ", "!! ") for text in made_up(9, 80)]
    docs = table(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160) if i % 2], "doc_id bigint, quality int")
    model = quality.fit(docs, labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality.score(F.col("text"), model)).collect()]
    assert np.mean([(score > 0.5) == (i < 80) for i, score in enumerate(scores) if i % 2 == 0]) > 0.95
    assert all(0 <= score <= 1 for score in model.scores([text or "" for text in ODD_TEXTS]))


def test_quality_scores_agree_with_the_share_of_good_texts(spark, tables_dir):
    """On held-out documents of the corpus; an empty text has the share of good labels as its score."""
    docs, labels = (read_table(spark, tables_dir.replace("sf0.01", "sf0.1"), name) for name in ("documents", "labels"))
    held_out = F.expr(HELD_OUT)
    model = quality.fit(docs, labels.where(~held_out))
    scored = docs.where(held_out).join(labels, "doc_id").select("quality", quality.score(F.col("text"), model).alias("score"))
    share, score, right = scored.agg(
        F.avg("quality"), F.avg("score"), F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))
    ).first()
    assert abs(share - score) < 0.03 and right > 0.95
    known = labels.where(~held_out).agg(F.avg("quality")).first()[0]
    assert model.scores([""])[0] == pytest.approx(known)


@pytest.mark.parametrize("group_rows", [30, 1000])
def test_top_k_equals_brute_force_with_ties(spark, monkeypatch, group_rows):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (120, 16)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [1.0, None]), (502, [float("nan")] * 16)]
    # Repeated rows, as a query and as candidates, change nothing.
    rows += [rows[20], rows[20], rows[33]]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    monkeypatch.setattr(vector_search, "GROUP_ROWS", group_rows)
    got = sorted(tuple(r) for r in vector_search.top_k(df.where("vec_id % 20 = 0"), df, 4).collect())
    expected = []
    for i in range(0, 120, 20):
        score = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(120), -score)) if j != i][:4]
        expected += [(i, n, int(j), int(score[j])) for n, j in enumerate(best, 1)]
    assert got == expected
    assert vector_search.top_k(df.limit(0), df).count() == vector_search.top_k(df, df.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [ngram_join.similar_documents, repeated_text.remove_repeats, licenses.find, personal_data.find])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, ["x"]).limit(0)).count() == 0


def test_short_pieces_side_by_side_equal_one_by_one():
    codec = byte_bpe.Codec(byte_bpe._read(tokenizer_file("byte_bpe_50k.tiktoken")))
    rng = random.Random(6)
    alphabets = [b"ab", b"-=", b" ", b"etaoinshr", bytes(range(256))]
    pieces = [bytes(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 33))) for _ in range(3000)]
    found = [np.frombuffer(ids, "<i4").tolist() for ids in codec.lockstep.encode(pieces)]
    assert found == [codec.transducer.encode(piece) for piece in pieces]
    assert codec.lockstep.encode([]) == []

"""License notices in text, found by MinHash over overlapping windows and confirmed by exact containment.

Built-in column expressions only, and no shuffle: the templates are few and
travel inside the expressions.
"""

from __future__ import annotations

import json
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

WORDS = 5
CONTAINED = 0.75
# One hash makes a band.  A window of a template's length that holds 75% of its
# shingles has a Jaccard similarity of at least 0.6 with it, and then shares
# one of 12 bands with a probability of 1 - 0.4^12, about 0.99998.
BANDS = 12

def _gnu(title: str, version: str, date: str) -> tuple[str, ...]:
    """Wording that the GNU licenses have in common."""
    return (
        f"This work is licensed under the [GNU {title}, version {version}].",
        f"under the terms of the [GNU {title} version {version}]",
        f"licensed under the [GNU {title} v{version}]",
        f"it under the terms of the [GNU {title}] as published by the Free Software Foundation, "
        f"either [version {version} of] the License, or (at your option) any later version.",
        f"it under the terms of the [GNU {title}] [version {version} as] published by the Free Software Foundation.",
        f"[GNU {title} Version {version}, {date}] Copyright (C)",
    )


def _creative_commons(title: str, short: str) -> tuple[str, ...]:
    """Wording that the Creative Commons licenses have in common."""
    return (
        f"licensed under a [Creative Commons {title} 4.0] International License.",
        f"licensed under the [Creative Commons {title} 4.0] International License.",
        f"Licensed under [{short} 4.0].",
        f"agree to be bound by the terms and conditions of this [Creative Commons {title} 4.0] International Public License",
    )


# Public notices by SPDX identifier: short forms, standard headers, and passages
# that only this license's full text has.  A long text is known by passages,
# as copies often leave out or change parts of it.  What stands in brackets
# tells a license from others of nearly the same wording, so it must be there
# word for word.
NOTICES = {
    "AGPL-3.0": (
        *_gnu("Affero General Public License", "3", "19 November 2007"),
        '["This License" refers to version 3 of the GNU Affero General Public License].',
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "under the [Apache License 2.0]",
        "under the [Apache 2.0 license]",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/[LICENSE-2.0]",
        "Apache License [Version 2.0, January 2004] http://www.apache.org/licenses/",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
        "sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    ),
    # With two clauses the disclaimer follows the second one.
    "BSD-2-Clause": (
        "under the [BSD 2-Clause] License",
        "in the documentation and/or other materials [provided with the distribution. THIS SOFTWARE IS PROVIDED] BY THE "
        'COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES',
    ),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "under the [BSD 3-Clause] License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    "CC0-1.0": (
        "[CC0 1.0] Universal",
        "To the extent possible under law, the author has [waived all copyright] and related or neighboring rights to this "
        "work",
    ),
    "CC-BY-4.0": (
        "This work is licensed under a Creative Commons [Attribution 4.0] International License.",
        *_creative_commons("Attribution", "CC BY"),
    ),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "CC BY-NC"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "CC BY-SA"),
    "GPL-2.0": (
        *_gnu("General Public License", "2", "June 1991"),
        "[This License applies to any program] or other work which contains a notice placed by the copyright holder "
        "saying it may be distributed under the terms of [this General Public License].",
    ),
    "GPL-3.0": (
        *_gnu("General Public License", "3", "29 June 2007"),
        '["This License" refers to version 3 of the GNU General Public License].',
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, [provided that the above copyright notice] and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": (
        *_gnu("Lesser General Public License", "2.1", "February 1999"),
        "applies to any software library or other program which contains a notice placed by the copyright holder or "
        "other authorized party saying it may be distributed under the terms of [this Lesser General Public License]",
    ),
    "LGPL-3.0": (
        *_gnu("Lesser General Public License", "3", "29 June 2007"),
        'As used herein, "this License" refers to [version 3 of the GNU Lesser General Public License]',
    ),
    "MIT": (
        "Released under the MIT License.",
        "under the MIT License",
        "MIT License Copyright (c)",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ),
    "MIT-0": ("under the [MIT No Attribution] License",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "under the terms of the [Mozilla Public License], version [2.0]",
        "under the [Mozilla Public License 2.0]",
        "Mozilla Public License [Version 2.0] 1. Definitions",
        '"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns '
        "Covered Software.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "released under the [Unlicense]",
    ),
}
# Tags of the GNU licenses may say whether later versions are allowed too.
NOTICES = {
    name: (
        *texts,
        *(f"SPDX-License-Identifier: {name}{end}" for end in ("", *(("-only", "-or-later", "+") if "GPL" in name else ()))),
    )
    for name, texts in NOTICES.items()
}


TEMPLATES = (
    "array<struct<license:string,size:int,distinct:int,shingles:array<bigint>,bands:array<bigint>,"
    "anchors:array<bigint>,needed:array<string>>>"
)


# The identifier of a license tag is one word, so that MIT is not found in MIT-0.
WORD = r"(?<=spdx-license-identifier:\x20?)[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*+\+?|[\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _shingles(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order; of all words when there are fewer."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + ahead) for ahead in range(width))))


def _part(array: Column, at: Column, size: Column) -> Column:
    """Up to ``size`` elements from place ``at`` (from 1) on; ``slice`` would copy the whole array each time."""
    return F.transform(F.sequence(at, F.least(at + size - 1, F.size(array))), lambda i: F.get(array, i - 1))


def _bands(shingles: Column) -> Column:
    """Band number and least hash under that band's seed, mixed into one number each."""
    seeds = F.array(*(F.lit(i) for i in range(BANDS)))
    return F.transform(
        seeds, lambda seed: F.xxhash64(seed, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, seed))))
    )


def _anchors(shingles: Column) -> Column:
    """Places (from 0) of the shingles that give the bands their least hashes."""
    seeds = F.array(*(F.lit(i) for i in range(BANDS)))
    return F.array_distinct(
        F.transform(
            seeds,
            lambda seed: F.array_min(
                F.transform(shingles, lambda s, i: F.struct(F.xxhash64(s, seed).alias("hash"), i.alias("at")))
            )["at"],
        )
    )


def cue_words(phrases: list[set[str]]) -> list[str]:
    """Few words of which every phrase holds one, so that a text without them holds none of the phrases."""
    cues = []
    while phrases:
        counts = Counter(word for phrase in phrases for word in phrase)
        cues.append(max(counts, key=lambda word: (len(word) > 4, counts[word], word)))
        phrases = [phrase for phrase in phrases if cues[-1] not in phrase]
    return cues


def _signatures(spark: SparkSession, templates: dict[str, tuple[str, ...]]) -> dict[int, list[Row]]:
    """Words, shingles, bands and anchors of each template, by the words in a shingle."""
    rows = [(name, text) for name, texts in sorted(templates.items()) for text in texts]
    words = spark.createDataFrame(rows, "license string, text string").withColumn("words", _words(F.col("text")))
    shingles = F.coalesce(
        *(F.when(F.size("words") == width, _shingles(F.col("words"), width)) for width in range(1, WORDS)),
        _shingles(F.col("words"), WORDS),
    )
    shingled = words.coalesce(1).withColumn("shingles", shingles)
    found = shingled.select("*", _bands(F.col("shingles")).alias("bands"), _anchors(F.col("shingles")).alias("anchors"))
    signed: dict[int, list[Row]] = {}
    for row in found.collect():
        signed.setdefault(min(len(row["words"]), WORDS), []).append(row)
    return signed


def _needed(text: str) -> list[str]:
    """The phrases in brackets, as lower-case words with a space on both sides."""
    return [f" {' '.join(re.findall(r'[^\W_]+', phrase.lower()))} " for phrase in re.findall(r"\[(.*?)\]", text)]


def _matches(words: Column, shingles: Column, hits: Column, known: list[Row], width: int) -> Column:
    """Per template that has an anchor among ``hits``, the best window that holds enough of it."""
    # One literal: thousands of small ones would take longer to plan than to run.
    described = [
        {
            "license": row["license"],
            "size": len(row["shingles"]),
            "distinct": len(set(row["shingles"])),
            "shingles": row["shingles"],
            "bands": row["bands"],
            "anchors": [row["shingles"][at] for at in row["anchors"]],
            "needed": _needed(row["text"]),
        }
        for row in known
    ]
    templates = F.from_json(F.lit(json.dumps(described)), TEMPLATES)

    def best(template: Column) -> Column:
        size = template["size"]
        last = F.greatest(F.size(shingles) - size + 1, F.lit(1))
        own = F.filter(hits, lambda hit: F.array_contains(template["anchors"], hit["shingle"]))
        # First shingles (from 1) of the windows that hold an anchor; no other window shares a band.
        starts = F.array_distinct(
            F.flatten(
                F.transform(
                    own,
                    lambda hit: F.sequence(F.greatest(hit["at"] - size + 1, F.lit(1)), F.least(hit["at"], last)),
                )
            )
        )
        near = F.filter(starts, lambda at: F.arrays_overlap(_bands(_part(shingles, at, size)), template["bands"]))
        checked = F.transform(
            near,
            lambda at: F.struct(
                (F.size(F.array_intersect(template["shingles"], _part(shingles, at, size))) / template["distinct"]).alias(
                    "contained"
                ),
                (-at).alias("before"),
                (size + (width - 1)).alias("words"),
                template["license"].alias("license"),
            ),
        )

        def whole(window: Column) -> Column:
            text = F.concat(F.lit(" "), F.array_join(_part(words, -window["before"], window["words"]), " "), F.lit(" "))
            return F.forall(template["needed"], lambda phrase: F.contains(text, phrase))

        return F.array_max(F.filter(checked, lambda w: (w["contained"] >= CONTAINED) & whole(w)))

    return F.filter(F.transform(templates, best), lambda window: window.isNotNull())


def find(
    df: DataFrame, text: str = "text", licenses: str = "licenses", templates: dict[str, tuple[str, ...]] | None = None
) -> DataFrame:
    """``df`` with an array of the license notices in each text.

    An entry has the ``license``, the share of a notice's shingles that one
    window holds (``contained``, at least ``CONTAINED``) and the window's first
    word (from 0) and length in ``words``; each license appears once, with its
    best, then first, then longest window.  Null and empty texts have none.  A
    column named like ``licenses`` is replaced.
    """
    templates = NOTICES if templates is None else templates
    known = _signatures(df.sparkSession, templates)
    cues = cue_words(
        [set(row["words"][at : at + width]) for width, rows in known.items() for row in rows for at in row["anchors"]]
    )
    kept = [F.col(f"`{name}`") for name in df.columns if name != licenses]

    has_cue = F.lower(F.col(text)).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(cues)})(?![\p{{L}}\p{{N}}])")
    split = df.select(*kept, F.when(has_cue, _words(F.col(text))).alias("__words"))
    shingled = split.select(
        *kept,
        "__words",
        *(F.when(F.col("__words").isNotNull(), _shingles(F.col("__words"), w)).alias(f"__shingles_{w}") for w in known),
    )

    def hits(width: int) -> Column:
        """Anchors of any template in the text, with their places (from 1)."""
        anchors = {row["shingles"][at] for row in known[width] for at in row["anchors"]}
        listed = ", ".join(f"{anchor}L" for anchor in sorted(anchors))
        return F.expr(
            f"filter(transform(__shingles_{width}, (s, i) -> if(s in ({listed}), struct(s as shingle, i + 1 as at), null)),"
            " hit -> hit is not null)"
        )

    anchored = shingled.select("*", *(hits(width).alias(f"__hits_{width}") for width in known))
    none = F.array().cast("array<struct<contained:double,before:int,words:int,license:string>>")
    windows = anchored.select(
        *kept,
        F.concat(
            none,
            *(
                F.when(
                    F.size(f"__hits_{width}") > 0,
                    _matches(F.col("__words"), F.col(f"__shingles_{width}"), F.col(f"__hits_{width}"), rows, width),
                ).otherwise(none)
                for width, rows in known.items()
            ),
        ).alias("__windows"),
    )

    def entry(name: Column) -> Column:
        top = F.array_max(F.filter("__windows", lambda window: window["license"] == name))
        return F.struct(
            name.alias("license"),
            top["contained"].alias("contained"),
            (-top["before"] - 1).alias("first_word"),
            top["words"].alias("words"),
        )

    names = F.array_sort(F.array_distinct(F.transform("__windows", lambda window: window["license"])))
    return windows.select(*kept, F.transform(names, entry).alias(licenses))

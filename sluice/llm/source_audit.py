"""Source divergence audit: how far the wording of each source strays from its language.

Every language keeps the terms found in at least three of its documents.  They
are numbered in sorted order and built into minimal acyclic transducers
(:mod:`sluice.llm.lexicon`); the texts then stream through these, which count
terms by number.  Each source and each language gives a kept term a smoothed
share ``p`` of its terms, in parts of a billion.  The audit reports

* ``pair``: the chi-square distance of a source from each other source of its language;
* ``term``: the terms that set a source most apart from its language as a whole.

All shares and distances are whole numbers, so that results are exact and do
not depend on the order of work.

A null text, language or source counts as an empty one.  A source without terms
has the same share for each kept term.  In a language that keeps no terms all
sources are at distance 0.  Every row is a document, repeated rows too.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.lexicon import Lexicon
from sluice.llm.ordering import numbered
from sluice.session import new_run_folder

MIN_DOCUMENTS = 3
TOP_TERMS = 200

# By byte: itself, its small letter, or a space where terms end.
LETTER_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()

# Terms in one transducer, and bytes of transducers sent to the tasks at once.
LEXICON_TERMS = 1_000_000
LEXICON_BYTES = 128 << 20
# Distinct terms a task counts before it passes the counts on.
_COUNTED_TERMS = 500_000
# Terms whose shares are compared together, for all sources of a language.
_COMPARED_TERMS = 1024
# Marks the row that says that a source occurs, whatever its terms.
_PRESENT = -1


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))


def _rows(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang`` and ``term`` (bytes) of the terms in at least ``min_documents`` documents of the language."""
    schema = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("n", pa.int64())])

    def flat(lang: str, counts: Counter) -> pa.RecordBatch:
        return _rows(schema, [[lang] * len(counts), list(counts), list(counts.values())])

    def count(batches):
        by_lang: dict[str, Counter] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                counts = by_lang.setdefault(lang, Counter())
                held -= len(counts)
                counts.update(set(text.as_py().translate(LETTER_BYTES).split()))
                held += len(counts)
                if held > _COUNTED_TERMS:
                    yield from map(flat, by_lang.keys(), by_lang.values())
                    by_lang, held = {}, 0
        yield from map(flat, by_lang.keys(), by_lang.values())

    found = _documents(docs).select("lang", "text").mapInArrow(count, "lang string, term binary, n bigint")
    totals = found.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") >= min_documents).select("lang", "term")


def vocabulary(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``ordinal`` from 0 on in the order of UTF-8 bytes, and ``term`` of each kept term."""
    folder = new_run_folder(docs.sparkSession, "terms")
    kept_terms(docs, min_documents).write.parquet(folder)
    placed = numbered(docs.sparkSession.read.parquet(folder), [F.asc("lang"), F.asc("term")])
    first = placed.groupBy("lang").agg(F.min("position").alias("first"))
    return placed.join(first, "lang").select("lang", (F.col("position") - F.col("first")).alias("ordinal"), "term")


def lexicons(terms: DataFrame, terms_each: int = LEXICON_TERMS) -> DataFrame:
    """Transducers over runs of up to ``terms_each`` terms of a :func:`vocabulary`, with their first ordinal."""
    schema = pa.schema([("lang", pa.string()), ("first", pa.int64()), ("lexicon", pa.binary())])

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("ordinal")
        made = Lexicon.build(group["term"].to_pylist()).to_bytes()
        return pa.Table.from_arrays([group["lang"][:1], group["ordinal"][:1], pa.array([made], pa.binary())], schema=schema)

    runs = terms.groupBy("lang", F.floor(F.col("ordinal") / terms_each))
    return runs.applyInArrow(build, "lang string, first bigint, lexicon binary")


def _bundles(made: DataFrame, bytes_at_once: int) -> list[Column]:
    """Conditions that part the transducers into sets of at most so many bytes, or of a single one."""
    sizes = made.select("lang", "first", F.length("lexicon").alias("size")).orderBy("lang", "first").collect()
    bundles, room = [], 0
    for lang, first, size in sizes:
        this = (F.col("lang") == lang) & (F.col("first") == first)
        if bundles and size <= room:
            bundles[-1], room = bundles[-1] | this, room - size
        else:
            bundles.append(this)
            room = bytes_at_once - size
    return bundles or [F.lit(False)]


def term_counts(docs: DataFrame, made: DataFrame, bytes_at_once: int = LEXICON_BYTES) -> DataFrame:
    """``lang``, ``source``, ``ordinal`` and ``n``: occurrences of the terms that the transducers know.

    The texts are read once for every ``bytes_at_once`` of transducers, so a
    task holds no more than that of a vocabulary that grows with the corpus.
    Each source also has a row for ordinal -1 with ``n`` = 0.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "term-counts")
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("ordinal", pa.int64()), ("n", pa.int64())])
    for number, bundle in enumerate(_bundles(made, bytes_at_once)):
        stored = [tuple(row) for row in made.where(bundle).collect()]

        def count(batches, stored=stored):
            known: dict[str, list] = {}
            for lang, first, lexicon in stored:
                known.setdefault(lang, []).append((first, Lexicon.from_bytes(lexicon)))
            for batch in batches:
                texts: dict[tuple, list[bytes]] = {}
                for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                    texts.setdefault((lang, source), []).append(text.translate(LETTER_BYTES))
                for (lang, source), own in texts.items():
                    joined = b" ".join(own)
                    found = [(np.array([_PRESENT]), np.array([0]))]
                    for first, lexicon in known.get(lang, ()):
                        ordinals, n = np.unique(lexicon.ordinals(joined), return_counts=True)
                        found.append((ordinals + first, n))
                    ordinals, n = map(np.concatenate, zip(*found))
                    yield _rows(schema, [[lang] * len(n), [source] * len(n), ordinals, n])

        texts = _documents(docs).withColumn("text", F.col("text").cast("binary"))
        counted = texts.mapInArrow(count, "lang string, source string, ordinal bigint, n bigint")
        totals = counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))
        totals.write.parquet(f"{folder}/bundle={number}")
    counts = spark.read.option("recursiveFileLookup", "true").parquet(folder)
    return counts.where((F.col("ordinal") != _PRESENT) | F.col("_metadata.file_path").contains("/bundle=0/"))


def _share(n: str, total: str) -> Column:
    """Smoothed share of a term in parts of a billion; exact, however large the counts."""
    return F.expr(f"1 + (1000000000 * cast({n} + 1 as decimal(20, 0))) div ({total} + n_terms)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _compare(group: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one run of terms."""
    sources = group.filter(pc.equal(group["slot"], _PRESENT)).sort_by("source")
    names = sources["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    width = sources["width"][0].as_py()
    shares = np.repeat(sources["p"].to_numpy()[:, None], width, axis=1)
    given = group.filter(pc.not_equal(group["slot"], _PRESENT))
    rows = [place[name] for name in given["source"].to_pylist()]
    shares[rows, given["slot"].to_numpy()] = given["p"].to_numpy()
    others = {name: ((shares - own) ** 2 // own).sum(axis=1) for name, own in zip(names, shares)}
    pairs = [(source, item, value) for item, of in others.items() for source, value in zip(names, of) if source != item]
    columns = [list(column) for column in zip(*pairs)] or [[], [], []]
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    return pa.Table.from_batches([_rows(schema, [[group["lang"][0].as_py()] * len(pairs), *columns])])


def source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, summed over all kept terms.

    Terms are compared in runs, each a task's table of sources by terms.
    """
    run = F.floor(F.col("ordinal") / _COMPARED_TERMS)
    given = shares.select(
        "lang", "source", run.alias("run"), (F.col("ordinal") % _COMPARED_TERMS).alias("slot"), "p", F.lit(0).alias("width")
    )
    runs = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("n_terms") - 1) / _COMPARED_TERMS)).cast("int"))
    absent = sources.withColumn("run", F.explode(runs)).select(
        "lang",
        "source",
        F.col("run").cast("bigint"),
        F.lit(_PRESENT).cast("bigint").alias("slot"),
        F.col("p_absent").alias("p"),
        F.least(F.lit(_COMPARED_TERMS), F.col("n_terms") - F.col("run") * _COMPARED_TERMS).cast("int").alias("width"),
    )
    parts = given.unionByName(absent).groupBy("lang", "run")
    compared = parts.applyInArrow(_compare, "lang string, source string, item string, value bigint")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` as described at the top.

    Within a source and part, rank 1 has the highest value and ties go by the
    UTF-8 bytes of the item.  All pairs are ranked, terms up to ``top_terms``.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "audit")
    vocabulary(docs, min_documents).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    lexicons(terms).write.parquet(f"{folder}/lexicons")
    counts = term_counts(docs, spark.read.parquet(f"{folder}/lexicons"))

    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(sizes, "lang", "left")
    totals = totals.withColumn("n_terms", F.coalesce("n_terms", F.lit(0).cast("bigint")))
    totals = totals.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
    # Without kept terms there is no share to take.
    sources = totals.withColumn("p_absent", F.when(F.col("n_terms") > 0, _share("0", "total")).otherwise(1))

    given = counts.where(F.col("ordinal") != _PRESENT).join(sources, ["lang", "source"])
    everywhere = F.sum("n").over(Window.partitionBy("lang", "ordinal"))
    given = given.withColumn("lang_n", everywhere).select(
        "lang", "source", "ordinal", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")
    )
    given.write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("ordinal"))
    marked = shares.where("p > q").withColumn("value", _distance("p", "q"))
    top = marked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    by_term = top.join(terms, ["lang", "ordinal"]).withColumn("item", F.col("term").cast("string"))

    farthest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    by_source = source_distances(shares, sources).withColumn("rank", F.row_number().over(farthest))

    def part(name: str, rows: DataFrame) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")

    return part("pair", by_source).unionByName(part("term", by_term))

"""The transducer vocabulary, and the source audit against a plain restatement of its rules."""

import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import source_audit, tables
from sluice.llm.lexicon import Lexicon
from tests.llm.conftest import ODD_TEXTS

TERMS = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERMS.findall("".join(c.lower() if c.isascii() else c for c in text))


def plain_audit(docs):
    """Audit of (text, lang, source) rows."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in (tuple(value or "" for value in row) for row in docs):
        terms = plain_terms(text)
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    rows = []
    for lang, found in documents.items():
        kept = [term for term, n in found.items() if n >= 3]

        def shares(counted, kept=kept):
            total = sum(counted[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (counted[term] + 1) // total for term in kept}

        own = {source: counted for (of, source), counted in counts.items() if of == lang}
        p = {source: shares(counted) for source, counted in own.items()}
        q = shares(sum(own.values(), Counter()))
        for source in own:
            pairs = [
                (-sum((p[source][t] - p[other][t]) ** 2 // p[other][t] for t in kept), other.encode())
                for other in own
                if other != source
            ]
            marks = [
                (-((p[source][t] - q[t]) ** 2 // q[t]), t.encode())
                for t in kept
                if own[source][t] and p[source][t] > q[t]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:200])):
                rows += [(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(items, 1)]
    return Counter(rows)


def as_counter(df):
    return Counter(map(tuple, df.collect()))


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abcé漢", min_size=1, max_size=6)), st.lists(st.text("abcé漢", max_size=7)))
def test_lexicon_knows_the_place_of_each_term(terms, words):
    terms = sorted(term.encode() for term in terms)
    lexicon = Lexicon.from_bytes(Lexicon.build(terms).to_bytes())
    text = b" ".join([*terms, b"", *(word.encode() for word in words)])
    place = {term: i for i, term in enumerate(terms)}
    assert sorted(lexicon.ordinals(text)) == sorted(place[word] for word in text.split() if word in place)


def test_lexicon_shares_endings():
    terms = sorted(start + b"ation" for start in (b"n", b"r", b"st"))
    assert len(Lexicon.build(terms).accepts) == 8


# Made-up documents: languages with and without kept terms, and a source without any.
DOCS = [
    *((text, "xx", "odd") for text in ODD_TEXTS),
    *((f"Haus Baum {'Baum ' * (i % 4)}term{'abc'[i % 3]} É{i % 2}", "de", f"s{i % 5}") for i in range(60)),
    ("123 !!", "de", "numbers"),
    (None, None, None),
    *([("alpha beta alpha", "", "")] * 4),
    ("rare words only", "fr", "a"),
    ("nothing kept here", "fr", "b"),
]


def test_audit_equals_the_plain_rules(spark):
    rows = spark.createDataFrame(DOCS, "text string, lang string, source string").repartition(4)
    assert as_counter(source_audit.audit(rows)) == plain_audit(DOCS)


def test_many_small_transducers_count_the_same(spark):
    rows = spark.createDataFrame(DOCS, "text string, lang string, source string")
    terms = source_audit.vocabulary(rows)
    whole = source_audit.term_counts(rows, source_audit.lexicons(terms))
    parts = source_audit.term_counts(rows, source_audit.lexicons(terms, terms_each=2), bytes_at_once=1)
    assert as_counter(whole) == as_counter(parts)


def test_whole_documents_table(spark, tables_dir):
    docs = tables.read_table(spark, tables_dir, "documents").select("text", "lang", "source").collect()
    assert as_counter(tables.source_divergence(spark, tables_dir)) == plain_audit(docs)


def test_empty_table(spark):
    assert source_audit.audit(spark.createDataFrame([], "text string, lang string, source string")).collect() == []

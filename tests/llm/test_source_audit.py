"""The comparison of sources against plain counting, with nulls, repeated rows, long words and clashing column names."""

import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from meterbill.llm.source_audit import compare_sources, sort_words, word_bounds

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {a: a + 32 for a in range(ord("A"), ord("Z") + 1)}

# Made up: words that share long beginnings, words outside ASCII, nulls and a source without words.
TEXTS = [
    ("en", "web", "Apple apple applesauce applesauces, the APPLE"),
    ("en", "web", "the applesauce Ünder ünder"),
    ("en", "books", "the the apples"),
    ("en", "books", "applesauces and the applesauce"),
    ("en", None, "applesauce the 1234"),
    ("en", "empty", None),
    ("en", "empty", ""),
    (None, "web", "the the"),
    ("fr", "web", "été ÉTÉ " + "x" * 5000),
    ("fr", "web", "été ÉTÉ " + "x" * 5000),
    ("de", "one", "12 34 !"),
    ("de", "two", "allein"),
]


def expected(rows, least_docs, top):
    docs, times = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = TERM.findall((text or "").translate(LOWER))
        docs[lang or ""].update(set(words))
        times[lang or "", source or ""].update(words)
    result = []
    for lang in docs:
        terms = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for x, s in times if x == lang]

        def shares(counts, terms=terms):
            total = sum(counts[t] for t in terms)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        of = {s: shares(times[lang, s]) for s in sources}
        whole = shares(sum((times[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum(apart(of[s][t], of[o][t]) for t in terms)) for o in sources if o != s]
            typical = [(t, apart(of[s][t], whole[t])) for t in terms if times[lang, s][t] and of[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", typical, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                result += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(found[:most], 1)]
    return sorted(result)


def test_made_up_texts_equal_plain_counting(spark):
    docs = spark.createDataFrame(TEXTS, "lang string, source string, text string").withColumns({"term": F.lit("x"), "share": F.lit(1), "number": F.lit(2)})
    for least_docs, top in ((1, 100), (2, 1), (50, 10)):
        assert sorted(map(tuple, compare_sources(docs, least_docs=least_docs, top=top).collect())) == expected(TEXTS, least_docs, top)


def test_sample_documents_equal_plain_counting(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = [tuple(x) for x in docs.select("lang", "source", "text").collect()]
    assert sorted(map(tuple, compare_sources(docs).collect())) == expected(rows, 10, 10)


def test_empty_table_gives_no_rows(spark):
    assert compare_sources(spark.createDataFrame([], "lang string, source string, text string")).isEmpty()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aaaabB é1 ", max_size=60), min_size=1, max_size=8))
def test_words_are_sorted_by_all_their_bytes(texts):
    encoded = [x.encode() for x in texts]
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    starts, ends = word_bounds(data, np.cumsum([0, *map(len, encoded[:-1])]))
    words = [data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
    assert words == [w.encode() for x in texts for w in TERM.findall(x)]
    if words:
        order, new = sort_words(data, starts, ends)
        ordered = [words[i] for i in order]
        assert ordered == sorted(words)
        assert new.tolist() == [i == 0 or ordered[i] != ordered[i - 1] for i in range(len(words))]

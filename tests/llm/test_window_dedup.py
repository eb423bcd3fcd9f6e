"""Removal of word sequences that earlier documents have, against comparing all of them."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from meterbill.llm.window_dedup import keep_first_occurrences

WORD = re.compile("[^\x20\x09-\x0d]+")
PASSAGE = " ".join(f"w{i}" for i in range(13))

# Made up: passages of just enough words, one word less, in changed surroundings, within one text, with other spaces and cases.
TEXTS = [
    (5, f"five {PASSAGE} five"),
    (1, f"one\t{PASSAGE} one"),
    (2, f"two {PASSAGE} {PASSAGE} two"),
    (3, PASSAGE[:-4]),
    (4, PASSAGE.upper()),
    (6, PASSAGE.replace(" ", "\n\n")),
    (7, f"{PASSAGE} w13 w14"),
    (8, f"{PASSAGE} w13 w14"),
    (9, None),
    (10, ""),
    (11, " \t "),
    (12, "same " * 40),
    (13, "same " * 30 + "end"),
    (14, " ".join(f"w{i % 977}" for i in range(60_000))),
]
ODD = [(None, f"no id {PASSAGE}"), (7, f"again {PASSAGE}"), (8, f"{PASSAGE} w13 w14")]


def expected(rows, length=13):
    texts = [(2**63 if d is None else d, WORD.findall(t or "")) for d, t in rows]
    first = {}
    for d, words in texts:
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            first[window] = min(first.get(window, d), d)
    result = []
    for (d, _), (order, words) in zip(rows, texts, strict=True):
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            if first[tuple(words[i : i + length])] < order:
                gone[i : i + length] = [True] * length
        result.append((d, " ".join(w for w, g in zip(words, gone, strict=True) if not g), len(words), sum(gone)))
    return sorted(result, key=str)


@pytest.mark.parametrize("counters", [1, 1 << 10, 1 << 20])
def test_made_up_texts_equal_comparing_all(spark, counters):
    rows = TEXTS + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"doc": F.lit(1), "first": F.lit("x"), "spans": F.lit(2), "tag": F.lit(3)})
    assert sorted(map(tuple, keep_first_occurrences(docs, counters=counters).collect()), key=str) == expected(rows)


def test_sample_documents_equal_comparing_all(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = [tuple(x) for x in docs.select("doc_id", "text").collect()]
    found = sorted(map(tuple, keep_first_occurrences(docs).collect()), key=str)
    assert found == expected(rows)
    assert any(removed for _, _, _, removed in found)


def test_empty_table_gives_no_rows(spark):
    assert keep_first_occurrences(spark.createDataFrame([], "doc_id long, text string")).isEmpty()

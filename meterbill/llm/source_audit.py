"""Compare the sources of a corpus by the words they use, language by language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbill.llm.shared import durable

#: Bytes of text whose words are sorted at once; a longer text is sorted alone.
SORT_BYTES = 4 << 20
#: Shares are whole numbers out of this many, so that sums don't depend on their order.
WHOLE = 1_000_000_000

_IS_LETTER = np.ones(256, dtype=bool)  # bytes from 0x80 on belong to characters outside ASCII
_IS_LETTER[:128] = [chr(x).isalpha() for x in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_bounds(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in joined texts. Words are runs of ASCII letters and of characters outside ASCII."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_LETTER[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first = text_starts[text_starts < len(data)]  # a word never goes on in the next text
    starts[first] = inside[first + 1]
    ends[first[first > 0] - 1] = inside[first[first > 0]]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def sort_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers to words in the order of their bytes, and marks of those that differ from the one before.

    A multikey quicksort that takes eight bytes as one key. Words that are equal so far
    stay together and are partitioned by their next eight bytes, until they differ or end.
    """
    slices = np.zeros(len(data) + 8, dtype=np.uint64)  # the eight bytes from each place on, the first one highest
    slices[: len(data)] = data
    for width in (1, 2, 4):
        slices[:-width] = (slices[:-width] << np.uint64(8 * width)) | slices[width:]
    sizes = ends - starts

    def key(words: np.ndarray, depth: int) -> np.ndarray:
        beyond = np.clip(8 - (sizes[words] - depth), 0, 7).astype(np.uint64) * np.uint64(8)
        return np.where(sizes[words] > depth, slices[np.minimum(starts[words] + depth, len(data))] >> beyond << beyond, np.uint64(0))

    keys = key(np.arange(len(starts)), 0)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    open_at, depth = np.arange(len(order)), 8
    while True:
        group = np.cumsum(new)
        # A word goes on if it is longer; those that are equal so far and end here are equal.
        alone = new[open_at] & np.append(new, True)[open_at + 1]
        open_at = open_at[(sizes[order[open_at]] >= depth) & ~alone]
        if not len(open_at):
            return order, new
        keys = key(order[open_at], depth)
        by = np.lexsort((keys, group[open_at]))
        order[open_at], keys = order[open_at[by]], keys[by]
        new[open_at[1:]] |= keys[1:] != keys[:-1]
        depth += 8


def _count(texts: pa.LargeBinaryArray, groups: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """The words of some texts: word, group, documents and occurrences for each word of each group."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    starts, ends = word_bounds(data, offsets[:-1])
    if not len(starts):
        return
    order, new = sort_words(data, starts, ends)
    # Texts are numbered by group, so that sorting (word, text) also brings the texts of a group together.
    by_group = np.argsort(groups, kind="stable")
    number = np.empty(len(groups), dtype=np.int64)
    number[by_group] = np.arange(len(groups))
    text = number[np.searchsorted(offsets, starts[order], side="right") - 1]
    pairs = np.sort((np.cumsum(new) - 1) * len(groups) + text)
    word, text = np.divmod(pairs, len(groups))
    group = groups[by_group][text]
    first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (group[1:] != group[:-1])))
    new_text = np.append(True, pairs[1:] != pairs[:-1])
    # Every second piece of the buffer is a word; those between are skipped.
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), 2 * len(starts) - 1, [None, pa.py_buffer(np.stack([starts, ends], axis=1).ravel()), pa.py_buffer(data)])
    words = pieces.take(pa.array(2 * order[np.flatnonzero(new)[word[first]]]))
    yield words.cast(pa.binary()).cast(pa.string()), group[first], np.add.reduceat(new_text, first, dtype=np.int64), np.diff(np.append(first, len(pairs)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"]).to_pylist()
        number = {key: i for i, key in enumerate(dict.fromkeys((x["lang"], x["source"]) for x in keys))}
        groups = np.array([number[x["lang"], x["source"]] for x in keys], dtype=np.int64)
        langs, sources = (pa.array(x, pa.string()) for x in zip(*number, strict=True)) if number else (pa.array([], pa.string()),) * 2
        none = pa.array(np.zeros(len(number), dtype=np.int64))
        # A row without a word makes every group known, also one without any.
        yield pa.RecordBatch.from_arrays([langs, sources, pa.array([""] * len(number), pa.string()), none, none], ["lang", "source", "term", "docs", "times"])
        texts = batch.column(2).cast(pa.large_binary())
        size = np.cumsum([len(x) for x in texts.to_numpy(zero_copy_only=False)]) // SORT_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            for words, group, docs, times in _count(texts.slice(a, b - a), groups[a:b]) if b > a else ():
                at = pa.array(group)
                yield pa.RecordBatch.from_arrays([langs.take(at), sources.take(at), words, pa.array(docs), pa.array(times)], ["lang", "source", "term", "docs", "times"])


def _share(times: Column, total: Column, terms: Column) -> Column:
    """The part of WHOLE that a term has, two more than counted for each; decimals keep the product exact."""
    return F.call_function("div", (times.cast("decimal(20,0)") + 2) * WHOLE, total + 2 * terms) + 1


def _difference(p: Column, q: Column) -> Column:
    """How far two shares differ, as a part of their sum."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two sources of a language, the summed difference over the terms of this task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, without, present in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            share = np.array(without, dtype=np.int64)
            for x in present:
                share[x["number"] - 1] = x["share"]
            apart = share[:, None] - share
            total = sums.setdefault(lang, np.zeros(apart.shape, dtype=np.int64))
            total += apart * apart // (share[:, None] + share)
    for lang, total in sums.items():
        one, other = np.indices(total.shape).reshape(2, -1) + 1
        yield pa.RecordBatch.from_arrays([pa.array([lang] * total.size, pa.string()), pa.array(one), pa.array(other), pa.array(total.ravel())], ["lang", "number", "other", "value"])


def compare_sources(
    docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text", least_docs: int = 10, top: int = 10
) -> DataFrame:
    """How the sources of each language differ from each other, and the words that set each apart.

    Words have ASCII letters, in lower case, and characters outside ASCII. Those in at
    least ``least_docs`` documents of a language are its terms. A source gives each term
    a share of its words, and two shares p and q differ by (p - q)^2 / (p + q).

    1. Each task sorts pointers to the starts of its words. Runs of equal words give the
       documents and occurrences by source, which Spark then adds up.
    2. For each pair of sources of a language, the differences of all terms are summed.
    3. Each source's terms are ranked by how far they exceed their share of the language.

    Returns ``lang, source, part, item, value, rank``. In part ``pair``, item is another
    source and value the summed difference, for all of them. In part ``term``, item is a
    term, and only ``top`` ranks are listed. Ties are in order of the item. Nulls count as
    empty names and texts; a source without terms still has its pairs. An empty table
    gives no rows. Repeated rows count each time, and other columns are ignored. A text
    has to fit in a worker's memory some 30 times over, and so have the sources of a language.
    """
    named = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(y) for x, y in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    parts = named.mapInArrow(_count_words, "lang string, source string, term string, docs long, times long")
    counts = durable(parts.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("times").alias("times")), "word-counts")
    terms = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("times").alias("lang_times")).where(F.col("docs") >= least_docs).drop("docs")
    terms = durable(terms, "terms")

    # One row per language, and one per source of a language.
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    used = counts.join(terms, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    sources = durable(sources.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source"))), "sources")

    shares = used.join(sources, ["lang", "source"]).select("lang", "source", "number", "term", _share(F.col("times"), F.col("total"), F.col("terms")).alias("share"), _share(F.col("lang_times"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    shares = durable(shares, "shares")
    p, q = F.col("share"), F.col("lang_share")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = shares.where(p > q).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference(p, q).alias("value"))
    typical = typical.withColumn("rank", rank).where(F.col("rank") <= top)

    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    without = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("number", absent.alias("share"))))["share"].alias("without"))
    present = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "share")).alias("present"))
    sums = present.join(without, "lang").select("lang", "without", "present").mapInArrow(_sum_pairs, "lang string, number long, other long, value long")
    sums = sums.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    pairs = sources.select("lang", "source", "number").join(others, "lang").where("number != other").join(sums, ["lang", "number", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", rank)
    return pairs.union(typical)

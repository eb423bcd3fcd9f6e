"""Remove word sequences that an earlier document has already, after a count-min sketch has ruled out most of the text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared import durable, in_slices, mix, slabs, texts_as_bytes, word_hashes
from meterbill.llm.suffix_dedup import window_minima

#: Words of a probe. Windows are counted by the one of their probes that hashes lowest.
PROBE_WORDS = 5
#: Counters of each row of the sketch, and bits that number them within a block.
COUNTERS, BLOCK_BITS = 1 << 27, 16
ROWS = 2
#: Probes that a task counts before it passes them on.
HELD = 1 << 22

_U = np.uint64
SECTION = "probe long, content long"


def _rolled(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash for each run of so many neighbouring words."""
    factors = mix(np.arange(1, words + 1, dtype=np.uint64) * _U(0xA24BAED4963EE407)) | _U(1)
    rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i, factor in enumerate(factors):
        rolled += hashes[i : i + len(rolled)] * factor
    return mix(rolled)


def sections(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut the windows of ``length`` words of some texts into sections of neighbours that share a probe.

    Equal windows have it at the same offset, so two of them never share a section.
    Yields for many texts at once: the number of the first, and per section the text's
    place after it, the first window's first word, the number of windows and the probe's
    hash; then the hashes of all windows, section by section.
    """
    for first, last in slabs(texts):
        hashes, bounds = word_hashes(texts[first:last], fold_case=False)
        if len(hashes) < length:
            continue
        probes = _rolled(hashes, PROBE_WORDS)
        low = _U((1 << len(probes).bit_length()) - 1)  # the low bits tell where the smallest one stands
        minima = window_minima((probes & ~low) | np.arange(len(probes), dtype=np.uint64), length - PROBE_WORDS + 1)
        text = np.repeat(np.arange(last - first), np.diff(bounds))
        inside = text[: len(minima)] == text[length - 1 :]  # windows that reach into the next text don't count
        new = np.ones(len(minima) + 1, dtype=bool)
        new[1:-1] = (minima[1:] != minima[:-1]) | (inside[1:] != inside[:-1]) | (text[1 : len(minima)] != text[: len(minima) - 1])
        starts = np.flatnonzero(new)
        counts, starts = np.diff(starts), starts[:-1]
        counts, starts = counts[inside[starts]], starts[inside[starts]]
        yield first, text[starts], starts - bounds[text[starts]], counts, probes[(minima[starts] & low).astype(np.int64)], _rolled(hashes, length)[inside]


def _cells(probes: np.ndarray, counters: int) -> np.ndarray:
    """The counter of each probe in each row of the sketch; rows follow each other."""
    return np.concatenate([(mix(probes + _U(row)) & _U(counters - 1)) + _U(row * counters) for row in range(ROWS)])


def _sketch(length: int, counters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count this task's probes. Counts stop at two, so a counter is listed once or twice in its block."""

    def blocks(held: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.sort(_cells(np.concatenate(held), counters))
        cells = cells[np.append([True, True], cells[2:] != cells[:-2])[: len(cells)]]
        block = (cells >> _U(BLOCK_BITS)).astype(np.int32)
        bounds = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        offsets = 2 * np.append(bounds, len(cells)).astype(np.int32)
        listed = pa.BinaryArray.from_buffers(pa.binary(), len(bounds), [None, pa.py_buffer(offsets), pa.py_buffer(cells.astype("<u2"))])
        return pa.RecordBatch.from_arrays([pa.array(block[bounds]), listed], ["block", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in in_slices(batches):
            for _, _, _, _, probes, _ in sections(texts_as_bytes(batch.column(0)), length):
                held.append(probes)
                size += len(probes)
                if size >= HELD:
                    yield blocks(held)
                    held, size = [], 0
        if size:
            yield blocks(held)

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks of all tasks, which come in order; a bit is set where the sum is two or more."""
    at, counts = None, np.zeros(1 << BLOCK_BITS, dtype=np.uint8)

    def bits() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(counts > 1, bitorder="little").tobytes()])], ["block", "bits"])

    for batch in batches:
        for block, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if block != at:
                if at is not None:
                    yield bits()
                at, counts = block, np.zeros(1 << BLOCK_BITS, dtype=np.uint8)
            found, times = np.unique(np.frombuffer(cells.as_buffer(), dtype="<u2"), return_counts=True)
            counts[found] = np.minimum(counts[found] + times, 2)
    if at is not None:
        yield bits()


def sketch_repeats(texts: DataFrame, length: int, counters: int) -> Broadcast[np.ndarray]:
    """One bit for each counter of the merged sketch: whether it has reached two. That is ROWS * counters / 8 bytes at most."""
    parts = texts.mapInArrow(_sketch(length, counters), "block int, cells binary")
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(_merge, "block int, bits binary")
    sketch = np.zeros(ROWS * max(counters, 1 << BLOCK_BITS) // 8, dtype=np.uint8)
    size = (1 << BLOCK_BITS) // 8
    for row in merged.collect():
        sketch[row["block"] * size : (row["block"] + 1) * size] = np.frombuffer(row["bits"], dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(sketch)


def _repeated_sections(length: int, counters: int, sketch: Broadcast[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sections whose probe occurs twice or more by every row of the sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for first, text, starts, counts, probes, windows in sections(texts_as_bytes(batch.column(2)), length):
                cells = _cells(probes, counters)
                often = (sketch.value[cells >> _U(3)] >> (cells & _U(7)).astype(np.uint8) & 1).reshape(ROWS, -1).all(axis=0)
                windows = windows[np.repeat(often, counts)].view(np.int64)
                ends = np.cumsum(counts[often])
                if not len(ends):
                    continue
                # A section is told by all its windows.
                content = np.add.reduceat(mix(windows.view(np.uint64) + np.arange(len(windows), dtype=np.uint64) - np.repeat(ends - counts[often], counts[often]).astype(np.uint64)), ends - counts[often])
                keys = [batch.column(i).take(pa.array(first + text[often])) for i in (0, 1)]
                listed = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(windows))
                columns = [*keys, pa.array(starts[often].astype(np.int32)), pa.array(probes[often].view(np.int64)), pa.array(content.view(np.int64)), listed]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "tag", "start", "probe", "content", "windows"])

    return run


def _document_key(id_column: str, text_column: str) -> list[Column]:
    """The place of a document in the order of ids, null last, and a hash that tells texts with one id apart."""
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64(text_column).alias("tag")]


def repeated_words(docs: DataFrame, id_column: str, text_column: str, length: int, counters: int) -> DataFrame:
    """``doc, tag, spans``: ranges of words that windows cover which a document before has too."""
    texts = docs.select(*_document_key(id_column, text_column), F.col(text_column).alias("text"))
    sketch = sketch_repeats(texts.select("text"), length, counters)
    # Sections are found twice, which takes less than keeping them with all their windows.
    every = texts.mapInArrow(_repeated_sections(length, counters, sketch), f"doc long, tag long, start int, {SECTION}, windows array<long>")

    # Equal sections are counted once, so copies don't multiply the windows to group.
    variants = durable(every.groupBy("probe", "content").agg(F.min("doc").alias("first"), F.min("windows").alias("windows")), "variants")
    windows = variants.select("probe", "content", "first", F.posexplode("windows").alias("at", "window"))
    earliest = windows.groupBy("probe", "window").agg(F.min("first").alias("earliest"), F.max("first").alias("last")).where("earliest < last").drop("last")
    earliest = durable(earliest, "earliest")
    late = windows.join(earliest, ["probe", "window"]).where("earliest < first").groupBy("probe", "content").agg(F.collect_list("at").alias("late"))
    firsts = variants.select("probe", "content", "first", F.size("windows").alias("n")).join(late, ["probe", "content"], "left")
    firsts = durable(firsts, "first-sections")

    here = every.select("doc", "tag", "start", "probe", "content").join(firsts, ["probe", "content"]).where("doc > first or late is not null")
    whole = F.array(F.struct(F.col("start").alias("first"), (F.col("start") + F.col("n") - 1 + length).alias("last")))
    parts = F.transform("late", lambda at: F.struct((F.col("start") + at).alias("first"), (F.col("start") + at + length).alias("last")))
    return here.groupBy("doc", "tag").agg(F.flatten(F.collect_list(F.when(F.col("doc") > F.col("first"), whole).otherwise(parts))).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts, n_words, n_removed = [], [], []
        for text, spans in zip(texts_as_bytes(batch.column(0)), batch.column(1), strict=True):
            words = text.split()
            n_words.append(len(words))
            if spans.is_valid:
                steps = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(steps, spans.values.field("first").to_numpy(), 1)
                np.add.at(steps, spans.values.field("last").to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(steps)[:-1] == 0).tolist()]
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words))
        numbers = [pa.array(x, pa.int64()) for x in (n_words, n_removed)]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), *numbers, *batch.columns[2:]], ["text", "n_words", "n_removed", *batch.schema.names[2:]])


def keep_first_occurrences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 13, counters: int = COUNTERS) -> DataFrame:
    """Each document's words without those of passages that a document with a smaller id has too.

    A window is ``length`` words in a row (PROBE_WORDS at least) of one document; words
    end at ASCII white space. Every word that a repeated window covers goes. Windows are
    compared as they were in the input.

    1. Each task counts its windows in a sketch. A window is counted by its lowest-hashing
       PROBE_WORDS words, which equal windows share, so no count is too low. The merged
       sketch has a fixed size.
    2. A second pass takes the windows that may be repeated by the sketch. It finds the
       first document of each by exact grouping.

    With more distinct probes than ``counters`` (a power of two), the sketch rules out
    little and the second pass has more to group; results stay the same.

    Returns ``<id_column>, text, n_words, n_removed``: the kept words joined by single
    spaces, the words before, and those removed. A null text is empty. Rows without an
    id come after all others; rows that share one don't affect each other. An empty table
    gives an empty result. Other columns are ignored.
    """
    spans = repeated_words(docs, id_column, text_column, length, counters)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *_document_key(id_column, text_column))
    rows = texts.join(spans, ["doc", "tag"], "left").select("text", "spans", "id")
    kept = rows.mapInArrow(_cut, f"text string, n_words long, n_removed long, id {texts.schema['id'].dataType.simpleString()}")
    return kept.select(F.col("id").alias(id_column), "text", "n_words", "n_removed")

"""Find and remove long passages that occur more than once, within or across documents."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared import SLAB_BYTES, RollingHash, durable, in_slices, slabs, texts_as_bytes
from meterbill.llm.suffix_array import suffix_array

#: Bytes of an anchor: windows that share their anchor are compared. Half of the shortest window, or less.
ANCHOR_BYTES = 50
#: Different sections with one anchor that one task sorts together; sorting so many takes some 300 MB.
MOST_VARIANTS = 10_000
#: A phrase ends after 8 bytes whose hash is divisible by this.
PHRASE_BYTES = 32

_U = np.uint64
SECTION = "bucket long, content long"


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, dtype=np.uint64)]).reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def sections(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut the windows of ``length`` bytes of some texts into sections of neighbours with the same anchor.

    A window's anchor is the first of those ANCHOR_BYTES in it that hash lowest. Equal
    windows have it at the same offset, so they are never in one section, but their
    sections have the same bucket, which is the anchor's hash. Yields for many texts
    at once: the number of the first, and per section the text's place after it, the
    first window's start, the number of windows, the bucket, and the hash of all
    bytes that the windows cover.
    """
    for first, last in slabs(texts):
        sizes = np.array([len(x) for x in texts[first:last]])
        data = np.frombuffer(b"".join(texts[first:last]), dtype=np.uint8)
        if len(data) < length:
            continue
        hashes = RollingHash(data)
        anchors = hashes.windows(ANCHOR_BYTES)
        # Low bits hold the position, so that the smallest value tells where it stands.
        low = _U((1 << len(anchors).bit_length()) - 1)
        minima = window_minima((anchors & ~low) | np.arange(len(anchors), dtype=np.uint64), length - ANCHOR_BYTES + 1)
        ends = np.cumsum(sizes)
        # Windows that reach into the next text don't count.
        inside = np.ones(len(minima), dtype=bool)
        for end in ends[:-1].tolist():
            inside[max(0, end - length + 1) : end] = False
        new = np.ones(len(minima) + 1, dtype=bool)
        new[1:-1] = (minima[1:] != minima[:-1]) | (inside[1:] != inside[:-1])
        bounds = np.flatnonzero(new)
        starts, counts = bounds[:-1], np.diff(bounds)
        counts, starts = counts[inside[starts]], starts[inside[starts]]
        text = np.searchsorted(ends, starts, side="right")
        bucket = anchors[(minima[starts] & low).astype(np.int64)]
        yield first, text, starts - (ends - sizes)[text], counts, bucket, hashes.ranges(starts, starts + counts - 1 + length)


def _find_sections(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for first, text, start, count, anchor, content in sections(texts_as_bytes(batch.column(2)), length):
                keys = [batch.column(i).take(pa.array(first + text)) for i in (0, 1)]
                numbers = [pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*keys, *numbers], ["doc", "tag", "start", "windows", "bucket", "content"])

    return run


def shared_bytes(data: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each place in the list, how many bytes from there on equal those of the place before it, up to ``most``."""
    padded = np.append(data, np.zeros(most, dtype=np.uint8))
    shared, same = np.zeros(len(starts), dtype=np.int32), np.arange(1, len(starts))
    for n in range(most):
        same = same[padded[starts[same] + n] == padded[starts[same - 1] + n]]
        shared[same] += 1
    return shared


class RangeMinima:
    """The smallest value between any two places, from the minima of all ranges whose size is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = np.empty((max(1, len(values).bit_length()), len(values)), dtype=values.dtype)
        self._levels[0] = values
        for i in range(1, len(self._levels)):
            half, below = 1 << (i - 1), self._levels[i - 1]
            self._levels[i] = below
            np.minimum(below[:-half], below[half:], out=self._levels[i][:-half])

    def between(self, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """Both ends count."""
        level = np.frexp(lasts - firsts + 1)[1] - 1
        return np.minimum(self._levels[level, firsts], self._levels[level, lasts + 1 - (1 << level)])


def repeated_windows(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, the starts of its windows of ``length`` bytes that occur anywhere else in the parts.

    Parts are cut into phrases where 8 bytes hash suitably, so that equal text is cut
    equally. Phrases are numbered in sorted order, and the suffixes of the sequence of
    phrases are sorted. A window belongs to the order by its bytes up to its first cut
    after 8 bytes, then by the rank of the phrases that follow. Equal windows are then
    neighbours, and neighbours are equal if their suffixes have a common prefix that
    reaches the window's end.
    """
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    sizes = np.array([len(x) for x in parts])
    ends = np.cumsum(sizes)
    hashes = RollingHash(data)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[8:] = hashes.windows(8) % _U(PHRASE_BYTES) == 0
    cut[0] = cut[ends] = True
    cuts = np.flatnonzero(cut)
    raw = data.tobytes()
    phrases = [raw[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    number = {phrase: i for i, phrase in enumerate(sorted(set(phrases)), 2)}
    # Symbol 1 ends a part, 0 ends everything.
    ends_part = np.isin(cuts[1:], ends)
    places = np.arange(len(phrases)) + np.cumsum(ends_part) - ends_part
    symbols = np.ones(len(phrases) + len(parts) + 1, dtype=np.int64)
    symbols[places] = [number[x] for x in phrases]
    symbols[-1] = 0
    phrase_at = np.full(len(symbols), -1)
    phrase_at[places] = np.arange(len(phrases))
    order = phrase_at[suffix_array(symbols.tolist())]
    order = order[order >= 0]
    rank = np.zeros(len(phrases) + 1, dtype=np.int64)  # of the suffix from each cut on
    rank[order] = np.arange(len(order))
    common = RangeMinima(shared_bytes(data, cuts[order], length))

    part = np.repeat(np.arange(len(parts)), np.maximum(sizes - length + 1, 0))
    starts = np.arange(len(part)) - np.searchsorted(part, part) + (ends - sizes)[part]
    following = np.searchsorted(cuts, starts + 8)
    alone = cuts[following] >= starts + length
    heads = hashes.ranges(starts, np.where(alone, starts + length, cuts[following]))
    sorted_by = np.lexsort((np.where(alone, -1, rank[following]), heads))
    before, after = sorted_by[:-1], sorted_by[1:]
    same = heads[before] == heads[after]
    ranked = np.flatnonzero(same & ~alone[after])
    rest = (starts + length - cuts[following])[after[ranked]]
    same[ranked] = common.between(rank[following[before[ranked]]] + 1, rank[following[after[ranked]]]) >= rest
    repeated = np.zeros(len(starts), dtype=bool)
    repeated[before[same]] = True
    repeated[after[same]] = True
    bounds = np.searchsorted(part, np.arange(len(parts) + 1))
    return [np.flatnonzero(repeated[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def runs(starts: np.ndarray) -> list[dict[str, int]]:
    """Neighbouring numbers as runs: first and last."""
    breaks = np.flatnonzero(np.diff(starts) > 1)
    firsts, lasts = starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [len(starts) - 1]])]
    return [{"first": a, "last": b} for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True)]


RUNS = "runs array<struct<first: int, last: int>>"
_RUNS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted sections of each text."""
    for batch in in_slices(batches):
        for text, wanted in zip(texts_as_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            rows = [(x["bucket"], x["content"], text[x["start"] : x["end"]]) for x in wanted]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["bucket", "content", "part"])


def _sort_buckets(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sort the suffixes of whole buckets, several small ones together."""

    def found(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        repeated = [(bucket, content, runs(starts)) for (bucket, content, _), starts in zip(rows, repeated_windows([x for _, _, x in rows], length), strict=True) if len(starts)]
        columns = zip(*repeated, strict=True) if repeated else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), _RUNS), strict=True)], ["bucket", "content", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in in_slices(batches):
            for row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if size > SLAB_BYTES and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield found(rows)

    return run


def _window_hashes(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for bucket, content, part in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                hashes = RollingHash(np.frombuffer(part, dtype=np.uint8)).windows(length).view(np.int64)
                n = len(hashes)
                yield pa.RecordBatch.from_arrays([pa.array([bucket] * n, pa.int64()), pa.array([content] * n, pa.int64()), pa.array(np.arange(n, dtype=np.int32)), pa.array(hashes)], ["bucket", "content", "at", "window"])

    return run


def _from_crowded(parts: DataFrame, length: int) -> DataFrame:
    """The repeated windows of buckets too large for one task: count each window by its hash."""
    windows = parts.mapInArrow(_window_hashes(length), f"{SECTION}, at int, window long")
    often = windows.groupBy("bucket", "window").count().where("count > 1").drop("count")
    each = windows.join(often, ["bucket", "window"], "left_semi").groupBy("bucket", "content").agg(F.sort_array(F.collect_set("at")).alias("at"))
    return each.select("bucket", "content", F.transform("at", lambda x: F.struct(x.alias("first"), x.alias("last"))).alias("runs"))


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Two columns that tell rows apart, also where ids are null or repeated. Equal rows share them, and share the result."""
    tag = F.xxhash64(id_column, text_column)
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(-1)).alias("doc"), tag.alias("tag")]


def repeated_spans(docs: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    """``doc, tag, spans``: for documents with repeated windows, the byte ranges that these cover."""
    texts = docs.select(*document_key(id_column, text_column), F.col(text_column).alias("text"))
    every = durable(texts.mapInArrow(_find_sections(length), f"doc long, tag long, start int, windows int, {SECTION}"), "sections")
    # Sides of joins that an aggregate made are written first; then Spark can split a hot key of the other side.
    shared = durable(every.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    every = durable(every.join(shared, "bucket", "left_semi"), "shared-sections")

    # Equal sections collapse into one before anything is sorted.
    place = F.struct("doc", "tag", "start", "windows")
    variants = durable(every.groupBy("bucket", "content").agg(F.count("*").alias("times"), F.min(place).alias("place")), "variants")
    buckets = durable(variants.groupBy("bucket").agg(F.count("*").alias("variants")).where("variants > 1"), "buckets")
    wanted = variants.join(buckets, "bucket").select(
        "place.doc", "place.tag", F.struct("bucket", "content", F.col("place.start").alias("start"), (F.col("place.start") + F.col("place.windows") + length - 1).alias("end")).alias("section")
    )
    wanted = wanted.groupBy("doc", "tag").agg(F.collect_list("section").alias("wanted"))
    parts = texts.join(wanted, ["doc", "tag"]).select("text", "wanted")
    parts = durable(parts.mapInArrow(_cut_out, f"{SECTION}, part binary"), "parts")
    crowded = buckets.where(F.col("variants") > MOST_VARIANTS).select("bucket")
    found = parts.join(crowded, "bucket", "left_anti").repartition("bucket").sortWithinPartitions("bucket", "content").mapInArrow(_sort_buckets(length), f"{SECTION}, {RUNS}")
    if not crowded.isEmpty():
        found = found.union(_from_crowded(parts.join(crowded, "bucket", "left_semi"), length))

    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("place.windows") - 1).alias("last")))
    repeated = variants.join(durable(found, "runs"), ["bucket", "content"], "left")
    repeated = repeated.select("bucket", "content", F.when(F.col("times") > 1, whole).otherwise(F.col("runs")).alias("runs")).where("runs is not null")
    repeated = durable(repeated, "repeated")
    spans = every.join(repeated, ["bucket", "content"]).select(
        "doc", "tag", F.transform("runs", lambda x: F.struct((F.col("start") + x["first"]).alias("first"), (F.col("start") + x["last"] + length).alias("last"))).alias("spans")
    )
    return spans.groupBy("doc", "tag").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def split_text(text: bytes, spans: list[dict[str, int]] | None) -> tuple[bytes, int, int]:
    """The text without some byte ranges that may overlap, the number of bytes removed and of gaps."""
    kept, at, removed, gaps = [], 0, 0, 0
    for a, b in sorted((x["first"], x["last"]) for x in spans or ()):
        if a > at or not gaps:
            kept.append(text[at:a])
            gaps += 1
            at = a
        if b > at:
            removed += b - at
            at = b
    kept.append(text[at:])
    return b"".join(kept), removed, gaps


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        rows = []
        for text, spans in zip(texts_as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            kept, removed, gaps = split_text(text, spans)
            rows.append((len(text), removed, gaps, hashlib.sha256(kept).hexdigest()))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        arrays = [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def measure_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """What would be removed from each document: every byte that a repeated window covers.

    A window is ``length`` bytes (twice ANCHOR_BYTES at least) of a text in UTF-8; it
    is repeated if it also starts anywhere else in the documents. All copies go.

    1. Windows that may be equal share an anchor; anchors seen once are dropped.
    2. Equal sections around an anchor are collapsed and counted.
    3. The suffixes of the sections that are left are sorted, bucket by bucket;
       the common prefixes of neighbours tell what is repeated.
       Anchors with more than MOST_VARIANTS different sections are counted
       window by window instead.

    Returns ``<id_column>, n_bytes, n_removed, n_spans, kept_sha256``: bytes before,
    bytes removed, the runs they make up, and the digest of the rest. A null text is
    empty. Repeated rows repeat each other. Other columns are ignored.
    """
    spans = repeated_spans(docs, id_column, text_column, length)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *document_key(id_column, text_column))
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.join(spans, ["doc", "tag"], "left").select("id", "text", "spans")
    return rows.mapInArrow(_report, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_column)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = [split_text(text, spans)[0].decode("utf-8", "ignore") if spans else None for text, spans in zip(texts_as_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True)]
        changed = pa.array([x is not None for x in texts], pa.bool_())
        text = pa.compute.if_else(changed, pa.array(texts, batch.schema.field(0).type), batch.column(0))
        yield pa.RecordBatch.from_arrays([text, *batch.columns[2:]], [batch.schema.names[0], *batch.schema.names[2:]])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """The documents with all their columns, without the bytes that ``measure_repeats`` counts.

    A character that a removed run cuts in two goes with it. Documents without a
    repeated window don't change; one that loses everything keeps an empty text.
    """
    names = {column: f"column_{i}" for i, column in enumerate(docs.columns)}
    plain = docs.toDF(*names.values())
    text, others = names[text_column], [x for x in names.values() if x != names[text_column]]
    spans = repeated_spans(docs, id_column, text_column, length)
    rows = plain.select("*", *document_key(names[id_column], text)).join(spans, ["doc", "tag"], "left").select(text, "spans", *others)
    return rows.mapInArrow(_remove, plain.select(text, *others).schema).select(*names.values()).toDF(*docs.columns)

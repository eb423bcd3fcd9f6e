"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact verification."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.components import connected_components
from meterbill.llm.shared import durable, in_slices, mix, shingle_sets, texts_as_bytes

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_U = np.uint64


def signature(shingles: np.ndarray, n_hashes: int) -> np.ndarray:
    """The minimum of ``n_hashes`` hash functions over a set of 64-bit shingle hashes."""
    seeds = mix(np.arange(1, n_hashes + 1, dtype=np.uint64))
    flips, factors = (seeds >> _U(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)
    short, least = (shingles >> _U(32)).astype(np.uint32), np.full(n_hashes, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(short), 1024):
        block = short[None, i : i + 1024] ^ flips[:, None]
        block *= factors[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` minima; the band's number is part of it."""
    bands = minima.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys + bands[:, i])
    return keys.view(np.int64)


def least_matches(n: int, similarity: float, miss: float) -> int:
    """The fewest matches among ``n`` minima at which a pair may still reach ``similarity``.

    With every similarity equally likely beforehand, m matches leave a
    Beta(m + 1, n - m + 1) distribution. Its part above ``similarity`` equals the
    chance of at most m hits in n + 1 trials, so a pair is dropped once that
    falls below ``miss``.
    """
    total = 0.0
    for m in range(n + 1):
        total += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        if total >= miss:
            return m
    return n


def _sketches(words: int, n_hashes: int, band_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = texts_as_bytes(batch.column(1))
            rows = []
            for text, found in zip(texts, shingle_sets(texts, words, fold_case=True), strict=True):
                if len(found):
                    minima = signature(found, n_hashes)
                    same = hashlib.blake2b(b" ".join(text.translate(_LOWER).split()), digest_size=16).digest()
                    rows.append((len(found), same, band_keys(minima, band_rows).tolist(), (minima & np.uint32(255)).astype(np.uint8).tobytes()))
                else:
                    rows.append((0, None, None, None))
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc", "n_shingles", "content", "bands", "sketch"])

    return run


def _may_be_similar(similarity: float, miss: float, step: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare sketches batch by batch of ``step`` minima, and drop a pair as soon as it is too unlikely.

    A sketch keeps one byte of each minimum. Different minima may share it,
    which can only keep a pair longer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1) for i in (2, 3))
                alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
                for n in range(step, left.shape[1] + 1, step):
                    matches[alive] += (left[alive, n - step : n] == right[alive, n - step : n]).sum(axis=1)
                    alive = alive[matches[alive] >= least_matches(n, similarity, miss)]
                yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(alive)) for i in (0, 1)], ["a", "b"])

    return run


def _full_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [x.tobytes() for x in shingle_sets(texts_as_bytes(batch.column(1)), words, fold_case=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc", "shingles"])

    return run


def _similar(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep pairs whose full shingle sets are at least ``similarity`` alike."""
    percent = round(similarity * 100)

    def linked(a: bytes, b: bytes) -> bool:
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= percent * (len(both) - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            keep = [linked(x.as_py(), y.as_py()) for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], ["a", "b"])

    return run


def _labelled(buckets: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add ``label``, the component of each bucket's member so far; a document without links is its own."""
    if labels is None:
        return buckets.withColumn("label", F.col("doc"))
    return buckets.join(labels, buckets["doc"] == labels["node"], "left").select("doc", "bucket", F.coalesce("component", "doc").alias("label"))


def _candidates(buckets: DataFrame, labels: DataFrame | None, attempt: int) -> DataFrame:
    """Pairs of documents that share a bucket and aren't known to be connected.

    Every member of a bucket is paired with two of its documents, which are taken
    from the components with the smallest and the largest label. So pairs grow
    with members, not with their square. The hash that picks a component's
    document changes with ``attempt``.
    """
    buckets = _labelled(buckets, labels)
    of = F.struct("label", F.xxhash64(F.lit(attempt), "doc").alias("order"), "doc")
    ends = buckets.groupBy("bucket").agg(F.min(of).alias("low"), F.max(of).alias("high")).where("low.label != high.label")
    ends = durable(ends, "bucket-ends")
    pairs = buckets.join(ends, "bucket").select("doc", "label", F.explode(F.array("low", "high")).alias("other")).where("label != other.label")
    return pairs.select(F.least("doc", "other.doc").alias("a"), F.greatest("doc", "other.doc").alias("b")).distinct()


def _single_shingles(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each shingle of each text; ``part`` tells apart different texts with one id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 100):
            sets = list(shingle_sets(texts_as_bytes(batch.column(2)), words, fold_case=True))
            sizes = np.array([len(x) for x in sets], dtype=np.int64)
            parts = np.array([x.sum(dtype=np.uint64) for x in sets], dtype=np.uint64).view(np.int64)
            row = np.repeat(np.arange(len(sets)), sizes)
            shingles = np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]).view(np.int64)
            arrays = [*(batch.column(i).take(pa.array(row)) for i in (0, 1)), *(pa.array(x) for x in (sizes[row], parts[row], shingles))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc", "label", "size", "part", "shingle"])

    return run


def _remaining_candidates(texts: DataFrame, buckets: DataFrame, labels: DataFrame | None, similarity: float, words: int) -> DataFrame:
    """All pairs that may be similar among the documents of buckets that hold several components.

    Shingles are put in one order, rare ones first. Two similar sets have their
    first common shingle so early in both that enough others can follow, so only
    documents that share such an early shingle are paired. In the shorter of the
    two sets it comes earlier still. What many documents have in common comes last,
    and pairs none of them unless little else is in their texts.

    A shingle's most frequent component is not paired with itself, so a large group
    of linked documents costs no more than its size.
    """
    percent = round(similarity * 100)
    kind = texts.schema["doc"].dataType.simpleString()
    members = durable(_labelled(buckets, labels), "members")
    several = durable(members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("bucket"), "open-buckets")
    several = durable(members.join(several, "bucket", "left_semi").select("doc", "label").distinct(), "open-documents")
    rows = texts.join(several, "doc").select("doc", "label", "text")
    rows = durable(rows.mapInArrow(_single_shingles(words), f"doc {kind}, label {kind}, size long, part long, shingle long"), "shingles")

    # A shingle that one document has comes before all others and pairs nothing, so it only counts.
    common = durable(rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "common-shingles")
    ordered = rows.join(common, "shingle").groupBy("doc", "label", "size", "part").agg(F.array_sort(F.collect_set(F.struct("n", "shingle"))).alias("common"))
    early = ordered.select("doc", "label", "size", (F.col("size") - F.size("common")).alias("own"), F.posexplode("common").alias("place", "of"))
    early = early.select("doc", "label", "size", F.col("of.shingle").alias("shingle"), (F.col("size") - F.col("own") - F.col("place")).alias("left"))
    early = durable(early.where(F.col("left") * 100 >= F.col("size") * percent), "early-shingles")

    held = early.groupBy("shingle", "label").agg(F.count("*").alias("n")).groupBy("shingle")
    held = durable(held.agg(F.max(F.struct("n", "label")).alias("most"), F.count("*").alias("labels")).where("labels > 1").select("shingle", F.col("most.label").alias("main")), "early-labels")
    early = durable(early.join(held, "shingle"), "early-shingles")
    one, two = (early.select("shingle", "main", *(F.col(x).alias(f"{x}_{side}") for x in ("doc", "label", "size", "left"))) for side in "ab")
    one, two = one.where("label_a != main").drop("main"), two.drop("main")
    enough = F.least("left_a", "left_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    pairs = None
    for short, long in ("ab", "ba"):
        first = F.col(f"left_{short}") * (100 + percent) >= F.col(f"size_{short}") * 2 * percent
        a, b = (one.where(first), two) if short == "a" else (one, two.where(first))
        some = a.join(b, "shingle").where((F.col("label_a") != F.col("label_b")) & (F.col(f"size_{short}") <= F.col(f"size_{long}")) & enough)
        some = some.select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b"))
        pairs = some if pairs is None else pairs.union(some)
    return pairs.distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = 0.75,
    words: int = 5,
    n_hashes: int = 128,
    band_rows: int = 4,
    miss: float = 1e-4,
) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles, A-Z in lower case, is ``similarity`` or more.

    1. Documents with the same word sequence collapse into one representative.
    2. Each representative gets a MinHash signature; bands of ``band_rows``
       minima are buckets. Members of a bucket are paired with two of its
       documents, so the number of pairs is linear in the number of members.
    3. A pair's signatures are compared in batches. It is dropped once the
       posterior chance that it reaches ``similarity`` falls below ``miss``.
    4. Pairs that are left are verified on their full shingle sets.
    5. Links are joined into components. Buckets that still hold several
       components are tried again with other pairs, until no new link is found.
    6. Documents of buckets that hold several components even then are paired by
       their rarest shingles, which misses no similar pair, and go through 3 and 4.

    Returns ``<id_column>, n_shingles, component_id, kept``: one row per input row,
    the size of its shingle set, the smallest id that it is connected with, and
    whether that is its own. Null and wordless texts have an empty set and no
    links. Rows that share an id count as one document. A row without an id has
    a null component and is kept. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    sketches = durable(texts.mapInArrow(_sketches(words, n_hashes, band_rows), f"doc {kind}, n_shingles long, content binary, bands array<long>, sketch binary"), "sketches")
    classes = durable(sketches.where("content is not null and doc is not null").groupBy("content").agg(F.min("doc").alias("first")), "classes")
    firsts = sketches.join(classes.select(F.col("first").alias("doc")), "doc", "left_semi").where("content is not null")
    buckets = firsts.select("doc", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low != high").select("bucket")
    shared = durable(shared, "shared-buckets")  # so that Spark can split a hot bucket in the join
    buckets = durable(buckets.join(shared, "bucket", "left_semi"), "buckets")
    busy = durable(buckets.select("doc").distinct(), "bucketed")
    short = durable(firsts.join(busy, "doc", "left_semi").select("doc", "sketch").dropDuplicates(["doc"]), "short")

    tried, links, labels, sets, attempt, last = None, None, None, None, 0, False
    while True:
        if last:
            pairs = _remaining_candidates(texts, buckets, labels, similarity, words)
        else:
            pairs = _candidates(buckets, labels, attempt)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        one, two = (short.select(F.col("doc").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
        pairs = durable(pairs, "pairs")
        hopeful = pairs.join(one, "a").join(two, "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(_may_be_similar(similarity, miss, 32), f"a {kind}, b {kind}")
        hopeful = durable(hopeful, "hopeful")
        found = None
        if not hopeful.isEmpty():
            # Sets are read again from the texts for the few documents that need them.
            wanted = hopeful.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
            if sets is not None:
                wanted = wanted.join(sets, "doc", "left_anti")
            wanted = durable(wanted, "wanted")
            if not wanted.isEmpty():
                more = durable(texts.join(wanted, "doc", "left_semi").mapInArrow(_full_sets(words), f"doc {kind}, shingles binary"), "sets")
                sets = more if sets is None else sets.union(more)
            one, two = (sets.select(F.col("doc").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
            found = durable(hopeful.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInArrow(_similar(similarity), f"a {kind}, b {kind}"), "found")
        tried = pairs if tried is None else tried.union(pairs)
        new = found is not None and not found.isEmpty()
        if new:
            links = found if links is None else links.union(found)
            labels, attempt = durable(connected_components(links), "components"), attempt + 1
        if last:
            break
        last = not new

    rows = sketches.select("doc", "n_shingles", "content").join(classes, "content", "left")
    if labels is None:
        rows = rows.withColumn("component", F.lit(None).cast(kind))
    else:
        rows = rows.join(labels, rows["first"] == labels["node"], "left")
    component = F.coalesce("component", "first", "doc")
    return rows.select(F.col("doc").alias(id_column), "n_shingles", F.when(F.col("doc").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **settings: object) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id, with all its columns.

    Of rows that share an id, one stays. Rows without an id are kept.
    """
    gone = near_duplicate_groups(docs, id_column, **settings).where("not kept").select(id_column)
    named = docs.where(F.col(id_column).isNotNull()).join(gone, id_column, "left_anti").dropDuplicates([id_column])
    return named.select(*docs.columns).union(docs.where(F.col(id_column).isNull()))

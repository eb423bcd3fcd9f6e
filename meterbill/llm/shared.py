"""Helpers that the text operators share: durable intermediate tables, byte access to Arrow columns, word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from meterbill.session import new_work_dir

#: Bytes of text hashed in one go, so that the arrays of 64-bit values stay small.
SLAB_BYTES = 1 << 20

_GOLDEN = 0x9E3779B97F4A7C15
_U = np.uint64


def durable(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so a lost executor never forces a recount."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null becomes empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _U(_GOLDEN))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2 ** 64; kept and grown between calls."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        table = np.full(max(n, SLAB_BYTES) + 1, base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table)
    return table


class RollingHash:
    """Hashes of any byte range of one buffer, equal for equal bytes wherever they stand."""

    _INVERSE = pow(_GOLDEN, -1, 1 << 64)

    def __init__(self, data: np.ndarray, fold_case: bool = False) -> None:
        values = (_FOLDED if fold_case else _EXACT)[data]
        values *= _power_table(_GOLDEN, len(data))[: len(data)]
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values, out=self._sums[1:])
        self._back = _power_table(self._INVERSE, len(data))

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length : length + n] - self._sums[:n]) * self._back[:n])


def slabs(texts: list[bytes], most: int = SLAB_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs (first, after last) of about ``most`` bytes."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: list[bytes], fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space), and where each text's words start among them."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = ~_IS_SPACE[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    text_ends = np.cumsum([len(x) + 1 for x in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    return RollingHash(data, fold_case).ranges(starts, ends), bounds


def shingle_sets(texts: list[bytes], words: int, fold_case: bool) -> Iterator[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer words than a shingle has its whole word sequence as its
    only shingle; a text without words has none.
    """
    factors = mix(np.arange(1, words + 1, dtype=np.uint64) * _U(0xD6E8FEB86659FD93)) | _U(1)
    for first, last in slabs(texts):
        hashes, bounds = word_hashes(texts[first:last], fold_case)
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for i, factor in enumerate(factors):
            rolled += hashes[i : i + len(rolled)] * factor
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1])
            elif b > a:
                yield mix((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + _U(b - a))
            else:
                yield hashes[:0]


def split_parts(data: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """Bytes cut at ``starts``, with each different part once in the dictionary."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()


def encode_parts(data: np.ndarray, starts: np.ndarray, encode: Callable[[list[bytes]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit ids of bytes cut at ``starts``, and where each part's ids start; the last number is where all end.

    Most parts of a text repeat, so ``encode`` gets each different one once.
    """
    parts = split_parts(data, starts)
    found = encode(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    index = parts.indices.to_numpy()
    bounds = np.zeros(len(index) + 1, dtype=np.int64)
    np.cumsum(sizes[index], out=bounds[1:])
    places = np.repeat((np.cumsum(sizes) - sizes)[index] - bounds[:-1], sizes[index])
    places += np.arange(len(places))
    return np.frombuffer(b"".join(found), dtype="<u4")[places], bounds


class PartCache:
    """The ids of parts that a worker saw lately; ``encode`` gives those of new ones. Holds about twice ``most`` parts."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], most: int) -> None:
        self._encode, self._most = encode, most
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def find(self, parts: list[bytes]) -> list[bytes]:
        """The ids of different parts."""
        if len(self._recent) > self._most:
            self._recent, self._older = {}, self._recent
        recent, older = self._recent, self._older
        absent = list(filterfalse(recent.__contains__, parts))
        new = list(filterfalse(older.__contains__, absent))
        recent.update((x, older[x]) for x in absent if x in older)
        recent.update(zip(new, self._encode(new), strict=True))
        return list(map(recent.__getitem__, parts))


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; works in every task, for shared or object storage."""
    return fs.FileSystem.from_uri(uri)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task's Python values stay few however large Spark's batches are."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)

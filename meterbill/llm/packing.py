"""Pack token sequences of fixed length by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared import in_slices, texts_as_bytes
from meterbill.llm.tokens import word_tokenizer

#: Documents packed together. More of them leave less padding and take more memory.
GROUP_DOCUMENTS = 20_000


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a window closest to ``capacity``.

    The longest piece is always in it, so that long ones don't stay behind. Bit s
    of ``reach`` tells that some choice of the other lengths sums to s. Copies of a
    length are added in doubling batches; the search ends once the window is full.
    ``steps`` keeps each earlier state, from which the choice is read back.
    """
    longest = max(counts)
    room = capacity - longest
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, batch = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reach >> room & 1:
            batch = min(batch, left)
            steps.append((length, batch, reach))
            reach |= reach << length * batch & mask
            left, batch = left - batch, batch * 2
        if reach >> room & 1:
            break
    chosen, total = {longest: 1}, reach.bit_length() - 1
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + batch
            total -= length * batch
    return chosen


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """The window and the offset in it for each piece; windows count from 0."""
    waiting: dict[int, list[int]] = {}
    for i in range(len(lengths) - 1, -1, -1):
        waiting.setdefault(lengths[i], []).append(i)
    placed, window = [(0, 0)] * len(lengths), 0
    while waiting:
        chosen = fullest_window({n: len(x) for n, x in waiting.items()}, capacity)
        for _ in range(min(len(waiting[n]) // times for n, times in chosen.items())):
            offset = 0
            for length, times in chosen.items():
                for _ in range(times):
                    placed[waiting[length].pop()] = (window, offset)
                    offset += length
            window += 1
        for length in chosen:
            if not waiting[length]:
                del waiting[length]
    return placed


def _pieces(tokenizer_path: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        names = ("row", "start", "length", "ids_crc32", "doc_tokens")
        for batch in in_slices(batches):
            rows = []
            for i, ids in enumerate(tokenizer.encode(texts_as_bytes(batch.column(1)))):
                ids += end
                for a in range(0, len(ids), 4 * capacity):
                    piece = ids[a : a + 4 * capacity]
                    rows.append((i, a // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            row, *others = (pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else [()] * len(names)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *others], ["doc", *names[1:]])

    return run


def _packer(capacity: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc", "start", "ids_crc32"], kind="stable", ignore_index=True)  # the same result if the task runs again
        window, offset = np.array(pack_lengths(pieces["length"].tolist(), capacity), dtype=np.int64).T
        return pieces.drop(columns="part").assign(sequence_id=(int(key[0]) << 32) + window, offset=offset)

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut every document's tokens into pieces and pack them into sequences of at most ``capacity`` tokens.

    A document's tokens are those of its whole text and ``end_id``. Full pieces make
    a sequence of their own; the rest is packed in groups of about GROUP_DOCUMENTS
    documents, dealt by hash, so that a group's size doesn't grow with the input.

    Returns one row per piece: ``<id_column>, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. Sequence ids are unique but have gaps. A null text is
    empty, so it has its end id only. Repeated rows are packed one by one. Other
    columns are ignored.
    """
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    columns = f"doc {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = texts.mapInArrow(_pieces(tokenizer_path, end_id, capacity), columns)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc", "start", "ids_crc32"), F.lit(groups)))
    packed = pieces.groupBy("part").applyInPandas(_packer(capacity), f"{columns}, sequence_id long, offset long")
    return packed.withColumnRenamed("doc", id_column)

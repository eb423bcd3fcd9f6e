"""Token ids in directly addressable codes: any token can be read without decoding those before it."""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbill.llm.shared import durable, open_file_system, texts_as_bytes
from meterbill.llm.tokens import word_tokenizer
from meterbill.session import new_work_dir

MAGIC = b"TOKDAC01"
#: Bits of a continuation bitmap for which the rank directory has one entry.
RANK_BITS = 512
#: Tokens after which a writer starts the next file, and tokens that a reader holds at once.
FILE_TOKENS, READ_TOKENS = 1 << 24, 1 << 20
_HEADER = struct.Struct("<8sQQQ")


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split ids into levels of 8-bit chunks.

    Each level has its chunks, a bitmap that tells which of them go on in the next
    level, and the number of set bits before every RANK_BITS bits of the bitmap.
    """
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.zeros(-(-max(len(rest), 1) // RANK_BITS) * RANK_BITS, dtype=np.uint8)
        bits[: len(rest)] = more
        ranks = np.zeros(len(bits) // RANK_BITS, dtype="<u8")
        np.cumsum(bits.reshape(-1, RANK_BITS).sum(axis=1, dtype=np.uint64)[:-1], out=ranks[1:])
        levels.append(((rest & 255).astype(np.uint8), np.packbits(bits, bitorder="little"), ranks))
        if not more.any():
            return levels
        rest = rest[more] >> np.uint32(8)


def write_token_file(sink: pa.NativeFile, docs: list[tuple[int | None, int]], ids: np.ndarray) -> None:
    """Write one file: header, document ids with a flag for null, first token of each document, sizes of the levels, levels."""
    levels = encode_levels(ids)
    sink.write(_HEADER.pack(MAGIC, len(docs), len(ids), len(levels)))
    sink.write(np.array([d or 0 for d, _ in docs], dtype="<i8").tobytes())
    sink.write(np.array([d is not None for d, _ in docs], dtype=np.uint8).tobytes())
    sink.write(np.cumsum([0, *(n for _, n in docs)], dtype="<u8").tobytes())
    sink.write(np.array([len(x) for x, _, _ in levels], dtype="<u8").tobytes())
    for level in levels:
        for part in level:
            sink.write(part.tobytes())


class TokenFile:
    """Random access to the tokens of one file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        magic, n_docs, self.n_tokens, n_levels = _HEADER.unpack(source.read_at(_HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = _HEADER.size
        ids, there = self._array("<i8", n_docs, at), self._array("u1", n_docs, at + 8 * n_docs)
        self.doc_ids = [d if t else None for d, t in zip(ids.tolist(), there.tolist(), strict=True)]
        at += 9 * n_docs
        self.starts = self._array("<u8", n_docs + 1, at).tolist()
        at += 8 * (n_docs + 1)
        self._levels = []
        sizes = self._array("<u8", n_levels, at).tolist()
        at += 8 * n_levels
        for n in sizes:
            blocks = -(-max(n, 1) // RANK_BITS)
            self._levels.append((at, at + n, at + n + blocks * RANK_BITS // 8))
            at += n + blocks * (RANK_BITS // 8 + 8)

    def _array(self, kind: str, n: int, at: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(n * np.dtype(kind).itemsize, at), dtype=kind)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` up to ``stop``: on each level one range of chunks, whose place the level before gives."""
        ids, places, shift = np.zeros(max(0, stop - start), dtype="<u4"), slice(None), 0
        for chunks_at, bits_at, ranks_at in self._levels:
            if stop <= start:
                break
            chunks = self._array("u1", stop - start, chunks_at + start)
            ids[places] |= chunks.astype(np.uint32) << np.uint32(shift)
            block = start // RANK_BITS
            packed = self._array("u1", -(-stop // 8) - block * RANK_BITS // 8, bits_at + block * RANK_BITS // 8)
            bits = np.unpackbits(packed, bitorder="little")
            skipped = start - block * RANK_BITS
            more = np.flatnonzero(bits[skipped : skipped + stop - start])
            places = more if isinstance(places, slice) else places[more]
            start = int(self._array("<u8", 1, ranks_at + 8 * block)[0]) + int(bits[:skipped].sum())
            stop, shift = start + len(more), shift + 8
        return ids


def _write(folder: str, tokenizer_path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        files, root = open_file_system(folder)
        files.create_dir(root, recursive=True)
        docs, parts, size, written = [], [], 0, []

        def flush() -> None:
            name = f"{uuid.uuid4().hex}.tokens"  # another attempt at this task writes other files
            with files.open_output_stream(f"{root}/{name}") as sink:
                write_token_file(sink, docs, np.frombuffer(b"".join(parts), dtype="<u4"))
            written.append((f"{folder}/{name}", len(written), size))

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts_as_bytes(batch.column(1))), strict=True):
                n = len(ids) // 4 + 1
                if docs and size + n > FILE_TOKENS:
                    flush()
                    docs, parts, size = [], [], 0
                docs.append((doc, n))
                parts += (ids, end)
                size += n
        if docs:
            flush()
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"path": p, "part": part, "number": i, "tokens": n} for p, i, n in written], pa.schema([("path", pa.string()), ("part", pa.int64()), ("number", pa.int64()), ("tokens", pa.int64())]))

    return run


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", folder: str | None = None) -> DataFrame:
    """Encode every whole text, add ``end_id`` to each, and write the ids in ascending document order.

    Returns the files that make up the result: ``path, first_token, tokens``, where
    ``first_token`` counts the tokens of all files before. Files go to ``folder`` on
    shared storage, by default a new one in the work folder; those not listed are
    left by attempts that failed. A null text is empty, so it has its end id only.
    Rows without an id come first; rows that share one stand side by side. Ids are
    whole numbers. Other columns are ignored.
    """
    folder = folder or new_work_dir(docs.sparkSession, "tokens")
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange("doc").sortWithinPartitions("doc")
    files = durable(ordered.mapInArrow(_write(folder, tokenizer_path, end_id), "path string, part long, number long, tokens long"), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return durable(files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"), "tokens"), "token-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            files, name = open_file_system(path)
            with files.open_input_file(name) as source:
                tokens, rows, held, held_at = TokenFile(source), [], np.zeros(0, dtype="<u4"), 0
                for doc, a, b in zip(tokens.doc_ids, tokens.starts, tokens.starts[1:], strict=False):
                    if b > held_at + len(held):
                        held_at, held = a, tokens.read(a, min(tokens.n_tokens, max(b, a + READ_TOKENS)))
                    rows.append((doc, first + a, b - a, zlib.crc32(held[a - held_at : b - held_at].tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(files: DataFrame) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the tokens of all documents before, over all files. There are as
    many tasks as files; without the number, Spark would join so small a list into one.
    """
    spread = files.select("path", "first_token").repartition(files.count() or 1)
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")

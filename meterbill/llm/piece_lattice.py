"""SentencePiece encoding and decoding: a lattice of pieces per word part, and the path through it."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from meterbill.llm.shared import SLAB_BYTES, PartCache, encode_parts, in_slices, slabs, split_parts, texts_as_bytes

SPACE = "▁"  # stands for a space in pieces

#: Score of a character without a piece, written as bytes: lower than any path of pieces.
BYTES_SCORE = -1e9

#: The most frequent parts of words, which every worker gets, and the most bytes that such a part has.
MOST_COMMON, COMMON_LENGTH = 300_000, 60
#: Other parts after which a worker drops those not seen lately; this bounds its memory.
MOST_OTHERS = 300_000


def read_pieces(spark: SparkSession, model_path: str) -> DataFrame:
    """The model's vocabulary: ``piece, id, score, content``; content is what the piece stands for in bytes.

    Byte pieces have no ``piece``, as text never matches them. Control pieces are left out.
    """
    model = SentencePieceProcessor(model_file=model_path)
    rows = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((None, i, 0.0, bytes([int(piece[3:5], 16)])))
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            rows.append((piece, i, model.get_score(i), piece.replace(SPACE, " ").encode()))
    return spark.createDataFrame(rows, "piece string, id int, score double, content binary")


def _best_path(edges: Column, length: Column) -> Column:
    """Viterbi: for each place in the word, the best score up to there and its ids; each edge goes on from where it starts."""

    def step(best: Column, place: Column) -> Column:
        arriving = F.filter(edges, lambda e: e["end"] == place)
        paths = F.transform(arriving, lambda e: F.struct((best[e["start"]]["score"] + e["score"]).alias("score"), F.concat(best[e["start"]]["ids"], e["ids"]).alias("ids")))
        return F.concat(best, F.array(F.array_max(paths)))

    nothing = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")))
    return F.aggregate(F.sequence(F.lit(1), length), nothing, step, lambda best: F.element_at(best, -1)["ids"])


def merge_pieces(length: int, score: Callable[[int, int], float | None]) -> list[tuple[int, int]]:
    """Byte-pair merges on the lattice: join the two neighbours that make the best piece, until none is left.

    ``score`` tells a piece's score by where it starts and ends, if there is one. Of equal
    scores, the first place wins. Returns where the pieces of the result start and end.
    """
    end_of, start_of = list(range(1, length + 1)), list(range(-1, length))  # of the piece that starts, or ends, at a place
    waiting = [(-x, start, start + 1, start + 2) for start in range(length - 1) if (x := score(start, start + 2)) is not None]
    heapify(waiting)
    while waiting:
        _, start, middle, end = heappop(waiting)
        if end_of[start] != middle or end_of[middle] != end:
            continue  # one of the two has been joined to another since
        end_of[start], end_of[middle], start_of[end] = end, -1, start
        if start and (x := score(start_of[start], end)) is not None:
            heappush(waiting, (-x, start_of[start], start, end))
        if end < length and (x := score(start, end_of[end])) is not None:
            heappush(waiting, (-x, start, end, end_of[end]))
    return [(start, end) for start, end in enumerate(end_of) if end > 0]


def _merge_lattices(first_byte: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace a word's length and edges by its ids. An edge without a piece has its character's negative code as id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            key, times, lengths, edges = batch.columns
            starts, ends, scores, ids = (x.to_numpy(zero_copy_only=False).tolist() for x in edges.flatten().flatten())
            found, a = [], 0
            for length, n in zip(lengths.to_pylist(), pa.compute.list_value_length(edges).to_pylist(), strict=True):
                places = list(zip(starts[a : a + n], ends[a : a + n], strict=True))
                id_of = dict(zip(places, ids[a : a + n], strict=True))
                score_of = dict(zip(places, scores[a : a + n], strict=True))
                word = [id_of[place] for place in merge_pieces(length, lambda start, end, score_of=score_of: score_of.get((start, end)))]
                if min(word) < 0:
                    word = [x for i in word for x in ([i] if i >= 0 else [first_byte + byte for byte in chr(-i).encode()])]
                found.append(word)
                a += n
            yield pa.RecordBatch.from_arrays([key, times, pa.array(found, pa.list_(pa.int32()))], ["key", "times", "ids"])

    return run


def joins_by_merges(model_path: str) -> bool:
    """Whether a model is of the BPE kind, whose pieces are merged in order; else it scores whole paths."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    return model.trainer_spec.model_type == model.trainer_spec.BPE


def encode_words(words: DataFrame, pieces: DataFrame, merges: bool = False) -> DataFrame:
    """``key, times, ids`` for each distinct word of ``word, times``, which may repeat; no word is empty.

    The key is the word, or its digest if it is longer than COMMON_LENGTH. Every
    substring up to the longest piece's length is looked up in the vocabulary. What
    matches are the lattice's edges; a character without a piece is an edge of its
    bytes. The result is the path with the greatest total score, or with ``merges`` the
    one that merging pairs of pieces leads to. Of paths with equal scores, the one with
    the greater ids wins.
    """
    longest = pieces.agg(F.max(F.char_length("piece"))).first()[0]
    first_byte = pieces.where("piece is null and content = X'00'").first()["id"]
    n = F.char_length("word")
    key = F.when(n > COMMON_LENGTH, F.sha2("word", 256)).otherwise(F.col("word"))
    # Each word becomes many rows in the tasks that follow, so these stay as many as the session has partitions.
    spread = words.withColumn("key", key).repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
    distinct = spread.groupBy("key").agg(F.first("word").alias("word"), F.sum("times").alias("times"))
    # From here on rows are short, however long the word: they carry its key and the characters that a piece could cover.
    starts = distinct.select("key", "times", "word", F.explode(F.sequence(F.lit(0), n - 1)).alias("start"))
    starts = starts.select("key", "times", "start", F.substring("word", F.col("start") + 1, F.lit(longest)).alias("near"))
    spans = starts.select("*", F.explode(F.sequence(F.lit(1), F.char_length("near"))).alias("size"))
    spans = spans.select("key", "times", "start", (F.col("start") + F.col("size")).alias("end"), F.substring("near", F.lit(1), F.col("size")).alias("piece"))
    known = F.broadcast(pieces.where("piece is not null").select("piece", "id", "score"))  # bounded by the model's vocabulary
    as_bytes = F.transform(F.sequence(F.lit(1), F.octet_length("piece")), lambda i: F.conv(F.substring(F.hex("piece"), 2 * i - 1, F.lit(2)), 16, 10).cast("int") + first_byte)
    edges = spans.join(known, "piece", "left").where("id is not null or end = start + 1")
    ids = F.coalesce("id", -F.ascii("piece")).alias("id") if merges else F.when(F.col("id").isNull(), as_bytes).otherwise(F.array("id")).alias("ids")
    edge = F.struct("start", "end", F.coalesce("score", F.lit(BYTES_SCORE)).alias("score"), ids)
    lattice = edges.groupBy("key", "times").agg(F.max("end").alias("length"), F.collect_list(edge).alias("edges"))
    if merges:
        return lattice.mapInArrow(_merge_lattices(first_byte), "key string, times long, ids array<int>")
    return lattice.select("key", "times", _best_path(F.col("edges"), F.col("length")).alias("ids"))


class PartEncoder:
    """Cuts texts where no piece lies across, and encodes the parts, each alone.

    Holds the vocabulary and a table of which character may follow which within a piece;
    the table's sides are the different characters in pieces of two or more.
    """

    def __init__(self, pieces: list[tuple[str, int, float]], first_byte: int, merges: bool) -> None:
        self._ids, self._scores = {piece: i for piece, i, _ in pieces}, {piece: score for piece, _, score in pieces}
        self._longest, self._first_byte, self._merges = max(map(len, self._ids)), first_byte, merges
        pairs = {x[i : i + 2] for x in self._ids for i in range(len(x) - 1)}
        letters = {x: i for i, x in enumerate(sorted({x for pair in pairs for x in pair}), 1)}
        self._number = np.zeros(0x110000, dtype=np.uint16)
        self._number[[ord(x) for x in letters]] = list(letters.values())
        self._joined = np.zeros((len(letters) + 1, len(letters) + 1), dtype=bool)
        for first, second in pairs:
            self._joined[letters[first], letters[second]] = True
        self._others = PartCache(self._encode_new, MOST_OTHERS)

    def cut(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts as pieces spell them, in one run of bytes; where its parts start; the first part of each text, and their number."""
        marked = [(SPACE + x.decode("utf-8", "replace").replace(" ", SPACE)) if x else "" for x in texts]
        together = "".join(marked)
        data = np.frombuffer(together.encode(), dtype=np.uint8)
        numbers = self._number[np.frombuffer(together.encode("utf-32-le"), dtype=np.uint32)]
        first = np.ones(len(numbers) + 1, dtype=bool)
        first[1:-1] = ~self._joined[numbers[:-1], numbers[1:]]
        bounds = np.cumsum([0, *map(len, marked)])
        first[bounds] = True
        cuts = np.flatnonzero(first)
        return data, np.flatnonzero((data & 0xC0) != 0x80)[cuts[:-1]], np.searchsorted(cuts, bounds)

    def _best_path(self, part: str) -> tuple[int, ...]:
        """Viterbi: for each place in the part, the best score up to there and its ids."""
        best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
        for end in range(1, len(part) + 1):
            starts = range(max(0, end - self._longest), end)
            pieces = [(start, self._scores[part[start:end]], (self._ids[part[start:end]],)) for start in starts if part[start:end] in self._ids]
            if part[end - 1] not in self._ids:
                pieces.append((end - 1, BYTES_SCORE, self._as_bytes(part[end - 1])))
            best.append(max((best[start][0] + score, best[start][1] + ids) for start, score, ids in pieces))
        return best[-1][1]

    def _merged(self, part: str) -> list[int]:
        score = self._scores.get
        pieces = [part[start:end] for start, end in merge_pieces(len(part), lambda start, end: score(part[start:end]))]
        ids = list(map(self._ids.get, pieces))
        return [i for x, known in zip(pieces, ids, strict=True) for i in ((known,) if known is not None else self._as_bytes(x))] if None in ids else ids

    def _as_bytes(self, character: str) -> tuple[int, ...]:
        return tuple(self._first_byte + byte for byte in character.encode())

    def _encode_new(self, parts: list[bytes]) -> Iterator[bytes]:
        """The ids of each part, by the path through its lattice that ``encode_words`` takes."""
        path = self._merged if self._merges else self._best_path
        return (array("i", path(x.decode())).tobytes() for x in parts)

    def find(self, parts: list[bytes], common: dict[bytes, bytes]) -> list[bytes]:
        """The ids of different parts: those of common ones are given."""
        others = list(filterfalse(common.__contains__, parts))
        found = dict(zip(others, self._others.find(others), strict=True))
        return [common.get(x) or found[x] for x in parts]


def _count_parts(encoder: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often parts occur. Those that a run of texts has only once aren't among the most frequent, so they are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 10_000):
            texts = texts_as_bytes(batch.column(0))
            for first, last in slabs(texts, 4 * SLAB_BYTES):
                data, starts, _ = encoder.value.cut(texts[first:last])
                parts = split_parts(data, starts)
                times = np.bincount(parts.indices.to_numpy(), minlength=len(parts.dictionary))
                often = pa.array((times > 1) & (pa.compute.binary_length(parts.dictionary).to_numpy() <= COMMON_LENGTH))
                yield pa.RecordBatch.from_arrays([parts.dictionary.filter(often).cast(pa.string()), pa.array(times).filter(often)], ["word", "times"])

    return run


def _encode_texts(encoder: Broadcast, common: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = texts_as_bytes(batch.column(1))
            for first, last in slabs(texts, 4 * SLAB_BYTES):
                data, starts, bounds = encoder.value.cut(texts[first:last])
                ids, places = encode_parts(data, starts, lambda parts: encoder.value.find(parts, common.value))
                found = pa.ListArray.from_arrays(pa.array(places[bounds].astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), found], ["id", "ids"])

    return run


def encode_documents(docs: DataFrame, pieces: DataFrame, merges: bool, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, ids``: every whole text as SentencePiece encodes it with the model of ``pieces``.

    ``merges`` is what ``joins_by_merges`` says of the model. The model must not change
    text but for a space put in front.

    1. Texts are cut where no piece lies across, and the parts are counted.
    2. The most frequent parts are encoded once, and go to every worker with the vocabulary.
    3. The other parts are encoded where they stand, so that no text has to be shuffled.

    Null and empty texts have no ids, and an empty table gives an empty one. Repeated
    rows are all returned. Other columns are ignored. A task holds some MB of texts, or
    one text, and their ids at a time, and the lattice of the longest part.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = pieces.select("piece", "id", "score", "content").collect()
    first_byte = next(x.id for x in vocabulary if x.piece is None and x.content == b"\0")
    encoder = context.broadcast(PartEncoder([(x.piece, x.id, x.score) for x in vocabulary if x.piece is not None], first_byte, merges))
    parts = docs.select(text_column).mapInArrow(_count_parts(encoder), "word string, times long")
    often = parts.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(MOST_COMMON)
    encoded = encode_words(often, pieces, merges).select("key", "ids").toArrow()
    common = context.broadcast({key.encode(): np.array(ids, dtype="<i4").tobytes() for key, ids in zip(*(x.to_pylist() for x in encoded.columns), strict=True)})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_encode_texts(encoder, common), f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``<id_column>, text`` of encoded documents with unique ids: the pieces' bytes without the space put in front."""
    placed = encoded.select(F.col(id_column).alias("doc"), F.posexplode_outer("ids").alias("place", "id"))
    bytes_of = placed.join(F.broadcast(pieces.select("id", F.hex("content").alias("content"))), "id", "left")
    joined = bytes_of.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("place", "content"))).alias("parts"))
    text = F.unhex(F.array_join("parts.content", "")).cast("string")
    return joined.select(F.col("doc").alias(id_column), F.substring(text, 2, 2**31 - 1).alias("text"))

"""Document fingerprints: the smallest shingle hashes of a text."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared import in_slices, shingle_sets, texts_as_bytes


def sketch(shingles: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` smallest of a set's hashes, sorted; all of them if there are fewer."""
    return shingles[:k]  # sets come sorted


def merge(one: np.ndarray, two: np.ndarray, k: int) -> np.ndarray:
    """The fingerprint of the union of two texts' shingles, such as the parts of a split document."""
    return np.union1d(one, two)[:k]


def n_shingles(one: np.ndarray, k: int) -> float:
    """Estimated number of distinct shingles: exact below ``k``, else from how densely the smallest hashes lie."""
    return float(len(one)) if len(one) < k else (k - 1) / ((float(one[-1]) + 1) / 2**64)


def resemblance(one: np.ndarray, two: np.ndarray, k: int) -> float:
    """Estimated shared part of two texts' shingles, from 0 to 1; exact if both have fewer than ``k``. Two empty texts are equal."""
    union = merge(one, two, k)
    return float(np.isin(union, np.intersect1d(one, two, assume_unique=True), assume_unique=True).mean()) if len(union) else 1.0


def containment(one: np.ndarray, two: np.ndarray, k: int) -> float:
    """Estimated part of the first text's shingles that the second has too, from 0 to 1. An empty text is contained."""
    size = n_shingles(one, k)
    return min(1.0, resemblance(one, two, k) * n_shingles(merge(one, two, k), k) / size) if size else 1.0


def to_text(one: np.ndarray) -> str:
    return base64.b64encode(one.astype(">u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), dtype=">u8").astype(np.uint64)


def _result_names(texts: list[str]) -> list[str]:
    others = texts[1:]
    return [*(f"{x}_fingerprint" for x in texts), *(f"{x}_resemblance" for x in others), *(f"{x}_containment" for x in others), *(f"{x}_n_shingles" for x in texts)]


def _compare(k: int, words: int, n_texts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = [texts_as_bytes(x) for x in batch.columns[-n_texts:]]
            number = {text: i for i, text in enumerate(dict.fromkeys(x for column in columns for x in column))}
            sketches = [sketch(x, k).copy() for x in shingle_sets(list(number), words, fold_case=False)]
            of = [[sketches[number[x]] for x in column] for column in columns]
            prints = [pa.array([to_text(x) for x in column], pa.string()) for column in of]
            alike = [pa.array([resemblance(a, b, k) for a, b in zip(of[0], column, strict=True)], pa.float64()) for column in of[1:]]
            within = [pa.array([containment(a, b, k) for a, b in zip(of[0], column, strict=True)], pa.float64()) for column in of[1:]]
            counts = [pa.array([n_shingles(x, k) for x in column], pa.float64()) for column in of]
            names = [*batch.schema.names[:-n_texts], *_result_names([str(i) for i in range(n_texts)])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-n_texts], *prints, *alike, *within, *counts], names)

    return run


def fingerprint_texts(rows: DataFrame, text_columns: list[str], k: int = 128, words: int = 5) -> DataFrame:
    """Fingerprint the texts in some columns and estimate how alike the first is to the others.

    Replaces each column by ``<column>_fingerprint``, the ``k`` smallest hashes of its
    distinct ``words``-word shingles in base64, and adds ``<column>_n_shingles``, their
    estimated number. For the texts after the first it also adds ``<column>_resemblance``
    to the first and ``<column>_containment``, the part of the first that they hold. Equal texts have equal fingerprints. Null and
    wordless texts have an empty one, and are alike. Other columns stay.
    """
    others = [x for x in rows.columns if x not in text_columns]
    plain = rows.select(*(F.col(x).alias(f"column_{i}") for i, x in enumerate(others)), *(F.col(x).alias(f"text_{i}") for i, x in enumerate(text_columns)))
    kinds = [f"column_{i} {rows.schema[x].dataType.simpleString()}" for i, x in enumerate(others)]
    n = len(text_columns)
    kinds += [f"`{x}` {'string' if x.endswith('_fingerprint') else 'double'}" for x in _result_names([str(i) for i in range(n)])]
    names = [*others, *_result_names(text_columns)]
    return plain.mapInArrow(_compare(k, words, n), ", ".join(kinds)).toDF(*names)


def merge_fingerprints(rows: DataFrame, id_columns: list[str], fingerprint_column: str, k: int = 128) -> DataFrame:
    """One fingerprint for each id, of the union of its rows' shingles, such as those of a document's parts.

    ``k`` is the one that the fingerprints were made with. Shingles that span two
    parts are in neither, so parts should overlap by one word less than a shingle has.
    """
    data = F.unbase64(fingerprint_column)
    places = F.sequence(F.lit(0), F.coalesce(F.length(data) / 8, F.lit(0)).cast("int"))
    hashes = F.filter(F.transform(places, lambda i: F.substring(data, i * 8 + 1, F.lit(8))), lambda x: F.length(x) == 8)
    single = rows.select(*id_columns, F.explode_outer(hashes).alias("one_hash"))
    least = F.slice(F.array_sort(F.collect_set("one_hash")), 1, k)
    joined = F.regexp_replace(F.base64(F.unhex(F.array_join(F.transform(least, F.hex), ""))), "\\s", "")  # Spark may break lines
    return single.groupBy(*id_columns).agg(joined.alias(fingerprint_column))

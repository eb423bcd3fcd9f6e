"""Line-first cleaning: failing lines go, and a document that loses too much of its text goes with them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared import in_slices

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: A mark that ends a sentence or clause, with closing quotes or brackets, before white space or the end.
SENTENCE_END = re.compile(r"[.!?:;…。！？]['\"”’»)\]]*(?:\s|$)")
#: Marks that pages put between the entries of a menu or a trail.
SEPARATORS = "|»›•·→<>"
#: Characters of scripts without spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff66-\uff9d]")
#: Phrases of consent banners, page footers and sharing prompts, in lower case.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "share on facebook",
    "share this",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "uses cookies",
)

METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def count_words(line: str) -> int:
    """The number of words, taking two characters for one in scripts without spaces."""
    words = len(line.split())
    return words if line.isascii() else max(words, len(UNSPACED.findall(line)) // 2)


def failed_rule(line: str, seen: set[str]) -> str | None:
    """The rule that a line with words fails, or None. ``seen`` has the text's earlier lines.

    - punctuation: no sentence ends in the line, or every third word is followed
      by piled-up exclamation or question marks, or has a symbol.
    - navigation: separators stand between every few words.
    - boilerplate: known phrases make up a third of the line, or the same line came earlier.
    """
    words = count_words(line)
    if 4 * sum(map(line.count, SEPARATORS)) >= words:
        return "navigation"
    if not SENTENCE_END.search(line) or 3 * (line.count("!!") + line.count("??") + sum(map(line.count, SYMBOLS))) >= words:
        return "punctuation"
    if line in seen:
        return "boilerplate"
    low = line.lower()
    return "boilerplate" if 3 * sum(len(phrase) for phrase in BOILERPLATE if phrase in low) >= len(line.strip()) else None


def clean_text(text: str, most_lost: float) -> tuple[str, bool]:
    """The text without its failing lines, and whether enough of it is left.

    Blank lines stay and don't count. A text without words isn't enough.
    """
    kept, seen, lost, total = [], set(), 0, 0
    for line in text.split("\n"):
        if line.strip(SPACE):
            total += len(line)
            if failed_rule(line, seen):
                lost += len(line)
            else:
                kept.append(line)
            seen.add(line)
        else:
            kept.append(line)
    return "\n".join(kept), total > 0 and lost <= most_lost * total


def metrics(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text; words end at ASCII white space only."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    repeated = 0
    triples = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(triples)) < len(triples):
        times, covered = Counter(triples), 0
        for i, triple in enumerate(triples):
            if times[triple] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    """Too short to judge, or more than half repetition."""
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


def _judge(most_lost: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = metrics(text)
                failed = base_failed(found[0], found[4])
                cleaned, enough = clean_text(text, most_lost)
                rows.append((*found, failed, enough and not failed, len(cleaned)))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64()]
            names = ["doc", *(x.split()[0] for x in METRICS.split(", ")), "base_failed", "kept", "clean_chars"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))], names)

    return run


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_lost: float = 0.5) -> DataFrame:
    """One row per document: its measures, whether it fails the base rules, and whether it is kept.

    Returns ``<id_column>, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, clean_chars``; the last is the length of the
    text without its failing lines. A null text counts as empty and isn't kept.
    Repeated rows are judged one by one. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(_judge(most_lost), f"doc {kind}, {METRICS}, base_failed boolean, kept boolean, clean_chars long").withColumnRenamed("doc", id_column)


def _clean(text_at: int, most_lost: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts, keep = [], []
            for value in batch.column(text_at):
                text = value.as_py() or ""
                found = metrics(text)
                cleaned, enough = clean_text(text, most_lost)
                keep.append(enough and not base_failed(found[0], found[4]))
                texts.append(cleaned if keep[-1] else None)
            columns = batch.columns
            columns[text_at] = pa.array(texts, batch.schema.field(text_at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(keep, pa.bool_()))

    return run


def clean_documents(docs: DataFrame, text_column: str = "text", most_lost: float = 0.5) -> DataFrame:
    """The documents that are kept, without their failing lines, with all their columns.

    Documents are judged as in ``judge_documents``.
    """
    return docs.mapInArrow(_clean(docs.columns.index(text_column), most_lost), docs.schema)

"""From raw documents to packed token sequences: clean, drop near duplicates, cut repeated passages, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.llm.jobs import word_vocabulary
from meterbill.llm.minhash_dedup import drop_near_duplicates
from meterbill.llm.packing import pack_documents
from meterbill.llm.quality_rules import clean_documents
from meterbill.llm.shared import durable
from meterbill.llm.suffix_dedup import remove_repeats


def _with_length(docs: DataFrame) -> DataFrame:
    """Set n_chars, if there is such a column, to the length of the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the failing lines of the others."""
    return _with_length(clean_documents(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that are near duplicates of each other, keep the one with the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove passages of 200 bytes or more that occur elsewhere too; documents stay, even if emptied."""
    return _with_length(remove_repeats(docs, length=200))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place the tokens of all documents in sequences of at most 4096."""
    return pack_documents(docs, word_vocabulary(), end_id=2, capacity=4096)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to shared storage before the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = durable(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)

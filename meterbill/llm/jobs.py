"""Jobs over the text tables: each takes a session and the tables' folder, and covers every row and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.llm.minhash_dedup import near_duplicate_groups
from meterbill.llm.packing import pack_documents
from meterbill.llm.piece_lattice import encode_documents, joins_by_merges, read_pieces
from meterbill.llm.quality_rules import judge_documents
from meterbill.llm.sharding import shard_documents
from meterbill.llm.source_audit import compare_sources
from meterbill.llm.suffix_dedup import measure_repeats
from meterbill.llm.token_files import read_token_index, write_tokens
from meterbill.llm.warc_bundles import read_archives, write_archives
from meterbill.llm.window_dedup import keep_first_occurrences


def word_vocabulary() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """The passages of 200 bytes or more that documents repeat, within or across them."""
    return measure_repeats(spark.read.parquet(f"{tables}/documents.parquet"), length=200)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return judge_documents(spark.read.parquet(f"{tables}/documents.parquet"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), read_pieces(spark, model), joins_by_merges(model))


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens; each document ends with id 2."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), word_vocabulary(), end_id=2, capacity=4096)


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.75 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' token ids, each ending with id 1, to addressable files, and index them from the files."""
    return read_token_index(write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), word_vocabulary(), end_id=1))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards with equal row counts, each with the whole corpus's mixture of sources."""
    shards = shard_documents(spark.read.parquet(f"{tables}/documents.parquet"), n_shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC bundles, repeated payloads as revisits, and list the records read back from them."""
    return read_archives(write_archives(spark.read.parquet(f"{tables}/pages.parquet")))


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of all documents differ in their words, and which words are typical of each."""
    return compare_sources(spark.read.parquet(f"{tables}/documents.parquet"))


def document_first_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without passages of 13 words or more that an earlier document has; digests of what is left."""
    kept = keep_first_occurrences(spark.read.parquet(f"{tables}/documents.parquet"), length=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""Deal documents into shards that all have the mixture of sources of the whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbill.llm.shared import durable

#: Rows that one task ranks together, on average.
BLOCK_ROWS = 50_000


def _ranked(rows: DataFrame, group: list[str], block: Column, order: list[Column]) -> DataFrame:
    """Add ``rank`` from 0 and ``members``, the row count, in each group, without sorting a group in one task.

    ``block`` rises with ``order`` and cuts the groups up. Blocks are ranked apart; a
    row's rank is the number of rows in its group's earlier blocks plus its place.
    """
    rows = rows.withColumn("block", block)
    whole = Window.partitionBy(*group)
    before = F.sum("count").over(whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = rows.groupBy(*group, "block").count().select(*group, "block", F.coalesce(before, F.lit(0)).alias("before"), F.sum("count").over(whole).alias("members"))
    place = F.row_number().over(Window.partitionBy(*group, "block").orderBy(*order))
    ranked = rows.withColumn("place", place).join(blocks, [*group, "block"])
    return ranked.withColumn("rank", F.col("before") + F.col("place") - 1).drop("block", "before", "place")


def shard_documents(
    docs: DataFrame, n_shards: int, seed: int = 0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """Give every document a shard and a slot in it, so that every shard matches the mixture of sources.

    Documents of a source are ranked in an order shuffled by ``seed``. All documents
    are then sorted by (rank + 1/2) / size of their source, which spreads each
    source evenly, and the order is cut into ``n_shards`` runs whose row counts
    differ by one at most.

    Returns ``<id_column>, size, text_crc32, shard, slot``: size is the text's UTF-8
    bytes plus 8, slots count from 0 without gaps. Null sources make up a source of
    their own; a null text is empty. Repeated rows get slots of their own. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc"),
        F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("stratum"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
    )
    rows = durable(rows.withColumn("shuffled", F.xxhash64(F.lit(seed), "doc", "crc", "size")), "rows")
    total = rows.count()
    blocks = F.lit(max(1, -(-total // BLOCK_ROWS)))
    shuffled = [F.col(x) for x in ("shuffled", "doc", "crc", "size")]
    by_source = _ranked(rows, ["stratum"], F.shiftright((F.shiftright("shuffled", 32) + (1 << 31)) * blocks, 32), shuffled)
    spread = by_source.select(*rows.columns, ((F.col("rank") + 0.5) / F.col("members")).alias("fraction"))
    dealt = _ranked(spread, [], F.floor(F.col("fraction") * blocks), [F.col("fraction"), F.col("stratum"), *shuffled])
    # Shard s has the ranks from ceil(s * members / n_shards) up to the next shard's first.
    return dealt.withColumn("shard", F.expr(f"cast(rank * {n_shards} div members as int)")).select(
        F.col("doc").alias(id_column), "size", F.col("crc").alias("text_crc32"), "shard", F.expr(f"rank - (shard * members + {n_shards - 1}) div {n_shards}").alias("slot")
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the documents as one folder per shard, in slot order; ids must be unique."""
    placed = docs.join(shards.select(id_column, "shard", "slot"), id_column)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

"""Bill ids and parent links.

Ids must be unique, continue above the ids already stored, and be the same
for the same input.  A global ``row_number`` would run in one task, and
``monotonically_increasing_id`` changes with partitioning.  Instead rows are
hashed into a fixed number of buckets on their natural key and numbered by a
``row_number`` within each bucket, in parallel.  By default the id
interleaves bucket and position (``start + position * buckets + bucket``):
unique and deterministic with no extra pass, leaving small gaps.  When ids
must also be dense and ordered by a major key (months of a backfill), the
rows per (major key, bucket) are counted in one job, the few counts are
prefix-summed on the driver, and the offsets join back; their number is
bounded by months x buckets, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

_BUCKET = "_id_bucket"
ID_BUCKETS = 1024  # fixed, so ids do not depend on session settings


def bucket_column(natural_key: list[str], buckets: int = ID_BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(buckets))


def _ordered(natural_key: list[str]):
    return [F.col(c).asc_nulls_first() for c in natural_key]


def assign_ids(df: DataFrame, natural_key: list[str], start: int, id_col: str = "id") -> DataFrame:
    """Add ``id_col``: unique, deterministic, all at least ``start``; no extra pass over ``df``.

    ``natural_key`` must identify rows.
    """
    bucketed = df.withColumn(_BUCKET, bucket_column(natural_key))
    w = Window.partitionBy(_BUCKET).orderBy(*_ordered(natural_key))
    position = F.row_number().over(w).cast("long") - F.lit(1)
    return bucketed.withColumn(
        id_col, F.lit(start).cast("long") + position * F.lit(ID_BUCKETS).cast("long") + F.col(_BUCKET)
    ).drop(_BUCKET)


def assign_dense_ids(
    df: DataFrame, major: list[str], natural_key: list[str], start: int, id_col: str = "id"
) -> DataFrame:
    """Dense ids from ``start`` in the order of ``major``: every id of a major value is below the next's.

    Rows per (major, bucket) are counted in one job; ``df`` is read twice, so
    pass a materialised DataFrame.
    """
    spark = df.sparkSession
    bucketed = df.withColumn(_BUCKET, bucket_column(natural_key))
    counts = bucketed.groupBy(*major, _BUCKET).count().collect()
    counts.sort(key=lambda r: tuple((r[c] is None, r[c]) for c in major) + (r[_BUCKET],))
    offsets, running = [], 0
    for r in counts:
        offsets.append(tuple(r[c] for c in major) + (r[_BUCKET], running))
        running += r["count"]
    schema = df.select(*major).schema.add(_BUCKET, "long").add("_id_offset", "long")
    offset_df = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy(*major, _BUCKET).orderBy(*_ordered(natural_key))
    return (
        bucketed.join(offset_df, [*major, _BUCKET])
        .withColumn(id_col, F.lit(start).cast("long") + F.col("_id_offset") + F.row_number().over(w) - F.lit(1))
        .drop(_BUCKET, "_id_offset")
    )


def next_ids(tables: dict[str, DataFrame], id_col: str = "id") -> dict[str, int]:
    """One above the greatest stored id of each table (1 when empty), in one job."""
    parts = None
    for name, df in tables.items():
        part = df.agg(F.max(id_col).alias("top")).withColumn("name", F.lit(name))
        parts = part if parts is None else parts.unionByName(part)
    got = {r.name: r.top for r in parts.collect()}
    return {name: 1 if got.get(name) is None else int(got[name]) + 1 for name in tables}


def next_id(table: DataFrame, id_col: str = "id") -> int:
    """One above the greatest stored id (1 for an empty table); Parquet statistics make this cheap."""
    top = table.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def link_subtotal_to_total(subtotals: DataFrame, totals: DataFrame) -> DataFrame:
    """Stored subtotals with their parent total's client and period; orphans left out."""
    parents = totals.select(
        F.col("id").alias("bill_total_id"), "client_id", "bt_year", "bt_month"
    )
    return subtotals.join(parents, "bill_total_id", "inner").select(
        "id", "bill_total_id", "client_id", "bt_year", "bt_month", "unit_of_measure", "quantity", "cost"
    )


def link_item_to_subtotal(items: DataFrame, subtotals: DataFrame, totals: DataFrame) -> DataFrame:
    """Stored items with their subtotal, and through it the total's client and period.

    Items without a subtotal are left out; a missing total leaves its fields NULL.
    """
    subs = subtotals.select(
        F.col("id").alias("bill_subtotal_id"), "bill_total_id", F.col("unit_of_measure").alias("sub_unit")
    )
    tots = totals.select(F.col("id").alias("bill_total_id"), "client_id", "bt_year", "bt_month")
    return (
        items.join(subs, "bill_subtotal_id", "inner")
        .join(tots, "bill_total_id", "left")
        .select(
            "id", "bill_subtotal_id", "bill_total_id", F.col("sub_unit").alias("unit_of_measure"),
            "usage_type_id", "price", "quantity", "cost", "client_id", "bt_year", "bt_month",
        )
    )

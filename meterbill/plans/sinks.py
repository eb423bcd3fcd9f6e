"""Partitioned Parquet writes, and replacement of single partitions.

A period is replaced with ``INSERT OVERWRITE ... PARTITION (p1=v1, p2=v2)``
over a session table bound to the location: Spark rewrites exactly that
partition, and empties it when the new rows are none.  The new rows must not
be read from the partition being replaced; stage them first.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Write ``df`` as a new table at ``path``, one folder per partition value."""
    df.write.partitionBy(*partitions).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with its declared schema, in declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_partitioned_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """As ``read_partitioned``, but empty when nothing was written yet."""
    from pyspark.errors import AnalysisException

    try:
        return read_partitioned(spark, path, schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _table_name(path: str) -> str:
    return "meterbill_t_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def replace_partition(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    partitions: list[str],
    values: list[int],
) -> None:
    """Replace one partition of the table at ``path`` with ``rows`` of that partition."""
    name = _table_name(path)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{path}'"
    )
    cond = F.lit(True)
    for p, v in zip(partitions, values):
        cond = cond & (F.col(p) == F.lit(v))
    data_cols = [c for c in schema.fieldNames() if c not in partitions]
    rows.where(cond).select(*data_cols).createOrReplaceTempView(f"{name}_rows")
    spec = ", ".join(f"{p}={v}" for p, v in zip(partitions, values))
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT * FROM {name}_rows")
    spark.catalog.dropTempView(f"{name}_rows")


def partitioned_schema(df: DataFrame, partitions: list[str]) -> T.StructType:
    """``df``'s schema with the partition columns moved last, as a partitioned read returns them."""
    fields = [f for f in df.schema.fields if f.name not in partitions]
    return T.StructType(fields + [df.schema[p] for p in partitions])


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    partitions: list[str],
    values: list[tuple],
) -> None:
    """Replace several partitions at once with ``rows`` (which must hold only those partitions).

    Partitions with rows are rewritten by one dynamic overwrite; the others
    (with non-NULL values) are emptied by a static overwrite each.
    """
    name = _table_name(path)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{path}'"
    )
    present = {tuple(r) for r in rows.select(*partitions).distinct().collect()}
    data_cols = [c for c in schema.fieldNames() if c not in partitions]
    view = f"{name}_rows"
    rows.select(*data_cols, *partitions).createOrReplaceTempView(view)
    if present:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({', '.join(partitions)}) SELECT * FROM {view}")
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    for value in values:
        if tuple(value) in present or any(v is None for v in value):
            continue
        spec = ", ".join(f"{p}={v}" for p, v in zip(partitions, value))
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {', '.join(data_cols)} FROM {view} WHERE false")
    spark.catalog.dropTempView(view)

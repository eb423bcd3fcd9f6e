"""Read Parquet tables with a fixed schema, failing on a mismatch instead of guessing.

Spark takes the columns of a table from one of its part files, and reads a column
that another part file lacks as NULL.  A NULL price means "missing price" here, so
such a file would change bills.  ``refuse_incomplete_parts`` finds these files: it
reads the table with a default for absent columns that no stored value has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbill import schema as S


class SchemaMismatch(ValueError):
    """The stored data does not have the expected columns or types."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _exact_cast(name: str, source: T.DataType, target: T.DataType, table: str) -> Column:
    c = F.col(name)
    if source == target:
        return c
    if isinstance(target, T.LongType) and isinstance(source, _INTEGRAL):
        return c.cast(target)
    if isinstance(target, T.IntegerType) and isinstance(source, (T.ByteType, T.ShortType)):
        return c.cast(target)
    if isinstance(target, T.DecimalType) and isinstance(source, (T.DecimalType, *_INTEGRAL)):
        # ANSI casts fail on overflow but round surplus fraction digits; refuse rounding too.
        cast = c.cast(target)
        return F.when(
            c.isNotNull() & (cast.cast(source) != c),
            F.raise_error(F.lit(f"{table}.{name}: value not exact in {target.simpleString()}")),
        ).otherwise(cast)
    raise SchemaMismatch(f"{table}.{name}: stored as {source.simpleString()}, expected {target.simpleString()}")


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select ``schema``'s columns from ``df`` with exact, checked casts.

    A missing column or an incompatible type raises before any data is read;
    a value that cannot be held exactly fails the job.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{table}: missing columns {missing}")
    return df.select(
        *[_exact_cast(f.name, present[f.name], f.dataType, table).alias(f.name) for f in schema.fields]
    )


def _stand_in(kind: T.DataType) -> str | None:
    """SQL of a value that stands for an absent column; None for types that no table has."""
    if isinstance(kind, _INTEGRAL):
        smallest = {T.ByteType: 7, T.ShortType: 15, T.IntegerType: 31, T.LongType: 63}[type(kind)]
        return f"CAST('-{2**smallest}' AS {kind.simpleString()})"
    if isinstance(kind, T.DecimalType):
        digits = "9" * kind.precision
        return f"CAST('-{digits[kind.scale:]}.{digits[:kind.scale]}' AS {kind.simpleString()})"
    if isinstance(kind, T.TimestampNTZType):
        return "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    return "'<absent column>'" if isinstance(kind, T.StringType) else None


def with_stand_ins(schema: T.StructType) -> T.StructType:
    """``schema``, such that a read gives stand-ins instead of NULLs for columns that a file lacks."""
    default = "EXISTS_DEFAULT"  # where Spark keeps the value of rows stored before a column was added
    fields = [T.StructField(f.name, f.dataType, True, {default: value} if (value := _stand_in(f.dataType)) else {}) for f in schema.fields]
    return T.StructType(fields)


def stands_in(field: T.StructField) -> Column:
    """Whether a column read with stand-ins has one; a plain comparison, so that scans can skip files by their statistics."""
    value = _stand_in(field.dataType)
    return F.col(field.name) == F.expr(value) if value else F.lit(False)


def refuse_absent(df: DataFrame, table: str) -> DataFrame:
    """``df``, read with stand-ins, such that a row from a file that lacks a column fails the job."""
    return df.select(*[
        F.when(stands_in(f), F.raise_error(F.lit(f"{table}.{f.name}: a file lacks this column"))).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in df.schema.fields
    ])


def refuse_incomplete_parts(df: DataFrame, path: str, schema: T.StructType, table: str) -> None:
    """Raise if a part file at ``path`` lacks a column of ``schema`` that ``df``, its first reading, has.

    The stand-ins are looked for on the executors. Files that have all columns are
    skipped by their statistics, so little more than file footers is read.
    """
    if len(df.inputFiles()) < 2:
        return
    stored = T.StructType([f for f in df.schema.fields if f.name in schema.fieldNames()])
    found = F.lit(False)
    for f in stored.fields:
        found = found | stands_in(f)
    row = df.sparkSession.read.schema(with_stand_ins(stored)).parquet(path).where(found).select(*[stands_in(f).alias(f.name) for f in stored.fields]).first()
    if row is not None:
        raise SchemaMismatch(f"{table}: a part file lacks columns {[name for name, absent in row.asDict().items() if absent]}")


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one of the known tables (see ``meterbill.schema.TABLES``) from Parquet; every part file must have all columns."""
    stored = spark.read.parquet(path)
    result = conform(stored, S.TABLES[table], table)
    refuse_incomplete_parts(stored, path, S.TABLES[table], table)
    return result


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_named(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read ``<tables_dir>/<table>.parquet`` with the table's fixed schema."""
    return read_table(spark, table_path(tables_dir, table), table)


def read_usages(spark: SparkSession, path: str) -> DataFrame:
    """The usage table, every stored row as it is, with its fixed schema."""
    return read_table(spark, path, "usages")

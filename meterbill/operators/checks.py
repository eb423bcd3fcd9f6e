"""Integrity checks: required columns, primary keys and parent links.

Parquet enforces none of these, so each check returns its violations as a
DataFrame; an empty result means the table is sound.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill import schema as S


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there (zero included)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "violations").select(
        F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long")
    )


def check_not_null(tables: Mapping[str, DataFrame], required: Mapping[str, list[str]] | None = None) -> DataFrame:
    required = required or S.REQUIRED
    parts = [null_counts(df, name, required[name]) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by two or more rows, as '|'-joined plain text."""
    key_text = F.concat_ws("|", *[F.col(c).cast("string") for c in key])
    return (
        df.groupBy(*key).count().where(F.col("count") > 1)
        .select(F.lit(table).alias("table_name"), key_text.alias("key_value"), F.col("count").alias("occurrences"))
    )


def check_primary_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, list[str]] | None = None) -> DataFrame:
    keys = keys or S.PRIMARY_KEYS
    parts = [duplicate_keys(df, name, keys[name]) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, parent: DataFrame, fk: str, table: str) -> DataFrame:
    """Child rows whose ``fk`` matches no parent id."""
    parents = parent.select(F.col("id").alias(fk))
    return child.join(parents, fk, "left_anti").select(
        F.lit(table).alias("table_name"), "id", F.col(fk).alias("parent_id")
    )


def check_foreign_keys(totals: DataFrame, subtotals: DataFrame, items: DataFrame) -> DataFrame:
    return orphans(subtotals, totals, "bill_total_id", "bill_subtotal").unionByName(
        orphans(items, subtotals, "bill_subtotal_id", "bill_item")
    )

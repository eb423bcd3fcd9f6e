"""Scope filters over usage: period, client, unit, optional and strict scopes.

Every filter is a plain predicate, so Catalyst pushes it into the Parquet scan
(range predicates on ``u_date`` become row-group skipping) and, when the data
is laid out by ``vc_year``/``vc_month``, prunes partitions too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import periods as P


def _period_partition_filter(df: DataFrame, year: int | None, month: int | None) -> Column | None:
    """Partition-column predicates when the data carries vc_year/vc_month columns."""
    if not set(S.USAGE_PERIOD) <= set(df.columns):
        return None
    cond = None
    if year is not None:
        cond = F.col("vc_year") == F.lit(year)
    if month is not None:
        m = F.col("vc_month") == F.lit(month)
        cond = m if cond is None else cond & m
    return cond


def filter_period(df: DataFrame, year: int, month: int, column: str = "u_date") -> DataFrame:
    """Rows of one calendar month: first instant included, next month's first instant excluded."""
    cond = P.in_month(year, month, column)
    extra = _period_partition_filter(df, year, month) if column == "u_date" else None
    return df.where(cond if extra is None else extra & cond)


def filter_client(df: DataFrame, client_id: int) -> DataFrame:
    return df.where(F.col("client_id") == F.lit(client_id).cast(S.ID))


def filter_unit(df: DataFrame, unit: int) -> DataFrame:
    """Rows of one unit of measure; a NULL unit never matches."""
    return df.where(F.col("unit_of_measure") == F.lit(unit).cast(S.CODE))


def filter_scope_optional(
    df: DataFrame,
    year: int | None = None,
    month: int | None = None,
    client_id: int | None = None,
    unit: int | None = None,
) -> DataFrame:
    """Each given parameter adds one condition; unset ones restrict nothing.

    A month without a year matches that month in every year.
    """
    conds: list[Column] = []
    if year is not None and month is not None:
        conds.append(P.in_month(year, month))
    elif year is not None:
        conds.append(P.in_year(year))
    elif month is not None:
        conds.append(P.month_of("u_date") == F.lit(month))
    extra = _period_partition_filter(df, year, month)
    if extra is not None:
        conds.append(extra)
    if client_id is not None:
        conds.append(F.col("client_id") == F.lit(client_id).cast(S.ID))
    if unit is not None:
        conds.append(F.col("unit_of_measure") == F.lit(unit).cast(S.CODE))
    for c in conds:
        df = df.where(c)
    return df


def filter_scope_strict(
    df: DataFrame, year: int | None, month: int | None, client_id: int | None, unit: int | None
) -> DataFrame:
    """All four parameters are required; any unset one gives an empty result."""
    if year is None or month is None or client_id is None or unit is None:
        return df.where(F.lit(False))
    return filter_unit(filter_client(filter_period(df, year, month), client_id), unit)

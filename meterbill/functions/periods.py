"""Calendar-month periods over zone-free timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: int, month: int) -> datetime:
    """First instant of a calendar month."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
    return datetime(year, month, 1)


def next_month(year: int, month: int) -> tuple[int, int]:
    return (year + 1, 1) if month == 12 else (year, month + 1)


def months_before(year: int, month: int, n: int) -> tuple[int, int]:
    """The calendar month ``n`` months earlier."""
    index = year * 12 + month - 1 - n
    return index // 12, index % 12 + 1


def ntz_literal(moment: datetime) -> Column:
    """A timestamp_ntz literal; Parquet scans receive it as a pushed filter."""
    return F.expr(f"TIMESTAMP_NTZ '{moment:%Y-%m-%d %H:%M:%S}'")


def in_month(year: int, month: int, column: str = "u_date") -> Column:
    """``column`` in the half-open range [first instant of the month, first of the next).

    A NULL timestamp is in no month.
    """
    start = month_start(year, month)
    end = month_start(*next_month(year, month))
    c = F.col(column)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))


def in_year(year: int, column: str = "u_date") -> Column:
    c = F.col(column)
    return (c >= ntz_literal(datetime(year, 1, 1))) & (c < ntz_literal(datetime(year + 1, 1, 1)))


def year_of(column: str = "u_date") -> Column:
    return F.year(F.col(column)).cast("int")


def month_of(column: str = "u_date") -> Column:
    return F.month(F.col(column)).cast("int")


def with_period_columns(df, column: str = "u_date", names: tuple[str, str] = ("vc_year", "vc_month")):
    """Add the calendar year and month of ``column``; both NULL when it is NULL."""
    return df.withColumns({names[0]: year_of(column), names[1]: month_of(column)})


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return year * F.lit(12) + month - F.lit(1)

"""Exact money arithmetic.

Quantities and prices are decimal(18,6).  A line cost is their exact product,
decimal(37,12); sums of line costs are decimal(38,12) and sums of quantities
decimal(28,6).  Nothing is rounded.  With ANSI mode on (the Spark default) an
overflow fails the job instead of producing a wrong bill.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterbill import schema as S

# Sums and differences of two decimal(37,12) keep every digit; of two decimal(38,12) they don't.
_TERM = "decimal(37,12)"


def zero_price() -> Column:
    return F.lit(0).cast(S.AMOUNT)


def line_cost(quantity: str = "quantity", price: str = "price") -> Column:
    """quantity x price, a missing price counting as zero; NULL only for a NULL quantity."""
    return (F.col(quantity) * F.coalesce(F.col(price), zero_price())).cast(S.LINE_COST)


def sum_quantity(column: str = "quantity") -> Column:
    return F.sum(F.col(column)).cast(S.SUMMED_QUANTITY)


def sum_cost(column: str = "cost") -> Column:
    return F.sum(F.col(column)).cast(S.COST)


def minus(a: Column, b: Column) -> Column:
    """The exact difference of two costs."""
    return (a.cast(_TERM) - b.cast(_TERM)).cast(S.COST)


def priced(quantity: Column, price: Column) -> Column:
    """A summed quantity times a price, exact.

    One product would be too wide for a decimal, so the quantity's millions are
    multiplied apart from the rest.
    """
    millions = F.call_function("div", quantity, F.lit(1_000_000)).cast("decimal(19,0)")
    rest = (quantity - millions * 1_000_000).cast("decimal(12,6)")
    return ((millions * price * 1_000_000).cast(_TERM) + (rest * price).cast(_TERM)).cast(S.COST)

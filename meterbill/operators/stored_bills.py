"""Checks and repairs of stored bills: repeated runs, levels that do not add up, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill import schema as S

_CLIENT_MONTH = ["client_id", "bt_year", "bt_month"]


def exact_difference(a: str, b: str):
    """a - b for decimal(38,12) sums without losing a fraction digit.

    Spark would type the difference of two decimal(38,12) as decimal(38,11);
    narrowing the inputs to decimal(37,12) keeps it exact (ANSI mode fails
    on a value that does not fit).
    """
    return (F.col(a).cast("decimal(37,12)") - F.col(b).cast("decimal(37,12)")).cast(S.COST)


def duplicate_bills(totals: DataFrame) -> DataFrame:
    return (
        totals.groupBy(*_CLIENT_MONTH)
        .agg(F.count(F.lit(1)).alias("bills"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("bills") >= 2)
    )


def earliest_bills(totals: DataFrame) -> DataFrame:
    """The bill_total row with the least id per client-month, unchanged."""
    rest = [c for c in totals.columns if c not in _CLIENT_MONTH]
    kept = totals.groupBy(*_CLIENT_MONTH).agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("k"))
    return kept.select(*[F.col(f"k.{c}").alias(c) if c in rest else F.col(c) for c in totals.columns])


def dedupe_bills(totals: DataFrame, subtotals: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep the earliest bill per client-month with its own subtotals and items.

    Subtotals of removed totals go, and items of removed subtotals; every
    other row, orphans included, stays as it is.
    """
    kept = earliest_bills(totals)
    removed_totals = totals.join(kept.select("id"), "id", "left_anti").select(F.col("id").alias("bill_total_id"))
    kept_subs = subtotals.join(removed_totals, "bill_total_id", "left_anti")
    removed_subs = subtotals.join(removed_totals, "bill_total_id", "left_semi").select(
        F.col("id").alias("bill_subtotal_id")
    )
    kept_items = items.join(removed_subs, "bill_subtotal_id", "left_anti")
    return kept, kept_subs, kept_items


def level_mismatches(totals: DataFrame, subtotals: DataFrame, items: DataFrame) -> DataFrame:
    """Totals whose cost differs from their subtotals' sum, or that have a mismatching subtotal."""
    item_sums = items.groupBy("bill_subtotal_id").agg(
        F.sum("cost").alias("item_cost"), F.sum("quantity").alias("item_quantity")
    )
    zero = F.lit(0)
    subs = subtotals.join(item_sums, subtotals.id == item_sums.bill_subtotal_id, "left").select(
        "bill_total_id",
        "cost",
        (
            (F.col("cost") != F.coalesce("item_cost", zero))
            | (F.col("quantity") != F.coalesce("item_quantity", zero))
        ).alias("mismatch"),
    )
    per_total = subs.groupBy("bill_total_id").agg(
        F.sum("cost").cast(S.COST).alias("subtotal_cost"), F.count_if("mismatch").alias("mismatched_subtotals")
    )
    joined = totals.join(per_total, totals.id == per_total.bill_total_id, "left").select(
        "id", "client_id", "bt_year", "bt_month", "cost",
        F.coalesce("subtotal_cost", F.lit(0).cast(S.COST)).alias("subtotal_cost"),
        F.coalesce("mismatched_subtotals", F.lit(0).cast("long")).alias("mismatched_subtotals"),
    )
    return joined.where((F.col("cost") != F.col("subtotal_cost")) | (F.col("mismatched_subtotals") > 0))


def bill_drift(stored_month: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Clients whose stored cost (earliest bill) differs from the recomputed one, or who appear once.

    ``stored_month``: bill_total rows of one month; ``recomputed``: client_id, cost.
    """
    stored = earliest_bills(stored_month).select("client_id", F.col("cost").alias("stored_cost"))
    usage = recomputed.select("client_id", F.col("cost").alias("usage_cost"))
    both = stored.join(usage, "client_id", "full_outer")
    return both.where(~F.col("stored_cost").eqNullSafe(F.col("usage_cost"))).select(
        "client_id", "stored_cost", "usage_cost", exact_difference("usage_cost", "stored_cost").alias("diff")
    )

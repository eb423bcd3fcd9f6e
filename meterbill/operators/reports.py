"""Reports over counted usage: cost trends, annual totals, price splits, unit conflicts, late usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterbill import schema as S
from meterbill.functions import money as M
from meterbill.functions import periods as P
from meterbill.operators.stored_bills import exact_difference

MONTH = ["vc_year", "vc_month"]


def monthly_client_costs(counted: DataFrame) -> DataFrame:
    """Per usage month and client: first and last use and summed cost."""
    usage = P.with_period_columns(counted)
    return usage.withColumn("cost", M.line_cost()).groupBy(*MONTH, "client_id").agg(
        F.min("u_date").alias("first_usage_date"),
        F.max("u_date").alias("last_usage_date"),
        M.sum_cost().alias("cost"),
    )


def client_cost_trend(monthly: DataFrame) -> DataFrame:
    """Each client-month's cost beside the previous calendar month's (NULL when that month had none).

    The window holds one row per month of one client, so even the largest
    client's partition stays small.
    """
    idx = P.month_index(F.col("vc_year"), F.col("vc_month"))
    w = Window.partitionBy("client_id").orderBy("vc_year", "vc_month")
    prev_idx = F.lag(idx).over(w)
    prev = F.when(prev_idx == idx - F.lit(1), F.lag("cost").over(w))
    out = monthly.select(*MONTH, "client_id", "cost", prev.alias("prev_cost"))
    return out.withColumn("change", exact_difference("cost", "prev_cost"))


def annual_client_totals(monthly: DataFrame) -> DataFrame:
    """Per calendar year and client: first and last use, cost, and the number of months billed."""
    return monthly.groupBy("vc_year", "client_id").agg(
        F.min("first_usage_date").alias("first_usage_date"),
        F.max("last_usage_date").alias("last_usage_date"),
        M.sum_cost().alias("cost"),
        F.count(F.lit(1)).alias("months"),
    )


def price_change_splits(counted: DataFrame) -> DataFrame:
    """Client, type and month charged at two or more distinct prices (NULL ignored, 0 a price).

    Distinct prices are found by grouping on the price first, so no distinct
    aggregate has to hold every price of a group in memory.
    """
    usage = P.with_period_columns(counted).where(F.col("price").isNotNull())
    per_price = usage.select(*MONTH, "client_id", "type_id", "price").distinct()
    return (
        per_price.groupBy(*MONTH, "client_id", "type_id")
        .agg(F.count(F.lit(1)).alias("prices"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .where(F.col("prices") >= 2)
    )


def type_unit_conflicts(counted: DataFrame) -> DataFrame:
    """Usage types metered in two or more units in a month, with the units and the row count."""
    usage = P.with_period_columns(counted)
    per_unit = usage.groupBy(*MONTH, "type_id", "unit_of_measure").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_unit.groupBy(*MONTH, "type_id")
        .agg(
            F.sort_array(F.collect_list("unit_of_measure")).alias("units"),
            F.sum("n").cast("long").alias("rows"),
        )
        .where(F.size("units") >= 2)
    )


def late_usage(counted: DataFrame) -> DataFrame:
    """Client-months with rows loaded in or after the second month following their usage month."""
    usage = P.with_period_columns(counted)
    due = P.month_index(F.col("vc_year"), F.col("vc_month")) + F.lit(2)
    cutoff = F.make_timestamp_ntz(
        F.floor(due / 12).cast("int"), (due % 12 + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    late = usage.where(F.col("loaded_at") >= cutoff)
    return late.withColumn("cost", M.line_cost()).groupBy(*MONTH, "client_id").agg(
        F.count(F.lit(1)).alias("late_rows"), M.sum_cost().alias("late_cost")
    )

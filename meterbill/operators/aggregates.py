"""Bill aggregates: item groups, subtotals, totals and the three-level hierarchy.

Every measure is a minimum, maximum, sum or count, so one pass over usage at
item grain (client, unit, type, price) gives everything; subtotals and totals
re-aggregate the item groups, which are far fewer than usage rows.  Grouping
uses the raw price, so a missing price (NULL) and a free one (0) stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import money as M
from meterbill.functions import periods as P

ITEM_KEYS = ["client_id", "unit_of_measure", "type_id", "price"]
SUBTOTAL_KEYS = ["client_id", "unit_of_measure"]
TOTAL_KEYS = ["client_id"]
PERIOD_KEYS = ["vc_year", "vc_month"]


def with_line_cost(usage: DataFrame) -> DataFrame:
    """Add ``cost`` = quantity x price, missing price as 0 (decimal(37,12), exact)."""
    return usage.withColumn("cost", M.line_cost())


def usage_line_cost(usage: DataFrame) -> DataFrame:
    return usage.select("id", "client_id", "quantity", "price", M.line_cost().alias("cost"))


def item_groups(usage: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per item group: first and last use, summed quantity and cost, row count.

    ``keys`` defaults to the item grain; pass PERIOD_KEYS + ITEM_KEYS to group
    every month at once (the usage must then carry vc_year/vc_month).
    """
    keys = keys or ITEM_KEYS
    return with_line_cost(usage).groupBy(*keys).agg(
        F.min("u_date").alias("first_ud"),
        F.max("u_date").alias("last_ud"),
        M.sum_quantity().alias("quantity"),
        M.sum_cost().alias("cost"),
        F.count(F.lit(1)).alias("c_times"),
    )


def subtotals_from_items(items: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or SUBTOTAL_KEYS
    return items.groupBy(*keys).agg(M.sum_quantity().alias("quantity"), M.sum_cost().alias("cost"))


def totals_from_items(items: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or TOTAL_KEYS
    return items.groupBy(*keys).agg(
        F.min("first_ud").alias("first_ud"), F.max("last_ud").alias("last_ud"), M.sum_cost().alias("cost")
    )


def totals(usage: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per client (or ``keys``): first and last use and summed cost, straight from usage."""
    keys = keys or TOTAL_KEYS
    return with_line_cost(usage).groupBy(*keys).agg(
        F.min("u_date").alias("first_ud"), F.max("u_date").alias("last_ud"), M.sum_cost().alias("cost")
    )


def subtotals(usage: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per client and unit (or ``keys``): summed quantity and cost, straight from usage."""
    keys = keys or SUBTOTAL_KEYS
    return with_line_cost(usage).groupBy(*keys).agg(M.sum_quantity().alias("quantity"), M.sum_cost().alias("cost"))


def active_clients(usage_month: DataFrame) -> DataFrame:
    return usage_month.select("client_id").distinct()


def total_one_client(usage_month_client: DataFrame) -> DataFrame:
    """A global aggregate: exactly one row, all NULL when there is no usage."""
    return with_line_cost(usage_month_client).agg(
        F.min("u_date").alias("first_ud"), F.max("u_date").alias("last_ud"), M.sum_cost().alias("cost")
    )


def with_usage_period(usage: DataFrame) -> DataFrame:
    if set(PERIOD_KEYS) <= set(usage.columns):
        return usage
    return P.with_period_columns(usage)


def bill_hierarchy(usage_month: DataFrame) -> DataFrame:
    """All three levels of a month in one result, told apart by ``level``.

    One aggregation with three grouping sets (item, client and unit, client)
    reads usage once; Spark expands each row into the three sets just before
    the partial aggregation.  Levels come from ``grouping_id()``, never from a
    NULL test, since a NULL price on an item is a missing price.  Fields a
    level lacks are NULL.
    """
    gid = F.grouping_id()
    grouped = with_line_cost(usage_month).groupingSets(
        [ITEM_KEYS, SUBTOTAL_KEYS, TOTAL_KEYS], *ITEM_KEYS
    ).agg(
        gid.alias("gid"),
        F.min("u_date").alias("first_ud"),
        F.max("u_date").alias("last_ud"),
        M.sum_quantity().alias("quantity"),
        M.sum_cost().alias("cost"),
        F.count(F.lit(1)).alias("c_times"),
    )
    # grouping_id bits, first key highest: client, unit, type, price.
    is_item = F.col("gid") == 0
    is_sub = F.col("gid") == 3
    level = F.when(is_item, "item").when(is_sub, "subtotal").otherwise("total")
    def only(cond, c):
        return F.when(cond, F.col(c))
    return grouped.select(
        level.alias("level"),
        "client_id",
        only(~(F.col("gid") == 7), "unit_of_measure").alias("unit_of_measure"),
        only(is_item, "type_id").alias("type_id"),
        only(is_item, "price").alias("price"),
        only(~is_sub, "first_ud").alias("first_ud"),
        only(~is_sub, "last_ud").alias("last_ud"),
        only(F.col("gid") != 7, "quantity").alias("quantity"),
        "cost",
        only(is_item, "c_times").alias("c_times"),
    )


def item_price_default(items: DataFrame) -> DataFrame:
    """Shape item groups for storage: missing price written as 0, flagged ``unpriced``, count dropped."""
    return items.select(
        "client_id", "unit_of_measure", "type_id",
        F.coalesce(F.col("price"), M.zero_price()).alias("price"),
        F.col("price").isNull().alias("unpriced"),
        "first_ud", "last_ud", "quantity", "cost",
    )

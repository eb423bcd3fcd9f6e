"""One billing function for every variant of a monthly run.

A run bills one month of counted usage and returns four tables: totals,
subtotals, items and the missing-price log.  The variants differ only in
arguments: which clients (all, a list, one) and what a missing price does
(the policy).  Everything derives from one item-grain aggregate, so the
three levels always agree with each other and usage is scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import money as M
from meterbill.functions.names import LOCAL
from meterbill.operators import aggregates as A
from meterbill.operators import missing_prices as MP


CLIENT_MONTH = ["vc_year", "vc_month", "client_id"]
SUB_KEYS = CLIENT_MONTH + ["unit_of_measure"]


class Policy(str, Enum):
    """What a missing price does to the client's bill."""

    ZERO_FILL = "zero_fill"  # bill in full, unpriced usage at price 0; log every unpriced group
    SKIP_CLIENT = "skip_client"  # no bill for the client; log its first unpriced group
    KEEP_PARTIAL = "keep_partial"  # full total, items and subtotals up to the first unpriced group


@dataclass
class BillRun:
    """The four outputs of a run, keyed by natural keys (ids are given when stored).

    Every frame carries the billed period as vc_year, vc_month (the log as
    u_year, u_month), so one run may bill several months at once.  items:
    client_id, unit_of_measure, type_id, price (NULL when missing), first_ud,
    last_ud, quantity, cost, c_times; subtotals: client_id, unit_of_measure,
    quantity, cost; totals: client_id, first_ud, last_ud, cost; log: the
    missing-price log columns.
    """

    items: DataFrame
    subtotals: DataFrame
    totals: DataFrame
    log: DataFrame

    def levels(self, provenance: bool = False) -> DataFrame:
        """All four outputs as one DataFrame told apart by ``level``."""
        null = F.lit(None)
        items = self.items.select(
            F.lit("item").alias("level"), "client_id", "unit_of_measure",
            F.col("type_id").alias("usage_type_id"),
            F.coalesce(F.col("price"), M.zero_price()).alias("price"),
            F.col("price").isNull().alias("unpriced"),
            F.col("first_ud").alias("first_usage_date"), F.col("last_ud").alias("last_usage_date"),
            "quantity", "cost", null.cast(S.COUNT).alias("c_times"),
        )
        subs = self.subtotals.select(
            F.lit("subtotal").alias("level"), "client_id", "unit_of_measure",
            null.cast(S.CODE).alias("usage_type_id"), null.cast(S.AMOUNT).alias("price"),
            null.cast("boolean").alias("unpriced"), null.cast(S.STAMP).alias("first_usage_date"),
            null.cast(S.STAMP).alias("last_usage_date"), "quantity", "cost", null.cast(S.COUNT).alias("c_times"),
        )
        tots = self.totals.select(
            F.lit("total").alias("level"), "client_id", null.cast(S.CODE).alias("unit_of_measure"),
            null.cast(S.CODE).alias("usage_type_id"), null.cast(S.AMOUNT).alias("price"),
            null.cast("boolean").alias("unpriced"), F.col("first_ud").alias("first_usage_date"),
            F.col("last_ud").alias("last_usage_date"), null.cast(S.SUMMED_QUANTITY).alias("quantity"),
            "cost", null.cast(S.COUNT).alias("c_times"),
        )
        log = self.log.select(
            F.lit("log").alias("level"), "client_id", "unit_of_measure",
            F.col("type_id").alias("usage_type_id"), null.cast(S.AMOUNT).alias("price"),
            null.cast("boolean").alias("unpriced"), F.col("first_ud").alias("first_usage_date"),
            F.col("last_ud").alias("last_usage_date"), "quantity", null.cast(S.COST).alias("cost"), "c_times",
            "um_schema", "db_link",
        )
        if provenance:
            none = null.cast(S.TEXT)
            items, subs, tots = (
                df.withColumns({"um_schema": none, "db_link": none}) for df in (items, subs, tots)
            )
        else:
            log = log.drop("um_schema", "db_link")
        return tots.unionByName(subs).unionByName(items).unionByName(log)


def _keep_partial(groups: DataFrame, first: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items before and subtotals through each client's first unpriced group.

    Groups sort by unit, type, then price with NULL last, so within the
    failing unit and type every priced group comes before the unpriced one.
    """
    fail = first.select(*CLIENT_MONTH, F.col("unit_of_measure").alias("f_unit"), F.col("type_id").alias("f_type"))
    unit, typ = F.col("unit_of_measure"), F.col("type_id")
    f_unit, f_type = F.col("f_unit"), F.col("f_type")
    before = (
        f_unit.isNull()
        | (unit < f_unit)
        | ((unit == f_unit) & (typ < f_type))
        | ((unit == f_unit) & (typ == f_type) & F.col("price").isNotNull())
    )
    items = groups.join(fail, CLIENT_MONTH, "left").where(before).drop("f_unit", "f_type")
    subs = (
        A.subtotals_from_items(groups, SUB_KEYS)
        .join(fail, CLIENT_MONTH, "left")
        .where(f_unit.isNull() | (unit <= f_unit))
        .drop("f_unit", "f_type")
    )
    return items, subs


def bill_groups(
    groups: DataFrame,
    policy: Policy = Policy.SKIP_CLIENT,
    source: str = "USAGES",
    link: str = LOCAL,
) -> BillRun:
    """Bill item groups of one or more months (see ``item_groups_by_month``) under ``policy``."""
    policy = Policy(policy)
    if policy is Policy.ZERO_FILL:
        items = groups
        subs = A.subtotals_from_items(groups, SUB_KEYS)
        tots = A.totals_from_items(groups, CLIENT_MONTH)
        logged = MP.unpriced_groups(groups)
    else:
        first = MP.first_unpriced_per_client(groups, CLIENT_MONTH)
        logged = first
        if policy is Policy.SKIP_CLIENT:
            items = groups.join(first.select(*CLIENT_MONTH), CLIENT_MONTH, "left_anti")
            subs = A.subtotals_from_items(items, SUB_KEYS)
            tots = A.totals_from_items(items, CLIENT_MONTH)
        else:
            items, subs = _keep_partial(groups, first)
            tots = A.totals_from_items(groups, CLIENT_MONTH)
    log = MP.missing_price_log(logged, source, link)
    return BillRun(items, subs, tots, log)


def item_groups_by_month(counted: DataFrame) -> DataFrame:
    """Item groups keyed by usage month as well: vc_year, vc_month + the item grain."""
    return A.item_groups(A.with_usage_period(counted), A.PERIOD_KEYS + A.ITEM_KEYS)


def bill_usage(
    counted: DataFrame,
    policy: Policy = Policy.SKIP_CLIENT,
    *,
    clients: DataFrame | None = None,
    source: str = "USAGES",
    link: str = LOCAL,
    materialize: bool = False,
) -> BillRun:
    """Bill counted usage (see ``current.counted_usage_month``), every month it holds.

    ``clients`` (a DataFrame with ``client_id``) limits the run to those
    clients through a semi join, so listed ids count once and no loop runs on
    the driver.  With ``materialize`` the item groups are checkpointed to the
    shared checkpoint folder, so storing the four outputs reads usage once and
    survives lost executors.
    """
    usage = counted
    if clients is not None:
        usage = usage.join(clients.select("client_id"), "client_id", "left_semi")
    groups = item_groups_by_month(usage)
    if materialize:
        groups = groups.checkpoint(eager=True)
    return bill_groups(groups, policy, source, link)

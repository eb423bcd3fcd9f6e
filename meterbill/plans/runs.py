"""Billing runs against a bill store: ids, links, checks, scoped replacement.

``run_month`` is the production entry point: bill one month (all clients or a
list) under a policy and replace exactly that scope in the store.  Reruns
replace their own scope instead of adding to it; new ids continue above the
stored maximum of each table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import money as M
from meterbill.functions import periods as P
from meterbill.functions.names import LOCAL
from meterbill.operators import checks as C
from meterbill.operators import current as CU
from meterbill.operators.keys import assign_ids
from meterbill.plans.billing import CLIENT_MONTH, SUB_KEYS, BillRun, Policy, bill_usage
from meterbill.plans.store import BILLS, WITH_LINES, BillStore, CheckFailed

#: Note of a run that billed whole months.
BILLED = "billed"

ITEM_NATURAL = SUB_KEYS + ["type_id", "price"]


def stored_contents(run: BillRun, next_ids: dict[str, int]) -> dict[str, DataFrame]:
    """The run's rows in stored form: new ids, parent links, period columns, price 0 for missing."""
    totals = assign_ids(run.totals, CLIENT_MONTH, next_ids["bill_total"])
    subs = assign_ids(run.subtotals, SUB_KEYS, next_ids["bill_subtotal"])
    items = assign_ids(run.items, ITEM_NATURAL, next_ids["bill_item"])
    total_ids = totals.select(*CLIENT_MONTH, F.col("id").alias("bill_total_id"))
    sub_ids = subs.select(*SUB_KEYS, F.col("id").alias("bill_subtotal_id"))
    period = [F.col("vc_year").alias("bt_year"), F.col("vc_month").alias("bt_month")]
    return {
        "bill_total": totals.select(
            "id", "client_id", F.col("vc_month").alias("bt_month"), F.col("vc_year").alias("bt_year"),
            F.col("first_ud").alias("first_usage_date"), F.col("last_ud").alias("last_usage_date"), "cost",
        ),
        "bill_subtotal": subs.join(total_ids, CLIENT_MONTH).select(
            "id", "bill_total_id", "unit_of_measure", "quantity", "cost", *period
        ),
        "bill_item": items.join(sub_ids, SUB_KEYS).select(
            "id", "bill_subtotal_id", F.col("type_id").alias("usage_type_id"),
            F.col("first_ud").alias("first_usage_date"), F.col("last_ud").alias("last_usage_date"),
            "quantity", "unit_of_measure", F.coalesce("price", F.lit(0).cast(S.AMOUNT)).alias("price"), "cost",
            *period,
        ),
        "log_missing_prices": run.log,
    }


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every check over a run's tables as one DataFrame: duplicate ids, NULLs, unlinked rows."""
    from meterbill import schema as S

    parts = []
    for t in ("bill_total", "bill_subtotal", "bill_item"):
        dup = tables[t].groupBy("id").count().where(F.col("count") > 1)
        parts.append(dup.select(F.lit(t).alias("table_name"), F.lit("duplicate id").alias("problem")))
    for t, df in tables.items():
        any_null = F.lit(False)
        for c in S.REQUIRED[t]:
            any_null = any_null | F.col(c).isNull()
        parts.append(df.where(any_null).select(F.lit(t).alias("table_name"), F.lit("NULL in a required column").alias("problem")))
    orphans = C.check_foreign_keys(tables["bill_total"], tables["bill_subtotal"], tables["bill_item"])
    parts.append(orphans.select("table_name", F.lit("no parent").alias("problem")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verify(tables: dict[str, DataFrame]) -> None:
    """Raise CheckFailed when a run's tables break a key, required-column or link rule."""
    found = violations(tables).distinct().limit(20).collect()
    if found:
        raise CheckFailed("; ".join(f"{r.table_name}: {r.problem}" for r in found))


def _period_filter(cols: tuple[str, str], periods: list[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for y, m in periods:
        cond = cond | ((F.col(cols[0]) == F.lit(y)) & (F.col(cols[1]) == F.lit(m)))
    return cond


def merge_client_scope(
    store: BillStore, new: dict[str, DataFrame], scope: DataFrame, periods: list[tuple[int, int]]
) -> dict[str, DataFrame]:
    """New contents of ``periods``: stored rows outside ``scope`` kept, scoped rows replaced.

    ``scope`` holds (vc_year, vc_month, client_id).  A scoped total takes its
    subtotals with it, and those their items.
    """
    bill_scope = scope.select(
        F.col("vc_year").alias("bt_year"), F.col("vc_month").alias("bt_month"), "client_id"
    )
    log_scope = scope.select(F.col("vc_year").alias("u_year"), F.col("vc_month").alias("u_month"), "client_id")
    stored = store.read_all()
    old = {t: stored[t].where(_period_filter(("bt_year", "bt_month"), periods)) for t in BILLS}
    old_log = stored["log_missing_prices"].where(_period_filter(("u_year", "u_month"), periods))
    gone_totals = old["bill_total"].join(bill_scope, ["bt_year", "bt_month", "client_id"], "left_semi")
    gone_subs = old["bill_subtotal"].join(
        gone_totals.select(F.col("id").alias("bill_total_id")), "bill_total_id", "left_semi"
    )
    kept = {
        "bill_total": old["bill_total"].join(bill_scope, ["bt_year", "bt_month", "client_id"], "left_anti"),
        "bill_subtotal": old["bill_subtotal"].join(
            gone_totals.select(F.col("id").alias("bill_total_id")), "bill_total_id", "left_anti"
        ),
        "bill_item": old["bill_item"].join(
            gone_subs.select(F.col("id").alias("bill_subtotal_id")), "bill_subtotal_id", "left_anti"
        ),
        "log_missing_prices": old_log.join(log_scope, ["u_year", "u_month", "client_id"], "left_anti"),
    }
    return {t: kept[t].unionByName(new[t].select(*kept[t].columns)) for t in kept}


def publish_run(
    store: BillStore,
    run: BillRun,
    periods: list[tuple[int, int]],
    scope: DataFrame | None = None,
    note: str = BILLED,
) -> str:
    """Give the run ids, check it, and replace its scope in the store at once.

    Without ``scope`` whole periods are replaced; with it, only the scoped
    client-months of those periods. Only the run's own rows are checked, as
    stored rows of others may come from elsewhere.
    """
    contents = stored_contents(run, store.next_ids())
    if scope is None:
        return store.publish(contents, periods, check=verify, note=note)
    verify(contents)
    return store.publish(merge_client_scope(store, contents, scope, periods), periods, note=note)


def run_month(
    spark: SparkSession,
    raw_usage: DataFrame,
    store_root: str,
    year: int,
    month: int,
    policy: Policy = Policy.SKIP_CLIENT,
    *,
    clients: DataFrame | None = None,
    source: str = "USAGES",
    link: str = LOCAL,
) -> BillRun:
    """Bill (year, month) from raw usage and replace that scope in the store at ``store_root``.

    Raw usage may hold several versions of an id, in any month, so every
    version of the month's ids is read to choose the current one.
    """
    counted = CU.counted_usage_month(raw_usage, year, month, clients)
    return _bill_counted_month(spark, counted, store_root, year, month, policy, clients, source, link)


def run_month_current(
    spark: SparkSession,
    current: DataFrame,
    store_root: str,
    year: int,
    month: int,
    policy: Policy = Policy.SKIP_CLIENT,
    *,
    clients: DataFrame | None = None,
    source: str = "USAGES",
    link: str = LOCAL,
) -> BillRun:
    """Bill (year, month) from the current-usage table (one row per id, partitioned by usage month).

    The table already holds only current versions, so the run reads the
    month's partition alone: its cost follows the month's usage, not the
    whole history.  Gives the same bills as ``run_month`` on the raw loads
    the table was built from.
    """
    in_partition = (F.col("vc_year") == F.lit(year)) & (F.col("vc_month") == F.lit(month))
    counted = CU.billable(current.where(in_partition)).drop("vc_year", "vc_month")
    return _bill_counted_month(spark, counted, store_root, year, month, policy, clients, source, link)


def _bill_counted_month(
    spark: SparkSession, counted: DataFrame, store_root: str, year: int, month: int, policy: Policy,
    clients: DataFrame | None, source: str, link: str,
) -> BillRun:
    run = bill_usage(counted, policy, clients=clients, source=source, link=link, materialize=True)
    store = BillStore(spark, store_root)
    scope = None
    if clients is not None:
        scope = clients.select(F.col("client_id").cast(S.ID)).distinct().withColumns(
            {"vc_year": F.lit(year).cast(S.PERIOD), "vc_month": F.lit(month).cast(S.PERIOD)}
        )
    publish_run(store, run, [(year, month)], scope)
    return run


def run_month_with_lines(spark: SparkSession, raw_usage: DataFrame, store_root: str, year: int, month: int) -> BillStore:
    """Bill (year, month), holding back clients with a missing price, and keep the usage records behind every item.

    Bills and lines are replaced together. The store has to be one with lines.
    """
    store = BillStore(spark, store_root, WITH_LINES)
    counted = CU.counted_usage_month(raw_usage, year, month).checkpoint(eager=True)
    run = bill_usage(counted, Policy.SKIP_CLIENT, materialize=True)
    start = store.next_ids()
    contents = stored_contents(run, start)
    # Ids depend on an item's key alone, so these are the stored ones.
    items = assign_ids(run.items, ITEM_NATURAL, start["bill_item"], "bill_item_id").select(*ITEM_NATURAL, "bill_item_id")
    lines = P.with_period_columns(counted).withColumn("cost", M.line_cost()).join(items, ITEM_NATURAL)
    contents["bill_line"] = lines.withColumnsRenamed({"vc_year": "bt_year", "vc_month": "bt_month"})
    store.publish(contents, [(year, month)], check=verify, note=BILLED)
    return store


def import_stored(
    store: BillStore, totals: DataFrame, subtotals: DataFrame, items: DataFrame, log: DataFrame
) -> None:
    """Load existing bill tables into an empty store, each row in its parent total's period.

    Orphans have no period and lie in a partition of their own, which period
    replacements never touch.
    """
    periods = totals.select(F.col("id").alias("bill_total_id"), "bt_year", "bt_month")
    subs = subtotals.join(periods, "bill_total_id", "left")
    sub_periods = subs.select(F.col("id").alias("bill_subtotal_id"), "bt_year", "bt_month")
    its = items.join(sub_periods, "bill_subtotal_id", "left")
    months = totals.select("bt_year", "bt_month").union(log.select("u_year", "u_month")).distinct().collect()
    contents = {"bill_total": totals, "bill_subtotal": subs, "bill_item": its, "log_missing_prices": log}
    store.publish(contents, [tuple(r) for r in months] + [(None, None)], note="imported")

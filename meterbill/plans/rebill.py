"""Reruns and backfills against a bill store.

A rerun replaces exactly its scope (a month, or some client-months) in all
four tables; ids continue above the stored maximum of each table.  A backfill
bills month after month in calendar order and, after a stop, resumes at the
first month that was not published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import periods as P
from meterbill.operators import aggregates as A
from meterbill.operators import current as CU
from meterbill.plans.billing import Policy, bill_groups, bill_usage, item_groups_by_month
from meterbill.plans.runs import BILLED, publish_run
from meterbill.plans.store import BillStore
from meterbill.session import written


def rebill_month(spark: SparkSession, store: BillStore, raw: DataFrame, year: int, month: int,
                 policy: Policy = Policy.SKIP_CLIENT) -> str:
    """Replace (year, month) in every table with a fresh run; other months keep their rows and ids."""
    counted = CU.counted_usage_month(raw, year, month)
    run = bill_usage(counted, policy, materialize=True)
    return publish_run(store, run, [(year, month)])


def rebill_clients(spark: SparkSession, store: BillStore, raw: DataFrame, year: int, month: int,
                   clients: list[int], policy: Policy = Policy.SKIP_CLIENT) -> str:
    """Replace only the listed clients' rows of (year, month) in every table."""
    client_df = spark.createDataFrame([(int(c),) for c in clients], "client_id long").distinct()
    counted = CU.counted_usage_month(raw, year, month, client_df)
    run = bill_usage(counted, policy, clients=client_df, materialize=True)
    scope = client_df.withColumns({"vc_year": F.lit(year).cast(S.PERIOD), "vc_month": F.lit(month).cast(S.PERIOD)})
    return publish_run(store, run, [(year, month)], scope)


def late_scope(raw: DataFrame, watermark: str) -> DataFrame:
    """Client-months changed by rows loaded after ``watermark``.

    Those holding a late row with a usage time, and those the late ids were
    billed in at the watermark: a correction that moves a usage id to another
    month or client changes the client-month it leaves as well.
    """
    cut = F.expr(f"TIMESTAMP_NTZ '{watermark}'")
    late = raw.where((F.col("loaded_at") > cut) & F.col("u_date").isNotNull())
    late_ids = raw.where(F.col("loaded_at") > cut).select("id").distinct()
    earlier = raw.where(F.col("loaded_at") <= cut).join(late_ids, "id", "left_semi")
    billed_before = CU.billable(CU.dedup_latest(earlier))
    cols = ["vc_year", "vc_month", "client_id"]
    arrived = P.with_period_columns(late).select(*cols)
    left = P.with_period_columns(billed_before).select(*cols)
    return arrived.unionByName(left).distinct()


def rebill_late(spark: SparkSession, store: BillStore, raw: DataFrame, watermark: str,
                policy: Policy = Policy.SKIP_CLIENT) -> str | None:
    """Rebill every client-month changed by loads after ``watermark``, in one run.

    The affected client-months are materialised once; their usage is billed
    together, every month at once, and only they are replaced in the store.
    A run is noted with the last load it covers, so that repeating a finished
    one changes nothing.
    """
    note = f"late usage after {watermark} up to {raw.agg(F.max('loaded_at')).first()[0]}"
    if not store.runs().where(F.col("note") == note).isEmpty():
        return None
    scope = late_scope(raw, watermark).checkpoint(eager=True)
    periods = [(r.vc_year, r.vc_month) for r in scope.select("vc_year", "vc_month").distinct().collect()]
    if not periods:
        return None
    cols = ["vc_year", "vc_month", "client_id"]
    # Only ids with a version in an affected client-month can be counted there;
    # the semi joins let Spark filter the scan instead of reducing all usage.
    scoped_ids = P.with_period_columns(raw).join(scope, cols, "left_semi").select("id").distinct()
    versions = raw.join(scoped_ids, "id", "left_semi")
    counted = P.with_period_columns(CU.counted_usage(versions)).join(scope, cols, "left_semi")
    run = bill_usage(counted, policy, materialize=True)
    return publish_run(store, run, periods, scope, note)


def backfill(spark: SparkSession, store: BillStore, raw: DataFrame, policy: Policy = Policy.SKIP_CLIENT) -> list[str]:
    """Bill every month that holds counted usage, in calendar order, each published before the next.

    A restart resumes at the first month without a published bill. Months after it
    are billed again, so that every id of a month stays below every id of a later
    month, also when usage of an early month arrives last. Usage is reduced to item
    groups once, for all months, and stored by month, so that a month's bills read
    only its own.  Returns the runs.
    """
    groups = written(item_groups_by_month(CU.counted_usage(raw)), "item-groups", A.PERIOD_KEYS)
    months = sorted((r.vc_year, r.vc_month) for r in groups.select("vc_year", "vc_month").distinct().collect())
    done = {(r.year, r.month) for r in store.runs().where(F.col("note") == BILLED).select("year", "month").distinct().collect()}
    first = next((i for i, month in enumerate(months) if month not in done), len(months))
    runs = []
    for year, month in months[first:]:
        of_month = groups.where((F.col("vc_year") == year) & (F.col("vc_month") == month))
        runs.append(publish_run(store, bill_groups(of_month, policy), [(year, month)]))
    return runs

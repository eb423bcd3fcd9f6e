"""Billing run jobs: every policy and client scope, named sources, reruns, backfills, publishing.

Each job bills into a new bill store under the shared checkpoint folder and
returns the run as one DataFrame with a ``level`` column (total, subtotal,
item, log) or, for reruns, the stored totals afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.jobs import params as X
from meterbill.jobs.sql import COUNTED_USAGE_CTE, IN_SAMPLE_MONTH, LINE_COST
from meterbill.jobs.usage import usages
from meterbill.plans import rebill
from meterbill.plans.billing import Policy
from meterbill.plans.current_store import CurrentUsage, incremental_load
from meterbill.plans.runs import import_stored, run_month, run_month_current, run_month_with_lines
from meterbill.plans.store import BillStore
from meterbill.session import new_work_dir
from meterbill.sources import jdbc
from meterbill.sources.named import read_usage_source, resolve_source
from meterbill.sources.tables import read_named, table_path

# An example client list: the largest client, two others, a repeat and an id without usage.
SAMPLE_CLIENTS = [X.CLIENT, 10000001, 10000002, 10000002, 1]


def _run(spark: SparkSession, tables: str, policy: Policy, purpose: str, clients: list[int] | None = None,
         year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    store_root = new_work_dir(spark, purpose)
    client_df = None if clients is None else spark.createDataFrame([(c,) for c in clients], "client_id long")
    run = run_month(spark, usages(spark, tables), store_root, year, month, policy, clients=client_df)
    return run.levels()


def bill_month_skip_client(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    """All clients of the month; a client with a missing price is held back and logged once."""
    return _run(spark, tables, Policy.SKIP_CLIENT, "bill_month_skip_client", year=year, month=month)


def bill_month_zero_fill(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    """All clients in full, unpriced usage at price 0; every unpriced group logged."""
    return _run(spark, tables, Policy.ZERO_FILL, "bill_month_zero_fill", year=year, month=month)


def bill_month_keep_partial(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    """Full totals; items and subtotals stop at each client's first missing price."""
    return _run(spark, tables, Policy.KEEP_PARTIAL, "bill_month_keep_partial", year=year, month=month)


def bill_client_list(spark: SparkSession, tables: str, clients: list[int] | None = None) -> DataFrame:
    """The month billed in full for listed clients only (repeats count once)."""
    return _run(spark, tables, Policy.ZERO_FILL, "bill_client_list", clients=clients or SAMPLE_CLIENTS)


def bill_one_client(spark: SparkSession, tables: str, client_id: int = X.CLIENT) -> DataFrame:
    """One client's month in full; no rows without counted usage."""
    return _run(spark, tables, Policy.ZERO_FILL, "bill_one_client", clients=[client_id])


def bill_one_client_atomic(
    spark: SparkSession, tables: str, client_id: int = X.CLIENT, all_or_nothing: bool = True
) -> DataFrame:
    """One client's month, all or nothing: skipped (flag true) or kept partial on a missing price.

    The client's rows of all four tables become visible at once.
    """
    policy = Policy.SKIP_CLIENT if all_or_nothing else Policy.KEEP_PARTIAL
    return _run(spark, tables, policy, "bill_one_client_atomic", clients=[client_id])


def bill_month_named_source(
    spark: SparkSession, tables: str, name: str = " usages. ", alias: str | None = None,
    year: int = X.YEAR, month: int = X.MONTH,
) -> DataFrame:
    """Bill from a source named at run time; the name and alias are checked before any read."""
    source, link = resolve_source(name, alias)
    raw = read_usage_source(spark, source, link, locations={"USAGES": table_path(tables, "usages")})
    store_root = new_work_dir(spark, "bill_month_named_source")
    run = run_month(spark, raw, store_root, year, month, Policy.ZERO_FILL, source=source, link=link)
    return run.levels(provenance=True)


def bill_month_from_current_store(
    spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH
) -> DataFrame:
    """Bill a month under skip_client from the current-usage table, reading only that month's partition.

    The table is built here from the usage loads, as the incremental load
    keeps it in production; billing then no longer searches the whole usage
    history for later versions of the month's ids.
    """
    current_root = new_work_dir(spark, "current_usage")
    incremental_load(spark, current_root, usages(spark, tables))
    store_root = new_work_dir(spark, "bill_month_from_current_store")
    current = CurrentUsage(spark, current_root).read()
    return run_month_current(spark, current, store_root, year, month, Policy.SKIP_CLIENT).levels()


def bill_month_remote(
    spark: SparkSession, conn: jdbc.Connection, table: str, link: str, store_root: str,
    year: int, month: int, *, client_low: int, client_high: int, parts: int = 8,
) -> DataFrame:
    """Bill one month in full from usage held in another database; only the month's rows are transferred.

    The database runs the period filter; the transfer is split into
    ``parts`` client-id ranges between ``client_low`` and ``client_high``.
    Current versions are chosen among the transferred rows, so a correction
    that moved a usage id out of the month is seen only if the database
    returns it.  Log rows carry the table name and ``link``.
    """
    source, alias = resolve_source(table, link)
    raw = jdbc.scan_month(
        spark, conn, source, year, month, client_low=client_low, client_high=client_high, parts=parts
    )
    run = run_month(spark, raw, store_root, year, month, Policy.ZERO_FILL, source=source, link=alias)
    return run.levels(provenance=True)


def _levels_sql(policy: str, client_filter: str = "", provenance: bool = False) -> str:
    """Reference SQL of a month's bill levels under ``policy`` for the sample month."""
    prov = ", CAST(NULL AS VARCHAR) AS um_schema, CAST(NULL AS VARCHAR) AS db_link" if provenance else ""
    prov_log = f", '{X.SOURCE}', '{X.LINK}'" if provenance else ""
    prov_null = ", NULL, NULL" if provenance else ""
    head = f"""
WITH {COUNTED_USAGE_CTE},
m AS (SELECT * FROM counted WHERE {IN_SAMPLE_MONTH} {client_filter}),
g AS (
  SELECT client_id, unit_of_measure, type_id, price, min(u_date) AS f, max(u_date) AS l,
         CAST(sum(quantity) AS DECIMAL(28,6)) AS q, CAST(sum({LINE_COST}) AS DECIMAL(38,12)) AS c, count(*) AS n
  FROM m GROUP BY ALL
),
bad AS (
  SELECT client_id, unit_of_measure AS fu, type_id AS ft,
         row_number() OVER (PARTITION BY client_id ORDER BY unit_of_measure, type_id) AS rn
  FROM g WHERE price IS NULL
),
first_bad AS (SELECT client_id, fu, ft FROM bad WHERE rn = 1),
"""
    if policy == "zero_fill":
        body = """
items AS (SELECT * FROM g),
subs AS (SELECT client_id, unit_of_measure, CAST(sum(q) AS DECIMAL(28,6)) AS q, CAST(sum(c) AS DECIMAL(38,12)) AS c
         FROM g GROUP BY ALL),
tot_src AS (SELECT * FROM g),
logged AS (SELECT * FROM g WHERE price IS NULL)
"""
    elif policy == "skip_client":
        body = """
items AS (SELECT * FROM g WHERE client_id NOT IN (SELECT client_id FROM first_bad)),
subs AS (SELECT client_id, unit_of_measure, CAST(sum(q) AS DECIMAL(28,6)) AS q, CAST(sum(c) AS DECIMAL(38,12)) AS c
         FROM items GROUP BY ALL),
tot_src AS (SELECT * FROM items),
logged AS (SELECT g.* FROM g JOIN first_bad b
           ON g.client_id = b.client_id AND g.unit_of_measure = b.fu AND g.type_id = b.ft AND g.price IS NULL)
"""
    else:
        body = """
items AS (SELECT g.* FROM g LEFT JOIN first_bad b ON g.client_id = b.client_id
          WHERE b.fu IS NULL OR g.unit_of_measure < b.fu OR (g.unit_of_measure = b.fu AND g.type_id < b.ft)
             OR (g.unit_of_measure = b.fu AND g.type_id = b.ft AND g.price IS NOT NULL)),
all_subs AS (SELECT client_id, unit_of_measure, CAST(sum(q) AS DECIMAL(28,6)) AS q,
                    CAST(sum(c) AS DECIMAL(38,12)) AS c FROM g GROUP BY ALL),
subs AS (SELECT s.* FROM all_subs s LEFT JOIN first_bad b ON s.client_id = b.client_id
         WHERE b.fu IS NULL OR s.unit_of_measure <= b.fu),
tot_src AS (SELECT * FROM g),
logged AS (SELECT g.* FROM g JOIN first_bad b
           ON g.client_id = b.client_id AND g.unit_of_measure = b.fu AND g.type_id = b.ft AND g.price IS NULL)
"""
    tail = f"""
SELECT 'total' AS level, client_id, CAST(NULL AS BIGINT) AS unit_of_measure, CAST(NULL AS BIGINT) AS usage_type_id,
       CAST(NULL AS DECIMAL(18,6)) AS price, CAST(NULL AS BOOLEAN) AS unpriced, min(f) AS first_usage_date,
       max(l) AS last_usage_date, CAST(NULL AS DECIMAL(28,6)) AS quantity, CAST(sum(c) AS DECIMAL(38,12)) AS cost,
       CAST(NULL AS BIGINT) AS c_times{prov}
FROM tot_src GROUP BY client_id
UNION ALL SELECT 'subtotal', client_id, unit_of_measure, NULL, NULL, NULL, NULL, NULL, q, c, NULL{prov_null} FROM subs
UNION ALL SELECT 'item', client_id, unit_of_measure, type_id, CAST(coalesce(price, 0) AS DECIMAL(18,6)),
                 price IS NULL, f, l, q, c, NULL{prov_null} FROM items
UNION ALL SELECT 'log', client_id, unit_of_measure, type_id, NULL, NULL, f, l, q, NULL, n{prov_log} FROM logged
"""
    return head + body.strip() + "\n" + tail


BILL_MONTH_ZERO_FILL_SQL = _levels_sql("zero_fill")
BILL_MONTH_SKIP_CLIENT_SQL = _levels_sql("skip_client")
# Billing from the current-usage table gives exactly the bills of the raw loads.
BILL_MONTH_FROM_CURRENT_STORE_SQL = BILL_MONTH_SKIP_CLIENT_SQL
BILL_MONTH_KEEP_PARTIAL_SQL = _levels_sql("keep_partial")
BILL_CLIENT_LIST_SQL = _levels_sql("zero_fill", f"AND client_id IN ({', '.join(map(str, SAMPLE_CLIENTS))})")
BILL_ONE_CLIENT_SQL = _levels_sql("zero_fill", f"AND client_id = {X.CLIENT}")
BILL_ONE_CLIENT_ATOMIC_SQL = _levels_sql("skip_client", f"AND client_id = {X.CLIENT}")
BILL_MONTH_NAMED_SOURCE_SQL = _levels_sql("zero_fill", provenance=True)


def _store_with_stored_bills(spark: SparkSession, tables: str, purpose: str) -> BillStore:
    store = BillStore(spark, new_work_dir(spark, purpose))
    import_stored(
        store,
        read_named(spark, tables, "bill_total"),
        read_named(spark, tables, "bill_subtotal"),
        read_named(spark, tables, "bill_item"),
        read_named(spark, tables, "log_missing_prices"),
    )
    return store


# Stored bills cover September 2022 to February 2023; reruns replace a month inside them.
REBILL_YEAR, REBILL_MONTH = 2023, 1


def rebill_month_replace(spark: SparkSession, tables: str, year: int = REBILL_YEAR, month: int = REBILL_MONTH) -> DataFrame:
    """Rerun one stored month under skip_client and return bill_total afterwards."""
    store = _store_with_stored_bills(spark, tables, "rebill_month_replace")
    rebill.rebill_month(spark, store, usages(spark, tables), year, month)
    return store.read("bill_total").select(*S.BILL_TOTAL.fieldNames())


def rebill_one_client_replace(
    spark: SparkSession, tables: str, year: int = REBILL_YEAR, month: int = REBILL_MONTH, client_id: int = X.CLIENT
) -> DataFrame:
    """Rerun one client's stored month and return bill_total afterwards."""
    store = _store_with_stored_bills(spark, tables, "rebill_one_client_replace")
    rebill.rebill_clients(spark, store, usages(spark, tables), year, month, [client_id])
    return store.read("bill_total").select(*S.BILL_TOTAL.fieldNames())


def rebill_late_clients(spark: SparkSession, tables: str, watermark: str = X.WATERMARK) -> DataFrame:
    """Rebill every client-month touched by rows loaded after ``watermark``; return bill_total afterwards."""
    store = _store_with_stored_bills(spark, tables, "rebill_late_clients")
    rebill.rebill_late(spark, store, usages(spark, tables), watermark)
    return store.read("bill_total").select(*S.BILL_TOTAL.fieldNames())


def bill_backfill_months(spark: SparkSession, tables: str) -> DataFrame:
    """Bill every usage month in calendar order under skip_client, resuming where a stop left off."""
    store = BillStore(spark, new_work_dir(spark, "bill_backfill_months"))
    rebill.backfill(spark, store, usages(spark, tables))
    return store.read("bill_total").select(
        "bt_year", "bt_month", "client_id", F.col("id").alias("bill_id"), "first_usage_date", "last_usage_date", "cost"
    )


def bill_publish_run(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    """Bill a month into a new store, check it, publish it; report each table's rows and the run state."""
    store_root = new_work_dir(spark, "bill_publish_run")
    run_month(spark, usages(spark, tables), store_root, year, month, Policy.SKIP_CLIENT)
    store = BillStore(spark, store_root)
    counts = None
    for t, rows in store.read_all().items():
        c = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    run = store.runs().first()
    return counts.withColumns({"run_id": F.lit(run and run.run).cast("string"), "published": F.lit(run is not None)})


def billed_usage_lines(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    """Bill a month under skip_client and return the usage records behind every stored bill item."""
    store = run_month_with_lines(spark, usages(spark, tables), new_work_dir(spark, "billed_usage_lines"), year, month)
    return store.read("bill_line").withColumn("quantity", F.col("quantity").cast(S.AMOUNT)).drop(*S.BILL_PERIOD)

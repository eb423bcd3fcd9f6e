"""Jobs over stored bills and logs: partitioned writes, links, integrity checks, repairs, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.jobs import params as X
from meterbill.jobs.sql import COUNTED_USAGE_CTE, LINE_COST
from meterbill.jobs.usage import usages
from meterbill.operators import checks as C
from meterbill.operators import current as CU
from meterbill.operators import keys as K
from meterbill.operators import reports as R
from meterbill.operators import stored_bills as SB
from meterbill.operators import scope as SC
from meterbill.plans import sinks
from meterbill.plans.billing import Policy, bill_usage
from meterbill.session import new_work_dir
from meterbill.sources.tables import read_named

# Stored bills overlap the usage months only at their end; drift is checked there.
DRIFT_YEAR, DRIFT_MONTH = 2023, 1


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_named(spark, tables, name)


def _write_and_read(spark: SparkSession, df: DataFrame, purpose: str, partitions: list[str], order: list[str]) -> DataFrame:
    """Write partitioned to a new folder, rewrite one period from a staged copy, read back."""
    out = new_work_dir(spark, purpose)
    schema = sinks.partitioned_schema(df, partitions)
    sinks.write_partitioned(df, f"{out}/table", partitions)
    first = df.select(*partitions).orderBy(*partitions).first()
    if first is not None:
        df.where((F.col(partitions[0]) == first[0]) & (F.col(partitions[1]) == first[1])).write.parquet(f"{out}/staged")
        sinks.replace_partition(
            spark, spark.read.schema(schema).parquet(f"{out}/staged"), f"{out}/table", schema, partitions, list(first)
        )
    return sinks.read_partitioned(spark, f"{out}/table", schema).select(*order)


def bill_total_write(spark: SparkSession, tables: str) -> DataFrame:
    """Store totals partitioned by bt_year, bt_month and read them back unchanged."""
    totals = _t(spark, tables, "bill_total")
    return _write_and_read(spark, totals, "bill_total_write", S.BILL_PERIOD, S.BILL_TOTAL.fieldNames())


BILL_TOTAL_WRITE_SQL = "SELECT * FROM bill_total"


def subtotals_with_period(totals: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Subtotals that have a parent total, with the parent's period."""
    parents = totals.select(F.col("id").alias("bill_total_id"), "bt_year", "bt_month")
    return subtotals.join(parents, "bill_total_id", "inner")


def items_with_period(totals: DataFrame, subtotals: DataFrame, items: DataFrame) -> DataFrame:
    """Items whose subtotal and total both exist, with the total's period."""
    subs = subtotals_with_period(totals, subtotals).select(F.col("id").alias("bill_subtotal_id"), "bt_year", "bt_month")
    return items.join(subs, "bill_subtotal_id", "inner")


def bill_subtotal_write(spark: SparkSession, tables: str) -> DataFrame:
    subs = subtotals_with_period(_t(spark, tables, "bill_total"), _t(spark, tables, "bill_subtotal"))
    order = S.BILL_SUBTOTAL.fieldNames() + S.BILL_PERIOD
    return _write_and_read(spark, subs.select(*order), "bill_subtotal_write", S.BILL_PERIOD, order)


BILL_SUBTOTAL_WRITE_SQL = """
SELECT s.*, t.bt_year, t.bt_month FROM bill_subtotal s JOIN bill_total t ON s.bill_total_id = t.id
"""


def bill_item_write(spark: SparkSession, tables: str) -> DataFrame:
    items = items_with_period(_t(spark, tables, "bill_total"), _t(spark, tables, "bill_subtotal"), _t(spark, tables, "bill_item"))
    order = S.BILL_ITEM.fieldNames() + S.BILL_PERIOD
    return _write_and_read(spark, items.select(*order), "bill_item_write", S.BILL_PERIOD, order)


BILL_ITEM_WRITE_SQL = """
SELECT i.*, t.bt_year, t.bt_month FROM bill_item i
JOIN bill_subtotal s ON i.bill_subtotal_id = s.id JOIN bill_total t ON s.bill_total_id = t.id
"""


def missing_price_log_write(spark: SparkSession, tables: str) -> DataFrame:
    log = _t(spark, tables, "log_missing_prices")
    return _write_and_read(spark, log, "missing_price_log_write", S.LOG_PERIOD, S.MISSING_PRICE_LOG.fieldNames())


MISSING_PRICE_LOG_WRITE_SQL = "SELECT * FROM log_missing_prices"


def link_subtotal_to_total(spark: SparkSession, tables: str) -> DataFrame:
    return K.link_subtotal_to_total(_t(spark, tables, "bill_subtotal"), _t(spark, tables, "bill_total"))


LINK_SUBTOTAL_TO_TOTAL_SQL = """
SELECT s.id, s.bill_total_id, t.client_id, t.bt_year, t.bt_month, s.unit_of_measure, s.quantity, s.cost
FROM bill_subtotal s JOIN bill_total t ON s.bill_total_id = t.id
"""


def link_item_to_subtotal(spark: SparkSession, tables: str) -> DataFrame:
    return K.link_item_to_subtotal(
        _t(spark, tables, "bill_item"), _t(spark, tables, "bill_subtotal"), _t(spark, tables, "bill_total")
    )


LINK_ITEM_TO_SUBTOTAL_SQL = """
SELECT i.id, i.bill_subtotal_id, s.bill_total_id, s.unit_of_measure, i.usage_type_id, i.price, i.quantity, i.cost,
       t.client_id, t.bt_year, t.bt_month
FROM bill_item i JOIN bill_subtotal s ON i.bill_subtotal_id = s.id LEFT JOIN bill_total t ON s.bill_total_id = t.id
"""


def _all_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {name: _t(spark, tables, name) for name in S.TABLES}


def check_not_null(spark: SparkSession, tables: str) -> DataFrame:
    return C.check_not_null(_all_tables(spark, tables))


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
    for t, cols in S.REQUIRED.items()
    for c in cols
)


def check_primary_keys(spark: SparkSession, tables: str) -> DataFrame:
    return C.check_primary_keys(_all_tables(spark, tables))


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in ks)}) AS key_value, "
    f"count(*) AS occurrences FROM {t} GROUP BY {', '.join(ks)} HAVING count(*) > 1"
    for t, ks in S.PRIMARY_KEYS.items()
)


def check_foreign_keys(spark: SparkSession, tables: str) -> DataFrame:
    return C.check_foreign_keys(
        _t(spark, tables, "bill_total"), _t(spark, tables, "bill_subtotal"), _t(spark, tables, "bill_item")
    )


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'bill_subtotal' AS table_name, id, bill_total_id AS parent_id FROM bill_subtotal
WHERE bill_total_id NOT IN (SELECT id FROM bill_total)
UNION ALL
SELECT 'bill_item', id, bill_subtotal_id FROM bill_item WHERE bill_subtotal_id NOT IN (SELECT id FROM bill_subtotal)
"""


def stored_bill_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return SB.duplicate_bills(_t(spark, tables, "bill_total"))


STORED_BILL_DUPLICATES_SQL = """
SELECT client_id, bt_year, bt_month, count(*) AS bills, min(id) AS min_id, max(id) AS max_id
FROM bill_total GROUP BY ALL HAVING count(*) >= 2
"""


def stored_bill_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Write the repaired three tables to a new folder and return the kept totals."""
    kept, subs, items = SB.dedupe_bills(
        _t(spark, tables, "bill_total"), _t(spark, tables, "bill_subtotal"), _t(spark, tables, "bill_item")
    )
    out = new_work_dir(spark, "stored_bill_dedupe")
    kept.write.partitionBy(*S.BILL_PERIOD).parquet(f"{out}/bill_total")
    subs.write.parquet(f"{out}/bill_subtotal")
    items.write.parquet(f"{out}/bill_item")
    return spark.read.schema(S.BILL_TOTAL).parquet(f"{out}/bill_total").select(*S.BILL_TOTAL.fieldNames())


STORED_BILL_DEDUPE_SQL = """
SELECT * FROM bill_total WHERE id IN (SELECT min(id) FROM bill_total GROUP BY client_id, bt_year, bt_month)
"""


def stored_bill_level_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    return SB.level_mismatches(
        _t(spark, tables, "bill_total"), _t(spark, tables, "bill_subtotal"), _t(spark, tables, "bill_item")
    )


STORED_BILL_LEVEL_MISMATCH_SQL = """
WITH isum AS (SELECT bill_subtotal_id, sum(cost) AS c, sum(quantity) AS q FROM bill_item GROUP BY 1),
sub AS (
  SELECT s.bill_total_id, s.cost,
         (s.cost <> coalesce(i.c, 0) OR s.quantity <> coalesce(i.q, 0)) AS mismatch
  FROM bill_subtotal s LEFT JOIN isum i ON i.bill_subtotal_id = s.id
),
per_total AS (SELECT bill_total_id, sum(cost) AS sc, count(*) FILTER (WHERE mismatch) AS mm FROM sub GROUP BY 1)
SELECT t.id, t.client_id, t.bt_year, t.bt_month, t.cost,
       CAST(coalesce(p.sc, 0) AS DECIMAL(38,12)) AS subtotal_cost, coalesce(p.mm, 0) AS mismatched_subtotals
FROM bill_total t LEFT JOIN per_total p ON p.bill_total_id = t.id
WHERE t.cost <> coalesce(p.sc, 0) OR coalesce(p.mm, 0) > 0
"""


def stored_bill_drift(spark: SparkSession, tables: str, year: int = DRIFT_YEAR, month: int = DRIFT_MONTH) -> DataFrame:
    """Stored month totals against totals recomputed from current usage."""
    stored = _t(spark, tables, "bill_total").where((F.col("bt_year") == year) & (F.col("bt_month") == month))
    counted = CU.counted_usage_month(usages(spark, tables), year, month)
    recomputed = R.monthly_client_costs(counted).select("client_id", "cost")
    return SB.bill_drift(stored, recomputed)


STORED_BILL_DRIFT_SQL = f"""
WITH {COUNTED_USAGE_CTE},
u AS (
  SELECT client_id, CAST(sum({LINE_COST}) AS DECIMAL(38,12)) AS usage_cost FROM counted
  WHERE u_date >= TIMESTAMP '{DRIFT_YEAR}-{DRIFT_MONTH:02d}-01 00:00:00'
    AND u_date < TIMESTAMP '{DRIFT_YEAR}-{DRIFT_MONTH + 1:02d}-01 00:00:00'
  GROUP BY client_id
),
s AS (
  SELECT client_id, cost AS stored_cost FROM bill_total
  WHERE bt_year = {DRIFT_YEAR} AND bt_month = {DRIFT_MONTH}
    AND id IN (SELECT min(id) FROM bill_total GROUP BY client_id, bt_year, bt_month)
)
SELECT coalesce(s.client_id, u.client_id) AS client_id, s.stored_cost, u.usage_cost,
       CAST(u.usage_cost - s.stored_cost AS DECIMAL(38,12)) AS diff
FROM s FULL OUTER JOIN u ON s.client_id = u.client_id
WHERE s.stored_cost IS DISTINCT FROM u.usage_cost
"""


def assign_bill_ids(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    """Ids for the month's new totals (clients billed under skip_client), above the stored ids."""
    counted = CU.counted_usage_month(usages(spark, tables), year, month)
    run = bill_usage(counted, Policy.SKIP_CLIENT, materialize=True)
    start = K.next_id(_t(spark, tables, "bill_total"))
    return K.assign_ids(run.totals.select("vc_year", "vc_month", "client_id"), ["vc_year", "vc_month", "client_id"], start).select(
        "client_id", "id"
    )

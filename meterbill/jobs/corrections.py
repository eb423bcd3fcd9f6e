"""Jobs over usage that changes after billing: versions, adjustments, reviews before a bill, moved bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.jobs import params as X
from meterbill.jobs.sql import COUNTED_USAGE_CTE, LINE_COST
from meterbill.jobs.usage import usages
from meterbill.operators.review import review_month
from meterbill.plans.history_store import Adjustments, UsageHistory
from meterbill.plans.migrate import migrate
from meterbill.plans.store import BILLS
from meterbill.session import new_work_dir
from meterbill.sources.tables import read_named


def usage_version_history(spark: SparkSession, tables: str, watermark: str = X.WATERMARK) -> DataFrame:
    """Store every usage version with the time it was valid: first the loads up to ``watermark``, then the later ones."""
    raw = usages(spark, tables)
    history = UsageHistory(spark, new_work_dir(spark, "usage_version_history"))
    history.add(raw.where(F.col("loaded_at") <= F.expr(f"TIMESTAMP_NTZ '{watermark}'")))
    history.add(raw)
    return history.read()


USAGE_VERSION_HISTORY_SQL = """
WITH deliveries AS (
  SELECT id, loaded_at, count(*) > 1 AS conflict, first(row(client_id, type_id, u_date, quantity, unit_of_measure, price)) AS v,
         first(client_id) AS client_id, first(type_id) AS type_id, first(u_date) AS u_date, first(quantity) AS quantity,
         first(unit_of_measure) AS unit_of_measure, first(price) AS price
  FROM (SELECT DISTINCT * FROM usages) GROUP BY id, loaded_at
),
seen AS (
  SELECT *, lag(conflict) OVER w AS conflict_before, lag(v) OVER w AS v_before FROM deliveries WINDOW w AS (PARTITION BY id ORDER BY loaded_at)
),
changes AS (SELECT * FROM seen WHERE conflict OR conflict_before IS NULL OR conflict_before OR v IS DISTINCT FROM v_before),
ended AS (SELECT *, lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS valid_to FROM changes)
SELECT id, client_id, type_id, u_date, quantity, unit_of_measure, price, loaded_at AS valid_from, valid_to FROM ended WHERE NOT conflict
"""


def bill_adjustments(spark: SparkSession, tables: str, watermark: str = X.WATERMARK, year: int = 2024, month: int = 6) -> DataFrame:
    """Store correction lines for months billed from the loads up to ``watermark``, and return this run's."""
    store = Adjustments(spark, new_work_dir(spark, "bill_adjustments"))
    store.issue(usages(spark, tables), watermark, year, month)
    return store.of_run(watermark, year, month)


def _state_sql(name: str, source: str) -> str:
    """Item groups of the usage counted from ``source``."""
    return f"""
{name}_current AS (
  SELECT DISTINCT u.* FROM {source} u JOIN (SELECT id, max(loaded_at) AS la FROM {source} GROUP BY id) l ON u.id = l.id AND u.loaded_at = l.la
),
{name} AS (
  SELECT year(u_date) AS y, month(u_date) AS m, client_id, unit_of_measure, type_id, price, sum(quantity) AS q, sum({LINE_COST}) AS c
  FROM {name}_current
  WHERE id IN (SELECT id FROM {name}_current GROUP BY id HAVING count(*) = 1)
    AND type_id IS NOT NULL AND unit_of_measure IS NOT NULL AND quantity IS NOT NULL AND u_date < TIMESTAMP '2024-07-01 00:00:00'
  GROUP BY ALL
)"""


BILL_ADJUSTMENTS_SQL = f"""
WITH early AS (SELECT * FROM usages WHERE loaded_at <= TIMESTAMP '{X.WATERMARK}'),{_state_sql("billed", "early")},{_state_sql("now", "usages")},
changed AS (
  SELECT y, m, client_id, unit_of_measure, type_id, price, sum(q) AS q, sum(c) AS c
  FROM (SELECT * FROM now UNION ALL SELECT y, m, client_id, unit_of_measure, type_id, price, -q, -c FROM billed) GROUP BY ALL
)
SELECT CAST(y AS INTEGER) AS vc_year, CAST(m AS INTEGER) AS vc_month, client_id, unit_of_measure, type_id,
       CAST(coalesce(price, 0) AS DECIMAL(18,6)) AS price, price IS NULL AS unpriced, CAST(q AS DECIMAL(28,6)) AS quantity, CAST(c AS DECIMAL(38,12)) AS cost
FROM changed WHERE q <> 0 OR c <> 0
"""


def pre_billing_review(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH, times: int = 100) -> DataFrame:
    """List implausible quantities, repeated usage and usage that stopped, before a month is billed."""
    return review_month(usages(spark, tables), year, month, times)


PRE_BILLING_REVIEW_SQL = f"""
WITH {COUNTED_USAGE_CTE},
u AS (SELECT *, {X.YEAR * 12 + X.MONTH} - (year(u_date) * 12 + month(u_date)) AS ago, {LINE_COST} AS cost FROM counted),
usual AS (
  SELECT client_id, type_id, unit_of_measure, quantile_disc(abs(quantity), 0.5) AS usual FROM u WHERE ago BETWEEN 1 AND 12 GROUP BY ALL
),
silent AS (
  SELECT client_id, type_id, sum(cost) FILTER (WHERE ago = 1) AS cost FROM u WHERE ago BETWEEN 0 AND 3 GROUP BY ALL
  HAVING count(DISTINCT ago) = 3 AND min(ago) = 1
)
SELECT 'outlier' AS finding, client_id, type_id, unit_of_measure, id, CAST(cost AS DECIMAL(38,12)) AS cost
FROM u JOIN usual USING (client_id, type_id, unit_of_measure) WHERE ago = 0 AND abs(quantity) > 100 * usual
UNION ALL
SELECT 'repeat', client_id, type_id, unit_of_measure, id, CAST(cost AS DECIMAL(38,12)) FROM u WHERE ago = 0
  AND id > (SELECT min(id) FROM u v WHERE v.client_id = u.client_id AND v.type_id = u.type_id AND v.unit_of_measure = u.unit_of_measure
            AND v.u_date = u.u_date AND v.quantity = u.quantity)
UNION ALL
SELECT 'silent', client_id, type_id, NULL, NULL, CAST(cost AS DECIMAL(38,12)) FROM silent
"""


def stored_bills_migrate(spark: SparkSession, tables: str) -> DataFrame:
    """Move stored bills and the log into new period tables; return every bill row that was set aside, with its reason."""
    sources = [read_named(spark, tables, name) for name in (*BILLS, "log_missing_prices")]
    aside = migrate(spark, new_work_dir(spark, "stored_bills_migrate"), *sources)
    found = [aside[name].select(F.lit(name).alias("table_name"), "id", "reason") for name in BILLS]
    return found[0].unionByName(found[1]).unionByName(found[2])


STORED_BILLS_MIGRATE_SQL = """
WITH t AS (
  SELECT id, CASE WHEN id > min(id) OVER (PARTITION BY client_id, bt_year, bt_month) THEN 'repeated' END AS reason FROM bill_total
),
s AS (
  SELECT s.id, CASE WHEN t.id IS NULL THEN 'orphan' ELSE t.reason END AS reason FROM bill_subtotal s LEFT JOIN t ON s.bill_total_id = t.id
),
i AS (
  SELECT i.id, CASE WHEN s.id IS NULL THEN 'orphan' ELSE s.reason END AS reason FROM bill_item i LEFT JOIN s ON i.bill_subtotal_id = s.id
)
SELECT 'bill_total' AS table_name, * FROM t WHERE reason IS NOT NULL
UNION ALL SELECT 'bill_subtotal', * FROM s WHERE reason IS NOT NULL
UNION ALL SELECT 'bill_item', * FROM i WHERE reason IS NOT NULL
"""

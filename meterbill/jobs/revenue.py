"""Jobs about revenue: reports, forecasts, price lists, reasons for changes, and the account of all usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbill.jobs import params as X
from meterbill.jobs.sql import COUNTED_USAGE_CTE, LINE_COST
from meterbill.jobs.usage import usages
from meterbill.operators import revenue as V
from meterbill.operators.current import counted_usage


def revenue_report(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, clients and unpriced usage per type and month, per month and per year."""
    return V.revenue_report(counted_usage(usages(spark, tables)))


REVENUE_REPORT_SQL = f"""
WITH {COUNTED_USAGE_CTE},
u AS (SELECT CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month, * FROM counted)
SELECT vc_year, vc_month, type_id, count(DISTINCT client_id) AS clients, count(*) AS usage_rows,
       count(*) FILTER (WHERE price IS NULL) AS unpriced_rows, CAST(sum({LINE_COST}) AS DECIMAL(38,12)) AS cost
FROM u GROUP BY GROUPING SETS ((vc_year, vc_month, type_id), (vc_year, vc_month), (vc_year))
"""


def client_cost_forecast(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    """Each client's cost last month, and the cost to expect in (year, month) from the usage before it."""
    return V.forecast_client_costs(usages(spark, tables), year, month)


def client_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every price that each client was charged for a type and unit, and the time it applied."""
    return V.price_history(counted_usage(usages(spark, tables)))


CLIENT_PRICE_HISTORY_SQL = f"""
WITH {COUNTED_USAGE_CTE},
steps AS (
  SELECT *, CAST(price IS DISTINCT FROM lag(price) OVER (PARTITION BY client_id, type_id, unit_of_measure ORDER BY u_date, id) AS INTEGER) AS new
  FROM counted WHERE price <> 0
),
runs AS (SELECT *, sum(new) OVER (PARTITION BY client_id, type_id, unit_of_measure ORDER BY u_date, id) AS price_no FROM steps)
SELECT client_id, type_id, unit_of_measure, CAST(price_no AS BIGINT) AS price_no, price, min(u_date) AS first_usage_date, max(u_date) AS last_usage_date, count(*) AS usage_rows
FROM runs GROUP BY client_id, type_id, unit_of_measure, price_no, price
"""


def revenue_change_drivers(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    """Split each type's change in revenue from the month before into usage begun or ended, volumes and prices."""
    return V.revenue_changes(usages(spark, tables), year, month)


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {COUNTED_USAGE_CTE},
g AS (
  SELECT client_id, type_id, unit_of_measure, {X.YEAR * 12 + X.MONTH} - (year(u_date) * 12 + month(u_date)) AS ago,
         CAST(sum(quantity) AS DECIMAL(19,6)) AS q, sum({LINE_COST}) AS c, quantile_disc(price, 0.5) AS p
  FROM counted WHERE price IS NOT NULL GROUP BY ALL
),
b AS (
  SELECT coalesce(o.type_id, n.type_id) AS type_id, coalesce(o.c, 0) AS oc, coalesce(n.c, 0) AS nc, o.c IS NULL AS started, n.c IS NULL AS stopped,
         coalesce(CAST(n.q - o.q AS DECIMAL(19,6)) * o.p, 0) AS volume, coalesce(n.q * CAST(n.p - o.p AS DECIMAL(18,6)), 0) AS price
  FROM (SELECT * FROM g WHERE ago = 1) o FULL JOIN (SELECT * FROM g WHERE ago = 0) n
    ON o.client_id = n.client_id AND o.type_id = n.type_id AND o.unit_of_measure = n.unit_of_measure
)
SELECT type_id, CAST(sum(oc) AS DECIMAL(38,12)) AS prev_cost, CAST(sum(nc) AS DECIMAL(38,12)) AS cost,
       CAST(sum(CASE WHEN started THEN nc ELSE 0 END) AS DECIMAL(38,12)) AS started, CAST(sum(CASE WHEN stopped THEN -oc ELSE 0 END) AS DECIMAL(38,12)) AS stopped,
       CAST(sum(volume) AS DECIMAL(38,12)) AS volume_effect, CAST(sum(price) AS DECIMAL(38,12)) AS price_effect,
       CAST(sum(CASE WHEN started OR stopped THEN 0 ELSE nc - oc - volume - price END) AS DECIMAL(38,12)) AS other_effect
FROM b GROUP BY type_id
"""


def usage_billing_account(spark: SparkSession, tables: str) -> DataFrame:
    """Account for every delivered usage row: billed, held back, or not counted and why."""
    return V.usage_outcomes(usages(spark, tables))


USAGE_BILLING_ACCOUNT_SQL = f"""
WITH copies AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY id) AS latest,
         row_number() OVER (PARTITION BY id, client_id, type_id, u_date, quantity, unit_of_measure, price, loaded_at) AS copy FROM usages
),
variants AS (SELECT id, loaded_at, count(*) AS variants FROM (SELECT DISTINCT * FROM usages) GROUP BY ALL),
judged AS (
  SELECT c.*, CAST(year(u_date) AS INTEGER) AS y, CAST(month(u_date) AS INTEGER) AS m,
         CASE WHEN loaded_at < latest THEN 'superseded' WHEN variants > 1 THEN 'conflict' WHEN copy > 1 THEN 'repeat'
              WHEN type_id IS NULL OR unit_of_measure IS NULL OR quantity IS NULL OR u_date IS NULL THEN 'incomplete' END AS reason
  FROM copies c JOIN variants USING (id, loaded_at)
),
unpriced AS (SELECT DISTINCT client_id, y, m, true AS held FROM judged WHERE reason IS NULL AND price IS NULL)
SELECT j.y AS vc_year, j.m AS vc_month, coalesce(reason, CASE WHEN held THEN 'held' ELSE 'billed' END) AS outcome, count(*) AS usage_rows,
       CAST(coalesce(sum({LINE_COST}), 0) AS DECIMAL(38,12)) AS cost
FROM judged j LEFT JOIN unpriced u ON j.client_id = u.client_id AND j.y = u.y AND j.m = u.m GROUP BY ALL
"""

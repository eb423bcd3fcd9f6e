"""Report jobs over counted usage: trends, annual totals, price splits, unit conflicts, late rows, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbill.jobs.sql import COUNTED_USAGE_CTE, LINE_COST
from meterbill.jobs.usage import usages
from meterbill.operators import approx as AP
from meterbill.operators import current as CU
from meterbill.operators import reports as R


def _counted(spark: SparkSession, tables: str) -> DataFrame:
    return CU.counted_usage(usages(spark, tables))


_MONTHLY_SQL = f"""
WITH {COUNTED_USAGE_CTE},
monthly AS (
  SELECT CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month, client_id,
         min(u_date) AS first_usage_date, max(u_date) AS last_usage_date,
         CAST(sum({LINE_COST}) AS DECIMAL(38,12)) AS cost
  FROM counted GROUP BY ALL
)"""


def client_cost_trend(spark: SparkSession, tables: str) -> DataFrame:
    return R.client_cost_trend(R.monthly_client_costs(_counted(spark, tables)))


CLIENT_COST_TREND_SQL = (
    _MONTHLY_SQL
    + """
SELECT m.vc_year, m.vc_month, m.client_id, m.cost, p.cost AS prev_cost,
       CAST(m.cost - p.cost AS DECIMAL(38,12)) AS change
FROM monthly m LEFT JOIN monthly p
  ON p.client_id = m.client_id AND p.vc_year * 12 + p.vc_month = m.vc_year * 12 + m.vc_month - 1
"""
)


def annual_client_totals(spark: SparkSession, tables: str) -> DataFrame:
    return R.annual_client_totals(R.monthly_client_costs(_counted(spark, tables)))


ANNUAL_CLIENT_TOTALS_SQL = (
    _MONTHLY_SQL
    + """
SELECT vc_year, client_id, min(first_usage_date) AS first_usage_date, max(last_usage_date) AS last_usage_date,
       CAST(sum(cost) AS DECIMAL(38,12)) AS cost, count(*) AS months
FROM monthly GROUP BY ALL
"""
)


def price_change_splits(spark: SparkSession, tables: str) -> DataFrame:
    return R.price_change_splits(_counted(spark, tables))


PRICE_CHANGE_SPLITS_SQL = f"""
WITH {COUNTED_USAGE_CTE}
SELECT CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month, client_id, type_id,
       count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price
FROM counted WHERE price IS NOT NULL GROUP BY ALL HAVING count(DISTINCT price) >= 2
"""


def type_unit_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return R.type_unit_conflicts(_counted(spark, tables))


TYPE_UNIT_CONFLICTS_SQL = f"""
WITH {COUNTED_USAGE_CTE}
SELECT CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month, type_id,
       list_sort(list_distinct(list(unit_of_measure))) AS units, count(*) AS rows
FROM counted GROUP BY ALL HAVING count(DISTINCT unit_of_measure) >= 2
"""


def late_usage_report(spark: SparkSession, tables: str) -> DataFrame:
    return R.late_usage(_counted(spark, tables))


LATE_USAGE_REPORT_SQL = f"""
WITH {COUNTED_USAGE_CTE}
SELECT CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month, client_id,
       count(*) AS late_rows, CAST(sum({LINE_COST}) AS DECIMAL(38,12)) AS late_cost
FROM counted WHERE loaded_at >= date_trunc('month', u_date) + INTERVAL 2 MONTH
GROUP BY ALL
"""


def approx_active_clients_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active clients per usage month, estimated within about 1% (one standard deviation)."""
    return AP.approx_active_clients(usages(spark, tables))


def approx_client_cost_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile of client monthly cost, rank error about 0.0001 n."""
    return AP.approx_cost_quantiles(R.monthly_client_costs(_counted(spark, tables)))


def approx_heavy_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Clients with at least 1% of a month's usage rows."""
    return AP.heavy_clients(usages(spark, tables))


APPROX_HEAVY_CLIENTS_SQL = """
WITH c AS (
  SELECT CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month, client_id,
         count(*) AS estimated_rows
  FROM usages WHERE u_date IS NOT NULL GROUP BY ALL
), t AS (SELECT vc_year, vc_month, sum(estimated_rows) AS n FROM c GROUP BY ALL)
SELECT c.* FROM c JOIN t USING (vc_year, vc_month) WHERE c.estimated_rows >= t.n * 0.01
"""

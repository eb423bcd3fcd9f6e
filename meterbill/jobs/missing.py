"""Missing-price jobs: the log, its first row per client, messages, cleanup, corrections, estimates, predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbill.functions import periods as P
from meterbill.jobs import params as X
from meterbill.jobs.sql import COUNTED_USAGE_CTE, IN_SAMPLE_MONTH
from meterbill.jobs.usage import usages
from meterbill.operators import aggregates as A
from meterbill.operators import current as CU
from meterbill.operators import missing_prices as MP
from meterbill.operators import price_prediction as PP
from meterbill.operators import scope as SC
from meterbill.sources.tables import read_named

LOG_COLS = (
    "u_year, u_month, client_id, type_id, first_ud, last_ud, quantity, unit_of_measure, c_times, um_schema, db_link"
)


def _month_groups(spark: SparkSession, tables: str, year: int, month: int) -> DataFrame:
    usage = P.with_period_columns(SC.filter_period(usages(spark, tables), year, month))
    return A.item_groups(usage, A.PERIOD_KEYS + A.ITEM_KEYS)


def missing_price_log(
    spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH,
    source: str = X.SOURCE, link: str = X.LINK,
) -> DataFrame:
    """Every unpriced usage group of the month with its source."""
    return MP.missing_price_log(MP.unpriced_groups(_month_groups(spark, tables, year, month)), source, link)


_LOG_GROUPS_SQL = f"""
SELECT CAST({X.YEAR} AS INTEGER) AS u_year, CAST({X.MONTH} AS INTEGER) AS u_month, client_id, type_id,
       min(u_date) AS first_ud, max(u_date) AS last_ud, CAST(sum(quantity) AS DECIMAL(28,6)) AS quantity,
       unit_of_measure, count(*) AS c_times, '{X.SOURCE}' AS um_schema, '{X.LINK}' AS db_link
FROM usages WHERE {IN_SAMPLE_MONTH} AND price IS NULL
GROUP BY client_id, unit_of_measure, type_id
"""
MISSING_PRICE_LOG_SQL = _LOG_GROUPS_SQL


def missing_price_first_per_client(
    spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH,
    source: str = X.SOURCE, link: str = X.LINK,
) -> DataFrame:
    groups = _month_groups(spark, tables, year, month)
    first = MP.first_unpriced_per_client(groups, ["vc_year", "vc_month", "client_id"])
    return MP.missing_price_log(first, source, link)


MISSING_PRICE_FIRST_PER_CLIENT_SQL = f"""
SELECT {LOG_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id
                               ORDER BY unit_of_measure ASC NULLS LAST, type_id ASC NULLS LAST) AS rn
  FROM ({_LOG_GROUPS_SQL})
) WHERE rn = 1
"""


def missing_price_messages(spark: SparkSession, tables: str) -> DataFrame:
    return MP.missing_price_messages(read_named(spark, tables, "log_missing_prices"))


MISSING_PRICE_MESSAGES_SQL = """
SELECT *, 'Client ' || client_id || ': no price for type ' || type_id || ' in ' || u_year || '-'
       || lpad(CAST(u_month AS VARCHAR), 2, '0') || ', ' || c_times || ' rows from '
       || strftime(first_ud, '%Y-%m-%d %H:%M:%S') || ' to ' || strftime(last_ud, '%Y-%m-%d %H:%M:%S')
       || ', quantity ' || CAST(quantity AS VARCHAR) || ' of unit ' || unit_of_measure AS message
FROM log_missing_prices
"""


def missing_price_log_normalize(spark: SparkSession, tables: str) -> DataFrame:
    return MP.normalize_log(read_named(spark, tables, "log_missing_prices"))


_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
MISSING_PRICE_LOG_NORMALIZE_SQL = rf"""
WITH t AS (
  SELECT *, regexp_replace(regexp_replace(um_schema, '^{_WS}+|{_WS}+$', '', 'g'), '\.+$', '') AS s,
         regexp_replace(regexp_replace(regexp_replace(db_link, '^{_WS}+|{_WS}+$', '', 'g'), '\.+$', ''), '^@', '') AS l
  FROM log_missing_prices
)
SELECT DISTINCT u_year, u_month, client_id, type_id, first_ud, last_ud, quantity, unit_of_measure, c_times,
       upper(s) AS um_schema, CASE WHEN db_link IS NULL OR l = '' THEN 'LOCAL' ELSE upper(l) END AS db_link
FROM t
"""


def missing_price_corrections(spark: SparkSession, tables: str) -> DataFrame:
    return MP.corrections_summary(usages(spark, tables))


MISSING_PRICE_CORRECTIONS_SQL = """
WITH b AS (SELECT id, min(loaded_at) AS fl, max(loaded_at) AS ll FROM usages GROUP BY id),
f AS (SELECT DISTINCT u.* FROM usages u JOIN b ON u.id = b.id AND u.loaded_at = b.fl),
c AS (SELECT DISTINCT u.* FROM usages u JOIN b ON u.id = b.id AND u.loaded_at = b.ll),
f1 AS (SELECT * FROM f WHERE id IN (SELECT id FROM f GROUP BY id HAVING count(*) = 1)),
c1 AS (SELECT * FROM c WHERE id IN (SELECT id FROM c GROUP BY id HAVING count(*) = 1) AND u_date IS NOT NULL),
j AS (
  SELECT CAST(year(c1.u_date) AS INTEGER) AS vc_year, CAST(month(c1.u_date) AS INTEGER) AS vc_month,
         c1.client_id, c1.type_id,
         (f1.price IS NULL AND c1.price IS NOT NULL) AS filled, c1.price IS NULL AS open
  FROM c1 JOIN f1 ON c1.id = f1.id
)
SELECT vc_year, vc_month, client_id, type_id, count(*) FILTER (WHERE filled) AS filled_rows,
       count(*) FILTER (WHERE open) AS open_rows
FROM j WHERE filled OR open GROUP BY ALL
"""


def unbilled_revenue_estimate(spark: SparkSession, tables: str) -> DataFrame:
    return MP.unbilled_revenue_estimate(CU.counted_usage(usages(spark, tables)))


UNBILLED_REVENUE_ESTIMATE_SQL = f"""
WITH {COUNTED_USAGE_CTE},
r AS (
  SELECT u.*, (
    SELECT p.price FROM counted p
    WHERE p.client_id = u.client_id AND p.type_id = u.type_id AND p.unit_of_measure = u.unit_of_measure
      AND p.price IS NOT NULL AND p.u_date <= u.u_date
    ORDER BY p.u_date DESC, p.id DESC LIMIT 1) AS ref
  FROM counted u WHERE u.price IS NULL
)
SELECT CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month, client_id,
       count(*) AS unpriced_rows,
       CAST(coalesce(sum(CAST(quantity AS DECIMAL(19,6)) * ref), 0) AS DECIMAL(38,12)) AS estimated_cost,
       count(*) FILTER (WHERE ref IS NULL) AS unestimated_rows
FROM r GROUP BY ALL
"""


def missing_price_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """A predicted price, its basis and the cost it implies for every unpriced row of current usage."""
    return PP.predict_prices(CU.counted_usage(usages(spark, tables)))


def price_prediction_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """How well prices are predicted: a tenth of the priced rows hidden, then scored."""
    return PP.holdout_accuracy(CU.counted_usage(usages(spark, tables)))


def price_prediction_holdout_by_basis(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy per basis (client or type) and month gap: how far a borrowed price can be trusted."""
    return PP.holdout_accuracy(CU.counted_usage(usages(spark, tables)), by=["basis", "month_gap"])

"""Aggregate jobs: totals, subtotals and items at every scope, and the bill hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import periods as P
from meterbill.jobs import params as X
from meterbill.jobs.sql import IN_SAMPLE_MONTH, LINE_COST
from meterbill.jobs.usage import usages
from meterbill.operators import aggregates as A
from meterbill.operators import missing_prices as MP
from meterbill.operators import scope as SC

_ITEM_MEASURES_SQL = (
    "min(u_date) AS first_ud, max(u_date) AS last_ud, CAST(sum(quantity) AS DECIMAL(28,6)) AS quantity, "
    f"CAST(sum({LINE_COST}) AS DECIMAL(38,12)) AS cost, count(*) AS c_times"
)
_TOTAL_MEASURES_SQL = (
    f"min(u_date) AS first_bt_ud, max(u_date) AS last_bt_ud, CAST(sum({LINE_COST}) AS DECIMAL(38,12)) AS bt_cost"
)
_SUB_MEASURES_SQL = (
    "CAST(sum(quantity) AS DECIMAL(28,6)) AS bst_quantity, "
    f"CAST(sum({LINE_COST}) AS DECIMAL(38,12)) AS bst_cost"
)
_PERIOD_SQL = "CAST(year(u_date) AS INTEGER) AS va_year, CAST(month(u_date) AS INTEGER) AS va_month"


def _month(spark: SparkSession, tables: str, year: int, month: int) -> DataFrame:
    return SC.filter_period(usages(spark, tables), year, month)


def active_clients(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    """Distinct clients with any stored usage row in the month."""
    return A.active_clients(_month(spark, tables, year, month))


ACTIVE_CLIENTS_SQL = f"SELECT DISTINCT client_id FROM usages WHERE {IN_SAMPLE_MONTH}"


def total_one_client(
    spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH, client_id: int = X.CLIENT
) -> DataFrame:
    """One client's month total as exactly one row, all NULL without usage."""
    usage = SC.filter_client(_month(spark, tables, year, month), client_id)
    return A.total_one_client(usage).select(
        F.col("first_ud").alias("first_bt_ud"), F.col("last_ud").alias("last_bt_ud"), F.col("cost").alias("bt_cost")
    )


TOTAL_ONE_CLIENT_SQL = f"SELECT {_TOTAL_MEASURES_SQL} FROM usages WHERE {IN_SAMPLE_MONTH} AND client_id = {X.CLIENT}"


def _total_cols(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys, F.col("first_ud").alias("first_bt_ud"), F.col("last_ud").alias("last_bt_ud"), F.col("cost").alias("bt_cost")
    )


def totals_month(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    return _total_cols(A.totals(_month(spark, tables, year, month)), "client_id")


TOTALS_MONTH_SQL = f"SELECT client_id, {_TOTAL_MEASURES_SQL} FROM usages WHERE {IN_SAMPLE_MONTH} GROUP BY client_id"


def _va(df: DataFrame) -> DataFrame:
    return P.with_period_columns(df, names=("va_year", "va_month"))


def totals_all_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Per calendar month and client, every month at once."""
    usage = _va(usages(spark, tables))
    return _total_cols(A.totals(usage, ["va_year", "va_month", "client_id"]), "va_year", "va_month", "client_id")


TOTALS_ALL_PERIODS_SQL = f"SELECT {_PERIOD_SQL}, client_id, {_TOTAL_MEASURES_SQL} FROM usages GROUP BY ALL"


def totals_scoped(
    spark: SparkSession, tables: str, year: int | None = X.YEAR, month: int | None = None
) -> DataFrame:
    """Monthly totals of an optional year and optional month; by default every month of one year."""
    usage = _va(SC.filter_scope_optional(usages(spark, tables), year, month))
    return _total_cols(A.totals(usage, ["va_year", "va_month", "client_id"]), "va_year", "va_month", "client_id")


TOTALS_SCOPED_SQL = (
    f"SELECT {_PERIOD_SQL}, client_id, {_TOTAL_MEASURES_SQL} FROM usages WHERE year(u_date) = {X.YEAR} GROUP BY ALL"
)


def _sub_cols(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, F.col("quantity").alias("bst_quantity"), F.col("cost").alias("bst_cost"))


def subtotals_client(
    spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH, client_id: int = X.CLIENT
) -> DataFrame:
    usage = SC.filter_client(_month(spark, tables, year, month), client_id)
    return _sub_cols(A.subtotals(usage, ["unit_of_measure"]), "unit_of_measure")


SUBTOTALS_CLIENT_SQL = (
    f"SELECT unit_of_measure, {_SUB_MEASURES_SQL} FROM usages WHERE {IN_SAMPLE_MONTH} AND client_id = {X.CLIENT} "
    "GROUP BY unit_of_measure"
)


def subtotals_scoped(
    spark: SparkSession, tables: str, year: int | None = X.YEAR, month: int | None = X.MONTH, client_id: int | None = None
) -> DataFrame:
    usage = _va(SC.filter_scope_optional(usages(spark, tables), year, month, client_id))
    keys = ["va_year", "va_month", "client_id", "unit_of_measure"]
    return _sub_cols(A.subtotals(usage, keys), *keys)


SUBTOTALS_SCOPED_SQL = (
    f"SELECT {_PERIOD_SQL}, client_id, unit_of_measure, {_SUB_MEASURES_SQL} FROM usages WHERE {IN_SAMPLE_MONTH} "
    "GROUP BY ALL"
)


def _item_cols(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys, F.col("first_ud").alias("first_bi_ud"), F.col("last_ud").alias("last_bi_ud"),
        F.col("quantity").alias("bi_quantity"), F.col("cost").alias("bi_cost"), "c_times",
    )


def items_client_unit(
    spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH,
    client_id: int = X.CLIENT, unit: int = X.UNIT,
) -> DataFrame:
    usage = SC.filter_scope_strict(usages(spark, tables), year, month, client_id, unit)
    return _item_cols(A.item_groups(usage, ["type_id", "price"]), "type_id", "price")


ITEMS_CLIENT_UNIT_SQL = (
    f"SELECT type_id, price, {_ITEM_MEASURES_SQL.replace('AS first_ud', 'AS first_bi_ud').replace('AS last_ud', 'AS last_bi_ud').replace('AS quantity', 'AS bi_quantity').replace('AS cost', 'AS bi_cost')} "
    f"FROM usages WHERE {IN_SAMPLE_MONTH} AND client_id = {X.CLIENT} AND unit_of_measure = {X.UNIT} GROUP BY ALL"
)


def items_scoped(
    spark: SparkSession, tables: str, year: int | None = X.YEAR, month: int | None = X.MONTH,
    client_id: int | None = None, unit: int | None = None,
) -> DataFrame:
    usage = _va(SC.filter_scope_optional(usages(spark, tables), year, month, client_id, unit))
    keys = ["va_year", "va_month", "client_id", "unit_of_measure", "type_id", "price"]
    return _item_cols(A.item_groups(usage, keys), *keys)


ITEMS_SCOPED_SQL = (
    f"SELECT {_PERIOD_SQL}, client_id, unit_of_measure, type_id, price, "
    f"{_ITEM_MEASURES_SQL.replace('AS first_ud', 'AS first_bi_ud').replace('AS last_ud', 'AS last_bi_ud').replace('AS quantity', 'AS bi_quantity').replace('AS cost', 'AS bi_cost')} "
    f"FROM usages WHERE {IN_SAMPLE_MONTH} GROUP BY ALL"
)


def bill_hierarchy(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    return A.bill_hierarchy(_month(spark, tables, year, month))


BILL_HIERARCHY_SQL = f"""
WITH g AS (
  SELECT client_id, unit_of_measure, type_id, price, {_ITEM_MEASURES_SQL}
  FROM usages WHERE {IN_SAMPLE_MONTH} GROUP BY ALL
)
SELECT 'total' AS level, client_id, CAST(NULL AS BIGINT) AS unit_of_measure, CAST(NULL AS BIGINT) AS type_id,
       CAST(NULL AS DECIMAL(18,6)) AS price, min(first_ud) AS first_ud, max(last_ud) AS last_ud,
       CAST(NULL AS DECIMAL(28,6)) AS quantity, CAST(sum(cost) AS DECIMAL(38,12)) AS cost,
       CAST(NULL AS BIGINT) AS c_times
FROM g GROUP BY client_id
UNION ALL
SELECT 'subtotal', client_id, unit_of_measure, NULL, NULL, NULL, NULL, CAST(sum(quantity) AS DECIMAL(28,6)),
       CAST(sum(cost) AS DECIMAL(38,12)), NULL
FROM g GROUP BY client_id, unit_of_measure
UNION ALL
SELECT 'item', client_id, unit_of_measure, type_id, price, first_ud, last_ud, quantity, cost, c_times FROM g
"""


def _groups_all_periods(spark: SparkSession, tables: str) -> DataFrame:
    usage = P.with_period_columns(usages(spark, tables))
    return A.item_groups(usage, A.PERIOD_KEYS + A.ITEM_KEYS)


_GROUPS_ALL_PERIODS_SQL = (
    "SELECT CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month, "
    f"client_id, unit_of_measure, type_id, price, {_ITEM_MEASURES_SQL} FROM usages GROUP BY ALL"
)


def filter_aggregated(
    spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH,
    client_id: int | None = X.CLIENT, unit: int | None = None,
) -> DataFrame:
    """Item groups over all periods, then the month (and optional client and unit) selected.

    Conditions on grouping keys hold for every row of a group, so they may come
    before the aggregation. Catalyst moves those on client and unit; the month is
    given as a date range, which Parquet can skip row groups by.
    """
    usage = P.with_period_columns(usages(spark, tables).where(P.in_month(year, month)))
    groups = A.item_groups(usage, A.PERIOD_KEYS + A.ITEM_KEYS)
    cond = (F.col("vc_year") == year) & (F.col("vc_month") == month)
    if client_id is not None:
        cond = cond & (F.col("client_id") == client_id)
    if unit is not None:
        cond = cond & (F.col("unit_of_measure") == unit)
    return groups.where(cond)


FILTER_AGGREGATED_SQL = (
    f"SELECT * FROM ({_GROUPS_ALL_PERIODS_SQL}) WHERE vc_year = {X.YEAR} AND vc_month = {X.MONTH} "
    f"AND client_id = {X.CLIENT}"
)


def filter_missing_price(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    groups = A.item_groups(P.with_period_columns(_month(spark, tables, year, month)), A.PERIOD_KEYS + A.ITEM_KEYS)
    return MP.unpriced_groups(groups)


FILTER_MISSING_PRICE_SQL = (
    f"SELECT * FROM ({_GROUPS_ALL_PERIODS_SQL}) WHERE vc_year = {X.YEAR} AND vc_month = {X.MONTH} AND price IS NULL"
)


def item_price_default(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    return A.item_price_default(A.item_groups(_month(spark, tables, year, month)))


ITEM_PRICE_DEFAULT_SQL = f"""
SELECT client_id, unit_of_measure, type_id, CAST(coalesce(price, 0) AS DECIMAL(18,6)) AS price,
       price IS NULL AS unpriced, first_ud, last_ud, quantity, cost
FROM (SELECT client_id, unit_of_measure, type_id, price, {_ITEM_MEASURES_SQL}
      FROM usages WHERE {IN_SAMPLE_MONTH} GROUP BY ALL)
"""


def exclude_unpriced_clients(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    """The month's item groups of clients without any missing price."""
    return MP.exclude_unpriced_clients(A.item_groups(_month(spark, tables, year, month)))


EXCLUDE_UNPRICED_CLIENTS_SQL = f"""
SELECT client_id, unit_of_measure, type_id, price, {_ITEM_MEASURES_SQL}
FROM usages WHERE {IN_SAMPLE_MONTH}
  AND client_id NOT IN (SELECT client_id FROM usages WHERE {IN_SAMPLE_MONTH} AND price IS NULL)
GROUP BY ALL
"""

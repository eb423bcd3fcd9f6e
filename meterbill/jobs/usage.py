"""Jobs over raw usage: scans, scope filters, line costs, current versions, quarantine, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import periods as P
from meterbill.jobs import params as X
from meterbill.jobs.sql import COUNTED_USAGE_CTE, IN_SAMPLE_MONTH, LINE_COST
from meterbill.operators import aggregates as A
from meterbill.operators import current as CU
from meterbill.operators import scope as SC
from meterbill.session import new_work_dir
from meterbill.sources.named import read_usage_source
from meterbill.sources.tables import read_named, table_path

USAGE_COLS = ", ".join(S.USAGE_COLUMNS)


def usages(spark: SparkSession, tables: str) -> DataFrame:
    return read_named(spark, tables, "usages")


def usage_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored usage row, exact, with the fixed schema; a mismatch fails the read."""
    return usages(spark, tables)


USAGE_SCAN_SQL = f"SELECT {USAGE_COLS} FROM usages"


def usage_period_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored row with the calendar year and month of its usage time."""
    return P.with_period_columns(usages(spark, tables))


USAGE_PERIOD_COLUMNS_SQL = (
    f"SELECT {USAGE_COLS}, CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month "
    "FROM usages"
)


def filter_period(spark: SparkSession, tables: str, year: int = X.YEAR, month: int = X.MONTH) -> DataFrame:
    return SC.filter_period(usages(spark, tables), year, month)


FILTER_PERIOD_SQL = f"SELECT {USAGE_COLS} FROM usages WHERE {IN_SAMPLE_MONTH}"


def filter_client(spark: SparkSession, tables: str, client_id: int = X.CLIENT) -> DataFrame:
    return SC.filter_client(usages(spark, tables), client_id)


FILTER_CLIENT_SQL = f"SELECT {USAGE_COLS} FROM usages WHERE client_id = {X.CLIENT}"


def filter_unit(spark: SparkSession, tables: str, unit: int = X.UNIT) -> DataFrame:
    return SC.filter_unit(usages(spark, tables), unit)


FILTER_UNIT_SQL = f"SELECT {USAGE_COLS} FROM usages WHERE unit_of_measure = {X.UNIT}"


def filter_scope_optional(
    spark: SparkSession, tables: str, year: int | None = None, month: int | None = X.MONTH,
    client_id: int | None = X.CLIENT, unit: int | None = None,
) -> DataFrame:
    """Usage of the given optional scope; by default one month in every year, for one client."""
    return SC.filter_scope_optional(usages(spark, tables), year, month, client_id, unit)


FILTER_SCOPE_OPTIONAL_SQL = (
    f"SELECT {USAGE_COLS} FROM usages WHERE month(u_date) = {X.MONTH} AND client_id = {X.CLIENT}"
)


def filter_scope_strict(
    spark: SparkSession, tables: str, year: int | None = X.YEAR, month: int | None = X.MONTH,
    client_id: int | None = X.CLIENT, unit: int | None = X.UNIT,
) -> DataFrame:
    return SC.filter_scope_strict(usages(spark, tables), year, month, client_id, unit)


FILTER_SCOPE_STRICT_SQL = (
    f"SELECT {USAGE_COLS} FROM usages WHERE {IN_SAMPLE_MONTH} "
    f"AND client_id = {X.CLIENT} AND unit_of_measure = {X.UNIT}"
)


def usage_line_cost(spark: SparkSession, tables: str) -> DataFrame:
    return A.usage_line_cost(usages(spark, tables))


USAGE_LINE_COST_SQL = f"SELECT id, client_id, quantity, price, {LINE_COST} AS cost FROM usages"


def usage_dedup_latest(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per usage id, latest load winning; ambiguous ids left out."""
    return CU.dedup_latest(usages(spark, tables))


USAGE_DEDUP_LATEST_SQL = "WITH " + COUNTED_USAGE_CTE + f" SELECT {USAGE_COLS} FROM current_rows"


def usage_validate_quarantine(spark: SparkSession, tables: str, earliest: str = "2000-01-01") -> DataFrame:
    """Split raw usage into the clean current table and the quarantine; return the quarantine.

    Both are written under a new folder of the shared checkpoint root: the
    valid current rows, one per id, and every set-aside row with its reason.
    """
    reasons = CU.quarantine_reasons(usages(spark, tables), earliest).checkpoint(eager=True)
    out = new_work_dir(spark, "usage_validate_quarantine")
    CU.valid_current(reasons).write.parquet(f"{out}/usage_clean")
    CU.quarantined(reasons).write.parquet(f"{out}/usage_quarantine")
    return spark.read.parquet(f"{out}/usage_quarantine")


USAGE_VALIDATE_QUARANTINE_SQL = f"""
WITH tagged AS (
  SELECT u.*,
    CASE
      WHEN type_id IS NULL OR unit_of_measure IS NULL OR quantity IS NULL OR u_date IS NULL THEN 'missing_field'
      WHEN u_date < TIMESTAMP '2000-01-01 00:00:00' OR u_date > loaded_at THEN 'bad_date'
      WHEN (SELECT count(*) FROM (SELECT DISTINCT client_id, type_id, u_date, quantity, unit_of_measure, price
                                  FROM usages v WHERE v.id = u.id AND v.loaded_at = u.loaded_at)) > 1 THEN 'conflict'
    END AS reason
  FROM usages u
),
latest_valid AS (SELECT id, max(loaded_at) AS lv FROM tagged WHERE reason IS NULL GROUP BY id)
SELECT {USAGE_COLS}, reason FROM tagged t
WHERE reason IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM latest_valid l WHERE l.id = t.id AND l.lv > t.loaded_at)
"""


def current_usage_by_month(raw: DataFrame) -> DataFrame:
    """Current rows with a usage time, with vc_year/vc_month for the month layout."""
    return P.with_period_columns(CU.dedup_latest(raw).where(F.col("u_date").isNotNull()))


def write_usage_partitioned(df: DataFrame, path: str) -> None:
    """Store usage laid out by vc_year, then vc_month, in files sorted by client.

    Rows are first dealt by month. Spark splits large months and joins small
    ones, so the number of files follows the size of the data.
    """
    dealt = df.hint("rebalance", *S.USAGE_PERIOD).sortWithinPartitions(*S.USAGE_PERIOD, "client_id")
    dealt.write.partitionBy(*S.USAGE_PERIOD).parquet(path)


def replace_usage_period(spark: SparkSession, df: DataFrame, path: str, year: int, month: int) -> None:
    """Rewrite one stored usage month from ``df``'s rows of that month; other months stay.

    ``df`` must not be read from ``path`` itself; stage it first when it is.
    """
    name = "meterbill_usage_" + str(abs(hash(path)))
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in S.USAGE.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, vc_year int, vc_month int) USING parquet "
        f"PARTITIONED BY (vc_year, vc_month) LOCATION '{path}'"
    )
    SC.filter_period(df, year, month).select(*S.USAGE_COLUMNS).createOrReplaceTempView(f"{name}_new")
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (vc_year={year}, vc_month={month}) "
        f"SELECT {', '.join(S.USAGE_COLUMNS)} FROM {name}_new"
    )


def usage_write_partitioned(spark: SparkSession, tables: str) -> DataFrame:
    """Write current usage by usage month, rewrite the sample month alone, and read it back."""
    out = new_work_dir(spark, "usage_write_partitioned")
    current = current_usage_by_month(usages(spark, tables))
    write_usage_partitioned(current, f"{out}/usage")
    # A rerun of one period goes through a staged copy, never the path being replaced.
    current.where((F.col("vc_year") == X.YEAR) & (F.col("vc_month") == X.MONTH)).write.parquet(f"{out}/staged")
    replace_usage_period(spark, spark.read.parquet(f"{out}/staged"), f"{out}/usage", X.YEAR, X.MONTH)
    return spark.read.parquet(f"{out}/usage").select(*S.USAGE_COLUMNS, *S.USAGE_PERIOD)


USAGE_WRITE_PARTITIONED_SQL = (
    "WITH " + COUNTED_USAGE_CTE + f" SELECT {USAGE_COLS}, CAST(year(u_date) AS INTEGER) AS vc_year, "
    "CAST(month(u_date) AS INTEGER) AS vc_month FROM current_rows WHERE u_date IS NOT NULL"
)


def usage_scan_named(
    spark: SparkSession, tables: str, name: str = " usages. ", alias: str | None = "  "
) -> DataFrame:
    """Usage from a source named at run time (here the sample table, spelled loosely)."""
    return read_usage_source(spark, name, alias, locations={"USAGES": table_path(tables, "usages")})


USAGE_SCAN_NAMED_SQL = USAGE_SCAN_SQL

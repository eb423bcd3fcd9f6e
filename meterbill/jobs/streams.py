"""Jobs over arriving usage loads: incremental upserts and the streaming ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.jobs import params as X
from meterbill.jobs.sql import COUNTED_USAGE_CTE, LINE_COST
from meterbill.jobs.usage import usages
from meterbill.operators.current import dedup_latest
from meterbill.plans.current_store import CurrentUsage, incremental_load
from meterbill.session import new_work_dir
from meterbill.streaming.ingest import UsageStream


def usage_incremental_load(spark: SparkSession, tables: str, watermark: str = X.WATERMARK) -> DataFrame:
    """Start the store from loads up to ``watermark``, apply the later ones by id, return the store."""
    raw = usages(spark, tables)
    root = new_work_dir(spark, "usage_incremental_load")
    store = CurrentUsage(spark, root)
    store.merge(raw.where(F.col("loaded_at") <= F.expr(f"TIMESTAMP_NTZ '{watermark}'")))
    incremental_load(spark, root, raw)
    return store.read().select(*S.USAGE_COLUMNS)


def _ingested(spark: SparkSession, tables: str, purpose: str) -> UsageStream:
    stream = UsageStream(spark, new_work_dir(spark, purpose))
    # A stream lists folders; a path pattern finds the table as one file, too.
    stream.run(f"{tables.rstrip('/')}/usages.parque[t]")
    return stream


def usage_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the usage table into the current-usage table and return it."""
    return _ingested(spark, tables, "usage_stream_ingest").current.read()


def usage_stream_month_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the usage table and return the running client totals per usage month."""
    return _ingested(spark, tables, "usage_stream_month_totals").read_totals().select(
        "vc_year", "vc_month", "client_id", "first_usage_date", "last_usage_date", "cost"
    )


def usage_stream_missing_price_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the usage table and return the open missing-price alerts."""
    return _ingested(spark, tables, "usage_stream_missing_price_alerts").read_alerts().select(
        "vc_year", "vc_month", "client_id", "unit_of_measure", "type_id", "first_ud", "last_ud", "quantity", "c_times"
    )


def current_usage_reference(raw: DataFrame) -> DataFrame:
    """What every ingestion path must end with: the latest version of each id."""
    return dedup_latest(raw)


USAGE_INCREMENTAL_LOAD_SQL = "WITH " + COUNTED_USAGE_CTE + " SELECT id, client_id, type_id, u_date, quantity, unit_of_measure, price, loaded_at FROM current_rows"
USAGE_STREAM_INGEST_SQL = (
    "WITH " + COUNTED_USAGE_CTE + " SELECT id, client_id, type_id, u_date, quantity, unit_of_measure, price, loaded_at, "
    "CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month FROM current_rows"
)
USAGE_STREAM_MONTH_TOTALS_SQL = f"""
WITH {COUNTED_USAGE_CTE}
SELECT CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month, client_id,
       min(u_date) AS first_usage_date, max(u_date) AS last_usage_date,
       CAST(sum({LINE_COST}) AS DECIMAL(38,12)) AS cost
FROM counted GROUP BY ALL
"""
USAGE_STREAM_MISSING_PRICE_ALERTS_SQL = f"""
WITH {COUNTED_USAGE_CTE}
SELECT CAST(year(u_date) AS INTEGER) AS vc_year, CAST(month(u_date) AS INTEGER) AS vc_month, client_id,
       unit_of_measure, type_id, min(u_date) AS first_ud, max(u_date) AS last_ud,
       CAST(sum(quantity) AS DECIMAL(28,6)) AS quantity, count(*) AS c_times
FROM counted WHERE price IS NULL GROUP BY ALL
"""

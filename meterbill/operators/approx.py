"""Fast estimates per month: active clients, cost quantiles and heavy clients.

These answer sizing questions (how many bills, how skewed) with one
partially aggregated pass and bounded memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.functions import periods as P

MONTH = ["vc_year", "vc_month"]


def approx_active_clients(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct clients per usage month by HyperLogLog++ (``rsd`` relative standard deviation)."""
    dated = P.with_period_columns(usage.where(F.col("u_date").isNotNull()))
    return dated.groupBy(*MONTH).agg(F.approx_count_distinct("client_id", rsd).cast("double").alias("estimated_clients"))


def approx_cost_quantiles(monthly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of client monthly cost; rank error about 1/``accuracy``."""
    q = F.percentile_approx(F.col("cost").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return monthly.groupBy(*MONTH).agg(q.alias("q")).select(
        *MONTH, F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_clients(usage: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients with at least ``share`` of a month's rows, with their row counts.

    Counting per client-month is a partially aggregated pass whose shuffle
    holds one row per client-month, so the counts are exact at the cost of
    an estimate.
    """
    dated = P.with_period_columns(usage.where(F.col("u_date").isNotNull()))
    per_client = dated.groupBy(*MONTH, "client_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
    per_month = per_client.groupBy(*MONTH).agg(F.sum("estimated_rows").alias("month_rows"))
    return (
        per_client.join(per_month, MONTH)
        .where(F.col("estimated_rows") >= F.col("month_rows") * F.lit(share))
        .select(*MONTH, "client_id", "estimated_rows")
    )

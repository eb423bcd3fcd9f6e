"""What would make a month's bills wrong: implausible quantities, repeated usage, usage that did not arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import money as M
from meterbill.functions import periods as P
from meterbill.operators.current import counted_usage_between
from meterbill.operators.medians import lower_median

SERIES = ["client_id", "type_id", "unit_of_measure"]


def review_month(raw: DataFrame, year: int, month: int, times: int = 100) -> DataFrame:
    """Findings before (year, month) is billed: ``finding, client_id, type_id, unit_of_measure, id, cost``.

    - outlier: a quantity more than ``times`` as large as the client's median for the
      type and unit in the twelve months before, signs apart.
    - repeat: usage equal to that of a lower id in client, type, unit, time and quantity.
    - silent: a type that a client used in each of the three months before, but not in
      this one; it has no id and unit, and the cost of the last month.
    """
    usage = P.with_period_columns(counted_usage_between(raw, P.months_before(year, month, 12), (year, month)))
    usage = usage.withColumns({"cost": M.line_cost(), "size": F.abs("quantity"), "ago": year * 12 + month - 1 - P.month_index(F.col("vc_year"), F.col("vc_month"))})
    now = usage.where("ago = 0")

    usual = lower_median(usage.where("ago > 0").select(*SERIES, "size"), SERIES, "size", "usual")
    outliers = now.join(usual, SERIES).where(F.col("size") > F.col("usual") * times)

    same = [*SERIES, "u_date", "quantity"]
    first = now.groupBy(*same).agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    repeats = now.join(first, same).where("id > first_id")

    by_month = usage.where("ago <= 3").groupBy("client_id", "type_id", "ago").agg(M.sum_cost().alias("cost"))
    recent = by_month.groupBy("client_id", "type_id").agg(F.count("*").alias("months"), F.min("ago").alias("last"), F.max(F.when(F.col("ago") == 1, F.col("cost"))).alias("cost"))
    silent = recent.where("last = 1 AND months = 3").withColumns({"unit_of_measure": F.lit(None).cast(S.CODE), "id": F.lit(None).cast(S.ID)})

    found = None
    for finding, rows in (("outlier", outliers), ("repeat", repeats), ("silent", silent)):
        rows = rows.select(F.lit(finding).alias("finding"), *SERIES, "id", F.col("cost").cast(S.COST).alias("cost"))
        found = rows if found is None else found.unionByName(rows)
    return found

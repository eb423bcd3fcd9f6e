"""Usage over time: every version of a record with the time it was valid, and what changed between two times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbill.functions import money as M
from meterbill.functions import periods as P
from meterbill.operators import aggregates as A
from meterbill.operators.current import PAYLOAD, counted_usage

VERSION_COLUMNS = ["id", *PAYLOAD, "valid_from", "valid_to"]
ADJUSTMENT_KEYS = ["vc_year", "vc_month", "client_id", "unit_of_measure", "type_id", "price", "unpriced"]


def version_history(raw: DataFrame) -> DataFrame:
    """The versions of each usage id: values, ``valid_from``, and ``valid_to`` (NULL while valid).

    All rows of an id with one load time are a delivery. Exact repeats count once.
    A delivery whose rows disagree gives no version, but ends the one before. One that
    repeats the valid values changes nothing. Rows are first reduced to one per
    delivery, so the window over an id never holds more rows than there were loads.
    """
    payload = F.struct(*PAYLOAD)
    deliveries = raw.where(F.col("loaded_at").isNotNull()).groupBy("id", "loaded_at").agg(F.min(payload).alias("least"), F.max(payload).alias("values"))
    deliveries = deliveries.select("id", "loaded_at", "values", (~F.col("least").eqNullSafe(F.col("values"))).alias("conflict"))
    in_order = Window.partitionBy("id").orderBy("loaded_at")
    before = F.lag(F.struct("values", "conflict")).over(in_order)
    repeats = before.isNotNull() & ~before["conflict"] & ~F.col("conflict") & before["values"].eqNullSafe(F.col("values"))
    changes = deliveries.withColumn("repeats", repeats).where(~F.col("repeats"))
    versions = changes.withColumn("valid_to", F.lead("loaded_at").over(in_order)).where(~F.col("conflict"))
    return versions.select("id", "values.*", F.col("loaded_at").alias("valid_from"), "valid_to")


def adjustments(raw: DataFrame, billed_until: str, year: int, month: int) -> DataFrame:
    """What late usage and corrections change in the bill items of months up to (year, month).

    Compares the usage counted when only rows loaded up to ``billed_until`` existed with
    the usage counted now. Ids without a later row count alike in both, so only the
    others are read in full. One row per item group whose quantity or cost changed:
    a missing price is 0 and ``unpriced``; quantity and cost are now minus then.
    """
    then = F.col("loaded_at") <= F.expr(f"TIMESTAMP_NTZ '{billed_until}'")
    versions = raw.join(raw.where(~then).select("id").distinct(), "id", "left_semi")
    groups = None
    for state, sign in ((counted_usage(versions), F.positive), (counted_usage(versions.where(then)), F.negative)):
        signed = A.item_groups(A.with_usage_period(state), A.PERIOD_KEYS + A.ITEM_KEYS).select(
            "vc_year", "vc_month", "client_id", "unit_of_measure", "type_id", "price",
            sign("quantity").alias("quantity"), sign("cost").alias("cost"),
        )
        groups = signed if groups is None else groups.unionByName(signed)
    billed = P.month_index(F.col("vc_year"), F.col("vc_month")) <= year * 12 + month - 1
    changed = groups.where(billed).withColumns({"unpriced": F.col("price").isNull(), "price": F.coalesce("price", M.zero_price())})
    changed = changed.groupBy(*ADJUSTMENT_KEYS).agg(M.sum_quantity().alias("quantity"), M.sum_cost().alias("cost"))
    return changed.where("quantity != 0 OR cost != 0")

"""Missing prices: finding unpriced item groups, excluding clients, and the log.

A missing price never stops a run.  Depending on the billing policy the
unpriced usage is billed at 0, or the client's bill is held back, and the
unpriced groups go to the missing-price log with the source they came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import money as M
from meterbill.functions.names import LOCAL, normalized_alias, normalized_source

LOG_COLUMNS = S.MISSING_PRICE_LOG.fieldNames()


def unpriced_groups(items: DataFrame) -> DataFrame:
    """Item groups whose price is missing (price 0 is free, not missing)."""
    return items.where(F.col("price").isNull())


def exclude_unpriced_clients(items: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop every group of a client (per period, when ``keys`` says so) that has an unpriced group.

    The unpriced clients are aggregated first, so the anti join's right side
    has one row per client; adaptive execution broadcasts it when it turns
    out small and splits a skewed client otherwise.
    """
    keys = keys or ["client_id"]
    bad = unpriced_groups(items).select(*keys).distinct()
    return items.join(bad, keys, "left_anti")


def _first_key(unit: str = "unit_of_measure", type_: str = "type_id") -> Column:
    # Lowest unit, then lowest type, NULLs last.
    return F.struct(
        F.col(unit).isNull().alias("u_null"), F.col(unit).alias("u"),
        F.col(type_).isNull().alias("t_null"), F.col(type_).alias("t"),
    )


def first_unpriced_per_client(groups: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each client's first unpriced group: lowest unit, then type, NULLs last.

    A min-aggregation over a sort key, not a window, so a client with very many
    groups is reduced map-side instead of being sorted in one task.
    """
    keys = keys or ["client_id"]
    rest = [c for c in groups.columns if c not in keys]
    first = unpriced_groups(groups).groupBy(*keys).agg(
        F.min(F.struct(_first_key().alias("k"), *[F.col(c) for c in rest])).alias("m")
    )
    return first.select(*keys, *[F.col(f"m.{c}").alias(c) for c in rest])


def missing_price_log(unpriced: DataFrame, source: str, link: str | None = LOCAL) -> DataFrame:
    """Log rows for unpriced groups (carrying vc_year, vc_month) with provenance."""
    return unpriced.select(
        F.col("vc_year").cast(S.PERIOD).alias("u_year"),
        F.col("vc_month").cast(S.PERIOD).alias("u_month"),
        "client_id", "type_id", "first_ud", "last_ud",
        F.col("quantity").cast(S.SUMMED_QUANTITY).alias("quantity"),
        "unit_of_measure", F.col("c_times").cast(S.COUNT).alias("c_times"),
        F.lit(source).cast(S.TEXT).alias("um_schema"),
        F.lit(link).cast(S.TEXT).alias("db_link"),
    )


def missing_price_messages(log: DataFrame) -> DataFrame:
    """One readable line per log row, for operators."""
    ts = "yyyy-MM-dd HH:mm:ss"
    message = F.format_string(
        "Client %s: no price for type %s in %s-%s, %s rows from %s to %s, quantity %s of unit %s",
        F.col("client_id").cast("string"),
        F.col("type_id").cast("string"),
        F.col("u_year").cast("string"),
        F.lpad(F.col("u_month").cast("string"), 2, "0"),
        F.col("c_times").cast("string"),
        F.date_format("first_ud", ts),
        F.date_format("last_ud", ts),
        F.col("quantity").cast("decimal(38,6)").cast("string"),
        F.col("unit_of_measure").cast("string"),
    )
    return log.withColumn("message", message)


def normalize_log(log: DataFrame) -> DataFrame:
    """One spelling per source and connection, then exact repeats kept once."""
    return log.withColumns(
        {"um_schema": normalized_source(F.col("um_schema")), "db_link": normalized_alias(F.col("db_link"))}
    ).dropDuplicates()


def corrections_summary(raw: DataFrame) -> DataFrame:
    """Per current month, client and type: unpriced rows later priced, and rows still unpriced.

    For each id the first and the current version are found in one
    aggregation; ids whose first or current rows disagree, or whose current
    row has no usage time, are left out.
    """
    from meterbill.operators.current import PAYLOAD, _LONG_MAX, _load_micros

    payload = F.struct(*[F.col(c) for c in PAYLOAD])
    later_first = F.coalesce(-_load_micros(), F.lit(_LONG_MAX))
    earlier_first = F.coalesce(_load_micros(), F.lit(_LONG_MAX))
    g = raw.groupBy("id").agg(
        F.max(F.struct(F.col("loaded_at").alias("k"), payload.alias("p"))).alias("cur_hi"),
        F.min(F.struct(later_first.alias("k"), payload.alias("p"))).alias("cur_lo"),
        F.min(F.struct(earlier_first.alias("k"), payload.alias("p"))).alias("first_lo"),
        F.max(F.struct((-earlier_first).alias("k"), payload.alias("p"))).alias("first_hi"),
    )
    g = g.where(
        F.col("cur_hi.p").eqNullSafe(F.col("cur_lo.p"))
        & F.col("first_hi.p").eqNullSafe(F.col("first_lo.p"))
        & F.col("cur_hi.p.u_date").isNotNull()
    )
    filled = F.col("first_lo.p.price").isNull() & F.col("cur_hi.p.price").isNotNull()
    still_open = F.col("cur_hi.p.price").isNull()
    cur_date = F.col("cur_hi.p.u_date")
    out = (
        g.select(
            F.year(cur_date).cast(S.PERIOD).alias("vc_year"),
            F.month(cur_date).cast(S.PERIOD).alias("vc_month"),
            F.col("cur_hi.p.client_id").alias("client_id"),
            F.col("cur_hi.p.type_id").alias("type_id"),
            filled.alias("filled"),
            still_open.alias("open"),
        )
        .where(F.col("filled") | F.col("open"))
        .groupBy("vc_year", "vc_month", "client_id", "type_id")
        .agg(F.count_if("filled").alias("filled_rows"), F.count_if("open").alias("open_rows"))
    )
    return out


def unbilled_revenue_estimate(counted: DataFrame) -> DataFrame:
    """Revenue held up by missing prices, each unpriced row priced at the last known price.

    The reference price of an unpriced row is the price of the latest priced
    row of the same client, type and unit not after it (ties: greatest id).
    The running search is split by hour so that a client holding a large
    share of the usage is spread over many tasks: within an hour a running
    ``last(price, ignorenulls)`` finds it (priced rows sort before unpriced
    ones at the same instant); rows with no priced row earlier in their hour
    take the latest priced row of an earlier hour, carried forward over a
    table of one row per key and hour, whose size per key is bounded by the
    hours with usage, not by the rows.
    """
    from pyspark.sql import Window

    key = ["client_id", "type_id", "unit_of_measure"]
    usage = counted.withColumns(
        {
            "vc_year": F.year("u_date").cast(S.PERIOD),
            "vc_month": F.month("u_date").cast(S.PERIOD),
            "hour": F.date_trunc("hour", "u_date"),
        }
    )
    in_hour = (
        Window.partitionBy(*key, "hour")
        .orderBy(F.col("u_date"), F.col("price").isNull(), F.col("id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = usage.withColumn("hour_ref", F.last(F.col("price"), ignorenulls=True).over(in_hour))
    last_priced = F.when(F.col("price").isNotNull(), F.struct("u_date", "id", "price"))
    hourly = usage.groupBy(*key, "hour").agg(F.max(last_priced).alias("last_priced"))
    earlier = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carry = hourly.select(
        *key, "hour",
        F.last(F.col("last_priced"), ignorenulls=True).over(earlier)["price"].alias("carried_ref"),
    )
    unpriced = rows.where(F.col("price").isNull()).join(carry, [*key, "hour"], "left")
    ref = F.coalesce(F.col("hour_ref"), F.col("carried_ref"))
    est = (F.col("quantity") * ref).cast(S.LINE_COST)
    return unpriced.groupBy("vc_year", "vc_month", "client_id").agg(
        F.count(F.lit(1)).alias("unpriced_rows"),
        F.coalesce(F.sum(est).cast(S.COST), F.lit(0).cast(S.COST)).alias("estimated_cost"),
        F.count_if(ref.isNull()).alias("unestimated_rows"),
    )

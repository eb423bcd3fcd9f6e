"""Revenue over all clients: reports, forecasts, price lists, reasons for changes, and where all usage went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import money as M
from meterbill.functions import periods as P
from meterbill.operators.current import BILLABLE, counted_usage_between
from meterbill.operators.medians import lower_median

#: Months that a forecast looks back from the month it is for, and months on which forecasts are tried out.
HISTORY, TRIALS = 12, 6

SERIES = ["client_id", "type_id", "unit_of_measure"]


def revenue_report(counted: DataFrame) -> DataFrame:
    """Revenue per type and month, per month (type NULL) and per year (month and type NULL).

    ``clients`` counts distinct clients. Usage is reduced to one row per client, type and
    month, then to one per client and month, then per client and year; so each level
    counts rows instead of keeping sets of clients, and usage is grouped once.
    """
    sums = [F.sum("usage_rows").alias("usage_rows"), F.sum("unpriced_rows").alias("unpriced_rows"), M.sum_cost().alias("cost")]
    usage = P.with_period_columns(counted).withColumns({"cost": M.line_cost(), "usage_rows": F.lit(1), "unpriced_rows": F.col("price").isNull().cast("int")})
    by_client = usage.groupBy("vc_year", "vc_month", "type_id", "client_id").agg(*sums).checkpoint()
    report = None
    for keys in (["vc_year", "vc_month", "type_id"], ["vc_year", "vc_month"], ["vc_year"]):
        by_client = by_client.groupBy(*keys, "client_id").agg(*sums)
        level = by_client.groupBy(*keys).agg(F.count("*").alias("clients"), *sums)
        report = level if report is None else report.unionByName(level, allowMissingColumns=True)
    return report.select("vc_year", "vc_month", "type_id", "clients", "usage_rows", "unpriced_rows", "cost")


def _middle(costs: Column, n: int) -> Column:
    """The median of a client's last ``n`` months."""
    ordered = F.array_sort(F.slice(costs, 1, n))
    return (ordered[(n - 1) // 2] + ordered[n // 2]) / 2


def _mean(costs: Column, n: int) -> Column:
    return F.aggregate(F.slice(costs, 1, n), F.lit(0.0), lambda a, b: a + b) / n


def _forecasts(costs: Column) -> dict[str, Column]:
    """Ways to forecast the next month from an array of the last HISTORY months, latest first."""
    return {
        "last": costs[0],
        **{f"mean_{n}": _mean(costs, n) for n in (2, 3, 6, HISTORY)},
        **{f"median_{n}": _middle(costs, n) for n in (3, 4, 6, HISTORY)},
    }


def forecast_client_costs(raw: DataFrame, year: int, month: int) -> DataFrame:
    """``client_id, last_cost, forecast_cost`` for (year, month), from usage before it.

    Lists clients with usage in the twelve months before. Each way of forecasting is
    tried on the last TRIALS months, as if they were still to come. The one whose median
    error over all clients was smallest makes the forecast; repeating last month's cost
    is one of them.
    """
    first = P.months_before(year, month, HISTORY + TRIALS)
    usage = P.with_period_columns(counted_usage_between(raw, first, P.months_before(year, month, 1))).withColumn("cost", M.line_cost())
    ago = (year * 12 + month - 1 - P.month_index(F.col("vc_year"), F.col("vc_month"))).alias("ago")
    monthly = usage.groupBy("client_id", ago).agg(M.sum_cost().alias("cost"))
    # At most one entry for each month.
    clients = monthly.groupBy("client_id").agg(F.map_from_entries(F.collect_list(F.struct("ago", "cost"))).alias("by_month")).checkpoint()
    every = F.transform(F.sequence(F.lit(1), F.lit(HISTORY + TRIALS)), lambda i: F.coalesce(F.try_element_at("by_month", i), F.lit(0).cast(S.COST)))
    used = F.transform(F.sequence(F.lit(1), F.lit(HISTORY + TRIALS)), lambda i: F.map_contains_key("by_month", i))
    clients = clients.select("client_id", every.alias("exact"), used.alias("used")).withColumn("costs", F.col("exact").cast("array<double>"))

    trials = clients.select(F.explode(F.sequence(F.lit(1), F.lit(TRIALS))).alias("trial"), "costs", "used")
    known = F.exists(F.slice("used", F.col("trial") + 1, F.lit(HISTORY)), lambda x: x)
    trials = trials.where(known).select(F.col("costs")[F.col("trial") - 1].alias("actual"), F.slice("costs", F.col("trial") + 1, F.lit(HISTORY)).alias("costs"))
    errors = trials.agg(*[F.percentile_approx(F.abs(f - F.col("actual")), 0.5, 10_000).alias(name) for name, f in _forecasts(F.col("costs")).items()]).first().asDict()
    best = min(errors, key=lambda name: float("inf") if errors[name] is None else errors[name])

    recent = F.exists(F.slice("used", 1, HISTORY), lambda x: x)
    return clients.where(recent).select("client_id", F.col("exact")[0].alias("last_cost"), _forecasts(F.slice("costs", 1, HISTORY))[best].alias("forecast_cost"))


def price_history(counted: DataFrame) -> DataFrame:
    """The prices each client was charged for a type and unit, in order, with the time and usage of each.

    Missing and free prices neither start nor end one. A price that returns after
    another counts anew. Runs of equal prices are found within days first and joined
    across days then, so that no task has to order all usage of a large client.
    """
    priced = counted.where("price != 0").withColumn("day", F.to_date("u_date"))

    def runs(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        """Number the runs of equal prices within ``keys``."""
        in_order = Window.partitionBy(*keys).orderBy(*order)
        new = F.when(F.col("price").eqNullSafe(F.lag("price").over(in_order)), 0).otherwise(1)
        return rows.withColumn("new", new).withColumn("price_no", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        sums = [F.min("first_usage_date").alias("first_usage_date"), F.max("last_usage_date").alias("last_usage_date"), F.sum("usage_rows").alias("usage_rows")]
        return rows.groupBy(*keys, "price_no", "price").agg(*sums)

    usage = priced.select(*SERIES, "day", "id", "price", F.col("u_date").alias("first_usage_date"), F.col("u_date").alias("last_usage_date"), F.lit(1).alias("usage_rows"))
    daily = joined(runs(usage, [*SERIES, "day"], ["first_usage_date", "id"]), [*SERIES, "day"]).withColumnRenamed("price_no", "part")
    return joined(runs(daily, SERIES, ["day", "part"]), SERIES).select(*SERIES, "price_no", "price", "first_usage_date", "last_usage_date", "usage_rows")


def revenue_changes(raw: DataFrame, year: int, month: int) -> DataFrame:
    """Why each type's revenue in (year, month) differs from the month before.

    Usage of a client, type and unit that began or ended counts whole. For the rest,
    the change in quantity counts at the earlier usual price, and the change of the
    usual price at the new quantity; ``other_effect`` is what remains, as when prices
    differ within a month. The usual price is the median over a month's usage.
    Unpriced usage is left out. The five parts add up to ``cost - prev_cost``.
    """
    usage = P.with_period_columns(counted_usage_between(raw, P.months_before(year, month, 1), (year, month)).where(F.col("price").isNotNull()))
    usage = usage.withColumns({"cost": M.line_cost(), "now": F.col("vc_month") == month})
    series = usage.groupBy(*SERIES, "now").agg(M.sum_quantity().alias("quantity"), M.sum_cost().alias("cost"))
    series = series.join(lower_median(usage, [*SERIES, "now"], "price", "usual"), [*SERIES, "now"])
    before, after = (series.where(F.col("now") == now).select(*SERIES, *[F.col(c).alias(f"{name}_{c}") for c in ("quantity", "cost", "usual")]) for now, name in ((False, "old"), (True, "new")))
    both = before.join(after, SERIES, "full_outer")

    zero = F.lit(0).cast(S.COST)
    old, new = F.coalesce("old_cost", zero), F.coalesce("new_cost", zero)
    started, stopped = F.col("old_cost").isNull(), F.col("new_cost").isNull()
    more = (F.col("new_quantity") - F.col("old_quantity")).cast(S.SUMMED_QUANTITY)
    dearer = (F.col("new_usual") - F.col("old_usual")).cast(S.AMOUNT)
    volume, price = F.coalesce(M.priced(more, F.col("old_usual")), zero), F.coalesce(M.priced(F.col("new_quantity"), dearer), zero)
    parts = both.select(
        "type_id", old.alias("prev_cost"), new.alias("cost"), F.when(started, new).otherwise(zero).alias("started"), F.when(stopped, F.negative(old)).otherwise(zero).alias("stopped"),
        volume.alias("volume_effect"), price.alias("price_effect"), F.when(started | stopped, zero).otherwise(M.minus(M.minus(M.minus(new, old), volume), price)).alias("other_effect"),
    )
    return parts.groupBy("type_id").agg(*[M.sum_cost(c).alias(c) for c in parts.columns[1:]])


def usage_outcomes(raw: DataFrame) -> DataFrame:
    """Where every delivered row went, per usage month: ``vc_year, vc_month, outcome, usage_rows, cost``.

    The first that applies of: 'superseded' by a later load; 'conflict' with a row of the
    same load; 'repeat' of an equal row; 'incomplete'; 'held' back with its client's month
    for a missing price; 'billed'. Equal rows are counted before anything is joined.
    """
    columns = S.USAGE_COLUMNS
    distinct = raw.groupBy(*columns).agg(F.count("*").alias("copies"))
    latest = distinct.groupBy("id", "loaded_at").agg(F.count("*").alias("variants")).groupBy("id").agg(F.max(F.struct("loaded_at", "variants")).alias("latest"))
    copies = distinct.join(latest, "id").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    incomplete = F.lit(False)
    for c in BILLABLE:
        incomplete = incomplete | F.col(c).isNull()
    outcome = (
        F.when(F.col("loaded_at") < F.col("latest.loaded_at"), "superseded").when(F.col("latest.variants") > 1, "conflict").when(F.col("copy") > 1, "repeat").when(incomplete, "incomplete")
    )
    rows = P.with_period_columns(copies.withColumns({"outcome": outcome, "cost": M.line_cost()}))
    keys = ["vc_year", "vc_month", "client_id"]
    # By client and month, few rows are left to tell held ones from billed ones.
    sums = [F.count("*").alias("usage_rows"), F.coalesce(M.sum_cost(), F.lit(0).cast(S.COST)).alias("cost")]
    months = rows.groupBy(*keys, "outcome").agg(*sums, F.max(F.col("price").isNull()).alias("unpriced"))
    outcome = F.coalesce("outcome", F.when(F.col("unpriced"), "held").otherwise("billed"))
    return months.groupBy("vc_year", "vc_month", outcome.alias("outcome")).agg(F.sum("usage_rows").alias("usage_rows"), M.sum_cost().alias("cost"))

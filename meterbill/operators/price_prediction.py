"""Predicting a price for unpriced usage from the priced usage around it.

The price of a usage row follows its client, usage type and unit of measure
and changes seldom over time.  The prediction for an unpriced row is
therefore the most common price of the same client, type and unit in the
nearest calendar month that has priced rows ('client' basis).  A client that
was never priced for the type in that unit takes its own most common price
for the type in any unit ('client_type' basis: a client's price for a type
is mostly the same across units), and failing that the price most clients
pay for the type and unit ('type' basis), each again from the nearest month.
A tie between an earlier and a later month goes to the earlier one, the
price already in force.  Rows with none of these get no prediction.

The model is learned by aggregation only.  Priced rows are first counted per
key, month and price, which Spark combines inside each task, so a client
holding a large share of the usage adds one partial row per task and price.
The nearest-month search then runs over tables of one row per key and month,
whose size is bounded by the number of months, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbill import schema as S

KEY = ["client_id", "type_id", "unit_of_measure"]
CLIENT_TYPE_KEY = ["client_id", "type_id"]
TYPE_KEY = ["type_id", "unit_of_measure"]


def month_index(date: str = "u_date") -> Column:
    """Months since year 0, so that month distances are differences."""
    return (F.year(date) * 12 + F.month(date) - 1).alias("mi")


def price_counts(priced: DataFrame) -> DataFrame:
    """Training statistics: rows and latest use per client, type, unit, month and price."""
    return priced.groupBy(*KEY, month_index(), "price").agg(
        F.count(F.lit(1)).alias("n"), F.max("u_date").alias("last_seen")
    )


def client_prices(counts: DataFrame) -> DataFrame:
    """Most common price per client, type, unit and month; ties go to the latest used, then the higher."""
    best = F.max(F.struct("n", "last_seen", "price"))
    return counts.groupBy(*KEY, "mi").agg(best["price"].alias("price"), F.sum("n").alias("support"))


def client_type_prices(counts: DataFrame) -> DataFrame:
    """Most common price per client, type and month over all units; ties as in ``client_prices``."""
    per_price = counts.groupBy(*CLIENT_TYPE_KEY, "mi", "price").agg(
        F.sum("n").alias("n"), F.max("last_seen").alias("last_seen")
    )
    best = F.max(F.struct("n", "last_seen", "price"))
    return per_price.groupBy(*CLIENT_TYPE_KEY, "mi").agg(best["price"].alias("price"), F.sum("n").alias("support"))


def type_prices(counts: DataFrame) -> DataFrame:
    """Price paid by the most clients per type, unit and month; then most rows, latest used, higher."""
    per_price = counts.groupBy(*TYPE_KEY, "mi", "price").agg(
        F.count(F.lit(1)).alias("clients"), F.sum("n").alias("n"), F.max("last_seen").alias("last_seen")
    )
    best = F.max(F.struct("clients", "n", "last_seen", "price"))
    return per_price.groupBy(*TYPE_KEY, "mi").agg(best["price"].alias("price"), F.sum("n").alias("support"))


def nearest_month(model: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """For each (keys, mi) of ``wanted``, the model price of the same keys in the nearest month.

    Model and wanted months are put in one list per key; a running last and
    first non-null model entry give the nearest month before and after.  A
    model row sorts before a wanted row of the same month, so that month
    itself is found at distance 0.  Returns keys, mi, price, support, month_gap.
    """
    entry = F.struct(F.col("mi").alias("at"), "price", "support")
    modelled = model.select(*keys, "mi", entry.alias("m"))
    no_entry = F.lit(None).cast(modelled.schema["m"].dataType)
    listed = modelled.unionByName(wanted.select(*keys, "mi", no_entry.alias("m")))
    order = [F.col("mi"), F.col("m").isNull()]
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    found = listed.select(
        *keys, "mi", "m",
        F.last("m", ignorenulls=True).over(upto).alias("before"),
        F.first("m", ignorenulls=True).over(onward).alias("after"),
    ).where(F.col("m").isNull())
    gap_before = F.col("mi") - F.col("before.at")
    gap_after = F.col("after.at") - F.col("mi")
    use_before = F.col("before").isNotNull() & (F.col("after").isNull() | (gap_before <= gap_after))
    pick = F.when(use_before, F.col("before")).otherwise(F.col("after"))
    return found.select(
        *keys, "mi",
        pick["price"].alias("price"),
        pick["support"].alias("support"),
        F.when(use_before, gap_before).otherwise(F.when(F.col("after").isNotNull(), -gap_after)).alias("month_gap"),
    )


def predict_prices(counted: DataFrame, unpriced: DataFrame | None = None) -> DataFrame:
    """Predicted price for every unpriced row, learned from the priced rows of ``counted``.

    ``counted`` is current usage with billing fields present; ``unpriced``
    defaults to its rows without a price.  ``month_gap`` is the distance in
    months to the month the price came from (negative: a later month);
    ``support`` is the number of priced rows in that month behind it.
    """
    priced = counted.where(F.col("price").isNotNull())
    if unpriced is None:
        unpriced = counted.where(F.col("price").isNull())
    rows = unpriced.select("id", *KEY, "u_date", "quantity", month_index())
    counts = price_counts(priced)

    wanted = rows.select(*KEY, "mi").distinct()
    by_client = nearest_month(client_prices(counts), wanted, KEY)
    missed = by_client.where(F.col("price").isNull()).select(*KEY, "mi")
    by_client_type = nearest_month(client_type_prices(counts), missed.select(*CLIENT_TYPE_KEY, "mi").distinct(), CLIENT_TYPE_KEY)
    still_missed = missed.join(
        by_client_type.where(F.col("price").isNotNull()).select(*CLIENT_TYPE_KEY, "mi"), [*CLIENT_TYPE_KEY, "mi"], "left_anti"
    )
    by_type = nearest_month(type_prices(counts), still_missed.select(*TYPE_KEY, "mi").distinct(), TYPE_KEY)

    def renamed(df: DataFrame, keys: list[str], tag: str) -> DataFrame:
        return df.select(
            *keys, "mi", F.col("price").alias(f"{tag}_price"), F.col("support").alias(f"{tag}_support"),
            F.col("month_gap").alias(f"{tag}_gap"),
        )

    joined = (
        rows.join(renamed(by_client, KEY, "c"), [*KEY, "mi"], "left")
        .join(renamed(by_client_type, CLIENT_TYPE_KEY, "ct"), [*CLIENT_TYPE_KEY, "mi"], "left")
        .join(renamed(by_type, TYPE_KEY, "t"), [*TYPE_KEY, "mi"], "left")
    )
    levels = [("c", "client"), ("ct", "client_type"), ("t", "type")]

    def first_found(value) -> Column:
        """``value(tag, name)`` of the first level that found a price."""
        out = None
        for tag, name in levels:
            found = F.col(f"{tag}_price").isNotNull()
            out = F.when(found, value(tag, name)) if out is None else out.when(found, value(tag, name))
        return out

    price = first_found(lambda tag, _: F.col(f"{tag}_price")).cast(S.AMOUNT)
    return joined.select(
        "id", *KEY, "u_date", "quantity",
        price.alias("predicted_price"),
        first_found(lambda _, name: F.lit(name)).alias("basis"),
        first_found(lambda tag, _: F.col(f"{tag}_gap")).cast(S.PERIOD).alias("month_gap"),
        first_found(lambda tag, _: F.col(f"{tag}_support")).alias("support"),
        (F.col("quantity") * price).cast(S.LINE_COST).alias("predicted_cost"),
    )


def holdout_accuracy(counted: DataFrame, fraction: float = 0.1, seed: int = 7, by: list[str] | None = None) -> DataFrame:
    """Accuracy on priced rows whose price is hidden: counts, exact-match rate and errors.

    The held-out rows are chosen by a hash of their id, so the split is the
    same on every run and every retry.  The model learns from the other
    priced rows only.  One row overall, or one per value of ``by`` (columns
    of the prediction, such as ``basis`` and ``month_gap``).
    """
    buckets = 10_000
    held = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    priced = counted.where(F.col("price").isNotNull()).withColumn("held", held)
    train = priced.where(~F.col("held")).drop("held")
    test = priced.where(F.col("held")).drop("held")
    by = by or []
    pred = predict_prices(train, test).select("id", "predicted_price", "basis", *[c for c in by if c != "basis"])
    scored = test.select("id", "price").join(pred, "id")
    err = F.abs(F.col("predicted_price") - F.col("price"))
    exact = F.count_if(F.col("predicted_price") == F.col("price"))
    measures = [
        F.count(F.lit(1)).alias("held_out"),
        F.count("predicted_price").alias("predicted"),
        exact.alias("exact"),
        (exact / F.count(F.lit(1))).alias("exact_rate"),
        F.count_if(F.col("basis") == "type").alias("by_type"),
        F.avg(err.cast("double")).alias("mean_abs_error"),
        F.max(err).alias("max_abs_error"),
    ]
    return scored.groupBy(*by).agg(*measures) if by else scored.agg(*measures)

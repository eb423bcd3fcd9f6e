"""Move bills of earlier runs into a bill store, and set aside what doesn't belong there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbill import schema as S
from meterbill.operators.missing_prices import normalize_log
from meterbill.operators.stored_bills import duplicate_bills
from meterbill.plans.period_tables import PeriodTables, StoredTable
from meterbill.plans.store import BILLS, STORED, BillStore
from meterbill.session import new_work_dir

#: The bill tables with the reason why a row was set aside.
SET_ASIDE = {t: StoredTable(t, T.StructType([T.StructField("reason", S.TEXT), *STORED[t].schema.fields]), STORED[t].partitions) for t in BILLS}


def with_reasons(totals: DataFrame, subtotals: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """The bill tables with their billed period and a ``reason``, NULL for rows that can stay.

    Of several bills of a client and month, all but the one with the least id are
    'repeated'. A row without a parent is an 'orphan'. Every other row shares the
    reason of its parent, and so does what lies below it.
    """
    repeated = duplicate_bills(totals).select("client_id", "bt_year", "bt_month", "min_id")
    keyed = totals.join(repeated, ["client_id", "bt_year", "bt_month"], "left")
    levels = {"bill_total": keyed.withColumn("reason", F.when(F.col("id") > F.col("min_id"), "repeated")).select(*totals.columns, "reason")}
    for name, rows, parent, key in (("bill_subtotal", subtotals, "bill_total", "bill_total_id"), ("bill_item", items, "bill_subtotal", "bill_subtotal_id")):
        above = levels[parent].select(F.col("id").alias(key), "bt_year", "bt_month", F.col("reason").alias("above"), F.lit(True).alias("found"))
        reason = F.when(F.col("found").isNull(), "orphan").otherwise(F.col("above"))
        levels[name] = rows.join(above, key, "left").withColumn("reason", reason).select(*rows.columns, "bt_year", "bt_month", "reason")
    return levels


def migrate(spark: SparkSession, root: str, totals: DataFrame, subtotals: DataFrame, items: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    """Fill the store at ``root``/bills, and tables of all other rows at ``root``/set_aside; returns the latter.

    Rows keep their ids and values, also where the levels of a bill don't add up. The
    log gets one spelling of each source and loses repeated rows. Both places are
    replaced whole, so a repeated run gives the same tables.
    """
    path = new_work_dir(spark, "stored-bills")
    levels = {}
    for name, rows in with_reasons(totals, subtotals, items).items():
        rows.write.parquet(f"{path}/{name}")
        levels[name] = spark.read.schema(rows.schema).parquet(f"{path}/{name}")
    aside = PeriodTables(spark, f"{root}/set_aside", SET_ASIDE)
    aside.replace(aside.write({t: levels[t].where("reason IS NOT NULL") for t in BILLS}), dict.fromkeys(BILLS))
    moved = {t: levels[t].where("reason IS NULL").drop("reason") for t in BILLS}
    BillStore(spark, f"{root}/bills").publish(moved | {"log_missing_prices": normalize_log(log)}, None, note="imported")
    return aside.read_all()

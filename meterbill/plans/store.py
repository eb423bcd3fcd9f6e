"""The bill store: totals, subtotals, items and the missing-price log, replaced together.

All four are partitioned by billed year and month (see ``plans.period_tables``).
A run writes the full new contents of every month it touches, has them checked,
and then makes them visible with one entry in the store's log.  Readers see
the bills of before or after a run, never a mix, and a run that stops early
leaves the store as it was.  One writer per store is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbill import schema as S
from meterbill.operators.keys import next_ids
from meterbill.plans.period_tables import Period, PeriodTables, StoredTable


def _stored(name: str, schema: T.StructType, partitions: tuple[str, str]) -> StoredTable:
    fields = [f for f in schema.fields if f.name not in partitions]
    return StoredTable(name, T.StructType([*fields, *(T.StructField(p, S.PERIOD) for p in partitions)]), partitions)


BILLS = ("bill_total", "bill_subtotal", "bill_item")
STORED = {
    "bill_total": _stored("bill_total", S.BILL_TOTAL, ("bt_year", "bt_month")),
    "bill_subtotal": _stored("bill_subtotal", S.BILL_SUBTOTAL, ("bt_year", "bt_month")),  # in their parent's period
    "bill_item": _stored("bill_item", S.BILL_ITEM, ("bt_year", "bt_month")),
    "log_missing_prices": _stored("log_missing_prices", S.MISSING_PRICE_LOG, ("u_year", "u_month")),
}

#: Usage records and the items that they are billed in; quantities as wide as in the other tables.
BILL_LINE = T.StructType([
    S.USAGE["id"], S.USAGE["client_id"], S.USAGE["unit_of_measure"], S.USAGE["type_id"], S.USAGE["u_date"],
    T.StructField("quantity", S.SUMMED_QUANTITY), S.USAGE["price"], T.StructField("cost", S.COST), T.StructField("bill_item_id", S.ID),
])
WITH_LINES = STORED | {"bill_line": _stored("bill_line", BILL_LINE, ("bt_year", "bt_month"))}


class CheckFailed(RuntimeError):
    """New contents violate a key or required-column check; nothing was published."""


class BillStore:
    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StoredTable] = STORED):
        """``tables`` is STORED, or WITH_LINES for a store that also keeps the usage behind each item."""
        self.tables = PeriodTables(spark, root, tables)

    def read(self, table: str) -> DataFrame:
        """A stored table as currently published (empty before any run)."""
        return self.tables.read(table)

    def read_all(self) -> dict[str, DataFrame]:
        """All tables as one and the same run left them."""
        return self.tables.read_all()

    def next_ids(self) -> dict[str, int]:
        """One above the greatest stored id of each bill table."""
        bills = self.read_all()
        found = next_ids({t: bills[t] for t in BILLS})
        return {t: found.get(t, 1) for t in BILLS}

    def publish(self, contents: dict[str, DataFrame], periods: Iterable[Period] | None, check: Callable[[dict[str, DataFrame]], None] | None = None, note: str | None = None) -> str:
        """Replace ``periods`` (None: all) of all tables with ``contents``, their full new contents.

        ``check`` receives the written tables and may raise ``CheckFailed`` before
        anything becomes visible.  ``note`` tells later runs what this one was.
        Returns the run's name.
        """
        run = self.tables.write({t: contents[t] for t in self.tables.tables})
        if check is not None:
            check({t: self.tables.written(run, t) for t in STORED})
        self.tables.replace(run, dict.fromkeys(self.tables.tables, periods), note)
        return run

    def runs(self) -> DataFrame:
        """Published runs: run, note, year, month."""
        return self.tables.log().where(F.col("table") == "bill_total").select("run", "note", "year", "month")

"""The current-usage table: one row per usage id, laid out by usage month, kept up to date by loads.

Each load (a batch of newly arrived rows, or a streaming micro-batch) is
merged by id: an index tells which months hold the load's ids (see
``plans.id_index``), their stored versions are read back from there, the
latest version wins (ids whose latest rows disagree are kept with a flag and
not shown, as in ``current.dedup_latest``), and only the usage months touched by old or new
versions are rewritten.  A correction can move an id to another month; both
months are rewritten.  Months that end up empty are emptied explicitly.

The merge is idempotent: applying a load again gives the same table, since
its rows are then already stored.  The months that a load changes and the
greatest ``loaded_at`` applied are recorded together (see
``plans.period_tables``), so a stop at any point neither loses nor doubles a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbill import schema as S
from meterbill.functions import periods as P
from meterbill.operators.current import latest_versions
from meterbill.plans.id_index import PLACE, PLACES, find_places, moved_places, periods_in
from meterbill.plans.period_tables import PeriodTables, StoredTable
from meterbill.session import matched, tasks_for, written

STORED = T.StructType([*S.USAGE.fields, T.StructField("vc_year", S.PERIOD), T.StructField("vc_month", S.PERIOD)])
#: As stored: ambiguous ids have a flag, and usage without a date lies in year 0, month 0.
_KEPT = T.StructType([*S.USAGE.fields, T.StructField("conflict", T.BooleanType()), *STORED.fields[-2:]])


class CurrentUsage:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = PeriodTables(spark, root, {"usage": StoredTable("usage", _KEPT, ("vc_year", "vc_month")), "places": PLACES})

    def read(self) -> DataFrame:
        """The current row of every unambiguous id."""
        rows = self.tables.read("usage").where("not conflict").select(*STORED.fieldNames())
        undated = rows.where("vc_year = 0").withColumns({c: F.lit(None).cast(S.PERIOD) for c in S.USAGE_PERIOD})
        return rows.where("vc_year > 0").union(undated)  # a plain column, so that a month's filter still picks its partition

    def applied_watermark(self) -> str | None:
        """The greatest loaded_at of every load applied so far (None before the first)."""
        return self.tables.log().agg(F.max("note")).first()[0]

    def merge(self, rows: DataFrame) -> list[tuple[int, int]]:
        """Upsert ``rows`` (raw usage) by id; returns the usage months rewritten, (0, 0) for usage without a date."""
        new = written(rows.select(*S.USAGE_COLUMNS), "usage-load")
        stored = self.tables.snapshot()
        tasks = tasks_for(new)
        ids = written(new.select("id").repartition(tasks, "id").distinct(), "usage-ids")
        places = written(find_places(stored, ids), "usage-places")
        held = periods_in(places, PLACE)
        old = matched(stored.read("usage", held), ids, "left_semi", "id")
        versions = old.select(*S.USAGE_COLUMNS, "conflict").unionByName(new.withColumn("conflict", F.lit(False)))
        latest = latest_versions(versions.repartition(tasks, "id"))
        run = self.tables.write({"usage": P.with_period_columns(latest).fillna(0, list(S.USAGE_PERIOD))})
        merged = self.tables.written(run, "usage")
        touched = sorted({*held, *periods_in(merged, S.USAGE_PERIOD)})
        if touched:
            keep = matched(stored.read("usage", touched), ids, "left_anti", "id")
            index, blocks = moved_places(stored, places, merged.select("id", *(F.col(c).alias(p) for c, p in zip(S.USAGE_PERIOD, PLACE, strict=True))), tasks)
            self.tables.write({"usage": keep, "places": index}, run)
            latest = new.agg(F.max("loaded_at").cast("string")).first()[0]
            self.tables.replace(run, {"usage": touched, "places": blocks}, note=max(latest, self.applied_watermark() or latest))
        return touched


def incremental_load(spark: SparkSession, store_root: str, raw: DataFrame, watermark: str | None = None) -> CurrentUsage:
    """Apply every raw row loaded after the store's watermark (or ``watermark`` when given)."""
    store = CurrentUsage(spark, store_root)
    applied = store.applied_watermark()
    rows = raw
    if applied is not None:
        rows = raw.where(F.col("loaded_at") > F.expr(f"TIMESTAMP_NTZ '{applied}'"))
    elif watermark is not None:
        rows = raw.where(F.col("loaded_at") > F.expr(f"TIMESTAMP_NTZ '{watermark}'"))
    store.merge(rows)
    return store

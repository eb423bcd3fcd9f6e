"""Stored usage versions and bill adjustments, kept up to date by runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbill import schema as S
from meterbill.functions import periods as P
from meterbill.operators.current import PAYLOAD
from meterbill.operators.history import ADJUSTMENT_KEYS, VERSION_COLUMNS, adjustments, version_history
from meterbill.plans.id_index import PLACE, PLACES, find_places, moved_places, periods_in
from meterbill.plans.period_tables import PeriodTables, StoredTable
from meterbill.session import matched, tasks_for, written

_LOAD_MONTH = ("from_year", "from_month")
_PERIODS = [T.StructField(x, S.PERIOD) for x in _LOAD_MONTH]
_VERSION = T.StructType([S.USAGE["id"], *(S.USAGE[c] for c in PAYLOAD), T.StructField("valid_from", S.STAMP), T.StructField("valid_to", S.STAMP)])


class UsageHistory:
    """Every version of each usage record, partitioned by the month in which it was loaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = PeriodTables(spark, root, {"versions": StoredTable("versions", T.StructType([*_VERSION.fields, *_PERIODS]), _LOAD_MONTH), "places": PLACES})

    def read(self) -> DataFrame:
        return self.tables.read("versions").select(*VERSION_COLUMNS)

    def valid_at(self, time: str) -> DataFrame:
        """The usage records as they were known at a time."""
        at = F.expr(f"TIMESTAMP_NTZ '{time}'")
        return self.read().where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("id", *PAYLOAD)

    def add(self, raw: DataFrame) -> None:
        """Add the loads after the last one added: new versions, and an end for those that they replace.

        Loads are added whole and in order of ``loaded_at``, so adding one again changes
        nothing. An id's valid version is all that its next one depends on. Only the
        months of replaced and new versions are read and written; an index tells which hold
        an id's last version.
        """
        last = self.tables.log().agg(F.max("note")).first()[0]
        new = raw if last is None else raw.where(F.col("loaded_at") > F.expr(f"TIMESTAMP_NTZ '{last}'"))
        latest = new.agg(F.max("loaded_at").cast("string")).first()[0]
        if latest is None:
            return
        stored = self.tables.snapshot()
        tasks = tasks_for(new)
        ids = written(new.select("id").repartition(tasks, "id").distinct(), "version-ids")
        places = written(find_places(stored, ids), "version-places")
        valid = matched(stored.read("versions", periods_in(places, PLACE)).where(F.col("valid_to").isNull()), ids, "left_semi", "id")
        # The valid version stands for the id's earlier deliveries.
        earlier = valid.select("id", *PAYLOAD, F.col("valid_from").alias("loaded_at"))
        versions = version_history(earlier.unionByName(new.select(*earlier.columns)).repartition(tasks, "id"))
        run = self.tables.write({"versions": P.with_period_columns(versions, "valid_from", _LOAD_MONTH)})
        changed = self.tables.written(run, "versions")
        months = periods_in(changed, _LOAD_MONTH)
        others = matched(stored.read("versions", months), changed, "left_anti", "id", "valid_from")
        last_month = changed.repartition(tasks, "id").groupBy("id").agg(F.max(F.struct(*(F.col(c).alias(p) for c, p in zip(_LOAD_MONTH, PLACE, strict=True)))).alias("place"))
        index, blocks = moved_places(stored, places, last_month.select("id", "place.*"), tasks)
        self.tables.write({"versions": others, "places": index}, run)
        self.tables.replace(run, {"versions": months, "places": blocks}, note=latest)


_LINES = T.StructType([
    T.StructField("billed_until", S.TEXT), T.StructField("up_to", S.TEXT), T.StructField("client_id", S.ID), T.StructField("unit_of_measure", S.CODE),
    T.StructField("type_id", S.CODE), T.StructField("price", S.AMOUNT), T.StructField("unpriced", T.BooleanType()),
    T.StructField("quantity", S.SUMMED_QUANTITY), T.StructField("cost", S.COST), T.StructField("vc_year", S.PERIOD), T.StructField("vc_month", S.PERIOD),
])


class Adjustments:
    """Correction lines for bills already issued; the bills stay as they are.

    A run is told by what was billed: usage loaded up to a time, for months up to
    one. Repeating it replaces its lines and leaves those of other runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.tables = PeriodTables(spark, root, {"lines": StoredTable("lines", _LINES, ("vc_year", "vc_month"))})

    def read(self) -> DataFrame:
        return self.tables.read("lines")

    def of_run(self, billed_until: str, year: int, month: int) -> DataFrame:
        mine = (F.col("billed_until") == billed_until) & (F.col("up_to") == f"{year:04d}-{month:02d}")
        return self.read().where(mine).select(*ADJUSTMENT_KEYS, "quantity", "cost")

    def issue(self, raw: DataFrame, billed_until: str, year: int, month: int) -> None:
        """Store the lines that ``operators.history.adjustments`` finds."""
        run = {"billed_until": F.lit(billed_until), "up_to": F.lit(f"{year:04d}-{month:02d}")}
        lines = written(adjustments(raw, billed_until, year, month), "adjustments").withColumns(run)
        stored = self.read()
        mine = (F.col("billed_until") == run["billed_until"]) & (F.col("up_to") == run["up_to"])
        months = stored.where(mine).select("vc_year", "vc_month").union(lines.select("vc_year", "vc_month")).distinct()
        others = stored.where(~mine).join(F.broadcast(months), ["vc_year", "vc_month"], "left_semi")  # a row for each month
        self.tables.replace(self.tables.write({"lines": others.unionByName(lines)}), {"lines": periods_in(months, S.USAGE_PERIOD)})

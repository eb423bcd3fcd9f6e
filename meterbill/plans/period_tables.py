"""Tables of monthly partitions that change together.

Files are written once, each run's in a folder of its own, and never change::

    data/run=R/table=T/year=Y/month=M/...
    log/...                                 one small file for each change

A change is one file in the log.  It names, for every table and month that it
replaces, the run that holds the new rows.  The file appears at once or not at
all, so readers see all of a change or nothing of it, and a run that stops
before leaves the tables as they were.  Files of replaced months stay until
someone deletes their run's folder; readers that began earlier still use them.
One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Period = tuple[int | None, int | None]

_FOLDERS = [T.StructField("run", T.StringType()), T.StructField("table", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
_LOG = "number long, run string, table string, year int, month int, filled boolean, note string"


@dataclass(frozen=True)
class StoredTable:
    name: str
    schema: T.StructType  # stored columns, partition columns last
    partitions: tuple[str, str]  # year, month

    @property
    def data_fields(self) -> list[T.StructField]:
        return [f for f in self.schema.fields if f.name not in self.partitions]


class PeriodTables:
    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StoredTable]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables

    # -- writing ----------------------------------------------------------
    def write(self, contents: dict[str, DataFrame], run: str | None = None) -> str:
        """Write the new rows of some tables in one job, not yet visible; returns the run's name.

        With ``run``, they are added to those that this run wrote before.
        """
        run = run or f"r{uuid.uuid4().hex}"
        stacked = None
        for name, rows in contents.items():
            table = self.tables[name]
            year, month = table.partitions
            part = rows.select(*[f.name for f in table.data_fields], F.lit(name).alias("table"), F.col(year).alias("year"), F.col(month).alias("month"))
            stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
        stacked.write.mode("append").partitionBy("table", "year", "month").parquet(f"{self.root}/data/run={run}")
        return run

    def written(self, run: str, name: str) -> DataFrame:
        """A table's rows in a run, visible or not."""
        return self._open(name, [f"{self.root}/data/run={run}"]).where(F.col("table") == name).select(*self._columns(name))

    def replace(self, run: str, periods_of: dict[str, Iterable[Period] | None], note: str | None = None) -> None:
        """Make a run's rows the whole content of the given periods of each table, all at once.

        A period without rows in the run becomes empty. None stands for all periods.
        """
        every = [f"{self.root}/data/run={run}"]
        found = self.spark.read.schema(T.StructType(_FOLDERS)).option("basePath", f"{self.root}/data").parquet(*every)
        filled = {tuple(r) for r in found.select("table", "year", "month").distinct().collect()}
        latest = self._latest()
        number = 1 + max((r.number for r in latest), default=0)
        every_period = {(y, m) for _, y, m in filled} | {(r.year, r.month) for r in latest}
        rows = [
            (number, run, name, y, m, (name, y, m) in filled, note)
            for name, periods in periods_of.items()
            for y, m in dict.fromkeys(every_period if periods is None else periods)
        ]
        if rows:
            self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").json(f"{self.root}/log")

    # -- reading ----------------------------------------------------------
    def log(self) -> DataFrame:
        """Every change: number, run, table, year, month, filled (with any rows), note."""
        try:
            return self.spark.read.schema(_LOG).json(f"{self.root}/log")
        except AnalysisException:  # nothing was written yet
            return self.spark.createDataFrame([], _LOG)

    def _latest(self) -> list:
        """The last change of each month of each table; so many rows at most."""
        last = F.max(F.struct("number", "run", "filled")).alias("last")
        return self.log().groupBy("table", "year", "month").agg(last).select("table", "year", "month", "last.*").collect()

    def _open(self, name: str, paths: list[str]) -> DataFrame:
        schema = T.StructType([*self.tables[name].data_fields, *_FOLDERS])
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*paths)

    def _columns(self, name: str) -> list:
        year, month = self.tables[name].partitions
        source = {year: "year", month: "month"}
        return [F.col(source.get(f.name, f.name)).alias(f.name) for f in self.tables[name].schema.fields]

    def snapshot(self) -> Snapshot:
        """All tables as one change left them, whatever is written later."""
        folder = {None: "__HIVE_DEFAULT_PARTITION__"}
        paths: dict[str, dict[Period, str]] = {name: {} for name in self.tables}
        for r in self._latest():
            if r.filled:
                paths[r.table][r.year, r.month] = f"{self.root}/data/run={r.run}/table={r.table}/year={folder.get(r.year, r.year)}/month={folder.get(r.month, r.month)}"
        return Snapshot(self, paths)

    def read_all(self) -> dict[str, DataFrame]:
        """Every table of one snapshot."""
        now = self.snapshot()
        return {name: now.read(name) for name in self.tables}

    def read(self, name: str) -> DataFrame:
        """One table; to compare several, take them from one snapshot."""
        return self.snapshot().read(name)


class Snapshot:
    def __init__(self, tables: PeriodTables, paths: dict[str, dict[Period, str]]):
        self._tables, self._paths = tables, paths

    def read(self, name: str, periods: Iterable[Period] | None = None) -> DataFrame:
        """A table's rows. Of ``periods``, if given; then the files of others aren't even listed."""
        paths = self._paths[name]
        found = sorted(paths[p] for p in (paths if periods is None else set(periods)) if p in paths)
        if not found:
            return self._tables.spark.createDataFrame([], self._tables.tables[name].schema)
        return self._tables._open(name, found).select(*self._tables._columns(name))

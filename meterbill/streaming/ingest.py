"""Continuous ingestion of usage loads with Structured Streaming.

New usage files are read as a stream.  Each micro-batch is merged by id
into the current-usage table (see ``plans.current_store``), and the month
tables derived from it, running client totals and open missing-price
alerts, are recomputed for exactly the usage months the batch touched.
The stream's checkpoint records which files were taken; a micro-batch
replayed after a stop is merged again with the same result, so a restart
neither loses nor doubles a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbill import schema as S
from meterbill.functions import money as M
from meterbill.operators.current import billable
from meterbill.plans import sinks
from meterbill.plans.current_store import CurrentUsage
from meterbill.sources.tables import refuse_absent, with_stand_ins

MONTH = ["vc_year", "vc_month"]

TOTALS = T.StructType([
    T.StructField("client_id", S.ID), T.StructField("first_usage_date", S.STAMP),
    T.StructField("last_usage_date", S.STAMP), T.StructField("cost", S.COST),
    T.StructField("vc_year", S.PERIOD), T.StructField("vc_month", S.PERIOD),
])
ALERTS = T.StructType([
    T.StructField("client_id", S.ID), T.StructField("unit_of_measure", S.CODE), T.StructField("type_id", S.CODE),
    T.StructField("first_ud", S.STAMP), T.StructField("last_ud", S.STAMP),
    T.StructField("quantity", S.SUMMED_QUANTITY), T.StructField("c_times", S.COUNT),
    T.StructField("vc_year", S.PERIOD), T.StructField("vc_month", S.PERIOD),
])


def month_totals(current: DataFrame) -> DataFrame:
    """Per usage month and client: first and last use and cost over counted rows."""
    counted = billable(current)
    return counted.withColumn("cost", M.line_cost()).groupBy(*MONTH, "client_id").agg(
        F.min("u_date").alias("first_usage_date"), F.max("u_date").alias("last_usage_date"), M.sum_cost().alias("cost")
    )


def missing_price_alerts(current: DataFrame) -> DataFrame:
    """Per usage month, client, unit and type: the counted rows still without a price."""
    unpriced = billable(current).where(F.col("price").isNull())
    return unpriced.groupBy(*MONTH, "client_id", "unit_of_measure", "type_id").agg(
        F.min("u_date").alias("first_ud"), F.max("u_date").alias("last_ud"),
        M.sum_quantity().alias("quantity"), F.count(F.lit(1)).alias("c_times"),
    )


class UsageStream:
    """Folders of one ingestion: current usage, month totals, alerts, stream checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.current = CurrentUsage(spark, f"{self.root}/current")
        self.totals_path = f"{self.root}/month_totals"
        self.alerts_path = f"{self.root}/missing_price_alerts"

    def _refresh(self, months: list[tuple]) -> None:
        dated = [m for m in months if m != (0, 0)]
        if not dated:
            return
        cond = F.lit(False)
        for y, m in dated:
            cond = cond | ((F.col("vc_year") == y) & (F.col("vc_month") == m))
        current = self.current.read().where(cond)
        for path, schema, build in (
            (self.totals_path, TOTALS, month_totals),
            (self.alerts_path, ALERTS, missing_price_alerts),
        ):
            rows = build(current).select(*schema.fieldNames())
            sinks.replace_partitions(self.spark, rows, path, schema, MONTH, dated)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch handler: merge the batch, then refresh the months it touched."""
        touched = self.current.merge(batch)
        self._refresh(touched)

    def run(self, source_dir: str, pattern: str | None = None, files_per_batch: int | None = None) -> None:
        """Read every file of ``source_dir`` not yet taken and stop; a later call resumes.

        All files are taken that reading the folder as a table takes, whatever their
        names; ``pattern`` restricts them. A file that lacks a usage column stops the stream.
        """
        reader = self.spark.readStream.schema(with_stand_ins(S.USAGE))
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = refuse_absent(reader.parquet(source_dir).select(*S.USAGE_COLUMNS), "usages")
        query = (
            stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def read_totals(self) -> DataFrame:
        return sinks.read_partitioned_or_empty(self.spark, self.totals_path, TOTALS)

    def read_alerts(self) -> DataFrame:
        return sinks.read_partitioned_or_empty(self.spark, self.alerts_path, ALERTS)

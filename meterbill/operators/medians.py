"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``keys`` and ``name``, the exact median of ``value`` in each group; the lower middle one of an even number.

    ``percentile`` would keep all different values of a group in one task. Here values
    are counted by steps of about one percent first. Only the step that holds the
    median is then looked at value by value.
    """
    size = F.abs(F.col(value)).cast("double")
    step = F.signum(F.col(value)) * F.floor(F.log1p(size * 1_000_000) * 100)
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("n"), F.first(step).alias("step"))
    steps = counts.groupBy(*keys, "step").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    before, middle = F.sum("n").over(group.orderBy("step")) - F.col("n"), F.floor((F.sum("n").over(group) + 1) / 2)
    steps = steps.withColumns({"before": before, "middle": middle}).where("before < middle AND middle <= before + n")
    inside = counts.join(steps.select(*keys, "step", (F.col("middle") - F.col("before")).alias("place")), [*keys, "step"])
    reached = F.sum("n").over(group.orderBy("value"))
    return inside.withColumn("reached", reached).where("reached >= place AND reached - n < place").select(*keys, F.col("value").alias(name))

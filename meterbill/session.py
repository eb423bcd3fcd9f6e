"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Rows that a task sorts, groups or joins at once. Adaptive execution merges partitions by their compressed bytes, which can be very many rows.
TASK_ROWS = 500_000


def local_session(app: str = "meterbill", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects.

    On a cluster, build the session with the cluster's own settings instead and
    keep the three that matter here: UTC session time zone (stored timestamps
    carry no zone, the zone only matters for conversions), adaptive execution,
    and ``spark.checkpoint.dir`` on shared storage.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate results and staged outputs there, so that a lost
    executor never loses them.  On a cluster the setting must be present, as
    a machine-local folder would not be shared; only a local-mode session
    without it gets a fresh temporary folder of its own.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_KEY} is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="meterbill-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/meterbill/{purpose}/{uuid.uuid4().hex}"


def tasks_for(*tables: DataFrame) -> int:
    """Into how many tasks to split the rows of some stored tables, so that a task's memory doesn't grow with them."""
    rows = sum(t.count() for t in tables)
    return max(1, -(-rows // TASK_ROWS), min(tables[0].sparkSession.sparkContext.defaultParallelism, rows * 10 // TASK_ROWS))


def matched(rows: DataFrame, others: DataFrame, how: str, *keys: str) -> DataFrame:
    """``rows`` joined to ``others`` (both stored) in tasks of bounded size; ``how`` is left_semi or left_anti."""
    tasks = tasks_for(rows, others)
    return rows.repartition(tasks, *keys).join(others.select(*keys).repartition(tasks, *keys), list(keys), how)


def written(df: DataFrame, purpose: str, partitions: Sequence[str] = ()) -> DataFrame:
    """``df`` written to a new work folder and read back: computed once, and safe from lost executors.

    With ``partitions``, a filter on these columns opens only the files of its own values.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""The index of usage ids: loads open the months they change and no others."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_of
from meterbill import session
from meterbill.jobs.usage import usages
from meterbill.operators.current import dedup_latest
from meterbill.plans.current_store import CurrentUsage
from meterbill.plans.history_store import UsageHistory
from meterbill.plans.id_index import BLOCK_BITS
from meterbill.plans.period_tables import PeriodTables, Snapshot

FAR = 5 << BLOCK_BITS  # an id in another block


def _usage(spark, *rows):
    """Made-up usage rows: id, usage date, quantity, load date."""
    named = spark.createDataFrame(rows, "id long, u_date string, quantity int, loaded_at string")
    date, load = (F.col(c).cast("timestamp_ntz").alias(c) for c in ("u_date", "loaded_at"))
    one = F.lit(1).cast("long")
    amounts = F.col("quantity").cast("decimal(18,6)").alias("quantity"), F.lit(2).cast("decimal(18,6)").alias("price")
    return named.select("id", one.alias("client_id"), one.alias("type_id"), date, amounts[0], one.alias("unit_of_measure"), amounts[1], load)


def _state(store):
    return [(r.id, r.vc_year, r.vc_month, int(r.quantity)) for r in store.read().orderBy("id").collect()]


def _index(store):
    return [(r.id, r.in_year, r.in_month) for r in store.tables.read("places").orderBy("id").collect()]


def test_a_load_opens_only_the_months_it_changes(spark, workdir, monkeypatch):
    store = CurrentUsage(spark, workdir)
    store.merge(_usage(spark, (-3, "2024-01-05", 1, "2024-05-01"), (1, "2024-02-05", 1, "2024-05-01"), (2, "2024-03-05", 1, "2024-05-01"), (FAR, "2024-04-05", 1, "2024-05-01")))
    opened, read = {"usage": set(), "places": set()}, Snapshot.read

    def watched(self, name, periods=None):
        rows = read(self, name, periods)
        opened[name] |= {tuple(int(x.split("=")[1]) for x in file.split("/")[-3:-1]) for file in rows.inputFiles()}
        return rows

    monkeypatch.setattr(Snapshot, "read", watched)
    # Usage 1 moves from February to May; March, April and the far block stay closed.
    store.merge(_usage(spark, (1, "2024-05-02", 7, "2024-06-01"), (4, "2024-01-09", 1, "2024-06-01")))
    assert opened == {"usage": {(2024, 1), (2024, 2)}, "places": {(0, 0)}}
    monkeypatch.undo()
    assert _state(store) == [(-3, 2024, 1, 1), (1, 2024, 5, 7), (2, 2024, 3, 1), (4, 2024, 1, 1), (FAR, 2024, 4, 1)]
    assert _index(store) == [row[:3] for row in _state(store)]


def test_a_stopped_load_is_applied_whole_by_the_next_run(spark, workdir, monkeypatch):
    store = CurrentUsage(spark, workdir)
    store.merge(_usage(spark, (1, "2024-01-05", 1, "2024-02-01"), (2, "2024-01-05", 1, "2024-02-01")))
    before, index = _state(store), _index(store)
    second = _usage(spark, (1, "2024-02-05", 3, "2024-03-01"), (3, None, 1, "2024-03-01"))

    def stop(*args, **more):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(PeriodTables, "replace", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.merge(second)
    assert (_state(store), _index(store)) == (before, index)
    for _ in range(2):  # the second time changes nothing
        store.merge(second)
        assert _state(store) == [(1, 2024, 2, 3), (2, 2024, 1, 1), (3, None, None, 1)]
        assert _index(store) == [(1, 2024, 2), (2, 2024, 1), (3, 0, 0)]


def test_index_agrees_with_the_table_after_many_loads(spark, workdir):
    raw, store = usages(spark, data_dir("odd")), CurrentUsage(spark, workdir)
    for first, last in (("2000", "2023-09"), ("2023-09", "2024-04"), ("2024-04", "2100")):
        store.merge(raw.where(f"loaded_at >= '{first}' AND loaded_at < '{last}'"))
    assert rows_of(store.read().drop("vc_year", "vc_month")) == rows_of(dedup_latest(raw).select(*raw.columns))
    assert rows_of(store.tables.read("places").select("id", "in_year", "in_month")) == rows_of(store.tables.read("usage").select("id", "vc_year", "vc_month"))


@pytest.mark.parametrize("table", ["usage", "versions"])
def test_a_task_takes_few_rows_however_large_a_load_is(spark, workdir, monkeypatch, table):
    monkeypatch.setattr(session, "TASK_ROWS", 400, raising=False)
    raw = usages(spark, data_dir("sf0.001"))
    assert raw.count() > 4000
    if table == "usage":
        tables, add = (store := CurrentUsage(spark, workdir)).tables, store.merge
    else:
        tables, add = (store := UsageHistory(spark, workdir)).tables, store.add
    for rows in (raw.where("loaded_at < '2024-03'"), raw.where("loaded_at >= '2024-03'")):
        add(rows)
    for name in (table, "places"):
        # A task's files of one write have its number and the write's id in their names.
        files = tables.read(name).groupBy(F.regexp_extract(F.input_file_name(), r"(part-\d+-[0-9a-f-]+)", 1)).count()
        assert files.agg(F.max("count")).first()[0] < 600

"""Bill store: reruns replace their scope, ids continue, readers never see half a run."""

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from meterbill import schema as S
from meterbill.plans.billing import Policy
from meterbill.plans.period_tables import PeriodTables
from meterbill.plans.rebill import backfill
from meterbill.plans.runs import run_month, run_month_with_lines
from meterbill.plans.store import BillStore
from test_fixture import ROWS


def _usage(spark, rows=ROWS):
    return spark.createDataFrame(rows, S.USAGE)


def _snapshot(store):
    return {t: sorted(map(tuple, store.read(t).collect()), key=str) for t in
            ("bill_total", "bill_subtotal", "bill_item", "log_missing_prices")}


def test_rerun_replaces_instead_of_adding(spark, workdir):
    usage = _usage(spark)
    run_month(spark, usage, workdir, 2021, 3, Policy.ZERO_FILL)
    first = BillStore(spark, workdir)
    counts = {t: len(v) for t, v in _snapshot(first).items()}
    max_ids = first.next_ids()
    run_month(spark, usage, workdir, 2021, 3, Policy.ZERO_FILL)
    again = BillStore(spark, workdir)
    assert {t: len(v) for t, v in _snapshot(again).items()} == counts == {
        "bill_total": 5, "bill_subtotal": 9, "bill_item": 12, "log_missing_prices": 3}
    assert again.read("bill_total").agg(F.min("id")).first()[0] >= max_ids["bill_total"]


def test_links_and_partitions(spark, workdir):
    run_month(spark, _usage(spark), workdir, 2021, 3, Policy.SKIP_CLIENT)
    store = BillStore(spark, workdir)
    totals, subs, items = (store.read(t) for t in ("bill_total", "bill_subtotal", "bill_item"))
    assert subs.join(totals, subs.bill_total_id == totals.id, "left_anti").count() == 0
    assert items.join(subs, items.bill_subtotal_id == subs.id, "left_anti").count() == 0
    assert {(r.bt_year, r.bt_month) for r in items.select("bt_year", "bt_month").distinct().collect()} == {(2021, 3)}
    log = store.read("log_missing_prices").collect()
    assert {(r.um_schema, r.db_link) for r in log} == {("USAGES", "LOCAL")}


def test_one_client_rerun_keeps_other_clients(spark, workdir):
    usage = _usage(spark)
    run_month(spark, usage, workdir, 2021, 3, Policy.ZERO_FILL)
    before = {r.client_id: r for r in BillStore(spark, workdir).read("bill_total").collect()}
    clients = spark.createDataFrame([(1,)], "client_id long")
    run_month(spark, usage, workdir, 2021, 3, Policy.ZERO_FILL, clients=clients)
    after = {r.client_id: r for r in BillStore(spark, workdir).read("bill_total").collect()}
    assert set(after) == set(before)
    for c in (2, 3, 4, 5):
        assert after[c] == before[c]
    assert after[1].id != before[1].id and after[1].cost == before[1].cost


def test_log_emptied_when_prices_arrive(spark, workdir):
    run_month(spark, _usage(spark), workdir, 2021, 3, Policy.ZERO_FILL)
    priced = [r[:6] + (D("1"), datetime(2021, 4, 3)) if r[6] is None else r for r in ROWS]
    run_month(spark, _usage(spark, ROWS + priced), workdir, 2021, 3, Policy.ZERO_FILL)
    assert BillStore(spark, workdir).read("log_missing_prices").count() == 0


def test_readers_see_a_run_whole_or_not_at_all(spark, workdir, monkeypatch):
    usage = _usage(spark)
    run_month(spark, usage, workdir, 2021, 3, Policy.ZERO_FILL)
    store = BillStore(spark, workdir)
    before, reader = _snapshot(store), store.read_all()
    replace = PeriodTables.replace

    def stop(*args, **more):
        raise RuntimeError("stopped")

    monkeypatch.setattr(PeriodTables, "replace", stop)  # everything is written, nothing is visible yet
    with pytest.raises(RuntimeError, match="stopped"):
        run_month(spark, usage, workdir, 2021, 3, Policy.SKIP_CLIENT)
    assert _snapshot(BillStore(spark, workdir)) == before
    monkeypatch.setattr(PeriodTables, "replace", replace)
    run_month(spark, usage, workdir, 2021, 3, Policy.SKIP_CLIENT)
    after = _snapshot(BillStore(spark, workdir))
    assert all(after[t] != before[t] for t in after)
    # A reader that began before the run still has all of the old bills.
    assert {t: sorted(map(tuple, df.collect()), key=str) for t, df in reader.items()} == before


def test_an_early_month_that_arrives_last_keeps_ids_in_order(spark, workdir):
    store = BillStore(spark, workdir)
    rows = [(m * 1000 + r[0], r[1], r[2], r[3].replace(year=2021, month=m), *r[4:]) for m in (1, 2, 3) for r in ROWS if r[3] and r[3].day < 28]
    usage = _usage(spark, rows)
    assert len(backfill(spark, store, usage.where("month(u_date) != 2"), Policy.ZERO_FILL)) == 2
    january = {r.id for r in store.read("bill_total").where("bt_month = 1").collect()}
    assert len(backfill(spark, store, usage, Policy.ZERO_FILL)) == 2  # February, and March again
    for table in ("bill_total", "bill_subtotal", "bill_item"):
        ids = {m: [r.id for r in store.read(table).where(f"bt_month = {m}").collect()] for m in (1, 2, 3)}
        assert max(ids[1]) < min(ids[2]) and max(ids[2]) < min(ids[3])
    assert {r.id for r in store.read("bill_total").where("bt_month = 1").collect()} == january
    assert backfill(spark, store, usage, Policy.ZERO_FILL) == []


def test_lines_add_up_to_their_items(spark, workdir):
    usage = _usage(spark)
    for _ in range(2):  # a rerun replaces bills and lines together
        tables = run_month_with_lines(spark, usage, workdir, 2021, 3).read_all()
        sums = tables["bill_line"].groupBy("bill_item_id").agg(F.min("u_date"), F.max("u_date"), F.sum("quantity"), F.sum("cost"))
        items = tables["bill_item"].select("id", "first_usage_date", "last_usage_date", "quantity", "cost")
        assert rows_of(sums) == rows_of(items)
        assert {r.id for r in tables["bill_line"].collect()} == {1, 2, 3, 4, 14, 15, 17}  # clients 2 and 3 lack prices

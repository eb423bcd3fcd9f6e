"""Usage versions, adjustments, reviews and moved bills: hand-made rows, and laws that hold on the sample tables."""

from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_of
from meterbill import schema as S
from meterbill.jobs.usage import usages
from meterbill.operators.current import PAYLOAD, counted_usage, dedup_latest
from meterbill.operators.medians import lower_median
from meterbill.operators.reports import monthly_client_costs
from meterbill.operators.review import review_month
from meterbill.plans.history_store import Adjustments, UsageHistory
from meterbill.plans.migrate import migrate
from meterbill.plans.store import BILLS, BillStore
from meterbill.sources.tables import read_named

MAY, JUNE, JULY = datetime(2024, 5, 2), datetime(2024, 6, 2), datetime(2024, 7, 2)


def _usage(spark, *rows):
    """Made-up usage of client 1: id, type, date, quantity, price, load; all in unit 1."""
    full = [(i, 1, t, d, None if q is None else D(q), 1, None if p is None else D(p), at) for i, t, d, q, p, at in rows]
    return spark.createDataFrame(full, S.USAGE)


def test_versions_of_corrected_repeated_and_conflicting_usage(spark, workdir):
    day = datetime(2024, 4, 3)
    rows = [
        (1, 10, day, "1", None, MAY), (1, 10, day, "1", None, MAY), (1, 10, day, "1", "2", JUNE),  # repeated, then priced
        (2, 10, day, "1", "2", MAY), (2, 10, day, "1", "2", JUNE), (2, 10, day, "3", "2", JULY),  # delivered again unchanged
        (3, 10, day, "1", "2", MAY), (3, 10, day, "1", "2", JUNE), (3, 10, day, "9", "2", JUNE), (3, 10, day, "1", "2", JULY),  # a conflict between equal versions
        (4, 10, None, None, "2", JULY),
    ]
    expected = {(1, MAY, JUNE), (1, JUNE, None), (2, MAY, JULY), (2, JULY, None), (3, MAY, JUNE), (3, JULY, None), (4, JULY, None)}
    raw = _usage(spark, *rows)
    history = UsageHistory(spark, workdir)
    for until in (MAY, JUNE, JUNE, JULY):  # one load after another, one of them twice
        history.add(raw.where(F.col("loaded_at") <= F.lit(until)))
        known = {(i, a, None if b and b > until else b) for i, a, b in expected if a <= until}
        assert {(r.id, r.valid_from, r.valid_to) for r in history.read().collect()} == known


def test_history_gives_the_usage_known_at_any_time(spark, workdir):
    raw = usages(spark, data_dir("odd"))
    history = UsageHistory(spark, workdir)
    for month in ("2023-09", "2024-03", "2026-01"):
        history.add(raw.where(f"loaded_at < TIMESTAMP_NTZ '{month}-01 00:00:00'"))
    for time in ("2023-03-02 04:00:00", "2024-02-29 00:00:00", "2024-07-01 00:00:00", "2026-01-01 00:00:00"):
        known = dedup_latest(raw.where(f"loaded_at <= TIMESTAMP_NTZ '{time}'")).select("id", *PAYLOAD)
        assert rows_of(history.valid_at(time)) == rows_of(known)


def test_adjustments_add_up_to_the_change_of_each_client_month(spark, workdir):
    raw = usages(spark, data_dir("odd"))
    store = Adjustments(spark, workdir)
    store.issue(raw, "2024-07-01 00:00:00", 2024, 5)
    store.issue(raw, "2024-03-01 00:00:00", 2024, 1)
    kept = rows_of(store.read())
    store.issue(raw, "2024-03-01 00:00:00", 2024, 1)  # again: replaced, not added
    assert rows_of(store.read()) == kept
    for until, year, month in (("2024-07-01 00:00:00", 2024, 5), ("2024-03-01 00:00:00", 2024, 1)):
        lines = {tuple(r[:3]): r[3] for r in store.of_run(until, year, month).groupBy("vc_year", "vc_month", "client_id").agg(F.sum("cost")).collect()}
        cost = {}
        for sign, state in ((1, raw), (-1, raw.where(f"loaded_at <= TIMESTAMP_NTZ '{until}'"))):
            for r in monthly_client_costs(counted_usage(state)).collect():
                if (r.vc_year, r.vc_month) <= (year, month):
                    cost[r.vc_year, r.vc_month, r.client_id] = cost.get((r.vc_year, r.vc_month, r.client_id), 0) + sign * r.cost
        assert {k: v for k, v in lines.items() if v} == {k: v for k, v in cost.items() if v}


def test_a_supplied_price_and_a_moved_date_give_lines(spark, workdir):
    raw = _usage(spark, (1, 10, datetime(2024, 4, 3), "2", None, MAY), (1, 10, datetime(2024, 4, 3), "2", "5", JUNE),
                 (2, 20, datetime(2024, 4, 4), "1", "3", MAY), (2, 20, datetime(2024, 5, 4), "1", "3", JUNE), (3, 30, datetime(2024, 4, 5), "1", "1", MAY))
    store = Adjustments(spark, workdir)
    store.issue(raw, "2024-05-31 00:00:00", 2024, 5)
    found = {(r.vc_month, r.type_id, r.unpriced, r.price, r.quantity, r.cost) for r in store.of_run("2024-05-31 00:00:00", 2024, 5).collect()}
    assert found == {(4, 10, True, 0, -2, 0), (4, 10, False, 5, 2, 10), (4, 20, False, 3, -1, -3), (5, 20, False, 3, 1, 3)}


def test_review_finds_outliers_repeats_and_silent_types(spark):
    rows = [(i, 10, datetime(2024, m, 3), str(q), "1", JULY) for i, (m, q) in enumerate([(1, 1), (2, -2), (3, 3), (3, 900)])]  # lower median: 2
    rows += [(10, 10, datetime(2024, 4, 3), "200", "1", JULY), (11, 10, datetime(2024, 4, 4), "-201", "1", JULY), (12, 10, datetime(2024, 4, 4), "-201", "2", JULY)]
    rows += [(20 + m, 20, datetime(2024, m, 3), "4", "2", JULY) for m in (1, 2, 3)]  # no usage in April
    rows += [(30 + m, 30, datetime(2024, m, 3), "4", "2", JULY) for m in (1, 3)]  # not regular
    found = {(r.finding, r.type_id, r.unit_of_measure, r.id, r.cost) for r in review_month(_usage(spark, *rows), 2024, 4).collect()}
    assert found == {("outlier", 10, 1, 11, -201), ("outlier", 10, 1, 12, -402), ("repeat", 10, 1, 12, -402), ("silent", 20, None, None, 8)}


def test_lower_median_is_exact(spark):
    groups = {1: [3], 2: [5, 1], 3: [0, 0, 0, 7], 4: [-5, -1, 2, -3], 5: list(range(1000, 2001)), 6: [10**11, 10**11 + 1, 10**11 + 2]}
    rows = [(g, D(v) + D("0.000001")) for g, values in groups.items() for v in values] + [(1, None), (7, None)]
    found = lower_median(spark.createDataFrame(rows, "g int, v decimal(18,6)"), ["g"], "v", "m")
    assert {r.g: r.m for r in found.collect()} == {g: sorted(v)[(len(v) - 1) // 2] + D("0.000001") for g, v in groups.items()}


def test_every_stored_bill_row_is_moved_or_set_aside(spark, workdir):
    sources = {t: read_named(spark, data_dir("odd"), t) for t in (*BILLS, "log_missing_prices")}
    aside = migrate(spark, workdir, *sources.values())
    moved = BillStore(spark, f"{workdir}/bills").read_all()
    for t in BILLS:
        columns = sources[t].columns
        assert rows_of(moved[t].select(*columns).unionAll(aside[t].select(*columns))) == rows_of(sources[t])
    assert moved["bill_subtotal"].join(moved["bill_total"], F.expr("bill_total_id") == moved["bill_total"]["id"], "left_anti").isEmpty()
    assert moved["bill_item"].join(moved["bill_subtotal"], F.expr("bill_subtotal_id") == moved["bill_subtotal"]["id"], "left_anti").isEmpty()
    before = {t: rows_of(df) for t, df in moved.items()}
    migrate(spark, workdir, *sources.values())
    assert {t: rows_of(df) for t, df in BillStore(spark, f"{workdir}/bills").read_all().items()} == before

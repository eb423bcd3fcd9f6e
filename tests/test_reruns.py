"""Reruns, backfills, publishing and ids over the sample tables, checked against brute force."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_of, rows_of_duck
from meterbill.jobs import billing, reports, stored
from meterbill.jobs.sql import COUNTED_USAGE_CTE, LINE_COST
from meterbill.jobs.usage import usages
from meterbill.plans import rebill
from meterbill.plans.store import BillStore
from meterbill.sources.tables import read_named

TABLES = ["usages", "bill_total", "bill_subtotal", "bill_item", "log_missing_prices"]
SCALE = "sf0.001"


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(SCALE)}/{t}.parquet'")
    return con


def _skip_client_totals_sql(year_month_filter: str) -> str:
    """Totals billed under skip_client: counted usage, clients without any missing price."""
    return f"""
WITH {COUNTED_USAGE_CTE},
m AS (SELECT *, year(u_date) AS y, month(u_date) AS mo FROM counted WHERE {year_month_filter})
SELECT client_id, CAST(mo AS INTEGER), CAST(y AS INTEGER), min(u_date), max(u_date),
       CAST(sum({LINE_COST}) AS DECIMAL(38,12))
FROM m WHERE (client_id, y, mo) NOT IN (SELECT client_id, y, mo FROM m WHERE price IS NULL)
GROUP BY client_id, y, mo
"""


def test_rebill_month_replace(spark, duck):
    y, m = billing.REBILL_YEAR, billing.REBILL_MONTH
    after = billing.rebill_month_replace(spark, data_dir(SCALE))
    stored_max = duck.sql("SELECT max(id) FROM bill_total").fetchall()[0][0]
    others = after.where(~((F.col("bt_year") == y) & (F.col("bt_month") == m)))
    assert rows_of(others) == rows_of_duck(duck, f"SELECT * FROM bill_total WHERE NOT (bt_year = {y} AND bt_month = {m})")
    new = after.where((F.col("bt_year") == y) & (F.col("bt_month") == m))
    ids = [r.id for r in new.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > stored_max
    expected = rows_of_duck(duck, _skip_client_totals_sql(f"year(u_date) = {y} AND month(u_date) = {m}"))
    assert rows_of(new.drop("id")) == expected


def test_rebill_one_client_replace(spark, duck):
    y, m = billing.REBILL_YEAR, billing.REBILL_MONTH
    client = 7700042
    after = billing.rebill_one_client_replace(spark, data_dir(SCALE), client_id=client)
    keep = after.where(~((F.col("client_id") == client) & (F.col("bt_year") == y) & (F.col("bt_month") == m)))
    assert rows_of(keep) == rows_of_duck(
        duck, f"SELECT * FROM bill_total WHERE NOT (client_id = {client} AND bt_year = {y} AND bt_month = {m})"
    )
    new = after.where((F.col("client_id") == client) & (F.col("bt_year") == y) & (F.col("bt_month") == m)).collect()
    expected = rows_of_duck(
        duck, _skip_client_totals_sql(f"year(u_date) = {y} AND month(u_date) = {m} AND client_id = {client}")
    )
    assert len(new) == len(expected) <= 1


def test_backfill_ids_grow_month_by_month(spark, duck):
    got = billing.bill_backfill_months(spark, data_dir(SCALE))
    rows = got.collect()
    ids = [r.bill_id for r in rows]
    assert len(set(ids)) == len(ids)
    by_month = {}
    for r in rows:
        by_month.setdefault((r.bt_year, r.bt_month), []).append(r.bill_id)
    months = sorted(by_month)
    for a, b in zip(months, months[1:]):
        assert max(by_month[a]) < min(by_month[b])
    expected = rows_of_duck(duck, _skip_client_totals_sql("true"))
    shaped = got.select("client_id", "bt_month", "bt_year", "first_usage_date", "last_usage_date", "cost")
    assert rows_of(shaped) == expected


def test_backfill_opens_only_the_groups_of_the_month(spark, workdir, monkeypatch):
    plans, bill = [], rebill.bill_groups

    def watched(groups, policy):
        plans.append(groups._jdf.queryExecution().executedPlan().toString())
        return bill(groups, policy)

    monkeypatch.setattr(rebill, "bill_groups", watched)
    two_months = usages(spark, data_dir(SCALE)).where("u_date >= '2024-03-01' AND u_date < '2024-05-01'")
    rebill.backfill(spark, BillStore(spark, workdir), two_months)
    assert len(plans) == 2
    assert all(re.search(r"PartitionFilters: \[[^\]]*vc_year[^\]]*vc_month", plan) for plan in plans)


def test_publish_run_reports_a_committed_run(spark):
    rows = {r.table_name: r for r in billing.bill_publish_run(spark, data_dir(SCALE)).collect()}
    assert set(rows) == set(TABLES) - {"usages"}
    assert all(r.published and r.run_id for r in rows.values())
    assert rows["bill_total"].rows > 0


def test_assign_bill_ids(spark, duck):
    first = stored.assign_bill_ids(spark, data_dir(SCALE)).collect()
    again = stored.assign_bill_ids(spark, data_dir(SCALE)).collect()
    stored_max = duck.sql("SELECT max(id) FROM bill_total").fetchall()[0][0]
    assert sorted(first) == sorted(again)
    assert len({r.id for r in first}) == len(first) and min(r.id for r in first) > stored_max
    expected = {r[0] for r in rows_of_duck(duck, _skip_client_totals_sql("year(u_date) = 2024 AND month(u_date) = 3"))}
    assert {r.client_id for r in first} == expected


def test_rebill_late_clients_replaces_only_affected(spark, duck):
    from meterbill.jobs.params import WATERMARK

    after = billing.rebill_late_clients(spark, data_dir(SCALE))
    affected = {
        (r[0], r[1], r[2])
        for r in duck.sql(
            f"SELECT DISTINCT client_id, year(u_date), month(u_date) FROM usages "
            f"WHERE loaded_at > TIMESTAMP '{WATERMARK}' AND u_date IS NOT NULL"
        ).fetchall()
    }
    rows = after.collect()
    untouched = [r for r in rows if (r.client_id, r.bt_year, r.bt_month) not in affected]
    expected_untouched = [
        r for r in duck.sql("SELECT * FROM bill_total").fetchall() if (r[1], r[3], r[2]) not in affected
    ]
    assert len(untouched) == len(expected_untouched)
    new = [r for r in rows if (r.client_id, r.bt_year, r.bt_month) in affected]
    billed = rows_of_duck(duck, _skip_client_totals_sql("true"))
    billed_affected = [b for b in billed if (b[0], b[2], b[1]) in affected]
    assert len(new) == len(billed_affected)


def test_approx_estimates_within_bounds(spark, duck):
    est = {(r.vc_year, r.vc_month): r.estimated_clients for r in reports.approx_active_clients_by_month(spark, data_dir(SCALE)).collect()}
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in duck.sql(
            "SELECT year(u_date), month(u_date), count(DISTINCT client_id) FROM usages WHERE u_date IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    costs = duck.sql(f"""
        WITH {COUNTED_USAGE_CTE}
        SELECT year(u_date), month(u_date), CAST(sum({LINE_COST}) AS DOUBLE) FROM counted GROUP BY client_id, 1, 2
    """).fetchall()
    per_month = {}
    for y, m, c in costs:
        per_month.setdefault((y, m), []).append(c)
    for r in reports.approx_client_cost_quantiles(spark, data_dir(SCALE)).collect():
        values = sorted(per_month[(r.vc_year, r.vc_month)])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-6 * max(1.0, abs(x))]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n)


def test_late_correction_rebills_the_month_it_left(spark, workdir):
    import datetime as dt
    from decimal import Decimal

    from meterbill import schema as S
    from meterbill.plans import rebill as R
    from meterbill.plans.store import BillStore

    early, late = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 5)
    # Made-up usage: (id, client, type, time, quantity, unit, price, loaded).
    rows = [
        (1, 1, 10, dt.datetime(2024, 3, 3), "1", 1, "2", early),
        (2, 1, 10, dt.datetime(2024, 3, 4), "1", 1, "3", early),
        (3, 2, 10, dt.datetime(2024, 3, 5), "5", 1, "1", early),
        # a late correction moves usage 2 from March to April.
        (2, 1, 10, dt.datetime(2024, 4, 2), "1", 1, "3", late),
    ]
    full = [(i, c, t, ts, Decimal(q), u, Decimal(p), ld) for i, c, t, ts, q, u, p, ld in rows]
    raw = spark.createDataFrame(full, S.USAGE)
    store = BillStore(spark, workdir)
    R.backfill(spark, store, raw.where(F.col("loaded_at") <= F.lit(early)))
    before = {(r.client_id, r.bt_month): r.id for r in store.read("bill_total").collect()}
    R.rebill_late(spark, store, raw, "2024-07-01 00:00:00")
    after = {(r.client_id, r.bt_month): (r.id, r.cost) for r in store.read("bill_total").collect()}
    assert {k: v[1] for k, v in after.items()} == {(1, 3): Decimal("2"), (1, 4): Decimal("3"), (2, 3): Decimal("5")}
    assert after[(2, 3)][0] == before[(2, 3)]  # not affected: kept as stored
    assert after[(1, 3)][0] > max(before.values()) and after[(1, 4)][0] > max(before.values())
    items = store.read("bill_item").groupBy("bt_month").agg(F.sum("quantity").alias("q"))
    assert {r.bt_month: r.q for r in items.collect()} == {3: Decimal("6"), 4: Decimal("1")}

"""The 17-row hand fixture: exact bills under all three policies."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from meterbill import schema as S
from meterbill.operators.current import counted_usage_month
from meterbill.plans.billing import Policy, bill_usage

LOAD = datetime(2021, 4, 2, 3, 0, 0)


def _row(i, client, typ, when, qty, unit, price):
    return (i, client, typ, when, D(qty), unit, None if price is None else D(price), LOAD)


ROWS = [
    _row(1, 1, 10, datetime(2021, 3, 1), "2", 1, "1.5"),
    _row(2, 1, 10, datetime(2021, 3, 15, 12, 30), "3", 1, "1.5"),
    _row(3, 1, 10, datetime(2021, 3, 20), "1", 1, "2"),
    _row(4, 1, 20, datetime(2021, 3, 31, 23, 59, 59), "0.5", 2, "10"),
    _row(5, 1, 10, datetime(2021, 4, 1), "7", 1, "1.5"),
    _row(6, 1, 10, datetime(2020, 3, 10), "9", 1, "1"),
    _row(7, 2, 10, datetime(2021, 3, 2), "4", 1, "1.5"),
    _row(8, 2, 20, datetime(2021, 3, 3), "5", 2, None),
    _row(9, 2, 20, datetime(2021, 3, 4), "1", 2, None),
    _row(10, 2, 20, datetime(2021, 3, 5), "2", 2, "0"),
    _row(11, 2, 30, datetime(2021, 3, 6), "1", 3, "4"),
    _row(12, 3, 10, datetime(2021, 3, 7), "1", 1, None),
    _row(13, 3, 20, datetime(2021, 3, 8), "2", 2, None),
    _row(14, 4, 10, datetime(2021, 3, 9), "-2", 1, "1.5"),
    _row(15, 4, 30, datetime(2021, 3, 10), "0.000001", 1, "0.000001"),
    _row(16, 5, 10, datetime(2021, 2, 28, 23, 59, 59), "1", 1, None),
    _row(17, 5, 10, datetime(2021, 3, 11), "1", 1, "1.5"),
]


@pytest.fixture(scope="module")
def usage(spark):
    return spark.createDataFrame(ROWS, S.USAGE)


def _run(usage, policy, year=2021, month=3):
    return bill_usage(counted_usage_month(usage, year, month), policy)


def _counts(run):
    return (run.totals.count(), run.subtotals.count(), run.items.count(), run.log.count())


def _cost(run):
    return sum((r.cost for r in run.totals.collect()), D(0))


@pytest.mark.parametrize(
    "policy,counts,cost",
    [
        (Policy.ZERO_FILL, (5, 9, 12, 3), D("23.000000000001")),
        (Policy.SKIP_CLIENT, (3, 4, 6, 2), D("13.000000000001")),
        (Policy.KEEP_PARTIAL, (5, 7, 8, 2), D("23.000000000001")),
    ],
)
def test_policy_checksums(usage, policy, counts, cost):
    run = _run(usage, policy)
    assert _counts(run) == counts
    assert _cost(run) == cost


def test_zero_fill_totals_and_subtotals(usage):
    run = _run(usage, Policy.ZERO_FILL)
    totals = {r.client_id: (r.first_ud, r.last_ud, r.cost) for r in run.totals.collect()}
    assert totals[1] == (datetime(2021, 3, 1), datetime(2021, 3, 31, 23, 59, 59), D("14.5"))
    assert totals[4][2] == D("-2.999999999999")
    assert totals[5] == (datetime(2021, 3, 11), datetime(2021, 3, 11), D("1.5"))
    subs = sorted((r.client_id, r.unit_of_measure, r.quantity, r.cost) for r in run.subtotals.collect())
    assert (2, 2, D("8"), D("0")) in subs
    assert (4, 1, D("-1.999999"), D("-2.999999999999")) in subs


def test_missing_and_free_prices_stay_apart(usage):
    items = _run(usage, Policy.ZERO_FILL).items.where("client_id = 2 AND unit_of_measure = 2").collect()
    by_price = {r.price: (r.quantity, r.c_times) for r in items}
    assert by_price == {None: (D("6"), 2), D("0"): (D("2"), 1)}


def test_skip_client_logs_first_unpriced_group(usage):
    log = sorted((r.client_id, r.unit_of_measure, r.type_id) for r in _run(usage, Policy.SKIP_CLIENT).log.collect())
    assert log == [(2, 2, 20), (3, 1, 10)]


def test_keep_partial_stops_at_first_missing_price(usage):
    run = _run(usage, Policy.KEEP_PARTIAL)
    subs = {(r.client_id, r.unit_of_measure) for r in run.subtotals.collect()}
    assert (2, 3) not in subs and (3, 2) not in subs and (2, 2) in subs and (3, 1) in subs
    items = {(r.client_id, r.unit_of_measure, r.type_id, r.price) for r in run.items.collect()}
    assert (2, 2, 20, D("0")) in items and (2, 2, 20, None) not in items and (2, 3, 30, D("4")) not in items


def test_unknown_client_or_month_gives_empty_tables(usage, spark):
    clients = spark.createDataFrame([(99,)], "client_id long")
    run = bill_usage(counted_usage_month(usage, 2021, 3), Policy.ZERO_FILL, clients=clients)
    assert _counts(run) == (0, 0, 0, 0)
    assert _counts(_run(usage, Policy.ZERO_FILL, 2021, 5)) == (0, 0, 0, 0)


def test_one_client_run_is_a_slice_of_the_all_clients_run(usage, spark):
    whole = _run(usage, Policy.ZERO_FILL).levels().where("client_id = 2")
    clients = spark.createDataFrame([(2,), (2,)], "client_id long")
    one = bill_usage(counted_usage_month(usage, 2021, 3), Policy.ZERO_FILL, clients=clients).levels()
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)


def test_skip_client_partitions_active_clients(usage):
    run = _run(usage, Policy.SKIP_CLIENT)
    billed = {r.client_id for r in run.totals.collect()}
    logged = {r.client_id for r in run.log.collect()}
    assert billed.isdisjoint(logged) and billed | logged == {1, 2, 3, 4, 5}


def test_levels_reconcile_under_zero_fill(usage):
    run = _run(usage, Policy.ZERO_FILL)
    item_cost = sum((r.cost for r in run.items.collect()), D(0))
    sub_cost = sum((r.cost for r in run.subtotals.collect()), D(0))
    assert item_cost == sub_cost == _cost(run)

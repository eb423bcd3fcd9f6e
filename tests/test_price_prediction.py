"""Price prediction: hand-made cases, a brute-force check on the sample tables, held-out accuracy."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import data_dir
from meterbill import schema as S
from meterbill.jobs import missing
from meterbill.jobs.usage import usages
from meterbill.operators import current as CU
from meterbill.operators import price_prediction as PP


def _month(ts: dt.datetime) -> int:
    return ts.year * 12 + ts.month - 1


def _nearest(series: dict[int, tuple], mi: int):
    """The model entry of the nearest month; ties to the earlier month."""
    if not series:
        return None
    best = min(series, key=lambda at: (abs(at - mi), at > mi))
    price, support = series[best]
    return price, support, mi - best


def brute_force(rows: list[dict]) -> dict[int, tuple]:
    """id -> (price, basis, month_gap, support), one loop over the rows, no Spark."""
    counts = defaultdict(lambda: [0, None])  # (client, type, unit, month, price) -> [rows, last use]
    for r in rows:
        if r["price"] is None:
            continue
        k = (r["client_id"], r["type_id"], r["unit_of_measure"], _month(r["u_date"]), r["price"])
        counts[k][0] += 1
        counts[k][1] = r["u_date"] if counts[k][1] is None else max(counts[k][1], r["u_date"])
    by_client = defaultdict(lambda: defaultdict(list))
    by_client_type = defaultdict(lambda: defaultdict(lambda: defaultdict(lambda: [0, None])))
    by_type = defaultdict(lambda: defaultdict(lambda: defaultdict(lambda: [0, 0, None])))
    for (c, t, u, mi, p), (n, last) in counts.items():
        by_client[(c, t, u)][mi].append((n, last, p))
        ct = by_client_type[(c, t)][mi][p]
        ct[0] += n
        ct[1] = last if ct[1] is None else max(ct[1], last)
        e = by_type[(t, u)][mi][p]
        e[0] += 1
        e[1] += n
        e[2] = last if e[2] is None else max(e[2], last)
    client_model = {
        k: {mi: (max(v)[2], sum(x[0] for x in v)) for mi, v in months.items()} for k, months in by_client.items()
    }
    client_type_model = {
        k: {
            mi: (max((e[0], e[1], p) for p, e in prices.items())[2], sum(e[0] for e in prices.values()))
            for mi, prices in months.items()
        }
        for k, months in by_client_type.items()
    }
    type_model = {
        k: {
            mi: (max((e[0], e[1], e[2], p) for p, e in prices.items())[3], sum(e[1] for e in prices.values()))
            for mi, prices in months.items()
        }
        for k, months in by_type.items()
    }
    out = {}
    for r in rows:
        if r["price"] is not None:
            continue
        mi = _month(r["u_date"])
        hit = _nearest(client_model.get((r["client_id"], r["type_id"], r["unit_of_measure"]), {}), mi)
        if hit:
            out[r["id"]] = (hit[0], "client", hit[2], hit[1])
            continue
        hit = _nearest(client_type_model.get((r["client_id"], r["type_id"]), {}), mi)
        if hit:
            out[r["id"]] = (hit[0], "client_type", hit[2], hit[1])
            continue
        hit = _nearest(type_model.get((r["type_id"], r["unit_of_measure"]), {}), mi)
        out[r["id"]] = (hit[0], "type", hit[2], hit[1]) if hit else (None, None, None, None)
    return out


def _spark_result(df) -> dict[int, tuple]:
    return {
        r["id"]: (r["predicted_price"], r["basis"], r["month_gap"], r["support"])
        for r in df.collect()
    }


def _ts(y, m, d, h=12):
    return dt.datetime(y, m, d, h)


def _usage(spark, rows):
    loaded = dt.datetime(2030, 1, 1)
    full = [(i, c, t, ts, Decimal(q), u, None if p is None else Decimal(p), loaded) for i, c, t, ts, q, u, p in rows]
    return spark.createDataFrame(full, S.USAGE)


def test_hand_made_cases(spark):
    # Made-up usage rows covering ties, gaps, fallbacks and a price of 0.
    rows = [
        # client 1, type 10, unit 1: priced in January (2.0 twice, 3.0 once) and March (5.0).
        (1, 1, 10, _ts(2024, 1, 3), "1", 1, "2.0"),
        (2, 1, 10, _ts(2024, 1, 4), "1", 1, "2.0"),
        (3, 1, 10, _ts(2024, 1, 5), "1", 1, "3.0"),
        (4, 1, 10, _ts(2024, 3, 5), "1", 1, "5.0"),
        # unpriced in February: January and March are equally near, so January wins.
        (5, 1, 10, _ts(2024, 2, 10), "2", 1, None),
        # unpriced in January itself: January's most common price.
        (6, 1, 10, _ts(2024, 1, 20), "1", 1, None),
        # unpriced long before any price: the first priced month, a later one.
        (7, 1, 10, _ts(2023, 11, 1), "1", 1, None),
        # client 2 and 3 pay 4.0 for type 10 in January, client 1 pays 2.0: client 4 gets the price most clients pay.
        (8, 2, 10, _ts(2024, 1, 7), "1", 1, "4.0"),
        (9, 3, 10, _ts(2024, 1, 8), "1", 1, "4.0"),
        (10, 4, 10, _ts(2024, 1, 9), "3", 1, None),
        # a tie in rows within a month: the price used last wins.
        (11, 5, 20, _ts(2024, 6, 1), "1", 2, "1.5"),
        (12, 5, 20, _ts(2024, 6, 2), "1", 2, "1.25"),
        (13, 5, 20, _ts(2024, 6, 3), "1", 2, None),
        # a price of 0 is a price, and is predicted as one.
        (14, 6, 30, _ts(2024, 6, 1), "7", 3, "0"),
        (15, 6, 30, _ts(2024, 6, 9), "7", 3, None),
        # a type and unit never priced by anyone: no prediction.
        (16, 7, 40, _ts(2024, 6, 1), "1", 4, None),
        # a row missing its unit is not counted usage and gets no row.
        (17, 7, 40, _ts(2024, 6, 1), "1", None, None),
        # client 8 never had type 50 priced in unit 5, but did in unit 6: its own price wins over type 50's.
        (18, 8, 50, _ts(2024, 6, 2), "1", 6, "2.5"),
        (19, 8, 50, _ts(2024, 8, 2), "1", 5, None),
        (20, 9, 50, _ts(2024, 8, 1), "1", 5, "9.0"),
    ]
    got = _spark_result(PP.predict_prices(CU.counted_usage(_usage(spark, rows))))
    d = Decimal
    assert got == {
        5: (d("2.000000"), "client", 1, 3),
        6: (d("2.000000"), "client", 0, 3),
        7: (d("2.000000"), "client", -2, 3),
        10: (d("4.000000"), "type", 0, 5),
        13: (d("1.250000"), "client", 0, 2),
        15: (d("0E-6"), "client", 0, 1),
        16: (None, None, None, None),
        19: (d("2.500000"), "client_type", 2, 1),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_brute_force(spark, scale):
    counted = CU.counted_usage(usages(spark, data_dir(scale)))
    rows = [r.asDict() for r in counted.collect()]
    expected = brute_force(rows)
    got = _spark_result(PP.predict_prices(counted))
    assert len(expected) > 0
    assert got == expected


def test_job_predicts_every_unpriced_row(spark):
    tables = data_dir("sf0.001")
    out = missing.missing_price_prediction(spark, tables)
    unpriced = CU.counted_usage(usages(spark, tables)).where("price IS NULL").count()
    assert out.count() == unpriced
    assert out.select("id").distinct().count() == unpriced
    bad_cost = out.where("predicted_price IS NOT NULL AND predicted_cost <> quantity * predicted_price").count()
    assert bad_cost == 0


def test_held_out_accuracy(spark):
    score = missing.price_prediction_holdout(spark, data_dir("sf0.01")).collect()[0]
    assert score["held_out"] > 1000
    assert score["predicted"] == score["held_out"]
    # Most prices repeat from month to month; a model that misses this falls far below.
    assert score["exact_rate"] >= 0.75


def test_held_out_accuracy_by_basis_adds_up(spark):
    counted = CU.counted_usage(usages(spark, data_dir("sf0.01")))
    overall = PP.holdout_accuracy(counted).collect()[0]
    parts = PP.holdout_accuracy(counted, by=["basis", "month_gap"]).collect()
    assert sum(r["held_out"] for r in parts) == overall["held_out"]
    assert sum(r["exact"] for r in parts) == overall["exact"]
    assert {r["basis"] for r in parts} <= {"client", "client_type", "type", None}
    same_month = [r for r in parts if r["basis"] == "client" and r["month_gap"] == 0]
    assert same_month and same_month[0]["exact_rate"] >= overall["exact_rate"]

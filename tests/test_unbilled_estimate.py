"""The unbilled estimate's last-known-price search across instants, hours and months, against its SQL."""

import datetime as dt
from decimal import Decimal

import duckdb

from helpers import rows_of, rows_of_duck
from meterbill import schema as S
from meterbill.jobs.missing import UNBILLED_REVENUE_ESTIMATE_SQL
from meterbill.operators import current as CU
from meterbill.operators import missing_prices as MP


def _ts(y, mo, d, h, mi=0, s=0):
    return dt.datetime(y, mo, d, h, mi, s)


def test_last_known_price_across_hours_and_months(spark, workdir):
    loaded = dt.datetime(2030, 1, 1)
    # Made-up usage rows: (id, client, type, time, quantity, unit, price).
    rows = [
        # same hour: priced at 10:05, unpriced at 10:30.
        (1, 1, 10, _ts(2024, 3, 4, 10, 5), "2", 1, "1.5"),
        (2, 1, 10, _ts(2024, 3, 4, 10, 30), "4", 1, None),
        # previous hour: priced at 11:59:59, unpriced at 12:00:00.
        (3, 1, 10, _ts(2024, 3, 4, 11, 59, 59), "1", 1, "2.5"),
        (4, 1, 10, _ts(2024, 3, 4, 12, 0, 0), "3", 1, None),
        # same instant: the priced row counts as earlier.
        (5, 2, 20, _ts(2024, 3, 9, 8), "1", 2, "0.75"),
        (6, 2, 20, _ts(2024, 3, 9, 8), "8", 2, None),
        # previous month, two priced rows at one instant: the greater id wins.
        (7, 3, 30, _ts(2024, 2, 28, 23, 0), "1", 3, "5"),
        (8, 3, 30, _ts(2024, 2, 28, 23, 0), "1", 3, "6"),
        (9, 3, 30, _ts(2024, 3, 1, 0, 10), "2", 3, None),
        # only a later price: not estimated.
        (10, 4, 40, _ts(2024, 3, 2, 1), "1", 4, None),
        (11, 4, 40, _ts(2024, 3, 3, 1), "1", 4, "9"),
        # price 0 is a known price.
        (12, 5, 50, _ts(2024, 1, 5, 1), "1", 5, "0"),
        (13, 5, 50, _ts(2024, 3, 5, 1), "7", 5, None),
        # another unit of the same client and type does not lend its price.
        (14, 1, 10, _ts(2024, 3, 4, 13), "1", 2, None),
    ]
    full = [(i, c, t, ts, Decimal(q), u, None if p is None else Decimal(p), loaded) for i, c, t, ts, q, u, p in rows]
    df = spark.createDataFrame(full, S.USAGE)
    path = f"{workdir}/usages.parquet"
    df.coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW usages AS SELECT * FROM '{path}/*.parquet'")
    got = MP.unbilled_revenue_estimate(CU.counted_usage(spark.read.parquet(path)))
    assert rows_of(got) == rows_of_duck(con, UNBILLED_REVENUE_ESTIMATE_SQL)
    by_client = {r.client_id: (r.unpriced_rows, r.estimated_cost, r.unestimated_rows) for r in got.collect()}
    assert by_client[1] == (3, Decimal("13.5"), 1)  # 4 x 1.5 + 3 x 2.5; unit 2 has no price
    assert by_client[2] == (1, Decimal("6"), 0)
    assert by_client[3] == (1, Decimal("12"), 0)
    assert by_client[4] == (1, Decimal("0"), 1)
    assert by_client[5] == (1, Decimal("0"), 0)

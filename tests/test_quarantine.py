"""Quarantine of raw usage: conflicts, repeats, superseded rows, and the clean current table."""

import datetime as dt
from decimal import Decimal

from meterbill import schema as S
from meterbill.operators import current as CU


def test_quarantine_and_clean_current(spark):
    d1, d2, d3 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    use = dt.datetime(2024, 1, 15)
    # Made-up raw usage rows: (id, client, type, time, quantity, unit, price, loaded).
    rows = [
        # id 1: three exact copies in one load; valid, counts once.
        (1, 1, 10, use, "1", 1, "2", d1),
        (1, 1, 10, use, "1", 1, "2", d1),
        (1, 1, 10, use, "1", 1, "2", d1),
        # id 2: two different rows in one load: both conflict; no clean row.
        (2, 1, 10, use, "1", 1, "2", d1),
        (2, 1, 10, use, "5", 1, "2", d1),
        # id 3: an invalid first load (no unit) superseded by a valid correction.
        (3, 1, 10, use, "1", None, "2", d1),
        (3, 1, 10, use, "2", 1, "2", d2),
        # id 4: a valid row, then a correction used before 2000: the correction is set aside,
        # the earlier valid row stays current.
        (4, 2, 20, use, "3", 2, "1", d1),
        (4, 2, 20, dt.datetime(1999, 12, 31), "3", 2, "1", d3),
        # id 5: used after it was loaded.
        (5, 2, 20, dt.datetime(2024, 5, 1), "1", 2, "1", d3),
    ]
    full = [(i, c, t, ts, Decimal(q), u, Decimal(p), ld) for i, c, t, ts, q, u, p, ld in rows]
    reasons = CU.quarantine_reasons(spark.createDataFrame(full, S.USAGE))
    set_aside = sorted((r.id, r.loaded_at, r.reason) for r in CU.quarantined(reasons).collect())
    assert set_aside == [
        (2, d1, "conflict"),
        (2, d1, "conflict"),
        (4, d3, "bad_date"),
        (5, d3, "bad_date"),
    ]
    clean = {r.id: (r.quantity, r.loaded_at) for r in CU.valid_current(reasons).collect()}
    assert clean == {1: (Decimal("1"), d1), 3: (Decimal("2"), d2), 4: (Decimal("3"), d1)}

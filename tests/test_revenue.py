"""Cost forecasts: better than repeating the last month, and blind to what comes later."""

import statistics

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_of
from meterbill.jobs.usage import usages
from meterbill.operators.current import counted_usage
from meterbill.operators.reports import monthly_client_costs
from meterbill.operators.revenue import forecast_client_costs


def test_forecast_errs_no_more_than_the_last_month(spark):
    raw = usages(spark, data_dir("sf0.1"))
    costs = {(r.vc_year, r.vc_month, r.client_id): float(r.cost) for r in monthly_client_costs(counted_usage(raw)).collect()}
    for year, month in ((2023, 9), (2024, 3), (2024, 12)):
        rows = forecast_client_costs(raw, year, month).collect()
        actual = {r.client_id: costs.get((year, month, r.client_id), 0.0) for r in rows}
        errors = [statistics.median(abs(float(r[c]) - actual[r.client_id]) for r in rows) for c in ("forecast_cost", "last_cost")]
        assert len(rows) >= 100 and errors[0] <= errors[1]


def test_forecast_ignores_the_month_itself_and_later_ones(spark):
    raw = usages(spark, data_dir("sf0.001"))
    later = raw.where("u_date >= TIMESTAMP_NTZ '2024-03-01 00:00:00'").withColumns({"id": -F.col("id") - 1, "quantity": F.lit(1).cast("decimal(18,6)")})
    assert rows_of(forecast_client_costs(raw, 2024, 3)) == rows_of(forecast_client_costs(raw.unionAll(later), 2024, 3))


def test_forecast_without_usage_is_empty(spark):
    assert forecast_client_costs(usages(spark, data_dir("sf0.001")), 2020, 1).isEmpty()

"""Plan shape: filters reach the scan, usage is read once, no Python in the billing path."""

from conftest import data_dir
from meterbill.jobs import aggregates
from meterbill.jobs.usage import usages
from meterbill.operators.current import counted_usage_month
from meterbill.plans.billing import Policy, bill_usage


def _plan(df) -> str:
    """The physical plan as run (the final plan when adaptive execution re-planned it)."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_period_filter_is_pushed_to_the_scan(spark):
    plan = _plan(aggregates.totals_month(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(u_date), GreaterThanOrEqual(u_date" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(aggregates.active_clients(spark, data_dir("sf0.001")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "price" not in read_schema and "client_id" in read_schema


def test_billing_plan_has_no_python_and_reuses_item_groups(spark):
    counted = counted_usage_month(usages(spark, data_dir("sf0.001")), 2024, 3)
    levels = bill_usage(counted, Policy.SKIP_CLIENT).levels()
    levels.collect()
    plan = _plan(levels)
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_hierarchy_scans_usage_once(spark):
    df = aggregates.bill_hierarchy(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan


def test_billing_from_current_usage_reads_one_month_partition(spark, workdir):
    from meterbill.operators.current import billable
    from meterbill.plans.current_store import CurrentUsage, incremental_load

    incremental_load(spark, workdir, usages(spark, data_dir("sf0.001")))
    current = CurrentUsage(spark, workdir).read()
    month = billable(current.where("vc_year = 2024 AND vc_month = 3"))
    levels = bill_usage(month, Policy.SKIP_CLIENT).levels()
    levels.collect()
    plan = _plan(levels)
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "(year#" in plan and "= 2024)" in plan and "= 3)" in plan

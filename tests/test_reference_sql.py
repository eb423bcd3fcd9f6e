"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import importlib

import duckdb
import pytest

from conftest import data_dir
from helpers import rows_of, rows_of_duck

MODULES = ["usage", "aggregates", "missing", "stored", "reports", "billing", "streams", "corrections", "revenue"]
TABLES = ["usages", "bill_total", "bill_subtotal", "bill_item", "log_missing_prices"]


def _cases():
    for name in MODULES:
        module = importlib.import_module(f"meterbill.jobs.{name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if hasattr(module, job):
                    yield pytest.param(module, job, attr, id=job)


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir('odd')}/{t}.parquet'")
    return con


@pytest.mark.parametrize("module,job,sql_name", list(_cases()))
def test_job_matches_reference_sql(spark, duck, module, job, sql_name):
    got = getattr(module, job)(spark, data_dir("odd"))
    assert rows_of(got) == rows_of_duck(duck, getattr(module, sql_name))

"""Ids, integrity checks, source names and schema enforcement."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbill import schema as S
from meterbill.functions.names import InvalidName, canonical_alias, canonical_source
from meterbill.operators import checks as C
from meterbill.operators.keys import assign_dense_ids, assign_ids
from meterbill.sources.jdbc import client_range_predicates
from meterbill.sources.tables import SchemaMismatch, conform


def test_ids_unique_deterministic_and_above_start(spark):
    df = spark.range(5000).select((F.col("id") % 37).alias("a"), F.floor(F.col("id") / 37).alias("b"))
    one = assign_ids(df, ["a", "b"], 1000).collect()
    two = assign_ids(df.repartition(7), ["a", "b"], 1000).collect()
    ids = [r.id for r in one]
    assert len(set(ids)) == 5000 and min(ids) >= 1000
    assert {(r.a, r.b, r.id) for r in one} == {(r.a, r.b, r.id) for r in two}


def test_dense_ids_grow_with_the_major_key(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("m"), F.col("id").alias("k"))
    rows = assign_dense_ids(df, ["m"], ["k"], 1).collect()
    assert sorted(r.id for r in rows) == list(range(1, 3001))
    top = {m: max(r.id for r in rows if r.m == m) for m in range(3)}
    low = {m: min(r.id for r in rows if r.m == m) for m in range(3)}
    assert top[0] < low[1] and top[1] < low[2]


def test_checks_find_damage(spark):
    totals = spark.createDataFrame([(1, 7), (1, 8), (2, None)], "id long, client_id long")
    dup = C.duplicate_keys(totals, "bill_total", ["id"]).collect()
    assert [(r.key_value, r.occurrences) for r in dup] == [("1", 2)]
    nulls = {r.column_name: r.violations for r in C.null_counts(totals, "bill_total", ["id", "client_id"]).collect()}
    assert nulls == {"id": 0, "client_id": 1}
    subs = spark.createDataFrame([(10, 1), (11, 5)], "id long, bill_total_id long")
    items = spark.createDataFrame([(100, 11), (101, 12)], "id long, bill_subtotal_id long")
    found = {(r.table_name, r.id, r.parent_id) for r in C.check_foreign_keys(totals, subs, items).collect()}
    assert found == {("bill_subtotal", 11, 5), ("bill_item", 101, 12)}


def test_source_names_are_checked():
    assert canonical_source("  metering. ") == "METERING"
    assert canonical_alias(" @link_to_meter ") == "LINK_TO_METER"
    assert canonical_alias("  ") == "LOCAL" and canonical_alias(None) == "LOCAL" and canonical_alias("@") == "LOCAL"
    for bad in ["usages; drop table x", "a.b", "a b", "", "x--y"]:
        with pytest.raises(InvalidName):
            canonical_source(bad)
    with pytest.raises(InvalidName):
        canonical_alias("link@host")


def test_schema_mismatch_fails_before_reading(spark):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(SchemaMismatch):
        conform(df, S.USAGE, "usages")


def test_inexact_decimal_fails_the_read(spark):
    schema = T.StructType([T.StructField("quantity", T.DecimalType(20, 8))])
    df = spark.createDataFrame([(D("1.12345678"),)], schema)
    target = T.StructType([T.StructField("quantity", S.AMOUNT)])
    with pytest.raises(Exception, match="not exact"):
        conform(df, target, "usages").collect()
    ok = spark.createDataFrame([(D("1.12345600"),)], schema)
    assert conform(ok, target, "usages").first()[0] == D("1.123456")


def test_jdbc_ranges_cover_every_id_once():
    preds = client_range_predicates(100, 1000, 4)
    assert len(preds) == 4 and "IS NULL" in preds[0]
    assert client_range_predicates(5, 5, 4) == ["1 = 1"]


def test_ids_continue_beyond_32_bits(spark):
    for assign in (assign_ids, lambda df, key, start: assign_dense_ids(df, ["k"], key, start)):
        ids = [r.id for r in assign(spark.range(3000).select(F.col("id").alias("k")), ["k"], 2_147_483_000).collect()]
        assert len(set(ids)) == 3000 and min(ids) >= 2_147_483_000

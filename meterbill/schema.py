"""Column types and table schemas of usage, bills and the missing-price log."""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
CODE = T.LongType()
PERIOD = T.IntegerType()
STAMP = T.TimestampNTZType()
AMOUNT = T.DecimalType(18, 6)  # quantity and price of one usage row
SUMMED_QUANTITY = T.DecimalType(28, 6)  # a sum of quantities
LINE_COST = T.DecimalType(37, 12)  # quantity x price, exact
COST = T.DecimalType(38, 12)  # a sum of line costs
COUNT = T.LongType()
TEXT = T.StringType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


USAGE = _struct(
    ("id", ID, True),
    ("client_id", ID, True),
    ("type_id", CODE, True),
    ("u_date", STAMP, True),
    ("quantity", AMOUNT, True),
    ("unit_of_measure", CODE, True),
    ("price", AMOUNT, True),
    ("loaded_at", STAMP, True),
)
USAGE_COLUMNS = USAGE.fieldNames()

BILL_TOTAL = _struct(
    ("id", ID, True),
    ("client_id", ID, True),
    ("bt_month", PERIOD, True),
    ("bt_year", PERIOD, True),
    ("first_usage_date", STAMP, True),
    ("last_usage_date", STAMP, True),
    ("cost", COST, True),
)

BILL_SUBTOTAL = _struct(
    ("id", ID, True),
    ("bill_total_id", ID, True),
    ("unit_of_measure", CODE, True),
    ("quantity", SUMMED_QUANTITY, True),
    ("cost", COST, True),
)

BILL_ITEM = _struct(
    ("id", ID, True),
    ("bill_subtotal_id", ID, True),
    ("usage_type_id", CODE, True),
    ("first_usage_date", STAMP, True),
    ("last_usage_date", STAMP, True),
    ("quantity", SUMMED_QUANTITY, True),
    ("unit_of_measure", CODE, True),
    ("price", AMOUNT, True),
    ("cost", COST, True),
)

MISSING_PRICE_LOG = _struct(
    ("u_year", PERIOD, True),
    ("u_month", PERIOD, True),
    ("client_id", ID, True),
    ("type_id", CODE, True),
    ("first_ud", STAMP, True),
    ("last_ud", STAMP, True),
    ("quantity", SUMMED_QUANTITY, True),
    ("unit_of_measure", CODE, True),
    ("c_times", COUNT, True),
    ("um_schema", TEXT, True),
    ("db_link", TEXT, True),
)

TABLES = {
    "usages": USAGE,
    "bill_total": BILL_TOTAL,
    "bill_subtotal": BILL_SUBTOTAL,
    "bill_item": BILL_ITEM,
    "log_missing_prices": MISSING_PRICE_LOG,
}

# Columns that must never be NULL in a well-formed table.
REQUIRED = {
    "usages": [c for c in USAGE_COLUMNS if c != "price"],
    "bill_total": BILL_TOTAL.fieldNames(),
    "bill_subtotal": BILL_SUBTOTAL.fieldNames(),
    "bill_item": BILL_ITEM.fieldNames(),
    "log_missing_prices": [c for c in MISSING_PRICE_LOG.fieldNames() if c != "db_link"],
}

# Primary keys of the stored tables.
PRIMARY_KEYS = {
    "usages": ["id"],
    "bill_total": ["id"],
    "bill_subtotal": ["id"],
    "bill_item": ["id"],
    "log_missing_prices": ["u_year", "u_month", "client_id"],
}

# Partition columns of the stored bill tables and the log.
BILL_PERIOD = ["bt_year", "bt_month"]
LOG_PERIOD = ["u_year", "u_month"]
USAGE_PERIOD = ["vc_year", "vc_month"]

# One combined result of a billing run: one row per stored total, subtotal,
# item and log row, told apart by ``level``.
BILL_LEVELS = _struct(
    ("level", TEXT, False),
    ("client_id", ID, True),
    ("unit_of_measure", CODE, True),
    ("usage_type_id", CODE, True),
    ("price", AMOUNT, True),
    ("unpriced", T.BooleanType(), True),
    ("first_usage_date", STAMP, True),
    ("last_usage_date", STAMP, True),
    ("quantity", SUMMED_QUANTITY, True),
    ("cost", COST, True),
    ("c_times", COUNT, True),
)

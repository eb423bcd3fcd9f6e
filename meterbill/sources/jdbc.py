"""Usage held in another database, read over JDBC.

Only the month's rows, or the month grouped to item grain, cross the
connection: the period filter and the grouping are part of the query the
database runs.  Reads are split into non-overlapping client-id ranges so
several tasks transfer in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from meterbill import schema as S
from meterbill.functions.names import canonical_source
from meterbill.functions.periods import month_start, next_month
from meterbill.sources.tables import conform


@dataclass(frozen=True)
class Connection:
    """How to reach a database holding usage: JDBC URL plus driver properties."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


def _month_bounds_sql(year: int, month: int) -> tuple[str, str]:
    start = month_start(year, month)
    end = month_start(*next_month(year, month))
    return f"TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}'", f"TIMESTAMP '{end:%Y-%m-%d %H:%M:%S}'"


def client_range_predicates(low: int, high: int, parts: int) -> list[str]:
    """``parts`` WHERE clauses covering every client_id exactly once.

    The first and last ranges are open-ended, and NULL ids go with the first, so
    no row is lost or read twice whatever the real id range.
    """
    if parts < 1:
        raise ValueError("parts must be positive")
    if parts == 1 or high <= low:
        return ["1 = 1"]
    step = max(1, (high - low + parts) // parts)
    cuts = [low + step * i for i in range(1, parts)]
    cuts = sorted(set(c for c in cuts if low < c <= high))
    preds = [f"client_id < {cuts[0]} OR client_id IS NULL"]
    preds += [f"client_id >= {a} AND client_id < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"client_id >= {cuts[-1]}")
    return preds


def scan_month(
    spark: SparkSession,
    conn: Connection,
    table: str,
    year: int,
    month: int,
    *,
    client_low: int,
    client_high: int,
    parts: int = 8,
) -> DataFrame:
    """The remote usage rows of one month, exact and unchanged."""
    source = canonical_source(table)
    lo, hi = _month_bounds_sql(year, month)
    query = f"(SELECT * FROM {source} WHERE u_date >= {lo} AND u_date < {hi}) month_rows"
    preds = client_range_predicates(client_low, client_high, parts)
    df = spark.read.jdbc(conn.url, query, predicates=preds, properties=conn.properties)
    return conform(df, S.USAGE, source)


def item_groups_month(
    spark: SparkSession,
    conn: Connection,
    table: str,
    year: int,
    month: int,
    *,
    client_low: int,
    client_high: int,
    parts: int = 8,
) -> DataFrame:
    """The month's item groups, computed by the remote database; only groups are transferred.

    The database must keep exact decimals for the product and sums.
    """
    source = canonical_source(table)
    lo, hi = _month_bounds_sql(year, month)
    query = (
        "(SELECT client_id, unit_of_measure, type_id, price, "
        "MIN(u_date) AS first_ud, MAX(u_date) AS last_ud, SUM(quantity) AS quantity, "
        "SUM(quantity * COALESCE(price, 0)) AS cost, COUNT(*) AS c_times "
        f"FROM {source} WHERE u_date >= {lo} AND u_date < {hi} "
        "GROUP BY client_id, unit_of_measure, type_id, price) month_groups"
    )
    preds = client_range_predicates(client_low, client_high, parts)
    df = spark.read.jdbc(conn.url, query, predicates=preds, properties=conn.properties)
    return df.select(
        df.client_id.cast(S.ID).alias("client_id"),
        df.unit_of_measure.cast(S.CODE).alias("unit_of_measure"),
        df.type_id.cast(S.CODE).alias("type_id"),
        df.price.cast(S.AMOUNT).alias("price"),
        df.first_ud.cast(S.STAMP).alias("first_ud"),
        df.last_ud.cast(S.STAMP).alias("last_ud"),
        df.quantity.cast(S.SUMMED_QUANTITY).alias("quantity"),
        df.cost.cast(S.COST).alias("cost"),
        df.c_times.cast(S.COUNT).alias("c_times"),
    )


def usage_reader(conn: Connection, **range_options):
    """A reader for ``named.read_usage_source``: the whole remote table, split by client range."""

    def read(spark: SparkSession, source: str) -> DataFrame:
        preds = client_range_predicates(
            range_options.get("client_low", 0), range_options.get("client_high", 0), range_options.get("parts", 8)
        )
        return spark.read.jdbc(conn.url, source, predicates=preds, properties=conn.properties)

    return read

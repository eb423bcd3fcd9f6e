"""Current usage: one version per usage id, latest load winning.

The metering system re-delivers rows: identical repeats within a load, and
corrections under the same id in a later load.  Billing counts each id once,
as its latest-loaded row.  When rows sharing an id's latest ``loaded_at``
disagree, the id is ambiguous and is left out rather than billed on a guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill import schema as S
from meterbill.functions import periods as P

PAYLOAD = ["client_id", "type_id", "u_date", "quantity", "unit_of_measure", "price"]
BILLABLE = ["type_id", "unit_of_measure", "quantity", "u_date"]
_LONG_MAX = 9223372036854775807


def _load_micros(column: str = "loaded_at") -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})")


def dedup_latest(raw: DataFrame) -> DataFrame:
    """One row per id: its row with the greatest loaded_at.

    One aggregation on ``id``: the greatest and the least payload among the
    rows at the latest ``loaded_at`` are kept side by side, and the id survives
    only when the two agree.  Partial aggregation collapses in-load repeats
    before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in PAYLOAD])
    later_first = F.coalesce(-_load_micros(), F.lit(_LONG_MAX))
    grouped = raw.groupBy("id").agg(
        F.max(F.struct(F.col("loaded_at").alias("k"), payload.alias("p"))).alias("hi"),
        F.min(F.struct(later_first.alias("k"), payload.alias("p"))).alias("lo"),
    )
    return grouped.where(F.col("hi.p").eqNullSafe(F.col("lo.p"))).select(
        "id", *[F.col(f"hi.p.{c}").alias(c) for c in PAYLOAD], F.col("hi.k").alias("loaded_at")
    ).select(*S.USAGE_COLUMNS)


def billable(df: DataFrame) -> DataFrame:
    """Rows that can be billed: type, unit, quantity and usage time all present."""
    cond = None
    for c in BILLABLE:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def counted_usage(raw: DataFrame) -> DataFrame:
    """The usage that billing counts: current versions with all billing fields present."""
    return billable(dedup_latest(raw))


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per id at its greatest loaded_at, with ``conflict`` set where the rows there disagree.

    ``rows`` has a ``conflict`` column too. So the result can be kept, and later
    versions added to it, without forgetting that an id was ambiguous.
    """
    payload = F.struct(*[F.col(c) for c in PAYLOAD], "conflict")
    later_first = F.coalesce(-_load_micros(), F.lit(_LONG_MAX))
    grouped = rows.groupBy("id").agg(
        F.max(F.struct(F.col("loaded_at").alias("k"), payload.alias("p"))).alias("hi"),
        F.min(F.struct(later_first.alias("k"), payload.alias("p"))).alias("lo"),
    )
    latest = grouped.select("id", "hi.p.*", F.col("hi.k").alias("loaded_at"), F.col("hi.p").eqNullSafe(F.col("lo.p")).alias("agree"))
    return latest.withColumn("conflict", F.col("conflict") | ~F.col("agree")).select(*S.USAGE_COLUMNS, "conflict")


def counted_usage_month(raw: DataFrame, year: int, month: int, clients: DataFrame | None = None) -> DataFrame:
    """Counted usage of one month, without reshuffling every other month's rows.

    A correction may move an id to another month, so every version of an id
    seen in the month must take part in choosing its current row.  The ids of
    the month select those versions (a semi join that Spark can turn into a
    runtime Bloom filter on the scan); the month filter is applied again after
    choosing the current row.

    With ``clients`` (a DataFrame with ``client_id``), only ids that these had in the
    month take part. The result then covers their usage, and may hold rows of
    others that an id moved to.
    """
    in_month = raw.where(P.in_month(year, month))
    if clients is not None:
        in_month = in_month.join(clients.select("client_id"), "client_id", "left_semi")
    month_ids = in_month.select("id")
    versions = raw.join(month_ids, "id", "left_semi")
    return billable(dedup_latest(versions)).where(P.in_month(year, month))


def counted_usage_between(raw: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Counted usage of the calendar months ``first`` to ``last`` (year, month), choosing versions as ``counted_usage_month`` does."""
    inside = (F.col("u_date") >= P.ntz_literal(P.month_start(*first))) & (F.col("u_date") < P.ntz_literal(P.month_start(*P.next_month(*last))))
    versions = raw.join(raw.where(inside).select("id"), "id", "left_semi")
    return billable(dedup_latest(versions)).where(inside)


def quarantine_reasons(raw: DataFrame, earliest: str = "2000-01-01") -> DataFrame:
    """Every stored row occurrence with ``reason``: NULL when valid, else the first that applies.

    'missing_field': type, unit, quantity or usage time missing;
    'bad_date': usage before ``earliest`` or after the row was loaded;
    'conflict': another row with the same id and loaded_at differs.
    """
    missing = None
    for c in BILLABLE:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    bad_date = (F.col("u_date") < F.expr(f"TIMESTAMP_NTZ '{earliest} 00:00:00'")) | (
        F.col("u_date") > F.col("loaded_at")
    )
    # Per id and load: do the rows disagree, and is any of them valid by itself?
    # Aggregating first collapses repeated copies inside each task, so an id
    # delivered very many times is never gathered in one task; the per-load
    # facts then join back to every row, a join adaptive execution can split.
    payload = F.struct(*[F.col(c) for c in PAYLOAD])
    row_ok = (~(missing | bad_date)).cast("int")
    per_load = raw.groupBy("id", "loaded_at").agg(
        (~F.min(payload).eqNullSafe(F.max(payload))).alias("conflict"),
        (F.max(row_ok) == F.lit(1)).alias("some_ok"),
    )
    latest = (
        per_load.where(~F.col("conflict") & F.col("some_ok"))
        .groupBy("id")
        .agg(F.max("loaded_at").alias("latest_valid_load"))
    )
    keyed = per_load.join(latest, "id", "left").select("id", "loaded_at", "conflict", "latest_valid_load")
    tagged = raw.join(keyed, ["id", "loaded_at"], "left")
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(bad_date, F.lit("bad_date"))
        .when(F.col("conflict"), F.lit("conflict"))
    )
    return tagged.select(*raw.columns, reason.alias("reason"), "latest_valid_load")


def quarantined(reasons: DataFrame) -> DataFrame:
    """Invalid rows not superseded by a later valid version, one per occurrence."""
    superseded = F.col("latest_valid_load").isNotNull() & (F.col("latest_valid_load") > F.col("loaded_at"))
    return reasons.where(F.col("reason").isNotNull() & ~superseded).select(*S.USAGE_COLUMNS, "reason")


def valid_current(reasons: DataFrame) -> DataFrame:
    """The latest valid version of each id; exact repeats count once."""
    return (
        reasons.where(F.col("reason").isNull() & (F.col("loaded_at") == F.col("latest_valid_load")))
        .select(*S.USAGE_COLUMNS)
        .dropDuplicates(["id"])
    )

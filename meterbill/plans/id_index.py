"""An index from ids to the months that hold their rows, so that a load opens only the months it changes.

It has a row for each id and is laid out in blocks of neighbouring ids.  A
metering system gives ids out in order, so the ids of a load lie in few
blocks.  The index is one of the ``PeriodTables`` that it describes: a load
changes rows and index together or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbill import schema as S
from meterbill.plans.period_tables import Period, Snapshot, StoredTable
from meterbill.session import matched, written

#: A block has 2 ** BLOCK_BITS ids, and 2 ** GROUP_BITS blocks share a folder.
BLOCK_BITS, GROUP_BITS = 26, 16

_BLOCK = ("id_group", "id_block")
PLACE = ("in_year", "in_month")
PLACES = StoredTable("places", T.StructType([S.USAGE["id"], *(T.StructField(c, T.IntegerType()) for c in (*PLACE, *_BLOCK))]), _BLOCK)


def _with_block(ids: DataFrame) -> DataFrame:
    block = F.shiftright("id", BLOCK_BITS)
    return ids.withColumns({_BLOCK[0]: F.shiftright(block, GROUP_BITS).cast("int"), _BLOCK[1]: block.bitwiseAND((1 << GROUP_BITS) - 1).cast("int")})


def periods_in(rows: DataFrame, columns: Sequence[str]) -> list[Period]:
    """The different periods of some rows: months, or blocks of ids. Few, however many the rows are."""
    return [tuple(r) for r in rows.select(*columns).distinct().collect()]


def find_places(stored: Snapshot, ids: DataFrame) -> DataFrame:
    """``id, in_year, in_month`` of those ``ids`` (unique) that are stored."""
    return matched(stored.read("places", periods_in(_with_block(ids), _BLOCK)), ids, "left_semi", "id").select("id", *PLACE)


def moved_places(stored: Snapshot, before: DataFrame, now: DataFrame, tasks: int) -> tuple[DataFrame, list[Period]]:
    """The new content of all blocks in which an id is new or has moved, and these blocks.

    ``before`` is what ``find_places`` gave for the ids of ``now``, which has the same columns.
    They are compared in ``tasks`` tasks.
    """
    place = F.struct(*PLACE)
    held = before.select("id", place.alias("held")).repartition(tasks, "id")
    changed = now.repartition(tasks, "id").join(held, "id", "left").where(~place.eqNullSafe(F.col("held"))).drop("held")
    moved = written(_with_block(changed), "moved-ids")
    blocks = periods_in(moved, _BLOCK)
    others = matched(stored.read("places", blocks), moved, "left_anti", "id")
    return others.unionByName(moved.repartition(tasks, "id")), blocks

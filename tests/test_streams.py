"""Streaming ingestion: loads arriving in several files, a stop and restart, a replayed batch."""

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_of
from meterbill import schema as S
from meterbill.jobs.streams import usage_stream_ingest
from meterbill.operators.current import dedup_latest
from meterbill.plans.current_store import CurrentUsage
from meterbill.sources.tables import read_named
from meterbill.streaming.ingest import UsageStream, missing_price_alerts, month_totals


def _split_loads(raw, folder, months):
    """Write the rows of each load month as its own file, as monthly deliveries arrive."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    for y, m in months:
        part = raw.where((F.year("loaded_at") == y) & (F.month("loaded_at") == m)).toArrow()
        pq.write_table(pa.table(part), f"{folder}/load-{y:04d}-{m:02d}.parquet")


def test_stream_with_restart_equals_latest_versions(spark, workdir):
    raw = read_named(spark, data_dir("odd"), "usages")
    months = sorted((r[0], r[1]) for r in raw.select(F.year("loaded_at"), F.month("loaded_at")).distinct().collect())
    half = len(months) // 2
    source = f"{workdir}/incoming"
    _split_loads(raw, source, months[:half])
    stream = UsageStream(spark, f"{workdir}/stream")
    stream.run(source, pattern="*.parquet", files_per_batch=3)
    # More loads arrive after a stop; the next run resumes from the checkpoint.
    _split_loads(raw, source, months[half:])
    UsageStream(spark, f"{workdir}/stream").run(source, pattern="*.parquet", files_per_batch=3)
    expected = dedup_latest(raw)
    got = stream.current.read().select(*S.USAGE_COLUMNS)
    assert rows_of(got) == rows_of(expected)
    assert rows_of(stream.read_totals()) == rows_of(month_totals(stream.current.read()).select(*stream.read_totals().columns))
    assert rows_of(stream.read_alerts()) == rows_of(
        missing_price_alerts(stream.current.read()).select(*stream.read_alerts().columns)
    )


def test_replayed_batch_changes_nothing(spark, workdir):
    raw = read_named(spark, data_dir("sf0.001"), "usages")
    stream = UsageStream(spark, f"{workdir}/stream")
    stream.apply_batch(raw, 0)
    before = rows_of(stream.current.read())
    stream.apply_batch(raw, 0)
    assert rows_of(stream.current.read()) == before == rows_of(
        dedup_latest(raw).select(*S.USAGE_COLUMNS).withColumns(
            {"vc_year": F.year("u_date").cast("int"), "vc_month": F.month("u_date").cast("int")}
        )
    )


def _usage(spark, *rows):
    """Made-up usage rows: id, usage date, quantity, load date."""
    sql = ", ".join(f"({i}L, 1L, 1001L, {'NULL' if d is None else repr(d)}, {q}, 1L, 2, '{t}')" for i, d, q, t in rows)
    kinds = [f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in S.USAGE.fields]
    return spark.sql(f"SELECT {', '.join(kinds)} FROM VALUES {sql} AS t(id, client_id, type_id, u_date, quantity, unit_of_measure, price, loaded_at)")


def test_ambiguous_ids_stay_hidden(spark, workdir):
    store = CurrentUsage(spark, f"{workdir}/store")
    first, second = _usage(spark, (1, "2024-01-05", 3, "2024-02-01")), _usage(spark, (1, "2024-01-05", 4, "2024-02-01"))
    store.merge(first)
    assert store.read().count() == 1
    store.merge(second)  # disagrees with the stored row of the same load
    store.merge(second)  # the same batch again
    store.merge(_usage(spark, (1, "2024-01-05", 9, "2024-01-15")))  # an older version arrives late
    assert store.read().count() == 0
    store.merge(_usage(spark, (1, "2024-01-06", 5, "2024-03-01")))
    assert [int(r.quantity) for r in store.read().collect()] == [5]


def test_a_date_supplied_later_moves_the_row(spark, workdir):
    store = CurrentUsage(spark, f"{workdir}/store")
    store.merge(_usage(spark, (7, None, 1, "2024-02-01")))
    assert [(r.id, r.vc_year) for r in store.read().collect()] == [(7, None)]
    store.merge(_usage(spark, (7, "2024-01-09", 1, "2024-03-01")))
    assert [(r.id, r.vc_year, r.vc_month) for r in store.read().collect()] == [(7, 2024, 1)]


def test_stream_reads_a_table_of_part_files(spark, workdir):
    raw = read_named(spark, data_dir("sf0.001"), "usages")
    raw.repartition(3).write.parquet(f"{workdir}/tables/usages.parquet")
    assert rows_of(usage_stream_ingest(spark, f"{workdir}/tables")) == rows_of(usage_stream_ingest(spark, data_dir("sf0.001")))

"""Tables of several part files: whatever their names, none is left out, and none may lack a column."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from conftest import data_dir
from helpers import rows_of
from meterbill import schema as S
from meterbill.jobs.streams import usage_stream_ingest
from meterbill.jobs.usage import usage_scan
from meterbill.operators.current import dedup_latest
from meterbill.sources.tables import SchemaMismatch, read_named


def _parts(spark, folder, *frames):
    """Write each frame as one part file without an extension, as some writers name them."""
    table = f"{folder}/usages.parquet"
    os.makedirs(table)
    for i, frame in enumerate(frames):
        frame.coalesce(1).write.parquet(f"{folder}/part-{i}")
        (part,) = [x for x in os.listdir(f"{folder}/part-{i}") if x.startswith("part-") and x.endswith(".parquet")]
        with open(f"{folder}/part-{i}/{part}", "rb") as source, open(f"{table}/part-{i:05d}", "wb") as copy:
            copy.write(source.read())


def test_batch_and_stream_read_every_part_file(spark, workdir):
    raw = read_named(spark, data_dir("sf0.001"), "usages")
    early = raw.where("loaded_at < TIMESTAMP_NTZ '2024-01-01 00:00:00'")
    _parts(spark, workdir, early, raw.exceptAll(early))
    assert rows_of(usage_scan(spark, workdir)) == rows_of(raw)
    assert rows_of(usage_stream_ingest(spark, workdir).select(*S.USAGE_COLUMNS)) == rows_of(dedup_latest(raw))


@pytest.mark.parametrize("column", S.USAGE_COLUMNS)
def test_a_part_file_without_a_column_fails_the_read(spark, workdir, column):
    raw = read_named(spark, data_dir("sf0.001"), "usages").limit(50)
    _parts(spark, workdir, raw, raw.drop(column))
    with pytest.raises(SchemaMismatch, match=column):
        usage_scan(spark, workdir)


def test_a_part_file_without_prices_stops_the_stream(spark, workdir):
    raw = read_named(spark, data_dir("sf0.001"), "usages").limit(50)
    _parts(spark, workdir, raw, raw.drop("price"))
    with pytest.raises(StreamingQueryException, match="lacks this column"):
        usage_stream_ingest(spark, workdir)

"""A usage source chosen at run time by name and optional connection alias."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from meterbill import schema as S
from meterbill.functions.names import LOCAL, canonical_alias, canonical_source
from meterbill.sources.tables import conform


def resolve_source(name: str | None, alias: str | None) -> tuple[str, str]:
    """Check and canonicalise a source name and connection alias before anything is read."""
    return canonical_source(name), canonical_alias(alias)


def read_usage_source(
    spark: SparkSession,
    name: str,
    alias: str | None = None,
    *,
    locations: Mapping[str, str] | None = None,
    connections: Mapping[str, Callable[[SparkSession, str], DataFrame]] | None = None,
) -> DataFrame:
    """Usage from a source named at run time.

    The name and alias are validated first (see ``resolve_source``).  A local
    source is a catalog table of that name, or a Parquet path registered for
    it in ``locations``.  A remote source reads through the reader registered
    for the alias in ``connections`` (for example ``jdbc.usage_reader``), so
    no connection string ever comes from the caller's text.
    """
    source, link = resolve_source(name, alias)
    if link == LOCAL:
        by_name = {k.upper(): v for k, v in (locations or {}).items()}
        df = spark.read.parquet(by_name[source]) if source in by_name else spark.table(source)
    else:
        readers = {k.upper(): v for k, v in (connections or {}).items()}
        if link not in readers:
            raise KeyError(f"no connection registered under alias {link}")
        df = readers[link](spark, source)
    return conform(df, S.USAGE, source)

"""Readers for usage and stored bill tables: Parquet paths, catalog tables and JDBC."""

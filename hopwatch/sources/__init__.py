"""Readers: Parquet tables, delimited files, message streams, landing folders, JDBC."""

from hopwatch.sources.tables import read_table

__all__ = ["read_table"]

"""Sinks: gzip Parquet writers of the star tables with static overwrite, and typed read-back."""

from songlake.sinks.parquet import read_back, table_path, write_parquet

__all__ = ["read_back", "table_path", "write_parquet"]

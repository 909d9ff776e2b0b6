"""Readers: Parquet tables by name, and raw ``::``-delimited text."""

from reelstat.sources.tables import read_table, table_path
from reelstat.sources.delimited import read_rating_file, read_item_file

__all__ = ["read_table", "table_path", "read_rating_file", "read_item_file"]

"""Readers for the topic, the lake, the point store and the landed tables."""

from tickflow.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]

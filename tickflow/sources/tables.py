"""Batch readers for the tables under one root folder.

Each table is a Parquet dataset named ``<root>/<name>.parquet``.  The schema is
always given, so column pruning and filter pushdown reach the scan and an
empty dataset reads as zero rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.schema import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))

"""Shared entry helpers for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import ensure_utc
from tickflow.sources.tables import read_table


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one table under ``tables`` in a UTC session."""
    ensure_utc(spark)
    return read_table(spark, tables, name)

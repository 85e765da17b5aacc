"""Sinks and pipelines: round trips, atomic replacement, replays and error policies."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import tables
from tests.oracle import assert_frames_match
from tickflow.schema import  TYPED_TICK
from tickflow.sinks import versioned


def test_versioned_table_switches_atomically(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    empty = versioned.read_current(spark, root, TYPED_TICK)
    assert empty.count() == 0
    lake = spark.read.schema(TYPED_TICK).parquet(os.path.join(tables("odd"), "lake_ticks.parquet"))
    first = versioned.publish(lake.limit(10), root)
    second = versioned.publish(lake, root)
    assert versioned.current_version(spark, root) == second
    assert versioned.read_current(spark, root, TYPED_TICK).count() == lake.count()
    # The earlier version's files are left untouched for readers still on them.
    assert spark.read.schema(TYPED_TICK).parquet(first).count() == 10


def test_store_compaction_keeps_current_retained_points(spark, scratch_dir):
    from tickflow.plans import points as P

    folder = tables("odd")
    stored = spark.read.parquet(os.path.join(folder, "stored_points.parquet"))
    target = os.path.join(scratch_dir, "store")
    P.compact_store(spark, stored, target)
    got = versioned.read_current(spark, target, stored.schema).drop("write_id", "batch_id", "date")
    want = P.point_retention_compaction(spark, folder)
    assert_frames_match(got.toPandas(), want.toPandas(), ["_measurement", "symbol", "_time"])


def test_command_line_runs_a_job(spark, scratch_dir):
    """`python -m tickflow run` writes a job's rows as Parquet."""
    import subprocess
    import sys

    out = os.path.join(scratch_dir, "upsert")
    subprocess.run(
        [sys.executable, "-m", "tickflow", "run", "point_store_upsert", "--tables", tables("sf0.001"),
         "--output", out, "--master", "local[2]"],
        capture_output=True, text=True, check=True, timeout=600,
    )
    from tickflow.plans import points as P

    assert spark.read.parquet(out).count() == P.point_store_upsert(spark, tables("sf0.001")).count()

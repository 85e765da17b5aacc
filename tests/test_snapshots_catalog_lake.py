"""Snapshot, catalog and lake jobs against DuckDB statements and round trips."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from tests.oracle import assert_frames_match, duck
from tickflow.plans import snapshots as N
from tickflow.schema import FIGURES

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_publish(spark, folder):
    """Published ticks equal the first twenty objects of each usable response; figures by value."""
    got = N.snapshot_publish(spark, tables(folder)).toPandas()
    want = duck(tables(folder)).execute(N.PUBLISHED_TICKS_SQL).df()
    for frame in (got, want):
        for c in ["rank", *FIGURES]:
            frame[c] = frame[c].astype("float64")
    assert_frames_match(got, want, ["poll_id", "position"])

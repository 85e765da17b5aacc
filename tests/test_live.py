"""Live tables and the jobs that carry data through several layers: laws over batches, restarts and repeated runs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import assert_frames_match, check
from tickflow.plans import analytics as A
from tickflow.plans import points as P
from tickflow.schema import ENVELOPE, LIVE_POINT
from tickflow.sinks.delivery import Refused, arrived_points, deliver, read_ledger

KEY = ["_measurement", "symbol", "_time"]


def data_files(root: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "job,sql,key",
    [
        (P.point_store_date_compaction, P.POINT_STORE_DATE_COMPACTION_SQL, ["write_id"]),
    ],
)
def test_job_matches_sql(spark, folder, job, sql, key):
    check(job(spark, tables(folder)), tables(folder), sql, key)


def test_refused_requests_fail_the_batch_and_only_they_are_sent_again(spark, scratch_dir):
    points = P.point_store_upsert(spark, tables("odd"))
    ledger = os.path.join(scratch_dir, "ledger")

    def picky(lines):
        return "400 bad line" if any("bitcoin" in line for line in lines) else None

    with pytest.raises(Refused):
        deliver(points, picky, ledger, 0, keep_lines=True)
    first = read_ledger(spark, ledger)
    assert first.agg(F.max("points")).first()[0] == 20
    refused = first.where("refused IS NOT NULL").count()
    assert refused > 0
    deliver(points, lambda lines: None, ledger, 0, keep_lines=True)
    assert read_ledger(spark, ledger).count() == first.count() + refused
    got = arrived_points(spark, ledger)
    want = points.select(*KEY, "rank", *[F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) for c in P.POINT_FIELDS[1:]])
    assert_frames_match(got.toPandas(), want.toPandas(), KEY)


def messages_of(spark, rows):
    """Made-up topic messages of (symbol, hour, price)."""
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [
            (s.encode(), f'{{"symbol":"{s}","timestamp":"2025-01-01T{h:02d}:00:00","priceUsd":"{p}"}}'.encode(), "t", 0, i, at, 0)
            for i, (s, h, p) in enumerate(rows)
        ],
        ENVELOPE,
    )


def test_symbols_that_differ_in_case_or_hold_odd_signs(spark, scratch_dir):
    rows = [(s, h, 1 + (h * k) % 5) for k, s in enumerate(["bitcoin", "Bitcoin", "a`b"], 2) for h in range(12)]
    messages_of(spark, rows).write.parquet(f"{scratch_dir}/topic_messages.parquet")
    assert A.return_correlation_matrix(spark, scratch_dir).count() == 3
    assert A.return_principal_components(spark, scratch_dir).count() == 3

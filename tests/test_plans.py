"""Physical plans: filters reach the scan, columns are pruned, no Python runs in the transforms."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import tables
from tickflow.plans import analytics as A
from tickflow.plans import points as P
from tickflow.schema import DEFAULT_MEASUREMENT


@pytest.fixture(autouse=True)
def full_metadata(spark):
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    yield
    spark.conf.set(key, before)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_filters_reach_the_scan(spark):
    df = P.dashboard_price_last_hour(spark, tables("sf0.01"), now=dt.datetime(2025, 2, 8))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(_measurement), IsNotNull(symbol), IsNotNull(_time), EqualTo(_measurement," + DEFAULT_MEASUREMENT + "), EqualTo(symbol,bitcoin)" in plan
    assert "GreaterThanOrEqual(_time" in plan and "LessThan(_time" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(P.dashboard_price_last_hour(spark, tables("sf0.01")))
    assert "marketCapUsd" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "job",
    [A.price_returns, A.ohlc_candles_minute, A.moving_average_crossovers, A.rolling_volatility_1h, A.ewma_volatility],
)
def test_no_python_in_transforms(spark, job):
    plan = plan_text(job(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan

"""Point store jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from tests.oracle import check
from tickflow.plans import points as P

FOLDERS = ["sf0.01", "odd"]
KEY = ["_measurement", "symbol", "_time"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert(spark, folder):
    check(P.point_store_upsert(spark, tables(folder)), tables(folder), P.CURRENT_POINTS_SQL, KEY)


@pytest.mark.parametrize("folder", ["sf0.001", *FOLDERS])
def test_dashboard(spark, folder):
    check(P.dashboard_price_last_hour(spark, tables(folder)), tables(folder), P.DASHBOARD_PRICE_LAST_HOUR_SQL, ["_time"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_retention(spark, folder):
    check(P.point_retention_compaction(spark, tables(folder)), tables(folder), P.RETAINED_POINTS_SQL, KEY)


@pytest.mark.parametrize("folder", FOLDERS)
def test_long_form(spark, folder):
    check(P.series_long_form(spark, tables(folder)), tables(folder), P.LONG_FORM_POINTS_SQL, [*KEY, "_field"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_series_window(spark, folder):
    check(P.series_window_query(spark, tables(folder)), tables(folder), P.SERIES_WINDOW_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_downsample(spark, folder):
    check(
        P.series_downsample_mean(spark, tables(folder)),
        tables(folder),
        P.SERIES_DOWNSAMPLE_MEAN_SQL,
        ["_measurement", "symbol", "_field", "_start"],
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_last_value(spark, folder):
    check(P.series_last_value(spark, tables(folder)), tables(folder), P.SERIES_LAST_VALUE_SQL, ["_measurement", "symbol", "_field"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_retention_counts(spark, folder):
    check(P.retention_expiry_counts(spark, tables(folder)), tables(folder), P.RETENTION_EXPIRY_COUNTS_SQL, ["day"])


def test_line_protocol_round_trip(spark):
    """Each line parses back to its point: escaped tag, i-suffixed rank, exact doubles, nanoseconds."""
    import math
    import re

    folder = tables("odd")
    lines = P.line_protocol_export(spark, folder).toPandas()
    current = P.point_store_upsert(spark, folder).toPandas()
    merged = lines.merge(current, on=KEY)
    assert len(merged) == len(current) == len(lines)
    for rec in merged.to_dict("records"):
        row = type("Row", (), rec)
        head, fields, stamp = re.match(r"^((?:[^ \\]|\\.)*) ((?:[^ \\]|\\.)*) (\d+)$", row.line).groups()
        measurement, tag = re.match(r"^((?:[^,\\]|\\.)*),symbol=(.*)$", head).groups()
        assert re.sub(r"\\(.)", r"\1", measurement) == rec["_measurement"]
        assert re.sub(r"\\(.)", r"\1", tag) == row.symbol
        assert int(stamp) == int(rec["_time"].value)
        parsed = dict(part.split("=", 1) for part in fields.split(","))
        assert parsed["rank"] == f"{row.rank}i"
        for name in ["priceUsd", "marketCapUsd", "volumeUsd24Hr", "changePercent24Hr", "vwap24Hr", "supply", "maxSupply"]:
            value = getattr(row, name)
            if math.isfinite(value):
                assert float(parsed[name]) == value
            else:
                assert name not in parsed

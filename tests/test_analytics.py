"""Analytics jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from tests.oracle import check
from tickflow.plans import analytics as A

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("ohlc_candles_minute", "OHLC_CANDLES_MINUTE_SQL", ["symbol", "bucket_start"]),
    ("ohlc_candles_hourly", "OHLC_CANDLES_HOURLY_SQL", ["symbol", "bucket_start"]),
    ("daily_symbol_summary", "DAILY_SYMBOL_SUMMARY_SQL", ["symbol", "day"]),
    ("latest_tick_per_symbol", "LATEST_TICK_PER_SYMBOL_SQL", ["symbol"]),
    ("top_movers_24h", "TOP_MOVERS_24H_SQL", ["direction", "place"]),
    ("vwap_deviation_ranking", "VWAP_DEVIATION_RANKING_SQL", ["place"]),
    ("market_dominance_hourly", "MARKET_DOMINANCE_HOURLY_SQL", ["hour"]),
    ("top_k_market_cap_hourly", "TOP_K_MARKET_CAP_HOURLY_SQL", ["hour", "place"]),
    ("market_breadth_hourly", "MARKET_BREADTH_HOURLY_SQL", ["hour"]),
    ("rank_change_events", "RANK_CHANGE_EVENTS_SQL", ["symbol", "tick_time"]),
    ("price_returns", "PRICE_RETURNS_SQL", ["symbol", "tick_time"]),
    ("rolling_volatility_1h", "ROLLING_VOLATILITY_1H_SQL", ["symbol", "tick_time"]),
    ("return_zscore_anomalies", "RETURN_ZSCORE_ANOMALIES_SQL", ["symbol", "tick_time"]),
    ("feed_gap_detection", "FEED_GAP_DETECTION_SQL", ["symbol", "gap_start"]),
    ("stale_price_runs", "STALE_PRICE_RUNS_SQL", ["symbol", "run_start"]),
    ("supply_cap_violations", "SUPPLY_CAP_VIOLATIONS_SQL", ["symbol", "tick_time"]),
    ("market_cap_consistency", "MARKET_CAP_CONSISTENCY_SQL", ["symbol", "tick_time"]),
    ("catalog_enriched_ticks", "CATALOG_ENRICHED_TICKS_SQL", ["symbol", "tick_time"]),
    ("asset_last_seen", "ASSET_LAST_SEEN_SQL", ["asset_id"]),
    ("moving_average_crossovers", "MOVING_AVERAGE_CROSSOVERS_SQL", ["symbol", "tick_time"]),
    ("asof_pair_alignment", "ASOF_PAIR_ALIGNMENT_SQL", ["base_time"]),
    ("heavy_hitter_keys", "HEAVY_HITTER_KEYS_SQL", ["key"]),
    ("minute_grid_forward_fill", "MINUTE_GRID_FORWARD_FILL_SQL", ["symbol", "minute"]),
    ("return_correlation_matrix", "RETURN_CORRELATION_MATRIX_SQL", ["sym_a", "sym_b"]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, folder, name, sql, key):
    check(getattr(A, name)(spark, tables(folder)), tables(folder), getattr(A, sql), key, rel=1e-8)

"""Market analytics over clean ticks: candles, summaries, returns, rankings, checks.

All jobs start from :func:`tickflow.operators.ticks.clean_ticks` (one tick per
symbol and time, last log version winning).  Grouped statistics are plain
aggregates that combine map-side.  Order-dependent statistics (returns, runs,
moving averages) use :mod:`tickflow.operators.sequence`, which splits every
symbol's history into hourly pieces so that a dominant asset is spread over
many tasks.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.decode import is_finite
from tickflow.operators.points import as_interval
from tickflow.operators.sequence import (
    fill_forward,
    previous_values,
    rows_window,
    running_sum,
    sequence_index,
    time_window,
)
from tickflow.operators.ticks import CLEAN_TICK_COLUMNS, decode_topic, distinct_messages
from tickflow.operators.ticks import clean_ticks as _clean
from tickflow.plans.base import load
from tickflow.plans.topic import CLEAN_TICKS_SQL

HOUR = 3600


def ticks(spark: SparkSession, tables: str) -> DataFrame:
    return _clean(load(spark, tables, "topic_messages"))


def hour_bucket(col: str = "tick_time") -> Column:
    """The piece of a symbol's history a sequence step works on."""
    return F.date_trunc("hour", F.col(col))


def usable(c: str = "priceUsd") -> Column:
    return is_finite(F.col(c))


def _candles(spark: SparkSession, tables: str, unit: str) -> DataFrame:
    priced = ticks(spark, tables).where(usable())
    return priced.groupBy("symbol", F.date_trunc(unit, "tick_time").alias("bucket_start")).agg(
        F.min_by("priceUsd", "tick_time").alias("open"),
        F.max("priceUsd").alias("high"),
        F.min("priceUsd").alias("low"),
        F.max_by("priceUsd", "tick_time").alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    ).select("symbol", "bucket_start", "open", "high", "low", "close", "ticks")


def ohlc_candles_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Open, high, low and close of usable prices per symbol and UTC minute."""
    return _candles(spark, tables, "minute")


def ohlc_candles_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Open, high, low and close of usable prices per symbol and UTC hour."""
    return _candles(spark, tables, "hour")


def daily_symbol_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol and UTC day: tick counts and price, vwap, cap and rank statistics."""
    t = ticks(spark, tables)
    price = F.when(usable(), F.col("priceUsd"))
    price_time = F.when(usable(), F.col("tick_time"))
    return t.groupBy("symbol", F.to_date("tick_time").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(price).alias("price_ticks"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"),
        F.min_by(F.col("priceUsd"), price_time).alias("first_price"),
        F.max_by(F.col("priceUsd"), price_time).alias("last_price"),
        F.avg(F.when(usable("vwap24Hr"), F.col("vwap24Hr"))).alias("avg_vwap"),
        F.max(F.when(usable("marketCapUsd"), F.col("marketCapUsd"))).alias("max_market_cap"),
        F.min("rank").alias("best_rank"),
    )


def latest_ticks(t: DataFrame) -> DataFrame:
    """Each symbol's tick with the greatest tick_time, all columns kept.

    Tick times are unique per symbol, so each column is taken with its own
    ``max_by`` on the time: fixed-width buffers, a hash aggregate, and one
    small row per symbol and task before the shuffle.
    """
    rest = [c for c in CLEAN_TICK_COLUMNS if c not in ("symbol", "tick_time")]
    latest = t.groupBy("symbol").agg(
        F.max("tick_time").alias("tick_time"), *[F.max_by(F.col(c), "tick_time").alias(c) for c in rest]
    )
    return latest.select(*CLEAN_TICK_COLUMNS)


def latest_tick_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """The current state of every symbol: its latest tick with all figures."""
    return latest_ticks(ticks(spark, tables))


def _top(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``place``.

    ``orderBy().limit()`` keeps a top-k per task before merging, so only
    ``k`` rows per task cross the network.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_movers_24h(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k biggest 24-hour gainers and losers among symbols' latest ticks."""
    latest = latest_ticks(ticks(spark, tables)).where(usable("changePercent24Hr"))
    chg = F.col("changePercent24Hr")
    gainers = _top(latest, k, [chg.desc(), F.col("symbol").asc()]).withColumn("direction", F.lit("gainers"))
    losers = _top(latest, k, [chg.asc(), F.col("symbol").asc()]).withColumn("direction", F.lit("losers"))
    cols = ["direction", "place", "symbol", "changePercent24Hr", "tick_time"]
    return gainers.select(*cols).unionByName(losers.select(*cols))


def vwap_deviation_ranking(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Symbols whose latest price strays furthest from their 24-hour vwap."""
    latest = latest_ticks(ticks(spark, tables)).where(
        usable("priceUsd") & usable("vwap24Hr") & (F.col("vwap24Hr") != 0)
    )
    dev = latest.withColumn("deviation", F.col("priceUsd") / F.col("vwap24Hr") - 1)
    top = _top(dev, k, [F.abs("deviation").desc(), F.col("symbol").asc()])
    return top.select("place", "symbol", "priceUsd", "vwap24Hr", "deviation")


def _hourly_latest(t: DataFrame, column: str) -> DataFrame:
    """Per UTC hour and symbol, ``column`` of the latest tick where it is finite."""
    return (
        t.where(usable(column))
        .groupBy(F.date_trunc("hour", "tick_time").alias("hour"), "symbol")
        .agg(F.max_by(F.col(column), F.col("tick_time")).alias(column))
    )


def market_dominance_hourly(spark: SparkSession, tables: str, symbol: str = "bitcoin") -> DataFrame:
    """One asset's share of the summed market cap of all assets per UTC hour."""
    caps = _hourly_latest(ticks(spark, tables), "marketCapUsd")
    per_hour = caps.groupBy("hour").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("marketCapUsd").alias("total_cap"),
        F.max(F.when(F.col("symbol") == symbol, F.col("marketCapUsd"))).alias("asset_cap"),
    )
    return per_hour.withColumn("dominance", F.col("asset_cap") / F.col("total_cap"))


def market_index_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """An index of all assets' prices per UTC hour, weighted by market cap; the first hour is 100.

    An hour changes the index by the mean price change, since the hour before
    it in the data, of the assets that ticked in both.
    """
    positive = usable() & (F.col("priceUsd") > 0) & usable("marketCapUsd") & (F.col("marketCapUsd") > 0)
    last = ticks(spark, tables).where(positive).groupBy("symbol", hour_bucket().alias("hour")).agg(
        F.max_by("priceUsd", "tick_time").alias("price"), F.max_by("marketCapUsd", "tick_time").alias("cap")
    )
    before = Window.partitionBy("symbol").orderBy("hour")  # a row per hour, however often the asset ticks
    old_price, old_cap = F.lag("price").over(before), F.lag("cap").over(before)
    moves = last.select("hour", F.lag("hour").over(before).alias("since"), (F.col("price") / old_price).alias("ratio"), old_cap.alias("weight"))
    by_step = moves.groupBy("hour", "since").agg(
        (F.sum(F.col("ratio") * F.col("weight")) / F.sum("weight")).alias("change"), F.count("ratio").alias("assets")
    )
    # An asset that skipped the hour before has an older `since`: of an hour's steps only the one from that hour counts.
    steps = by_step.groupBy("hour").agg(F.max_by(F.struct("since", "change", "assets"), "since").alias("s"))
    hours = Window.orderBy("hour")
    joined = steps.select("hour", F.when(F.col("s.since") == F.lag("hour").over(hours), F.col("s")).alias("s"))
    level = F.lit(100.0) * F.exp(F.sum(F.coalesce(F.ln("s.change"), F.lit(0.0))).over(hours))
    return joined.select("hour", level.alias("index_level"), F.coalesce("s.assets", F.lit(0)).cast("bigint").alias("assets"))


def top_k_market_cap_hourly(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k largest assets by market cap in each UTC hour."""
    caps = _hourly_latest(ticks(spark, tables), "marketCapUsd")
    w = Window.partitionBy("hour").orderBy(F.col("marketCapUsd").desc(), F.col("symbol").asc())
    ranked = caps.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
    return ranked.select("hour", "place", "symbol", "marketCapUsd")


def market_breadth_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Assets up, down or flat over 24 hours, per UTC hour."""
    chg = _hourly_latest(ticks(spark, tables), "changePercent24Hr")
    c = F.col("changePercent24Hr")
    return chg.groupBy("hour").agg(
        F.count(F.when(c > 0, 1)).alias("advancing"),
        F.count(F.when(c < 0, 1)).alias("declining"),
        F.count(F.when(c == 0, 1)).alias("unchanged"),
    )


def rank_change_events(spark: SparkSession, tables: str) -> DataFrame:
    """Each change of an asset's rank between consecutive ranked ticks."""
    ranked = ticks(spark, tables).where(F.col("rank").isNotNull()).select("symbol", "tick_time", "rank")
    prev = previous_values(ranked, ["symbol"], ["tick_time"], ["rank"], hour_bucket())
    return prev.where(F.col("prev_rank").isNotNull() & (F.col("prev_rank") != F.col("rank"))).select(
        "symbol", "tick_time", F.col("prev_rank").alias("old_rank"), F.col("rank").alias("new_rank")
    )


def returns(t: DataFrame, with_index: bool = False) -> DataFrame:
    """Log returns between each symbol's consecutive usable, positive prices.

    With ``with_index``, ``n`` is each return's 0-based position among its
    symbol's returns.
    """
    priced = t.where(usable() & (F.col("priceUsd") > 0)).select("symbol", "tick_time", "priceUsd")
    prev = previous_values(
        priced, ["symbol"], ["tick_time"], ["tick_time", "priceUsd"], hour_bucket(), index="tick_index" if with_index else None
    )
    extra = [(F.col("tick_index") - 1).alias("n")] if with_index else []
    return prev.where(F.col("prev_priceUsd").isNotNull()).select(
        "symbol",
        "tick_time",
        F.col("prev_tick_time").alias("prev_time"),
        F.log(F.col("priceUsd") / F.col("prev_priceUsd")).alias("log_return"),
        ((F.unix_micros("tick_time") - F.unix_micros("prev_tick_time")) / 1e6).alias("gap_seconds"),
        *extra,
    )


def price_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Log returns between each symbol's consecutive priced ticks."""
    return returns(ticks(spark, tables))


def rolling_volatility_1h(spark: SparkSession, tables: str) -> DataFrame:
    """Sample standard deviation of each symbol's returns in ``(t - 1h, t]``."""
    r = returns(ticks(spark, tables)).select("symbol", "tick_time", "log_return")
    out = time_window(
        r,
        ["symbol"],
        "tick_time",
        HOUR,
        {
            "returns": lambda w: F.count("log_return").over(w),
            "sd": lambda w: F.stddev_samp("log_return").over(w),
        },
    )
    return out.select(
        "symbol",
        "tick_time",
        "returns",
        F.when(F.col("returns") >= 2, F.col("sd")).alias("volatility"),
    )


def return_zscore_anomalies(spark: SparkSession, tables: str, threshold: float = 4.0, min_window: int = 10) -> DataFrame:
    """Returns more than ``threshold`` sample deviations from their trailing hour."""
    r = returns(ticks(spark, tables)).select("symbol", "tick_time", "log_return")
    out = time_window(
        r,
        ["symbol"],
        "tick_time",
        HOUR,
        {
            "n": lambda w: F.count("log_return").over(w),
            "mean": lambda w: F.avg("log_return").over(w),
            "sd": lambda w: F.stddev_samp("log_return").over(w),
        },
        include_current=False,
    )
    scored = out.where((F.col("n") >= min_window) & (F.col("sd") > 0)).withColumn(
        "z", (F.col("log_return") - F.col("mean")) / F.col("sd")
    )
    return scored.where(F.abs("z") > threshold).select("symbol", "tick_time", "log_return", "z")


def moving_average_crossovers(spark: SparkSession, tables: str, short: int = 5, long: int = 20) -> DataFrame:
    """Crossings of the short and long simple moving averages of usable prices."""
    priced = ticks(spark, tables).where(usable()).select("symbol", "tick_time", "priceUsd")
    indexed = sequence_index(priced, ["symbol"], ["tick_time"], hour_bucket())
    smas = rows_window(
        indexed,
        ["symbol"],
        "seq",
        long - 1,
        {
            "sma_short": lambda w: F.avg("priceUsd").over(w.rowsBetween(-(short - 1), 0)),
            "sma_long": lambda w: F.avg("priceUsd").over(w.rowsBetween(-(long - 1), 0)),
            "low": lambda w: F.min("priceUsd").over(w.rowsBetween(-(long - 1), 0)),
            "high": lambda w: F.max("priceUsd").over(w.rowsBetween(-(long - 1), 0)),
        },
    )
    signed = smas.where(F.col("seq") >= long - 1).withColumn(
        # Averages of one frozen price differ by rounding alone.
        "s", F.when(F.col("low") == F.col("high"), 0.0).otherwise(F.signum(F.col("sma_short") - F.col("sma_long")))
    )
    nonzero = signed.where(F.col("s") != 0)
    prev = previous_values(nonzero, ["symbol"], ["tick_time"], ["s"], hour_bucket())
    crossings = prev.where(F.col("prev_s").isNotNull() & (F.col("prev_s") != F.col("s")))
    return crossings.select(
        "symbol",
        "tick_time",
        F.when(F.col("s") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        "sma_short",
        "sma_long",
    )


def feed_gap_detection(spark: SparkSession, tables: str, threshold: dt.timedelta | str = "10 minutes") -> DataFrame:
    """Consecutive ticks of a symbol more than ``threshold`` apart."""
    t = ticks(spark, tables).select("symbol", "tick_time")
    prev = previous_values(t, ["symbol"], ["tick_time"], ["tick_time"], F.to_date("tick_time"))
    gaps = prev.where(F.col("prev_tick_time") + as_interval(threshold) < F.col("tick_time"))
    return gaps.select(
        "symbol",
        F.col("prev_tick_time").alias("gap_start"),
        F.col("tick_time").alias("gap_end"),
        ((F.unix_micros("tick_time") - F.unix_micros("prev_tick_time")) / 1e6).alias("gap_seconds"),
    )


def stale_price_runs(spark: SparkSession, tables: str, min_ticks: int = 5) -> DataFrame:
    """Runs of consecutive ticks repeating exactly the same price.

    A run starts wherever the price differs from the previous tick's (NULL and
    NaN equal nothing); run ids are a running count of starts per symbol.
    """
    t = ticks(spark, tables).select("symbol", "tick_time", "priceUsd")
    prev = previous_values(t, ["symbol"], ["tick_time"], ["priceUsd"], hour_bucket())
    p, q = F.col("priceUsd"), F.col("prev_priceUsd")
    valid = p.isNotNull() & ~F.isnan(p)
    same = valid & q.isNotNull() & ~F.isnan(q) & (p == q)
    runs = running_sum(
        prev, ["symbol"], ["tick_time"], F.when(same, 0).otherwise(1).cast("long"), hour_bucket(), "run_id"
    )
    grouped = runs.where(valid).groupBy("symbol", "run_id").agg(
        F.min("tick_time").alias("run_start"),
        F.max("tick_time").alias("run_end"),
        F.count(F.lit(1)).alias("ticks"),
        F.first("priceUsd").alias("priceUsd"),
    )
    return grouped.where(F.col("ticks") >= min_ticks).select("symbol", "run_start", "run_end", "ticks", "priceUsd")


def supply_cap_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Ticks whose circulating supply exceeds the maximum supply."""
    t = ticks(spark, tables)
    bad = t.where(usable("supply") & usable("maxSupply") & (F.col("maxSupply") > 0) & (F.col("supply") > F.col("maxSupply")))
    return bad.select(
        "symbol", "tick_time", "supply", "maxSupply", (F.col("supply") / F.col("maxSupply") - 1).alias("excess")
    )


def market_cap_consistency(spark: SparkSession, tables: str, limit: float = 0.01) -> DataFrame:
    """Ticks whose market cap differs from price times supply by more than ``limit``."""
    t = ticks(spark, tables).where(
        usable("priceUsd") & usable("supply") & usable("marketCapUsd")
        & (F.col("priceUsd") > 0) & (F.col("supply") > 0) & (F.col("marketCapUsd") > 0)
    )
    err = F.abs(F.col("marketCapUsd") - F.col("priceUsd") * F.col("supply")) / F.col("marketCapUsd")
    return t.withColumn("rel_error", err).where(F.col("rel_error") > limit).select(
        "symbol", "tick_time", "priceUsd", "supply", "marketCapUsd", "rel_error"
    )


def catalog_enriched_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Ticks with the catalog's ticker, name, category and max supply.

    The catalog side is pruned to five columns; adaptive execution broadcasts
    it when its measured size is small and shuffles otherwise.
    """
    t = ticks(spark, tables).select("symbol", "tick_time", "priceUsd", "marketCapUsd")
    assets = load(spark, tables, "assets").select(
        F.col("asset_id").alias("symbol"), "ticker", "name", "category", "max_supply"
    )
    return t.join(assets, on="symbol", how="left")


def asset_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Per catalog asset: its tick count and latest tick time."""
    seen = ticks(spark, tables).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.max("tick_time").alias("last_tick_time")
    )
    assets = load(spark, tables, "assets").select("asset_id")
    joined = assets.join(seen, assets.asset_id == seen.symbol, "left")
    return joined.select("asset_id", F.coalesce("ticks", F.lit(0)).alias("ticks"), "last_tick_time")


def minute_grid_forward_fill(spark: SparkSession, tables: str, symbols: list[str] | None = None) -> DataFrame:
    """A gap-free per-minute price series, carrying the last usable price forward.

    The grid is generated day by day so one symbol's years of minutes spread
    over many tasks; the carry across days uses a per-day summary.
    """
    symbols = list(symbols or ["bitcoin"])
    priced = ticks(spark, tables).where(F.col("symbol").isin(symbols) & usable())
    per_minute = priced.groupBy("symbol", F.date_trunc("minute", "tick_time").alias("minute")).agg(
        F.max_by("priceUsd", "tick_time").alias("price")
    )
    span = per_minute.groupBy("symbol").agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    days = span.select(
        "symbol", "lo", "hi",
        F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    day_start = F.col("day").cast("timestamp")
    grid = days.select(
        "symbol",
        F.explode(
            F.sequence(
                F.greatest(F.col("lo"), day_start),
                F.least(F.col("hi"), day_start + F.expr("INTERVAL 1439 MINUTES")),
                F.expr("INTERVAL 1 MINUTE"),
            )
        ).alias("minute"),
    )
    joined = grid.join(per_minute, ["symbol", "minute"], "left").withColumn(
        "filled", F.col("price").isNull()
    )
    filled = fill_forward(joined, ["symbol"], ["minute"], ["price"], F.to_date("minute"))
    return filled.select("symbol", "minute", "price", "filled")


def asof_pair_alignment(spark: SparkSession, tables: str, base: str = "bitcoin", other: str | None = None) -> DataFrame:
    """Each usable base tick with the other asset's latest usable tick at or before it.

    ``other`` defaults to the symbol other than ``base`` with most ticks.  Both
    series are merged in time order and the other's last values carried
    forward, day by day with a carry between days.
    """
    t = ticks(spark, tables)
    if other is None:
        other_col = (
            t.where(F.col("symbol") != base)
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("symbol").asc())
            .limit(1)
            .select("symbol")
            .scalar()
        )
    else:
        other_col = F.lit(other)
    priced = t.where(usable()).select("symbol", "tick_time", "priceUsd")
    base_rows = priced.where(F.col("symbol") == base).select(
        F.lit(1).alias("role"),
        F.col("tick_time").alias("t"),
        F.col("priceUsd").alias("base_price"),
        F.lit(None).cast("timestamp").alias("other_time"),
        F.lit(None).cast("double").alias("other_price"),
    )
    other_rows = priced.where(F.col("symbol") == other_col).select(
        F.lit(0).alias("role"),
        F.col("tick_time").alias("t"),
        F.lit(None).cast("double").alias("base_price"),
        F.col("tick_time").alias("other_time"),
        F.col("priceUsd").alias("other_price"),
    )
    merged = base_rows.unionByName(other_rows).withColumn("pair", F.lit(0))
    filled = fill_forward(merged, ["pair"], ["t", "role"], ["other_time", "other_price"], F.to_date("t"))
    return filled.where(F.col("role") == 1).select(
        F.col("t").alias("base_time"), "base_price", "other_time", "other_price"
    )


def approx_price_quantiles_daily(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of usable prices per symbol and UTC day."""
    priced = ticks(spark, tables).where(usable())
    q = priced.groupBy("symbol", F.to_date("tick_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("priceUsd", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select("symbol", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def ingest_delay_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of ingest delay per partition."""
    t = ticks(spark, tables).withColumn(
        "delay", (F.unix_micros("log_time") - F.unix_micros("tick_time")) / 1e6
    )
    q = t.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("delay", [0.5, 0.99], accuracy).alias("q")
    )
    return q.select("partition", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def tick_sample_per_symbol(spark: SparkSession, tables: str, k: int = 5, seed: int = 0, salt_buckets: int = 64) -> DataFrame:
    """A uniform sample of up to ``k`` ticks per symbol, the same for the same seed.

    Each tick gets a pseudo-random key from a hash of the seed and the tick's
    identity; the sample is the ``k`` smallest keys per symbol.  The top-k runs
    in two levels (per salt bucket, then per symbol) so a symbol's ticks are
    never sorted in one task.
    """
    t = ticks(spark, tables).select("symbol", "tick_time", "priceUsd", "partition", "offset")
    keyed = t.withColumn("r", F.xxhash64(F.lit(seed), "symbol", "tick_time")).withColumn(
        "salt", F.pmod(F.col("r"), F.lit(salt_buckets))
    )
    w1 = Window.partitionBy("symbol", "salt").orderBy("r", "tick_time")
    first = keyed.withColumn("n", F.row_number().over(w1)).where(F.col("n") <= k)
    w2 = Window.partitionBy("symbol").orderBy("r", "tick_time")
    sample = first.withColumn("n", F.row_number().over(w2)).where(F.col("n") <= k)
    return sample.select("symbol", "tick_time", "priceUsd", "partition", "offset")


def approx_distinct_symbols_hourly(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty symbols per UTC hour of log time (HyperLogLog++)."""
    decoded = decode_topic(load(spark, tables, "topic_messages"), keep=["log_time"])
    sym = F.when(F.col("symbol") != "", F.col("symbol"))
    return decoded.groupBy(F.date_trunc("hour", "log_time").alias("hour")).agg(
        F.approx_count_distinct(sym, rsd).alias("symbols")
    )


def heavy_hitter_keys(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` keys carrying the most distinct messages.

    Counts are exact: one keyed aggregate after de-duplicating log positions,
    with map-side combining, then a top-k that keeps ``k`` rows per task.
    """
    messages = distinct_messages(load(spark, tables, "topic_messages")).where(F.col("key").isNotNull())
    counts = messages.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("key").asc()).limit(k)
    return top.select(F.col("key").cast("string").alias("key"), "messages")



# ---- exponentially weighted volatility ----------------------------------


def ewma_volatility(spark: SparkSession, tables: str, decay: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility of returns: ``v = decay v' + (1 - decay) r^2``.

    The recursion starts at the first squared return.  Each symbol's returns are
    cut into pieces of ``h`` positions, computed in parallel: unrolled, a
    piece's own part is a running sum of ``a_i decay^(t - i)``, whose scale
    factors stay below 1e40.  What a piece inherits from those before it comes
    from a table of their end values, back to where ``decay^n`` is zero in
    double precision.
    """
    h = max(1, math.ceil(40 / -math.log10(decay)))
    idx = returns(ticks(spark, tables), with_index=True).select("symbol", "tick_time", "log_return", "n")
    sq = F.col("log_return") * F.col("log_return")
    part, j = F.floor(F.col("n") / h), F.col("n") % h
    a = F.when(F.col("n") == 0, sq).otherwise((1 - decay) * sq)
    w = Window.partitionBy("symbol", "part").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    pieces = idx.select("symbol", "tick_time", "n", part.alias("part"), j.alias("j"), a.alias("a"))
    own = pieces.withColumn("own", F.pow(F.lit(decay), F.col("j")) * F.sum(F.col("a") * F.pow(F.lit(decay), -F.col("j"))).over(w))
    ends = own.groupBy("symbol", "part").agg(F.max_by("own", "n").alias("end"))
    order = Window.partitionBy("symbol").orderBy("part")
    reach = math.ceil(324 / 40)
    inherited = sum((F.coalesce(F.lag("end", i + 1).over(order), F.lit(0.0)) * decay ** (h * i) for i in range(reach)), F.lit(0.0))
    v = F.col("own") + F.col("inherited") * F.pow(F.lit(decay), F.col("j") + 1)
    carried = own.join(ends.select("symbol", "part", inherited.alias("inherited")), ["symbol", "part"])
    return carried.select("symbol", "tick_time", F.sqrt(v).alias("ewma_vol"))


# ---- hourly returns across the most-traded assets -----------------------


def most_traded(t: DataFrame, k: int) -> list[str]:
    """The ``k`` symbols with most ticks, ties by symbol; at most ``k`` names reach the driver."""
    top = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("symbol").asc()).limit(k)
    return sorted(row.symbol for row in top.collect())


def hourly_returns(t: DataFrame, symbols: list[str]) -> DataFrame:
    """``(symbol, hour, r)``: log return of the hourly close against the previous hour's close."""
    closes = (
        t.where(F.col("symbol").isin(symbols) & usable() & (F.col("priceUsd") > 0))
        .groupBy("symbol", F.date_trunc("hour", "tick_time").alias("hour"))
        .agg(F.max_by("priceUsd", "tick_time").alias("close"))
    )
    prev = closes.select("symbol", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("close").alias("prev_close"))
    return closes.join(prev, ["symbol", "hour"]).select("symbol", "hour", F.log(F.col("close") / F.col("prev_close")).alias("r"))


def _wide_returns(t: DataFrame, symbols: list[str]) -> DataFrame:
    """Hourly returns with a column for each symbol, named by its place in ``symbols`` (column names ignore case, symbols don't)."""
    place = F.array_position(F.array(*[F.lit(s) for s in symbols]), F.col("symbol")) - 1
    placed = hourly_returns(t, symbols).withColumn("place", place)
    return placed.groupBy("hour").pivot("place", list(range(len(symbols)))).agg(F.first("r"))


def return_correlation_matrix(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Pearson correlation of hourly log returns for every pair of the k most-traded assets.

    Returns are pivoted to one row per hour (k columns), and all pair
    statistics come from one aggregate over that table; no pairs of rows are
    formed.
    """
    t = ticks(spark, tables)
    names = most_traded(t, k)
    schema = "sym_a string, sym_b string, n bigint, corr double"
    if len(names) < 2:
        return spark.createDataFrame([], schema)
    wide = _wide_returns(t, names)
    stats = []
    for i, a in enumerate(names):
        for j, b in enumerate(names[i + 1 :], i + 1):
            both = F.col(str(i)).isNotNull() & F.col(str(j)).isNotNull()
            xa, xb = F.when(both, F.col(str(i))), F.when(both, F.col(str(j)))
            stats.append(
                F.struct(
                    F.lit(a).alias("sym_a"),
                    F.lit(b).alias("sym_b"),
                    F.count(xa).alias("n"),
                    F.corr(xa, xb).alias("c"),
                    F.stddev_pop(xa).alias("sa"),
                    F.stddev_pop(xb).alias("sb"),
                )
            )
    row = wide.agg(F.array(*stats).alias("pairs"))
    pairs = row.select(F.explode("pairs").alias("p")).select("p.*")
    ok = (F.col("n") >= 3) & (F.col("sa") > 0) & (F.col("sb") > 0) & ~F.isnan("c")
    return pairs.select("sym_a", "sym_b", "n", F.when(ok, F.col("c")).alias("corr"))


def return_principal_components(spark: SparkSession, tables: str, k: int = 10, components: int = 3) -> DataFrame:
    """Leading eigenvalues of the covariance of hourly returns across the k most-traded assets.

    Spark builds the hourly return table and the k-by-k covariance in one
    aggregate; only those k*k numbers reach the driver for the eigen
    decomposition.  No rows when fewer than k + 1 complete hours exist.
    """
    import numpy as np

    schema = "component int, eigenvalue double, share double"
    t = ticks(spark, tables)
    names = most_traded(t, k)
    if not names:
        return spark.createDataFrame([], schema)
    wide = _wide_returns(t, names)
    cols = [F.col(str(i)) for i in range(len(names))]
    complete = wide.where(F.greatest(*[c.isNull().cast("int") for c in cols]) == 0) if len(cols) > 1 else wide.where(cols[0].isNotNull())
    covs = [F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    row = complete.agg(F.count(F.lit(1)).alias("hours"), *covs).first()
    if row["hours"] < len(names) + 1:
        return spark.createDataFrame([], schema)
    m = np.zeros((len(names), len(names)))
    for i in range(len(names)):
        for j in range(i, len(names)):
            m[i, j] = m[j, i] = row[f"c{i}_{j}"]
    values = sorted(np.linalg.eigvalsh(m), reverse=True)
    trace = float(np.trace(m))
    rows = [(i + 1, float(v), float(v) / trace if trace else None) for i, v in enumerate(values[:components])]
    return spark.createDataFrame(rows, schema)



# DuckDB statements of what the jobs above return, over the tables as views.

OHLC_CANDLES_MINUTE_SQL = f"""
SELECT symbol, date_trunc('minute', tick_time) AS bucket_start, arg_min(priceUsd, tick_time) AS open,
       max(priceUsd) AS high, min(priceUsd) AS low, arg_max(priceUsd, tick_time) AS close, count(*) AS ticks
FROM ({CLEAN_TICKS_SQL}) WHERE isfinite(priceUsd) GROUP BY ALL
"""

OHLC_CANDLES_HOURLY_SQL = OHLC_CANDLES_MINUTE_SQL.replace("date_trunc('minute'", "date_trunc('hour'")

DAILY_SYMBOL_SUMMARY_SQL = f"""
SELECT symbol, CAST(tick_time AS DATE) AS day, count(*) AS ticks,
       count(*) FILTER (WHERE isfinite(priceUsd)) AS price_ticks,
       min(priceUsd) FILTER (WHERE isfinite(priceUsd)) AS min_price,
       max(priceUsd) FILTER (WHERE isfinite(priceUsd)) AS max_price,
       avg(priceUsd) FILTER (WHERE isfinite(priceUsd)) AS avg_price,
       arg_min(priceUsd, tick_time) FILTER (WHERE isfinite(priceUsd)) AS first_price,
       arg_max(priceUsd, tick_time) FILTER (WHERE isfinite(priceUsd)) AS last_price,
       avg(vwap24Hr) FILTER (WHERE isfinite(vwap24Hr)) AS avg_vwap,
       max(marketCapUsd) FILTER (WHERE isfinite(marketCapUsd)) AS max_market_cap,
       min(rank) AS best_rank
FROM ({CLEAN_TICKS_SQL}) GROUP BY ALL
"""

LATEST_TICK_PER_SYMBOL_SQL = f"""
SELECT * FROM ({CLEAN_TICKS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY tick_time DESC) = 1
"""

TOP_MOVERS_24H_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_TICK_PER_SYMBOL_SQL}) WHERE isfinite(changePercent24Hr))
SELECT * FROM (
  SELECT 'gainers' AS direction, row_number() OVER (ORDER BY changePercent24Hr DESC, symbol) AS place,
         symbol, changePercent24Hr, tick_time FROM l
  UNION ALL
  SELECT 'losers', row_number() OVER (ORDER BY changePercent24Hr ASC, symbol), symbol, changePercent24Hr, tick_time FROM l
) WHERE place <= 10
"""

VWAP_DEVIATION_RANKING_SQL = f"""
SELECT place, symbol, priceUsd, vwap24Hr, deviation FROM (
  SELECT row_number() OVER (ORDER BY abs(priceUsd / vwap24Hr - 1) DESC, symbol) AS place, symbol, priceUsd,
         vwap24Hr, priceUsd / vwap24Hr - 1 AS deviation
  FROM ({LATEST_TICK_PER_SYMBOL_SQL}) WHERE isfinite(priceUsd) AND isfinite(vwap24Hr) AND vwap24Hr <> 0
) WHERE place <= 20
"""

_HOURLY_CAP = f"""
SELECT date_trunc('hour', tick_time) AS hour, symbol, arg_max(marketCapUsd, tick_time) AS cap
FROM ({CLEAN_TICKS_SQL}) WHERE isfinite(marketCapUsd) GROUP BY ALL
"""

MARKET_DOMINANCE_HOURLY_SQL = f"""
SELECT hour, count(*) AS symbols, sum(cap) AS total_cap, max(cap) FILTER (WHERE symbol = 'bitcoin') AS asset_cap,
       max(cap) FILTER (WHERE symbol = 'bitcoin') / sum(cap) AS dominance
FROM ({_HOURLY_CAP}) GROUP BY hour
"""

MARKET_INDEX_HOURLY_SQL = f"""
WITH clean AS ({CLEAN_TICKS_SQL}),
last AS (SELECT symbol, date_trunc('hour', tick_time) AS hour, arg_max(priceUsd, tick_time) AS price, arg_max(marketCapUsd, tick_time) AS cap
         FROM clean WHERE isfinite(priceUsd) AND priceUsd > 0 AND isfinite(marketCapUsd) AND marketCapUsd > 0 GROUP BY ALL),
hours AS (SELECT hour, lag(hour) OVER (ORDER BY hour) AS since FROM (SELECT DISTINCT hour FROM last)),
steps AS (SELECT h.hour, sum(o.cap * n.price / o.price) / sum(o.cap) AS change, count(o.cap) AS assets
          FROM hours h LEFT JOIN last o ON o.hour = h.since LEFT JOIN last n ON n.hour = h.hour AND n.symbol = o.symbol
          WHERE o.symbol IS NULL OR n.symbol IS NOT NULL GROUP BY ALL)
SELECT hour, 100 * exp(sum(coalesce(ln(change), 0)) OVER (ORDER BY hour)) AS index_level, coalesce(assets, 0) AS assets
FROM hours LEFT JOIN steps USING (hour)
"""

TOP_K_MARKET_CAP_HOURLY_SQL = f"""
SELECT hour, place, symbol, cap AS marketCapUsd FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY cap DESC, symbol) AS place FROM ({_HOURLY_CAP})
) WHERE place <= 10
"""

MARKET_BREADTH_HOURLY_SQL = f"""
SELECT hour, count(*) FILTER (WHERE c > 0) AS advancing, count(*) FILTER (WHERE c < 0) AS declining,
       count(*) FILTER (WHERE c = 0) AS unchanged
FROM (SELECT date_trunc('hour', tick_time) AS hour, symbol, arg_max(changePercent24Hr, tick_time) AS c
      FROM ({CLEAN_TICKS_SQL}) WHERE isfinite(changePercent24Hr) GROUP BY ALL)
GROUP BY hour
"""

RANK_CHANGE_EVENTS_SQL = f"""
SELECT symbol, tick_time, old_rank, new_rank FROM (
  SELECT symbol, tick_time, lag(rank) OVER (PARTITION BY symbol ORDER BY tick_time) AS old_rank, rank AS new_rank
  FROM ({CLEAN_TICKS_SQL}) WHERE rank IS NOT NULL
) WHERE old_rank IS NOT NULL AND old_rank <> new_rank
"""

PRICE_RETURNS_SQL = f"""
SELECT symbol, tick_time, prev_time, ln(priceUsd / prev_price) AS log_return,
       (epoch_us(tick_time) - epoch_us(prev_time)) / 1e6 AS gap_seconds
FROM (
  SELECT symbol, tick_time, priceUsd, lag(tick_time) OVER w AS prev_time, lag(priceUsd) OVER w AS prev_price
  FROM ({CLEAN_TICKS_SQL}) WHERE isfinite(priceUsd) AND priceUsd > 0
  WINDOW w AS (PARTITION BY symbol ORDER BY tick_time)
) WHERE prev_price IS NOT NULL
"""

ROLLING_VOLATILITY_1H_SQL = f"""
SELECT symbol, tick_time, n AS returns, CASE WHEN n >= 2 THEN sd END AS volatility FROM (
  SELECT symbol, tick_time,
         count(*) OVER w AS n, stddev_samp(log_return) OVER w AS sd
  FROM ({PRICE_RETURNS_SQL})
  WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(tick_time) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
)
"""

RETURN_ZSCORE_ANOMALIES_SQL = f"""
SELECT symbol, tick_time, log_return, z FROM (
  SELECT symbol, tick_time, log_return, n, sd, (log_return - mean) / sd AS z FROM (
    SELECT symbol, tick_time, log_return, count(*) OVER w AS n, avg(log_return) OVER w AS mean,
           stddev_samp(log_return) OVER w AS sd
    FROM ({PRICE_RETURNS_SQL})
    WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(tick_time) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
  ) WHERE n >= 10 AND sd > 0
) WHERE abs(z) > 4
"""

FEED_GAP_DETECTION_SQL = f"""
SELECT symbol, prev AS gap_start, tick_time AS gap_end, (epoch_us(tick_time) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM (SELECT symbol, tick_time, lag(tick_time) OVER (PARTITION BY symbol ORDER BY tick_time) AS prev FROM ({CLEAN_TICKS_SQL}))
WHERE tick_time > prev + INTERVAL 10 MINUTE
"""

STALE_PRICE_RUNS_SQL = f"""
WITH t AS (
  SELECT symbol, tick_time, priceUsd,
         lag(priceUsd) OVER (PARTITION BY symbol ORDER BY tick_time) AS prev
  FROM ({CLEAN_TICKS_SQL})
), s AS (
  SELECT *, sum(CASE WHEN priceUsd IS NOT NULL AND NOT isnan(priceUsd) AND prev IS NOT NULL AND NOT isnan(prev)
                          AND priceUsd = prev THEN 0 ELSE 1 END)
            OVER (PARTITION BY symbol ORDER BY tick_time) AS run_id
  FROM t
)
SELECT symbol, min(tick_time) AS run_start, max(tick_time) AS run_end, count(*) AS ticks, any_value(priceUsd) AS priceUsd
FROM s WHERE priceUsd IS NOT NULL AND NOT isnan(priceUsd)
GROUP BY symbol, run_id HAVING count(*) >= 5
"""

SUPPLY_CAP_VIOLATIONS_SQL = f"""
SELECT symbol, tick_time, supply, maxSupply, supply / maxSupply - 1 AS excess
FROM ({CLEAN_TICKS_SQL})
WHERE isfinite(supply) AND isfinite(maxSupply) AND maxSupply > 0 AND supply > maxSupply
"""

MARKET_CAP_CONSISTENCY_SQL = f"""
SELECT symbol, tick_time, priceUsd, supply, marketCapUsd, abs(marketCapUsd - priceUsd * supply) / marketCapUsd AS rel_error
FROM ({CLEAN_TICKS_SQL})
WHERE isfinite(priceUsd) AND isfinite(supply) AND isfinite(marketCapUsd) AND priceUsd > 0 AND supply > 0
  AND marketCapUsd > 0 AND abs(marketCapUsd - priceUsd * supply) / marketCapUsd > 0.01
"""

CATALOG_ENRICHED_TICKS_SQL = f"""
SELECT t.symbol, t.tick_time, t.priceUsd, t.marketCapUsd, a.ticker, a.name, a.category, a.max_supply
FROM ({CLEAN_TICKS_SQL}) t LEFT JOIN assets a ON a.asset_id = t.symbol
"""

ASSET_LAST_SEEN_SQL = f"""
SELECT a.asset_id, count(t.symbol) AS ticks, max(t.tick_time) AS last_tick_time
FROM assets a LEFT JOIN ({CLEAN_TICKS_SQL}) t ON t.symbol = a.asset_id
GROUP BY a.asset_id
"""

MOVING_AVERAGE_CROSSOVERS_SQL = f"""
WITH p AS (
  SELECT symbol, tick_time, row_number() OVER w AS n,
         avg(priceUsd) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma_short,
         avg(priceUsd) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_long
  FROM ({CLEAN_TICKS_SQL}) WHERE isfinite(priceUsd)
  WINDOW w AS (PARTITION BY symbol ORDER BY tick_time)
), s AS (
  SELECT *, sign(sma_short - sma_long) AS s FROM p WHERE n >= 20
), nz AS (
  SELECT *, lag(s) OVER (PARTITION BY symbol ORDER BY tick_time) AS prev_s FROM s WHERE s <> 0
)
SELECT symbol, tick_time, CASE WHEN s > 0 THEN 'up' ELSE 'down' END AS direction, sma_short, sma_long
FROM nz WHERE prev_s IS NOT NULL AND prev_s <> s
"""

ASOF_PAIR_ALIGNMENT_SQL = f"""
WITH t AS ({CLEAN_TICKS_SQL}),
other AS (SELECT symbol FROM t WHERE symbol <> 'bitcoin' GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
b AS (SELECT tick_time, priceUsd FROM t WHERE symbol = 'bitcoin' AND isfinite(priceUsd)),
o AS (SELECT tick_time, priceUsd FROM t WHERE symbol = (SELECT symbol FROM other) AND isfinite(priceUsd))
SELECT b.tick_time AS base_time, b.priceUsd AS base_price, o.tick_time AS other_time, o.priceUsd AS other_price
FROM b ASOF LEFT JOIN o ON b.tick_time >= o.tick_time
"""

HEAVY_HITTER_KEYS_SQL = """
SELECT decode(key) AS key, count(*) AS messages
FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_messages)
WHERE key IS NOT NULL GROUP BY key ORDER BY messages DESC, key LIMIT 10
"""

MINUTE_GRID_FORWARD_FILL_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_TICKS_SQL}) WHERE symbol IN ('bitcoin') AND isfinite(priceUsd)),
m AS (SELECT symbol, date_trunc('minute', tick_time) AS minute, arg_max(priceUsd, tick_time) AS price FROM t GROUP BY ALL),
g AS (SELECT symbol, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM m GROUP BY symbol)
SELECT g.symbol, g.minute,
       last_value(m.price IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.minute) AS price,
       m.price IS NULL AS filled
FROM g LEFT JOIN m USING (symbol, minute)
"""

RETURN_CORRELATION_MATRIX_SQL = f"""
WITH t AS ({CLEAN_TICKS_SQL}),
top AS (SELECT symbol FROM t GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 10),
c AS (SELECT symbol, date_trunc('hour', tick_time) AS hour, arg_max(priceUsd, tick_time) AS close
      FROM t WHERE symbol IN (SELECT symbol FROM top) AND isfinite(priceUsd) AND priceUsd > 0 GROUP BY ALL),
r AS (SELECT c.symbol, c.hour, ln(c.close / p.close) AS r FROM c JOIN c p ON p.symbol = c.symbol AND p.hour = c.hour - INTERVAL 1 HOUR),
pairs AS (SELECT a.symbol AS sym_a, b.symbol AS sym_b FROM top a JOIN top b ON a.symbol < b.symbol),
j AS (SELECT ra.symbol AS sym_a, rb.symbol AS sym_b, ra.r AS x, rb.r AS y FROM r ra JOIN r rb ON ra.hour = rb.hour AND ra.symbol < rb.symbol)
SELECT p.sym_a, p.sym_b, count(j.x) AS n,
       CASE WHEN count(j.x) >= 3 AND stddev_pop(j.x) > 0 AND stddev_pop(j.y) > 0 THEN corr(j.x, j.y) END AS corr
FROM pairs p LEFT JOIN j USING (sym_a, sym_b)
GROUP BY ALL
"""

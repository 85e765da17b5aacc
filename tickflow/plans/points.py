"""Jobs over the time-series point store.

The store is append-only: every write is a row with a rising ``write_id``.
Reads resolve it to current points (last write wins).  Filters on the point
identity (measurement, symbol, time) commute with that resolution, so they are
applied first and reach the Parquet scan before the one keyed shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.decode import is_finite
from tickflow.functions.encode import line_protocol
from tickflow.operators.points import (
    POINT_COLUMNS,
    POINT_FIELDS,
    POINT_KEY,
    as_interval,
    as_time,
    default_now,
    latest_writes,
    long_form,
    resolve_store,
    retention_filter,
    series_filter,
    series_range,
)
from tickflow.plans.base import load
from tickflow.schema import DEFAULT_MEASUREMENT, STORED_POINT
from tickflow.session import fresh_dir
from tickflow.sinks import versioned
from tickflow.sinks.points import add_points, compact_date, read_store

TimeArg = dt.datetime | str | Column | None


def _now(stored: DataFrame, now: TimeArg) -> Column:
    return default_now(stored) if now is None else as_time(now)


def point_store_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Current points: one row per identity, the highest ``write_id`` winning."""
    return resolve_store(load(spark, tables, "stored_points")).select(*POINT_COLUMNS)


def dashboard_price_last_hour(
    spark: SparkSession,
    tables: str,
    now: TimeArg = None,
    measurement: str = DEFAULT_MEASUREMENT,
    symbol: str = "bitcoin",
    field: str = "priceUsd",
) -> DataFrame:
    """One symbol's field over the hour before ``now``: ``(_time, _value)``.

    ``now`` defaults to the latest stored time plus one microsecond.
    """
    stored = load(spark, tables, "stored_points")
    stop = _now(stored, now)
    chosen = series_range(
        series_filter(stored, measurement, [symbol]), stop - F.expr("INTERVAL 1 HOUR"), stop
    )
    return resolve_store(chosen).select("_time", F.col(field).cast("double").alias("_value"))


def point_retention_compaction(
    spark: SparkSession,
    tables: str,
    now: TimeArg = None,
    retention: dt.timedelta | str = "7 days",
    target: str | None = None,
) -> DataFrame:
    """Rewrite the store to its current points no older than the retention, whatever their measurement.

    The compacted store goes to ``target``, by default a new folder, and is read back from there.
    """
    target = target or fresh_dir(spark, "points-compacted")
    compact_store(spark, load(spark, tables, "stored_points"), target, now, retention)
    return versioned.read_current(spark, target, STORED_POINT).select(*POINT_COLUMNS)


def line_protocol_export(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write current points as line-protocol text files, one line per point; return each point's line.

    The files replace those of the last run to ``target``, by default a new folder.
    """
    points = resolve_store(load(spark, tables, "stored_points"))
    line = line_protocol(
        F.col("_measurement"),
        F.col("symbol"),
        F.col("_time"),
        {name: F.col(name) for name in POINT_FIELDS},
    )
    lines = points.select(*POINT_KEY, line.alias("line"))
    versioned.publish(lines.select("line"), target or fresh_dir(spark, "line-protocol"), fmt="text")
    return lines


def series_long_form(spark: SparkSession, tables: str) -> DataFrame:
    """Current points in long form: eight rows per point, ``_value`` as double."""
    points = resolve_store(load(spark, tables, "stored_points"))
    return long_form(points).select(*POINT_KEY, "_field", "_value")


def series_window_query(
    spark: SparkSession,
    tables: str,
    measurement: str = DEFAULT_MEASUREMENT,
    fields: list[str] | None = None,
    symbols: list[str] | None = None,
    start: TimeArg = None,
    stop: TimeArg = None,
) -> DataFrame:
    """Chosen fields of chosen series over ``[start, stop)``.

    Defaults: field ``priceUsd``, symbol ``bitcoin``, ``stop`` the latest stored
    time plus one microsecond and ``start`` 24 hours before ``stop``.
    """
    return series_window(load(spark, tables, "stored_points"), measurement, fields, symbols, start, stop)


def series_window(
    stored: DataFrame,
    measurement: str = DEFAULT_MEASUREMENT,
    fields: list[str] | None = None,
    symbols: list[str] | None = None,
    start: TimeArg = None,
    stop: TimeArg = None,
) -> DataFrame:
    """:func:`series_window_query` over the writes of any point store."""
    fields = list(fields or ["priceUsd"])
    symbols = list(symbols or ["bitcoin"])
    stop_c = _now(stored, stop)
    start_c = stop_c - F.expr("INTERVAL 24 HOURS") if start is None else as_time(start)
    chosen = series_range(series_filter(stored, measurement, symbols), start_c, stop_c)
    return long_form(resolve_store(chosen), fields).select(
        "_measurement", "symbol", "_field", "_time", "_value"
    )


def _finite_or_null(c: Column) -> Column:
    return F.when(is_finite(c), c)


def series_downsample_mean(spark: SparkSession, tables: str, every: str = "5 minutes") -> DataFrame:
    """Mean of finite values per series and epoch-aligned window ``[_start, _stop)``.

    Aggregates in wide form (one pass over points for all eight fields) and
    unpivots the small result, so the shuffle carries one row per point rather
    than eight.
    """
    points = resolve_store(load(spark, tables, "stored_points"))
    windowed = points.withColumn("w", F.window("_time", every))
    stats = windowed.groupBy("_measurement", "symbol", "w").agg(
        *[
            F.struct(
                F.avg(_finite_or_null(F.col(f).cast("double"))).alias("mean"),
                F.count(_finite_or_null(F.col(f))).alias("n"),
            ).alias(f)
            for f in POINT_FIELDS
        ]
    )
    long = stats.unpivot(["_measurement", "symbol", "w"], POINT_FIELDS, "_field", "s")
    return long.select(
        "_measurement",
        "symbol",
        "_field",
        F.col("w.start").alias("_start"),
        F.col("w.end").alias("_stop"),
        F.col("s.mean").alias("_value"),
        F.col("s.n").alias("points"),
    )


def series_last_value(spark: SparkSession, tables: str) -> DataFrame:
    """The latest value of every series (measurement, symbol, field)."""
    points = resolve_store(load(spark, tables, "stored_points"))
    latest = points.groupBy("_measurement", "symbol").agg(
        F.max("_time").alias("_time"), *[F.max_by(F.col(c), "_time").alias(c) for c in POINT_FIELDS]
    )
    wide = latest.select("_measurement", "symbol", "_time", *POINT_FIELDS)
    return long_form(wide).select("_measurement", "symbol", "_field", "_time", "_value")


def retention_expiry_counts(
    spark: SparkSession,
    tables: str,
    now: TimeArg = None,
    retention: dt.timedelta | str = "7 days",
) -> DataFrame:
    """Per UTC day of current points: how many exist and how many retention expires."""
    stored = load(spark, tables, "stored_points")
    cutoff = _now(stored, now) - as_interval(retention)
    points = resolve_store(stored)
    return points.groupBy(F.to_date("_time").alias("day")).agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col("_time") < cutoff, 1)).alias("expiring"),
    )



# DuckDB statements of what the jobs above return, over the tables as views.
# Point times as naive UTC timestamps, like the jobs return them.
POINTS_UTC_SQL = "SELECT * REPLACE (timezone('UTC', _time) AS _time) FROM stored_points"

CURRENT_POINTS_SQL = f"""
SELECT _measurement, symbol, _time, rank, priceUsd, marketCapUsd, volumeUsd24Hr,
       changePercent24Hr, vwap24Hr, supply, maxSupply
FROM ({POINTS_UTC_SQL})
QUALIFY row_number() OVER (PARTITION BY _measurement, symbol, _time ORDER BY write_id DESC) = 1
"""

# The default "now": the latest stored time plus one microsecond.
NOW_SQL = f"(SELECT max(_time) + INTERVAL 1 MICROSECOND FROM ({POINTS_UTC_SQL}))"

DASHBOARD_PRICE_LAST_HOUR_SQL = f"""
SELECT _time, priceUsd AS _value FROM ({CURRENT_POINTS_SQL})
WHERE _measurement = '{DEFAULT_MEASUREMENT}' AND symbol = 'bitcoin'
  AND _time >= {NOW_SQL} - INTERVAL 1 HOUR AND _time < {NOW_SQL}
"""

RETAINED_POINTS_SQL = f"""
SELECT * FROM ({CURRENT_POINTS_SQL}) WHERE _time >= {NOW_SQL} - INTERVAL 7 DAY
"""

LONG_FORM_POINTS_SQL = f"""
WITH cur AS ({CURRENT_POINTS_SQL})
SELECT _measurement, symbol, _time, _field, _value FROM (
  UNPIVOT (SELECT _measurement, symbol, _time, CAST(rank AS DOUBLE) AS rank, priceUsd, marketCapUsd,
                  volumeUsd24Hr, changePercent24Hr, vwap24Hr, supply, maxSupply FROM cur)
  ON rank, priceUsd, marketCapUsd, volumeUsd24Hr, changePercent24Hr, vwap24Hr, supply, maxSupply
  INTO NAME _field VALUE _value)
"""

SERIES_WINDOW_SQL = f"""
SELECT _measurement, symbol, _field, _time, _value FROM ({LONG_FORM_POINTS_SQL})
WHERE _measurement = '{DEFAULT_MEASUREMENT}' AND symbol IN ('bitcoin') AND _field IN ('priceUsd')
  AND _time >= {NOW_SQL} - INTERVAL 24 HOUR AND _time < {NOW_SQL}
"""

SERIES_DOWNSAMPLE_MEAN_SQL = f"""
WITH lf AS ({LONG_FORM_POINTS_SQL}),
w AS (SELECT *, timezone('UTC', to_timestamp(floor(epoch_us(_time) / 300000000) * 300)) AS _start FROM lf)
SELECT _measurement, symbol, _field, _start, _start + INTERVAL 5 MINUTE AS _stop,
       avg(_value) FILTER (WHERE isfinite(_value)) AS _value,
       count(_value) FILTER (WHERE isfinite(_value)) AS points
FROM w GROUP BY ALL
"""

SERIES_LAST_VALUE_SQL = f"""
WITH lf AS ({LONG_FORM_POINTS_SQL})
SELECT _measurement, symbol, _field, max(_time) AS _time, arg_max(_value, _time) AS _value
FROM lf GROUP BY ALL
"""

RETENTION_EXPIRY_COUNTS_SQL = f"""
SELECT CAST(_time AS DATE) AS day, count(*) AS points,
       count(*) FILTER (WHERE _time < {NOW_SQL} - INTERVAL 7 DAY) AS expiring
FROM ({CURRENT_POINTS_SQL}) GROUP BY ALL
"""


def compact_store(
    spark: SparkSession,
    stored: DataFrame,
    target: str,
    now: TimeArg = None,
    retention: dt.timedelta | str = "7 days",
) -> str:
    """Rewrite a point store without expired points and with one row per point.

    The result is published as a new version under ``target`` and readers
    switch to it in one step; the files being read are never overwritten, and
    a stop midway leaves the previous version live.  Rows keep the store's
    columns, partitioned by date.
    """
    kept = retention_filter(stored, _now(stored, now), retention)
    current = latest_writes(kept).withColumn("date", F.to_date("_time"))
    return versioned.publish(current.hint("rebalance", F.col("date")), target, by="date")


def point_store_date_compaction(spark: SparkSession, tables: str, date: str | None = None, store: str | None = None) -> DataFrame:
    """Rewrite one UTC date of the point store to the last write of each point; return the whole store.

    ``date`` defaults to the day before the latest point's.  ``store`` is by default a new store; a new
    store starts with the writes of ``stored_points``.
    """
    stored = load(spark, tables, "stored_points")
    store = store or fresh_dir(spark, "points")
    if versioned.latest(spark, store) is None:
        add_points(stored, store, tag="history")
    if date is None:
        newest = read_store(spark, store).agg((F.to_date(F.max("_time")) - F.expr("INTERVAL 1 DAY")).cast("date").cast("string"))
        date = newest.first()[0]
    if date is not None:
        compact_date(spark, store, date)
    return read_store(spark, store).withColumn("write_id", F.col("write_id").cast("long"))


POINT_STORE_DATE_COMPACTION_SQL = f"""
SELECT * FROM ({POINTS_UTC_SQL})
QUALIFY CAST(_time AS DATE) <> (SELECT CAST(max(timezone('UTC', _time)) AS DATE) - 1 FROM stored_points)
     OR row_number() OVER (PARTITION BY _measurement, symbol, _time ORDER BY write_id DESC) = 1
"""

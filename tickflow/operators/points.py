"""Ticks to time-series points, and the point store's read-side semantics.

A point is identified by ``(_measurement, symbol, _time)``; a later write of
the same identity replaces the whole point.  The store is append-only, so the
replacement is resolved on read by :func:`upsert`, a keyed aggregate that
combines map-side before its shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.decode import to_time
from tickflow.schema import DEFAULT_MEASUREMENT, FIGURES, POINT_FIELDS

POINT_KEY = ["_measurement", "symbol", "_time"]
POINT_COLUMNS = [*POINT_KEY, *POINT_FIELDS]

def one_microsecond() -> Column:
    return F.expr("INTERVAL 0.000001 SECOND")


def as_time(value: Column | dt.datetime | str) -> Column:
    """A timestamp column from a column, a datetime (UTC unless it has a zone) or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))


def as_interval(value: dt.timedelta | str) -> Column:
    """An interval literal from a timedelta or Spark interval text ('7 days')."""
    if isinstance(value, dt.timedelta):
        micros = int(value / dt.timedelta(microseconds=1))
        return F.expr(f"INTERVAL {micros / 1_000_000:.6f} SECOND")
    return F.expr(f"INTERVAL {value}")


def symbol_filter(ticks: DataFrame) -> DataFrame:
    """Drop ticks whose symbol is NULL or empty; whitespace-only is kept."""
    return ticks.where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))


def zero_fill(c: Column) -> Column:
    """NULL and -0.0 become 0, NaN and infinities stay (truthiness fill)."""
    return F.coalesce(F.nullif(c, F.lit(0)), F.lit(0))


def point_time(text: Column, now: Column) -> Column:
    """The point time: parsed tick text, or ``now`` when the text is NULL.

    Unparseable text gives NULL; callers drop and count those rows.
    """
    return F.when(text.isNull(), now).otherwise(to_time(text))


def point_build(ticks: DataFrame, now: Column, measurement: str = DEFAULT_MEASUREMENT, keep: list[str] | None = None) -> DataFrame:
    """Shape typed ticks as points: measurement, symbol tag, zero-filled fields, time."""
    keep = keep or []
    return ticks.select(
        F.lit(measurement).alias("_measurement"),
        F.col("symbol"),
        point_time(F.col("timestamp"), now).alias("_time"),
        zero_fill(F.col("rank")).cast("int").alias("rank"),
        *[zero_fill(F.col(name)).cast("double").alias(name) for name in FIGURES],
        *keep,
    )


def upsert(points: DataFrame, order: Column | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per point identity: the write greatest in ``order`` wins, with the columns ``keep`` of it.

    ``order`` must be unique within an identity (a write id).  Each field is
    taken with its own ``max_by`` on that scalar order, so every aggregate
    buffer is fixed-width and Spark plans a hash aggregate that combines
    map-side, instead of sorting the store.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    latest = points.groupBy(*POINT_KEY).agg(*[F.max_by(F.col(c), order_col).alias(c) for c in (*POINT_FIELDS, *keep)])
    return latest.select(*POINT_KEY, *POINT_FIELDS, *keep)


def latest_writes(stored: DataFrame) -> DataFrame:
    """The last write of every point, with all columns that the store keeps of it."""
    order = F.col("write_id")
    rest = [F.max_by(F.col(c), order).alias(c) for c in ("batch_id", *POINT_FIELDS)]
    latest = stored.groupBy(*POINT_KEY).agg(F.max(order).alias("write_id"), *rest)
    return latest.select("write_id", "batch_id", *POINT_COLUMNS)


def log_write_id() -> Column:
    """The write id of a point made from a message: its place in the log, as one number.

    From the left: log time in microseconds, 15 digits for the offset, 5 for the partition, and 2 left
    free for corrections of that write.  So the last message for a point wins however a stream is cut
    into batches, and points written without a message (smaller ids) never replace a message's.
    """
    micros = F.unix_micros("log_time").cast("decimal(16,0)") * F.lit(Decimal(10**22)).cast("decimal(23,0)")
    place = F.col("offset").cast("decimal(15,0)") * F.lit(Decimal(10**7)) + F.col("partition").cast("decimal(5,0)") * 100
    return (micros + place).cast("decimal(38,0)")


def resolve_store(stored: DataFrame) -> DataFrame:
    """Current points of the store: the highest ``write_id`` per identity."""
    return upsert(stored, "write_id")


def default_now(stored: DataFrame) -> Column:
    """The latest stored time plus one microsecond, as a scalar subquery."""
    return stored.agg(F.max("_time") + one_microsecond()).scalar()


def retention_filter(points: DataFrame, now: Column, retention: dt.timedelta | str = "7 days") -> DataFrame:
    """Keep points no older than the retention: ``_time >= now - retention``."""
    return points.where(F.col("_time") >= now - as_interval(retention))


def series_range(points: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Keep ``start <= _time < stop``."""
    return points.where((F.col("_time") >= start) & (F.col("_time") < stop))


def series_filter(points: DataFrame, measurement: str | None = None, symbols: list[str] | None = None) -> DataFrame:
    """Exact equality on the measurement and the symbol tag."""
    cond = F.lit(True)
    if measurement is not None:
        cond = cond & (F.col("_measurement") == measurement)
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    return points.where(cond)


def long_form(points: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per point and field: ``_field`` and ``_value`` as double."""
    fields = list(fields or POINT_FIELDS)
    wide = points.select(*POINT_KEY, *[F.col(f).cast("double").alias(f) for f in fields])
    return wide.unpivot(POINT_KEY, fields, "_field", "_value")

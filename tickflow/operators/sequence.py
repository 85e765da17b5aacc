"""Order-dependent operators that never put one key's history into one task.

A plain ``Window.partitionBy(symbol).orderBy(time)`` sends every tick of a
symbol to a single task.  When one asset carries a third of all ticks that
task becomes the whole job.  The operators here split each key's sequence
into buckets (an hour of ticks, a range of offsets) that are processed in
parallel, and then stitch the buckets back together with a small per-bucket
summary table:

* :func:`previous_values` - ``lag`` across bucket boundaries.
* :func:`running_sum` / :func:`sequence_index` - prefix sums and 0-based
  positions per key.
* :func:`rows_window` - window functions over the last *n* rows per key,
  using position-based chunks that overlap by *n* rows.
* :func:`time_window` - aggregates over a trailing time range, each row also
  visiting the next time bucket as context.
* :func:`fill_forward` - carry the last non-NULL value forward.

The summary tables hold one row per (key, bucket): far smaller than the data,
and still processed as distributed DataFrames.  The bucket expression must be
non-decreasing in the order columns within a key.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_counter = itertools.count()


def _tmp(name: str) -> str:
    return f"__{name}_{next(_counter)}"


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _pack(df: DataFrame, keys: list[str], order: list[str], bucket: Column, extra: dict[str, Column] | None = None):
    """The input as keys, order, piece and one struct holding every column.

    Both uses of the windowed rows (the rows themselves and the per-piece
    summary) then read the same columns, so Spark shuffles the input once and
    reuses that exchange instead of computing the input twice.
    """
    b = _tmp("bucket")
    payload = _tmp("payload")
    extra = extra or {}
    data = df.select(
        *[F.col(k) for k in dict.fromkeys([*keys, *order])],
        bucket.alias(b),
        *[c.alias(name) for name, c in extra.items()],
        F.struct(*[F.col(c) for c in df.columns]).alias(payload),
    )
    return data, b, payload


def _local(keys: list[str], b: str, order: list[str]):
    """Window over one piece, and a flag on the piece's last row."""
    w = Window.partitionBy(*keys, b).orderBy(*order)
    last = _tmp("last")
    return w, last, F.lead(F.lit(1)).over(w).isNull().alias(last)


def previous_values(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    columns: list[str],
    bucket: Column,
    prefix: str = "prev_",
    index: str | None = None,
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row per key.

    Rows are ordered by ``order`` (unique within a key).  The first row of a
    key gets NULLs.  With ``index``, also add the row's 0-based position within
    its key, from the same pass.
    """
    rn = _tmp("rn")
    lagged = _tmp("lagged")
    prev_tail = _tmp("prev_tail")
    before = _tmp("before")
    data, b, payload = _pack(df, keys, order, bucket)
    w, last, last_flag = _local(keys, b, order)
    local = data.select(
        "*",
        F.row_number().over(w).alias(rn),
        F.lag(F.col(payload)).over(w).alias(lagged),
        last_flag,
    )
    tails = local.where(F.col(last)).select(*keys, b, payload, rn)
    by_piece = Window.partitionBy(*keys).orderBy(b)
    carried = tails.select(
        *keys,
        b,
        F.lag(F.col(payload)).over(by_piece).alias(prev_tail),
        F.coalesce(F.sum(rn).over(by_piece.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(before),
    )
    joined = local.join(carried, on=[*keys, b], how="left")
    extra = [(F.col(before) + F.col(rn) - 1).alias(index)] if index else []
    return joined.select(
        *[F.col(f"{payload}.{c}").alias(c) for c in df.columns],
        *[
            F.when(F.col(rn) == 1, F.col(f"{prev_tail}.{c}")).otherwise(F.col(f"{lagged}.{c}")).alias(f"{prefix}{c}")
            for c in columns
        ],
        *extra,
    )


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the inclusive running sum of ``value`` per key in order."""
    v = _tmp("value")
    local_sum = _tmp("local")
    before = _tmp("before")
    data, b, payload = _pack(df, keys, order, bucket, {v: value})
    w, last, last_flag = _local(keys, b, order)
    local = data.select(
        "*",
        F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(local_sum),
        last_flag,
    )
    totals = local.where(F.col(last)).select(*keys, b, payload, local_sum)
    offsets = totals.select(
        *keys,
        b,
        F.coalesce(
            F.sum(local_sum).over(
                Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(before),
    )
    joined = local.join(offsets, on=[*keys, b], how="left")
    return joined.select(
        *[F.col(f"{payload}.{c}").alias(c) for c in df.columns], (F.col(before) + F.col(local_sum)).alias(name)
    )


def sequence_index(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, name: str = "seq"
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its key."""
    return running_sum(df, keys, order, F.lit(1).cast("long"), bucket, name).withColumn(
        name, F.col(name) - 1
    )


def rows_window(
    df: DataFrame,
    keys: list[str],
    seq: str,
    lookback: int,
    aggregates: dict[str, callable],
    chunk: int = 1 << 16,
) -> DataFrame:
    """Window functions that see at most ``lookback`` earlier rows per key.

    ``seq`` is a 0-based position per key (see :func:`sequence_index`).  Rows
    are cut into chunks of ``chunk`` positions; the last ``lookback`` rows of
    each chunk are copied into the next one as context, so every frame that
    reaches back at most ``lookback`` rows is complete inside one chunk.
    ``aggregates`` maps an output name to a function of the window spec
    (partitioned and ordered, no frame) that returns a column; it sets its own
    frame within the lookback.
    """
    if lookback > chunk:
        raise ValueError("lookback must not exceed chunk")
    c = _tmp("chunk")
    ctx = _tmp("context")
    rows = df.withColumn(c, F.floor(F.col(seq) / chunk)).withColumn(ctx, F.lit(False))
    if lookback > 0:
        halo = (
            df.where(F.col(seq) % chunk >= chunk - lookback)
            .withColumn(c, F.floor(F.col(seq) / chunk) + 1)
            .withColumn(ctx, F.lit(True))
        )
        rows = rows.unionByName(halo)
    w = Window.partitionBy(*keys, c).orderBy(seq)
    out = rows.select("*", *[fn(w).alias(name) for name, fn in aggregates.items()])
    return out.where(~F.col(ctx)).drop(c, ctx)


def time_window(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    seconds: int,
    aggregates: dict[str, callable],
    include_current: bool = True,
) -> DataFrame:
    """Aggregate over a trailing time range per key.

    With ``include_current`` the range is ``(t - seconds, t]``, else
    ``[t - seconds, t)`` over strictly earlier rows.  Rows are bucketed by
    ``seconds``; each row is also copied into the following bucket as context,
    so a window never needs more than its own and the previous bucket.
    ``time_col`` values must be unique within a key.
    """
    b = _tmp("bucket")
    ctx = _tmp("context")
    micros = _tmp("micros")
    span = seconds * 1_000_000
    base = df.withColumn(micros, F.unix_micros(F.col(time_col)))
    own = base.withColumn(b, F.floor(F.col(micros) / span)).withColumn(ctx, F.lit(False))
    halo = base.withColumn(b, F.floor(F.col(micros) / span) + 1).withColumn(ctx, F.lit(True))
    rows = own.unionByName(halo)
    if include_current:
        frame = Window.partitionBy(*keys, b).orderBy(micros).rangeBetween(-(span - 1), 0)
    else:
        frame = Window.partitionBy(*keys, b).orderBy(micros).rangeBetween(-span, -1)
    out = rows.select("*", *[fn(frame).alias(name) for name, fn in aggregates.items()])
    return out.where(~F.col(ctx)).drop(b, ctx, micros)


def fill_forward(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    columns: list[str],
    bucket: Column,
) -> DataFrame:
    """Replace NULLs in ``columns`` by the last non-NULL value earlier per key."""
    data, b, payload = _pack(df, keys, order, bucket)
    w, last, last_flag = _local(keys, b, order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: _tmp(f"filled_{c}") for c in columns}
    local = data.select(
        "*",
        *[F.last(F.col(f"{payload}.{c}"), ignorenulls=True).over(upto).alias(filled[c]) for c in columns],
        last_flag,
    )
    carry = {c: _tmp(f"carry_{c}") for c in columns}
    tails = local.where(F.col(last)).select(*keys, b, payload, *filled.values())
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(
        *keys, b, *[F.last(F.col(filled[c]), ignorenulls=True).over(before).alias(carry[c]) for c in columns]
    )
    joined = local.join(carried, on=[*keys, b], how="left")
    return joined.select(
        *[
            F.coalesce(F.col(filled[c]), F.col(carry[c])).alias(c) if c in columns else F.col(f"{payload}.{c}").alias(c)
            for c in df.columns
        ]
    )

"""Order-dependent scans per key that stay parallel on hot keys.

A window partitioned by device alone puts all of a device's rows in one task;
one busy device can hold a large share of all readings.  These helpers split
each key's ordered rows into contiguous order ranges ("buckets"), run the
window per ``(key, bucket)`` and patch the first rows of each bucket with a
small carry computed from the tails of the preceding buckets.  The carry
table holds a bounded number of rows per ``(key, bucket)``, so the result is
exact while no task ever holds more than one bucket of one key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def default_bucket_count(df: DataFrame) -> int:
    """Four order ranges per shuffle partition."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, 4 * parts)


def with_order_buckets(df: DataFrame, order_value: Column, buckets: int | None = None,
                       bounds: tuple[int, int] | None = None) -> DataFrame:
    """Add ``_bucket``: equal-width ranges of a numeric order value.

    Only the minimum and maximum of the order value are fetched to the driver
    (or given as ``bounds``, e.g. from a cheap one-column read of the source;
    any range works, values outside it just get outer bucket numbers).
    Bucket numbers are monotone in the order value, so bucket ``b`` holds
    only rows that precede every row of bucket ``b + 1``.
    """
    buckets = buckets or default_bucket_count(df)
    ov = order_value.cast("long")
    lo, hi = bounds if bounds is not None else df.select(F.min(ov), F.max(ov)).first()
    if lo is None:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    return df.withColumn(BUCKET, ((ov - F.lit(lo)) / F.lit(width)).cast("long"))


def previous_in_order(df: DataFrame, keys: list[str], order_cols: list[str],
                      value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in order.

    ``df`` must carry ``_bucket``.  Inside a bucket this is ``lag``; the first
    row of a bucket takes the last value of the nearest earlier bucket of its
    key, found by a partial aggregate (one row per key and bucket) and a
    window over that small table.
    """
    order = [F.col(c) for c in order_cols]
    staged = df.withColumn("_val", value)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    inner = staged.withColumn("_prev", F.lag(F.struct(F.col("_val").alias("v"))).over(w))
    last = (staged.groupBy(*keys, BUCKET)
            .agg(F.max_by(F.struct(F.col("_val").alias("v")), F.struct(*order)).alias("_last")))
    carry = (last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET)))
             .select(*keys, BUCKET, "_carry"))
    joined = inner.join(carry, [*keys, BUCKET], "left")
    first_in_bucket = F.col("_prev").isNull()
    prev = F.when(first_in_bucket, F.col("_carry")["v"]).otherwise(F.col("_prev")["v"])
    has_prev = F.when(first_in_bucket, F.col("_carry").isNotNull()).otherwise(F.lit(True))
    return (joined.withColumn(name, prev)
            .withColumn(f"{name}_exists", has_prev)
            .drop("_val", "_prev", "_carry"))


def running_sum_in_order(df: DataFrame, keys: list[str], order_cols: list[str],
                         value: Column, name: str) -> DataFrame:
    """Add ``name``: running sum of ``value`` per key in order, current row included."""
    order = [F.col(c) for c in order_cols]
    staged = df.withColumn("_val", value.cast("long"))
    w = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = staged.withColumn("_in_range", F.sum("_val").over(w))
    totals = staged.groupBy(*keys, BUCKET).agg(F.sum("_val").alias("_tot"))
    before = (totals.withColumn(
        "_before", F.coalesce(F.sum("_tot").over(
            Window.partitionBy(*keys).orderBy(BUCKET)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select(*keys, BUCKET, "_before"))
    return (inner.join(before, [*keys, BUCKET], "left")
            .withColumn(name, F.col("_in_range") + F.col("_before"))
            .drop("_val", "_in_range", "_before"))


def latest_event(rows: DataFrame, events: DataFrame, keys: list[str], time_col: str, order_cols: list[str],
                 name: str, buckets: int | None = None, bounds: tuple[int, int] | None = None) -> DataFrame:
    """As-of join: add ``name``, the latest event of the same keys at or before a row's time.

    ``events`` has ``keys``, ``time_col`` (a timestamp or a whole number, as in
    ``rows``), ``order_cols`` that decide between events of the same time (the
    greatest counts), and further columns; the added struct holds all but the keys.
    It is null for rows without such an event, and for null keys or times.

    Rows and events of a key are split into time ranges like those above, so a key
    with a large share of them is spread over many tasks.  Both inputs are read
    twice; write costly ones first.
    """
    fields = [c for c in events.columns if c not in keys]
    event = F.struct(time_col, *order_cols, *[c for c in fields if c not in (time_col, *order_cols)])
    kind = events.select(event.alias("e")).schema["e"].dataType
    row = rows.select(F.struct(*rows.columns).alias("r")).schema["r"].dataType
    both = (events.select(*keys, F.col(time_col).alias("_at"), event.alias("_event"), F.lit(None).cast(row).alias("_row"))
            .unionByName(rows.select(*keys, F.col(time_col).alias("_at"), F.lit(None).cast(kind).alias("_event"),
                                     F.struct(*rows.columns).alias("_row")))
            .filter(F.col("_event").isNull() | F.col("_at").isNotNull()))
    order_value = F.unix_micros("_at") if dict(both.dtypes)["_at"].startswith("timestamp") else F.col("_at")
    staged = with_order_buckets(both, order_value, buckets, bounds)
    # Of one time, events come before rows.
    upto = (Window.partitionBy(*keys, BUCKET).orderBy("_at", F.col("_row").isNotNull(), "_event")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = staged.withColumn("_found", F.last("_event", ignorenulls=True).over(upto)).filter(F.col("_row").isNotNull())
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (staged.groupBy(*keys, BUCKET).agg(F.max("_event").alias("_last"))
             .select(*keys, BUCKET, F.last("_last", ignorenulls=True).over(earlier).alias("_carry")))
    known = F.col("_at").isNotNull()
    for key in keys:
        known &= F.col(key).isNotNull()
    return (inner.withColumn("_known", known).join(carry, [*keys, BUCKET], "left")
            .select("_row.*", F.when(F.col("_known"), F.coalesce("_found", "_carry")).alias(name)))

"""Device health from the last readings of each device, in batch.

The health rule: per device, take the last ``window`` (default 3) signal
strengths and noises in arrival order, average each as a float32 accumulator
does, and flag the device when the mean strength is below 25 and the mean
noise above 65.  The flag does not latch; a device's first reading is judged
alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopwatch.functions import float32_mean, flag_unhealthy
from hopwatch.operators.ordered import (BUCKET, previous_in_order, running_sum_in_order,
                                        with_order_buckets)

MIN_SEQ = -(2 ** 63)
#: The range number of readings that a device had before all others.
BEFORE_ALL = -(2 ** 62)


def rolling_signals(readings: DataFrame, window: int = 3, *, seeds: DataFrame | None = None,
                    history: DataFrame | None = None, idle_gap_seconds: float | None = None,
                    time_col: str = "sent_at", strength_below: float = 25.0, noise_above: float = 65.0,
                    buckets: int | None = None, bounds: tuple[int, int] | None = None,
                    previous: bool = False) -> DataFrame:
    """Per reading: the device's last ``window`` signals, their means and the flag.

    ``readings`` needs ``ip``, ``seq``, ``signal_strength`` and ``signal_noise``;
    other columns pass through.  Adds ``strengths``, ``noises`` (oldest first),
    ``avg_strength``, ``avg_noise`` and ``health_status``.

    ``previous`` adds ``previous_status``, the flag of the device's reading
    before (null for its first one; idle gaps don't count there), from a window
    longer by one reading.  ``history`` (``ip``, ``history``), one row per device,
    gives readings that came before all of these, oldest first.  ``seeds`` (``ip``,
    ``signal_strength``, ``signal_noise``) gives a device one earlier reading
    that fills a place in its window.  With ``idle_gap_seconds``, a reading sent
    more than that long after the device's previous reading starts a fresh
    history.

    Each device's readings are split into seq ranges (see
    :mod:`hopwatch.operators.ordered`), so a device that sends a large share of
    all readings is still spread over many tasks.  The carry between ranges has
    one row per device and range.  ``bounds`` (lowest and highest seq) saves a
    pass over the readings.
    """
    ts = F.col(time_col) if idle_gap_seconds is not None else F.lit(None).cast("timestamp")
    elem = F.struct(F.col("seq").alias("seq"),
                    F.col("signal_strength").cast("float").alias("s"),
                    F.col("signal_noise").cast("float").alias("n"),
                    ts.alias("ts"))
    if seeds is not None:
        seed = F.struct(F.lit(MIN_SEQ).cast("long").alias("seq"), F.col("signal_strength").cast("float").alias("s"),
                        F.col("signal_noise").cast("float").alias("n"), F.lit(None).cast("timestamp").alias("ts"))
        history = seeds.select("ip", F.array(seed).alias("history"))
    reach = window + 1 if previous else window

    def last(readings_col: Column, count: int) -> Column:
        return F.slice(readings_col, F.greatest(F.size(readings_col) - (count - 1), F.lit(1)), max(count, 0))

    staged = with_order_buckets(readings, F.col("seq"), buckets, bounds).withColumn("_e", elem)
    ordered = Window.partitionBy("ip", BUCKET).orderBy("seq")
    staged = staged.withColumn("_win", F.collect_list("_e").over(ordered.rowsBetween(1 - reach, 0)))
    every = F.col("_win")
    if reach > 1:
        # The last row's window holds the last readings of its range.
        tails = (staged.groupBy("ip", BUCKET).agg(F.max_by("_win", "seq").alias("_last"))
                 .select("ip", BUCKET, last(F.col("_last"), reach - 1).alias("_tail")))
        if history is not None:
            tails = tails.unionByName(history.select("ip", F.lit(BEFORE_ALL).cast("long").alias(BUCKET),
                                                     F.col("history").alias("_tail")))
        prior = Window.partitionBy("ip").orderBy(BUCKET).rowsBetween(1 - reach, -1)
        carry = (tails.withColumn("_prior", F.array_sort(F.flatten(F.collect_list("_tail").over(prior))))
                 .filter(F.col(BUCKET) > BEFORE_ALL)
                 .select("ip", BUCKET, last(F.col("_prior"), reach - 1).alias("_carry")))
        staged = staged.join(carry, ["ip", BUCKET], "left")
        every = F.concat(F.coalesce(F.col("_carry"), F.slice(F.col("_win"), 1, 0)), F.col("_win"))
    staged = staged.withColumn("_every", last(every, reach)).withColumn("_hist", last(F.col("_every"), window))
    if idle_gap_seconds is not None:
        gap = int(idle_gap_seconds * 1_000_000)
        h = F.col("_hist")
        starts = F.filter(
            F.sequence(F.lit(2), F.greatest(F.size(h), F.lit(2))),
            lambda i: (i <= F.size(h)) & (
                (F.unix_micros(F.element_at(h, i)["ts"])
                 - F.unix_micros(F.element_at(h, i - 1)["ts"])) > gap))
        fresh_from = F.coalesce(F.array_max(starts), F.lit(1))
        staged = staged.withColumn("_hist", F.slice(h, fresh_from, window))

    def mean(readings_col: str, field: str) -> Column:
        return float32_mean(F.transform(readings_col, lambda e: e[field]))

    out = (staged
           .withColumn("strengths", F.transform("_hist", lambda e: e["s"]))
           .withColumn("noises", F.transform("_hist", lambda e: e["n"]))
           .withColumn("avg_strength", float32_mean(F.col("strengths")))
           .withColumn("avg_noise", float32_mean(F.col("noises"))))
    out = out.withColumn("health_status", flag_unhealthy(
        F.col("avg_strength"), F.col("avg_noise"), strength_below, noise_above))
    if previous:
        out = out.withColumn("_before", F.slice("_every", F.lit(1), F.size("_every") - 1))
        flag = flag_unhealthy(mean("_before", "s"), mean("_before", "n"), strength_below, noise_above)
        out = out.withColumn("previous_status", F.when(F.size("_before") > 0, flag)).drop("_before")
    return out.drop("_e", "_win", "_carry", "_every", "_hist", BUCKET)


def current_health(rolling: DataFrame) -> DataFrame:
    """Per device: reading count, last seq, health at the last reading, ever flagged.

    A single hash aggregate with map-side partial aggregation, so a busy device
    is pre-aggregated in every task before the shuffle.
    """
    return (rolling.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("readings"), F.max("seq").alias("last_seq"),
                 F.max_by("avg_strength", "seq").alias("avg_strength"),
                 F.max_by("avg_noise", "seq").alias("avg_noise"),
                 F.max_by("health_status", "seq").alias("health_status"),
                 F.max("health_status").cast("int").alias("ever_unhealthy")))


def with_previous_status(rolling: DataFrame, buckets: int | None = None,
                         bounds: tuple[int, int] | None = None) -> DataFrame:
    """Add ``previous_status``: the flag of the device's previous reading, null for the first."""
    staged = with_order_buckets(rolling, F.col("seq"), buckets, bounds)
    out = previous_in_order(staged, ["ip"], ["seq"], F.col("health_status"), "previous_status")
    return out.drop("previous_status_exists", BUCKET)


def health_changes(rolling: DataFrame, buckets: int | None = None,
                   bounds: tuple[int, int] | None = None) -> DataFrame:
    """Readings whose flag differs from the device's previous flag.

    A device's first reading counts as a change only when it is flagged.
    """
    prev = with_previous_status(rolling, buckets, bounds)
    changed = (F.col("previous_status").isNull() & (F.col("health_status") == 1)) | (
        F.col("previous_status").isNotNull() & (F.col("health_status") != F.col("previous_status")))
    return prev.filter(changed)


def turned_unhealthy(rolling: DataFrame, buckets: int | None = None,
                     bounds: tuple[int, int] | None = None) -> DataFrame:
    """Readings flagged while the device's previous reading was not (or absent)."""
    prev = with_previous_status(rolling, buckets, bounds)
    return prev.filter((F.col("health_status") == 1)
                       & (F.col("previous_status").isNull() | (F.col("previous_status") == 0)))


def health_episodes(rolling: DataFrame, buckets: int | None = None,
                    bounds: tuple[int, int] | None = None) -> DataFrame:
    """Maximal runs of consecutive flagged readings per device.

    A run starts at a flagged reading whose previous reading is not flagged.
    The running count of starts numbers the runs; grouping readings by device and
    run number is then an ordinary partial aggregate.  ``until_seq`` is the
    device's first reading after the run, null if there is none yet.  The times
    of the first and last reading are there if ``rolling`` has ``sent_at``.
    """
    staged = with_order_buckets(rolling, F.col("seq"), buckets, bounds)
    staged = previous_in_order(staged, ["ip"], ["seq"], F.col("health_status"), "_prev_flag")
    start = (F.col("health_status") == 1) & F.coalesce(F.col("_prev_flag") != 1, F.lit(True))
    staged = running_sum_in_order(staged, ["ip"], ["seq"], start.cast("long"), "_episode")
    flagged = F.col("health_status") == 1
    flagged_seq = F.when(flagged, F.col("seq"))
    times = [F.min_by("sent_at", flagged_seq).alias("start_sent_at"),
             F.max_by("sent_at", flagged_seq).alias("end_sent_at")] if "sent_at" in rolling.columns else []
    return (staged.filter(flagged | (F.col("_prev_flag") == 1)).groupBy("ip", "_episode")
            .agg(F.min(flagged_seq).alias("start_seq"), F.max(flagged_seq).alias("end_seq"),
                 F.count(flagged_seq).alias("readings"),
                 *times,
                 F.min(F.when(~flagged, F.col("seq"))).alias("until_seq"))
            .drop("_episode"))


def hourly_health(rolling: DataFrame) -> DataFrame:
    """Per UTC hour of producer time: readings, flagged readings, devices, flagged devices."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    per_device = (rolling.withColumn("hour", hour)
                  .groupBy("hour", "ip")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("health_status").alias("bad")))
    return (per_device.groupBy("hour")
            .agg(F.sum("n").alias("readings"), F.sum("bad").alias("unhealthy_readings"),
                 F.count(F.lit(1)).alias("devices"),
                 F.count(F.when(F.col("bad") > 0, 1)).alias("unhealthy_devices"))
            .withColumn("unhealthy_share",
                        F.col("unhealthy_readings").cast("double") / F.col("readings")))


def flap_rate(rolling: DataFrame, buckets: int | None = None,
              bounds: tuple[int, int] | None = None) -> DataFrame:
    """Per device and UTC day of producer time: readings, flagged readings, flag changes.

    A change is a reading whose flag differs from the device's previous
    reading (by seq), counted on the day of the later reading.  Devices that
    change often are unstable even when they are rarely flagged for long.
    """
    prev = with_previous_status(rolling, buckets, bounds)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    changed = F.col("previous_status").isNotNull() & (F.col("previous_status") != F.col("health_status"))
    return (prev.groupBy("ip", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("health_status") == 1, 1)).alias("flagged"),
                 F.count(F.when(changed, 1)).alias("changes")))


def downtime(rolling: DataFrame) -> DataFrame:
    """Per provider and UTC day: how long its devices were watched, and how long they were unhealthy.

    By producer time, a reading's flag and provider hold until the device's next
    reading, those of the last one until the latest time in the data.  Time over
    midnight is split between the days.
    """
    micros = F.unix_micros("sent_at")
    first, end = rolling.agg(F.min(micros), F.max(micros)).first()
    # Backwards, so that the previous row is the next reading.
    back = rolling.select("ip", "isp", "health_status", micros.alias("from"), (-micros).alias("_t"), (-F.col("seq")).alias("_seq"))
    staged = with_order_buckets(back, F.col("_t"), bounds=(-(end or 0), -(first or 0)))
    spans = previous_in_order(staged, ["ip"], ["_t", "_seq"], F.col("from"), "next")
    until = F.coalesce("next", F.lit(end).cast("long"))
    day = 86_400 * 1_000_000
    days = F.sequence(F.floor(F.col("from") / day), F.floor((F.col("until") - 1) / day))
    split = (spans.withColumn("until", until).filter(F.col("until") > F.col("from"))
             .withColumn("day", F.explode(days))
             .withColumn("time", F.least("until", (F.col("day") + 1) * day) - F.greatest("from", F.col("day") * day)))
    seconds = F.lit(1_000_000.0)
    return (split.groupBy("isp", "day", "ip")
            .agg(F.sum("time").alias("time"), F.sum(F.when(F.col("health_status") == 1, F.col("time")).otherwise(0)).alias("bad"))
            .groupBy("isp", "day").agg(F.count("*").alias("devices"), F.sum("time").alias("time"), F.sum("bad").alias("bad"))
            .select("isp", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "devices",
                    (F.col("time") / seconds).alias("observed_seconds"), (F.col("bad") / seconds).alias("unhealthy_seconds"),
                    (F.col("bad") / F.col("time")).alias("unhealthy_share")))

"""Approximate and bounded-memory summaries of readings and routes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.functions import split_keep_empty


def signal_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per provider: readings and approximate p50, p90, p99 of signal strength.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    partially in every task, so a provider with most of the readings costs
    no more memory than a small one.  Rank error is at most ``1/accuracy``.
    Returned values are values of the group.
    """
    s = F.col("signal_strength").cast("double")
    q = F.percentile_approx(s, [0.5, 0.9, 0.99], accuracy)
    return (readings.groupBy("isp")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("isp", "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def distinct_devices_by_hour(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC hour of producer time: approximate distinct devices.

    A HyperLogLog sketch per hour (``2^lg_config_k`` slots, about 0.8%
    standard error at 14), built partially in every task and mergeable, so
    hourly sketches can be rolled up to days later.  Small counts are kept as
    exact hash coupons, so quiet hours are counted without register clashes.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    return (readings.groupBy(hour.alias("hour"))
            .agg(F.hll_sketch_agg("ip", lg_config_k).alias("_sketch"))
            .select("hour", F.hll_sketch_estimate("_sketch").cast("double").alias("devices")))


def heavy_hitters(readings: DataFrame, min_share: float = 0.01, max_items: int = 10000) -> DataFrame:
    """Devices with at least ``min_share`` of all readings, with their counts.

    Pass one keeps a frequent-items sketch of bounded size (``approx_top_k``)
    and returns at most ``ceil(2 / min_share)`` candidates: no more devices
    than that can hold half the share.  Pass two counts readings of just
    those candidates, a table of proven small size that is broadcast.
    """
    k = int(math.ceil(2.0 / min_share))
    top = readings.agg(F.expr(f"approx_top_k(ip, {k}, {max_items})").alias("top"),
                       F.count(F.lit(1)).alias("n"))
    candidates = top.select(F.explode("top").alias("t"), "n").select(
        F.col("t.item").alias("ip"), "n")
    counts = (readings.join(F.broadcast(candidates), "ip")
              .groupBy("ip", "n").agg(F.count(F.lit(1)).alias("readings")))
    return (counts.filter(F.col("readings") >= F.lit(min_share) * F.col("n"))
            .select("ip", F.col("readings").cast("double").alias("readings_estimate"),
                    (F.col("readings") / F.col("n")).alias("share")))


def similar_routes(routes: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of distinct routes whose address sets have Jaccard >= ``threshold``.

    An exact similarity join by prefix filtering: order each route's
    addresses from globally rarest to most common; two sets with Jaccard at
    least ``t`` share an address among the first ``L - ceil(t * L) + 1`` of
    either one.  Routes are grouped only by those rare prefix addresses, so
    the addresses nearly every route holds never form a group, and each
    candidate pair is checked exactly with array set operations.
    """
    sets = routes.select("route", F.array_distinct(split_keep_empty("route")).alias("addrs"))
    elems = sets.select("route", F.explode("addrs").alias("ip"))
    freq = elems.groupBy("ip").agg(F.count(F.lit(1)).alias("freq"))
    ranked = (elems.join(freq, "ip")
              .groupBy("route")
              .agg(F.array_sort(F.collect_list(F.struct("freq", "ip"))).alias("_ordered")))
    size = F.size("_ordered")
    prefix_len = size - F.ceil(F.lit(threshold) * size).cast("int") + 1
    prefixes = ranked.select(
        "route", size.alias("n"),
        F.explode(F.slice("_ordered", 1, prefix_len)).alias("p")).select(
        "route", "n", F.col("p.ip").alias("ip"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    pairs = (a.join(b, (F.col("a.ip") == F.col("b.ip")) & (F.col("a.route") < F.col("b.route"))
                    & (F.least("a.n", "b.n") >= F.lit(threshold) * F.greatest("a.n", "b.n")))
             .select(F.col("a.route").alias("route_a"), F.col("b.route").alias("route_b"))
             .distinct())
    sa = sets.select(F.col("route").alias("route_a"), F.col("addrs").alias("sa"))
    sb = sets.select(F.col("route").alias("route_b"), F.col("addrs").alias("sb"))
    jac = (F.size(F.array_intersect("sa", "sb")).cast("double")
           / F.size(F.array_union("sa", "sb")))
    return (pairs.join(sa, "route_a").join(sb, "route_b")
            .select("route_a", "route_b", jac.alias("jaccard"))
            .filter(F.col("jaccard") >= F.lit(threshold)))

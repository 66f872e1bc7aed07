"""Unhealthy episodes of neighbouring devices, joined where they overlap in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.operators.components import connected_components
from hopwatch.operators.ordered import latest_event


def overlapping_neighbours(episodes: DataFrame, edges: DataFrame, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Pairs of episodes, by ``start_seq``, of two devices with an edge between them that overlap.

    Episodes have ``ip``, ``start_seq`` and ``until_seq`` (not part of the episode;
    null if it is still open), and those of one device don't overlap.  So of two
    that do, one is the latest of its device when the other starts: an as-of join
    finds every pair, and never compares all episodes of two neighbours.
    """
    ends = edges.select(F.col("src").alias("ip"), F.col("dst").alias("neighbour"))
    both = ends.union(ends.select("neighbour", "ip")).filter("ip <> neighbour").distinct()
    starts = (episodes.select("ip", "start_seq", F.col("start_seq").alias("at")).join(both, "ip")
              .select(F.col("neighbour").alias("ip"), "at", "start_seq"))
    events = episodes.select("ip", F.col("start_seq").alias("at"), "until_seq")
    found = latest_event(starts, events, ["ip"], "at", [], "open", bounds=bounds)
    still = F.col("open.until_seq").isNull() | (F.col("open.until_seq") > F.col("at"))
    return found.filter(F.col("open").isNotNull() & still).select("start_seq", F.col("open.at").alias("other_seq"))


def incidents(episodes: DataFrame, edges: DataFrame, bounds: tuple[int, int] | None = None) -> DataFrame:
    """One row per incident: episodes connected by overlaps of neighbours, directly or over others.

    Returns ``first_seq`` and ``origin`` (start and device of the first episode),
    ``last_seq``, and the numbers of ``episodes``, ``devices`` and ``readings``.
    """
    groups = connected_components(overlapping_neighbours(episodes, edges, bounds)).toDF("start_seq", "first_seq")
    joined = (episodes.join(groups, "start_seq", "left")
              .withColumn("first_seq", F.coalesce("first_seq", "start_seq")))
    # First by device, so that devices are counted without gathering an incident.
    return (joined.groupBy("first_seq", "ip")
            .agg(F.max("end_seq").alias("last_seq"), F.count("*").alias("episodes"), F.sum("readings").alias("readings"),
                 F.min("start_seq").alias("start_seq"))
            .groupBy("first_seq")
            .agg(F.max("last_seq").alias("last_seq"), F.min_by("ip", "start_seq").alias("origin"),
                 F.sum("episodes").alias("episodes"), F.count("*").alias("devices"), F.sum("readings").alias("readings")))

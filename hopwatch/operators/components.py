"""Connected components of an undirected graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.config import staged

#: Links for each task and file; fewer of them need no more.
TASK_LINKS = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``links`` has two columns of nodes, in any order.  Two steps alternate until
    nothing changes: every node's larger neighbours move to its smallest one, then
    its smaller ones do.  The graph ends as stars around the smallest nodes, also
    for long chains in a number of rounds near the logarithm of their length.
    Nodes with very many links are never gathered: their links meet in a minimum,
    and in joins of written tables, of which Spark splits the large parts.

    The tables are files, whose size Spark knows.  It would estimate the size of a
    checkpoint from those before it, as a number with four times as many digits in
    each round, and that number alone would fill the driver's memory.
    """
    one, two = links.columns
    edges = staged(links.select(F.greatest(one, two).alias("u"), F.least(one, two).alias("v"))
                   .filter("u <> v").distinct(), "links")
    state = _state(edges)
    while state[0]:
        tasks = 1 + state[0] // TASK_LINKS
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        least = staged(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least")).coalesce(tasks), "least-neighbours")
        large = staged(both.filter("v > u").hint("merge").join(least, "u").select("v", "least").toDF("u", "v")
                       .distinct().coalesce(tasks), "links")
        least = staged(large.groupBy("u").agg(F.min("v").alias("least")).coalesce(tasks), "least-neighbours")
        moved = (large.hint("merge").join(least, "u").select("v", "least").union(least.select("u", "least"))
                 .toDF("u", "v").filter("u <> v").distinct())
        edges, before = staged(moved.coalesce(tasks), "links"), state
        state = _state(edges)
        if state == before:
            break
    centres = edges.select("v").distinct()
    return edges.toDF("node", "component").union(centres.select("v", "v"))


def _state(edges: DataFrame) -> tuple:
    """Number and mixed sum of the edges; a step that changes an edge changes it."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

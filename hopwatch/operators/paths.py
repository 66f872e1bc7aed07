"""Alternatives in the topology: single points of failure, ways around failures, repairs.

The searches go over the distinct directed edges of the graph.  Each round is a
few joins and aggregates over whole tables, and no part of the graph is gathered
in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopwatch.config import materialize
from hopwatch.operators.graph import flood, reach, route_steps
from hopwatch.operators.skew import spread_join


# ---------------------------------------------------------------- dominators

def _tree_paths(parents: DataFrame) -> DataFrame:
    """``ip`` and ``path`` from the root down to it, for a tree given by ``ip`` and ``parent``.

    Every round doubles the known part of each path, so a tree of depth 1000 takes ten.
    """
    known = materialize(parents.select("ip", F.col("parent").alias("up"), F.array("ip").alias("path")))
    while not known.filter("up IS NOT NULL").isEmpty():
        above = known.select(F.col("ip").alias("up"), F.col("up").alias("next"), F.col("path").alias("before"))
        known = materialize(known.join(above, "up", "left").select(
            "ip", F.col("next").alias("up"), F.concat(F.coalesce("before", F.array().cast("array<string>")), "path").alias("path")))
    return known.select("ip", "path")


def _shared(one: Column, two: Column) -> Column:
    """Length of the common beginning of two arrays."""
    differs = F.array_position(F.zip_with(one, two, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    return F.when(differs == 0, F.size(one)).otherwise(differs - 1).cast("int")


def dominator_tree(routes: DataFrame, root: str = "localhost") -> DataFrame:
    """``ip`` and ``path``: the addresses that lie on every way from ``root`` to ip, in order.

    The path starts at ``root`` and ends with ip; unreachable addresses have none.

    The search starts with a tree of shortest ways.  An address moves up to the
    deepest one that its parent and all addresses with an edge to it have in common,
    until none has to move; then every address above another lies on all ways to it.
    The common beginning of many paths is that of the first and the last of them in
    sorting order, so an address with very many neighbours takes two small aggregates.
    """
    steps = materialize(route_steps(routes).filter(F.col("dst") != root))
    start = routes.sparkSession.createDataFrame([(root,)], "ip string")
    on_graph = steps.filter(F.col("src") == root).limit(1).select(F.col("src").alias("ip"))
    depth = materialize(reach(routes, start.join(on_graph, "ip", "left_semi"), include_sources=True).select("ip", "distance"))
    src, dst = (depth.toDF(c, f"{c}_depth") for c in ("src", "dst"))
    parents = (steps.join(src, "src").join(dst, "dst").filter("dst_depth = src_depth + 1")
               .groupBy("dst").agg(F.min("src").alias("parent")).toDF("ip", "parent"))
    roots = depth.filter("distance = 0").select("ip", F.lit(None).cast("string").alias("parent"))
    paths = materialize(_tree_paths(parents.unionByName(roots)))
    while True:
        own = paths.select("ip", "path", F.size("path").alias("depth"))
        leading = (steps.join(paths.withColumnRenamed("ip", "src"), "src")
                   .select(F.col("dst").alias("ip"), "path", F.lit(None).cast("int").alias("depth")))
        common = (own.unionByName(leading).groupBy("ip")
                  .agg(F.min("path").alias("low"), F.max("path").alias("high"), F.max("depth").alias("depth")))
        # The parent is the address at this place of the path, counted from 1.
        parent = F.least(_shared(F.col("low"), F.col("high")), F.col("depth") - 1)
        places = materialize(common.select("ip", parent.alias("parent"), (parent < F.col("depth") - 1).alias("moved")))
        if places.filter("moved").isEmpty():
            return paths
        paths = materialize(_moved(paths, places.select("ip", "parent")))


def _moved(paths: DataFrame, places: DataFrame) -> DataFrame:
    """The paths after every address took the parent at the given place of its path."""
    above = (paths.select("ip", F.posexplode("path").alias("pos", "node"))
             .join(places.toDF("node", "parent"), "node")
             .groupBy("ip").agg(F.reverse(F.array_sort(F.collect_list(F.struct("pos", "parent", "node")))).alias("steps")))
    start = F.struct(F.size("steps").alias("next"), F.array().cast("array<string>").alias("path"))
    walked = F.aggregate("steps", start, lambda done, s: F.when(
        s["pos"] + 1 == done["next"], F.struct(s["parent"].alias("next"), F.concat(F.array(s["node"]), done["path"]).alias("path")))
        .otherwise(done))
    return above.select("ip", walked["path"].alias("path"))


def single_points_of_failure(routes: DataFrame, root: str = "localhost") -> DataFrame:
    """Per reachable address: the nearest one it can't do without, and how many depend on it.

    Returns ``ip``, ``depends_on`` (``root`` if no other) and ``dependents``, the
    addresses that ``root`` no longer reaches if ip fails, itself not counted.
    """
    paths = dominator_tree(routes, root).filter(F.size("path") > 1)
    counts = (paths.select(F.explode(F.slice("path", F.lit(2), F.size("path") - 2)).alias("ip"))
              .groupBy("ip").agg(F.count("*").alias("dependents")))
    return (paths.select("ip", F.element_at("path", -2).alias("depends_on")).join(counts, "ip", "left")
            .select("ip", "depends_on", F.coalesce("dependents", F.lit(0)).alias("dependents")))


# ---------------------------------------------------------------- ways around

def breaks(routes: DataFrame, failing: DataFrame) -> DataFrame:
    """Where failing addresses (``ip``) interrupt routes: the addresses around each run of them.

    Returns ``before_ip``, ``after_ip`` and the number of ``routes``.  Runs at the
    start or end of a route interrupt nothing.
    """
    bad = (routes.select("route_id", "path", F.posexplode("path").alias("pos", "ip"))
           .transform(lambda p: spread_join(p, failing.select("ip").distinct(), "ip", F.col("route_id")))
           .groupBy("route_id").agg(F.first("path").alias("path"), F.collect_set("pos").alias("bad")))
    starts = F.filter("bad", lambda p: (p > 0) & ~F.array_contains("bad", p - 1))
    # The first place after a run that works; beyond the path if there is none.
    ends = F.transform(starts, lambda p: F.struct(F.get("path", p - 1).alias("before_ip"), F.get("path", F.array_min(
        F.filter(F.sequence(p, F.size("path")), lambda i: ~F.array_contains("bad", i)))).alias("after_ip")))
    return (bad.select(F.explode(F.array_distinct(F.filter(ends, lambda e: e["after_ip"].isNotNull()))).alias("e"))
            .groupBy("e.before_ip", "e.after_ip").agg(F.count("*").alias("routes")))


def shortest_ways(steps: DataFrame, pairs: DataFrame) -> DataFrame:
    """A way with the fewest edges for each distinct pair ``(before_ip, after_ip)`` that has one.

    ``steps`` are the edges ``(src, dst)`` that may be used.  All pairs are searched
    at once, one edge further in each round; a start whose pairs are all found takes
    no further part.  Returns the pairs with ``bypass``, the addresses of the way.
    """
    steps = materialize(steps)
    pair = ["before_ip", "after_ip"]
    wanted = materialize(pairs.select(*pair).distinct())
    start = wanted.select("before_ip", F.col("before_ip").alias("after_ip"), F.array("before_ip").alias("bypass")).distinct()
    # Marked when written: else all rounds would be joined with their pairs again for the result.
    ahead = materialize(start.join(wanted.withColumn("hit", F.lit(True)), pair, "left"))
    seen, found = ahead.select(*pair), None
    while True:
        hits = ahead.filter("hit").drop("hit")
        found = hits if found is None else found.union(hits)
        wanted = materialize(wanted.join(hits, pair, "left_anti"))
        further = (ahead.join(wanted.select("before_ip").distinct(), "before_ip", "left_semi")
                   .join(steps, F.col("after_ip") == F.col("src"))
                   .groupBy("before_ip", F.col("dst").alias("after_ip")).agg(F.min("bypass").alias("bypass"))
                   .join(seen, pair, "left_anti"))
        ahead = materialize(further.withColumn("bypass", F.concat("bypass", F.array("after_ip")))
                            .join(wanted.withColumn("hit", F.lit(True)), pair, "left"))
        if ahead.isEmpty():
            return found
        seen = seen.union(ahead.select(*pair))


def route_bypasses(routes: DataFrame, failing: DataFrame) -> DataFrame:
    """Every break in a route with the shortest way around it over working addresses.

    Returns ``before_ip``, ``after_ip``, ``routes``, ``bypass_hops`` and ``bypass``;
    the last two are null if there is no way.
    """
    fails = materialize(failing.select("ip").distinct())
    around = materialize(breaks(routes, fails))
    steps = route_steps(routes)
    for end in ("src", "dst"):
        steps = steps.join(fails.withColumnRenamed("ip", end), end, "left_anti")
    ways = shortest_ways(steps, around)
    return around.join(ways, ["before_ip", "after_ip"], "left").select(
        "before_ip", "after_ip", "routes", (F.size("bypass") - 1).alias("bypass_hops"), "bypass")


# ---------------------------------------------------------------- repairs

def repair_gain(routes: DataFrame, failing: DataFrame, root: str = "localhost") -> DataFrame:
    """Per failing address: how many ``root`` reaches again if only this one is repaired.

    Returns ``ip`` and ``restored``.  ``root`` always works.  Only a failing address
    next to a served one can restore anything: itself, and what it reaches over
    working addresses that are cut off now.
    """
    fails = materialize(failing.select("ip").distinct().filter(F.col("ip") != root))
    steps = materialize(route_steps(routes))
    working = materialize(steps.join(fails.withColumnRenamed("ip", "dst"), "dst", "left_anti"))
    start = routes.sparkSession.createDataFrame([(root, root)], "source string, ip string")
    # Nearly all addresses are served: too many to be gathered on the driver for the joins below.
    served = materialize(flood(working, start).select("ip")).hint("merge")
    first = (steps.join(served.withColumnRenamed("ip", "src"), "src", "left_semi")
             .join(fails.withColumnRenamed("ip", "dst"), "dst", "left_semi")
             .select(F.col("dst").alias("source"), F.col("dst").alias("ip")))
    cut_off = working.join(served.withColumnRenamed("ip", "dst"), "dst", "left_anti").select("src", "dst")
    gains = flood(cut_off, first).groupBy(F.col("source").alias("ip")).agg(F.count("*").alias("restored"))
    return fails.join(gains, "ip", "left").select("ip", F.coalesce("restored", F.lit(0)).alias("restored"))

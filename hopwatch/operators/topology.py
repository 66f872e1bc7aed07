"""The route file as a topology: distinct routes, paths, edges and lookups.

A route is a ``|``-joined list of addresses in hop order.  Routes repeat on
many lines, visit some addresses twice (loops) and nearly all pass through a
few core addresses, so every join on an address is skewed; the joins below
either aggregate first or leave the hot keys to adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.config import materialize
from hopwatch.functions import is_decimal_text, split_keep_empty
from hopwatch.operators.skew import spread_join


def non_empty_lines(topology_lines: DataFrame) -> DataFrame:
    return topology_lines.filter(F.col("route").isNotNull() & (F.col("route") != ""))


def distinct_routes(topology_lines: DataFrame) -> DataFrame:
    """One row per distinct non-empty route: id, route, hop count, line count.

    ``route_id`` is the hex SHA-256 of the route's UTF-8 bytes, a stable key
    that does not depend on which lines carried the route.
    """
    return (non_empty_lines(topology_lines)
            .groupBy("route").agg(F.count(F.lit(1)).alias("lines"))
            .select(F.sha2(F.col("route"), 256).alias("route_id"), "route",
                    F.size(split_keep_empty("route")).alias("hops"), "lines"))


def with_path(routes: DataFrame) -> DataFrame:
    """Add ``path``: the route's addresses in order."""
    return routes.withColumn("path", split_keep_empty("route"))


def route_lines(topology_lines: DataFrame) -> DataFrame:
    """Each non-empty line as an address array keyed by its first hop."""
    path = split_keep_empty("route")
    return non_empty_lines(topology_lines).select(
        "line_id", F.get(path, 0).alias("first_hop"), path.alias("path"))


def consecutive_pairs(path):
    """Distinct structs ``(src, dst)`` of neighbours in an address array."""
    n = F.size(path)
    return F.array_distinct(F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                    lambda i: F.struct(F.get(path, i - 1).alias("src"), F.get(path, i).alias("dst"))),
        lambda e: e["dst"].isNotNull()))


def edges(topology_lines: DataFrame) -> DataFrame:
    """Distinct directed edges with the routes and lines that use them.

    Lines are first collapsed to distinct routes with their line counts, so
    each distinct route contributes its edges once, weighted by its lines.
    An edge repeated inside one route counts once for it.
    """
    routes = with_path(distinct_routes(topology_lines))
    per_route = routes.select(F.explode(consecutive_pairs(F.col("path"))).alias("e"), "lines")
    return (per_route.groupBy(F.col("e.src").alias("src"), F.col("e.dst").alias("dst"))
            .agg(F.count(F.lit(1)).alias("routes"), F.sum("lines").alias("lines")))


def route_addresses(routes: DataFrame) -> DataFrame:
    """Distinct ``(route_id, ip)`` pairs with the first 0-based position of the ip.

    Computed on each route's own row (``array_distinct`` then
    ``array_position``), so it needs no shuffle.  There are many more pairs than
    Spark expects of the table; the hint keeps joins from gathering them on the driver.
    """
    return (with_path(routes)
            .select("route_id", "path", F.explode(F.array_distinct("path")).alias("ip"))
            .select("route_id", "ip",
                    (F.array_position("path", F.col("ip")) - 1).cast("int").alias("position"))
            .hint("merge"))


def degrees(routes: DataFrame, edge_table: DataFrame) -> DataFrame:
    """Per address: distinct upstream and downstream neighbours, routes through it."""
    on_routes = (with_path(routes)
                 .select("route_id", F.explode(F.array_distinct("path")).alias("ip"))
                 .groupBy("ip").agg(F.count(F.lit(1)).alias("routes")))
    pairs = edge_table.select("src", "dst").distinct()
    ins = pairs.groupBy(F.col("dst").alias("ip")).agg(F.count(F.lit(1)).alias("in_degree"))
    outs = pairs.groupBy(F.col("src").alias("ip")).agg(F.count(F.lit(1)).alias("out_degree"))
    return (on_routes.join(ins, "ip", "left").join(outs, "ip", "left")
            .select("ip", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree"), "routes"))


def routes_through(routes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Routes holding any of ``addresses`` (column ``ip``) as a whole element.

    ``matches`` counts the distinct given addresses on the route.  The route
    side is exploded to distinct ``(route, ip)`` pairs and joined on the
    address by sort and merge, where adaptive execution splits the skewed core
    addresses.
    """
    wanted = addresses.select("ip").distinct()
    pairs = (with_path(routes)
             .select("route_id", "route", F.explode(F.array_distinct("path")).alias("ip")).hint("merge"))
    return (pairs.join(wanted, "ip")
            .groupBy("route_id", "route")
            .agg(F.count(F.lit(1)).cast("int").alias("matches")))


def next_device_pairs(routes: DataFrame, health: DataFrame) -> DataFrame:
    """Distinct ``(device, flag, next device, level)`` over all route positions.

    Positions are made distinct before the health join; health depends only
    on the device, so the result is the same with far fewer joined rows.
    """
    steps = (with_path(routes)
             .select("path", F.posexplode("path").alias("level", "device"))
             .select("device", F.get(F.col("path"), F.col("level") + 1).alias("next_device"),
                     F.col("level").cast("int").alias("level"))
             .distinct())
    flags = health.select(F.col("ip").alias("device"), "health_status")
    return steps.join(flags, "device", "left").select(
        "device", "health_status", "next_device", "level")


def failure_impact(routes: DataFrame, failing: DataFrame) -> DataFrame:
    """Per failing device: distinct routes through it, distinct devices after it.

    Each address of a route takes those after its first position through the
    join, by array functions on that one row; no second join back to the routes
    is needed.  Failing devices on no route give 0 and 0.
    """
    fails = materialize(failing.select("ip").distinct())
    after = F.array_except(
        F.slice("path", F.array_position("path", F.col("ip")).cast("int") + 1,
                F.size("path")), F.array(F.col("ip")))
    pairs = (with_path(routes)
             .select("route_id", "path", F.explode(F.array_distinct("path")).alias("ip"))
             .select("route_id", "ip", after.alias("after"))
             .transform(lambda p: spread_join(p, fails, "ip", F.col("route_id"))))
    through = pairs.groupBy("ip").agg(F.count(F.lit(1)).alias("routes"))
    downstream = (pairs.select("ip", F.explode("after").alias("down")).distinct()
                  .groupBy("ip").agg(F.count(F.lit(1)).alias("downstream_devices")))
    return (fails.join(through, "ip", "left").join(downstream, "ip", "left")
            .select("ip", F.coalesce("routes", F.lit(0)).alias("routes"),
                    F.coalesce("downstream_devices", F.lit(0)).alias("downstream_devices")))


def device_routes(routes: DataFrame, health: DataFrame) -> DataFrame:
    """Every route each known device lies on, with its first position and current flag."""
    return (route_addresses(routes)
            .join(health.select("ip", "health_status", "last_seq"), "ip")
            .select("ip", "route_id", "position", "health_status", "last_seq"))


def map_points(routes: DataFrame, geo: DataFrame, health: DataFrame) -> DataFrame:
    """Each route position with numeric coordinates, provider and current health."""
    def number(c):
        return F.when(is_decimal_text(c), F.col(c).cast("double"))

    points = with_path(routes).select("route_id", F.posexplode("path").alias("position", "ip"))
    lookup = geo.select("ip", number("longitude").alias("longitude"),
                        number("latitude").alias("latitude"), "isp")
    # Both are one row per address: joined first, so that the routes are joined once.
    known = lookup.join(health.select("ip", "health_status"), "ip", "full_outer")
    return (points.join(known, "ip", "left")
            .select("route_id", F.col("position").cast("int").alias("position"), "ip",
                    "longitude", "latitude", "isp", "health_status"))


def link_changes(stored: DataFrame, crossed: DataFrame) -> DataFrame:
    """Every directed link with its ``status``: new, confirmed or (stored, but not crossed) unseen."""
    known = stored.select("src", "dst", F.lit(True).alias("_stored"))
    status = (F.when(F.col("traces").isNull(), "unseen").when(F.col("_stored"), "confirmed").otherwise("new"))
    return known.join(crossed, ["src", "dst"], "full_outer").select(
        "src", "dst", status.alias("status"), F.coalesce("traces", F.lit(0)).alias("traces"), "first_seen", "last_seen")

"""Folding pipe-delimited hop-log files into routes and node details.

Hop-log lines carry ``iteration|level|ip_address|response_time`` and the seven
geo fields.  A file may repeat its header, hold blank or truncated lines and
pad fields with white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.functions import field, is_integer_text, split_keep_empty, strip_ws
from hopwatch.operators.ordered import BUCKET, running_sum_in_order, with_order_buckets
from hopwatch.operators.traces import home_named
from hopwatch.schemas import GEO_COLUMNS, NODE_COLUMNS

HOP_FIELDS = 11

#: Where the home gateway is, for node rows that name it (it has no lookup).
HOME_LOCATION = {"country": "Arvenia", "region": "North Vale", "city": "Alba",
                 "longitude": "-78.1", "latitude": "35.2",
                 "isp": "Northwind Cable", "org": "Northwind Cable"}


def split_lines(hop_log: DataFrame) -> DataFrame:
    """Add ``fields`` (stripped) and ``malformed``; copies of a line count once.

    A line is malformed when it has fewer than eleven fields (blank lines
    included); header lines (second field exactly ``level``, before
    stripping) are marked separately.
    """
    parts = split_keep_empty("line")
    stripped = F.transform(parts, lambda p: strip_ws(p))
    return (hop_log.dropDuplicates(["log_file", "line_no"])
            .withColumn("fields", stripped)
            .withColumn("malformed", F.coalesce(F.size(parts), F.lit(0)) < HOP_FIELDS)
            .withColumn("header", ~F.col("malformed") & (field(parts, 1) == "level")))


def usable(lines: DataFrame) -> DataFrame:
    return lines.filter(~F.col("malformed") & ~F.col("header"))


def fold_routes(hop_log: DataFrame, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Routes of each file and the malformed lines.

    Every line whose level field is ``1`` starts a new route; the running
    count of such lines numbers the routes within a file.  Each file's lines
    are split into line-number ranges first, so one very large file still
    spreads over many tasks.  Lines before a file's first route are dropped.
    """
    lines = split_lines(hop_log)
    good = usable(lines).select("log_file", "line_no", "fields")
    staged = with_order_buckets(good, F.col("line_no"), buckets)
    starts = (field(F.col("fields"), 1) == "1").cast("long")
    numbered = running_sum_in_order(staged, ["log_file"], ["line_no"], starts, "route_no")
    hops = numbered.filter(F.col("route_no") > 0).select(
        "log_file", "route_no", "line_no", home_named(field(F.col("fields"), 2)).alias("ip"))
    folded = (hops.groupBy("log_file", "route_no")
              .agg(F.array_sort(F.collect_list(F.struct("line_no", "ip"))).alias("_h"))
              .select("log_file", F.col("route_no").cast("int").alias("route_no"),
                      F.array_join(F.transform("_h", lambda h: h["ip"]), "|").alias("route"),
                      F.size("_h").cast("int").alias("hops"))
              .drop(BUCKET))
    return folded, lines.filter("malformed").select("log_file", "line_no", "line")


def node_details(hop_log: DataFrame, home: dict[str, str] | None = None,
                 gateway: str = "192.168.0.1", home_name: str = "localhost") -> DataFrame:
    """Distinct address, location and level combinations over all files.

    A gateway row at level 1 becomes ``home_name`` with the fixed home
    location; at other levels the gateway address is kept unchanged.
    """
    home = home or HOME_LOCATION
    rows = usable(split_lines(hop_log)).filter(is_integer_text(field(F.col("fields"), 1)))
    f = F.col("fields")
    level = field(f, 1).cast("int")
    ip = field(f, 2)
    at_home = (ip == F.lit(gateway)) & (level == 1)
    geo = {c: field(f, 4 + i) for i, c in enumerate(GEO_COLUMNS)}
    cols = [F.when(at_home, F.lit(home_name)).otherwise(ip).alias("ip")] + [
        F.when(at_home, F.lit(home[c])).otherwise(geo[c]).alias(c) for c in GEO_COLUMNS] + [
        level.alias("level")]
    return rows.select(*cols).distinct().select(*NODE_COLUMNS)

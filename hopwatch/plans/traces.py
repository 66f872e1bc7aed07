"""Jobs over stored traceroute output and hop-log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopwatch.config import materialize, run_folder
from hopwatch.functions import join_fields
from hopwatch.functions.text import is_json_object
from hopwatch.operators import geo as G
from hopwatch.operators import hoplog as HL
from hopwatch.operators import traces as TR
from hopwatch.operators.ordered import previous_in_order, with_order_buckets
from hopwatch.schemas import GEO_COLUMNS, HOP_LOG_HEADER, NODE_COLUMNS, NODE_FILE_HEADER
from hopwatch.sinks import write_lines
from hopwatch.sources import read_table
from hopwatch.sources.files import read_node_file

HOP_COLUMNS = ["trace_id", "level", "ip", "response_time", *GEO_COLUMNS]


def traces_with_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct traces with their output lines and responding hops."""
    return TR.with_hops(TR.distinct_traces(read_table(spark, data_dir, "trace_runs")))


def geolocated_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trace and level with the hop's geolocation."""
    lookup = G.lookup_table(read_table(spark, data_dir, "geo_responses"))
    return TR.add_geo(TR.hop_rows(traces_with_hops(spark, data_dir)), lookup).select(*HOP_COLUMNS)


def trace_to_hop_log(spark: SparkSession, data_dir: str, hop_log: str | None = None) -> DataFrame:
    """Geolocated hop rows, appended to a pipe-delimited hop log.

    The header goes in once, when the log is first written; later runs append
    rows only.  Returns the hop rows.
    """
    hop_log = hop_log or run_folder(spark, "hop-log")
    hops = geolocated_hops(spark, data_dir)
    write_lines(TR.hop_log_lines(hops), hop_log, HOP_LOG_HEADER, mode="append")
    return hops


def trace_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace: responding addresses in level order as a route string."""
    return TR.routes(traces_with_hops(spark, data_dir))


def trace_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace: hop lines, timeouts, responding hops, destination and whether reached."""
    return TR.completeness(traces_with_hops(spark, data_dir))


def hop_latency_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per responding address: hop count and min, mean, max response time in ms."""
    return TR.latency_by_device(TR.hop_rows(traces_with_hops(spark, data_dir)))


def last_hop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace: final level and where it ended, with location."""
    lookup = G.lookup_table(read_table(spark, data_dir, "geo_responses"))
    last = TR.last_hops(traces_with_hops(spark, data_dir))
    return TR.add_geo(last, lookup).select(
        "trace_id", "target", "final_level", "ip", "response_time", *GEO_COLUMNS)


def route_flaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe and target: traces, distinct routes and route changes over time."""
    rows = trace_routes(spark, data_dir)
    staged = with_order_buckets(rows, F.unix_micros("started_at"))
    prev = previous_in_order(staged, ["probe", "target"], ["started_at", "trace_id"],
                             F.col("route"), "_prev_route")
    changed = F.col("_prev_route_exists") & (F.col("_prev_route") != F.col("route"))
    return (prev.groupBy("probe", "target")
            .agg(F.count(F.lit(1)).alias("traces"),
                 F.count_distinct("route").alias("distinct_routes"),
                 F.count(F.when(changed, 1)).alias("changes")))


def target_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: traces, traces that reached it, distinct routes, mean responding hops."""
    traces = traces_with_hops(spark, data_dir)
    done = TR.completeness(traces)
    routed = TR.routes(traces).select("trace_id", "route")
    per_trace = done.join(routed, "trace_id", "left")
    return (per_trace.groupBy("target")
            .agg(F.count(F.lit(1)).alias("traces"),
                 F.sum("reached").cast("long").alias("reached"),
                 F.count_distinct("route").alias("distinct_routes"),
                 F.avg("responding").alias("avg_hops")))


def hop_log_to_routes(spark: SparkSession, data_dir: str, route_file: str | None = None) -> DataFrame:
    """Fold hop-log files into routes; write the route file and the malformed count."""
    route_file = route_file or run_folder(spark, "route-file")
    routes, malformed = HL.fold_routes(read_table(spark, data_dir, "hop_log"))
    routes.write.mode("errorifexists").parquet(f"{route_file}/routes")
    folded = spark.read.parquet(f"{route_file}/routes")
    write_lines(folded.orderBy("log_file", "route_no").select("route"), f"{route_file}/text",
                mode="errorifexists")
    malformed.groupBy("log_file").count().write.mode("errorifexists").parquet(
        f"{route_file}/malformed_lines")
    return folded.select("log_file", "route_no", "route", "hops")


def node_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct address, location and level combinations from the hop log."""
    return HL.node_details(read_table(spark, data_dir, "hop_log"))


def hop_log_to_node_details(spark: SparkSession, data_dir: str, node_file: str | None = None) -> DataFrame:
    """Fold the hop log into node details, write them as the node file and return them."""
    nodes = materialize(node_details(spark, data_dir))
    write_node_file(nodes, node_file or run_folder(spark, "node-file"))
    return nodes


def write_node_file(nodes: DataFrame, path: str) -> None:
    """The pipe-delimited node file: header, then one unquoted line per node row."""
    write_lines(nodes.select(join_fields([F.col(c) for c in NODE_COLUMNS])), path,
                NODE_FILE_HEADER, mode="errorifexists")


def node_file_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the node details as the node file and read it back with a fixed schema."""
    path = path or run_folder(spark, "node-file")
    write_node_file(node_details(spark, data_dir), path)
    return read_node_file(spark, path)


def first_target_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first host of each stored target list, as stored."""
    targets = read_table(spark, data_dir, "probe_targets")
    return targets.select("list_id", first_host(F.col("body")).alias("host"))


def first_host(body):
    """``hosts[0].host`` of a complete JSON document; null otherwise."""
    schema = T.StructType([T.StructField("hosts", T.ArrayType(
        T.StructType([T.StructField("host", T.StringType())])))])
    doc = F.from_json(body, schema)
    return F.when(is_json_object(body), F.get(doc["hosts"], 0)["host"])


def route_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and day: traces that followed it and their mean final-hop time."""
    return TR.latency_by_route_day(traces_with_hops(spark, data_dir))


def trace_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where traces die, which devices should have answered next, and whether traces passed them since."""
    return TR.break_points(traces_with_hops(spark, data_dir))

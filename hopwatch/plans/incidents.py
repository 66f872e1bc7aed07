"""Jobs that relate the health of devices to traces, to their neighbours and to each other in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopwatch.config import materialize
from hopwatch.operators import incidents as IN
from hopwatch.operators import traces as TR
from hopwatch.operators.ordered import latest_event
from hopwatch.plans.signals import flagged_runs, rolling_health, seq_bounds
from hopwatch.plans.topology import route_edges
from hopwatch.plans.traces import traces_with_hops
from hopwatch.sources import read_table


def latency_by_signal_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and health flag at the time of the trace: hops and mean response time.

    A hop takes the flag of the device's latest reading sent at or before the
    start of the trace; the flag is null where there is none.
    """
    flags = materialize(rolling_health(spark, data_dir).select("ip", F.col("sent_at").alias("at"), "seq", "health_status"))
    hops = materialize(traces_with_hops(spark, data_dir).select(F.col("started_at").alias("at"), F.explode("hops").alias("h"))
                       .select("h.ip", "at", TR.response_ms(F.col("h.response_time")).alias("ms")))
    micros = F.unix_micros("started_at")
    low, high = read_table(spark, data_dir, "trace_runs").agg(F.min(micros), F.max(micros)).first()
    found = latest_event(hops, flags, ["ip"], "at", ["seq"], "reading", bounds=(low or 0, high or 0))
    return (found.groupBy("ip", F.col("reading.health_status").alias("health_status"))
            .agg(F.count("*").alias("hops"), F.avg("ms").alias("avg_ms")))


def network_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unhealthy episodes grouped into incidents over neighbouring devices that fail at the same time."""
    episodes = materialize(flagged_runs(spark, data_dir))
    found = IN.incidents(episodes, route_edges(spark, data_dir), seq_bounds(spark, data_dir))
    return found.select("first_seq", "last_seq", "origin", "episodes", "devices", "readings")

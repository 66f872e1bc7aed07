"""Batch jobs over the signal messages: validation, rolling health, device table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopwatch.config import materialize, run_folder
from hopwatch.operators import health as H
from hopwatch.operators import merge as M
from hopwatch.operators import quality as Q
from hopwatch.operators import readings as R
from hopwatch.sinks.script import upsert_statements, write_script
from hopwatch.sinks.topics import publish
from hopwatch.schemas import DEVICE_COLUMNS, HEALTH_COLUMNS, READING_COLUMNS
from hopwatch.sources import read_table

PARSED_COLUMNS = ["seq", "topic", *READING_COLUMNS, "reason"]


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every signal message with its typed fields and reject reason."""
    return R.parse_readings(read_table(spark, data_dir, "reading_messages"))


def accepted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings with ``seq``, ``topic``, ``sent_at`` and the eleven fields."""
    return R.accepted_readings(read_table(spark, data_dir, "reading_messages"))


def seq_bounds(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Lowest and highest message seq, from the seq column alone (no parsing)."""
    lo, hi = read_table(spark, data_dir, "reading_messages").agg(F.min("seq"), F.max("seq")).first()
    return (lo, hi) if lo is not None else (0, 0)


def rolling_health(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """Accepted readings with their rolling signals and health flag."""
    kwargs.setdefault("bounds", seq_bounds(spark, data_dir))
    # No accepted reading is without them.  Said here, one shuffle serves both sides of the join in the scan.
    readings = accepted_readings(spark, data_dir).filter("ip IS NOT NULL AND seq IS NOT NULL")
    return H.rolling_signals(readings, **kwargs)


def device_health_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: health at its latest reading (see :func:`H.current_health`)."""
    return H.current_health(rolling_health(spark, data_dir))


def parse_reading_messages(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Validate messages; write accepted readings and a quarantine table in one pass.

    The parsed messages are written once, partitioned by outcome: accepted
    readings land in ``<out>/outcome=accepted`` and rejects, with the raw
    message and reason, in ``<out>/outcome=quarantine``.  Returns both read
    back, so accepted plus rejected rows equal the input.
    """
    out_dir = out_dir or run_folder(spark, "parsed-messages")
    parsed = parsed_messages(spark, data_dir).select(*PARSED_COLUMNS, "value", "sent_at")
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    parsed.withColumn("outcome", outcome).write.partitionBy("outcome").mode(
        "errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*PARSED_COLUMNS)


def rolling_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health row per accepted reading: last three signals, float32 means, flag."""
    return rolling_health(spark, data_dir).select(*HEALTH_COLUMNS)


def current_device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which devices are unhealthy now, with reading counts and last seq."""
    return device_health_now(spark, data_dir)


def upsert_device_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row upsert: each device's latest reading replaces its row, flag 0."""
    base = M.device_base(read_table(spark, data_dir, "device_status"))
    updates = accepted_readings(spark, data_dir).withColumn("health_status", F.lit(0))
    return M.upsert_rows(base, updates.select("seq", *DEVICE_COLUMNS), "ip", "seq", DEVICE_COLUMNS)


def upsert_health_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag-only upsert: each device's latest health flag, other columns untouched."""
    base = M.device_base(read_table(spark, data_dir, "device_status"))
    flags = rolling_health(spark, data_dir).select("ip", "seq", "health_status")
    return M.upsert_columns(base, flags, ["health_status"], "ip", "seq")


def device_table_after_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device table once every accepted reading and its health are applied."""
    base = M.device_base(read_table(spark, data_dir, "device_status"))
    return M.apply_readings(base, rolling_health(spark, data_dir))


def publish_clean_readings(spark: SparkSession, data_dir: str, brokers: str | None = None,
                           topic: str = "signals_clean") -> DataFrame:
    """Accepted readings re-encoded as clean pipe-delimited messages keyed by device.

    The messages are written to ``topic`` (Kafka with ``brokers``, else a
    topic folder in a run folder) and returned.
    """
    messages = R.clean_message(accepted_readings(spark, data_dir))
    folder = None if brokers else run_folder(spark, "topics")
    publish(messages, topic, brokers=brokers, folder=folder, order="seq", bounds=seq_bounds(spark, data_dir))
    if folder is None:
        return messages
    return spark.read.parquet(f"{folder}/{topic}")


def flagged_runs(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Runs of consecutive flagged readings, with the reading that ended each.

    With ``sent_at`` as a further column of the readings, they have its first and last value.
    """
    bounds = seq_bounds(spark, data_dir)
    rolling = materialize(rolling_health(spark, data_dir, bounds=bounds)
                          .select("ip", "seq", "health_status", *more))
    return H.health_episodes(rolling, bounds=bounds)


def health_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive flagged readings per device."""
    return flagged_runs(spark, data_dir, "sent_at").select(
        "ip", "start_seq", "end_seq", "readings", "start_sent_at", "end_sent_at")


def unhealthy_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings, flagged readings, devices and flagged devices."""
    return H.hourly_health(rolling_health(spark, data_dir))


def duplicate_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts that arrived more than once, with copy counts and seq range."""
    return Q.duplicate_messages(read_table(spark, data_dir, "reading_messages"))


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic and validation outcome, with re-sent copies and devices."""
    return Q.quality_report(parsed_messages(spark, data_dir))


def silent_devices(spark: SparkSession, data_dir: str, quiet_hours: float = 24.0) -> DataFrame:
    """Known devices with no accepted reading in the last ``quiet_hours`` of the data.

    The data's end ``T`` is a single aggregate value; each device's last
    reading time is a partial aggregate; known devices come from the catalog
    and the device table.
    """
    readings = accepted_readings(spark, data_dir)
    last_seen = readings.groupBy("ip").agg(F.max("sent_at").alias("last_seen"))
    end = readings.agg(F.max("sent_at")).first()[0]
    catalog = read_table(spark, data_dir, "device_catalog").select(
        "ip", F.lit(1).alias("in_catalog")).distinct()
    status = read_table(spark, data_dir, "device_status").select(
        F.rtrim("ip").alias("ip"), F.lit(1).alias("in_status")).distinct()
    known = catalog.join(status, "ip", "full_outer").select(
        "ip", F.coalesce("in_catalog", F.lit(0)).alias("in_catalog"),
        F.coalesce("in_status", F.lit(0)).alias("in_status"))
    joined = known.join(last_seen, "ip", "left")
    if end is None:
        return joined.select("ip", "last_seen", "in_catalog", "in_status")
    cutoff = F.lit(end) - F.expr(f"make_dt_interval(0, 0, 0, {float(quiet_hours) * 3600})")
    return (joined.filter(F.col("last_seen").isNull() | (F.col("last_seen") <= cutoff))
            .select("ip", "last_seen", "in_catalog", "in_status"))


def device_flap_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: readings, flagged readings and health-flag changes."""
    bounds = seq_bounds(spark, data_dir)
    rolling = materialize(rolling_health(spark, data_dir, bounds=bounds)
                          .select("ip", "seq", "sent_at", "health_status"))
    return H.flap_rate(rolling, bounds=bounds).select("ip", "day", "readings", "flagged", "changes")


def store_upsert_script(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The device changes that the readings bring, as upsert statements.

    Writes the statements to ``<out_dir>/script`` and rows whose key is too long for
    the store to ``<out_dir>/rejected``.
    """
    out_dir = out_dir or run_folder(spark, "upsert-script")
    present = M.device_base(read_table(spark, data_dir, "device_status"))
    # Devices without readings stay as they are.
    latest = M.apply_readings(present.limit(0), rolling_health(spark, data_dir))
    statements, rejected = upsert_statements(present, materialize(latest))
    statements = materialize(statements)
    write_script(statements, f"{out_dir}/script")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return statements


def provider_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and day, for how much of the time its devices were unhealthy."""
    return H.downtime(materialize(rolling_health(spark, data_dir).select("ip", "isp", "seq", "sent_at", "health_status")))

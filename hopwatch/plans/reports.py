"""Report jobs over the device table, the catalog and modem telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopwatch.config import run_folder
from hopwatch.operators import merge as M
from hopwatch.operators import modems as MD
from hopwatch.operators import reports as RP
from hopwatch.plans.signals import device_table_after_readings
from hopwatch.sinks.topics import publish
from hopwatch.schemas import DEVICE_COLUMNS
from hopwatch.sources import read_table


def device_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued devices per device type, as stored."""
    return RP.type_counts(read_table(spark, data_dir, "device_catalog"))


def stringify_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device table with every column as trimmed text and nulls as ''."""
    return RP.stringify(read_table(spark, data_dir, "device_status"))


def levels_below(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """Devices per level below a bound, sorted by level."""
    return RP.levels_below(read_table(spark, data_dir, "device_status"), limit)


def level_counts_for_isp(spark: SparkSession, data_dir: str,
                         isp: str = "Northwind Cable") -> DataFrame:
    """Devices per level for one provider given as a bound parameter."""
    return RP.level_counts_for_isp(read_table(spark, data_dir, "device_status"), isp)


def device_report_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of the device report, ordered by address."""
    base = M.device_base(read_table(spark, data_dir, "device_status"))
    return RP.report_page(base).select(*DEVICE_COLUMNS)


def health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device health rolled up by provider, region and city with subtotals."""
    return RP.health_rollup(device_table_after_readings(spark, data_dir)).select(
        "isp", "region", "city", "grouping_level", "devices", "unhealthy", "unhealthy_share")


def health_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and unhealthy devices per catalogued type after applying readings."""
    return RP.health_by_type(device_table_after_readings(spark, data_dir),
                             read_table(spark, data_dir, "device_catalog"))


def loaded_modems(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.load(read_table(spark, data_dir, "modem_stats"))


def modem_stats_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed modem telemetry; rejected rows go to a quarantine table with the failing column."""
    out_dir = out_dir or run_folder(spark, "modem-load")
    loaded = loaded_modems(spark, data_dir)
    loaded.write.mode("errorifexists").parquet(f"{out_dir}/loaded")
    stored = spark.read.parquet(f"{out_dir}/loaded")
    MD.quarantined(stored).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return MD.accepted(stored).drop("raw")


def publish_modem_messages(spark: SparkSession, data_dir: str, brokers: str | None = None,
                           topic: str = "modem_stats") -> DataFrame:
    """Modem rows as pipe-delimited messages keyed by modem, written to a topic."""
    messages = MD.messages(read_table(spark, data_dir, "modem_stats"))
    folder = None if brokers else run_folder(spark, "topics")
    publish(messages, topic, brokers=brokers, folder=folder)
    if folder is None:
        return messages
    return spark.read.parquet(f"{folder}/{topic}")


def modem_latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modem: valid readings and its latest reading."""
    return MD.latest_stats(MD.accepted(loaded_modems(spark, data_dir)))


def modem_signal_by_cmts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily modems, readings and SNR per CMTS."""
    return MD.signal_by_cmts(MD.accepted(loaded_modems(spark, data_dir)))


def modem_snr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modem: valid readings, time span, mean SNR and SNR slope per day."""
    return MD.snr_trend(MD.accepted(loaded_modems(spark, data_dir)))

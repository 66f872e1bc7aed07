"""Operational reports over the device table and catalog.

The parameterised reports run as Spark SQL over a temporary view with bound
parameters, so any user text (apostrophes included) is a value, never SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.functions import float_text, strip_ws
from hopwatch.schemas import DEVICE_COLUMNS

#: Rows a report page shows.
PAGE_ROWS = 1000


def type_counts(catalog: DataFrame) -> DataFrame:
    """Catalogued devices per device type, compared exactly; null is its own group."""
    return catalog.groupBy("device_type").agg(F.count(F.lit(1)).alias("devices"))


def stringify(devices: DataFrame) -> DataFrame:
    """Every column as trimmed text with null as ''; signals as shortest float text."""
    def text(c):
        if c in ("signal_strength", "signal_noise"):
            value = float_text(c)
        else:
            value = F.col(c).cast("string")
        return F.coalesce(strip_ws(value), F.lit("")).alias(c)
    return devices.select(*[text(c) for c in DEVICE_COLUMNS])


def levels_below(devices: DataFrame, limit: int = 30) -> DataFrame:
    """Devices per level below ``limit``, sorted by level; null levels excluded."""
    return devices.sparkSession.sql(
        "SELECT level, count(*) AS devices FROM {t} "
        "WHERE level < :limit GROUP BY level ORDER BY level",
        args={"limit": int(limit)}, t=devices)


def level_counts_for_isp(devices: DataFrame, isp: str = "Northwind Cable") -> DataFrame:
    """Devices per level for one provider, passed as a bound parameter."""
    return devices.sparkSession.sql(
        "SELECT level, count(*) AS devices FROM {t} "
        "WHERE isp = :isp GROUP BY level ORDER BY level NULLS FIRST",
        args={"isp": isp}, t=devices)


def report_page(devices: DataFrame, rows: int = PAGE_ROWS) -> DataFrame:
    """The first ``rows`` devices by address in binary order (a top-k, no full sort)."""
    return devices.orderBy("ip").limit(rows)


def health_rollup(devices: DataFrame) -> DataFrame:
    """Devices and unhealthy devices by provider, region and city with subtotals."""
    level = F.grouping("isp") + F.grouping("region") + F.grouping("city")
    unhealthy = F.count(F.when(F.col("health_status") == 1, 1))
    return (devices.rollup("isp", "region", "city")
            .agg(level.cast("int").alias("grouping_level"),
                 F.count(F.lit(1)).alias("devices"), unhealthy.alias("unhealthy"))
            .withColumn("unhealthy_share", F.col("unhealthy").cast("double") / F.col("devices")))


def health_by_type(devices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Devices and unhealthy devices per catalogued type (trimmed, lower case)."""
    kinds = catalog.select("ip", F.lower(F.trim("device_type")).alias("device_type"))
    joined = devices.select("ip", "health_status").join(kinds, "ip", "left")
    kind = F.coalesce(F.col("device_type"), F.lit("unknown"))
    return (joined.groupBy(kind.alias("device_type"))
            .agg(F.count(F.lit(1)).alias("devices"),
                 F.count(F.when(F.col("health_status") == 1, 1)).alias("unhealthy")))

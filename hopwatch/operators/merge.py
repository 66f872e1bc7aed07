"""Keyed upserts on the device table, expressed as joins.

Parquet has no ``MERGE``; an upsert here returns the new table as a
DataFrame.  Updates are first reduced to one row per key with ``max_by`` (a
partial aggregate, so busy keys are combined before the shuffle) and the base
is then joined once on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.schemas import DEVICE_COLUMNS, DEVICE_SCHEMA, READING_COLUMNS


def device_base(device_status: DataFrame) -> DataFrame:
    """The device table with the key's trailing padding removed."""
    return device_status.select(F.rtrim("ip").alias("ip"),
                                *[F.col(c) for c in DEVICE_COLUMNS if c != "ip"])


def latest_per_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, restricted to ``cols``."""
    value_cols = [c for c in cols if c != key]
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*value_cols), order).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in value_cols]))


def upsert_rows(base: DataFrame, updates: DataFrame, key: str = "ip", order: str = "seq",
                cols: list[str] | None = None) -> DataFrame:
    """Insert or replace whole rows: the latest update per key wins in every column."""
    cols = cols or base.columns
    latest = latest_per_key(updates, key, order, cols)
    kept = base.join(latest.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(latest.select(*cols))


def upsert_columns(base: DataFrame, updates: DataFrame, set_cols: list[str], key: str = "ip",
                   order: str = "seq") -> DataFrame:
    """Set only ``set_cols`` from the latest update per key.

    Other columns keep their base values, nulls included; a key missing from
    the base gets a new row that is null outside the key and ``set_cols``.
    A null in an update is written as null (``coalesce`` could not do that).
    """
    latest = latest_per_key(updates, key, order, [key, *set_cols])
    renamed = latest.select(key, F.lit(True).alias("_has_update"),
                            *[F.col(c).alias(f"_new_{c}") for c in set_cols])
    joined = base.join(renamed, key, "full_outer")
    hit = F.coalesce(F.col("_has_update"), F.lit(False))
    out = []
    for c in base.columns:
        if c in set_cols:
            out.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def apply_readings(base: DataFrame, health_rows: DataFrame) -> DataFrame:
    """The device table after readings: latest reading fields and its health per device.

    ``health_rows`` are accepted readings carrying their computed
    ``health_status``.  Equivalent to a row upsert followed by a flag upsert
    with the same readings, done as one join.
    """
    return upsert_rows(base, health_rows.select("seq", *READING_COLUMNS, "health_status"),
                       "ip", "seq", DEVICE_COLUMNS)


def conform_device_info(rows: DataFrame, key_length: int = 15) -> tuple[DataFrame, DataFrame]:
    """Rows in the device table's twelve typed columns, and the rows it cannot hold.

    A row needs a non-null key of at most ``key_length`` characters; any
    other row is returned in the second frame rather than truncated.
    """
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DEVICE_SCHEMA.fields])
    fits = F.col("ip").isNotNull() & (F.length("ip") <= key_length)
    return typed.filter(fits), typed.filter(~fits)

"""Joins whose hot keys spread over several tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are split into.
PARTS = 16


def spread_join(rows: DataFrame, per_key: DataFrame, key: str, split_by: Column) -> DataFrame:
    """Inner join of ``rows`` with a table that has one row per ``key``.

    Adaptive execution does not split a hot key if an aggregation by that key
    follows the join.  Here ``split_by`` deals the rows of a key into parts, the
    other side is repeated for each, and the aggregation combines the parts'
    partial results.

    The join is by sort and merge.  Rows that were exploded from a small table
    count as small with Spark, which would else gather them on the driver.
    """
    part = F.pmod(F.xxhash64(split_by), F.lit(PARTS)).cast("int")
    repeated = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("_part", part).hint("merge").join(repeated, [key, "_part"]).drop("_part")

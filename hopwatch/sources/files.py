"""Readers for the delimited files the jobs write or receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopwatch.functions import field, split_keep_empty
from hopwatch.schemas import NODE_COLUMNS, NODE_FILE_HEADER
from hopwatch.sinks.files import read_lines


def read_node_file(spark: SparkSession, path: str) -> DataFrame:
    """Node file rows with a fixed schema: eight text fields and an INT level.

    Text is kept exactly (spaces, Unicode, quotes); empty fields stay empty
    strings rather than null, which a CSV reader would not guarantee.
    """
    parts = split_keep_empty("value")
    lines = read_lines(spark, path, NODE_FILE_HEADER)
    cols = [field(parts, i).alias(c) for i, c in enumerate(NODE_COLUMNS[:-1])]
    return lines.select(*cols, field(parts, 8).cast("int").alias("level"))


def read_route_file(spark: SparkSession, path: str) -> DataFrame:
    """Route file lines as ``first_hop`` and ``path``, one row per non-empty line."""
    parts = split_keep_empty("value")
    return (spark.read.text(path).filter(F.col("value") != "")
            .select(F.get(parts, 0).alias("first_hop"), parts.alias("path")))


#: Stands for a quoted empty field while parsing; the reader would otherwise
#: fold it into null together with an unquoted empty field.
_QUOTED_EMPTY = "\u0000quoted-empty\u0000"


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType,
                    sep: str = ";", timestamp_format: str | None = None) -> DataFrame:
    """A delimited export with a header line and double-quoted fields.

    The header (first line of each file) is dropped by position; a doubled
    quote inside a field is one quote; white space inside quotes is kept; an
    empty unquoted field is null while a quoted empty field is ''.
    """
    reader = (spark.read.option("sep", sep).option("header", True)
              .option("quote", '"').option("escape", '"')
              .option("nullValue", "").option("emptyValue", _QUOTED_EMPTY)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST"))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    df = reader.schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def read_modem_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cable-modem telemetry files (comma-separated, header) as 25 text columns.

    Every field is read as text, missing ones as ''; :func:`hopwatch.operators.modems.load`
    types and validates them.
    """
    from hopwatch.schemas import MODEM_COLUMNS
    schema = T.StructType([T.StructField(n, T.StringType()) for n, _ in MODEM_COLUMNS])
    df = (spark.read.option("header", True).option("emptyValue", "").option("nullValue", None)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .schema(schema).csv(path))
    return df.select(*[F.coalesce(F.col(n), F.lit("")).alias(n) for n, _ in MODEM_COLUMNS])


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Any SQL query on an external store, with every column as trimmed text.

    Nulls become '' and fixed-width keys lose their padding, the way an
    operator's query console shows store results.  Large reads can be split over
    ``partitions`` ranges of a numeric ``partition_column``.
    """
    from hopwatch.functions import strip_ws
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    df = reader.load()
    return df.select(*[F.coalesce(strip_ws(F.col(c).cast("string")), F.lit("")).alias(c)
                       for c in df.columns])


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Several feeds with the same columns as one (union all, by column name)."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out

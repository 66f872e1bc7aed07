"""Delimited text outputs: hop log, route file, node file.

Files are written by Spark as a folder of part files.  A header line, when
wanted, goes into its own first partition (``part-00000``): the header frame
comes first in a union, which keeps partition order without any shuffle.
Readers drop header lines by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _exists(df: DataFrame, path: str) -> bool:
    try:
        df.sparkSession.read.text(path).limit(1).count()
        return True
    except Exception:
        return False


def write_lines(lines: DataFrame, path: str, header: str | None = None,
                mode: str = "errorifexists") -> None:
    """Write a one-column frame of text lines, optionally headed by ``header``.

    ``mode`` is ``append``, ``overwrite`` or ``errorifexists``.  With
    ``append`` to an existing output the header is not written again.
    """
    col = lines.columns[0]
    body = lines.select(F.col(col).cast("string").alias("value"))
    if header is not None and not (mode == "append" and _exists(lines, path)):
        head = lines.sparkSession.createDataFrame([(header,)], "value string")
        body = head.unionByName(body)
    body.write.mode(mode).text(path)


def read_lines(spark, path: str, header: str | None = None) -> DataFrame:
    """Lines of a text output, without header lines."""
    df = spark.read.text(path)
    if header is not None:
        df = df.filter(F.col("value") != F.lit(header))
    return df

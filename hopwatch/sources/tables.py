"""Reading the stored Parquet tables, and tables kept in versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopwatch.config import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` from a folder of ``<name>.parquet`` tables.

    Columns and filters chosen later reach the Parquet scan, so only the
    columns a job uses are read.
    """
    return spark.read.parquet(table_path(data_dir, name))


class VersionedTable:
    """A table of which each micro-batch writes a whole new version.

    Reading it takes one version, however many batches there were.  A version
    replaces a failed attempt of its own batch, and the one before stays, so a
    batch can be repeated.  Older versions go if this object wrote them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._written: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def latest(self) -> int | None:
        """The newest complete version; None before the first."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        files = root.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        if not files.exists(root):
            return None
        names = [f.getPath().getName() for f in files.listStatus(root)]
        versions = sorted((int(n.partition("=")[2]) for n in names if n.startswith("version=")), reverse=True)
        return next((v for v in versions if files.exists(hadoop.Path(self._folder(v), "_SUCCESS"))), None)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._folder(version))

    def write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(self._folder(version))
        self._written.append(version)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        while self._written[0] < version - 1:
            old = hadoop.Path(self._folder(self._written.pop(0)))
            old.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(old, True)

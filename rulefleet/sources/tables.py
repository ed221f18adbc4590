"""Table access by name inside a folder of Parquet tables, and tables committed by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefleet.streaming.tables import complete_versions, remove_folder, version_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class VersionedTable:
    """A table of which every commit writes a new version, and readers take the last whole one.

    A commit that fails or is stopped leaves the version before it in place, and
    one that would change nothing writes none.  Versions are removed once two
    later ones are there, but only those that this object has written itself.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.own: list[int] = []

    def read(self) -> DataFrame | None:
        """The current version; None before the first commit."""
        versions = complete_versions(self.spark, self.folder)
        return self.spark.read.parquet(version_path(self.folder, versions[-1])) if versions else None

    def commit(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version, unless they are the current one; gives the table."""
        versions, current = complete_versions(self.spark, self.folder), self.read()
        rows = rows.checkpoint()
        if current is None or current.columns != rows.columns or _digest(current) != _digest(rows):
            number = versions[-1] + 1 if versions else 0
            rows.write.mode("overwrite").parquet(version_path(self.folder, number))
            self.own.append(number)
            for old in self.own[:-2]:
                remove_folder(self.spark, version_path(self.folder, old))
            self.own = self.own[-2:]
        return self.read()


def _digest(rows: DataFrame) -> tuple:
    """Row count and a sum of row hashes, the same for the same rows in any order."""
    text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(text).cast("decimal(38,0)"))).first())

"""Intermediate tables in the shared folder, shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skyrate.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    The copy cuts the lineage, fixes values that a recomputation could
    change (partition numbers, random draws) and survives lost executors.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables that are written part by part and removed when they are no longer needed.

    Spark deletes the shuffle files of a part before the next one starts, so
    that the largest part decides how much disk a shuffle takes. As a context
    manager it removes all its tables at the end.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folders = spark, {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove(*self.folders)

    def store(self, parts: Iterable[DataFrame], purpose: str) -> DataFrame:
        path, before = run_folder(self.spark, purpose), self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            for part in parts:
                # Words recur, so a dictionary with room for them is far smaller than their hashes.
                part.write.mode("append").option("compression", "zstd").option("parquet.dictionary.page.size", str(8 << 20)).parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        table = self.spark.read.schema(part.schema).parquet(path)
        self.folders[table] = path
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete tables that this object has written."""
        for table in tables:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folders.pop(table))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

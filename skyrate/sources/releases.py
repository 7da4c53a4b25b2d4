"""Tables that change over together.

Every table is a list of folders that are written once and never changed. A
release names the folders of all tables in one row of a log. That row is one
small file, so it appears whole or not at all: readers find all tables of one
release or all of the one before, whatever a build has written meanwhile. What
a stopped build left behind is never named and does no harm.

One process publishes at a time; any number may read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version long, tables map<string, array<string>>, loaded array<string>"


def content_digest(df: DataFrame) -> str:
    """Equal for frames with the same rows, repeats counted, in any order. Reads every column once."""
    row = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    return "-".join(str(v or 0) for v in df.agg(F.count(F.lit(1)), F.sum(row), F.sum(row * row % 1_000_003)).first())


class ReleasedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> Row | None:
        """The published release with the highest version; None before the first."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/releases")
            return max(log.collect(), key=lambda r: r.version, default=None)  # one row per release
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def write(self, frames: dict[str, DataFrame], parallel: int = 4) -> dict[str, list[str]]:
        """Store frames in new folders, several at once. No reader sees them before they are published."""

        def save(name: str) -> list[str]:
            folder = f"{name}/{uuid4().hex}"
            frames[name].write.parquet(f"{self.root}/data/{folder}")
            return [folder]

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            return dict(zip(frames, pool.map(save, frames)))

    def publish(self, tables: dict[str, list[str]], loaded: list[str]) -> int:
        """Make these folders the tables that readers find; ``loaded`` names the inputs that they hold."""
        last = self.latest()
        version = last.version + 1 if last else 1
        self.spark.createDataFrame([(version, tables, loaded)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/releases")
        return version

    def open(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/data/{f}" for f in folders])

    def tables(self) -> dict[str, DataFrame]:
        """All tables of the latest release by name."""
        last = self.latest()
        return {name: self.open(folders) for name, folders in last.tables.items()} if last else {}

    def attach(self, spark: SparkSession | None = None) -> int | None:
        """Make every table of the latest release a temporary view of its name, for SQL; returns the version.

        The views stay with that release until this is called again.
        """
        last = self.latest()
        for name, folders in last.tables.items() if last else ():
            (spark or self.spark).read.parquet(*[f"{self.root}/data/{f}" for f in folders]).createOrReplaceTempView(name)
        return last.version if last else None

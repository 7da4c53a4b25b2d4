"""A keyed review table kept current by merging batches (merge-on-read).

A merge writes the batch's own winners (under the rule of ``current_reviews``)
to a new folder and then publishes the folder with one row in the table's
log. The log row is a single small file, so it appears whole or not at all,
and readers only open folders that the log names: a write that was cut short
is never seen. A merge costs the size of the batch. Reading takes the latest
snapshot and the batches after it and keeps the winner per id. A batch that was merged before is
recognised by its digest and not stored again. Every ``compact_every`` batches the current
content is written as a new snapshot.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.functions.casts import try_timestamp_ntz
from skyrate.plans.reviews import current_reviews
from skyrate.session import run_folder
from skyrate.sources.inputs import REVIEW_SCHEMA, Inputs

COLUMNS = REVIEW_SCHEMA.fieldNames()
LOG_SCHEMA = "version int, snapshot boolean, folder string, digest string"


class KeyedReviewTable:
    def __init__(self, spark: SparkSession, path: str, compact_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every

    def _log(self) -> list:
        """Published folders in order of their version; none if the table doesn't exist. Other read errors are raised."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
            return sorted(log.collect(), key=lambda r: (r.version, r.snapshot))  # one row per merge
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _publish(self, rows: DataFrame, version: int, snapshot: bool, digest: str | None = None) -> None:
        folder = uuid4().hex
        rows.write.parquet(f"{self.path}/data/{folder}")
        entry = self.spark.createDataFrame([(version, snapshot, folder, digest)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _live_rows(self, log: list) -> DataFrame:
        if not log:
            return self.spark.createDataFrame([], REVIEW_SCHEMA)
        first = max((i for i, r in enumerate(log) if r.snapshot), default=0)
        return self.spark.read.schema(REVIEW_SCHEMA).parquet(*[f"{self.path}/data/{r.folder}" for r in log[first:]])

    def current(self) -> DataFrame:
        """One current row per review_id."""
        return current_reviews(self._live_rows(self._log()))

    def merge(self, batch: DataFrame) -> int:
        """Merge a batch of review rows; returns the version now current."""
        log = self._log()
        batch = batch.select(*COLUMNS)
        hashed = F.xxhash64(*COLUMNS).cast("decimal(38,0)")
        digest = str(tuple(batch.agg(F.count(F.lit(1)), F.sum(hashed), F.sum(hashed * hashed % 1_000_003)).first()))
        if digest in {r.digest for r in log}:  # this batch is in the table already
            return log[-1].version
        version = log[-1].version + 1 if log else 1
        self._publish(current_reviews(batch), version, snapshot=False, digest=digest)
        since = version - max((r.version for r in log if r.snapshot), default=0)
        if since >= self.compact_every:
            self._publish(self.current(), version, snapshot=True)
        return version


def review_batches(review: DataFrame) -> list[DataFrame]:
    """Two load batches: reviews before 2019 (or without a valid time), then the rest."""
    early = F.coalesce(try_timestamp_ntz("date") < F.lit("2019-01-01 00:00:00").cast("timestamp_ntz"), F.lit(True))
    return [review.where(early), review.where(~early)]


def incremental_review_upsert(spark: SparkSession, input_dir: str, path: str | None = None) -> DataFrame:
    """Merge the review feed into a keyed table in two batches; return the current table."""
    table = KeyedReviewTable(spark, path or run_folder(spark, "review_current"))
    for batch in review_batches(Inputs(spark, input_dir).review):
        table.merge(batch)
    return table.current()

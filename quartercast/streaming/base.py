"""Base classes for streaming jobs with a Parquet file source, a checkpoint and a micro-batch handler."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quartercast.session import default_settings, get_local_defaults
from quartercast.workspace import intermediate_tables, materialize

# Deduplication state never expires, so default to RocksDB (on disk) without row counts. The session can override this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class FeedJob(ABC):
    """Base class for jobs that update the tables under ``folder`` from a streaming feed.

    The checkpoint is stored in the same folder, so a new instance resumes where the last one stopped. Spark
    replays any uncommitted batch on restart, so `handle` must be idempotent.
    """

    schema: str
    arrival_column: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to `handle`."""
        return stream_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files_per_batch: int = 10_000,
    ) -> StreamingQuery:
        """Stream files from ``landing_dir`` at the trigger ``interval``, or with ``availableNow`` if it is None."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        writer = (
            self.prepare(reader.parquet(str(landing_dir)))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._handle_and_tidy_up)
        )
        with default_settings(
            self.spark, _STATE_DEFAULTS | get_local_defaults(self.spark)
        ):
            return writer.start()

    def catch_up(self, landing_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(landing_dir).awaitTermination()

    def replay(self, archive: DataFrame, n_runs: int = 2) -> DataFrame:
        """Backfill from an archived feed and return the `result`.

        The archive is written to the landing folder in up to ``n_runs`` chunks in arrival order. The job stops
        after each chunk and resumes from its checkpoint for the next, as in scheduled runs.
        """
        columns = StructType.fromDDL(self.schema).names
        arrival_date = col(self.arrival_column).cast("date")
        cutoffs = archive.agg(
            percentile_approx(arrival_date, [(n + 1) / n_runs for n in range(n_runs)])
        ).first()[0]
        landing_dir = f"{self.folder}/landing"
        remaining = archive.select(*columns)
        for cutoff in sorted(set(cutoffs or ())):
            remaining.filter(arrival_date <= cutoff).write.mode("append").parquet(
                landing_dir
            )
            self.catch_up(landing_dir)
            remaining = remaining.filter(arrival_date > cutoff)
        return self.result()

    def _handle_and_tidy_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with intermediate_tables(keep=False):
            self.handle(batch_df, batch_id)


class DeduplicatingFeedJob(FeedJob):
    """A job that deduplicates its feed. `handle_new` receives each row once, however late a duplicate arrives.

    Rows are deduplicated on ``id_column``, so the state store holds only the IDs seen so far.
    """

    id_column: str

    @abstractmethod
    def usable(self, stream_df: DataFrame) -> DataFrame:
        """Select the valid rows and required columns before deduplication."""

    @abstractmethod
    def handle_new(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one deduplicated micro-batch to the stored tables."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.usable(stream_df).dropDuplicates([self.id_column])

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch fully and exactly once so that the state store commits.
        self.handle_new(materialize(batch_df), batch_id)

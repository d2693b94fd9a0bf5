"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from castgraph.sources.store import BatchTable
from castgraph.sources.tables import SCHEMAS
from castgraph.workspace import scratch_path, transient_stages

FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Jobs read their
    tables as they were *before* that batch, and tables skip a batch that is already committed. This
    gives exactly-once semantics, even if the job stopped between two table writes.

    No job uses a watermark, so late data is never dropped.
    """

    feed_table = "appearances"
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def watch(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream Parquet files from ``input_dir``. Jobs also accept any stream with this schema."""
        reader = self.spark.readStream.schema(SCHEMAS[self.feed_table])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce one micro-batch of :meth:`changes` to the input that :meth:`store` needs."""
        return batch_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/{name}", schema, key)

    def _run_batch(self, batch_df: DataFrame, batch: int) -> None:
        # Materialising the batch computes it exactly once, and advances the state store even when
        # a replayed batch has nothing left to write. It is read back in the job's own session,
        # where adaptive query execution handles skewed joins.
        with transient_stages(self.spark):
            reduced_df = self.condense(batch_df)
            folder = scratch_path(self.spark, "batch")
            reduced_df.write.parquet(folder)
            self.store(self.spark.read.schema(reduced_df.schema).parquet(folder), batch)

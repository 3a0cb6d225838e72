"""Base class and helpers for streaming jobs: sources, storage paths and triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfledger.schemas import TABLE_COLUMNS, to_ddl
from shelfledger.sources import filesystem


def read_feed_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the source table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_COLUMNS[table]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class StreamingJob(ABC):
    """Base class for jobs that keep their tables and checkpoints under ``root`` on shared storage.

    With a trigger ``interval`` such as ``"5 minutes"``, the job runs until stopped. Without one, it
    processes the available data and exits. Restarting with the same ``root`` resumes from the
    checkpoint. Spark may replay the last micro-batch, so every batch handler must be idempotent.
    """

    inputs: tuple[str, ...]
    """Source table names, in the order that ``start`` expects their streams."""

    def __init__(self, spark: SparkSession, root: str, interval: str | None = None):
        self.spark = spark
        self.root = root
        self.interval = interval

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_no: int, /) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's main output table as of the last completed micro-batch."""

    def watch(
        self, input_dir: str, files_per_batch: int | None = None
    ) -> list[StreamingQuery]:
        """Start the job on the Parquet files that arrive in ``<input_dir>/<table>``."""
        streams = [
            read_feed_stream(
                self.spark, filesystem.join(input_dir, table), table, files_per_batch
            )
            for table in self.inputs
        ]
        return self.start(*streams)

    def path(self, *parts: str) -> str:
        """Return a path under the job's root directory."""
        return filesystem.join(self.root, *parts)

    def _apply_to_batches(self, df: DataFrame, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.trigger(**trigger)
            .outputMode("update")
            .foreachBatch(self.apply)
        )
        return writer.start(checkpointLocation=self.path("progress", name))


def await_queries(queries: list[StreamingQuery], poll_seconds: int = 5) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(poll_seconds)
            ]
    finally:
        for query in queries:
            query.stop()

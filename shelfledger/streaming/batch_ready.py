"""Emit a readiness event for each daily batch as soon as its last file arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfledger.functions.values import filled
from shelfledger.operators.landing import batch_files
from shelfledger.schemas import FEEDS
from shelfledger.sources.parquet_tables import read_or_empty
from shelfledger.streaming.job import StreamingJob

# Scheduled hour of the daily refresh, in UTC.
SCHEDULED_HOUR = 9

_COLUMNS = {
    "batch_date": "date",
    "ready_at": "timestamp_ntz",
    "last_table": "string",
    "on_time": "boolean",
}


def get_ready_batches(
    files_df: DataFrame, scheduled_hour: int = SCHEDULED_HOUR
) -> DataFrame:
    """Return each complete batch's ready time, last table to arrive, and on-time flag."""
    arrival_aggs = [
        f"min(if(table_name = '{feed}', modified_at, NULL)) AS {feed}" for feed in FEEDS
    ]
    last_table_cases = " ".join(f"WHEN {feed} THEN '{feed}'" for feed in sorted(FEEDS))
    deadline = f"CAST(batch_date AS timestamp_ntz) + INTERVAL {scheduled_hour} HOURS"
    return (
        batch_files(files_df)
        .groupBy("batch_date")
        .agg(*map(F.expr, arrival_aggs))
        .filter(filled(*FEEDS))
        .withColumn("ready_at", F.greatest(*FEEDS))
        .selectExpr(
            "batch_date",
            "ready_at",
            f"CASE ready_at {last_table_cases} END AS last_table",
            f"ready_at <= {deadline} AS on_time",
        )
    )


class BatchReadyStream(StreamingJob):
    """Keeps five arrival times per date in state and appends one readiness event per batch."""

    inputs = ("landing_files",)

    def start(self, files_df: DataFrame) -> list[StreamingQuery]:
        """Consume a stream of file arrival events in chronological order."""
        return [self._apply_to_batches(get_ready_batches(files_df), "announcements")]

    def apply(self, ready_df: DataFrame, _batch_no: int) -> None:
        """Append events for newly ready batches. Redelivered files do not produce duplicates."""
        new_batches_df = ready_df.join(self.read(), "batch_date", "left_anti")
        new_batches_df.write.mode("append").parquet(self.path("announcements"))

    def read(self) -> DataFrame:
        """Return all readiness events emitted so far."""
        return read_or_empty(self.spark, self.path("announcements"), _COLUMNS)

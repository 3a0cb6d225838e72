"""Deduplicate sales lines, which the feed may deliver more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfledger.functions.dates import date_in
from shelfledger.functions.values import month_start
from shelfledger.operators.joins import anti_join
from shelfledger.schemas import FEED_COLUMNS
from shelfledger.sources.partitioned_table import PartitionedTable
from shelfledger.streaming.job import StreamingJob

LINE_COLUMNS = list(FEED_COLUMNS["sales"])


class SalesLineStream(StreamingJob):
    """Appends sales lines that are not already in the target table.

    Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state.
    Instead, each micro-batch is anti-joined against the target table. A duplicate has the same sale
    date as its original, so only stored lines with the micro-batch's dates are compared.
    """

    inputs = ("sales_txn",)

    @property
    def _table(self) -> PartitionedTable:
        columns = {**FEED_COLUMNS["sales"], "month_start": "date"}
        return PartitionedTable(self.spark, self.path("lines"), columns, "month_start")

    def start(self, sales_df: DataFrame) -> list[StreamingQuery]:
        """Consume a stream of sales lines."""
        return [self._apply_to_batches(sales_df.select(LINE_COLUMNS), "lines")]

    def apply(self, batch_df: DataFrame, _batch_no: int) -> None:
        """Deduplicate a micro-batch and append its new lines."""
        dates = (
            batch_df.select("trans_dt", month_start("trans_dt")).distinct().collect()
        )
        existing_df = self._table.read({row.month_start for row in dates})
        existing_df = existing_df.filter(
            date_in("trans_dt", [row.trans_dt for row in dates])
        )
        new_lines_df = anti_join(batch_df.distinct(), existing_df, LINE_COLUMNS)
        self._table.append(new_lines_df.select("*", month_start("trans_dt")))
        self._table.merge_appends()

    def read(self) -> DataFrame:
        """Return all distinct sales lines ingested so far."""
        return self._table.read().select(LINE_COLUMNS)

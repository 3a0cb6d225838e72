"""Incrementally update the weekly fact table from the sales and inventory streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfledger.operators.fact import COUNTED_VALUES
from shelfledger.plans.stored_fact import WeeklyFactTable
from shelfledger.schemas import DAY_KEY, FEED_COLUMNS, MONEY_TOTAL_TYPE, SALES_MEASURES
from shelfledger.sources.partitioned_table import PartitionedTable
from shelfledger.streaming.job import StreamingJob

_HISTORY_COLUMNS = {
    "yr_wk_num": "int",
    "is_count": "boolean",
    **{name: FEED_COLUMNS["inventory"][name] for name in (*DAY_KEY, *COUNTED_VALUES)},
    "sales_qty": "double",
    "sales_amt": MONEY_TOTAL_TYPE,
    "sales_cost": MONEY_TOTAL_TYPE,
}


class WeeklyFactStream(StreamingJob):
    """Upserts each micro-batch into the fact table, tolerating feed lag and arbitrarily late data.

    A stream-stream join would need a watermark, which would drop late rows. Instead, each
    micro-batch is appended to a history table partitioned by week, with sales pre-aggregated by
    day. Affected fact rows are recomputed from their weeks' history. No state is held in memory.
    """

    inputs = ("sales_txn", "inventory")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar: DataFrame,
        interval: str | None = None,
    ):
        super().__init__(spark, root, interval)
        self._fact = WeeklyFactTable(self.path("fact"), calendar)
        self._history = PartitionedTable(
            spark, self.path("history"), _HISTORY_COLUMNS, "yr_wk_num"
        )

    def start(
        self, sales_df: DataFrame, inventory_df: DataFrame
    ) -> list[StreamingQuery]:
        """Consume both streams in one query, so the fact table has a single writer."""
        source_df = self._fact.source_rows(sales_df, inventory_df).select(
            *_HISTORY_COLUMNS
        )
        return [self._apply_to_batches(source_df, "fact")]

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append a micro-batch to the history table and upsert the affected fact rows.

        Each action on ``batch_df`` rescans both feeds' new files, so the affected weeks and keys
        are read from the newly appended history instead.
        """
        previous_version = self._history.version()
        if self._history.append(_aggregate_sales_rows(batch_df), batch_no):
            new_weeks_df, changes_df = self._history.added_since(previous_version)
        else:
            # Replayed batch: it is already in the history, and its files may have been compacted.
            new_weeks_df, changes_df = None, batch_df
        weeks = self._history.touched_by(changes_df)
        self._fact.recompute(changes_df, self._history.read(weeks), weeks, new_weeks_df)
        self._history.merge_appends(_aggregate_sales_rows)

    def read(self) -> DataFrame:
        """Return the fact table as of the last completed micro-batch."""
        return self._fact.read()


def _aggregate_sales_rows(rows: DataFrame) -> DataFrame:
    sales_by_day = rows.filter("NOT is_count").groupBy(
        "yr_wk_num", "is_count", *DAY_KEY
    )
    totals_df = sales_by_day.agg(*[F.sum(name).alias(name) for name in SALES_MEASURES])
    return rows.filter("is_count").unionByName(totals_df, allowMissingColumns=True)

"""Compute rolling seven-day revenue per store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfledger.functions.values import money_sum, month_start
from shelfledger.schemas import MONEY_TOTAL_TYPE, TABLE_COLUMNS
from shelfledger.sources.partitioned_table import PartitionedTable
from shelfledger.streaming.job import StreamingJob

WINDOW_DAYS = 7
MAX_DELAY_DAYS = 7

_IS_ACCEPTED = f"""store_key IS NOT NULL
    AND (datediff(load_dt, trans_dt) BETWEEN 0 AND {MAX_DELAY_DAYS}) <=> true"""
_DAY_COLUMNS = {
    "month_start": "date",
    "store_key": "bigint",
    "trans_dt": "date",
    "line_count": "bigint",
    "sales_amt": MONEY_TOTAL_TYPE,
}


class RollingRevenueStream(StreamingJob):
    """Writes each micro-batch's totals per store and day, and quarantines rejected sales lines.

    Lateness is determined by each line's own load date. There is no watermark or streaming state,
    so every line goes to seven windows or to quarantine, regardless of its date or arrival time.
    """

    inputs = ("sales_txn",)

    @property
    def _days(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path("store_days"), _DAY_COLUMNS, "month_start"
        )

    @property
    def _set_aside(self) -> PartitionedTable:
        columns = {**TABLE_COLUMNS["sales_txn"], "month_start": "date"}
        return PartitionedTable(
            self.spark, self.path("set_aside"), columns, "month_start"
        )

    def start(self, sales_df: DataFrame) -> list[StreamingQuery]:
        """Consume a stream of sales lines, which may arrive out of order."""
        return [self._apply_to_batches(sales_df, "revenue")]

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append a micro-batch's daily totals and quarantine its rejected lines."""
        rejected_df = batch_df.filter(f"NOT ({_IS_ACCEPTED})")
        self._set_aside.append(
            rejected_df.select("*", month_start("load_dt")), batch_no
        )
        accepted_df = batch_df.filter(_IS_ACCEPTED).withColumn("line_count", F.lit(1))
        self._days.append(_aggregate_by_store_day(accepted_df), batch_no)
        self._set_aside.merge_appends()
        self._days.merge_appends(_aggregate_by_store_day)

    def read(self) -> DataFrame:
        """Return line count and revenue per store and window, including open windows."""
        end_dt = F.date_add("trans_dt", F.col("days_later")).alias("end_dt")
        daily_df = _aggregate_by_store_day(self._days.read())
        windows_df = daily_df.withColumn(
            "days_later", F.explode(F.lit(list(range(WINDOW_DAYS))))
        )
        return _aggregate_totals(windows_df, "store_key", end_dt)

    def read_set_aside(self) -> DataFrame:
        """Return quarantined lines: missing store or date, or loaded too late or before the sale."""
        return self._set_aside.read().drop("month_start")


def _aggregate_by_store_day(rows: DataFrame) -> DataFrame:
    return _aggregate_totals(rows, "store_key", "trans_dt").select(
        "*", month_start("trans_dt")
    )


def _aggregate_totals(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"),
        money_sum("sales_amt").alias("sales_amt"),
    )

"""The full history of sales lines, partitioned by month of sale and periodically compacted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.functions.values import money_sum, month_start
from shelfledger.schemas import TABLE_COLUMNS
from shelfledger.sources.partitioned_table import PartitionedTable

TARGET_FILE_BYTES = 128 << 20


class SalesHistory:
    """The sales history table at ``path``. Rows with a null date get their own partition."""

    def __init__(self, spark: SparkSession, path: str):
        columns = {**TABLE_COLUMNS["sales_txn"], "month_start": "date"}
        self._table = PartitionedTable(spark, path, columns, "month_start")

    def read(self) -> DataFrame:
        """Return all stored sales lines, including duplicates."""
        return self._table.read().drop("month_start")

    def store(self, sales: DataFrame) -> None:
        """Overwrite the history with ``sales``, writing separate files per month and load date."""
        self._table.replace_all(
            sales.select("*", month_start("trans_dt")), files_per="load_dt"
        )

    def add_load(self, sales: DataFrame) -> None:
        """Append one load of sales lines as new files."""
        self._table.append(sales.select("*", month_start("trans_dt")))

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact each month into files of about ``target_file_bytes`` and return its statistics.

        Partitions that are already compact are not rewritten. The new files are swapped in
        atomically, so an interrupted run neither loses nor duplicates rows.
        """
        before = self._table.file_sizes().selectExpr(
            "month_start", "files AS files_before"
        )
        self._table.compact(
            target_file_bytes, order_by=["trans_dt", "store_key", "trans_id"]
        )
        after = self._table.file_sizes().toDF(
            "month_start", "files_after", "bytes_after"
        )
        load_totals = (
            self._table.read()
            .groupBy("month_start", "load_dt")
            .agg(F.count("*").alias("row_count"), F.sum("sales_amt").alias("sales_amt"))
        )
        return (
            load_totals.unionByName(before, allowMissingColumns=True)
            .unionByName(after, allowMissingColumns=True)
            .groupBy("month_start")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.count("load_dt").alias("load_count"),
                money_sum("sales_amt").alias("sales_amt"),
                F.sum("files_before").alias("files_before"),
                F.sum("files_after").alias("files_after"),
                F.sum("bytes_after").alias("bytes_after"),
            )
        )

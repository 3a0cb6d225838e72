"""Track the latest known stock level for each product and store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfledger.functions.values import filled, nan_to_null
from shelfledger.schemas import DAY_KEY, PRODUCT_STORE_KEY
from shelfledger.sources.partitioned_table import BUCKET, PartitionedTable, key_bucket
from shelfledger.streaming.job import StreamingJob

_COLUMNS = {
    "prod_key": "bigint",
    "store_key": "bigint",
    "cal_dt": "date",
    "load_dt": "date",
    "inventory_on_hand_qty": "double",
    "counts_seen": "bigint",
    BUCKET: "int",
}


def latest_counts(inventory_df: DataFrame) -> DataFrame:
    """Return the latest inventory count per product and store, from batch or streaming input.

    Ties on ``cal_dt`` are broken by latest load date, then by highest on-hand quantity.
    """
    return (
        inventory_df.filter(
            filled(*DAY_KEY) & nan_to_null("inventory_on_hand_qty").isNotNull()
        )
        .groupBy(PRODUCT_STORE_KEY)
        .agg(
            F.max(F.struct("cal_dt", "load_dt", "inventory_on_hand_qty")).alias(
                "latest"
            ),
            F.count("*").alias("counts_seen"),
        )
        .select(*PRODUCT_STORE_KEY, "latest.*", "counts_seen")
    )


class CurrentStockStream(StreamingJob):
    """Keeps one state row per product and store, and appends each micro-batch's updated rows.

    ``counts_seen`` increases monotonically per key, so it serves as the row version.
    """

    inputs = ("inventory",)

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path("current_stock"), _COLUMNS, BUCKET
        )

    def start(self, inventory_df: DataFrame) -> list[StreamingQuery]:
        """Consume a stream of inventory counts, which may arrive out of order."""
        return [self._apply_to_batches(latest_counts(inventory_df), "current_stock")]

    def apply(self, updates_df: DataFrame, _batch_no: int) -> None:
        """Append the product-store rows updated by a micro-batch."""
        self._table.append(updates_df.select("*", key_bucket(*PRODUCT_STORE_KEY)))
        self._table.merge_appends(_get_latest_records)

    def read(self) -> DataFrame:
        """Return stock levels as of the last completed micro-batch."""
        return _get_latest_records(self._table.read()).drop(BUCKET)


def _get_latest_records(stored: DataFrame) -> DataFrame:
    latest_record = F.max_by(F.struct(*_COLUMNS), "counts_seen").alias("current")
    return stored.groupBy(PRODUCT_STORE_KEY).agg(latest_record).select("current.*")

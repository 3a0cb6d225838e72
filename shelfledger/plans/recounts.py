"""Stock counts deduplicated by day, product and store, with recounts replacing earlier counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.functions.values import filled, month_start, nan_to_null
from shelfledger.schemas import DAY_KEY, STOCK_QUANTITIES, TABLE_COLUMNS
from shelfledger.sources.partitioned_table import PartitionedTable

# Columns compared in order to deduplicate counts. The greatest is kept, and nulls sort lowest.
PRECEDENCE_COLUMNS = [
    "load_dt",
    "inventory_on_hand_qty",
    "inventory_on_order_qty",
    "out_of_stock_flg",
    "waste_qty",
    "promotion_flg",
    "next_delivery_dt",
]
_COLUMNS = {
    **TABLE_COLUMNS["inventory"],
    "versions": "bigint",
    "versions_by_increment": "map<string,bigint>",
    "month_start": "date",
}


class StockCountTable:
    """Deduplicated stock counts stored at ``path``, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _COLUMNS, "month_start")

    def read(self) -> DataFrame:
        """Return the current stock count for each key and the number of ``versions`` received."""
        return self._table.read().drop("versions_by_increment", "month_start")

    def upsert(self, counts: DataFrame, increment_id: str) -> None:
        """Upsert one increment of stock counts, dropping rows with a null key column.

        Each row tracks its version count per increment, so upserts are order-independent and
        idempotent. An increment can safely be replayed after an interrupted run.
        """
        valid_counts = counts.filter(filled(*DAY_KEY)).withColumns(
            {name: nan_to_null(name) for name in STOCK_QUANTITIES}
        )
        incoming = valid_counts.groupBy(DAY_KEY).agg(
            F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("new_count"),
            F.create_map(F.lit(increment_id), F.count("*")).alias("new_versions"),
        )
        affected_months = self._table.touched_by(
            valid_counts.select(month_start("cal_dt"))
        )
        existing = self._table.read(affected_months).select(
            *DAY_KEY,
            F.struct(*PRECEDENCE_COLUMNS).alias("old_count"),
            F.col("versions_by_increment").alias("old_versions"),
        )
        merged = existing.join(incoming, DAY_KEY, "full").selectExpr(
            *DAY_KEY,
            "greatest(old_count, new_count) AS winner",
            """coalesce(map_zip_with(old_versions, new_versions, (_, old, new) -> nvl(new, old)),
                        old_versions, new_versions) AS versions_by_increment""",
        )
        versions_sql = (
            "aggregate(map_values(versions_by_increment), 0L, (all, n) -> all + n)"
        )
        result = merged.select("*", "winner.*", month_start("cal_dt"))
        self._table.replace_partitions(
            result.withColumn("versions", F.expr(versions_sql)), affected_months
        )

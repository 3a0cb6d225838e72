"""Emit out-of-stock and back-in-stock alerts for each product and store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfledger.functions.values import filled
from shelfledger.schemas import DAY_KEY, PRODUCT_STORE_KEY
from shelfledger.sources.partitioned_table import BUCKET, PartitionedTable, key_bucket
from shelfledger.streaming.job import StreamingJob

STATUS_COLUMNS = {
    "prod_key": "bigint",
    "store_key": "bigint",
    "cal_dt": "date",
    "load_dt": "date",
    "flag": "int",
}
ALERT_COLUMNS = {
    "prod_key": "bigint",
    "store_key": "bigint",
    "cal_dt": "date",
    "alert_type": "string",
    "load_dt": "date",
    "days_out": "int",
}


def detect_stockout_transitions(
    status_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Detect stockout flag changes per product and store, continuing from ``status_df``.

    Returns only readings dated later than all previously loaded readings for the same key.
    ``alert_type`` is set where a new reading changes the flag. ``is_status`` marks the state needed
    by the next micro-batch: the latest reading and the most recent transition.
    """
    # Keep only the first reading per day; within a load date, out-of-stock takes precedence.
    first_flag = (
        "min_by(out_of_stock_flg, 2L * unix_date(load_dt) - out_of_stock_flg) AS flag"
    )
    readings_df = (
        counts_df.filter(filled(*DAY_KEY) & F.expr("out_of_stock_flg IN (0, 1)"))
        .groupBy(DAY_KEY)
        .agg(
            F.min("load_dt").alias("load_dt"),
            F.expr(first_flag),
            F.lit(True).alias("is_new"),
        )
    )
    arrival_window = Window.partitionBy(PRODUCT_STORE_KEY).orderBy(
        "is_new", "load_dt", "cal_dt"
    )
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_transition = F.col("flag") != F.lag("flag", 1, 0).over(arrival_window)
    return (
        status_df.withColumn("is_new", F.lit(False))
        .unionByName(readings_df)
        .withColumn("known_until", F.max("cal_dt").over(preceding_window))
        .filter("known_until IS NULL OR cal_dt > known_until")
        .withColumn("change_dt", F.when(is_transition, F.col("cal_dt")))
        .withColumns(
            {
                "previous_change_dt": F.max("change_dt").over(preceding_window),
                "last_change_dt": F.max("change_dt").over(full_window),
                "last_dt": F.max("cal_dt").over(full_window),
            }
        )
        .selectExpr(
            *STATUS_COLUMNS,
            "if(is_new AND change_dt IS NOT NULL, if(flag = 1, 'out', 'back'), NULL) AS alert_type",
            "if(flag = 0, datediff(change_dt, previous_change_dt), NULL) AS days_out",
            "cal_dt = last_dt OR cal_dt <=> last_change_dt AS is_status",
        )
    )


class StockoutAlertStream(StreamingJob):
    """Tracks the out-of-stock flag. Counts must arrive as complete load dates, in order.

    The status of a product-store key is at most two stored rows, so duplicate counts are aggregated
    before the shuffle and processing stays in the JVM. Each micro-batch appends its alerts and
    updated statuses to one table in a single commit. Status rows go to their key's hash bucket, and
    alerts go to the null partition.
    """

    inputs = ("inventory",)

    @property
    def _table(self) -> PartitionedTable:
        columns = {
            **STATUS_COLUMNS,
            **ALERT_COLUMNS,
            "batch_no": "bigint",
            BUCKET: "int",
        }
        return PartitionedTable(self.spark, self.path("alerts"), columns, BUCKET)

    def start(self, inventory_df: DataFrame) -> list[StreamingQuery]:
        """Consume a stream of inventory counts."""
        counts_df = inventory_df.select(*DAY_KEY, "load_dt", "out_of_stock_flg")
        return [self._apply_to_batches(counts_df, "alerts")]

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append a micro-batch's alerts and the updated status of its product-store keys."""
        keys_df = batch_df.select(
            *PRODUCT_STORE_KEY, key_bucket(*PRODUCT_STORE_KEY)
        ).distinct()
        existing_df = self._table.read(self._table.touched_by(keys_df))
        status_df = _drop_superseded_statuses(
            existing_df.join(keys_df, PRODUCT_STORE_KEY, "left_semi")
        )
        readings_df = detect_stockout_transitions(
            status_df.select(*STATUS_COLUMNS), batch_df
        )
        buckets = F.concat(
            F.array_repeat(key_bucket(*PRODUCT_STORE_KEY), F.expr("int(is_status)")),
            F.array_repeat(F.lit(None), F.expr("int(alert_type IS NOT NULL)")),
        )
        output_df = readings_df.withColumn(BUCKET, F.explode(buckets))
        self._table.append(output_df.withColumn("batch_no", F.lit(batch_no)), batch_no)
        self._table.merge_appends(_drop_superseded_statuses)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._table.read([None]).select(*ALERT_COLUMNS)


def _drop_superseded_statuses(stored: DataFrame) -> DataFrame:
    last_batch = F.max("batch_no").over(Window.partitionBy(PRODUCT_STORE_KEY))
    annotated_df = stored.withColumn("last_batch", last_batch)
    return annotated_df.filter(f"{BUCKET} IS NULL OR batch_no = last_batch").drop(
        "last_batch"
    )

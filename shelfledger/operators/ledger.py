"""The day ledger: sales and inventory measures per day, product and store.

Unioning both feeds and grouping once replaces two aggregations and a join with one shuffle. Large
feeds are repartitioned by product and store, so weekly aggregations and windows on that key need
no further shuffle, and hot keys are pre-aggregated by day before the shuffle. Catalyst prunes
unused measures along with their source columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.values import filled
from shelfledger.operators.grouping import summarize_by
from shelfledger.schemas import DAY_KEY, PRODUCT_STORE_KEY

_DAY_MEASURES = {
    # Sales line count, raw sums, and units ignoring NaN (net, and excluding returns).
    "sales_lines": "count_if(NOT is_count)",
    "sales_qty": "sum(sales_qty)",
    "sales_amt": "coalesce(sum(sales_amt), 0)",
    "sales_cost": "coalesce(sum(sales_cost), 0)",
    "units": "coalesce(sum(nanvl(sales_qty, NULL)), 0)",
    "gross_units": "coalesce(sum(greatest(nanvl(sales_qty, NULL), 0)), 0)",
    # Inventory counts and their flags.
    "counts": "count_if(is_count)",
    "out_counts": "count_if(out_of_stock_flg = 1)",
    "in_stock_counts": "count_if(out_of_stock_flg = 0)",
    "flag_total": "sum(out_of_stock_flg)",
    "is_out": "bool_or(out_of_stock_flg <=> 1)",
    "promoted": "bool_or(promotion_flg <=> true)",
    # Resolve conflicting same-day counts: minimum stock, maximum on-order and waste quantities.
    "stock": "min(nanvl(inventory_on_hand_qty, NULL))",
    "on_order": "coalesce(max(nanvl(inventory_on_order_qty, NULL)), 0)",
    "waste": "coalesce(max(nanvl(waste_qty, NULL)), 0)",
    "next_delivery_dt": "min(next_delivery_dt)",
    # Sum and count for mean stock. NaN propagates, as it does in the fact table.
    "stock_total": "sum(inventory_on_hand_qty)",
    "stock_readings": "count(inventory_on_hand_qty)",
}


def union_feeds(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Union both feeds with a shared ``cal_dt``, flagging inventory rows with ``is_count``."""
    sales_lines = sales.withColumnRenamed("trans_dt", "cal_dt").selectExpr(
        "*", "false AS is_count"
    )
    counts = inventory.selectExpr("*", "true AS is_count")
    return sales_lines.unionByName(counts, allowMissingColumns=True)


def day_ledger(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per day, product and store in either feed, including null keys.

    ``matches`` is the number of times the fact table counts the day's sales: once per inventory
    count, or 0 if any key column is null.
    """
    measures = [
        F.expr(f"{measure} AS {name}") for name, measure in _DAY_MEASURES.items()
    ]
    ledger = summarize_by(
        union_feeds(sales, inventory),
        PRODUCT_STORE_KEY,
        lambda df: df.groupBy(DAY_KEY).agg(*measures),
    )
    return ledger.withColumn(
        "matches", F.when(filled(*DAY_KEY), F.col("counts")).otherwise(0)
    )


def product_days(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ledger rows with no null key columns."""
    return day_ledger(sales, inventory).filter(filled(*DAY_KEY))


def counted_days(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ledger rows with no null key columns and at least one inventory count."""
    return product_days(sales, inventory).filter("counts > 0")

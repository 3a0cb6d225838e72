"""Month-end inventory valuation and stock ageing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.values import (
    filled,
    is_positive,
    month_start,
    safe_divide,
    sum_or_zero,
    nan_to_null,
)
from shelfledger.operators.joins import as_of_join, with_attributes
from shelfledger.operators.ledger import product_days
from shelfledger.operators.stock import store_product_window
from shelfledger.schemas import DAY_KEY, PRODUCT_STORE_KEY


def month_end_valuation(
    sales: DataFrame, inventory: DataFrame, product: DataFrame
) -> DataFrame:
    """Value closing stock per month, store and category at the unit cost as of that month.

    A product-store pair's closing stock is the minimum count on its last count date of the month.
    It is never forward-filled. The unit cost comes from the product's latest month with sales.
    """
    last_count = F.max(F.struct("cal_dt", F.expr("-inventory_on_hand_qty AS shortage")))
    closing_stock = (
        inventory.filter(
            filled(*DAY_KEY) & nan_to_null("inventory_on_hand_qty").isNotNull()
        )
        .groupBy(month_start("cal_dt"), *PRODUCT_STORE_KEY)
        .agg(F.greatest(F.lit(0.0), -last_count["shortage"]).alias("stock"))
    )
    unit_costs = (
        sales.filter(is_positive("sales_qty") & F.expr("sales_cost > 0"))
        .groupBy("prod_key", F.trunc("trans_dt", "month").alias("cost_month"))
        .agg(safe_divide("sum(sales_cost)", "sum(sales_qty)").alias("unit_cost"))
    )
    stock_with_cost = as_of_join(
        closing_stock, unit_costs, "prod_key", "month_start", "cost_month"
    )
    return (
        with_attributes(stock_with_cost, product, "prod_key", "category_name")
        .groupBy("month_start", "store_key", "category_name")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("stock").alias("stock_qty"),
            sum_or_zero("stock * unit_cost").alias("stock_value"),
            sum_or_zero("if(unit_cost IS NULL, stock, NULL)").alias("unvalued_qty"),
        )
    )


def stock_ageing(
    sales: DataFrame,
    inventory: DataFrame,
    fresh_days: int = 30,
    old_after_days: int = 90,
) -> DataFrame:
    """Split each month's closing stock into age buckets, assuming FIFO depletion.

    Stock is allocated to goods receipts from newest to oldest by folding over an array of each
    product-store pair's receipts. The array holds at most one receipt per day.
    """
    next_count_dt = F.lead("cal_dt").over(store_product_window())
    is_last_in_month = ~F.last_day(next_count_dt).eqNullSafe(F.last_day("cal_dt"))
    receipt = F.when(F.col("received") > 0, F.struct("cal_dt", "received"))
    closing_count = F.expr(
        "if(closes_month AND stock > 0, struct(cal_dt AS counted_dt, stock), NULL)"
    )
    closing_stock = (
        _infer_received_units(sales, inventory)
        .withColumn("closes_month", is_last_in_month)
        .groupBy(PRODUCT_STORE_KEY)
        .agg(
            F.sort_array(F.collect_list(receipt), asc=False).alias("receipts"),
            F.collect_list(closing_count).alias("closings"),
        )
        .select(*PRODUCT_STORE_KEY, "receipts", F.inline("closings"))
    )
    age_buckets = ["fresh_qty", "ageing_qty", "old_qty"]

    def allocate_to_receipt(acc: Column, receipt: Column) -> Column:
        age_days = F.datediff("counted_dt", receipt.cal_dt)
        units = F.least(receipt.received, acc.rest)
        bucket_index = (age_days > fresh_days).cast("int") + (
            age_days > old_after_days
        ).cast("int")
        updated_acc = F.struct(
            (acc.rest - units).alias("rest"),
            (acc.unit_days + units * age_days).alias("unit_days"),
            *[
                (
                    acc[bucket] + F.when(bucket_index == index, units).otherwise(0.0)
                ).alias(bucket)
                for index, bucket in enumerate(age_buckets)
            ],
        )
        return F.when((acc.rest > 0) & (age_days >= 0), updated_acc).otherwise(acc)

    zeros = [F.lit(0.0).alias(name) for name in ("unit_days", *age_buckets)]
    allocation = F.aggregate(
        "receipts", F.struct(F.col("stock").alias("rest"), *zeros), allocate_to_receipt
    )
    return closing_stock.withColumn("aged", allocation).selectExpr(
        *PRODUCT_STORE_KEY,
        "counted_dt",
        "stock",
        *[f"aged.{bucket}" for bucket in age_buckets],
        "aged.unit_days / stock AS mean_age_days",
    )


def _infer_received_units(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each count's ``stock`` and the inferred units ``received`` since the previous one."""
    preceding_window = store_product_window().rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        product_days(sales, inventory)
        .withColumn("count_no", F.count("stock").over(preceding_window))
        .groupBy(*PRODUCT_STORE_KEY, "count_no")
        .agg(
            F.max("cal_dt").alias("cal_dt"),
            F.expr("max(if(stock < 0, 0, stock)) AS stock"),
            F.expr("greatest(sum(units), 0) AS sold"),
            F.expr(
                "greatest(max(waste) FILTER (WHERE stock IS NOT NULL), 0) AS wasted"
            ),
        )
        .filter(filled("stock"))
    )
    inflow = F.expr("stock + sold + wasted") - F.lag("stock").over(
        store_product_window()
    )
    received = F.when(F.col("count_no") == 0, F.col("stock")).otherwise(
        F.greatest(inflow, F.lit(0))
    )
    return counts.withColumn("received", received)

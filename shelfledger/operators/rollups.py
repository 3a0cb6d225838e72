"""Dashboard rollups by state, month, store, product and category.

All except the cube count revenue as the fact table does: once per inventory count on that day.
Dimensions are joined after aggregation wherever possible, and windows run only on aggregated rows:
one per state, month or store.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.measures import state_code
from shelfledger.functions.values import (
    as_money,
    filled,
    money_sum,
    month_start,
    safe_divide,
    sum_or_zero,
)
from shelfledger.operators.calendar import filter_to_calendar_weeks
from shelfledger.operators.joins import with_attributes
from shelfledger.operators.ledger import counted_days, day_ledger
from shelfledger.schemas import FACT_KEY, WEEK_END_DAY

# Cube dimensions and the bit each sets in ``total_level`` when rolled up.
CUBE_LEVELS = {"sales_year": 4, "category_name": 2, "prov_state_cd": 1}


def _fact_totals(
    sales: DataFrame, inventory: DataFrame, group_col: Column | str
) -> DataFrame:
    return (
        day_ledger(sales, inventory)
        .filter("counts > 0")
        .groupBy(group_col)
        .agg(
            money_sum("sales_amt * matches").alias("total_sales_amt"),
            money_sum("(sales_amt - sales_cost) * matches").alias("total_profit"),
            F.sum("flag_total").alias("no_stock_instances"),
            safe_divide("sum(out_counts)", "sum(out_counts + in_stock_counts)").alias(
                "out_of_stock_rate"
            ),
        )
    )


def state_sales_summary(
    sales: DataFrame, inventory: DataFrame, store: DataFrame
) -> DataFrame:
    """Return the store count, revenue, stock-out days and revenue share per state code."""
    by_store = _fact_totals(sales, inventory, "store_key")
    return (
        with_attributes(by_store, store, "store_key", "prov_state_cd")
        .groupBy(state_code())
        .agg(
            F.count("store_key").alias("store_count"),
            F.sum("total_sales_amt").alias("total_sales_amt"),
            F.sum("no_stock_instances").alias("no_stock_instances"),
        )
        .withColumn(
            "sales_share",
            safe_divide("total_sales_amt", "sum(total_sales_amt) OVER ()"),
        )
    )


def monthly_profit_trend(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return monthly revenue, stock-outs and profit, with its month-over-month change and YTD."""
    monthly_totals = _fact_totals(
        sales, inventory.filter(filled("cal_dt")), month_start("cal_dt")
    )
    month_index = F.expr("year(month_start) * 12 + month(month_start)")
    prev_month_window = Window.orderBy(month_index).rangeBetween(-1, -1)
    ytd_window = Window.partitionBy(F.year("month_start")).orderBy("month_start")
    profit = F.col("total_profit")
    return monthly_totals.select(
        "month_start",
        "total_sales_amt",
        "total_profit",
        "no_stock_instances",
        as_money(profit - F.sum(profit).over(prev_month_window)).alias("profit_change"),
        F.sum(profit).over(ytd_window).alias("profit_year_to_date"),
    )


def store_scorecard(
    sales: DataFrame, inventory: DataFrame, store: DataFrame
) -> DataFrame:
    """Return revenue, margin, stock-out rate and in-state revenue rank for every ``store`` row."""
    metrics = store.join(
        _fact_totals(sales, inventory, "store_key"), "store_key", "left"
    ).select(
        "store_key",
        "prov_state_cd",
        as_money("coalesce(total_sales_amt, 0)").alias("total_sales_amt"),
        safe_divide("total_profit", "total_sales_amt").alias("margin_rate"),
        "out_of_stock_rate",
    )
    state_window = Window.partitionBy("prov_state_cd").orderBy(
        F.desc("total_sales_amt")
    )
    return metrics.withColumn("state_rank", F.rank().over(state_window))


def product_week_rollup(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Roll up sales, out-of-stock stores, closing stock and weeks of supply per product and week.

    Weeks of supply uses only the sales of stores that counted their closing stock; dividing by
    all stores' sales would make missing counts look like a shortage.
    """
    eow_filter = f"FILTER (WHERE day_of_wk_num = {WEEK_END_DAY})"
    mean_stock = safe_divide(
        f"sum(stock_total) {eow_filter}", f"sum(stock_readings) {eow_filter}"
    )
    by_store = (
        filter_to_calendar_weeks(counted_days(sales, inventory), calendar)
        .groupBy(FACT_KEY)
        .agg(
            sum_or_zero("nanvl(sales_qty, NULL) * counts").alias("units"),
            F.expr("sum(sales_amt * counts) AS revenue"),
            F.bool_or("is_out").alias("was_out"),
            F.nanvl(mean_stock, F.lit(None)).alias("closing"),
        )
    )
    counted_units = "sum(units) FILTER (WHERE closing IS NOT NULL)"
    return by_store.groupBy("yr_wk_num", "prod_key").agg(
        F.sum("units").alias("total_sales_qty"),
        money_sum("revenue").alias("total_sales_amt"),
        F.coalesce(safe_divide("sum(revenue)", "sum(units)"), F.lit(0.0)).alias(
            "avg_sales_price"
        ),
        F.count("*").alias("store_count"),
        F.count_if("was_out").alias("stores_out"),
        F.sum("closing").alias("eow_stock_level"),
        safe_divide("sum(closing)", counted_units).alias("weeks_of_supply"),
    )


def category_state_cube(
    sales: DataFrame, product: DataFrame, store: DataFrame
) -> DataFrame:
    """Build a cube of POS revenue, profit and distinct receipts over year, category and state.

    ``total_level`` is a bitmask of rolled-up dimensions: 4 for year, 2 for category, 1 for state.

    A native cube with a distinct count would shuffle every sales line eight times. Instead, each
    receipt is reduced to its set of cube cells, bounded by the cube's size, and receipts with the
    same set are counted together. Only those sets and the per-cell totals are expanded to the
    eight grouping sets.
    """
    sales_lines = with_attributes(sales, product, "prod_key", "category_name")
    sales_lines = with_attributes(sales_lines, store, "store_key", "prov_state_cd")
    sales_lines = sales_lines.withColumn("sales_year", F.year("trans_dt"))
    cell = F.struct(*CUBE_LEVELS)
    receipt_counts = (
        sales_lines.groupBy("trans_id")
        .agg(F.sort_array(F.collect_set(cell)).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias("receipts"))
    )
    cell_totals = (
        sales_lines.groupBy(*CUBE_LEVELS)
        .agg(
            money_sum("sales_amt").alias("sales_amt"),
            money_sum("sales_cost").alias("sales_cost"),
        )
        .select(F.array(cell).alias("cells"), "sales_amt", "sales_cost")
    )
    rollup_fields = ", ".join(
        f"if(total_level & {bit} = 0, cell.{name}, NULL) AS {name}"
        for name, bit in CUBE_LEVELS.items()
    )
    return (
        receipt_counts.unionByName(cell_totals, allowMissingColumns=True)
        .selectExpr(
            "*", f"explode(sequence(0, {sum(CUBE_LEVELS.values())})) AS total_level"
        )
        .selectExpr(
            "*",
            f"inline(array_distinct(transform(cells, cell -> struct({rollup_fields}))))",
        )
        .groupBy("total_level", *CUBE_LEVELS)
        .agg(
            F.sum("sales_amt").alias("sales_amt"),
            money_sum("sales_amt - sales_cost").alias("profit"),
            F.sum("receipts").alias("receipts"),
        )
    )

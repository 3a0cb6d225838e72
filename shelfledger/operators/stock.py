"""Inventory metrics: stockouts, turnover, dead stock, waste and shrinkage.

Stock counts are aggregated to daily grain before any window function, so a window partition holds
at most one product-store pair's daily history. Days without a count are unknown and never imputed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfledger.functions.measures import stock_shortage_measures, weighted_sum
from shelfledger.functions.values import (
    as_money,
    filled,
    is_positive,
    month_start,
    safe_divide,
    sum_or_zero,
    nan_to_null,
)
from shelfledger.operators.calendar import filter_to_calendar_weeks
from shelfledger.operators.fact import (
    attach_sales,
    collapse_duplicate_counts,
    daily_sales,
)
from shelfledger.operators.joins import with_attributes
from shelfledger.operators.ledger import counted_days, product_days, union_feeds
from shelfledger.operators.ranking import top_per_group
from shelfledger.schemas import DAY_KEY, FACT_KEY, PRODUCT_STORE_KEY, WEEK_END_DAY


def store_product_window() -> WindowSpec:
    """Return a date-ordered window per product and store. Range frames are in calendar days."""
    return Window.partitionBy(PRODUCT_STORE_KEY).orderBy(F.unix_date("cal_dt"))


def stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock days; ``recovered`` means the next day has a count."""
    daily_status = (
        inventory.filter(filled(*DAY_KEY))
        .groupBy(DAY_KEY)
        .agg(F.expr("bool_or(out_of_stock_flg <=> 1) AS is_out"))
    )
    window = store_product_window()

    def is_stockout_at(offset: int) -> Column:
        """Return the stockout flag ``offset`` days away, or null if that day has no count."""
        return F.max("is_out").over(window.rangeBetween(offset, offset))

    episode_start = F.expr("if(out_before <=> true, NULL, cal_dt)")
    return (
        daily_status.withColumns(
            {"out_before": is_stockout_at(-1), "out_after": is_stockout_at(1)}
        )
        .filter("is_out")
        .withColumn("start_dt", F.max(episode_start).over(window))
        .filter("NOT out_after <=> true")
        .selectExpr(
            *PRODUCT_STORE_KEY,
            "start_dt",
            "cal_dt AS end_dt",
            "datediff(cal_dt, start_dt) + 1 AS out_days",
            "out_after IS NOT NULL AS recovered",
        )
    )


def low_stock_hotspots(
    sales: DataFrame, inventory: DataFrame, store: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's top product-store pairs by units sold in excess of stock on hand."""
    low_stock_pairs = (
        attach_sales(
            collapse_duplicate_counts(inventory).filter(filled(*DAY_KEY)),
            daily_sales(sales),
        )
        .withColumns(stock_shortage_measures())
        .groupBy(PRODUCT_STORE_KEY)
        .agg(
            weighted_sum("low_stock_flg").alias("low_stock_instances"),
            weighted_sum("potential_low_stock_impact").alias(
                "potential_low_stock_impact"
            ),
            weighted_sum("no_stock_impact").alias("no_stock_impact"),
        )
        .filter("low_stock_instances > 0")
    )
    ranked = top_per_group(
        with_attributes(low_stock_pairs, store, "store_key", "prov_state_cd"),
        group=["prov_state_cd"],
        order=[F.desc("potential_low_stock_impact"), *PRODUCT_STORE_KEY],
        count=top_n,
    )
    return ranked.select("prov_state_cd", "rank_no", *low_stock_pairs.columns)


def estimate_lost_sales(
    sales: DataFrame, inventory: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Estimate lost sales per stockout day as recent mean in-stock revenue minus booked revenue."""
    window = store_product_window()

    def sum_over_lookback(value_sql: str) -> Column:
        """Subtract two running sums, since a sliding frame would be re-aggregated for every row."""
        sum_to_prev_day, sum_before_lookback = (
            F.sum(F.expr(value_sql)).over(
                window.rangeBetween(Window.unboundedPreceding, -days)
            )
            for days in (1, lookback_days + 1)
        )
        return F.zeroifnull(sum_to_prev_day) - F.zeroifnull(sum_before_lookback)

    return (
        counted_days(sales, inventory)
        .withColumns(
            {
                "baseline_days": sum_over_lookback("int(NOT is_out)").cast("int"),
                "baseline_amt": sum_over_lookback("if(is_out, 0, sales_amt)"),
            }
        )
        .filter("is_out")
        .select(
            *DAY_KEY,
            as_money("sales_amt").alias("booked_amt"),
            "baseline_days",
            as_money("round(try_divide(baseline_amt, baseline_days), 2)").alias(
                "expected_amt"
            ),
        )
        .withColumn(
            "lost_amt",
            as_money("if(expected_amt < booked_amt, 0, expected_amt - booked_amt)"),
        )
    )


def detect_phantom_stock(
    sales: DataFrame, inventory: DataFrame, max_probability: float = 0.0005
) -> DataFrame:
    """Detect unflagged stockouts: improbably long runs of in-stock days with no sales.

    ``chance`` is the probability of that many consecutive zero-sales days, given the product-store
    pair's zero-sales rate. Days with no count or no stock neither extend nor end a run.
    """
    has_sales = F.expr("gross_units > 0")
    window = store_product_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        counted_days(sales, inventory)
        .filter("stock > 0 AND NOT is_out")
        .withColumns(
            {
                "run_no": F.count_if(has_sales).over(window),
                "quiet_share": F.avg((~has_sales).cast("int")).over(unbounded_window),
            }
        )
        .filter(~has_sales)
        .groupBy(*PRODUCT_STORE_KEY, "run_no")
        .agg(
            F.min("cal_dt").alias("start_dt"),
            F.max("cal_dt").alias("end_dt"),
            F.count("*").alias("quiet_days"),
            F.min("stock").alias("least_stock"),
            F.expr("pow(max(quiet_share), count(*)) AS chance"),
        )
        .filter(F.col("chance") < max_probability)
        .drop("run_no")
    )


def week_closing_stock(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Estimate end-of-week stock as the week's last count minus the units sold after it."""
    last_count_dt = F.max(F.expr("if(stock IS NULL, NULL, cal_dt)")).over(
        Window.partitionBy(FACT_KEY)
    )
    return (
        filter_to_calendar_weeks(product_days(sales, inventory), calendar)
        .withColumn("counted_dt", last_count_dt)
        .filter("cal_dt >= counted_dt")
        .groupBy(*FACT_KEY, "counted_dt")
        .agg(
            F.min("stock").alias("counted_stock"),
            F.expr("sum(if(cal_dt > counted_dt, units, 0)) AS later_sales_qty"),
            F.min_by("day_of_wk_num", "cal_dt").alias("counted_weekday"),
        )
        .selectExpr(
            "* EXCEPT (counted_weekday)",
            "greatest(counted_stock - later_sales_qty, 0) AS closing_stock",
            f"counted_weekday IS DISTINCT FROM {WEEK_END_DAY} AS is_estimate",
        )
    )


def inventory_turnover(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Divide units sold by average stock per product and quarter, for stores with a stock count."""
    # Only quarterly totals are needed, so pre-aggregate sales to that grain before the shuffle.
    quarterly_sales = sales.withColumn("trans_dt", F.trunc("trans_dt", "quarter"))
    return (
        product_days(quarterly_sales, inventory)
        .groupBy(
            *PRODUCT_STORE_KEY, F.trunc("cal_dt", "quarter").alias("quarter_start")
        )
        .agg(
            F.expr("avg(if(stock < 0, 0, stock)) AS stock"),
            F.sum("units").alias("units"),
        )
        .filter(filled("stock"))
        .groupBy("prod_key", "quarter_start")
        .agg(
            F.count("*").alias("store_count"),
            F.sum("stock").alias("avg_stock"),
            F.sum("units").alias("units_sold"),
        )
        .withColumn("turns", safe_divide("units_sold", "avg_stock"))
    )


def dead_stock(
    sales: DataFrame, inventory: DataFrame, min_idle_days: int = 56
) -> DataFrame:
    """Find in-stock products with no sales for ``min_idle_days`` as of their latest count."""
    combined_feeds = union_feeds(
        sales.filter(is_positive("sales_qty")),
        inventory.filter(nan_to_null("inventory_on_hand_qty").isNotNull()),
    )
    pair_summaries = (
        combined_feeds.filter(filled(*DAY_KEY))
        .groupBy(PRODUCT_STORE_KEY)
        .agg(
            F.expr(
                """max(struct(cal_dt, -inventory_on_hand_qty, inventory_on_hand_qty AS stock))
                   FILTER (WHERE is_count) AS last_count"""
            ),
            F.expr("min(cal_dt) FILTER (WHERE is_count) AS first_counted_dt"),
            # Collect distinct dates, so the set is bounded by the date range, not the row count.
            F.expr("collect_set(cal_dt) FILTER (WHERE NOT is_count) AS sale_days"),
        )
    )
    return (
        pair_summaries.filter("last_count.stock > 0")
        .selectExpr(
            *PRODUCT_STORE_KEY,
            "last_count.cal_dt AS counted_dt",
            "last_count.stock",
            "array_max(filter(sale_days, day -> day <= last_count.cal_dt)) AS last_sale_dt",
            "first_counted_dt",
        )
        .selectExpr(
            "*",
            "datediff(counted_dt, nvl(last_sale_dt, first_counted_dt)) AS idle_days",
        )
        .filter(F.col("idle_days") >= min_idle_days)
        .drop("first_counted_dt")
    )


def waste_cost(sales: DataFrame, inventory: DataFrame, product: DataFrame) -> DataFrame:
    """Aggregate waste by store, month and category, valued at each product's average unit cost."""
    unit_costs = (
        sales.filter(is_positive("sales_qty") & F.expr("sales_cost > 0"))
        .groupBy("prod_key")
        .agg(safe_divide("sum(sales_cost)", "sum(sales_qty)").alias("unit_cost"))
    )
    waste = (
        inventory.filter(filled("cal_dt") & is_positive("waste_qty"))
        .groupBy(*PRODUCT_STORE_KEY, month_start("cal_dt"))
        .agg(F.sum("waste_qty").alias("units"))
        .join(unit_costs, "prod_key", "left")
    )
    return (
        with_attributes(waste, product, "prod_key", "category_name")
        .groupBy("store_key", "month_start", "category_name")
        .agg(
            F.sum("units").alias("waste_qty"),
            sum_or_zero("units * unit_cost").alias("waste_cost"),
            F.expr("sum(if(unit_cost IS NULL, units, 0)) AS unvalued_qty"),
        )
    )


def stock_shrinkage(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Infer monthly shrinkage and deliveries from stock changes unexplained by sales and waste."""
    prev_day_stock = F.max("stock").over(store_product_window().rangeBetween(-1, -1))
    return (
        product_days(sales, inventory)
        .filter(filled("stock"))
        .withColumn("opening_stock", prev_day_stock)
        .filter(filled("opening_stock"))
        .selectExpr("*", "stock - opening_stock + units + waste AS balance")
        .groupBy(*PRODUCT_STORE_KEY, month_start("cal_dt"))
        .agg(
            F.count("*").alias("balanced_days"),
            F.expr("sum(if(balance < 0, -balance, 0)) AS shrink_qty"),
            F.expr("sum(if(balance > 0, balance, 0)) AS received_qty"),
        )
    )

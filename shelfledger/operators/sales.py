"""Sales rankings, trends and comparisons.

Sales lines are always aggregated before any window function, and every window partition is bounded
by time: it holds one row per day or week for a single store or product-store pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.values import (
    as_money,
    filled,
    money_sum,
    month_start,
    safe_divide,
)
from shelfledger.operators.calendar import filter_to_calendar_weeks, week_numbers
from shelfledger.operators.joins import as_of_join, with_attributes
from shelfledger.operators.ledger import counted_days
from shelfledger.operators.ranking import running_totals, top_per_group
from shelfledger.schemas import DAYS_PER_WEEK, PRODUCT_STORE_KEY, SALES_DAY_KEY

STORE_MONTH = ["store_key", "month_start"]
WEEKS_PER_YEAR = 52


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by store, month and product, excluding rows with a null key."""
    return (
        sales.filter(filled(*SALES_DAY_KEY))
        .groupBy("store_key", month_start("trans_dt"), "prod_key")
        .agg(money_sum("sales_amt").alias("sales_amt"))
    )


def top_products_per_store(
    sales: DataFrame, product: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue per store and month, with their revenue share."""
    monthly = monthly_sales(sales)
    totals = monthly.groupBy(STORE_MONTH).agg(F.sum("sales_amt").alias("month_amt"))
    ranked = top_per_group(
        monthly, STORE_MONTH, [F.desc("sales_amt"), "prod_key"], top_n
    )
    return with_attributes(
        ranked.join(totals, STORE_MONTH), product, "prod_key", "prod_name"
    ).select(
        *STORE_MONTH,
        "rank_no",
        "prod_key",
        "prod_name",
        "sales_amt",
        safe_divide("sales_amt", "month_amt").alias("sales_share"),
    )


def weekly_sales_trend(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute weekly, prior-week, year-ago and rolling four-week revenue per product and store.

    A week without sales counts as 0. A week before the calendar begins is null.
    """
    week_window = Window.partitionBy(PRODUCT_STORE_KEY).orderBy("week_no")

    def lag_sales(weeks: int):
        lagged_amt = F.sum("sales_amt").over(week_window.rangeBetween(-weeks, -weeks))
        return as_money(
            F.when(F.col("week_no") > weeks, F.coalesce(lagged_amt, F.lit(0)))
        )

    return (
        filter_to_calendar_weeks(
            sales.filter(filled(*PRODUCT_STORE_KEY)), calendar, "trans_dt"
        )
        .groupBy("yr_wk_num", *PRODUCT_STORE_KEY)
        .agg(money_sum("sales_amt").alias("sales_amt"))
        .join(week_numbers(calendar), "yr_wk_num")
        .withColumns(
            {
                "prev_week_amt": lag_sales(1),
                "year_ago_amt": lag_sales(WEEKS_PER_YEAR),
                "four_week_amt": F.sum("sales_amt").over(
                    week_window.rangeBetween(-3, 0)
                ),
            }
        )
        .drop("week_no")
    )


def like_for_like_growth(sales: DataFrame) -> DataFrame:
    """Compare monthly store revenue year over year for continuing, new and dropped products.

    Each monthly total is emitted twice: in its own month and, as the prior value, a year later.
    This aligns both years without a second scan or an outer join.
    """
    yoy_sales = (
        monthly_sales(sales)
        .selectExpr(
            *PRODUCT_STORE_KEY,
            """stack(2, month_start, sales_amt, NULL, add_months(month_start, 12), NULL, sales_amt)
               AS (month_start, this_year, last_year)""",
        )
        .groupBy(*STORE_MONTH, "prod_key")
        .agg(
            F.max("this_year").alias("this_year"), F.max("last_year").alias("last_year")
        )
    )
    growth_rate = safe_divide(
        "continuing_amt - continuing_prior_amt", "continuing_prior_amt"
    )
    return (
        yoy_sales.groupBy(STORE_MONTH)
        .agg(
            money_sum("if(last_year IS NULL, NULL, this_year)").alias("continuing_amt"),
            money_sum("if(this_year IS NULL, NULL, last_year)").alias(
                "continuing_prior_amt"
            ),
            money_sum("if(last_year IS NULL, this_year, NULL)").alias("new_amt"),
            money_sum("if(this_year IS NULL, last_year, NULL)").alias("dropped_amt"),
            F.expr("count(this_year) > 0 AND count(last_year) > 0 AS comparable"),
        )
        .filter("comparable")
        .drop("comparable")
        .withColumn(
            "growth_rate", F.when(F.expr("continuing_prior_amt > 0"), growth_rate)
        )
    )


def product_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes based on the cumulative revenue share of higher-ranked products."""
    revenue = (
        sales.filter(filled("prod_key"))
        .groupBy("prod_key")
        .agg(money_sum("sales_amt").alias("sales_amt"))
        .filter("sales_amt > 0")
    )
    ranked = running_totals(
        revenue,
        group=[],
        order=[F.desc("sales_amt"), "prod_key"],
        values={"products": F.lit(1), "amount": F.col("sales_amt")},
    )
    scaled_preceding_amt = F.expr("(running_amount - sales_amt) * 100")
    total = F.col("total_amount")
    return ranked.select(
        "prod_key",
        "sales_amt",
        F.col("running_products").alias("rank_no"),
        safe_divide("running_amount", total).alias("cumulative_share"),
        F.when(scaled_preceding_amt < total * a_percent, "A")
        .when(scaled_preceding_amt < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def promotion_lift(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each product's ratio of promoted to regular mean daily units, over in-stock days."""
    return (
        counted_days(sales, inventory)
        .filter("NOT is_out")
        .groupBy("prod_key")
        .agg(
            F.expr("count_if(promoted) AS promo_days"),
            F.expr("count_if(NOT promoted) AS regular_days"),
            F.expr("avg(units) FILTER (WHERE promoted) AS promo_units_per_day"),
            F.expr("avg(units) FILTER (WHERE NOT promoted) AS regular_units_per_day"),
        )
        .filter("promo_days > 0 AND regular_days > 0")
        .withColumn(
            "lift",
            safe_divide("promo_units_per_day", "greatest(regular_units_per_day, 0)"),
        )
    )


def store_sales_anomalies(
    sales: DataFrame, history_weeks: int = 8, min_history_days: int = 4, factor: int = 3
) -> DataFrame:
    """Find store days with revenue ``factor`` times above or below that weekday's recent median."""
    epoch_day = F.unix_date("trans_dt")
    weekday_window = (
        Window.partitionBy("store_key", F.pmod(epoch_day, F.lit(DAYS_PER_WEEK)))
        .orderBy(epoch_day)
        .rangeBetween(-history_weeks * DAYS_PER_WEEK, -1)
    )
    # Sum the two middle values to stay exact, since their mean can fall on half a cent.
    twice_median = (
        "get(history, (size(history) - 1) >> 1) + get(history, size(history) >> 1)"
    )
    return (
        sales.filter(filled("trans_dt", "store_key"))
        .groupBy("store_key", "trans_dt")
        .agg(money_sum("sales_amt").alias("sales_amt"))
        .withColumn(
            "history", F.sort_array(F.collect_list("sales_amt").over(weekday_window))
        )
        .selectExpr(
            "*", "size(history) AS history_days", f"{twice_median} AS twice_usual"
        )
        .filter(f"history_days >= {min_history_days} AND twice_usual > 0")
        .selectExpr(
            "store_key",
            "trans_dt",
            "sales_amt",
            "double(twice_usual) / 2 AS usual_amt",
            "history_days",
            f"""CASE WHEN sales_amt * 2 > twice_usual * {factor} THEN 'high'
                WHEN sales_amt * 2 * {factor} < twice_usual THEN 'low' END AS direction""",
        )
        .filter(filled("direction"))
    )


def sales_by_category_as_sold(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate monthly revenue and list value using the category and price as of the sale date.

    A null or NaN quantity adds no list value. A quantity that causes an overflow raises an error.
    """
    grouped_sales = (
        sales.filter(filled("trans_dt"))
        .groupBy("prod_key", "trans_dt", "sales_qty")
        .agg(F.count("*").alias("lines"), F.sum("sales_amt").alias("sales_amt"))
    )
    product_versions = snapshots.select(
        "prod_key", "snapshot_dt", "category_name", "list_price"
    )
    # Use decimals so half cents round consistently. Price the integer and fractional parts
    # separately, because Spark would round a result that exceeds 38 digits of precision.
    units_sql = """coalesce(try_cast(nanvl(sales_qty, 0) AS decimal(37, 18)),
        if(sales_qty IS NULL OR list_price IS NULL, 0, raise_error('Too large: ' || sales_qty)))"""
    line_value_sql = """cast(units - units % 1 AS decimal(19, 0)) * list_price
        + round(units % 1 * list_price, 2)"""
    return (
        as_of_join(
            grouped_sales, product_versions, "prod_key", "trans_dt", "snapshot_dt"
        )
        .selectExpr("*", f"{units_sql} AS units")
        .groupBy(month_start("trans_dt"), "category_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("sum(if(snapshot_dt IS NULL, lines, 0)) AS unmatched_lines"),
            money_sum("sales_amt").alias("sales_amt"),
            money_sum(f"({line_value_sql}) * lines").alias("list_value"),
        )
    )

"""Build the weekly fact table from sales lines and inventory counts.

Inventory counts drive the fact: a count with no matching sales gets zero sales, and sales with no
matching count are dropped. Rows are not deduplicated, so a duplicate count double-counts that
day's sales. ``operators.audits`` measures both effects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions import measures
from shelfledger.functions.values import as_money
from shelfledger.operators.calendar import attach_calendar
from shelfledger.schemas import (
    DAY_KEY,
    DAYS_PER_WEEK,
    FACT_KEY,
    SALES_DAY_KEY,
    SALES_MEASURES,
    WEEK_END_DAY,
)

COUNTED_VALUES = ["inventory_on_hand_qty", "inventory_on_order_qty", "out_of_stock_flg"]
STOCK_COLUMNS = [*COUNTED_VALUES, "waste_qty"]


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sum quantity, revenue and cost per day, product and store. Accepts partial aggregates."""
    return sales.groupBy(SALES_DAY_KEY).agg(
        F.sum("sales_qty").alias("sales_qty"),
        as_money("sum(sales_amt)").alias("sales_amt"),
        as_money("sum(sales_cost)").alias("sales_cost"),
    )


def collapse_duplicate_counts(inventory: DataFrame) -> DataFrame:
    """Deduplicate inventory on the columns the fact uses, with the row count as ``copies``."""
    return inventory.groupBy(*DAY_KEY, *COUNTED_VALUES).agg(
        F.count("*").alias("copies")
    )


def attach_sales(counts: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Join daily sales to each inventory count, filling missing, null or NaN totals with 0."""
    return fill_missing_sales(join_sales(counts, daily_totals))


def fill_missing_sales(df: DataFrame) -> DataFrame:
    """Fill null or NaN sales measures with 0."""
    return df.fillna(0, SALES_MEASURES)


def join_sales(counts: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Left join daily sales totals to inventory counts, leaving unmatched totals null.

    The join keys are product, store and Sunday-to-Saturday week; the day is matched by a non-equi
    condition. This co-locates a week's days so they are pre-aggregated before any weekly shuffle.
    Both sides also read directly from a shuffle, so adaptive execution can split a skewed key.
    """
    totals = daily_totals.selectExpr(
        "trans_dt",
        "prod_key AS sold_product",
        "store_key AS selling_store",
        *SALES_MEASURES,
    )
    # Use ``datediff`` instead of an equality so the day does not become a shuffle key.
    join_condition = F.expr("""prod_key = sold_product AND store_key = selling_store
           AND next_day(cal_dt, 'Sunday') = next_day(trans_dt, 'Sunday')
           AND datediff(cal_dt, trans_dt) = 0""")
    return counts.join(totals, join_condition, "left").drop(
        "trans_dt", "sold_product", "selling_store"
    )


def daily_position(
    daily_totals: DataFrame,
    counts: DataFrame,
    calendar: DataFrame,
    week_end_day: int = WEEK_END_DAY,
) -> DataFrame:
    """Enrich each inventory count with daily sales, its calendar week and daily stock measures."""
    position = attach_calendar(attach_sales(counts, daily_totals), calendar)
    return position.withColumns(measures.daily_measures(week_end_day))


def distinct_positions(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    week_end_day: int = WEEK_END_DAY,
) -> DataFrame:
    """Return daily positions, collapsing duplicate inventory counts before any join."""
    return daily_position(
        daily_sales(sales), collapse_duplicate_counts(inventory), calendar, week_end_day
    )


def weekly_measures(
    positions: DataFrame, days_per_week: int = DAYS_PER_WEEK
) -> DataFrame:
    """Aggregate positions and their ``copies`` into the thirteen weekly measures.

    The average price is null when no units were sold.
    """
    aggregates = measures.weekly_aggregates(days_per_week)
    return positions.groupBy(FACT_KEY).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )


def fill_missing_price(fact: DataFrame) -> DataFrame:
    """Fill an undefined average price with 0. Undefined weeks of supply stay null."""
    return fact.fillna(0, ["avg_sales_price"])


def weekly_fact(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    week_end_day: int = WEEK_END_DAY,
    *,
    sales_are_daily: bool = False,
) -> DataFrame:
    """Build the weekly fact: one row per week, product and store with an inventory count.

    Dates missing from the calendar are grouped under a null week. The fact stays sparse because
    uncounted stock is unknown, not zero.

    Counts are not deduplicated before the join: nearly all are distinct, so that would only add a
    shuffle. A skewed key is split by the join and pre-aggregated before the weekly shuffle.

    Set ``sales_are_daily`` to skip the daily aggregation when ``sales`` already has one row per
    day, product and store.
    """
    daily_totals = sales if sales_are_daily else daily_sales(sales)
    counts = inventory.select(*DAY_KEY, *COUNTED_VALUES, F.lit(1).alias("copies"))
    positions = daily_position(daily_totals, counts, calendar, week_end_day)
    return fill_missing_price(weekly_measures(positions))

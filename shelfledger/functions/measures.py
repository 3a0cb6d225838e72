"""Definitions of the daily stock measures and the weekly fact table's thirteen measures.

Several measure names are misleading, but dashboards depend on the current definitions:

* A day is low on stock when the closing count is strictly below the units sold that day.
* A day that is both low and out of stock counts twice in the low-stock impact.
* ``no_stock_impact`` is revenue booked on out-of-stock days, not revenue lost.
* ``percentage_store_out_of_stock`` is a fraction of seven days, even if some have no stock count.
* End-of-week stock is the count on the last day of the week. It is never forward-filled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfledger.functions.values import as_money, safe_divide
from shelfledger.schemas import DAYS_PER_WEEK, WEEK_END_DAY

_IS_LOW_STOCK = "inventory_on_hand_qty < sales_qty"


def week_end_stock(week_end_day: int = WEEK_END_DAY) -> dict[str, Column]:
    """Return stock on hand and on order for counts taken on the week's last day, otherwise null."""
    is_end_of_week = F.col("day_of_wk_num") == week_end_day
    return {
        "eow_stock_level": F.when(is_end_of_week, F.col("inventory_on_hand_qty")),
        "eow_stock_on_order": F.when(is_end_of_week, F.col("inventory_on_order_qty")),
    }


def stock_shortage_measures() -> dict[str, Column]:
    """Measure each stock count's shortfall against the day's sales. Null stock gives null flags."""
    return {
        "low_stock_flg": F.expr(f"int({_IS_LOW_STOCK})"),
        "low_stock_impact": F.expr(f"int({_IS_LOW_STOCK}) + out_of_stock_flg"),
        "potential_low_stock_impact": F.expr(
            f"if({_IS_LOW_STOCK}, sales_qty - inventory_on_hand_qty, 0)"
        ),
        "no_stock_impact": F.expr("if(out_of_stock_flg = 1, sales_amt, 0)"),
    }


def daily_measures(week_end_day: int = WEEK_END_DAY) -> dict[str, Column]:
    """Return the six measures of a daily stock position, in published column order."""
    return week_end_stock(week_end_day) | stock_shortage_measures()


def weighted_sum(name: str) -> Column:
    """Sum a column weighted by ``copies``, the number of identical stock counts per position."""
    # Most counts occur once, and multiplying wide decimals is slow.
    return F.expr(f"sum(if(copies = 1, {name}, {name} * copies))")


def weighted_mean(name: str) -> Column:
    """Average a column's non-null values, weighted by ``copies``."""
    return F.expr(
        f"sum({name} * copies) / sum(copies) FILTER (WHERE {name} IS NOT NULL)"
    )


def weekly_aggregates(days_per_week: int = DAYS_PER_WEEK) -> dict[str, Column]:
    """Return the fact table aggregates over distinct daily positions, in published column order."""
    units = weighted_sum("sales_qty")
    revenue = weighted_sum("sales_amt")
    closing_stock = weighted_mean("eow_stock_level")
    out_of_stock_days = weighted_sum("out_of_stock_flg")
    return {
        "total_sales_qty": units,
        "total_sales_amt": as_money(revenue),
        "avg_sales_price": safe_divide(revenue, units),
        "eow_stock_level": closing_stock,
        "eow_stock_on_order": weighted_mean("eow_stock_on_order"),
        "total_sales_cost": as_money(weighted_sum("sales_cost")),
        "percentage_store_out_of_stock": out_of_stock_days / days_per_week,
        "total_low_stock_impact": weighted_sum("low_stock_impact"),
        "potential_low_stock_impact": weighted_sum("potential_low_stock_impact"),
        "no_stock_impact": as_money(weighted_sum("no_stock_impact")),
        "low_stock_instances": weighted_sum("low_stock_flg"),
        "no_stock_instances": out_of_stock_days,
        "weeks_on_hand_stock_can_supply": F.try_divide(closing_stock, units),
    }


def state_code(country_prefix: str = "US-") -> Column:
    """Format the store's state code for maps, such as ``US-NY``; null if the state is unknown."""
    return F.concat(F.lit(country_prefix), "prov_state_cd").alias("state_code")

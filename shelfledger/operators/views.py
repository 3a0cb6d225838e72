"""Dashboard views over the published fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.measures import state_code
from shelfledger.operators.joins import with_attributes
from shelfledger.schemas import FACT_KEY

VIEW_DECIMALS = 5


def fact_with_geography(
    fact: DataFrame, store: DataFrame, country_prefix: str = "US-"
) -> DataFrame:
    """Return each fact row's revenue and stockout days with its store's state code."""
    return with_attributes(fact, store, "store_key", "prov_state_cd").select(
        *FACT_KEY, "total_sales_amt", "no_stock_instances", state_code(country_prefix)
    )


def fact_with_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each fact row's profit, revenue, stockout days and month, sorted by key.

    ``month`` is the mean month number of the week's days. A week that straddles New Year gets a
    value near 6, so do not group by it; ``rollups.monthly_profit_trend`` uses calendar months.
    The calendar is aggregated to weeks first to avoid join fan-out and re-aggregating the fact.
    """
    month_by_week = collapse_days(calendar, ["yr_wk_num"], ["mnth_num"])
    measures = {
        "total_profit": "total_sales_amt - total_sales_cost",
        "total_sales_amt": "total_sales_amt",
        "no_stock_instances": "no_stock_instances",
    }
    view = fact.join(month_by_week, "yr_wk_num", "left").selectExpr(
        *FACT_KEY,
        *[
            f"double(round({expr}, {VIEW_DECIMALS})) AS {name}"
            for name, expr in measures.items()
        ],
        "mnth_num AS month",
    )
    return sort_by_fact_key(view)


def expand_to_days(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Repeat each fact row for every day of its week, so that a date filter can select weeks.

    Measures are repeated, not prorated. A week missing from the calendar keeps its single row.
    """
    return fact.join(calendar, "yr_wk_num", "left")


def collapse_days(
    daily_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Average ``measures`` per key, reversing the fan-out of ``expand_to_days``."""
    return daily_df.groupBy(*keys).agg(*[F.avg(name).alias(name) for name in measures])


def sort_by_fact_key(df: DataFrame) -> DataFrame:
    """Sort by week, product and store, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(name) for name in FACT_KEY])

"""Queries for the weekly fact table and its daily inputs."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import fact
from shelfledger.operators.calendar import filter_by_weekday
from shelfledger.queries.common_sql import (
    DAILY_SALES_CTE,
    WEEKLY_FACT_CTES,
    STOCK_POSITIONS_CTES,
)
from shelfledger.schemas import DAY_KEY, SALES_MEASURES
from shelfledger.sources.parquet_tables import write_table
from shelfledger.sources.tables import RetailTables
from shelfledger.sources.workspace import resolve_output_path

POSITION_COLUMNS = [
    *DAY_KEY,
    *SALES_MEASURES,
    *fact.STOCK_COLUMNS,
    "day_of_wk_num",
    "yr_wk_num",
    "eow_stock_level",
    "eow_stock_on_order",
    "low_stock_flg",
    "low_stock_impact",
    "potential_low_stock_impact",
    "no_stock_impact",
]


def weekly_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the weekly sales and inventory fact table per product and store."""
    tables = RetailTables(spark, data_dir)
    fact_df = fact.weekly_fact(tables.sales, tables.inventory, tables.calendar)
    return write_table(fact_df, resolve_output_path(spark, output, "fact"))


WEEKLY_FACT_SQL = f"WITH {WEEKLY_FACT_CTES} SELECT * FROM fact"


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipt lines to quantity, revenue and cost per day, product and store."""
    return fact.daily_sales(RetailTables(spark, data_dir).sales)


DAILY_SALES_SQL = f"WITH {DAILY_SALES_CTE} SELECT * FROM day_totals"


def daily_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stock count to that day's sales, for drilling down from the weekly fact."""
    tables = RetailTables(spark, data_dir)
    daily_sales_df = fact.daily_sales(tables.sales)
    return fact.daily_position(
        daily_sales_df, tables.inventory, tables.calendar
    ).select(POSITION_COLUMNS)


DAILY_STOCK_POSITION_SQL = f"WITH {STOCK_POSITIONS_CTES} SELECT * FROM positions"


def saturday_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Saturday stock positions, which provide the fact table's end-of-week stock."""
    tables = RetailTables(spark, data_dir)
    saturdays = filter_by_weekday(tables.calendar).selectExpr(
        "cal_dt", "cal_dt AS trans_dt"
    )
    daily_sales_df = fact.daily_sales(
        tables.sales.join(saturdays, "trans_dt", "left_semi")
    )
    saturday_inventory = tables.inventory.join(saturdays, "cal_dt", "left_semi")
    return fact.daily_position(
        daily_sales_df, saturday_inventory, tables.calendar
    ).select(POSITION_COLUMNS)


SATURDAY_POSITIONS_SQL = (
    f"WITH {STOCK_POSITIONS_CTES} SELECT * FROM positions WHERE day_of_wk_num = 6"
)

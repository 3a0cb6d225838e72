"""Post-refresh status reports, computed by reading the warehouse's registered tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.values import as_money, money_sum
from shelfledger.operators.profiling import union_reports
from shelfledger.plans.refresh import PUBLISHED_TABLES, RefreshOutcome
from shelfledger.schemas import DIMENSIONS, FEEDS
from shelfledger.sources.catalog import Warehouse


def table_status(warehouse: Warehouse) -> DataFrame:
    """Return row and column counts per published table, plus revenue for the fact table."""
    reports = {}
    for name in PUBLISHED_TABLES:
        df = warehouse.table(name)
        revenue = money_sum("total_sales_amt") if name == "fact" else as_money("NULL")
        reports[name] = df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            revenue.alias("total_sales_amt"),
        )
    return union_reports("table_name", reports)


def feed_status(warehouse: Warehouse, outcome: RefreshOutcome) -> DataFrame:
    """Report whether the refresh found each feed's file, and its target table's row count."""
    reports = {
        feed: warehouse.table(feed if feed in DIMENSIONS else "fact").agg(
            F.lit(feed not in outcome.missing).alias("present"),
            F.count("*").alias("published_rows"),
        )
        for feed in FEEDS
    }
    return union_reports("table_name", reports)


def week_status(warehouse: Warehouse) -> DataFrame:
    """Return the fact row count, revenue and stock-out days per week, to detect partial weeks."""
    return (
        warehouse.table("fact")
        .groupBy("yr_wk_num")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("total_sales_amt").alias("total_sales_amt"),
            F.sum("no_stock_instances").alias("no_stock_instances"),
        )
    )

"""Approximate aggregations with known error bounds, and a consistent sample for local use."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import sketches
from shelfledger.operators.fact import weekly_fact
from shelfledger.operators.profiling import union_reports
from shelfledger.plans.loads import write_sample_extract
from shelfledger.schemas import SALES_MEASURES, STOCK_QUANTITIES
from shelfledger.sources.parquet_tables import write_table
from shelfledger.sources.tables import RetailTables
from shelfledger.sources.workspace import resolve_output_path


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches per store and week; merge them to estimate distinct receipts and products."""
    tables = RetailTables(spark, data_dir)
    summaries = sketches.store_week_summaries(tables.sales, tables.calendar)
    stored_df = write_table(
        summaries, resolve_output_path(spark, output, "store_week_summaries")
    )
    return sketches.roll_up_summaries(stored_df)


def approx_supply_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weeks-of-supply quantiles per category to identify understock and overstock."""
    tables = RetailTables(spark, data_dir)
    fact_df = weekly_fact(tables.sales, tables.inventory, tables.calendar)
    return sketches.supply_quantiles(fact_df, tables.product)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sales and inventory measures: range, distinct count, median and upper tail."""
    tables = RetailTables(spark, data_dir)
    profiles = {
        "sales_txn": sketches.column_profile(tables.sales, SALES_MEASURES),
        "inventory": sketches.column_profile(tables.inventory, STOCK_QUANTITIES),
    }
    return union_reports("table_name", profiles)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's most frequent products with approximate receipt line counts."""
    return sketches.best_sellers(RetailTables(spark, data_dir).sales)


def consistent_pair_sample(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 1
) -> DataFrame:
    """Write a 10% sample of sales and inventory with matching keys; return the sampled pairs."""
    tables = RetailTables(spark, data_dir)
    return write_sample_extract(
        tables.sales,
        tables.inventory,
        resolve_output_path(spark, output, "extract"),
        seed,
    )

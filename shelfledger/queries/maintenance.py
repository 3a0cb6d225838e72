"""Table maintenance queries: incremental merges, backfills, upserts and compaction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.dates import loaded_between
from shelfledger.operators import products
from shelfledger.plans.product_dimension import ProductDimensionTable
from shelfledger.plans.recounts import StockCountTable
from shelfledger.plans.sales_history import TARGET_FILE_BYTES, SalesHistory
from shelfledger.plans.stored_fact import WeeklyFactTable
from shelfledger.queries.common_sql import WEEKLY_FACT_CTES
from shelfledger.schemas import DAY_KEY, FACT_KEY
from shelfledger.sources.parquet_tables import write_table
from shelfledger.sources.tables import RetailTables
from shelfledger.sources.workspace import resolve_output_path

MAIN_FACT_COLUMNS = [
    *FACT_KEY,
    "total_sales_qty",
    "total_sales_amt",
    "eow_stock_level",
    "low_stock_instances",
    "no_stock_instances",
]


def weekly_fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    increment_starts: Sequence[date] = (
        date(2024, 11, 1),
        date(2024, 12, 1),
        date(2025, 1, 1),
    ),
) -> DataFrame:
    """Build the fact table as of a load date, then merge later loads incrementally."""
    tables = RetailTables(spark, data_dir)
    sales, inventory = tables.sales, tables.inventory
    fact_table = WeeklyFactTable(
        resolve_output_path(spark, output, "fact"), tables.calendar
    )
    is_initial_load = loaded_between(None, increment_starts[0])
    fact_table.build(sales.filter(is_initial_load), inventory.filter(is_initial_load))
    for start, end in zip(increment_starts, [*increment_starts[1:], None], strict=True):
        fact_table.merge_loads(sales, inventory, start, end)
    return fact_table.read().select(MAIN_FACT_COLUMNS)


WEEKLY_FACT_INCREMENTAL_MERGE_SQL = (
    f"WITH {WEEKLY_FACT_CTES} SELECT {', '.join(MAIN_FACT_COLUMNS)} FROM fact"
)


def fact_week_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loaded_before: date = date(2024, 7, 1),
    first_week: int = 202425,
    last_week: int = 202427,
) -> DataFrame:
    """Build the fact table as of a load date, then backfill a range of weeks from all loads."""
    tables = RetailTables(spark, data_dir)
    fact_table = WeeklyFactTable(
        resolve_output_path(spark, output, "fact"), tables.calendar
    )
    is_initial_load = loaded_between(None, loaded_before)
    fact_table.build(
        tables.sales.filter(is_initial_load), tables.inventory.filter(is_initial_load)
    )
    fact_table.backfill(tables.sales, tables.inventory, first_week, last_week)
    return fact_table.read().select(MAIN_FACT_COLUMNS)


FACT_WEEK_BACKFILL_SQL = f"""
WITH early_sales AS (FROM sales_txn WHERE load_dt < DATE '2024-07-01'),
early_counts AS (FROM inventory WHERE load_dt < DATE '2024-07-01'),
early AS (WITH sales_txn AS (FROM early_sales), inventory AS (FROM early_counts), {WEEKLY_FACT_CTES} FROM fact),
rebuilt AS (WITH {WEEKLY_FACT_CTES} FROM fact)
SELECT {", ".join(MAIN_FACT_COLUMNS)} FROM (
  FROM rebuilt WHERE yr_wk_num BETWEEN 202425 AND 202427
  UNION ALL
  FROM early WHERE yr_wk_num IS NULL OR yr_wk_num NOT BETWEEN 202425 AND 202427
)
"""


def inventory_recount_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff_dates: Sequence[date] = (date(2024, 1, 1), date(2024, 7, 1)),
) -> DataFrame:
    """Upsert stock counts in batches by load date, so that recounts replace earlier counts."""
    inventory = RetailTables(spark, data_dir).inventory
    stock_table = StockCountTable(
        spark, resolve_output_path(spark, output, "latest_counts")
    )
    for start, end in zip([None, *cutoff_dates], [*cutoff_dates, None], strict=True):
        stock_table.upsert(
            inventory.filter(loaded_between(start, end)), f"{start or ''}..{end or ''}"
        )
    return stock_table.read().select(
        *DAY_KEY,
        "inventory_on_hand_qty",
        "inventory_on_order_qty",
        "out_of_stock_flg",
        "load_dt",
        "versions",
    )


INVENTORY_RECOUNT_UPSERT_SQL = """
WITH counts AS (
  SELECT cal_dt, prod_key, store_key,
         if(isnan(inventory_on_hand_qty), NULL, inventory_on_hand_qty) AS inventory_on_hand_qty,
         if(isnan(inventory_on_order_qty), NULL, inventory_on_order_qty) AS inventory_on_order_qty,
         out_of_stock_flg, load_dt,
         count(*) OVER (PARTITION BY cal_dt, prod_key, store_key) AS versions
  FROM inventory WHERE cal_dt IS NOT NULL AND prod_key IS NOT NULL AND store_key IS NOT NULL
)
SELECT * FROM counts
QUALIFY row_number() OVER (
  PARTITION BY cal_dt, prod_key, store_key
  ORDER BY load_dt DESC, inventory_on_hand_qty DESC NULLS LAST,
           inventory_on_order_qty DESC NULLS LAST, out_of_stock_flg DESC NULLS LAST
) = 1
"""


def product_dimension_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the product snapshots into the dimension table, keeping delisted products."""
    tables = RetailTables(spark, data_dir)
    product_table = ProductDimensionTable(
        spark, resolve_output_path(spark, output, "product")
    )
    product_table.create(tables.product)
    product_table.apply(tables.product_snapshots)
    return product_table.read().select(
        "prod_key",
        "prod_name",
        "brand_name",
        "category_name",
        "list_price",
        "last_seen_dt",
        "is_active",
    )


PRODUCT_DIMENSION_UPSERT_SQL = """
WITH latest AS (
  FROM product_snapshots
  QUALIFY row_number() OVER (PARTITION BY prod_key ORDER BY snapshot_dt DESC) = 1
)
SELECT prod_key, if(snapshot_dt IS NULL, p.prod_name, s.prod_name) AS prod_name, brand_name,
       if(snapshot_dt IS NULL, p.category_name, s.category_name) AS category_name,
       if(snapshot_dt IS NULL, p.list_price, s.list_price) AS list_price,
       snapshot_dt AS last_seen_dt,
       coalesce(snapshot_dt = max(snapshot_dt) OVER (), false) AS is_active
FROM product_dim p FULL JOIN latest s USING (prod_key)
"""


def product_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the product snapshots as an SCD Type 2 dimension with validity periods."""
    history = products.product_history(RetailTables(spark, data_dir).product_snapshots)
    return write_table(history, resolve_output_path(spark, output, "product_history"))


PRODUCT_HISTORY_SQL = """
WITH dates AS (
  SELECT snapshot_dt, row_number() OVER (ORDER BY snapshot_dt) AS n
  FROM product_snapshots GROUP BY 1
),
listed AS (
  SELECT *, n - row_number() OVER (
    PARTITION BY prod_key, prod_name, category_name, list_price ORDER BY n) AS run
  FROM (SELECT DISTINCT * FROM product_snapshots) JOIN dates USING (snapshot_dt)
),
runs AS (
  SELECT prod_key, prod_name, category_name, list_price, run,
         min(snapshot_dt) AS valid_from, max(n) + 1 AS n
  FROM listed GROUP BY 1, 2, 3, 4, 5
)
SELECT prod_key, row_number() OVER (PARTITION BY prod_key ORDER BY valid_from)::INT AS version_no,
       prod_name, category_name, list_price, valid_from, snapshot_dt AS valid_to,
       snapshot_dt IS NULL AS is_current
FROM runs LEFT JOIN dates USING (n)
"""


def compact_sales_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write sales as small files per daily load, then compact them by month."""
    history = SalesHistory(spark, resolve_output_path(spark, output, "sales_history"))
    history.store(RetailTables(spark, data_dir).sales)
    return history.compact(file_bytes)


# Expected monthly totals after compaction. File counts and sizes cannot be checked in SQL.
MONTHS_OF_SALES_SQL = """
SELECT date_trunc('month', trans_dt)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT load_dt) AS load_count, coalesce(sum(sales_amt), 0) AS sales_amt
FROM sales_txn GROUP BY 1
"""

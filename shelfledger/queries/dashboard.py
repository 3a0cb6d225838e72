"""Datasets for the dashboard's map, charts and drill-downs."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import rollups, views
from shelfledger.operators.fact import weekly_fact
from shelfledger.queries.common_sql import WEEKLY_FACT_CTES, STOCK_POSITIONS_CTES
from shelfledger.schemas import FACT_KEY
from shelfledger.sources.catalog import Warehouse
from shelfledger.sources.tables import RetailTables

REVENUE_BY_BRAND_AND_STATE = """
SELECT brand_name, prov_state_cd, count(*) AS fact_rows,
       sum(total_sales_amt) AS total_sales_amt, sum(no_stock_impact) AS no_stock_impact
FROM (SELECT * FROM fact LEFT JOIN product USING (prod_key)) AS branded
LEFT JOIN store USING (store_key)
GROUP BY 1, 2
HAVING count(*) > 1
"""


def _publish_warehouse(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> Warehouse:
    tables = RetailTables(spark, data_dir)
    fact = weekly_fact(tables.sales, tables.inventory, tables.calendar)
    warehouse = Warehouse.temporary(spark)
    warehouse.publish({"fact": fact, **tables.feeds(dimensions)})
    return warehouse


def fact_with_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, stock-out days and a state code per published fact row, for the map."""
    warehouse = _publish_warehouse(spark, data_dir, "store")
    return views.fact_with_geography(warehouse.table("fact"), warehouse.table("store"))


FACT_WITH_GEOGRAPHY_SQL = f"""
WITH {WEEKLY_FACT_CTES}
SELECT yr_wk_num, prod_key, store_key, total_sales_amt, no_stock_instances,
       'US-' || prov_state_cd AS state_code
FROM fact LEFT JOIN store_dim USING (store_key)
"""


def fact_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit, revenue, stock-out days and the mean month number per published fact row."""
    warehouse = _publish_warehouse(spark, data_dir, "calendar")
    return views.fact_with_month(warehouse.table("fact"), warehouse.table("calendar"))


FACT_WITH_MONTH_SQL = f"""
WITH {WEEKLY_FACT_CTES}
SELECT yr_wk_num, prod_key, store_key,
       round(avg(total_sales_amt - total_sales_cost), 5)::DOUBLE AS total_profit,
       round(avg(total_sales_amt), 5)::DOUBLE AS total_sales_amt,
       round(avg(no_stock_instances), 5) AS no_stock_instances,
       avg(mnth_num) AS month
FROM fact LEFT JOIN calendar_dim USING (yr_wk_num)
GROUP BY ALL ORDER BY ALL NULLS LAST
"""


def fact_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each fact row's revenue and stock-outs on every date in its week, for date filters."""
    tables = RetailTables(spark, data_dir)
    fact = weekly_fact(tables.sales, tables.inventory, tables.calendar)
    return views.expand_to_days(fact, tables.calendar).select(
        *FACT_KEY, "cal_dt", "mnth_num", "total_sales_amt", "no_stock_instances"
    )


FACT_BY_DAY_SQL = f"""
WITH {WEEKLY_FACT_CTES}
SELECT yr_wk_num, prod_key, store_key, cal_dt, mnth_num, total_sales_amt, no_stock_instances
FROM fact LEFT JOIN calendar_dim USING (yr_wk_num)
"""


def warehouse_sql_query(
    spark: SparkSession, data_dir: str, query: str = REVENUE_BY_BRAND_AND_STATE
) -> DataFrame:
    """Run SQL on the published fact, product and store tables (default: revenue by brand)."""
    return _publish_warehouse(spark, data_dir, "product", "store").sql(query)


WAREHOUSE_SQL_QUERY_SQL = f"""
WITH {WEEKLY_FACT_CTES}, product AS (FROM product_dim), store AS (FROM store_dim)
{REVENUE_BY_BRAND_AND_STATE}
"""


def state_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, revenue share and stock-out days per state."""
    tables = RetailTables(spark, data_dir)
    return rollups.state_sales_summary(tables.sales, tables.inventory, tables.store)


STATE_SALES_SUMMARY_SQL = f"""
WITH {STOCK_POSITIONS_CTES}
SELECT 'US-' || prov_state_cd AS state_code, count(DISTINCT store_key) AS store_count,
       sum(sales_amt) AS total_sales_amt, sum(out_of_stock_flg)::BIGINT AS no_stock_instances,
       sum(sales_amt)::DOUBLE / nullif(sum(sum(sales_amt)) OVER (), 0) AS sales_share
FROM positions LEFT JOIN store_dim USING (store_key) GROUP BY 1
"""


def monthly_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, stock-outs and profit by calendar month, with MoM change and YTD profit."""
    tables = RetailTables(spark, data_dir)
    return rollups.monthly_profit_trend(tables.sales, tables.inventory)


MONTHLY_PROFIT_TREND_SQL = f"""
WITH {STOCK_POSITIONS_CTES},
months AS (
  SELECT date_trunc('month', cal_dt)::DATE AS month_start, sum(sales_amt) AS total_sales_amt,
         sum(sales_amt) - sum(sales_cost) AS total_profit,
         sum(out_of_stock_flg)::BIGINT AS no_stock_instances
  FROM positions WHERE cal_dt IS NOT NULL GROUP BY 1
)
SELECT m.*, m.total_profit - p.total_profit AS profit_change,
       sum(m.total_profit) OVER (PARTITION BY year(m.month_start) ORDER BY m.month_start)
         AS profit_year_to_date
FROM months m LEFT JOIN months p ON p.month_start + INTERVAL 1 MONTH = m.month_start
"""


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's revenue, margin, out-of-stock rate and revenue rank within its state."""
    tables = RetailTables(spark, data_dir)
    return rollups.store_scorecard(tables.sales, tables.inventory, tables.store)


STORE_SCORECARD_SQL = f"""
WITH {STOCK_POSITIONS_CTES}
SELECT store_key, prov_state_cd, coalesce(sum(sales_amt), 0) AS total_sales_amt,
       (sum(sales_amt) - sum(sales_cost))::DOUBLE / nullif(sum(sales_amt), 0) AS margin_rate,
       avg(out_of_stock_flg) FILTER (out_of_stock_flg IN (0, 1)) AS out_of_stock_rate,
       rank() OVER (PARTITION BY prov_state_cd ORDER BY total_sales_amt DESC)::INT AS state_rank
FROM store_dim LEFT JOIN positions USING (store_key) GROUP BY 1, 2
"""


def product_week_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's weekly sales, availability and weeks of supply across all stores."""
    tables = RetailTables(spark, data_dir)
    return rollups.product_week_rollup(tables.sales, tables.inventory, tables.calendar)


PRODUCT_WEEK_ROLLUP_SQL = f"""
WITH {STOCK_POSITIONS_CTES},
stores AS (
  SELECT yr_wk_num, prod_key, store_key, sum(sales_qty) AS units, sum(sales_amt) AS revenue,
         bool_or(out_of_stock_flg = 1) AS was_out, nullif(avg(eow_stock_level), 'NaN') AS closing
  FROM positions WHERE yr_wk_num IS NOT NULL AND prod_key IS NOT NULL AND store_key IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT yr_wk_num, prod_key, sum(units) AS total_sales_qty, sum(revenue) AS total_sales_amt,
       coalesce(sum(revenue)::DOUBLE / nullif(sum(units), 0), 0) AS avg_sales_price,
       count(*) AS store_count, count(*) FILTER (was_out) AS stores_out,
       sum(closing) AS eow_stock_level,
       sum(closing) / nullif(sum(units) FILTER (closing IS NOT NULL), 0) AS weeks_of_supply
FROM stores GROUP BY 1, 2
"""


def category_state_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, profit and receipt counts over year, category and state."""
    tables = RetailTables(spark, data_dir)
    return rollups.category_state_cube(tables.sales, tables.product, tables.store)


CATEGORY_STATE_CUBE_SQL = """
SELECT grouping(sales_year, category_name, prov_state_cd)::INT AS total_level,
       sales_year, category_name, prov_state_cd, coalesce(sum(sales_amt), 0) AS sales_amt,
       coalesce(sum(sales_amt), 0) - coalesce(sum(sales_cost), 0) AS profit,
       count(DISTINCT trans_id) AS receipts
FROM (SELECT *, year(trans_dt)::INT AS sales_year FROM sales_txn)
LEFT JOIN product_dim USING (prod_key) LEFT JOIN store_dim USING (store_key)
GROUP BY CUBE (sales_year, category_name, prov_state_cd) HAVING count(*) > 0
"""
